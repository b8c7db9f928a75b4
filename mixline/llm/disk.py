"""Giving back disk space while a job of several queries runs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Removes shuffle files as soon as the query that wrote them ends.

    Otherwise they stay until the driver happens to collect garbage, and a job
    that writes several tables holds the shuffles of all of them.  Stages whose
    files are gone run again if a later query needs them.
    """
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)
