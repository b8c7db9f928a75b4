"""Where jobs keep the tables they write.

Tables and lineage cuts go under the cluster's shared ``spark.checkpoint.dir``
so that every executor can reach them and they outlive a lost executor.  The
setting is read from the session; a local session without it (a test or a
laptop) gets a private scratch folder, and nothing else is ever chosen here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a scratch folder of its
    own, which is then also registered as the checkpoint directory.
    """
    base = spark.conf.get(_CONF, None)
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{_CONF} must name a shared folder on a cluster")
    base = tempfile.mkdtemp(prefix="mixline-")
    spark.conf.set(_CONF, base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused path for a table written by this run."""
    return f"{shared_dir(spark)}/mixline/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return it without its lineage.

    Reliable checkpoints survive the loss of the executor that computed them.
    """
    spark = df.sparkSession
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return df.checkpoint(eager=True)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet dataset."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:  # Spark raises AnalysisException for a missing or empty path
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise
