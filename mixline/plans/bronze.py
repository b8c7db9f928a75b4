"""The bronze layer: landing tables of a data folder loaded once per session.

A data folder holds the landing tables as Parquet (``order_landing``,
``dispatch_landing``, ``customer_landing``, ``landing_files`` and the
inventory tables).  Silver and gold jobs never read landing text directly;
they read the typed tables that :func:`load` writes under the shared folder.
A session keeps one table for each (folder, entity) pair and adds to it the
files that arrive, as a scheduled refresh does with its bronze tables.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from mixline.sources.loader import LoadResult, load_incremental, plan_files, read_table
from mixline.sources.schemas import DISPATCHES, ORDERS, LandingSpec
from mixline.workspace import new_location, shared_dir

_LOADED: dict[tuple[str, str, str], tuple[str, LoadResult]] = {}
_SILVER: dict[tuple[str, str, str], tuple[str, str]] = {}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_landing(spark: SparkSession, data_dir: str, spec: LandingSpec) -> DataFrame:
    name = {"pedidos": "order_landing", "despachos": "dispatch_landing"}[spec.entity]
    return table(spark, data_dir, name)


def landing_state(spark: SparkSession, data_dir: str, tables: str = "*landing*") -> str:
    """Changes whenever a file of the tables is added, removed or rewritten.

    Lists files through the file system that Spark uses, without a Spark job.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{tables}.parquet{{,/*,/*/*}}")
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
    listed = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(files)  # all in one call
    marks = re.findall(r"path=(.*?); isDirectory=false; length=(\d+);.*?modification_time=(\d+)", listed)
    return hashlib.sha256(repr(sorted(marks)).encode()).hexdigest()


def load(spark: SparkSession, data_dir: str, spec: LandingSpec) -> LoadResult:
    """Load the folder's landing files of one entity that the session's typed table lacks.

    The first call fills a fresh table.  Later ones add new files to it, or do
    nothing while the landing tables are unchanged.
    """
    key = (shared_dir(spark), data_dir.rstrip("/"), spec.entity)
    state, (known, result) = landing_state(spark, data_dir), _LOADED.get(key, (None, None))
    if state != known:
        path = result.table_path if result else new_location(spark, f"bronze_{spec.entity}")
        result = load_incremental(
            spark,
            raw_landing(spark, data_dir, spec),
            table(spark, data_dir, "landing_files"),
            spec,
            path,
        )
        _LOADED[key] = state, result
    return result


def first_load_report(spark: SparkSession, data_dir: str, spec: LandingSpec) -> DataFrame:
    """Per-file outcome of loading all files into an empty table.

    That is the report of the session's own load, unless files have arrived since
    its first run; then the files are judged again, and nothing is written.
    """
    result = load(spark, data_dir, spec)
    if not result.table_created:
        report = plan_files(raw_landing(spark, data_dir, spec), table(spark, data_dir, "landing_files"), spec)[1]
        result = LoadResult(result.table_path, report, True)
    return result.report_frame(spark)


def loaded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines of every file that loaded."""
    return read_table(spark, load(spark, data_dir, ORDERS).table_path, ORDERS)


def loaded_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed dispatch tickets of every file that loaded."""
    return read_table(spark, load(spark, data_dir, DISPATCHES).table_path, DISPATCHES)


def silver(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """A derived dataset stored under the shared folder, and built again once the landing tables change.

    Datasets that several others build on (the customer snapshot, per-order
    OTIF, daily and monthly demand, distinct tickets) are computed once, as the
    scheduled refresh materializes them, instead of once per reader.
    """
    key = (shared_dir(spark), data_dir.rstrip("/"), name)
    state, (known, path) = landing_state(spark, data_dir), _SILVER.get(key, (None, None))
    if state != known:
        path = new_location(spark, f"silver_{name}")
        build().write.parquet(path)
        _SILVER[key] = state, path
    return spark.read.parquet(path)
