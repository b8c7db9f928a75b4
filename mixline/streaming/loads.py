"""Loading landing files as a stream of arriving pieces.

Pieces may arrive in any order and in any batches, and a file's outcome
depends on all of its pieces and on the other files of its date.  So the
stream does not append rows as they come; each micro-batch

1. types its rows, marks those with a cell that does not fit, and stages them
   under ``<staging>/batch_id=<n>/file_date=<d>`` (overwritten on replay, so a
   batch re-run after a failure stages the same rows once).  The rows of a date
   are gathered for that, so it has few files and is never shuffled again; and
2. re-decides the file dates it touched from every staged row of those dates
   (reading only those date partitions of the staging),
   with the same rules as the batch loader, and replaces exactly those date
   partitions of the typed table (or empties a date none of whose files is
   good).

At every point the table is the batch load of the pieces seen so far; once
every piece has arrived it equals the batch load of all of them.  The
streaming checkpoint records which pieces were processed, so a restart
processes no piece twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mixline.sources.landing import file_date, file_key, misfit, read_landing_csv, typed_columns
from mixline.sources.loader import bronze_rows, clear_date, decide, replace_dates, rows_of_files
from mixline.sources.schemas import LandingSpec
from mixline.workspace import table_exists


def raw_schema(spec: LandingSpec) -> str:
    return ", ".join(f"`{n}` string" for n in spec.names + ["source_file"])


def staged_schema(spec: LandingSpec) -> str:
    """Typed cells, so that a row is parsed once however often its date is settled again."""
    return ", ".join(f"`{n}` {t}" for n, t in spec.columns) + ", source_file string, misfit boolean, file_date date"


def staged_rows(spark: SparkSession, staging: str, spec: LandingSpec, dates: list) -> DataFrame:
    """Staged rows of the given file dates; the staging is partitioned by date, so only those are read."""
    schema = staged_schema(spec) + ", batch_id int"
    staged = spark.read.schema(schema).option("basePath", staging).parquet(staging)
    return staged.where(F.col("file_date").isin(list(dates))).drop("batch_id", "file_date")


def staged_pieces(staged: DataFrame, spec: LandingSpec) -> list[tuple]:
    """Every staged piece as (source_file, file_path, file_date, rows, bad_rows), in one pass over the rows."""
    counts = staged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("misfit").alias("bad_rows")
    )
    key, day = file_key("source_file", spec.entity), file_date("source_file", spec.entity)
    return [tuple(r) for r in counts.select("source_file", key, day, "rows", "bad_rows").collect()]  # one row per piece


def settle_dates(spark: SparkSession, staging: str, spec: LandingSpec, table_path: str, dates: list) -> None:
    """Re-decide ``dates`` from all staged rows of those dates and replace their partitions."""
    staged = staged_rows(spark, staging, spec, dates)
    pieces = staged_pieces(staged, spec)
    counts = spark.createDataFrame(
        pieces, "source_file string, file_path string, file_date date, rows bigint, bad_rows bigint"
    )
    stats = counts.groupBy("file_path").agg(F.sum("rows").alias("rows"), F.sum("bad_rows").alias("bad_rows"))
    nothing = spark.createDataFrame([], "file_date date, loaded_rows bigint")
    outcomes = decide(stats, nothing, spec).where(F.col("status") == "success")
    winners = {r["file_date"]: r["file_path"] for r in outcomes.collect()}  # one row per date
    if winners:
        rows = rows_of_files(staged, [p[:3] for p in pieces], list(winners.values()))
        replace_dates(bronze_rows(rows, spec, [F.col(n) for n in spec.names]), table_path)
    for d in dates:
        if d not in winners and table_exists(spark, table_path):
            clear_date(spark, table_path, spec, d)


def start_file_load(
    spark: SparkSession,
    source_dir: str,
    spec: LandingSpec,
    table_path: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    source_format: str = "parquet",
) -> StreamingQuery:
    """Start the stream over the landing pieces arriving in ``source_dir``.

    ``source_format="parquet"``: pieces are Parquet files of text rows with
    ``source_file``.  ``"csv"``: pieces are the landing CSV files themselves;
    the stream tracks their paths through the ``binaryFile`` source (contents
    are not read there) and each micro-batch reads exactly its new files,
    binding columns by each file's header.
    """
    staging = f"{checkpoint_dir}/staging"
    if source_format == "csv":
        reader = (
            spark.readStream.format("binaryFile")
            .schema("path string, modificationTime timestamp, length bigint, content binary")
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.csv")
        )
    else:
        reader = spark.readStream.schema(raw_schema(spec)).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pieces = reader.load(source_dir)
    if source_format == "csv":
        pieces = pieces.select("path")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if source_format == "csv":
            files = [r["path"] for r in batch.collect()]  # the file names of this micro-batch
            batch = read_landing_csv(spark, files, spec)
        target = f"{staging}/batch_id={batch_id}"
        day = file_date("source_file", spec.entity).alias("file_date")
        dated = batch.select(*typed_columns(spec), "source_file", misfit(spec).alias("misfit"), day)
        dated.hint("rebalance", "file_date").write.mode("overwrite").partitionBy("file_date").parquet(target)
        written = spark.read.schema(staged_schema(spec)).parquet(target)
        dates = [r["file_date"] for r in written.select("file_date").distinct().collect() if r["file_date"] is not None]
        if dates:
            settle_dates(spark, staging, spec, table_path, dates)

    writer = pieces.writeStream.foreachBatch(handle).option("checkpointLocation", f"{checkpoint_dir}/progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
