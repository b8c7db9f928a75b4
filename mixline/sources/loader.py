"""Incremental loading of weekly landing files into a typed table partitioned by file date.

One run, however many files:

1. **Validate** in one aggregation over the new files' rows: rows per file and
   rows with a cell that does not fit its type.  Header-only pieces come from
   the file listing, since they have no rows.
2. **Decide** per file, in path order (a window over the small file list):
   no valid date -> failed; date already loaded (before this run or by an
   earlier file of this run) -> skipped; no rows or misfit cells -> failed;
   otherwise success.  A bad file never stops the others.
3. **Write** the typed rows of successful files in one job, replacing only
   the partitions of the dates it writes (dynamic partition overwrite).  A
   date half-written by a run that died is therefore simply rewritten.
4. **Record** each file's outcome in the table's progress log
   (``<table>/_load_log``), written after the data commits.  A forced reload
   first records its dates as pending.  The latest entry of a date decides, so
   a date counts as loaded only if its last load ended well, and a rerun after
   any failure finishes with exactly the table of an uninterrupted load.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixline.sources.landing import file_date, file_key, misfit, misfit_names, read_landing, typed_columns
from mixline.sources.schemas import LandingSpec
from mixline.workspace import table_exists

REPORT_SCHEMA = "file_path string, file_date date, status string, rows bigint, reason string"
REPORT_FIELDS = ("file_path", "file_date", "status", "rows", "reason")
LOG_SCHEMA = REPORT_SCHEMA + ", run_id string, logged_at timestamp"
# Above this many files the file list is joined by shuffle instead of broadcast.
BROADCAST_FILE_LIMIT = 200_000


@dataclass
class LoadResult:
    """Outcome of one load run."""

    table_path: str
    report: list[dict]
    table_created: bool

    def report_frame(self, spark: SparkSession) -> DataFrame:
        rows = [tuple(r[f] for f in REPORT_FIELDS) for r in self.report]
        return spark.createDataFrame(rows, REPORT_SCHEMA)

    def summary(self) -> dict:
        """Totals of files found, processed (loaded), skipped and failed."""
        def by(status: str) -> int:
            return sum(1 for r in self.report if r["status"] == status)

        return {
            "total_found": len(self.report),
            "processed": by("success"),
            "skipped": by("skipped"),
            "failed": by("failed"),
            "table_created": self.table_created,
        }


def log_path(table_path: str) -> str:
    return f"{table_path}/_load_log"


def date_states(spark: SparkSession, table_path: str) -> dict[dt.date, tuple[str, int | None]]:
    """The latest state of each date that a load touched, with its rows.

    ``success``: loaded; ``pending``: a reload began and did not end;
    ``cleared``: a reload found no good file, so the date is empty.
    """
    path = log_path(table_path)
    if not table_exists(spark, path):
        return {}
    log = spark.read.schema(LOG_SCHEMA).parquet(path).where(F.col("status").isin("success", "pending", "cleared"))
    latest = log.groupBy("file_date").agg(F.max_by(F.struct("status", "rows"), "logged_at").alias("last"))
    return {r["file_date"]: (r["last"]["status"], r["last"]["rows"]) for r in latest.collect()}  # one row per date


def landing_pieces(raw: DataFrame, listing: DataFrame | None, spec: LandingSpec) -> list[tuple]:
    """Every landing piece as (source_file, file_path, file_date).

    These are the distinct paths of ``raw`` and those of the listing, which also
    has header-only pieces.  Rows of a piece that the listing lacks are loaded
    too.  Path patterns are evaluated once per piece here, never per row.  The
    list is file metadata, bounded by the number of landing pieces.
    """
    names = raw.select("source_file")
    if listing is not None:
        listed = listing.where(F.col("entity") == spec.entity).select(F.col("path").alias("source_file"))
        names = names.distinct().union(listed)
    keyed = names.distinct().select(
        "source_file",
        file_key("source_file", spec.entity).alias("file_path"),
        file_date("source_file", spec.entity).alias("file_date"),
    )
    return [(r["source_file"], r["file_path"], r["file_date"]) for r in keyed.collect()]


def pieces_frame(spark: SparkSession, pieces: list[tuple]) -> DataFrame:
    """The piece list as a DataFrame, marked for broadcast while it is small enough."""
    df = spark.createDataFrame(pieces, "source_file string, file_path string, file_date date")
    return F.broadcast(df) if len(pieces) <= BROADCAST_FILE_LIMIT else df


def file_stats(raw: DataFrame, pieces: list[tuple], spec: LandingSpec, already: set) -> DataFrame:
    """Rows and misfit rows per file.

    Only rows of pieces whose file is dated and whose date is not loaded yet
    are read and validated, since no other file's outcome depends on its
    content.  Every file still appears, with 0 rows if it has none.
    """
    spark = raw.sparkSession
    fresh = [p for p in pieces if p[2] is not None and p[2] not in already]
    per_piece = (
        raw.join(pieces_frame(spark, fresh).select("source_file"), "source_file", "left_semi")
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(misfit(spec)).alias("bad_rows"))
    )
    return (
        pieces_frame(spark, pieces)
        .join(per_piece, "source_file", "left")
        .groupBy("file_path")
        .agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("bad_rows"), F.lit(0)).cast("bigint").alias("bad_rows"),
        )
    )


def decide(stats: DataFrame, already: DataFrame, spec: LandingSpec) -> DataFrame:
    """Per-file status, rows and reason in path order (see the module docstring)."""
    files = stats.withColumn("file_date", file_date("file_path", spec.entity)).join(
        F.broadcast(already), "file_date", "left"
    )
    good = F.col("file_date").isNotNull() & (F.col("rows") > 0) & (F.col("bad_rows") == 0)
    earlier = Window.partitionBy("file_date").orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("good", good).withColumn(
        "earlier_rows", F.first(F.when(F.col("good"), F.col("rows")), ignorenulls=True).over(earlier)
    )
    status = (
        F.when(F.col("file_date").isNull(), "failed")
        .when(F.col("loaded_rows").isNotNull() | F.col("earlier_rows").isNotNull(), "skipped")
        .when(F.col("good"), "success")
        .otherwise("failed")
    )
    rows = (
        F.when(status == "success", F.col("rows"))
        .when(status == "skipped", F.coalesce("loaded_rows", "earlier_rows"))
    )
    reason = (
        F.when(F.col("file_date").isNull(), "no valid YYYYMMDD date in the file name")
        .when(F.col("loaded_rows").isNotNull(), "file date already loaded")
        .when(F.col("earlier_rows").isNotNull(), "file date loaded by an earlier file of this run")
        .when(F.col("rows") == 0, "file has no data rows")
        .when(
            F.col("bad_rows") > 0,
            F.concat(F.col("bad_rows").cast("string"), F.lit(" rows with values that do not fit their types")),
        )
    )
    return files.select(
        "file_path", "file_date", status.alias("status"), rows.cast("bigint").alias("rows"), reason.alias("reason")
    )


def typed_rows(raw: DataFrame, spec: LandingSpec) -> DataFrame:
    """Typed rows with lineage columns (the bronze layout).

    A ``file_date`` column already on ``raw`` (joined from the piece list) is
    used as it is; otherwise it is parsed from ``source_file``.
    """
    return bronze_rows(raw, spec, typed_columns(spec))


def bronze_rows(rows: DataFrame, spec: LandingSpec, values: list[Column]) -> DataFrame:
    """The given typed values with the lineage columns."""
    day = F.col("file_date") if "file_date" in rows.columns else file_date("source_file", spec.entity)
    return rows.select(
        *values,
        day.alias("file_date"),
        F.col("source_file").alias("source_file_path"),
        F.current_timestamp().alias("inserted_at"),
    )


def rows_of_files(raw: DataFrame, pieces: list[tuple], files: list[str]) -> DataFrame:
    """Rows of the given files, with their file date, through a join on the (small) piece list."""
    wanted = set(files)
    chosen = [p for p in pieces if p[1] in wanted]
    return raw.join(pieces_frame(raw.sparkSession, chosen).select("source_file", "file_date"), "source_file")


def write_dates(df: DataFrame, table_path: str) -> None:
    """Write typed rows, replacing only the file-date partitions present in ``df``.

    ``rebalance`` lets adaptive execution split a large date over several
    tasks and merge small ones, so files stay large without one task per date.
    """
    replace_dates(df.hint("rebalance", "file_date"), table_path)


def replace_dates(df: DataFrame, table_path: str) -> None:
    """As :func:`write_dates`, for rows whose dates already lie together in few tasks: nothing is shuffled."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("file_date").parquet(table_path)


def log_dates(spark: SparkSession, table_path: str, dates: set[dt.date], status: str, run_id: str) -> None:
    """Record a state of whole dates, which no single file stands for."""
    if dates:
        entry = {"file_path": None, "status": status, "rows": None, "reason": "forced reload"}
        append_log(spark, table_path, [entry | {"file_date": d} for d in sorted(dates)], run_id)


def append_log(spark: SparkSession, table_path: str, report: list[dict], run_id: str) -> None:
    now = dt.datetime.now()
    rows = [
        (r["file_path"], r["file_date"], r["status"], r["rows"], r["reason"], run_id, now)
        for r in report
    ]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path(table_path))


def plan_files(
    raw: DataFrame, listing: DataFrame | None, spec: LandingSpec, loaded: dict[dt.date, int] | None = None,
    reload_dates: list[dt.date] | None = None, until: dt.date | None = None,
) -> tuple[list[tuple], list[dict]]:
    """Judge every file against the dates already ``loaded``, without writing: (its pieces, the report)."""
    pieces = landing_pieces(raw, listing, spec)
    if reload_dates:
        pieces = [p for p in pieces if p[2] in set(reload_dates)]
    if until is not None:
        pieces = [p for p in pieces if p[2] is not None and p[2] <= until]
    loaded = loaded or {}
    stats = file_stats(raw, pieces, spec, set(loaded))
    already = raw.sparkSession.createDataFrame(list(loaded.items()), "file_date date, loaded_rows bigint")
    return pieces, [r.asDict() for r in decide(stats, already, spec).orderBy("file_path").collect()]  # one row per file


def load_incremental(
    spark: SparkSession,
    raw: DataFrame,
    listing: DataFrame | None,
    spec: LandingSpec,
    table_path: str,
    reload_dates: list[dt.date] | None = None,
    max_files: int | None = None,
    until: dt.date | None = None,
) -> LoadResult:
    """Load new landing files into the typed table at ``table_path``.

    ``raw`` holds the text rows with ``source_file``; ``listing`` (path,
    entity) lists every piece, including header-only ones.  ``reload_dates``
    forces those dates to be loaded again from their first good file, replacing
    their partitions; only files of those dates are considered.  ``max_files``
    stops after that many files in path order (a partial run).  ``until``
    considers only files dated on or before it (a refresh up to that date).
    """
    created = not table_exists(spark, log_path(table_path))
    states, run_id = date_states(spark, table_path), uuid.uuid4().hex
    loaded = {d: rows for d, (status, rows) in states.items() if status == "success" and d not in set(reload_dates or ())}
    # Dates that end empty unless a file of this run loads: those to reload, and those whose reload broke off.
    redo = set(reload_dates or [d for d, (status, _) in states.items() if status == "pending" and (until is None or d <= until)])
    pieces, report = plan_files(raw, listing, spec, loaded, reload_dates, until)
    if max_files is not None:
        report = report[:max_files]
    winners = [r["file_path"] for r in report if r["status"] == "success"]
    log_dates(spark, table_path, redo, "pending", run_id)
    if winners:
        write_dates(typed_rows(rows_of_files(raw, pieces, winners), spec), table_path)
    emptied = redo - {r["file_date"] for r in report if r["status"] == "success"}
    for d in sorted(emptied):
        clear_date(spark, table_path, spec, d)
    log_dates(spark, table_path, emptied, "cleared", run_id)
    append_log(spark, table_path, report, run_id)
    return LoadResult(table_path, report, created)


def load_folder(
    spark: SparkSession, landing_dir: str, spec: LandingSpec, table_path: str, reload_dates: list[dt.date] | None = None,
    **options,
) -> LoadResult:
    """Load the new CSV files of a landing folder; files of dates already in the table are not opened.

    Takes the options of :func:`load_incremental`.
    """
    loaded = {d for d, (status, _) in date_states(spark, table_path).items() if status == "success"}
    raw, listing = read_landing(spark, landing_dir, spec, loaded - set(reload_dates or ()))
    return load_incremental(spark, raw, listing, spec, table_path, reload_dates, **options)


def salvage_failed(
    spark: SparkSession, raw: DataFrame, listing: DataFrame | None, spec: LandingSpec, table_path: str, quarantine_path: str,
) -> list[dt.date]:
    """Load the good rows of files that failed for a few bad cells, and set the bad rows aside.

    For each date that isn't loaded, the first file with rows counts, in path
    order.  Its bad rows go to the quarantine table with their original text and
    the names of the failing columns.  Both writes replace whole dates, so a run
    that broke off is simply repeated.  Returns the dates that gained rows; these
    count as loaded from then on.
    """
    loaded = {d for d, (status, _) in date_states(spark, table_path).items() if status == "success"}
    pieces = [p for p in landing_pieces(raw, listing, spec) if p[2] is not None and p[2] not in loaded]
    days = {p[1]: p[2] for p in pieces}
    first: dict[dt.date, dict] = {}
    for r in file_stats(raw, pieces, spec, loaded).where("rows > 0").orderBy("file_path").collect():  # one row per file
        first.setdefault(days[r["file_path"]], r.asDict())
    if not first:
        return []
    rows = rows_of_files(raw, pieces, [r["file_path"] for r in first.values()])
    (
        rows.where(misfit(spec))
        .select(*spec.names, "source_file", misfit_names(spec).alias("failing_columns"), "file_date")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_date").parquet(quarantine_path)
    )
    report = [
        {"file_path": r["file_path"], "file_date": day, "status": "success", "rows": r["rows"] - r["bad_rows"],
         "reason": f"salvaged; {r['bad_rows']} rows in quarantine"}
        for day, r in first.items() if r["rows"] > r["bad_rows"]
    ]
    if report:
        write_dates(typed_rows(rows.where(~misfit(spec)), spec), table_path)
        append_log(spark, table_path, report, uuid.uuid4().hex)
    return [r["file_date"] for r in report]


def clear_date(spark: SparkSession, table_path: str, spec: LandingSpec, day: dt.date) -> None:
    """Empty one file-date partition through a static-partition ``INSERT OVERWRITE``."""
    if not table_exists(spark, table_path):
        return
    name = f"mixline_clear_{uuid.uuid4().hex[:8]}"
    cols = ", ".join(f"`{n}` {t}" for n, t in spec.bronze_columns if n != "file_date")
    spark.sql(
        f"CREATE TABLE {name} ({cols}, file_date date) USING parquet "
        f"PARTITIONED BY (file_date) LOCATION '{table_path}'"
    )
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        nulls = ", ".join(f"CAST(NULL AS {t}) AS `{n}`" for n, t in spec.bronze_columns if n != "file_date")
        spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION (file_date = DATE'{day.isoformat()}') "
            f"SELECT {nulls} FROM range(1) WHERE false"
        )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def read_table(spark: SparkSession, table_path: str, spec: LandingSpec) -> DataFrame:
    """The typed table in its declared column order (empty before the first load)."""
    schema = spec.bronze_schema()
    if not table_exists(spark, table_path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(table_path)
    return df.select(*[f.name for f in schema.fields])
