"""The landing area: dated CSV files, their names, headers and raw text rows.

Weekly files are named ``<entity>_YYYYMMDD.csv``.  A file may be written as a
folder of part files (``pedidos_20200601.csv/part-00000.csv``); the pieces
under one dated folder form one file.  Rows keep every cell as text plus the
path of the piece they came from (``source_file``); typing happens in
:mod:`mixline.sources.loader`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixline.functions.rules import col
from mixline.sources.schemas import LandingSpec

ANY_ENTITY = r"\w+"
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _dated_segment(entity: str) -> str:
    return rf"^(.*?(?:^|/){entity}_(\d{{8}})\.csv)(?:/|$)"


def file_key(path: str | Column, entity: str = ANY_ENTITY) -> Column:
    """The path cut after its first ``<entity>_YYYYMMDD.csv`` segment, else the whole path."""
    path = col(path)
    cut = F.regexp_extract(path, _dated_segment(entity), 1)
    return F.when(cut != "", cut).otherwise(path)


def file_date(path: str | Column, entity: str = ANY_ENTITY) -> Column:
    """The business date in the file name; NULL when absent or not a calendar date."""
    digits = F.regexp_extract(col(path), _dated_segment(entity), 2)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def landing_file_dates(listing: DataFrame) -> DataFrame:
    """Per listed piece: its path, the file it belongs to and that file's date."""
    return listing.select(
        "path",
        file_key("path").alias("file"),
        file_date("path").alias("file_date"),
    )


def typed_value(raw: Column, spark_type: str) -> Column:
    """Parse one text cell; NULL when it does not fit the type.

    Timestamps must be exactly ``yyyy-MM-dd HH:mm:ss`` and a real instant;
    decimals round half-up to the column's scale; integers must be whole.
    """
    if spark_type == "string":
        return raw
    if spark_type == "timestamp_ntz":
        return F.when(raw.rlike(TIMESTAMP_TEXT), raw.try_cast("timestamp_ntz"))
    return raw.try_cast(spark_type)


def typed_columns(spec: LandingSpec) -> list[Column]:
    return [typed_value(F.col(n), t).alias(n) for n, t in spec.columns]


def _misfits(spec: LandingSpec) -> dict[str, Column]:
    """Per column: whether its cell holds a value that does not parse as the column's type."""
    return {n: F.col(n).isNotNull() & typed_value(F.col(n), t).isNull() for n, t in spec.columns if t != "string"}


def misfit(spec: LandingSpec) -> Column:
    """True when any non-NULL cell of the row does not parse as its column's type."""
    return reduce(or_, _misfits(spec).values(), F.lit(False))


def misfit_names(spec: LandingSpec) -> Column:
    """The comma-joined names of the columns whose cells do not parse."""
    return F.concat_ws(",", *[F.when(bad, F.lit(n)) for n, bad in _misfits(spec).items()])


def rescue_values(raw: DataFrame, spec: LandingSpec) -> DataFrame:
    """Type every row without failing; cells that do not fit go to ``rescued_data``.

    ``rescued_data`` is a JSON object from column name to the original text,
    NULL when every cell fitted.
    """
    typed = [(n, t) for n, t in spec.columns if t != "string"]
    entries = F.map_from_arrays(
        F.array(*[F.lit(n) for n, _ in typed]),
        F.array(
            *[
                F.when(F.col(n).isNotNull() & typed_value(F.col(n), t).isNull(), F.col(n))
                for n, t in typed
            ]
        ),
    )
    kept = F.map_filter(entries, lambda k, v: v.isNotNull())
    rescued = F.when(F.size(kept) > 0, F.to_json(kept))
    extra = [c for c in raw.columns if c not in spec.names]
    return raw.select(*typed_columns(spec), *extra, rescued.alias("rescued_data"))


def header_check(listing: DataFrame, specs: list[LandingSpec]) -> DataFrame:
    """Compare each listed file's header with the expected source columns of its entity.

    ``matches``: the same names as a set; ``same_order``: also in order;
    ``missing``: expected names absent from the header, comma-joined.
    """
    parts = []
    for spec in specs:
        expected = F.array(*[F.lit(n) for n in spec.header_names])
        got = F.split(F.col("header"), ",", -1)
        missing = F.filter(expected, lambda n: ~F.array_contains(got, n))
        parts.append(
            listing.where(F.col("entity") == spec.entity).select(
                "path",
                (F.array_sort(F.array_distinct(got)) == F.array_sort(expected)).alias("matches"),
                (got == expected).alias("same_order"),
                F.array_join(missing, ",").alias("missing"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_manifest(*raws: DataFrame) -> DataFrame:
    """Row count per landing piece over one or more raw landing frames, ordered by path."""
    counts = None
    for raw in raws:
        c = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
        counts = c if counts is None else counts.unionByName(c)
    return counts.groupBy("source_file").agg(F.sum("rows").alias("rows")).orderBy("source_file")


_EMPTY = "\u0001"  # stands for a quoted empty cell while a file is read


def _cell(value: Column, is_text: bool) -> Column:
    return F.when(value == _EMPTY, F.lit("") if is_text else None).otherwise(value)


def read_landing_csv(spark: SparkSession, paths: list[str], spec: LandingSpec) -> DataFrame:
    """Read landing CSV files as text rows with ``source_file``.

    Headers bind columns by name: files are grouped by their header line and
    each group is read on its own, so a file with reordered columns is not
    misread.  The ``tamaño_de_carga`` header is mapped to ``tamano_de_carga``.
    Quoted cells may hold line breaks, and double their quotes.  A blank cell is
    NULL; a quoted empty one is empty text, or NULL where a column isn't text.
    """
    if not paths:
        return spark.createDataFrame([], ", ".join(f"`{n}` string" for n in spec.names + ["source_file"]))
    firsts = first_lines(spark, paths).withColumnRenamed("path", "p")
    groups: dict[str, list[str]] = {}
    for row in firsts.collect():  # one row per file: the file listing, not data
        groups.setdefault(row["header"], []).append(row["p"])
    spelled = {h: n for n, h in zip(spec.names, spec.header_names)}
    texts = {n for n, t in spec.columns if t == "string"}
    out = None
    for _, files in sorted(groups.items()):
        part = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("encoding", "UTF-8")
            .option("multiLine", True)
            .option("escape", '"')
            .option("emptyValue", _EMPTY)
            .csv(files)
        )
        part = part.select(
            *[_cell(F.col(f"`{c}`"), spelled.get(c, c) in texts).alias(spelled.get(c, c)) for c in part.columns],
            F.col("_metadata.file_path").alias("source_file"),
        )
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    for n in spec.names:
        if n not in out.columns:
            out = out.withColumn(n, F.lit(None).cast("string"))
    return out.select(*spec.names, "source_file")


def read_csv_folder(spark: SparkSession, folder: str, spec: LandingSpec) -> DataFrame:
    """Text rows of every ``.csv`` file in a folder, as :func:`read_landing_csv` reads them."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(folder)
    )
    return read_landing_csv(spark, [r.path for r in files.select("path").collect()], spec)  # one row per file


def first_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, header): the first line of each file, read from each file's first block only."""
    return (
        spark.read.text(paths)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("b"),
            F.monotonically_increasing_id().alias("i"),
            "value",
        )
        .where(F.col("b") == 0)
        .groupBy("path")
        .agg(F.min_by("value", "i").alias("header"))
    )


def list_landing_files(
    spark: SparkSession, landing_dir: str, spec: LandingSpec, loaded: Collection[dt.date] = ()
) -> DataFrame:
    """The landing listing of one entity: every ``.csv`` piece under ``landing_dir`` with its header.

    Paths come from the ``binaryFile`` source with only path and length
    selected, so file contents are not read; empty (header-only) pieces are
    listed too.  Headers are the first line of each piece.  Files of dates
    already ``loaded`` are listed without being opened; their header is NULL.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .load(landing_dir)
        .select("path", "length")
        .where(F.col("path").contains(f"{spec.entity}_"))
        .select("path", file_date("path", spec.entity).alias("day"))
    )
    known = {r.path: r.day in set(loaded) for r in files.collect()}  # one row per file piece
    new = [path for path, is_loaded in known.items() if not is_loaded]
    heads = {r.path: r.header for r in first_lines(spark, new).collect()} if new else {}
    rows = [(path, spec.entity, None if is_loaded else heads.get(path, "")) for path, is_loaded in known.items()]
    return spark.createDataFrame(rows, "path string, entity string, header string")


def read_landing(
    spark: SparkSession, landing_dir: str, spec: LandingSpec, loaded: Collection[dt.date] = ()
) -> tuple[DataFrame, DataFrame]:
    """Text rows (with ``source_file``) and the piece listing of one entity's landing CSV files.

    Files of dates already ``loaded`` are listed but give no rows, and stay unopened.
    """
    listing = list_landing_files(spark, landing_dir, spec, loaded)
    paths = [r.path for r in listing.where(F.col("header") != "").select("path").collect()]
    return read_landing_csv(spark, paths, spec), listing
