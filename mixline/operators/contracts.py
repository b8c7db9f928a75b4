"""Data contracts: not-null, e-mail, birth-date and freshness rules checked in one pass over a dataset.

A contract names an owner, a freshness period and field rules.  Checking it
produces one row per rule and column with the rows checked, the violations
and whether it passed.  A column the dataset lacks fails its rule with NULL
violations.  All rule counts come from a single aggregation.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# local part, one @, then dot-separated domain parts; no blanks and no empty part
EMAIL_PATTERN = r"^[^@\s]+@[^@\s.]+(\.[^@\s.]+)+$"

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


@dataclass(frozen=True)
class Freshness:
    """The newest value of ``column`` (or of the SQL ``expr``) must be within one ``period`` of ``as_of``."""

    column: str
    period: str = "day"
    expr: str | None = None


@dataclass(frozen=True)
class Contract:
    dataset: str
    owner: str = ""
    not_null: tuple[str, ...] = ()
    email: tuple[str, ...] = ()
    birth_date: tuple[str, ...] = ()
    freshness: Freshness | None = None


def _oldest_fresh(as_of: dt.date, period: str) -> Column:
    start = F.lit(as_of)
    return F.add_months(start, -1) if period == "month" else F.date_sub(start, 1)


def check_contract(df: DataFrame, contract: Contract, as_of: dt.date) -> DataFrame:
    """One row per rule and column: rows checked, violations and a pass flag."""
    cols = set(df.columns)
    rules: list[tuple[str, str, Column | None]] = []
    for c in contract.not_null:
        rules.append(("not_null", c, F.count_if(F.col(c).isNull()) if c in cols else None))
    for c in contract.email:
        bad = F.col(c).isNotNull() & ~F.col(c).rlike(EMAIL_PATTERN)
        rules.append(("email", c, F.count_if(bad) if c in cols else None))
    for c in contract.birth_date:
        real = F.when(F.col(c).rlike(DATE_PATTERN), F.col(c).try_cast("date")) <= F.lit(as_of) if c in cols else None
        bad = None if real is None else F.count_if(F.col(c).isNotNull() & ~F.coalesce(real, F.lit(False)))
        rules.append(("dob", c, bad))
    f = contract.freshness
    if f is not None:
        if f.expr is not None or f.column in cols:
            value = F.expr(f.expr) if f.expr is not None else F.col(f.column)
            stale = F.coalesce(F.max(value) < _oldest_fresh(as_of, f.period), F.lit(True))
            rules.append(("freshness", f.column, F.when(stale, 1).otherwise(0)))
        else:
            rules.append(("freshness", f.column, None))
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        (expr if expr is not None else F.lit(None)).cast("bigint").alias(f"_r{i}") for i, (_, _, expr) in enumerate(rules)
    ]
    totals = df.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.lit(name).alias("column_name"),
                    F.col("_n").alias("rows_checked"),
                    F.col(f"_r{i}").alias("violations"),
                )
                for i, (rule, name, _) in enumerate(rules)
            ]
        )
    )
    out = totals.select(rows)
    return out.withColumn("passed", F.coalesce(F.col("violations") == 0, F.lit(False)))
