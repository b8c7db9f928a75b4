"""Joins on keys that may be null."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner", small: bool = False) -> DataFrame:
    """Join on ``keys`` where null equals null; each key appears once, from ``left``.

    ``small`` has the right side broadcast; only for a side of bounded size.
    """
    other = {k: f"_right_{k}" for k in keys}
    right = right.withColumnsRenamed(other)
    condition = reduce(and_, (F.col(k).eqNullSafe(F.col(o)) for k, o in other.items()))
    return left.join(F.broadcast(right) if small else right, condition, how).drop(*other.values())
