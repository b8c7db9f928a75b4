"""Column-level business rules shared by every dataset.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that the rules stay inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def z(c: str | Column) -> Column:
    """NULL as zero (the ``coalesce(x, 0)`` the datasets use for measures).

    The zero is a one-digit decimal, so a decimal column keeps its precision and
    scale and an integer column widens only as far as a decimal must.
    """
    return F.coalesce(col(c), F.lit(Decimal(0)))


def zi(c: str | Column) -> Column:
    """NULL as integer zero, for count-like and double columns."""
    return F.coalesce(col(c), F.lit(0))


def pct(num: str | Column, den: str | Column, scale: int = 2, when_zero=None) -> Column:
    """``num x 100 / den`` rounded half-up, NULL (or ``when_zero``) on a non-positive divisor."""
    den = col(den)
    value = F.round(col(num) * F.lit(100) / den, scale)
    fallback = F.lit(when_zero) if not isinstance(when_zero, Column) else when_zero
    return F.when(den > 0, value).otherwise(fallback)


def first_match(rules: Sequence[tuple[Column, object]], default: object) -> Column:
    """Searched CASE: the first rule whose condition holds wins.

    A NULL condition does not hold, so NULL inputs fall through to later rules.
    """
    out = None
    for cond, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    default = default if isinstance(default, Column) else F.lit(default)
    return default if out is None else out.otherwise(default)


def band_at_most(value: str | Column, bands: Sequence[tuple[float, str]], above: str) -> Column:
    """Label by the first upper bound (inclusive) that ``value`` does not exceed."""
    v = col(value)
    return first_match([(v <= b, label) for b, label in bands], above)


def band_at_least(value: str | Column, bands: Sequence[tuple[float, str]], below: str) -> Column:
    """Label by the first lower bound (inclusive) that ``value`` reaches."""
    v = col(value)
    return first_match([(v >= b, label) for b, label in bands], below)


def month_label(d: str | Column) -> Column:
    """``YYYY-MM`` of a date or timestamp."""
    return F.date_format(col(d), "yyyy-MM")


def quarter_label(d: str | Column) -> Column:
    """``YYYY-Qn`` of a date or timestamp."""
    d = col(d)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def exact_moments(c: str | Column, shift: float, name: str) -> list[Column]:
    """Count, sum and sum of squares of ``c - shift`` in exact decimals.

    The sample deviation derived from them (:func:`sample_sd`) does not depend
    on how rows are split or ordered, unlike a floating-point running variance.
    """
    d = col(c) - F.lit(Decimal(str(shift)))
    return [F.count(d).alias(f"_{name}_n"), F.sum(d).alias(f"_{name}_s1"), F.sum(d * d).alias(f"_{name}_s2")]


def sample_sd(name: str) -> Column:
    """Sample standard deviation from :func:`exact_moments`; NULL for fewer than two values."""
    n = F.col(f"_{name}_n")
    s1, s2 = F.col(f"_{name}_s1").cast("double"), F.col(f"_{name}_s2").cast("double")
    var = (s2 - s1 * s1 / n) / (n - 1)
    return F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0))))
