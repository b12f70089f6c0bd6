"""Numeric coercion, rounding and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions.text import null_if_token


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_count(c: Column | str) -> Column:
    """Passenger count text to a whole number.

    Missing values and missing-value tokens become 0, integers keep full
    64-bit precision, decimals truncate toward zero (``-12.7`` gives -12) and
    any other text fails the job rather than silently turning into 0.
    """
    v = null_if_token(_col(c))
    plain = v.rlike(r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*\z")
    scientific = v.rlike(r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)[eE][+-]?[0-9]+\s*\z")
    # The digits before the point are the truncated number, whatever its length.
    whole = F.regexp_extract(v, r"^\s*([+-]?[0-9]*)", 1)
    as_long = F.when(whole.rlike("[0-9]"), whole.try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    as_decimal = F.trim(v).try_cast("decimal(38,10)").try_cast("decimal(28,10)")
    return (
        F.when(v.isNull(), F.lit(0).cast("bigint"))
        .when(v.rlike(r"^[0-9]{1,18}\z"), v.try_cast("bigint"))  # most counts are plain digits
        .when(plain & as_long.isNotNull(), as_long)
        .when(scientific & as_decimal.isNotNull(), F.when(as_decimal < 0, F.ceil(as_decimal)).otherwise(F.floor(as_decimal)).cast("bigint"))
        .otherwise(F.raise_error(F.concat(F.lit("not a passenger count: "), v)).cast("bigint"))
    )


def round_half_even(c: Column | str, decimals: int = 1) -> Column:
    """Round to ``decimals`` places with ties to even by scaling, ``rint`` and scaling back."""
    scale = float(10**decimals)
    return F.rint(_col(c) * scale) / scale


def percent_change(a: Column | str, b: Column | str) -> Column:
    """``(a - b) / b * 100`` when ``a`` is present and ``b > 0``, otherwise 0."""
    a, b = _col(a), _col(b)
    return F.when(a.isNotNull() & (b > 0), (a - b) / b * 100.0).otherwise(F.lit(0.0))


def stable_mean(c: Column | str, weight: Column | None = None) -> Column:
    """Mean of the non-null values, exactly the common value when they are all equal.

    ``weight`` says how many values each one stands for.

    Averaging many copies of one double drifts in the last bits; a day's
    weather repeats on every row of the day, so the exact value is kept.
    """
    c = _col(c)
    mean = F.avg(c) if weight is None else F.sum(c * weight) / F.sum(F.when(c.isNotNull(), weight))
    return F.when(F.min(c) == F.max(c), F.max(c)).otherwise(mean)
