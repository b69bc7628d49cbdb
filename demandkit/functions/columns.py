"""Null-safe numeric expressions used by the feature jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so comparisons and aggregates skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def nan_to_null_all(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Apply ``nan_to_null`` to every floating column (or to ``cols``)."""
    names = set(cols) if cols is not None else None
    out = {
        f.name: nan_to_null(f.name)
        for f in df.schema.fields
        if isinstance(f.dataType, (DoubleType, FloatType)) and (names is None or f.name in names)
    }
    return df.withColumns(out) if out else df


def threshold_flag(c: Column | str, limit: float) -> Column:
    """1 when strictly above ``limit``; null (and NaN) gives 0."""
    c = _col(c)
    return F.when(~F.isnan(c) & (c > F.lit(limit)), 1).otherwise(0)


def joint_threshold_flag(a: Column | str, b: Column | str, limit_a: float, limit_b: float | None = None) -> Column:
    """1 when both columns are strictly above their limits; a null gives 0."""
    limit_b = limit_a if limit_b is None else limit_b
    a, b = _col(a), _col(b)
    return F.when((a > F.lit(limit_a)) & (b > F.lit(limit_b)), 1).otherwise(0)


def smoothed_ratio(num: Column | str, den: Column | str, offset: float = 1.0) -> Column:
    """``num / (den + offset)``; null when an input is null or the denominator is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double") + F.lit(float(offset)))


def sum_optional(df: DataFrame, cols: Iterable[str]) -> Column:
    """Sum of ``cols``: an absent column counts as 0, a null value propagates."""
    present = set(df.columns)
    terms = [F.col(c) if c in present else F.lit(0) for c in cols]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out
