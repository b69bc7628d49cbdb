"""Per-series window features: lags, lagged and trailing means, deviations, growth.

All features of one job share a single ``Window`` specification, so Spark
sorts each series once (one shuffle on the series keys) and evaluates every
frame in the same pass. Frames count rows, not days. A frame statistic is
null unless every row of the frame exists and holds a value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def lag_column(col: str, k: int, w: Window) -> Column:
    """The value ``k`` rows earlier in the window order."""
    return F.lag(F.col(col), k).over(w)


def _guarded(stat: Column, col: str, w: Window, lo: int, hi: int) -> Column:
    frame = w.rowsBetween(lo, hi)
    size = hi - lo + 1
    return F.when(F.count(F.col(col)).over(frame) == size, stat.over(frame))


def lagged_mean(col: str, k: int, w: Window) -> Column:
    """Mean of the ``k`` rows before the current one, excluding it."""
    return _guarded(F.avg(F.col(col)), col, w, -k, -1)


def rolling_mean(col: str, k: int, w: Window) -> Column:
    """Trailing mean of ``k`` rows including the current one."""
    return _guarded(F.avg(F.col(col)), col, w, 1 - k, 0)


def rolling_std(col: str, k: int, w: Window) -> Column:
    """Trailing sample standard deviation of ``k`` rows including the current one."""
    return _guarded(F.stddev_samp(F.col(col)), col, w, 1 - k, 0)


def carried_forward(col: str, w: Window) -> Column:
    """The last non-null value up to and including the current row."""
    return F.last(F.col(col), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))


def growth_from(x: Column, prev: Column) -> Column:
    """``x / prev - 1``; 0 when either is null or both are 0; null when only ``prev`` is 0."""
    return (
        F.when(x.isNull() | prev.isNull(), F.lit(0.0))
        .when((prev == 0) & (x == 0), F.lit(0.0))
        .when(prev == 0, F.lit(None).cast("double"))
        .otherwise(x.cast("double") / prev.cast("double") - F.lit(1.0))
    )


def growth_rate(col: str, w: Window) -> Column:
    """Row-to-row growth after carrying the last known value forward; 0 on the first row."""
    x = carried_forward(col, w)
    return growth_from(x, F.lag(x, 1).over(w))


def lag_columns(col: str, lags: Iterable[int], w: Window, name: str = "{col}_lag_{k}") -> dict[str, Column]:
    """One lag column per ``k`` in ``lags``."""
    return {name.format(col=col, k=k): lag_column(col, k, w) for k in lags}
