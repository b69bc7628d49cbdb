"""The usage feature set: calendar, history, utilisation, business and load features.

``feature_frame`` builds every feature of the model-ready table in one plan:
one window specification over each usage series (a single sort per series)
and one whole-table aggregate for the quantile thresholds, broadcast back as
a single row. Quantiles see every clean row; the scaler sees only complete
rows, so incomplete rows are dropped before scaling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions import (
    calendar_parts,
    joint_threshold_flag,
    smoothed_ratio,
    sum_optional,
    threshold_flag,
)
from demandkit.operators import stats
from demandkit.operators.cleaning import USAGE_KEYS, drop_incomplete, select_numeric, usage_window
from demandkit.operators.windows import growth_rate, lag_column, lagged_mean, rolling_mean, rolling_std

TARGET = "demand_units"
LAGS = (1, 7, 30)

# Quantile of each measure above which its spike flag is raised.
SPIKE_QUANTILES = {
    "cpu_spike": ("cpu_pct", 0.9),
    "memory_spike": ("memory_pct", 0.9),
    "high_marketing": ("marketing_spend_usd", 0.75),
    "service_stress": ("total_load", 0.85),
}
COMPETITOR_LIMIT = 0.8
UTILIZATION_LIMIT = 70
ROI_OFFSET = 1.0


def history_features(target: str, w: Window, lags: Sequence[int] = LAGS) -> dict[str, Column]:
    """Lags and lagged means for each k, then the trailing 7-row mean and deviation."""
    out: dict[str, Column] = {}
    for k in lags:
        out[f"demand_lag_{k}"] = lag_column(target, k, w)
        out[f"demand_mean_lag_{k}"] = lagged_mean(target, k, w)
    out["demand_rolling_mean_7"] = rolling_mean(target, 7, w)
    out["demand_rolling_std_7"] = rolling_std(target, 7, w)
    return out


def total_load(df: DataFrame) -> Column:
    """CPU plus memory; an absent column counts as 0, a null value propagates."""
    return sum_optional(df, ["cpu_pct", "memory_pct"])


def with_spike_flags(df: DataFrame, flags: dict[str, tuple[str, float]] | None = None) -> DataFrame:
    """Add a 0/1 flag per measure: strictly above the measure's whole-table quantile.

    The thresholds are one whole-table aggregate (a single row), applied as literals.
    """
    flags = {k: v for k, v in (flags or SPIKE_QUANTILES).items() if v[0] in df.columns}
    if not flags:
        return df
    specs = {f"thr__{name}": (F.col(col), q) for name, (col, q) in flags.items()}
    thresholds = stats.quantile_thresholds(df, specs)
    cols = {}
    for name, (col, _) in flags.items():
        thr = thresholds[f"thr__{name}"]
        above = F.col(col) > F.lit(float(thr)) if thr is not None else F.lit(False)
        cols[name] = F.when(above, 1).otherwise(0)
    return df.withColumns(cols)


def threshold_flags(df: DataFrame, competitor_limit: float = COMPETITOR_LIMIT, utilization_limit: float = UTILIZATION_LIMIT) -> DataFrame:
    """Competitor threat above a limit; high utilisation where CPU and memory both exceed one."""
    return df.withColumns(
        {
            "competitor_threat": threshold_flag("competitor_index", competitor_limit),
            "high_utilization": joint_threshold_flag("cpu_pct", "memory_pct", utilization_limit),
        }
    )


def marketing_roi(df: DataFrame, offset: float = ROI_OFFSET) -> DataFrame:
    """Demand per marketing dollar, smoothed by ``offset``; it contains the current target."""
    return df.withColumn("marketing_roi", smoothed_ratio(TARGET, "marketing_spend_usd", offset))


def optional_features(df: DataFrame, w: Window) -> DataFrame:
    """Add each utilisation and business feature group only when its inputs exist.

    Groups and inputs: CPU spike and trend (cpu_pct); memory spike and trend
    (memory_pct); instance trend (active_instances) and high utilisation
    (active_instances, cpu_pct and memory_pct); marketing return and high
    marketing (marketing_spend_usd); competitor threat (competitor_index);
    demand growth (the target); total load and service stress (always, with
    an absent CPU or memory column counting as 0).
    """
    have = set(df.columns)
    cols: dict[str, Column] = {}
    flags: dict[str, tuple[str, float]] = {}
    if "cpu_pct" in have:
        flags["cpu_spike"] = SPIKE_QUANTILES["cpu_spike"]
        cols["cpu_trend"] = rolling_mean("cpu_pct", 3, w)
    if "memory_pct" in have:
        flags["memory_spike"] = SPIKE_QUANTILES["memory_spike"]
        cols["memory_trend"] = rolling_mean("memory_pct", 3, w)
    if "active_instances" in have:
        cols["instances_trend"] = rolling_mean("active_instances", 7, w)
        if {"cpu_pct", "memory_pct"} <= have:
            cols["high_utilization"] = joint_threshold_flag("cpu_pct", "memory_pct", UTILIZATION_LIMIT)
    if "marketing_spend_usd" in have:
        cols["marketing_roi"] = smoothed_ratio(TARGET, "marketing_spend_usd", ROI_OFFSET)
        flags["high_marketing"] = SPIKE_QUANTILES["high_marketing"]
    if "competitor_index" in have:
        cols["competitor_threat"] = threshold_flag("competitor_index", COMPETITOR_LIMIT)
    if TARGET in have:
        cols["demand_growth"] = growth_rate(TARGET, w)
    cols["total_load"] = total_load(df)
    flags["service_stress"] = SPIKE_QUANTILES["service_stress"]
    out = df.withColumns(cols)
    out = with_spike_flags(out, flags)
    order = [
        "cpu_spike", "cpu_trend", "memory_spike", "memory_trend", "instances_trend", "high_utilization",
        "marketing_roi", "high_marketing", "competitor_threat", "demand_growth", "total_load", "service_stress",
    ]
    added = [c for c in order if c in out.columns and c not in have]
    return out.select(*df.columns, *added)


def feature_frame(clean: DataFrame, keys: Sequence[str] = USAGE_KEYS) -> DataFrame:
    """Clean usage with all 31 derived columns, before pruning and scaling."""
    w = usage_window(keys)
    out = calendar_parts(clean, "date")
    out = out.withColumns(history_features(TARGET, w))
    return optional_features(out, w)


def complete_features(clean: DataFrame, keys: Sequence[str] = USAGE_KEYS) -> DataFrame:
    """The target, then the 37 numeric features, unscaled, of the rows that have them all."""
    return drop_incomplete(select_numeric(feature_frame(clean, keys), TARGET, exclude=("index", "tenant_id")))


def standardized_features(complete: DataFrame) -> DataFrame:
    """The model-ready table: the target as it is and every feature standardised.

    ``complete`` is read twice, for the statistics and for the rows, so it should be a stored table.
    """
    return stats.standardize(complete, [c for c in complete.columns if c != TARGET])
