"""Summary tables behind the usage charts: trend, distribution, regional and marketing views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.functions import smoothed_ratio
from demandkit.operators import stats


def demand_summary(df: DataFrame, by: Sequence, target: str = "demand_units") -> DataFrame:
    """Rows, total and mean of the target per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(target).alias("total_demand"),
        F.avg(target).alias("mean_demand"),
    )


def demand_trend(df: DataFrame, date: str = "date", target: str = "demand_units", grain: str = "month") -> DataFrame:
    """Rows, total and mean demand per calendar period (first day of the period)."""
    return demand_summary(df, [F.trunc(date, grain).alias(grain)], target)


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins between the minimum and maximum.

    Bin of x is floor((x - lo) / w) + 1 capped at ``bins``; every value goes
    to bin 1 when all values are equal. Empty bins are listed with 0 rows.
    """
    spark: SparkSession = df.sparkSession
    bounds = df.agg(F.min(col).cast("double").alias("lo"), F.max(col).cast("double").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    x = F.col(col).cast("double")
    binned = (
        df.where(F.col(col).isNotNull())
        .crossJoin(F.broadcast(bounds))
        .select(
            F.when(F.col("hi") == F.col("lo"), F.lit(1))
            .otherwise(F.least(F.floor((x - F.col("lo")) / width).cast("int") + 1, F.lit(bins)))
            .alias("bin")
        )
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    return (
        grid.join(F.broadcast(binned), "bin", "left")
        .select(
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
            (F.col("lo") + F.col("bin") * width).alias("upper"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )


def roi_summary(df: DataFrame, by: Sequence[str], spend: str = "marketing_spend_usd", target: str = "demand_units", offset: float = 1.0) -> DataFrame:
    """Total spend, total demand and mean marketing return per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(spend).alias("total_spend"),
        F.sum(target).alias("total_demand"),
        F.avg(smoothed_ratio(target, spend, offset)).alias("mean_roi"),
    )


def tukey_filter(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Rows whose ``col`` lies within the Tukey fences [q1 - k IQR, q3 + k IQR]; nulls are kept.

    The quartiles are exact whole-table quantiles, applied as literals.
    """
    q = stats.quantile_thresholds(df, {"q1": (F.col(col), 0.25), "q3": (F.col(col), 0.75)})
    if q["q1"] is None:
        return df
    iqr = q["q3"] - q["q1"]
    lo, hi = q["q1"] - k * iqr, q["q3"] + k * iqr
    return df.where(F.col(col).isNull() | F.col(col).between(F.lit(lo), F.lit(hi)))
