"""Cleaning of the raw usage feed.

The raw feed carries exact duplicate rows, text dates in several layouts and
rare missing values. Cleaning collapses exact duplicates first (a partial
aggregate on every column, then one shuffle), then parses the date text
strictly; it never trims, folds case, imputes or removes outliers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from demandkit.functions import is_strict_date, nan_to_null_all, parse_date_lenient

USAGE_KEYS = ["tenant_id", "region", "product_category"]
USAGE_MEASURES = [
    "demand_units",
    "cpu_pct",
    "memory_pct",
    "active_instances",
    "avg_temperature_c",
    "marketing_spend_usd",
    "competitor_index",
]
USAGE_COLUMNS = ["tenant_id", "date", "region", "product_category", *USAGE_MEASURES]


def usage_series_order(date: str = "date") -> list[Column]:
    """Total order of rows within a usage series: date, then every measure, nulls first."""
    return [F.col(date).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in USAGE_MEASURES]


def usage_window(keys: Sequence[str] = USAGE_KEYS) -> Window:
    """Window over one usage series in series order."""
    return Window.partitionBy(*keys).orderBy(*usage_series_order())


def dedup_rows(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column (null equals null) to one."""
    return df.dropDuplicates()


def clean_usage_feed(raw: DataFrame, date: str = "date") -> DataFrame:
    """Exact duplicates collapsed, then the date text parsed; bad text gives a null date."""
    return dedup_rows(raw).withColumn(date, parse_date_lenient(date))


def clean_usage(raw: DataFrame, date: str = "date") -> DataFrame:
    """Cleaned usage rows whose date parsed: the input of every usage feature job.

    Floating measures are read with NaN as null, so flags and aggregates skip it.
    """
    out = clean_usage_feed(raw, date).where(F.col(date).isNotNull())
    return nan_to_null_all(out)


def date_format_audit(raw: DataFrame, date: str = "date") -> DataFrame:
    """Every raw date text a strict parse rejects, with the number of rows carrying it."""
    return (
        raw.where(~is_strict_date(date))
        .groupBy(F.col(date).alias("raw_date"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def quarantine_split(raw: DataFrame, date: str = "date", target: str = "demand_units") -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (valid, quarantined); the quarantine carries a ``reason``.

    The reason is the first rule that applies: ``bad_date``, then ``missing_demand``.
    """
    reason = (
        F.when(~is_strict_date(date), F.lit("bad_date"))
        .when(F.col(target).isNull(), F.lit("missing_demand"))
    )
    tagged = raw.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return valid, quarantined


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null (or NaN) in ``cols`` (default: every column)."""
    cols = list(cols) if cols is not None else df.columns
    return nan_to_null_all(df, cols).na.drop("any", subset=cols)


def select_numeric(df: DataFrame, target: str, exclude: Sequence[str] = ("index",)) -> DataFrame:
    """The target first, then the other numeric columns in table order, minus ``exclude``."""
    others = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and f.name != target and f.name not in exclude
    ]
    return df.select(target, *others)


def head_rows(df: DataFrame, order: Sequence[Column], n: int = 3, rank: str = "row_no") -> DataFrame:
    """The first ``n`` rows in ``order`` numbered 1..n (a top-k, not a full sort)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def order_index(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "row_index") -> DataFrame:
    """0-based position of each row within its series in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("int"))
