"""Telemetry samples: first deliveries, lateness and per-group summaries.

A message may be delivered more than once (same ``sample_id``). Every rule
here is about a sample's first delivery, the one with the smallest
``received_ts``; ties fall to the row smallest in the remaining columns, so
the choice never depends on file order or partitioning. Picking it is a
``min`` of a struct per ``sample_id``: a partial aggregate on the map side,
then one shuffle on the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.functions import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    nan_to_null,
    utc_day,
    utc_day_start_micros,
    utc_hour_start_micros,
    utc_month,
)

SAMPLE_COLUMNS = [
    "sample_id", "sample_ts", "received_ts", "tenant_id", "region", "service_tier",
    "instance_id", "cpu_pct", "memory_pct", "requests",
]
SERIES = ["tenant_id", "region", "service_tier"]
DAILY_LATENESS_DAYS = 2
HOURLY_LATENESS_HOURS = 1


def first_deliveries(samples: DataFrame) -> DataFrame:
    """One row per ``sample_id``: its first delivery, NaN ``cpu_pct`` returned as null."""
    rest = [c for c in SAMPLE_COLUMNS if c not in ("sample_id", "received_ts")]
    clean = samples.withColumn("cpu_pct", nan_to_null("cpu_pct"))
    best = clean.groupBy("sample_id").agg(F.min(F.struct("received_ts", *rest)).alias("v"))
    return best.select("sample_id", *[F.col(f"v.{c}").alias(c) for c in SAMPLE_COLUMNS[1:]])


def within_day_lateness(days: int = DAILY_LATENESS_DAYS) -> Column:
    """True when ``received_ts`` is before the end of the UTC ``sample_ts`` day plus ``days``."""
    limit = utc_day_start_micros("sample_ts") + F.lit((1 + days) * MICROS_PER_DAY)
    return F.unix_micros("received_ts") < limit


def within_hour_lateness(hours: int = HOURLY_LATENESS_HOURS) -> Column:
    """True when ``received_ts`` is before the end of the sample's UTC hour plus ``hours``."""
    limit = utc_hour_start_micros("sample_ts") + F.lit((1 + hours) * MICROS_PER_HOUR)
    return F.unix_micros("received_ts") < limit


def daily_usage(counted: DataFrame) -> DataFrame:
    """Per series and UTC day: requests, samples, distinct instances, mean CPU and peak memory."""
    return counted.groupBy(*SERIES, utc_day("sample_ts").alias("date")).agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct("instance_id").alias("instances"),
        F.avg(nan_to_null("cpu_pct")).alias("cpu_avg"),
        F.max("memory_pct").alias("memory_max"),
    )


def hourly_utilization(counted: DataFrame) -> DataFrame:
    """Per region and UTC hour: samples, requests, mean CPU and peak memory."""
    start = F.timestamp_micros(utc_hour_start_micros("sample_ts"))
    return counted.groupBy("region", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum("requests").cast("bigint").alias("requests"),
        F.avg(nan_to_null("cpu_pct")).alias("cpu_avg"),
        F.max("memory_pct").alias("memory_max"),
    )


def delivery_report(samples: DataFrame, late_hours: int = 1, drop_days: int = DAILY_LATENESS_DAYS) -> DataFrame:
    """Deliveries, distinct samples, redeliveries, late and dropped samples per region and UTC day.

    The first aggregate reduces deliveries to one row per sample (partial on
    the map side); the second counts those per region and day.
    """
    per_sample = samples.groupBy("region", utc_day("sample_ts").alias("date"), "sample_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_ts").alias("first_received"),
        F.min_by("sample_ts", F.struct("received_ts", "sample_ts")).alias("sample_ts"),
    )
    first = F.unix_micros("first_received")
    late = first - F.unix_micros("sample_ts") > F.lit(late_hours * MICROS_PER_HOUR)
    dropped = first >= utc_day_start_micros("sample_ts") + F.lit((1 + drop_days) * MICROS_PER_DAY)
    return per_sample.groupBy("region", "date").agg(
        F.sum("deliveries").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("samples"),
        (F.sum("deliveries") - F.count(F.lit(1))).cast("bigint").alias("redeliveries"),
        F.count_if(late).alias("late_1h"),
        F.count_if(dropped).alias("dropped_2d"),
    )


def distinct_instances(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``instance_id`` per region and UTC month (HyperLogLog++ sketches).

    Sketches merge across tasks, so a region of any size costs one small
    partial state per task; repeated deliveries never raise an estimate.
    """
    return samples.groupBy("region", utc_month("sample_ts").alias("month")).agg(
        F.approx_count_distinct("instance_id", rsd).cast("bigint").alias("instances")
    )
