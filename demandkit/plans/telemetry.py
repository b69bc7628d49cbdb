"""Jobs over the telemetry samples: batch reports and the three streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandkit.operators import telemetry as T
from demandkit.session import job_dir, table_path
from demandkit.sources import read_table
from demandkit.streaming import samples as S


def _paths(spark: SparkSession, job: str, state_dir: str | None) -> S.StreamPaths:
    """Where the stream keeps its progress. With the same ``state_dir`` a later run resumes; by default it starts anew."""
    return S.StreamPaths.below(state_dir or job_dir(spark, job))


def approx_distinct_instances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct reporting instances per region and month."""
    return T.distinct_instances(read_table(spark, sf_dir, "usage_samples"))


def late_sample_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deliveries, redeliveries and late arrivals per region and day."""
    return T.delivery_report(read_table(spark, sf_dir, "usage_samples"))


def samples_dedup_stream(spark: SparkSession, sf_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the samples into one row per sample_id, its first delivery."""
    return S.dedup_samples(spark, table_path(sf_dir, "usage_samples"), _paths(spark, "samples_dedup_stream", state_dir))


def samples_daily_stream(spark: SparkSession, sf_dir: str, lateness_days: int = 2, state_dir: str | None = None) -> DataFrame:
    """Stream the samples into daily usage per series within a two-day lateness."""
    return S.daily_samples(
        spark, table_path(sf_dir, "usage_samples"), _paths(spark, "samples_daily_stream", state_dir), lateness_days
    )


def hourly_utilization_stream(spark: SparkSession, sf_dir: str, lateness_hours: int = 1, state_dir: str | None = None) -> DataFrame:
    """Stream the samples into hourly per-region utilisation within a one-hour lateness."""
    return S.hourly_samples(
        spark, table_path(sf_dir, "usage_samples"), _paths(spark, "hourly_utilization_stream", state_dir), lateness_hours
    )


LATE_SAMPLE_REPORT_SQL = """
WITH firsts AS (
    SELECT region, CAST(sample_ts AS DATE) AS day, sample_id, min(sample_ts) AS sample_ts,
           min(received_ts) AS first_received, count(*) AS copies
    FROM usage_samples GROUP BY region, day, sample_id
)
SELECT region, day AS date, CAST(sum(copies) AS BIGINT) AS deliveries, count(*) AS samples,
       CAST(sum(copies) - count(*) AS BIGINT) AS redeliveries,
       count(*) FILTER (WHERE first_received > sample_ts + INTERVAL 1 HOUR) AS late_1h,
       count(*) FILTER (WHERE first_received >= CAST(CAST(sample_ts AS DATE) AS TIMESTAMP) + INTERVAL 3 DAY) AS dropped_2d
FROM firsts GROUP BY 1, 2
"""
