"""Jobs over the capacity feed: current table, merges, inventory, calendar regularisation,
the design table and its folds, naive backtests and capacity reports."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.operators import capacity as CP
from demandkit.operators import planning as PL
from demandkit.operators import scoring as SC
from demandkit.plans.common import capacity_feed, current, current_series, log, write_table
from demandkit.plans.sql import CURRENT_CAPACITY_CTE
from demandkit.session import job_dir
from demandkit.sources import read_table

SERIES = CP.SERIES


def series_extract(spark: SparkSession, sf_dir: str, region: str = "core-1", service_tier: str = "Standard") -> DataFrame:
    """Current requests of every series in one region and service tier."""
    cur = current(spark, sf_dir)
    return cur.where((F.col("region") == region) & (F.col("service_tier") == service_tier)).select(
        "tenant_id", "date", "requests"
    )


def capacity_latest_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the current capacity table (latest version per series-day) and return it."""
    return write_table(current(spark, sf_dir), spark, "capacity_latest_merge", "capacity_current")


COMMIT_SCHEMA = "commit bigint, applied timestamp, parts map<string,string>"


def _last_commit(spark: SparkSession, commits: str) -> tuple[int, datetime | None, dict[str, str]]:
    """Number, progress and current parts of the last whole commit; a half-written one is not visible."""
    try:
        commits_read = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", True).parquet(commits)
        last = commits_read.orderBy(F.desc("commit")).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return (last["commit"], last["applied"], dict(last["parts"])) if last else (-1, None, {})


def incremental_merge(
    spark: SparkSession,
    feed: DataFrame,
    state_dir: str,
    batch_days: int = 30,
    stop_after: int | None = None,
    grain: str = "month",
) -> DataFrame:
    """Upsert ``feed`` into a current table in ``ingested_at`` batches of ``batch_days``.

    The current table is split into parts by ``grain`` of ``date`` (a month by
    default). A batch rewrites only the parts its rows fall in, as new
    versions in a folder of its own. Then a commit, one row written by Spark,
    names the folder of every part and the latest ``ingested_at`` applied.

    A run starts at that time, whatever batch length earlier runs had, and
    applies deliveries of that very moment again, as some may have come since.
    The upsert is idempotent (a row is replaced only by a greater version), so
    a batch that stopped at any point is simply done again. Deliveries are
    expected not to be older than those already applied. ``stop_after`` ends
    the run after that many batches. Returns the current table.
    """
    commits, versions = f"{state_dir}/commits", f"{state_dir}/versions"
    number, applied, parts = _last_commit(spark, commits)
    feed = feed.select(*CP.CAPACITY_COLUMNS)
    part = F.trunc("date", grain).cast("string")
    ingested = F.col("ingested_at")
    pending = feed if applied is None else feed.where(ingested >= F.lit(applied))
    done = 0
    while stop_after is None or done < stop_after:
        start = pending.agg(F.min("ingested_at")).first()[0]
        if start is None:
            break
        # A plain range on the delivery time, so that files and row groups outside it are skipped.
        batch = feed.where((ingested >= F.lit(start)) & (ingested < F.lit(start + timedelta(days=batch_days))))
        # One row per part: bounded by the calendar span, not by the feed size.
        touched = batch.groupBy(part.alias("part")).agg(F.max("ingested_at").alias("last")).collect()
        old = [f"{parts[r['part']]}/__part={r['part']}" for r in touched if r["part"] in parts]
        rows = spark.read.schema(feed.schema).parquet(*old).unionByName(batch) if old else batch
        folder = f"{versions}/{uuid.uuid4().hex}"
        CP.latest_versions(rows).withColumn("__part", part).write.partitionBy("__part").parquet(folder)
        number, applied = number + 1, max(r["last"] for r in touched)
        parts |= {r["part"]: folder for r in touched}
        spark.createDataFrame([(number, applied, parts)], COMMIT_SCHEMA).coalesce(1).write.parquet(f"{commits}/{uuid.uuid4().hex}")
        log.info("capacity merge: commit %d (%d parts)", number, len(touched))
        pending = feed.where(ingested > F.lit(applied))
        done += 1
    schema = CP.latest_versions(feed).schema
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/__part={p}" for p, folder in sorted(parts.items())])


def capacity_incremental_merge(spark: SparkSession, sf_dir: str, batch_days: int = 30, state_dir: str | None = None) -> DataFrame:
    """Apply the feed in ``ingested_at`` batches; returns the final table.

    With the same ``state_dir`` a later run resumes after the last commit; by default it starts anew.
    """
    state = state_dir or job_dir(spark, "capacity_incremental_merge")
    return incremental_merge(spark, capacity_feed(spark, sf_dir), state, batch_days)


def series_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First and last day, observed and missing days, null requests and versions per series."""
    return CP.series_inventory(capacity_feed(spark, sf_dir))


def capacity_gap_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every run of missing days inside each current series."""
    return CP.gap_runs(current(spark, sf_dir))


def daily_calendar_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per calendar day of every current series, inserted days marked."""
    return CP.calendar_fill(current_series(spark, sf_dir))


def interpolated(spark: SparkSession, sf_dir: str) -> DataFrame:
    return CP.interpolate_gaps(CP.calendar_fill(current_series(spark, sf_dir)))


def interpolate_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily series with missing values filled linearly in time."""
    return interpolated(spark, sf_dir)


def seasonal_decomposition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trend, weekly season and residual of every daily series, and how seasonal it is."""
    return PL.seasonal_decomposition(interpolated(spark, sf_dir))


def capacity_lag_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interpolated series with 30 daily lags of requests and calendar parts."""
    return CP.lag_matrix(interpolated(spark, sf_dir))


def design(spark: SparkSession, sf_dir: str) -> DataFrame:
    return CP.design_matrix(CP.lag_matrix(interpolated(spark, sf_dir)))


def design_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Complete lagged rows as a 36-feature array and a label."""
    return design(spark, sf_dir)


def initial_train_split(spark: SparkSession, sf_dir: str, train_ratio: float = 0.75) -> DataFrame:
    """The first three quarters of each series' design rows marked as training rows."""
    return CP.initial_train_split(design(spark, sf_dir), train_ratio)


def rolling_origin_folds(spark: SparkSession, sf_dir: str, train_ratio: float = 0.75, horizon: int = 7, step: int = 1) -> DataFrame:
    """Each origin and each of its test days, with no partial folds."""
    return CP.rolling_origin_folds(design(spark, sf_dir), train_ratio, horizon, step)


def fold_scaler_stats(spark: SparkSession, sf_dir: str, train_ratio: float = 0.75, horizon: int = 7, step: int = 1) -> DataFrame:
    """Per fold and feature, mean and population deviation over the fold's training rows."""
    return CP.fold_scaler_stats(design(spark, sf_dir), train_ratio, horizon, step)


def naive_backtest(spark: SparkSession, sf_dir: str, train_ratio: float = 0.75, horizon: int = 7, step: int = 1) -> DataFrame:
    """Last-value and seasonal-naive forecasts of every fold, scored on observed days."""
    return CP.naive_backtest(design(spark, sf_dir), train_ratio, horizon, step)


def naive_backtest_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The two naive forecasters ranked by pooled RMSE."""
    return SC.leaderboard(naive_backtest(spark, sf_dir)).select("model", "pairs", "mae", "rmse", "bias", "rank")


def region_capacity_headroom(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily requests and instances per region against the region's rated capacity."""
    daily = current(spark, sf_dir).groupBy("region", "date").agg(
        F.sum("requests").alias("requests"),
        F.sum("active_instances").cast("bigint").alias("instances"),
        F.count(F.lit(1)).alias("series"),
    )
    regions = read_table(spark, sf_dir, "cloud_regions").select("region", "geo", "capacity_units")
    return daily.join(regions, "region", "left").select(
        "region",
        "date",
        "requests",
        "instances",
        "series",
        "geo",
        "capacity_units",
        F.try_divide(F.col("instances").cast("double"), F.col("capacity_units").cast("double")).alias("utilization"),
    )


def tier_cost_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly instance hours and compute cost per tenant from daily instances and tier prices.

    Rows are first reduced per tenant, month and tier, so the price join sees
    one row per group rather than one per day.
    """
    per_tier = (
        current(spark, sf_dir)
        .groupBy("tenant_id", F.trunc("date", "month").alias("month"), "service_tier")
        .agg(
            F.sum("active_instances").alias("instances"),
            F.count_if(F.col("active_instances").isNull()).alias("null_instances"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    tiers = read_table(spark, sf_dir, "service_tiers").select("service_tier", "hourly_price_usd")
    priced = per_tier.join(tiers, "service_tier", "left")
    known = F.col("hourly_price_usd").isNotNull()
    return priced.groupBy("tenant_id", "month").agg(
        (F.sum("instances") * 24).cast("bigint").alias("instance_hours"),
        F.sum(F.when(known, F.col("instances") * 24 * F.col("hourly_price_usd"))).alias("cost_usd"),
        F.sum(F.when(known, F.col("null_instances")).otherwise(F.col("rows"))).cast("bigint").alias("unpriced_rows"),
    )


def tenant_segment_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly requests per tenant segment; unknown tenants and null segments form one group.

    Capacity rows are reduced per tenant and month before the tenant join, so
    the join sees one row per tenant-month.
    """
    per_tenant = current(spark, sf_dir).groupBy("tenant_id", F.trunc("date", "month").alias("month")).agg(
        F.sum("requests").alias("requests"),
        F.count(F.lit(1)).alias("days"),
    )
    tenants = read_table(spark, sf_dir, "tenants").select("tenant_id", "segment")
    joined = per_tenant.join(tenants, "tenant_id", "left")
    return joined.groupBy("segment", "month").agg(
        F.count_distinct("tenant_id").alias("tenants"),
        F.sum("requests").alias("requests"),
        F.sum("days").cast("bigint").alias("days"),
    )


SERIES_INVENTORY_SQL = "WITH" + CURRENT_CAPACITY_CTE + """
SELECT c.tenant_id, c.region, c.service_tier, min(date) AS first_date, max(date) AS last_date,
       count(*) AS days, CAST(date_diff('day', min(date), max(date)) + 1 - count(*) AS BIGINT) AS missing_days,
       count(*) FILTER (WHERE requests IS NULL) AS null_requests, any_value(v.versions) AS versions
FROM current_capacity c
JOIN (SELECT tenant_id, region, service_tier, count(*) AS versions FROM capacity_daily GROUP BY ALL) v
  USING (tenant_id, region, service_tier)
GROUP BY c.tenant_id, c.region, c.service_tier
"""

CAPACITY_GAP_REPORT_SQL = "WITH" + CURRENT_CAPACITY_CTE + """
SELECT tenant_id, region, service_tier, CAST(date + 1 AS DATE) AS gap_start, CAST(next_date - 1 AS DATE) AS gap_end,
       CAST(date_diff('day', date, next_date) - 1 AS INTEGER) AS gap_days
FROM (SELECT *, lead(date) OVER (PARTITION BY tenant_id, region, service_tier ORDER BY date) AS next_date
      FROM current_capacity)
WHERE date_diff('day', date, next_date) > 1
"""

CAPACITY_LATEST_MERGE_SQL = "WITH" + CURRENT_CAPACITY_CTE + """
SELECT tenant_id, region, service_tier, date, requests, cpu_pct, memory_pct, active_instances, ingested_at
FROM current_capacity
"""

REGION_CAPACITY_HEADROOM_SQL = "WITH" + CURRENT_CAPACITY_CTE + """
SELECT d.region, d.date, d.requests, d.instances, d.series, r.geo, r.capacity_units,
       CASE WHEN r.capacity_units IS NULL OR r.capacity_units = 0 THEN NULL
            ELSE d.instances / r.capacity_units END AS utilization
FROM (SELECT region, date, sum(requests) AS requests, CAST(sum(active_instances) AS BIGINT) AS instances,
             count(*) AS series
      FROM current_capacity GROUP BY region, date) d
LEFT JOIN cloud_regions r ON r.region = d.region
"""

TIER_COST_ESTIMATE_SQL = "WITH" + CURRENT_CAPACITY_CTE + """
SELECT c.tenant_id, CAST(date_trunc('month', c.date) AS DATE) AS month,
       CAST(24 * sum(c.active_instances) AS BIGINT) AS instance_hours,
       sum(c.active_instances * 24 * t.hourly_price_usd) AS cost_usd,
       count(*) FILTER (WHERE t.service_tier IS NULL OR c.active_instances IS NULL) AS unpriced_rows
FROM current_capacity c LEFT JOIN service_tiers t ON t.service_tier = c.service_tier
GROUP BY 1, 2
"""

TENANT_SEGMENT_DEMAND_SQL = "WITH" + CURRENT_CAPACITY_CTE + """
SELECT t.segment, CAST(date_trunc('month', c.date) AS DATE) AS month, count(DISTINCT c.tenant_id) AS tenants,
       sum(c.requests) AS requests, count(*) AS days
FROM current_capacity c LEFT JOIN tenants t ON t.tenant_id = c.tenant_id
GROUP BY 1, 2
"""
