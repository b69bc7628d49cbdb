"""Jobs that validate and score forecasts submitted by planning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandkit.operators import planning as PL
from demandkit.operators import scoring as SC
from demandkit.plans.common import capacity_feed, current, write_table
from demandkit.plans.sql import FORECAST_PAIRS_CTE
from demandkit.sources import read_table


def submissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "forecast_points")


def forecast_actual_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each latest submitted forecast with the current actual of its series and target day."""
    return SC.forecast_actual_pairs(submissions(spark, sf_dir), current(spark, sf_dir))


def error_by_horizon(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pooled MAE, RMSE and bias of each model at each horizon."""
    pairs = forecast_actual_pairs(spark, sf_dir)
    return SC.error_table(pairs, ["model", "horizon"]).select("model", "horizon", "pairs", "mae", "rmse", "bias")


def leaderboard_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Models ranked by pooled RMSE within each region."""
    pairs = forecast_actual_pairs(spark, sf_dir)
    return SC.leaderboard(pairs, within=["region"]).select("region", "model", "pairs", "mae", "rmse", "bias", "rank")


def score_forecast_submissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pooled MAE, RMSE, bias and SMAPE per model, ranked by RMSE; the leaderboard is written."""
    board = SC.leaderboard(forecast_actual_pairs(spark, sf_dir), smape=True)
    board = board.select("model", "pairs", "mae", "rmse", "bias", "smape", "rank")
    return write_table(board, spark, "score_forecast_submissions", "forecast_leaderboard")


def forecast_value_added(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each series and model, its error against that of repeating the value of a week earlier."""
    return SC.forecast_value_added(submissions(spark, sf_dir), current(spark, sf_dir))


def forecast_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A 90% range for every latest forecast, from the model's earlier errors, and whether the actual fell inside."""
    return SC.forecast_intervals(submissions(spark, sf_dir), current(spark, sf_dir))


def point_in_time_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 30 days before every forecast origin as they were known then, and what later deliveries changed."""
    return PL.point_in_time_history(submissions(spark, sf_dir), capacity_feed(spark, sf_dir))


def forecast_submission_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every (forecast_id, rule) a submitted row breaks; the violations table is written."""
    violations = SC.submission_violations(submissions(spark, sf_dir), capacity_feed(spark, sf_dir))
    return write_table(violations, spark, "forecast_submission_check", "forecast_violations")


FORECAST_ACTUAL_PAIRS_SQL = "WITH" + FORECAST_PAIRS_CTE + """
SELECT * FROM pairs
"""

ERROR_BY_HORIZON_SQL = "WITH" + FORECAST_PAIRS_CTE + """
SELECT model, horizon, count(*) AS pairs, avg(abs(y_pred - y_true)) AS mae,
       sqrt(avg((y_pred - y_true) * (y_pred - y_true))) AS rmse, avg(y_pred - y_true) AS bias
FROM known GROUP BY model, horizon
"""

LEADERBOARD_BY_REGION_SQL = "WITH" + FORECAST_PAIRS_CTE + """
SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY rmse, model) AS INTEGER) AS rank
FROM (SELECT region, model, count(*) AS pairs, avg(abs(y_pred - y_true)) AS mae,
             sqrt(avg((y_pred - y_true) * (y_pred - y_true))) AS rmse, avg(y_pred - y_true) AS bias
      FROM known GROUP BY region, model)
"""

SCORE_FORECAST_SUBMISSIONS_SQL = "WITH" + FORECAST_PAIRS_CTE + """
SELECT *, CAST(row_number() OVER (ORDER BY rmse, model) AS INTEGER) AS rank
FROM (SELECT model, count(*) AS pairs, avg(abs(y_pred - y_true)) AS mae,
             sqrt(avg((y_pred - y_true) * (y_pred - y_true))) AS rmse, avg(y_pred - y_true) AS bias,
             100 * avg(CASE WHEN abs(y_pred) + abs(y_true) = 0 THEN 0
                            ELSE 2 * abs(y_pred - y_true) / (abs(y_pred) + abs(y_true)) END) AS smape
      FROM known GROUP BY model)
"""

FORECAST_VALUE_ADDED_SQL = "WITH" + FORECAST_PAIRS_CTE + """
, compared AS (
    SELECT k.*, abs(k.y_pred - k.y_true) AS error, abs(c.requests - k.y_true) AS naive_error
    FROM known k
    JOIN current_capacity c ON c.tenant_id = k.tenant_id AND c.region = k.region AND c.service_tier = k.service_tier
                           AND c.date = k.target_date - 7
    WHERE c.requests IS NOT NULL AND c.date < k.origin_date
)
SELECT tenant_id, region, service_tier, model, count(*) AS pairs, avg(error) AS mae, avg(naive_error) AS naive_mae,
       CASE WHEN avg(naive_error) <> 0 THEN 1 - avg(error) / avg(naive_error) END AS skill,
       count(*) FILTER (WHERE error < naive_error) AS wins
FROM compared GROUP BY ALL
"""

FORECAST_INTERVALS_SQL = "WITH" + FORECAST_PAIRS_CTE + """
, made AS (
    SELECT l.tenant_id, l.region, l.service_tier, l.model, l.origin_date, CAST(l.horizon AS INTEGER) AS horizon,
           l.target_date, l.y_pred, c.requests AS y_true
    FROM latest l
    LEFT JOIN current_capacity c ON c.tenant_id = l.tenant_id AND c.region = l.region
                                AND c.service_tier = l.service_tier AND c.date = l.target_date
    WHERE l.y_pred IS NOT NULL AND NOT isnan(l.y_pred)
), ranged AS (
    SELECT m.tenant_id, m.region, m.service_tier, m.model, m.origin_date, m.horizon, m.target_date, m.y_pred, m.y_true,
           count(h.y_true) AS history_rows,
           quantile_cont(h.y_true - h.y_pred, 0.05) AS low, quantile_cont(h.y_true - h.y_pred, 0.95) AS high
    FROM made m
    LEFT JOIN known h ON h.tenant_id = m.tenant_id AND h.region = m.region AND h.service_tier = m.service_tier
                     AND h.model = m.model AND h.horizon = m.horizon AND h.target_date < m.origin_date
    GROUP BY ALL
), bounded AS (
    SELECT * EXCLUDE (low, high), CASE WHEN history_rows >= 20 THEN round(y_pred + low, 6) END AS lower,
           CASE WHEN history_rows >= 20 THEN round(y_pred + high, 6) END AS upper
    FROM ranged
)
SELECT *, CAST(y_true BETWEEN lower AND upper AS INTEGER) AS covered FROM bounded
"""

POINT_IN_TIME_HISTORY_SQL = """
WITH origins AS (SELECT DISTINCT tenant_id, region, service_tier, origin_date FROM forecast_points),
versions AS (
    SELECT o.*, f.date, f.ingested_at, CASE WHEN isnan(f.requests) THEN NULL ELSE f.requests END AS requests,
           f.ingested_at < CAST(o.origin_date AS TIMESTAMP) AS in_time
    FROM origins o
    JOIN capacity_daily f ON f.tenant_id = o.tenant_id AND f.region = o.region AND f.service_tier = o.service_tier
                         AND f.date >= o.origin_date - 30 AND f.date < o.origin_date
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, region, service_tier, origin_date, date
                                 ORDER BY ingested_at DESC, requests DESC NULLS LAST) AS overall,
           row_number() OVER (PARTITION BY tenant_id, region, service_tier, origin_date, date, in_time
                              ORDER BY ingested_at DESC, requests DESC NULLS LAST) AS within
    FROM versions
), days AS (
    SELECT tenant_id, region, service_tier, origin_date, date, bool_or(in_time) AS known,
           max(requests) FILTER (WHERE in_time AND within = 1) AS requests,
           max(requests) FILTER (WHERE overall = 1) AS final
    FROM ranked GROUP BY ALL
)
SELECT o.tenant_id, o.region, o.service_tier, o.origin_date, CAST(count(*) FILTER (WHERE known) AS INTEGER) AS known_days,
       max(d.date) FILTER (WHERE requests IS NOT NULL) AS last_date, arg_max(requests, d.date) FILTER (WHERE requests IS NOT NULL) AS last_requests,
       avg(requests) FILTER (WHERE d.date >= o.origin_date - 7) AS mean_7, avg(requests) AS mean_30,
       CAST(count(*) FILTER (WHERE NOT known) AS INTEGER) AS late_days,
       CAST(count(*) FILTER (WHERE known AND requests IS DISTINCT FROM final) AS INTEGER) AS revised_days
FROM origins o LEFT JOIN days d USING (tenant_id, region, service_tier, origin_date)
GROUP BY o.tenant_id, o.region, o.service_tier, o.origin_date
"""
