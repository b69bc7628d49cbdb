"""Jobs agree with DuckDB statements of what they return, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from demandkit.plans import capacity, forecasts, telemetry, usage
from tests.sql_agreement import assert_same, run_sql

CASES = {
    "date_format_audit": (usage.date_format_audit, usage.DATE_FORMAT_AUDIT_SQL),
    "monthly_demand_trend": (usage.monthly_demand_trend, usage.MONTHLY_DEMAND_TREND_SQL),
    "demand_by_region": (usage.demand_by_region, usage.DEMAND_BY_REGION_SQL),
    "demand_lags": (usage.demand_lags, usage.DEMAND_LAGS_SQL),
    "demand_histogram": (usage.demand_histogram, usage.DEMAND_HISTOGRAM_SQL),
    "complete_rows": (usage.complete_rows, usage.COMPLETE_ROWS_SQL),
    "numeric_projection": (usage.numeric_projection, usage.NUMERIC_PROJECTION_SQL),
    "series_row_index": (usage.series_row_index, usage.SERIES_ROW_INDEX_SQL),
    "tukey_outlier_filter": (usage.tukey_outlier_filter, usage.TUKEY_OUTLIER_FILTER_SQL),
    "demand_rolling_std": (usage.demand_rolling_std, usage.DEMAND_ROLLING_STD_SQL),
    "marketing_roi": (usage.marketing_roi, usage.MARKETING_ROI_SQL),
    "threshold_flags": (usage.threshold_flags, usage.THRESHOLD_FLAGS_SQL),
    "clean_usage_feed": (usage.clean_usage_feed, usage.CLEAN_USAGE_FEED_SQL),
    "demand_lagged_means": (usage.demand_lagged_means, usage.DEMAND_LAGGED_MEANS_SQL),
    "marketing_roi_summary": (usage.marketing_roi_summary, usage.MARKETING_ROI_SUMMARY_SQL),
    "calendar_features": (usage.calendar_features, usage.CALENDAR_FEATURES_SQL),
    "usage_quantiles": (usage.usage_quantiles, usage.USAGE_QUANTILES_SQL),
    "standardize_features": (usage.standardize_features, usage.STANDARDIZE_FEATURES_SQL),
    "quantile_spike_flags": (usage.quantile_spike_flags, usage.QUANTILE_SPIKE_FLAGS_SQL),
    "series_inventory": (capacity.series_inventory, capacity.SERIES_INVENTORY_SQL),
    "capacity_gap_report": (capacity.capacity_gap_report, capacity.CAPACITY_GAP_REPORT_SQL),
    "capacity_latest_merge": (capacity.capacity_latest_merge, capacity.CAPACITY_LATEST_MERGE_SQL),
    "capacity_incremental_merge": (capacity.capacity_incremental_merge, capacity.CAPACITY_LATEST_MERGE_SQL),
    "region_capacity_headroom": (capacity.region_capacity_headroom, capacity.REGION_CAPACITY_HEADROOM_SQL),
    "tier_cost_estimate": (capacity.tier_cost_estimate, capacity.TIER_COST_ESTIMATE_SQL),
    "tenant_segment_demand": (capacity.tenant_segment_demand, capacity.TENANT_SEGMENT_DEMAND_SQL),
    "forecast_actual_pairs": (forecasts.forecast_actual_pairs, forecasts.FORECAST_ACTUAL_PAIRS_SQL),
    "error_by_horizon": (forecasts.error_by_horizon, forecasts.ERROR_BY_HORIZON_SQL),
    "leaderboard_by_region": (forecasts.leaderboard_by_region, forecasts.LEADERBOARD_BY_REGION_SQL),
    "score_forecast_submissions": (forecasts.score_forecast_submissions, forecasts.SCORE_FORECAST_SUBMISSIONS_SQL),
    "forecast_value_added": (forecasts.forecast_value_added, forecasts.FORECAST_VALUE_ADDED_SQL),
    "forecast_intervals": (forecasts.forecast_intervals, forecasts.FORECAST_INTERVALS_SQL),
    "point_in_time_history": (forecasts.point_in_time_history, forecasts.POINT_IN_TIME_HISTORY_SQL),
    "late_sample_report": (telemetry.late_sample_report, telemetry.LATE_SAMPLE_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, data_root, folder, name):
    job, sql = CASES[name]
    sf_dir = os.path.join(data_root, folder)
    if not os.path.isdir(sf_dir):
        pytest.skip(f"no {folder} tables")
    assert_same(job(spark, sf_dir), run_sql(sql, sf_dir))
