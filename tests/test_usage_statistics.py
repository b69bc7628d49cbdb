"""Profiles, previews, optional features, correlations and estimates against pandas and exact values."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from demandkit.operators import cleaning as C
from demandkit.operators import features as FE
from demandkit.operators import stats as S
from demandkit.plans import forecasts, telemetry, usage

KEYS = C.USAGE_KEYS
ORDER = [*KEYS, "date", *C.USAGE_MEASURES]


@pytest.fixture(scope="module")
def cleaned(spark, small_dir):
    table = usage.clean(spark, small_dir).toPandas()
    return table.sort_values(ORDER, na_position="first").reset_index(drop=True)


def test_table_profile(spark, small_dir):
    raw = pd.read_parquet(f"{small_dir}/usage_raw.parquet")
    got = usage.table_profile(spark, small_dir).orderBy("position").collect()
    assert [(r.column_name, r.rows, r.columns, r.nulls) for r in got] == [(c, len(raw), raw.shape[1], raw[c].isna().sum()) for c in raw]


def test_first_rows_preview(spark, small_dir):
    table = usage.cleaned_usage(spark, small_dir).toPandas()
    want = table.sort_values(["date", *KEYS]).iloc[:3]
    got = usage.first_rows_preview(spark, small_dir).orderBy("row_no").toPandas()
    assert list(got["row_no"]) == [1, 2, 3] and list(got["date"]) == list(want["date"])
    assert got[KEYS].to_numpy().tolist() == want[KEYS].to_numpy().tolist()


def test_trailing_means(spark, small_dir, cleaned):
    got = usage.rolling_trends(spark, small_dir).toPandas().sort_values([*KEYS, "row_index"]).reset_index(drop=True)
    for name, (column, rows) in {"demand_rolling_mean_7": ("demand_units", 7), "cpu_trend": ("cpu_pct", 3), "memory_trend": ("memory_pct", 3), "instances_trend": ("active_instances", 7)}.items():
        want = cleaned.groupby(KEYS, sort=False)[column].transform(lambda x: x.astype(float).rolling(rows, min_periods=rows).mean())
        np.testing.assert_allclose(got[name].astype(float), want)


def test_optional_groups_follow_their_inputs(spark, small_dir):
    rows = usage.clean(spark, small_dir)
    by_day = Window.partitionBy(*KEYS).orderBy("date")
    added = lambda df: set(FE.optional_features(df, by_day).columns) - set(df.columns)
    everything = added(rows)
    assert added(rows.drop("cpu_pct")) == everything - {"cpu_spike", "cpu_trend", "high_utilization"}
    assert added(rows.drop("marketing_spend_usd", "competitor_index")) == everything - {"marketing_roi", "high_marketing", "competitor_threat"}


def test_feature_table_is_standardised(spark, small_dir):
    table = usage.build_feature_table(spark, small_dir).toPandas().astype(float)
    features = table.drop(columns="demand_units")
    assert table.columns[0] == "demand_units" and features.shape[1] == 37 and not table.isna().any().any()
    np.testing.assert_allclose(features.mean(), 0, atol=1e-9)
    spread = features.std(ddof=0)
    assert all(abs(s - 1) < 1e-9 or s == 0 for s in spread)


def test_correlations_and_regressions(spark, small_dir, cleaned):
    complete = cleaned.dropna()[C.USAGE_MEASURES].astype(float)
    got = usage.usage_correlation_matrix(spark, small_dir).toPandas().pivot(index="col_a", columns="col_b", values="corr")
    np.testing.assert_allclose(got.loc[C.USAGE_MEASURES, C.USAGE_MEASURES], complete.corr(), atol=1e-9)
    for r in usage.metric_impact_regression(spark, small_dir).collect():
        both = cleaned[["demand_units", r.metric]].dropna().astype(float)
        slope, intercept = np.polyfit(both[r.metric], both["demand_units"], 1)
        assert (r.n, r.slope, r.intercept) == (len(both), pytest.approx(slope), pytest.approx(intercept))
        assert r["corr"] == pytest.approx(both.corr().iloc[0, 1])


def test_top_correlations_break_ties_by_name(spark):
    df = spark.createDataFrame([(i, -i, 2 * i, 5, i % 3) for i in range(9)], "y int, b int, a int, constant int, c int")
    got = [(r["rank"], r.feature) for r in S.top_correlations(df, "y", ["b", "a", "constant", "c"], 4).collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, "constant")]


def test_estimates_stay_within_their_error(spark, small_dir, cleaned):
    names = {f.name for f in usage.approx_usage_quantiles(spark, small_dir).schema}
    exact = {tuple(r[c] for c in r.asDict() if not isinstance(r[c], float) or c in ("q", "quantile")): r for r in usage.usage_quantiles(spark, small_dir).collect()}
    assert names and len(exact) == usage.approx_usage_quantiles(spark, small_dir).count()
    samples = pd.read_parquet(f"{small_dir}/usage_samples.parquet")
    want = samples.groupby(["region", samples["sample_ts"].dt.strftime("%Y-%m-01")])["instance_id"].nunique()
    got = telemetry.approx_distinct_instances(spark, small_dir).collect()
    assert len(got) == len(want)
    assert all(abs(r.instances - want[r.region, str(r.month)]) <= max(1, 0.05 * want[r.region, str(r.month)]) for r in got)


def test_each_broken_rule_of_a_submission_is_reported(spark, small_dir):
    got = forecasts.forecast_submission_check(spark, small_dir)
    points = pd.read_parquet(f"{small_dir}/forecast_points.parquet")
    by_rule = {rule: set(rows["forecast_id"]) for rule, rows in got.toPandas().groupby("rule")}
    assert by_rule.get("missing_pred", set()) == set(points[points["y_pred"].isna()]["forecast_id"])
    assert by_rule.get("negative_pred", set()) == set(points[points["y_pred"] < 0]["forecast_id"])
    key = ["tenant_id", "region", "service_tier", "model", "origin_date", "horizon"]
    newest = points.sort_values(["submitted_at", "forecast_id"]).drop_duplicates(key, keep="last")
    assert by_rule.get("superseded", set()) == set(points["forecast_id"]) - set(newest["forecast_id"])
    late = points["submitted_at"].dt.tz_localize(None) >= pd.to_datetime(points["origin_date"])
    assert by_rule.get("late_submission", set()) == set(points[late]["forecast_id"])
    assert got.where(F.col("rule") == "horizon_range").count() == (~points["horizon"].between(1, 7)).sum()
