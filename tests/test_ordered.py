"""Whole-table row-order features equal one global window, at any bucket size."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from demandkit.operators.ordered import whole_table_features, with_global_index
from demandkit.operators.windows import growth_rate, lag_column, lagged_mean, rolling_mean, rolling_std


def _brute(indexed, trends):
    w = Window.orderBy("row_index")
    cols = {}
    for k in (1, 7, 30):
        cols[f"demand_lag_{k}"] = lag_column("demand_units", k, w)
        cols[f"demand_mean_lag_{k}"] = lagged_mean("demand_units", k, w)
    cols["demand_rolling_mean_7"] = rolling_mean("demand_units", 7, w)
    cols["demand_rolling_std_7"] = rolling_std("demand_units", 7, w)
    for name, (col, k) in trends.items():
        cols[name] = rolling_mean(col, k, w)
    cols["demand_growth"] = growth_rate("demand_units", w)
    return indexed.withColumns(cols)


def _rows(spark):
    # Made-up rows: repeated days, null demand runs longer than a bucket, zeros.
    values = [10, None, 20, 0, 0, 5] + [None] * 45 + [7, 3, None, 9] + list(range(60))
    rows = [(i // 3, i % 3, v, (i * 7) % 11) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "day int, tenant int, demand_units bigint, cpu bigint")


@pytest.mark.parametrize("bucket_rows", [30, 31, 47, 1000])
def test_bucketed_features_equal_one_window(spark, bucket_rows):
    trends = {"cpu_trend": ("cpu", 3)}
    indexed = with_global_index(_rows(spark), [F.col("day"), F.col("tenant")]).cache()
    fast = whole_table_features(indexed, "demand_units", trends=trends, bucket_rows=bucket_rows)
    slow = _brute(indexed, trends).select(*fast.columns)
    assert fast.count() == indexed.count()
    assert fast.exceptAll(slow).count() == 0
    assert slow.exceptAll(fast).count() == 0


def test_global_index_is_contiguous_and_ordered(spark):
    indexed = with_global_index(_rows(spark).repartition(7), [F.col("day"), F.col("tenant")]).collect()
    got = sorted((r.row_index, r.day, r.tenant) for r in indexed)
    assert [g[0] for g in got] == list(range(len(got)))
    assert [g[1:] for g in got] == sorted(g[1:] for g in got)


def test_growth_follows_carried_forward_demand(spark):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([10, None, 20, 0, 0, 5])], "day int, demand_units bigint")
    indexed = with_global_index(rows, [F.col("day")])
    out = whole_table_features(indexed, "demand_units", bucket_rows=30).orderBy("row_index").collect()
    assert [r.demand_growth for r in out] == [0.0, 0.0, 1.0, -1.0, 0.0, None]
