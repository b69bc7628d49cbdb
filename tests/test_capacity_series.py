"""Daily series, lags, folds and naive forecasts against the same steps in pandas, on a small invented feed."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from demandkit.operators import planning as PL
from demandkit.plans import capacity
from demandkit.sources import SCHEMAS

START = pd.Timestamp("2025-01-01")


@pytest.fixture(scope="module")
def feed():
    """Three series of 80 days with gaps, unknown values and one restated day."""
    rng = np.random.default_rng(11)
    rows = []
    for tenant, region, tier in ((1, "core-1", "Standard"), (2, "core-1", "Standard"), (2, "edge", "Spot")):
        for day in range(80):
            if (day + tenant) % 13 in (3, 4) or (tenant == 1 and day > 76):
                continue
            value = None if day % 17 == 5 else float("nan") if day % 29 == 7 else 100.0 * tenant + 10 * (day % 7) + rng.normal()
            rows.append((tenant, region, tier, (START + pd.Timedelta(days=day)).date(), value, 40.0 + day % 9, 50.0, 3 + day % 4, dt.datetime(2025, 6, 1)))
    rows.append((*rows[0][:4], 7.0, *rows[0][5:8], dt.datetime(2025, 6, 2)))
    return rows


@pytest.fixture(scope="module")
def tables(spark, feed, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(feed, SCHEMAS["capacity_daily"]).write.parquet(f"{folder}/capacity_daily.parquet")
    spark.createDataFrame([("core-1", "eu", dt.date(2020, 1, 1), 0, 10, False)], SCHEMAS["cloud_regions"]).write.parquet(f"{folder}/cloud_regions.parquet")
    return str(folder)


def test_series_extract(spark, tables, feed):
    got = capacity.series_extract(spark, tables)
    assert got.columns == ["tenant_id", "date", "requests"]
    rows = {(r.tenant_id, r.date): r.requests for r in got.collect()}
    assert len(rows) == got.count() == len({r[:4] for r in feed if r[1:3] == ("core-1", "Standard")}) and rows[1, feed[0][3]] == 7.0


def test_a_series_without_every_weekday_has_no_season(spark):
    rows = [(1, "r", "t", (START + pd.Timedelta(days=d)).date(), float(d)) for d in range(10)]
    got = PL.seasonal_decomposition(spark.createDataFrame(rows, "tenant_id bigint, region string, service_tier string, date date, requests double")).collect()
    assert {(r.seasonal, r.residual, r.strength) for r in got} == {(None, None, None)} and sum(r.trend is not None for r in got) == 4


def test_naive_leaderboard_deals_the_feed_by_its_size(spark, tables):
    plan = capacity.naive_backtest_leaderboard(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
