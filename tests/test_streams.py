"""Streams give the same table whatever the files, their order and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from demandkit.operators import telemetry as T
from demandkit.plans import telemetry as jobs
from demandkit.sources import SCHEMAS, read_table
from demandkit.streaming import samples as S

NOON = dt.datetime(2025, 3, 1, 12)


def _sample(sample_id, sample_ts, received_ts, requests=1):
    return (sample_id, sample_ts, received_ts, 1, "r-1", "Basic", 5, 50.0, 40.0, requests)


_paths = S.StreamPaths.below


@pytest.mark.parametrize("job", [S.daily_samples, S.hourly_samples])
def test_files_out_of_time_order_lose_nothing(spark, data_root, tmp_path, job):
    samples = read_table(spark, os.path.join(data_root, "odd"), "usage_samples")
    samples.repartition(4, "instance_id").write.parquet(f"{tmp_path}/in")
    got = job(spark, f"{tmp_path}/in", _paths(tmp_path), max_files_per_trigger=1)
    first = T.first_deliveries(samples)
    want = T.daily_usage(first.where(T.within_day_lateness())) if job is S.daily_samples else T.hourly_utilization(first.where(T.within_hour_lateness()))
    assert got.count() == want.count() > 0
    exact = [c for c in want.columns if c != "cpu_avg"]
    assert got.select(exact).exceptAll(want.select(exact)).count() == 0


def test_a_late_first_delivery_is_not_replaced_by_a_later_copy(spark, tmp_path):
    """The first delivery came too late for its day; a copy that claims a later day must not count instead."""
    rows = [_sample(1, NOON, NOON + dt.timedelta(days=5)), _sample(1, NOON + dt.timedelta(days=6), NOON + dt.timedelta(days=6)), _sample(2, NOON, NOON, 7)]
    spark.createDataFrame(rows, SCHEMAS["usage_samples"]).write.parquet(f"{tmp_path}/in")
    got = S.daily_samples(spark, f"{tmp_path}/in", _paths(tmp_path)).collect()
    assert [(r.date, r.samples, r.requests) for r in got] == [(NOON.date(), 1, 7)]


def test_a_restart_continues_from_the_named_state(spark, tmp_path):
    table = f"{tmp_path}/usage_samples.parquet"
    write = lambda *rows: spark.createDataFrame(rows, SCHEMAS["usage_samples"]).write.mode("append").parquet(table)
    write(_sample(1, NOON, NOON), _sample(2, NOON, NOON))
    assert jobs.samples_daily_stream(spark, str(tmp_path), state_dir=f"{tmp_path}/state").first().samples == 2
    write(_sample(2, NOON, NOON + dt.timedelta(minutes=5)), _sample(3, NOON, NOON))
    assert jobs.samples_daily_stream(spark, str(tmp_path), state_dir=f"{tmp_path}/state").first().samples == 3


def test_a_restart_reads_only_new_changes_and_writes_both_tables(spark, tmp_path):
    write = lambda *rows: spark.createDataFrame(rows, SCHEMAS["usage_samples"]).write.mode("append").parquet(f"{tmp_path}/in")
    paths = S.StreamPaths.below(f"{tmp_path}/state")
    write(_sample(1, NOON, NOON, 3))
    S.daily_samples(spark, f"{tmp_path}/in", paths)
    # Without its old batches, the changelog no longer holds the first sample.
    os.rename(f"{paths.changelog}/batch=0", f"{tmp_path}/moved")
    write(_sample(2, NOON, NOON, 4))
    got = S.daily_samples(spark, f"{tmp_path}/in", paths)
    assert [(r.samples, r.requests) for r in got.collect()] == [(2, 7)]
    assert S.daily_samples(spark, f"{tmp_path}/in", paths).collect() == got.collect()
    assert [len(os.listdir(folder)) for folder in (paths.samples, paths.result)] == [2, 2]
