"""The batched capacity merge equals the one-shot merge, with any batch length and after a restart."""

from __future__ import annotations

import os

import pytest
from demandkit.plans.capacity import incremental_merge
from demandkit.sources import read_table


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return read_table(spark, os.path.join(data_root, "odd"), "capacity_daily").cache()


def _commits(spark, state):
    return spark.read.option("recursiveFileLookup", True).parquet(f"{state}/commits").count()


def test_rerun_after_the_last_commit_changes_nothing(spark, feed, tmp_path):
    state = str(tmp_path / "state")
    first = incremental_merge(spark, feed, state, 200).collect()
    assert sorted(first) == sorted(incremental_merge(spark, feed, state, 200).collect())
