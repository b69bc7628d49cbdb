"""Exact quantiles against NumPy, whatever the spread of values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandkit.operators import stats


@pytest.mark.parametrize("values", [[1, 2, 3, 4, 10], [0] * 500 + [3, 7, 9], [5], list(range(100, 0, -1))])
def test_quantiles_equal_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "x double").repartition(5)
    qs = [0.0, 0.25, 0.5, 0.9, 0.999, 1.0]
    got = {r.q: r for r in stats.quantile_table(df, {"x": (F.col("x"), qs), "none": (F.lit(None).cast("double"), [0.5])}).where("measure = 'x'").collect()}
    assert all(got[q].n == len(values) and math.isclose(got[q].value, np.quantile(values, q), abs_tol=1e-9) for q in qs)


def test_a_measure_without_values_has_null_quantiles(spark):
    df = spark.createDataFrame([(1.0,)], "x double")
    assert [tuple(r) for r in stats.quantile_table(df, {"none": (F.lit(None).cast("double"), [0.5])}).collect()] == [("none", 0.5, 0, None)]


def test_interpolated_threshold_example(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 10]], "x bigint")
    assert math.isclose(stats.quantile_thresholds(df, {"t": (F.col("x"), 0.9)})["t"], 7.6)
