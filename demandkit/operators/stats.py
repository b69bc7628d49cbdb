"""Whole-table statistics: quantiles, scaling, correlation and regression.

Moments, correlations and regressions are single aggregates with map-side
partial aggregation, so a scan of any size shuffles only a handful of partial
states. Exact quantiles come from one distributed sort of the distinct values. Statistics applied back to fact rows are a handful of
values, used as literals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.session import ensure_checkpoint_dir


def quantile_table(df: DataFrame, specs: Mapping[str, tuple[Column, Sequence[float]]]) -> DataFrame:
    """Exact quantiles, linearly interpolated at 0-based position q(n - 1) of the sorted non-null values.

    ``specs`` maps a measure name to (expression, quantiles). One row per
    (measure, q): measure, q, n (non-null values) and value (null when n = 0).

    Rows are first reduced to counts per distinct value, so a value that most
    rows share costs no more than any other. The distinct values are sorted
    once, over all tasks, and running totals of their counts tell which of
    them holds each wanted position.
    """
    spark = df.sparkSession
    values = df.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("measure"), specs[n][0].cast("double").alias("v")) for n in specs])).alias("r")
    ).select("r.*")
    counts = values.where(F.col("v").isNotNull() & ~F.isnan("v")).groupBy("measure", "v").agg(F.count(F.lit(1)).alias("copies"))
    ensure_checkpoint_dir(spark)
    # Checkpointed so that the totals per partition and the rows come from one sort.
    ordered = counts.orderBy("measure", "v").withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("measure").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("measure", "part").agg(F.sum("copies").alias("total"))
    parts = parts.select("measure", "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("measure", "part").orderBy("v")
    # One row per measure and partition.
    placed = ordered.join(F.broadcast(parts), ["measure", "part"]).withColumn("end", F.col("offset") + F.sum("copies").over(inside))

    grid = spark.createDataFrame([(n, float(q)) for n in specs for q in specs[n][1]], "measure string, q double")
    sizes = ordered.groupBy("measure").agg(F.sum("copies").alias("n"))
    wanted = grid.join(sizes, "measure", "left").select("measure", "q", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    at = F.col("q") * (F.col("n") - 1)
    wanted = wanted.withColumns({"low": F.floor(at), "high": F.ceil(at), "fraction": at - F.floor(at)})
    # One row per wanted quantile, so it is broadcast.
    holds = lambda position: (F.col(position) >= F.col("end") - F.col("copies")) & (F.col(position) < F.col("end"))
    picked = placed.join(F.broadcast(wanted), "measure").where(holds("low") | holds("high")).groupBy("measure", "q", "fraction").agg(
        F.max(F.when(holds("low"), F.col("v"))).alias("v_low"), F.max(F.when(holds("high"), F.col("v"))).alias("v_high")
    )
    value = F.col("v_low") + (F.col("v_high") - F.col("v_low")) * F.col("fraction")
    return wanted.select("measure", "q", "n").join(picked.select("measure", "q", value.alias("value")), ["measure", "q"], "left")


def exact_quantiles(df: DataFrame, measures: Mapping[str, Column], qs: Sequence[float]) -> DataFrame:
    """Exact interpolated quantiles ``qs`` of every measure (see :func:`quantile_table`)."""
    return quantile_table(df, {name: (expr, list(qs)) for name, expr in measures.items()})


def approx_quantiles(
    df: DataFrame, measures: Mapping[str, Column], qs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Quantiles within a rank error of n / accuracy (Greenwald-Khanna sketches)."""
    qs = [float(q) for q in qs]
    aggs = []
    for name, expr in measures.items():
        aggs.append(F.count(expr).alias(f"n__{name}"))
        aggs.append(F.percentile_approx(expr, qs, accuracy).cast("array<double>").alias(f"p__{name}"))
    wide = df.agg(*aggs)
    return _long_quantiles(wide, list(measures), qs)


def _long_quantiles(wide: DataFrame, names: list[str], qs: list[float]) -> DataFrame:
    rows = []
    for name in names:
        for i, q in enumerate(qs):
            rows.append(
                F.struct(
                    F.lit(name).alias("measure"),
                    F.lit(q).alias("q"),
                    F.col(f"n__{name}").cast("bigint").alias("n"),
                    F.col(f"p__{name}")[i].cast("double").alias("value"),
                )
            )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def quantile_thresholds(df: DataFrame, specs: Mapping[str, tuple[Column, float]]) -> dict[str, float | None]:
    """The exact ``q`` quantile of each named expression, as Python values (one per name)."""
    table = quantile_table(df, {name: (expr, [q]) for name, (expr, q) in specs.items()})
    return {r["measure"]: r["value"] for r in table.collect()}


def pearson(cov: Column, var_a: Column, var_b: Column) -> Column:
    """Correlation from population moments; null when either side is constant."""
    return F.try_divide(cov, F.sqrt(var_a * var_b))


def one_row(aggregate: DataFrame) -> dict:
    """The single row of a whole-table aggregate, as a dict of Python values.

    Only for aggregates with no grouping: the result is one row whatever the
    table size, so bringing it to the driver and back as literals costs
    nothing and keeps the main plan a plain projection.
    """
    return aggregate.first().asDict()


def standardize(df: DataFrame, cols: Sequence[str], prefix: str = "", keep_raw: bool = False) -> DataFrame:
    """Z-score ``cols`` with population mean and deviation over all rows of ``df``.

    A column whose deviation is 0 (or undefined) becomes 0. The statistics
    are one aggregate, applied as literals.
    """
    stats = one_row(
        df.agg(
            *[F.avg(c).alias(f"mu__{c}") for c in cols],
            *[F.stddev_pop(c).alias(f"sd__{c}") for c in cols],
        )
    )
    z = {}
    for c in cols:
        mu, sd = stats[f"mu__{c}"], stats[f"sd__{c}"]
        if mu is None or not sd:
            z[f"{prefix}{c}"] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            z[f"{prefix}{c}"] = (F.col(c) - F.lit(float(mu))) / F.lit(float(sd))
    out = df.withColumns(z)
    if prefix and not keep_raw:
        out = out.drop(*cols)
    return out


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, diagonal included, in long form.

    Null when either column is constant or fewer than two rows exist.
    """
    cols = list(cols)
    aggs = [F.var_pop(c).alias(f"v__{i}") for i, c in enumerate(cols)]
    aggs += [F.count(F.lit(1)).alias("n__")]
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"c__{i}_{j}"))
    wide = df.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                value = F.when((F.col("n__") >= 2) & (F.col(f"v__{i}") > 0), F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                value = F.when(
                    F.col("n__") >= 2, pearson(F.col(f"c__{lo}_{hi}"), F.col(f"v__{i}"), F.col(f"v__{j}"))
                )
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), value.alias("corr")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def target_correlations(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """``(feature, corr)`` of each feature with the target over all rows of ``df``."""
    aggs = [F.count(F.lit(1)).alias("n__"), F.var_pop(target).alias("v__t")]
    for i, f in enumerate(features):
        aggs.append(F.var_pop(f).alias(f"v__{i}"))
        aggs.append(F.covar_pop(f, target).alias(f"c__{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("feature"),
            F.when(F.col("n__") >= 2, pearson(F.col(f"c__{i}"), F.col(f"v__{i}"), F.col("v__t"))).alias("corr"),
        )
        for i, f in enumerate(features)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def top_correlations(df: DataFrame, target: str, features: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` features with the largest absolute correlation to the target.

    Ordered by the absolute value rounded to 9 decimals (descending, nulls
    last), then by name; ``abs_corr`` is reported to 3 decimals.
    """
    corr = target_correlations(df, target, features).withColumn("abs_corr", F.abs("corr"))
    order = [F.round("abs_corr", 9).desc_nulls_last(), F.col("feature").asc()]
    top = corr.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "feature",
        F.round("abs_corr", 3).alias("abs_corr"),
    )


def linear_fit(df: DataFrame, y: str, xs: Sequence[str], name: str = "metric") -> DataFrame:
    """Least-squares ``y = intercept + slope * x`` and correlation for each ``x``.

    Each fit uses the rows where ``x`` and ``y`` are both present; slope,
    intercept and correlation are null when ``x`` is constant or n < 2.
    """
    aggs = []
    for i, x in enumerate(xs):
        aggs += [
            F.regr_count(y, x).alias(f"n__{i}"),
            F.regr_sxx(y, x).alias(f"sxx__{i}"),
            F.regr_syy(y, x).alias(f"syy__{i}"),
            F.regr_sxy(y, x).alias(f"sxy__{i}"),
            F.regr_avgx(y, x).alias(f"ax__{i}"),
            F.regr_avgy(y, x).alias(f"ay__{i}"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for i, x in enumerate(xs):
        ok = (F.col(f"n__{i}") >= 2) & (F.col(f"sxx__{i}") > 0)
        slope = F.when(ok, F.col(f"sxy__{i}") / F.col(f"sxx__{i}"))
        intercept = F.when(ok, F.col(f"ay__{i}") - slope * F.col(f"ax__{i}"))
        corr = F.when(ok, F.try_divide(F.col(f"sxy__{i}"), F.sqrt(F.col(f"sxx__{i}") * F.col(f"syy__{i}"))))
        rows.append(
            F.struct(
                F.lit(x).alias(name),
                F.col(f"n__{i}").cast("bigint").alias("n"),
                slope.alias("slope"),
                intercept.alias("intercept"),
                corr.alias("corr"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
