"""Planning reports over capacity series: regional needs, seasonality and what was known when a forecast was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions import MICROS_PER_DAY, nan_to_null
from demandkit.operators.backtests import forecast_future
from demandkit.operators.capacity import SERIES, by_series, calendar_fill, interpolate_gaps


def regional_capacity_plan(current: DataFrame, regions: DataFrame, days: int = 30) -> DataFrame:
    """Per region and day after the last one of ``current``: forecast requests and the instances they need.

    A series is active if it has a row in the last ``days`` days, and each active one is forecast from its own
    history. Missing and negative forecasts count 0. Requests per instance are those of the region's last
    ``days`` days. ``current`` is read several times, so it should be a stored table.
    """
    last = current.agg(F.max("date")).first()[0]
    # Without rows there is no last day, and nothing to plan.
    recent = current.where(F.col("date") > F.date_sub(F.lit(last).cast("date"), days))
    both = recent.where(nan_to_null("requests").isNotNull() & F.col("active_instances").isNotNull())
    load = both.groupBy("region").agg(F.sum("requests").alias("r"), F.sum("active_instances").alias("i"))
    load = load.select("region", F.when((F.col("r") > 0) & (F.col("i") > 0), F.col("r") / F.col("i")).alias("requests_per_instance"))

    active = by_series(current).join(recent.select(*SERIES).distinct(), SERIES, "left_semi")
    # A series may have ended up to ``days`` - 1 days before the last day.
    ahead = forecast_future(interpolate_gaps(calendar_fill(active)), 2 * days - 1)
    ahead = ahead.where(F.col("date").between(F.date_add(F.lit(last).cast("date"), 1), F.date_add(F.lit(last).cast("date"), days)))
    requests = F.greatest(F.coalesce(nan_to_null("y_pred"), F.lit(0.0)), F.lit(0.0))
    plan = ahead.groupBy("region", "date").agg(F.count(F.lit(1)).alias("series"), F.sum(requests).alias("requests"))
    plan = plan.join(load, "region", "left").join(regions.select("region", "geo", "capacity_units"), "region", "left")
    plan = plan.withColumn("instances_needed", F.ceil(F.col("requests") / F.col("requests_per_instance")))
    return plan.select(
        "region", "date", "series", "requests", "requests_per_instance", "instances_needed", "geo", "capacity_units",
        F.try_divide(F.col("instances_needed").cast("double"), F.col("capacity_units").cast("double")).alias("utilization"),
    )


def seasonal_decomposition(daily: DataFrame) -> DataFrame:
    """Trend, weekly season and residual of the daily requests of each series, and the strength of its season.

    ``daily`` has one row for each consecutive day of a series. The trend is the mean of seven days around a
    day. A weekday's season is its mean distance from the trend, less that of all weekdays. Strength is the
    share of the variance around the trend that the season explains. All windows share one partitioning.
    """
    whole = Window.partitionBy(*SERIES)
    week = whole.orderBy("date").rowsBetween(-3, 3)
    trend = F.when(F.count("requests").over(week) == 7, F.avg("requests").over(week))
    rows = daily.select(*SERIES, "date", "requests", trend.alias("trend"), F.weekday("date").alias("dow"))
    rows = rows.withColumn("detrended", F.col("requests") - F.col("trend"))
    rows = rows.withColumns({f"m{d}": F.avg(F.when(F.col("dow") == d, F.col("detrended"))).over(whole) for d in range(7)})
    means = [F.col(f"m{d}") for d in range(7)]
    # The sum is null if any weekday has no mean.
    season = F.array(*means)[F.col("dow")] - sum(means[1:], means[0]) / 7
    rows = rows.withColumn("seasonal", season).withColumn("residual", F.col("detrended") - F.col("seasonal"))
    around, left = F.var_pop("detrended").over(whole), F.var_pop("residual").over(whole)
    strength = F.when((around >= 1e-9) & left.isNotNull(), F.greatest(F.lit(0.0), 1 - left / around))
    rows = rows.withColumn("strength", strength)
    return rows.select(*SERIES, "date", "requests", *[F.round(c, 6).alias(c) for c in ("trend", "seasonal", "residual", "strength")])


def point_in_time_history(points: DataFrame, feed: DataFrame, days: int = 30) -> DataFrame:
    """The requests of the ``days`` days before each forecast origin, as they were known then.

    One row per series and origin of ``points``. Only deliveries before the origin count for the history;
    late_days and revised_days tell what later ones added to it and changed in it. Each origin lists its days,
    so they meet the feed in a plain join on series and day.
    """
    origins = points.select(*SERIES, "origin_date").distinct()
    wanted = origins.withColumn("date", F.explode(F.sequence(F.date_sub("origin_date", days), F.date_sub("origin_date", 1))))
    versions = feed.select(*SERIES, "date", F.struct("ingested_at", nan_to_null("requests").alias("requests")).alias("version"))
    midnight = F.unix_date("origin_date").cast("bigint") * MICROS_PER_DAY
    in_time = F.unix_micros("version.ingested_at") < midnight
    by_day = wanted.join(versions, [*SERIES, "date"], "left").groupBy(*SERIES, "origin_date", "date").agg(
        F.max(F.when(in_time, F.col("version"))).alias("known"), F.max("version").alias("final")
    )
    value = F.col("known.requests")
    mean = lambda n: F.avg(F.when(F.col("date") >= F.date_sub("origin_date", n), value))
    count = lambda condition, name: F.count_if(condition).cast("int").alias(name)
    last = F.max(F.when(value.isNotNull(), F.struct("date", value.alias("requests"))))
    known, final = F.col("known"), F.col("final")
    out = by_day.groupBy(*SERIES, "origin_date").agg(
        count(known.isNotNull(), "known_days"), last.alias("last"), mean(7).alias("mean_7"), mean(days).alias("mean_30"),
        count(known.isNull() & final.isNotNull(), "late_days"),
        count(known.isNotNull() & ~value.eqNullSafe(F.col("final.requests")), "revised_days"),
    )
    return out.select(
        *SERIES, "origin_date", "known_days", F.col("last.date").alias("last_date"), F.col("last.requests").alias("last_requests"),
        "mean_7", "mean_30", "late_days", "revised_days",
    )
