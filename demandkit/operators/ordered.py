"""Row-order features over a whole table sorted by one global order, across series.

A window with no partition key would pull every row into one task. Instead
the table is sorted once (a range-partitioned sort), each row gets its global
position from its partition's offset, and the positions are cut into buckets
of ``bucket_rows`` rows. Each bucket also receives the last ``halo`` rows of
the bucket before it, so a window partitioned by bucket sees every row a
frame of up to ``halo`` rows reaches; the copied rows are dropped afterwards.
Carrying the last known value forward can reach further back than the halo,
so each bucket also receives the last known value of all earlier buckets
from a one-row-per-bucket table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.operators.windows import growth_from, lag_column, lagged_mean, rolling_mean, rolling_std
from demandkit.session import ensure_checkpoint_dir

HALO = 30
BUCKET_ROWS = 1_000_000


def with_global_index(df: DataFrame, order: Sequence, name: str = "row_index") -> DataFrame:
    """``df`` sorted by ``order`` (a total order) with its 0-based position in that order.

    The sort assigns contiguous ranges to partitions; positions are the
    partition's offset (a running sum over one row per partition, a table
    bounded by the partition count) plus the row's place inside it. The
    sorted, tagged rows are checkpointed to the shared checkpoint folder, so
    both uses see the same partitions and a lost executor does not re-sort.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Checkpointed so the partition ids read by the offsets and by the rows come from one sort.
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid")
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    # One row per partition of the sorted frame: bounded by the partition count, not the data.
    out = tagged.join(F.broadcast(offsets), "__pid")
    position = (F.col("__offset") + F.col("__mid") - F.col("__first")).cast("bigint")
    return out.withColumn(name, position).drop("__pid", "__mid", "__first", "__offset")


def _bucketed(indexed: DataFrame, index: str, bucket_rows: int, halo: int) -> DataFrame:
    bucket = F.floor(F.col(index) / F.lit(bucket_rows)).cast("bigint")
    in_tail = (F.col(index) % F.lit(bucket_rows)) >= F.lit(bucket_rows - halo)
    copies = F.when(in_tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return indexed.select("*", F.explode(copies).alias("__halo")).withColumn("__bucket", bucket + F.col("__halo"))


def whole_table_features(
    indexed: DataFrame,
    target: str,
    index: str = "row_index",
    lags: Sequence[int] = (1, 7, 30),
    trends: dict[str, tuple[str, int]] | None = None,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Lags, lagged means, trailing mean and deviation, trends and growth in global row order.

    ``indexed`` carries a 0-based contiguous position ``index``. Frames are the
    same as the per-series features, with the whole table as one sequence.
    """
    trends = trends or {}
    halo = max([*lags, 7, *(k for _, k in trends.values())])
    if halo > bucket_rows:
        raise ValueError("bucket_rows must be at least the longest frame")
    rows = _bucketed(indexed, index, bucket_rows, halo)
    w = Window.partitionBy("__bucket").orderBy(index)
    cols = {}
    for k in lags:
        cols[f"demand_lag_{k}"] = lag_column(target, k, w)
        cols[f"demand_mean_lag_{k}"] = lagged_mean(target, k, w)
    cols["demand_rolling_mean_7"] = rolling_mean(target, 7, w)
    cols["demand_rolling_std_7"] = rolling_std(target, 7, w)
    for name, (col, k) in trends.items():
        cols[name] = rolling_mean(col, k, w)
    cols["__known"] = F.last(F.col(target), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    out = rows.withColumns(cols)

    # The last known target of all buckets before each bucket: one row per bucket.
    last_known = (
        indexed.where(F.col(target).isNotNull())
        .groupBy(F.floor(F.col(index) / F.lit(bucket_rows)).cast("bigint").alias("__bucket"))
        .agg(F.max_by(F.col(target), F.col(index)).alias("__last"))
    )
    earlier = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_known.select("__bucket", F.last("__last", ignorenulls=True).over(earlier).alias("__carry"))
    # Buckets ahead of the first known value have no row in ``carry``; a left join leaves them null.
    out = out.join(F.broadcast(carry), "__bucket", "left")
    known = F.coalesce(F.col("__known"), F.col("__carry"))
    out = out.withColumn("__x", known)
    out = out.withColumn("demand_growth", growth_from(F.col("__x"), F.lag("__x", 1).over(w)))
    return out.where(F.col("__halo") == 0).drop("__halo", "__bucket", "__known", "__carry", "__x")
