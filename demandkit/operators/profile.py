"""Table profile: size, shape and per-column null counts in one scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, type, rows, columns, nulls.

    NaN counts as null in floating columns. A single aggregate computes every
    count, so the profile costs one pass whatever the width of the table.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("rows__")]
    for i, f in enumerate(fields):
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(F.col(f.name))
        aggs.append(F.count_if(missing).alias(f"nulls__{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("rows__").cast("bigint").alias("rows"),
            F.lit(len(fields)).cast("int").alias("columns"),
            F.col(f"nulls__{i}").cast("bigint").alias("nulls"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
