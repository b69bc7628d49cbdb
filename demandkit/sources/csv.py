"""Headed CSV folders: the exchange format between pipeline stages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from demandkit.sources.versions import latest_version, new_version

# Options that keep nulls, empty strings, white space and Unicode text exact
# through a write and a read with the same schema. A null is written as \N.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}


def csv_sink(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header line and no index column, in place of what ``path`` held before.

    Every write is a new version in a folder of its own below ``path``, and ``csv_scan`` reads the last one
    that is whole. So a write that fails leaves the old table readable. Old versions stay on disk.
    Text that starts with a backslash gets another one, so that it is never read as a null.
    """
    writer = df.withColumns(_texts(df.schema, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))).write
    for key, value in _CSV_OPTIONS.items():
        if key not in ("mode", "multiLine"):
            writer = writer.option(key, value)
    last = latest_version(df.sparkSession, path)
    writer.csv(new_version(path, last[0] + 1 if last else 0))
    return path


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a headed CSV folder, in its last version if ``csv_sink`` wrote it; with no schema the column types are inferred."""
    reader = spark.read
    for key, value in _CSV_OPTIONS.items():
        reader = reader.option(key, value)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    last = latest_version(spark, path)
    df = reader.csv(last[1] if last else path)
    return df.withColumns(_texts(df.schema, lambda c: F.when(c.startswith("\\"), F.substring(c, F.lit(2), F.length(c))).otherwise(c)))


def _texts(schema: StructType, change: Callable[[Column], Column]) -> dict[str, Column]:
    return {f.name: change(F.col(f.name)) for f in schema if isinstance(f.dataType, StringType)}
