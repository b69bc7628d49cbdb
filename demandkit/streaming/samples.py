"""Telemetry streams: first deliveries kept in checkpointed state, written as a changelog.

All streams share one stateful aggregate: per ``sample_id`` the state holds
the smallest delivery seen so far, as a ``min`` of a struct led by
``received_ts``. In update mode every micro-batch emits the ids whose first
delivery changed, and ``foreachBatch`` appends them to the changelog, under the
number of the batch. After a run the sample table is written anew from its last
version and the batches since, per id the minimum, so a restart reads no older
changes. A batch replayed after a failure adds rows that are already there, so
it changes nothing.

Lateness is judged afterwards, on each sample's first delivery. A filter or a
watermark ahead of the state would depend on the order of files and could let
a later delivery count instead. So the state keeps every id, on local disk.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.operators.telemetry import (
    daily_usage,
    first_deliveries,
    hourly_utilization,
    within_day_lateness,
    within_hour_lateness,
)
from demandkit.sources.tables import SCHEMAS
from demandkit.sources.versions import latest_version, new_version


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream keeps its checkpoint and writes its changelog, the table of first deliveries and its result."""

    checkpoint: str
    changelog: str
    samples: str
    result: str

    @classmethod
    def below(cls, folder: str) -> StreamPaths:
        return cls(*(f"{folder}/{name}" for name in ("checkpoint", "changelog", "samples", "result")))


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def sample_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``usage_samples`` files under ``source`` (a folder, a file or a glob) read as a stream.

    A micro-batch takes all new files, or at most ``max_files_per_trigger``.
    """
    reader = spark.readStream.schema(SCHEMAS["usage_samples"])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(source):
        # A file stream reads folders or patterns; a single file becomes a one-file pattern.
        source = source[:-1] + "[" + source[-1] + "]"
    return reader.parquet(source)


def run_changelog(state: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Run ``state`` in update mode, appending each micro-batch to the changelog."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{paths.changelog}/batch={batch_id}")

    spark = state.sparkSession
    # Keep per-sample state on local disk rather than in executor memory, unless a provider is configured.
    if spark.conf.get(STATE_PROVIDER_KEY, None) in (None, "", DEFAULT_STATE_PROVIDER):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_STATE_PROVIDER)

    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _resolve_changelog(spark: SparkSession, paths: StreamPaths) -> tuple[int, DataFrame]:
    """The table of first deliveries, brought up to date, and its version: the last batch that it holds."""
    last = latest_version(spark, paths.samples)
    changes = spark.read.schema(f"{SCHEMAS['usage_samples'].toDDL()}, batch BIGINT").parquet(paths.changelog)
    # Spark reads only the folders of the batches since the last version.
    new = changes.where(F.col("batch") > last[0]) if last else changes
    newest = new.agg(F.max("batch")).first()[0]
    if newest is not None:
        rows = new.drop("batch")
        rows = rows.unionByName(spark.read.parquet(last[1])) if last else rows
        last = newest, new_version(paths.samples, newest)
        first_deliveries(rows).write.parquet(last[1])
    return last[0], spark.read.schema(SCHEMAS["usage_samples"]).parquet(last[1])


def dedup_samples(spark: SparkSession, source: str, paths: StreamPaths, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``source`` into a table of one row per ``sample_id``, its first delivery, with no lateness limit."""
    run_changelog(first_deliveries(sample_stream(spark, source, max_files_per_trigger)), paths)
    return _resolve_changelog(spark, paths)[1]


def _summarised(spark: SparkSession, source: str, paths: StreamPaths, in_time: Column, summary, max_files_per_trigger: int | None) -> DataFrame:
    """Stream ``source`` and write the summary of the samples that came ``in_time``, once for every new state."""
    run_changelog(first_deliveries(sample_stream(spark, source, max_files_per_trigger)), paths)
    version, samples = _resolve_changelog(spark, paths)
    last = latest_version(spark, paths.result)
    if not last or last[0] != version:
        last = version, new_version(paths.result, version)
        summary(samples.where(in_time)).write.parquet(last[1])
    return spark.read.parquet(last[1])


def daily_samples(
    spark: SparkSession, source: str, paths: StreamPaths, lateness_days: int = 2, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ``source`` into a table of daily usage per series, counting samples first delivered within the lateness."""
    return _summarised(spark, source, paths, within_day_lateness(lateness_days), daily_usage, max_files_per_trigger)


def hourly_samples(
    spark: SparkSession, source: str, paths: StreamPaths, lateness_hours: int = 1, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ``source`` into a table of hourly per-region utilisation with the allowed lateness."""
    return _summarised(spark, source, paths, within_hour_lateness(lateness_hours), hourly_utilization, max_files_per_trigger)
