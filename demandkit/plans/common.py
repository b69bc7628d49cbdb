"""Shared loading and writing steps of the jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from demandkit.operators.capacity import by_series, current_capacity
from demandkit.operators.cleaning import clean_usage, clean_usage_feed
from demandkit.session import job_dir
from demandkit.sources import read_table

log = logging.getLogger("demandkit")


def usage_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "usage_raw")


def cleaned_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicated usage with parsed dates; rows with a failed date kept (null date)."""
    return clean_usage_feed(usage_raw(spark, sf_dir))


def clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean usage: deduplicated rows whose date parsed."""
    return clean_usage(usage_raw(spark, sf_dir))


def capacity_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "capacity_daily")


def current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current capacity table: the latest version of every series-day."""
    return current_capacity(capacity_feed(spark, sf_dir))


def current_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current capacity table, dealt by series for the steps that follow a series through time."""
    return current_capacity(by_series(capacity_feed(spark, sf_dir)))


def write_table(df: DataFrame, spark: SparkSession, job: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet under a fresh folder of ``job`` and read it back.

    Reading the written files back cuts the lineage, so a lost executor
    recomputes from the table rather than from the raw feed.
    """
    path = f"{job_dir(spark, job)}/{name}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
