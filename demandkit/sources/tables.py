"""Explicit schemas for the input tables and a reader that applies them.

Reading with a declared schema (rather than inferring it) keeps types stable
across files and lets Spark skip schema discovery on large folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from demandkit.session import table_path

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "DOUBLE": DoubleType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "BOOLEAN": BooleanType(),
}


def schema_of(ddl: str) -> StructType:
    """A nullable ``StructType`` from ``"name TYPE, ..."`` (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name.upper()], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "usage_raw": schema_of(
        "tenant_id BIGINT, date STRING, region STRING, product_category STRING, demand_units BIGINT, "
        "cpu_pct BIGINT, memory_pct BIGINT, active_instances BIGINT, avg_temperature_c DOUBLE, "
        "marketing_spend_usd DOUBLE, competitor_index DOUBLE"
    ),
    "capacity_daily": schema_of(
        "tenant_id BIGINT, region STRING, service_tier STRING, date DATE, requests DOUBLE, "
        "cpu_pct DOUBLE, memory_pct DOUBLE, active_instances BIGINT, ingested_at TIMESTAMP"
    ),
    "usage_samples": schema_of(
        "sample_id BIGINT, sample_ts TIMESTAMP, received_ts TIMESTAMP, tenant_id BIGINT, region STRING, "
        "service_tier STRING, instance_id BIGINT, cpu_pct DOUBLE, memory_pct DOUBLE, requests BIGINT"
    ),
    "forecast_points": schema_of(
        "forecast_id BIGINT, tenant_id BIGINT, region STRING, service_tier STRING, model STRING, "
        "origin_date DATE, horizon INT, target_date DATE, y_pred DOUBLE, submitted_at TIMESTAMP"
    ),
    "tenants": schema_of(
        "tenant_id BIGINT, display_name STRING, segment STRING, home_region STRING, "
        "signup_date DATE, closed_date DATE"
    ),
    "cloud_regions": schema_of(
        "region STRING, geo STRING, launch_date DATE, utc_offset_minutes INT, capacity_units BIGINT, "
        "retired BOOLEAN"
    ),
    "service_tiers": schema_of(
        "service_tier STRING, vcpu INT, memory_gb INT, hourly_price_usd DOUBLE, sla_pct DOUBLE"
    ),
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the parquet folder ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
