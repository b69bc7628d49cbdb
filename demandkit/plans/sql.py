"""Shared pieces of the DuckDB statements that state what the jobs return.

Each job module keeps its own statements as top-level constants next to the
job (``<JOB>_SQL``); tests run the job and the statement over the same tables,
registered as views under their table names, and compare the results. These
are the common table expressions they share.
"""

from __future__ import annotations

# Clean usage: equal rows collapsed, then rows whose date text is not an exact yyyy-MM-dd day dropped.
CLEAN_USAGE_CTE = """
clean AS (
    SELECT tenant_id, CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date, region, product_category,
           demand_units, cpu_pct, memory_pct, active_instances,
           CASE WHEN isnan(avg_temperature_c) THEN NULL ELSE avg_temperature_c END AS avg_temperature_c,
           CASE WHEN isnan(marketing_spend_usd) THEN NULL ELSE marketing_spend_usd END AS marketing_spend_usd,
           CASE WHEN isnan(competitor_index) THEN NULL ELSE competitor_index END AS competitor_index
    FROM (SELECT DISTINCT * FROM usage_raw)
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
)"""

# Current capacity: the greatest delivered version of each series-day, NaN read as null.
CURRENT_CAPACITY_CTE = """
feed AS (
    SELECT tenant_id, region, service_tier, date,
           CASE WHEN isnan(requests) THEN NULL ELSE requests END AS requests,
           CASE WHEN isnan(cpu_pct) THEN NULL ELSE cpu_pct END AS cpu_pct,
           CASE WHEN isnan(memory_pct) THEN NULL ELSE memory_pct END AS memory_pct,
           active_instances, ingested_at
    FROM capacity_daily
),
current_capacity AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY tenant_id, region, service_tier, date
            ORDER BY ingested_at DESC NULLS LAST, requests DESC NULLS LAST, cpu_pct DESC NULLS LAST,
                     memory_pct DESC NULLS LAST, active_instances DESC NULLS LAST) AS rn
        FROM feed)
    WHERE rn = 1
)"""

# Latest forecasts paired with the current requests of their series on the target day.
FORECAST_PAIRS_CTE = CURRENT_CAPACITY_CTE + """,
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY tenant_id, region, service_tier, model, origin_date, horizon
            ORDER BY submitted_at DESC, forecast_id DESC) AS rn
        FROM forecast_points)
    WHERE rn = 1
),
pairs AS (
    SELECT l.tenant_id, l.region, l.service_tier, l.model, l.origin_date, CAST(l.horizon AS INTEGER) AS horizon,
           l.target_date, CASE WHEN isnan(l.y_pred) THEN NULL ELSE l.y_pred END AS y_pred, c.requests AS y_true
    FROM latest l
    JOIN current_capacity c
      ON c.tenant_id = l.tenant_id AND c.region = l.region AND c.service_tier = l.service_tier
     AND c.date = l.target_date
),
known AS (SELECT * FROM pairs WHERE y_pred IS NOT NULL AND y_true IS NOT NULL)"""

# The series window of clean usage: its series keys and its total order.
USAGE_SERIES_WINDOW = """
WINDOW w AS (PARTITION BY tenant_id, region, product_category
             ORDER BY date, demand_units NULLS FIRST, cpu_pct NULLS FIRST, memory_pct NULLS FIRST,
                      active_instances NULLS FIRST, avg_temperature_c NULLS FIRST,
                      marketing_spend_usd NULLS FIRST, competitor_index NULLS FIRST)"""
