"""Jobs over the raw usage feed: cleaning, validation, features, statistics and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from demandkit.functions import calendar_parts, parse_date_strict
from demandkit.operators import cleaning as C
from demandkit.operators import features as FE
from demandkit.operators import reports as R
from demandkit.operators import stats as S
from demandkit.operators.ordered import whole_table_features, with_global_index
from demandkit.operators.profile import table_profile as profile_table
from demandkit.operators.windows import growth_rate, lag_column, lagged_mean, rolling_mean, rolling_std
from demandkit.plans.common import clean, cleaned_usage, usage_raw, write_table
from demandkit.plans.sql import CLEAN_USAGE_CTE, USAGE_SERIES_WINDOW
from demandkit.session import job_dir
from demandkit.sources import SCHEMAS, csv_scan, csv_sink

KEYS = C.USAGE_KEYS
QUANTILE_MEASURES = ("cpu_pct", "memory_pct", "marketing_spend_usd", "total_load")
QUANTILES = (0.25, 0.5, 0.75, 0.85, 0.9)


def _indexed(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, object]:
    w = C.usage_window()
    df = clean(spark, sf_dir).withColumn("row_index", (F.row_number().over(w) - 1).cast("int"))
    return df, w


def clean_usage_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the raw feed, parse dates leniently, write the cleaned table.

    The folder of the table also gets ``row_counts``, one row with the rows read and kept.
    Both are counted while the table is written.
    """
    read, kept = Observation(), Observation()
    folder = job_dir(spark, "clean_usage_feed")
    raw = usage_raw(spark, sf_dir).observe(read, F.count(F.lit(1)).alias("rows"))
    C.clean_usage_feed(raw).observe(kept, F.count(F.lit(1)).alias("rows")).write.parquet(f"{folder}/usage_clean")
    counts = [(read.get["rows"], kept.get["rows"])]
    spark.createDataFrame(counts, "rows_read bigint, rows_kept bigint").write.parquet(f"{folder}/row_counts")
    return spark.read.parquet(f"{folder}/usage_clean")


def complete_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned rows with no missing value in any column."""
    return C.drop_incomplete(cleaned_usage(spark, sf_dir))


def numeric_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicated rows reduced to the target, then the other numeric measures."""
    return C.select_numeric(C.dedup_rows(usage_raw(spark, sf_dir)), "demand_units", exclude=("index", "tenant_id"))


def first_rows_preview(spark: SparkSession, sf_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` cleaned rows by date (nulls last), keys, then measures."""
    order = [F.col("date").asc_nulls_last()] + [F.col(k).asc() for k in KEYS]
    order += [F.col(c).asc_nulls_first() for c in C.USAGE_MEASURES]
    out = C.head_rows(cleaned_usage(spark, sf_dir), order, n)
    return out.withColumn("row_no", F.col("row_no").cast("int"))


def series_row_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """0-based position of each clean row within its series."""
    df, _ = _indexed(spark, sf_dir)
    return df.select(*KEYS, "date", "demand_units", "row_index")


def tukey_outlier_filter(spark: SparkSession, sf_dir: str, k: float = 1.5) -> DataFrame:
    """Clean rows whose demand lies within whole-table Tukey fences (nulls kept)."""
    return R.tukey_filter(clean(spark, sf_dir), "demand_units", k).select(*C.USAGE_COLUMNS)


def date_format_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw date texts that a strict yyyy-MM-dd parse rejects, with their row counts."""
    return C.date_format_audit(usage_raw(spark, sf_dir))


def table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count, column count and per-column null counts of the raw usage feed."""
    return profile_table(usage_raw(spark, sf_dir))


def quarantine_usage_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split raw rows into valid and quarantined tables; return the quarantine, with the reason of each row.

    The folder of the tables also gets ``row_counts``, one row with the rows read, valid and quarantined.
    They are counted while the tables are written, and the job fails if a row is in neither table.
    """
    folder = job_dir(spark, "quarantine_usage_rows")
    read, good, bad = Observation(), Observation(), Observation()
    count = F.count(F.lit(1)).alias("rows")
    valid, quarantined = C.quarantine_split(usage_raw(spark, sf_dir).observe(read, count))
    valid.observe(good, count).write.parquet(f"{folder}/usage_valid")
    quarantined.observe(bad, count).write.parquet(f"{folder}/usage_quarantine")
    counts = tuple(seen.get["rows"] for seen in (read, good, bad))
    if counts[1] + counts[2] != counts[0]:
        raise RuntimeError(f"quarantine lost rows: {counts[1]} valid and {counts[2]} quarantined of {counts[0]}")
    spark.createDataFrame([counts], "rows_read bigint, rows_valid bigint, rows_quarantined bigint").write.parquet(f"{folder}/row_counts")
    return spark.read.parquet(f"{folder}/usage_quarantine")


def usage_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write clean usage as a headed CSV folder and read it back with its schema."""
    df = clean(spark, sf_dir).select(*C.USAGE_COLUMNS)
    path = f"{job_dir(spark, 'usage_csv_export')}/usage_clean_csv"
    csv_sink(df, path)
    return csv_scan(spark, path, df.schema)


def calendar_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar parts and indicators of each clean row."""
    df = calendar_parts(clean(spark, sf_dir), "date")
    return df.select(
        *KEYS, "date", "demand_units", "year", "month", "day", "day_of_week", "quarter",
        "is_weekend", "is_month_end", "season_q1", "season_q2", "season_q3", "season_q4",
    )


def demand_lags(spark: SparkSession, sf_dir: str, lags: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Demand 1, 7 and 30 rows earlier within each series."""
    df, w = _indexed(spark, sf_dir)
    cols = {f"demand_lag_{k}": lag_column("demand_units", k, w) for k in lags}
    return df.withColumns(cols).select(*KEYS, "date", "row_index", "demand_units", *cols)


def demand_lagged_means(spark: SparkSession, sf_dir: str, sizes: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Mean demand of the previous 1, 7 and 30 rows, excluding the current one."""
    df, w = _indexed(spark, sf_dir)
    cols = {f"demand_mean_lag_{k}": lagged_mean("demand_units", k, w) for k in sizes}
    return df.withColumns(cols).select(*KEYS, "date", "row_index", "demand_units", *cols)


def rolling_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trailing means of demand (7 rows), CPU (3), memory (3) and instances (7)."""
    df, w = _indexed(spark, sf_dir)
    cols = {
        "demand_rolling_mean_7": rolling_mean("demand_units", 7, w),
        "cpu_trend": rolling_mean("cpu_pct", 3, w),
        "memory_trend": rolling_mean("memory_pct", 3, w),
        "instances_trend": rolling_mean("active_instances", 7, w),
    }
    return df.withColumns(cols).select(*KEYS, "date", "row_index", *cols)


def demand_rolling_std(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trailing 7-row sample standard deviation of demand."""
    df, w = _indexed(spark, sf_dir)
    return df.withColumn("demand_rolling_std_7", rolling_std("demand_units", 7, w)).select(
        *KEYS, "date", "row_index", "demand_rolling_std_7"
    )


def demand_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row-to-row demand growth after carrying the last known demand forward."""
    df, w = _indexed(spark, sf_dir)
    return df.withColumn("demand_growth", growth_rate("demand_units", w)).select(
        *KEYS, "date", "row_index", "demand_units", "demand_growth"
    )


def quantile_spike_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flags for CPU, memory, spend and load above their whole-table quantiles."""
    df = clean(spark, sf_dir)
    df = df.withColumn("total_load", FE.total_load(df))
    df = FE.with_spike_flags(df)
    return df.select(
        *KEYS, "date", "demand_units", "total_load", "cpu_spike", "memory_spike", "high_marketing", "service_stress"
    )


def threshold_flags(spark: SparkSession, sf_dir: str, competitor_limit: float = 0.8, utilization_limit: float = 70) -> DataFrame:
    """Competitor threat above 0.8; high utilisation where CPU and memory exceed 70."""
    df = FE.threshold_flags(clean(spark, sf_dir), competitor_limit, utilization_limit)
    return df.select(
        *KEYS, "date", "demand_units", "competitor_index", "cpu_pct", "memory_pct",
        "competitor_threat", "high_utilization",
    )


def marketing_roi(spark: SparkSession, sf_dir: str, offset: float = 1.0) -> DataFrame:
    """Demand per marketing dollar, smoothed by one."""
    df = FE.marketing_roi(clean(spark, sf_dir), offset)
    return df.select(*KEYS, "date", "demand_units", "marketing_spend_usd", "marketing_roi")


def optional_feature_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each utilisation and business feature group added only when its inputs exist."""
    df, w = _indexed(spark, sf_dir)
    return FE.optional_features(df, w)


def build_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 38-column model-ready feature table, written as parquet."""
    cleaned = write_table(clean(spark, sf_dir), spark, "build_feature_table", "usage_clean")
    complete = write_table(FE.complete_features(cleaned), spark, "build_feature_table", "complete_features")
    return write_table(FE.standardized_features(complete), spark, "build_feature_table", "model_ready_features")


def read_cleaned_export(spark: SparkSession, path: str) -> DataFrame:
    """Clean usage from a CSV folder. Its dates must all be real yyyy-MM-dd days or missing; anything else stops the job."""
    as_text = StructType([StructField(f.name, StringType() if f.name == "date" else f.dataType) for f in SCHEMAS["usage_raw"]])
    return csv_scan(spark, path, as_text).withColumn("date", parse_date_strict("date"))


def feature_driver_ranking(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` of the 37 model features that correlate most with demand, in absolute value.

    Starts from the exported clean table, whose dates it reads strictly. Also writes the standardised
    table, which has the same correlations.
    """
    export = csv_sink(clean(spark, sf_dir).select(*C.USAGE_COLUMNS), f"{job_dir(spark, 'feature_driver_ranking')}/usage_clean_csv")
    cleaned = write_table(read_cleaned_export(spark, export), spark, "feature_driver_ranking", "usage_clean")
    complete = write_table(FE.complete_features(cleaned), spark, "feature_driver_ranking", "complete_features")
    write_table(FE.standardized_features(complete), spark, "feature_driver_ranking", "model_ready_features")
    return S.top_correlations(complete, "demand_units", [c for c in complete.columns if c != "demand_units"], k)


def _quantile_measures(df: DataFrame) -> dict:
    return {
        "cpu_pct": F.col("cpu_pct"),
        "memory_pct": F.col("memory_pct"),
        "marketing_spend_usd": F.col("marketing_spend_usd"),
        "total_load": F.col("cpu_pct") + F.col("memory_pct"),
    }


def usage_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact interpolated quantiles of CPU, memory, spend and total load."""
    df = clean(spark, sf_dir)
    return S.exact_quantiles(df, _quantile_measures(df), QUANTILES)


def approx_usage_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quantiles of the same measures from mergeable sketches (rank error n / accuracy)."""
    df = clean(spark, sf_dir)
    return S.approx_quantiles(df, _quantile_measures(df), QUANTILES, accuracy)


def standardize_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Population z-scores of the six measures over complete clean rows."""
    df = C.drop_incomplete(clean(spark, sf_dir))
    measures = C.USAGE_MEASURES[1:]
    out = S.standardize(df, measures, prefix="z_")
    return out.select(*KEYS, "date", "demand_units", *[f"z_{c}" for c in measures])


def usage_correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of measures over complete rows."""
    df = C.drop_incomplete(clean(spark, sf_dir))
    return S.corr_matrix(df, C.USAGE_MEASURES)


TOP_FEATURES = [
    "cpu_pct", "memory_pct", "active_instances", "avg_temperature_c", "marketing_spend_usd", "competitor_index",
    "demand_lag_1", "demand_lag_7", "demand_lag_30", "demand_rolling_mean_7", "demand_rolling_std_7",
]


def top_demand_correlations(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Ten features most correlated with demand, in absolute value, over complete rows."""
    w = C.usage_window()
    df = clean(spark, sf_dir).withColumns(
        {
            "demand_lag_1": lag_column("demand_units", 1, w),
            "demand_lag_7": lag_column("demand_units", 7, w),
            "demand_lag_30": lag_column("demand_units", 30, w),
            "demand_rolling_mean_7": rolling_mean("demand_units", 7, w),
            "demand_rolling_std_7": rolling_std("demand_units", 7, w),
        }
    )
    complete = df.na.drop("any", subset=["demand_units", *TOP_FEATURES])
    return S.top_correlations(complete, "demand_units", TOP_FEATURES, k)


def monthly_demand_trend(spark: SparkSession, sf_dir: str, grain: str = "month") -> DataFrame:
    """Rows, total and mean demand per calendar month."""
    out = R.demand_trend(clean(spark, sf_dir), "date", "demand_units", grain)
    return out.withColumn(grain, F.col(grain).cast("date"))


def demand_histogram(spark: SparkSession, sf_dir: str, bins: int = 20) -> DataFrame:
    """Clean rows counted in twenty equal-width demand bins."""
    return R.histogram(clean(spark, sf_dir), "demand_units", bins)


def demand_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, total and mean demand per region as stored."""
    return R.demand_summary(clean(spark, sf_dir), ["region"])


def metric_impact_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least-squares slope, intercept and correlation of demand on each infrastructure metric."""
    return S.linear_fit(clean(spark, sf_dir), "demand_units", ["cpu_pct", "memory_pct", "active_instances"])


def marketing_roi_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spend, demand and mean marketing return per region and product category."""
    return R.roi_summary(clean(spark, sf_dir), ["region", "product_category"])


WHOLE_TABLE_TRENDS = {
    "cpu_trend": ("cpu_pct", 3),
    "memory_trend": ("memory_pct", 3),
    "instances_trend": ("active_instances", 7),
}


def whole_table_order() -> list:
    """Date first, as a single-table sort by date does; series keys and measures break ties."""
    measures = [F.col(c).asc_nulls_first() for c in C.USAGE_MEASURES]
    return [F.col("date").asc(), *[F.col(k).asc() for k in KEYS], *measures]


def whole_table_lags(spark: SparkSession, sf_dir: str, bucket_rows: int = 1_000_000) -> DataFrame:
    """Lag, lagged-mean, trailing, trend and growth features over all clean usage rows in date order.

    Series are not separated: row ``i`` looks back at rows ``i - k`` of the
    whole date-sorted table, whichever series they belong to. The numbered
    table is written once so the bucketed window pass reads fixed positions.
    """
    indexed = with_global_index(clean(spark, sf_dir), whole_table_order())
    indexed = write_table(indexed, spark, "whole_table_lags", "indexed")
    out = whole_table_features(indexed, FE.TARGET, trends=WHOLE_TABLE_TRENDS, bucket_rows=bucket_rows)
    features = [
        "demand_lag_1", "demand_mean_lag_1", "demand_lag_7", "demand_mean_lag_7", "demand_lag_30",
        "demand_mean_lag_30", "demand_rolling_mean_7", "demand_rolling_std_7", *WHOLE_TABLE_TRENDS, "demand_growth",
    ]
    return out.select("row_index", *KEYS, "date", FE.TARGET, *features)


DATE_FORMAT_AUDIT_SQL = """
SELECT date AS raw_date, count(*) AS rows
FROM usage_raw
WHERE date IS NULL
   OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR try_strptime(date, '%Y-%m-%d') IS NULL
GROUP BY date
"""

MONTHLY_DEMAND_TREND_SQL = "WITH" + CLEAN_USAGE_CTE + """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS rows,
       CAST(sum(demand_units) AS BIGINT) AS total_demand, avg(demand_units) AS mean_demand
FROM clean GROUP BY 1
"""

DEMAND_BY_REGION_SQL = "WITH" + CLEAN_USAGE_CTE + """
SELECT region, count(*) AS rows, CAST(sum(demand_units) AS BIGINT) AS total_demand,
       avg(demand_units) AS mean_demand
FROM clean GROUP BY region
"""

DEMAND_LAGS_SQL = "WITH" + CLEAN_USAGE_CTE + """
SELECT tenant_id, region, product_category, date,
       CAST(row_number() OVER w - 1 AS INTEGER) AS row_index, demand_units,
       lag(demand_units, 1) OVER w AS demand_lag_1,
       lag(demand_units, 7) OVER w AS demand_lag_7,
       lag(demand_units, 30) OVER w AS demand_lag_30
FROM clean
WINDOW w AS (PARTITION BY tenant_id, region, product_category
             ORDER BY date, demand_units NULLS FIRST, cpu_pct NULLS FIRST, memory_pct NULLS FIRST,
                      active_instances NULLS FIRST, avg_temperature_c NULLS FIRST,
                      marketing_spend_usd NULLS FIRST, competitor_index NULLS FIRST)
"""

DEMAND_HISTOGRAM_SQL = "WITH" + CLEAN_USAGE_CTE + """,
bounds AS (SELECT min(demand_units) AS lo, max(demand_units) AS hi FROM clean),
binned AS (
    SELECT CASE WHEN hi = lo THEN 1
                ELSE least(CAST(floor((demand_units - lo) / ((hi - lo) / 20.0)) AS INTEGER) + 1, 20) END AS bin
    FROM clean, bounds WHERE demand_units IS NOT NULL
)
SELECT CAST(r.bin AS INTEGER) AS bin, lo + (r.bin - 1) * (hi - lo) / 20.0 AS lower,
       lo + r.bin * (hi - lo) / 20.0 AS upper, count(x.bin) AS rows
FROM (SELECT range AS bin FROM range(1, 21)) r CROSS JOIN bounds
LEFT JOIN binned x ON x.bin = r.bin
GROUP BY r.bin, lo, hi
"""

USAGE_QUANTILES_SQL = "WITH" + CLEAN_USAGE_CTE + """,
measures AS (
    SELECT 'cpu_pct' AS measure, CAST(cpu_pct AS DOUBLE) AS v FROM clean
    UNION ALL SELECT 'memory_pct', CAST(memory_pct AS DOUBLE) FROM clean
    UNION ALL SELECT 'marketing_spend_usd', marketing_spend_usd FROM clean
    UNION ALL SELECT 'total_load', CAST(cpu_pct + memory_pct AS DOUBLE) FROM clean
),
per_measure AS (
    SELECT measure, count(v) AS n,
           quantile_cont(v, [0.25, 0.5, 0.75, 0.85, 0.9]) AS vals
    FROM measures GROUP BY measure
)
SELECT measure, CAST([0.25, 0.5, 0.75, 0.85, 0.9][i] AS DOUBLE) AS q, n, vals[i] AS value
FROM per_measure CROSS JOIN range(1, 6) AS r(i)
"""

STANDARDIZE_FEATURES_SQL = "WITH" + CLEAN_USAGE_CTE + """,
kept AS (SELECT * FROM clean WHERE COLUMNS(*) IS NOT NULL),
s AS (SELECT avg(cpu_pct) AS m1, stddev_pop(cpu_pct) AS s1, avg(memory_pct) AS m2, stddev_pop(memory_pct) AS s2,
             avg(active_instances) AS m3, stddev_pop(active_instances) AS s3,
             avg(avg_temperature_c) AS m4, stddev_pop(avg_temperature_c) AS s4,
             avg(marketing_spend_usd) AS m5, stddev_pop(marketing_spend_usd) AS s5,
             avg(competitor_index) AS m6, stddev_pop(competitor_index) AS s6 FROM kept)
SELECT tenant_id, region, product_category, date, demand_units,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (cpu_pct - m1) / s1 END AS z_cpu_pct,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (memory_pct - m2) / s2 END AS z_memory_pct,
       CASE WHEN s3 = 0 THEN 0.0 ELSE (active_instances - m3) / s3 END AS z_active_instances,
       CASE WHEN s4 = 0 THEN 0.0 ELSE (avg_temperature_c - m4) / s4 END AS z_avg_temperature_c,
       CASE WHEN s5 = 0 THEN 0.0 ELSE (marketing_spend_usd - m5) / s5 END AS z_marketing_spend_usd,
       CASE WHEN s6 = 0 THEN 0.0 ELSE (competitor_index - m6) / s6 END AS z_competitor_index
FROM kept CROSS JOIN s
"""

QUANTILE_SPIKE_FLAGS_SQL = "WITH" + CLEAN_USAGE_CTE + """,
t AS (SELECT quantile_cont(cpu_pct, 0.9) AS c, quantile_cont(memory_pct, 0.9) AS m,
             quantile_cont(marketing_spend_usd, 0.75) AS k, quantile_cont(cpu_pct + memory_pct, 0.85) AS l FROM clean)
SELECT tenant_id, region, product_category, date, demand_units, cpu_pct + memory_pct AS total_load,
       CAST(coalesce(cpu_pct > c, false) AS INTEGER) AS cpu_spike,
       CAST(coalesce(memory_pct > m, false) AS INTEGER) AS memory_spike,
       CAST(coalesce(marketing_spend_usd > k, false) AS INTEGER) AS high_marketing,
       CAST(coalesce(cpu_pct + memory_pct > l, false) AS INTEGER) AS service_stress
FROM clean CROSS JOIN t
"""

COMPLETE_ROWS_SQL = "WITH" + CLEAN_USAGE_CTE + """
SELECT * FROM clean WHERE COLUMNS(*) IS NOT NULL
"""

NUMERIC_PROJECTION_SQL = """
SELECT demand_units, cpu_pct, memory_pct, active_instances, avg_temperature_c, marketing_spend_usd, competitor_index
FROM (SELECT DISTINCT * FROM usage_raw)
"""

SERIES_ROW_INDEX_SQL = "WITH" + CLEAN_USAGE_CTE + """
SELECT tenant_id, region, product_category, date, demand_units,
       CAST(row_number() OVER w - 1 AS INTEGER) AS row_index
FROM clean""" + USAGE_SERIES_WINDOW

TUKEY_OUTLIER_FILTER_SQL = "WITH" + CLEAN_USAGE_CTE + """,
q AS (SELECT quantile_cont(demand_units, 0.25) AS q1, quantile_cont(demand_units, 0.75) AS q3 FROM clean)
SELECT clean.* FROM clean CROSS JOIN q
WHERE demand_units IS NULL
   OR demand_units BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""

DEMAND_ROLLING_STD_SQL = "WITH" + CLEAN_USAGE_CTE + """
SELECT tenant_id, region, product_category, date, CAST(row_number() OVER w - 1 AS INTEGER) AS row_index,
       CASE WHEN count(demand_units) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
            THEN stddev_samp(demand_units) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END
           AS demand_rolling_std_7
FROM clean""" + USAGE_SERIES_WINDOW

MARKETING_ROI_SQL = "WITH" + CLEAN_USAGE_CTE + """
SELECT tenant_id, region, product_category, date, demand_units, marketing_spend_usd,
       CASE WHEN marketing_spend_usd + 1 = 0 THEN NULL ELSE demand_units / (marketing_spend_usd + 1) END
           AS marketing_roi
FROM clean
"""

THRESHOLD_FLAGS_SQL = "WITH" + CLEAN_USAGE_CTE + """
SELECT tenant_id, region, product_category, date, demand_units, competitor_index, cpu_pct, memory_pct,
       CAST(coalesce(competitor_index > 0.8, false) AS INTEGER) AS competitor_threat,
       CAST(coalesce(cpu_pct > 70 AND memory_pct > 70, false) AS INTEGER) AS high_utilization
FROM clean
"""

CLEAN_USAGE_FEED_SQL = """
SELECT tenant_id,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
       region, product_category, demand_units, cpu_pct, memory_pct, active_instances, avg_temperature_c,
       marketing_spend_usd, competitor_index
FROM (SELECT DISTINCT * FROM usage_raw)
"""

DEMAND_LAGGED_MEANS_SQL = "WITH" + CLEAN_USAGE_CTE + """
SELECT tenant_id, region, product_category, date, CAST(row_number() OVER w - 1 AS INTEGER) AS row_index,
       demand_units,
       CASE WHEN count(demand_units) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) = 1
            THEN avg(demand_units) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) END AS demand_mean_lag_1,
       CASE WHEN count(demand_units) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
            THEN avg(demand_units) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS demand_mean_lag_7,
       CASE WHEN count(demand_units) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30
            THEN avg(demand_units) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS demand_mean_lag_30
FROM clean""" + USAGE_SERIES_WINDOW

MARKETING_ROI_SUMMARY_SQL = "WITH" + CLEAN_USAGE_CTE + """
SELECT region, product_category, count(*) AS rows, sum(marketing_spend_usd) AS total_spend,
       CAST(sum(demand_units) AS BIGINT) AS total_demand,
       avg(CASE WHEN marketing_spend_usd + 1 = 0 THEN NULL ELSE demand_units / (marketing_spend_usd + 1) END)
           AS mean_roi
FROM clean GROUP BY region, product_category
"""

CALENDAR_FEATURES_SQL = "WITH" + CLEAN_USAGE_CTE + """
SELECT tenant_id, region, product_category, date, demand_units,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend,
       CAST(date = last_day(date) AS INTEGER) AS is_month_end,
       CAST(quarter(date) = 1 AS INTEGER) AS season_q1, CAST(quarter(date) = 2 AS INTEGER) AS season_q2,
       CAST(quarter(date) = 3 AS INTEGER) AS season_q3, CAST(quarter(date) = 4 AS INTEGER) AS season_q4
FROM clean
"""
