"""Quarantine, strict dates and the ranking of features, on small invented rows."""

import pytest
from pyspark.sql import functions as F

from demandkit.functions import parse_date_strict
from demandkit.plans import usage
from demandkit.sources import SCHEMAS

ROWS = [
    (1, "2025-01-03", "r", "p", 5, 50, 60, 3, 1.0, 2.0, 0.5), (1, "2025-02-30", "r", "p", None, 50, 60, 3, 1.0, 2.0, 0.5),
    (1, " 2025-01-03", "r", "p", 5, 50, 60, 3, 1.0, 2.0, 0.5), (2, "2025-01-04", "r", "p", None, None, 60, 3, None, 2.0, 0.5),
    (2, None, "r", "p", 5, 50, 60, 3, 1.0, 2.0, 0.5), (1, "2025-01-03", "r", "p", 5, 50, 60, 3, 1.0, 2.0, 0.5),
]


@pytest.fixture()
def tables(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMAS["usage_raw"]).write.parquet(f"{tmp_path}/usage_raw.parquet")
    return str(tmp_path)


def test_quarantine_keeps_every_row_with_its_first_reason(spark, tables):
    got = usage.quarantine_usage_rows(spark, tables)
    assert sorted((r.tenant_id, str(r.date), r.reason) for r in got.collect()) == [
        (1, " 2025-01-03", "bad_date"), (1, "2025-02-30", "bad_date"), (2, "2025-01-04", "missing_demand"), (2, "None", "bad_date"),
    ]
    folder = got.inputFiles()[0].rsplit("/", 2)[0]
    assert spark.read.parquet(f"{folder}/usage_valid").collect() == [ROWS[0], ROWS[5]]
    assert spark.read.parquet(f"{folder}/row_counts").first() == (6, 2, 4)


def test_a_wrong_date_stops_a_strict_read_and_null_passes(spark):
    read = lambda *texts: spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date_strict("t")).collect()
    assert [str(r[0]) for r in read("2025-12-31", None)] == ["2025-12-31", "None"]
    for wrong in ("2025-02-30", "", "2025-12-31 00:00:00"):
        with pytest.raises(Exception, match="not a date in the form yyyy-MM-dd"):
            read("2025-12-31", wrong)


def test_cleaned_exports_are_read_strictly(spark, tmp_path):
    header = ",".join(f.name for f in SCHEMAS["usage_raw"])
    for name, date in (("good", "2025-01-03"), ("bad", "03/01/2025")):
        with open(f"{tmp_path}/{name}.csv", "w") as out:
            out.write(f"{header}\n1,{date},r,p,5,50,60,3,1.0,2.0,0.5\n")
    assert str(usage.read_cleaned_export(spark, f"{tmp_path}/good.csv").first().date) == "2025-01-03"
    with pytest.raises(Exception, match="03/01/2025"):
        usage.read_cleaned_export(spark, f"{tmp_path}/bad.csv").collect()


def test_feature_drivers_are_correlations_of_the_written_features(spark, small_dir):
    ranked = usage.feature_driver_ranking(spark, small_dir).orderBy("rank").collect()
    table = usage.build_feature_table(spark, small_dir)
    features = [c for c in table.columns if c != "demand_units"]
    assert len(features) == 37
    corr = table.agg(*[F.abs(F.corr(c, "demand_units")).alias(c) for c in features]).first().asDict()
    best = sorted((-round(v, 9), k) for k, v in corr.items() if v is not None)[:10]
    assert [r.feature for r in ranked] == [name for _, name in best]
    assert [r.abs_corr for r in ranked] == pytest.approx([-v for v, _ in best], abs=6e-4)
