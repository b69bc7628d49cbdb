"""A CSV folder returns every value as it was."""

import os

from demandkit.sources import csv_scan, csv_sink


def test_round_trip_of_awkward_values(spark, tmp_path):
    # Invented text: empty, padded, quoted, broken over lines, non-Latin, and like the null mark.
    texts = [None, "", " padded ", 'a "quoted", text', "two\nlines", "漢字 é 😀", "\\N", "\\\\N", "\\"]
    df = spark.createDataFrame([(t, i if i % 2 else None, i / 3 if i % 3 else None) for i, t in enumerate(texts)], "t string, n bigint, x double")
    csv_sink(df, f"{tmp_path}/out")
    assert sorted(csv_scan(spark, f"{tmp_path}/out", df.schema).collect(), key=repr) == sorted(df.collect(), key=repr)


def test_a_second_write_replaces_the_first(spark, tmp_path):
    for rows in ([(1,), (2,)], [(3,)]):
        df = spark.createDataFrame(rows, "n bigint")
        csv_sink(df, f"{tmp_path}/out")
    assert csv_scan(spark, f"{tmp_path}/out", df.schema).collect() == [(3,)]
    # A write that did not end leaves the last whole table in place.
    os.makedirs(f"{tmp_path}/out/version=000000000002-broken")
    assert csv_scan(spark, f"{tmp_path}/out", df.schema).collect() == [(3,)]
