"""The five stages, one after the other, on a few invented documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

PASSAGE = "this is the passage of a benchmark item that no training text may hold at all"


def fill(k):
    return " ".join(f"w{k}x{i}" for i in range(80)) + "."


@pytest.fixture()
def tables(spark, documents, tmp_path):
    spark.createDataFrame([(1, PASSAGE), (2, "w3x5"), (3, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def write(docs):
        docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)

    return write


def test_each_stage_takes_effect(spark, documents, odd_rows, tables):
    texts = {20: fill(1), 21: fill(1) + " tail", 22: f"{fill(2)} {PASSAGE}", 23: fill(3), 24: "12 34"}
    docs = documents([*odd_rows, *((i, t, "en", "a", 1, 1, "x") for i, t in texts.items())])
    folder = tables(docs)
    rows, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = corpus_pipeline.stored(stage(spark, rows, folder), name)
        assert rows.columns == docs.columns
        kept.append({r.doc_id for r in rows.collect()})
    assert 24 not in kept[0] and {20, 21, 22, 23, 4} <= kept[0]
    assert {20, 22, 23} <= kept[1]
    assert {20, 22, 23} <= kept[2]
    # A benchmark item of one word drops nothing.
    assert 22 not in kept[3] and {20, 23} <= kept[3]
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.where(~F.col("doc_id").isin(list(kept[3]))).where("doc_id is not null").count() == 0 and mixed.count() > 0


def test_one_row_of_each_group_stays_by_id_and_text(spark, documents):
    same = (5, fill(1), "en", "a", 1, 1, "x")
    rows = [same, same, (5, fill(2), "en", "a", 1, 1, "x"), (None, fill(1), "en", "a", 1, 1, "x"), (3, fill(4), "en", "a", 1, 1, "x"), (9, fill(4), "en", "a", 1, 1, "x")]
    rows += [(None, fill(6), "en", "a", 1, 1, "x")] * 2
    got = corpus_pipeline.keep_one_of_each_group(spark, documents(rows), "")
    assert sorted((r.doc_id or 0, r.text) for r in got.collect()) == [(0, fill(6)), (3, fill(4)), (5, fill(1)), (5, fill(2))]


def test_empty_table(spark, documents, tables):
    assert corpus_pipeline.run(spark, tables(documents([]))).collect() == []
