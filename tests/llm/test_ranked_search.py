"""Search results against scores computed for every document."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from demandkit.llm import jobs, ranked_search
from demandkit.llm.ranked_search import build_index, search

from tests.llm.conftest import rows_of


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, best=50):
    """item_id, rank, doc_id and score by scoring every document."""
    docs = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs, n_words = sum(bool(t) for _, t in docs), sum(len(t) for _, t in docs)
    holding = {}
    for _, own in docs:
        for t in set(own):
            holding[t] = holding.get(t, 0) + 1
    out = []
    for item_id, text in items:
        found = []
        for doc_id, own in docs:
            m, score = 50 + 50 * len(own) * n_docs // n_words, 0
            for t in set(terms(text)) & set(own):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                score += weight * (1_000_000_000 * own.count(t) // (1000 * own.count(t) + 20 * m))
            if score:
                found.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:best], 1)]
    return sorted(out)


@pytest.fixture()
def small_blocks(monkeypatch):
    """Blocks of 16 documents, so that a small table has many of them."""
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 16)


def test_equals_scores_of_all_documents(spark, documents):
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "é", "Fish", "fish", "漢字"]
    say = lambda n: rng.choice((" ", ", ", "\n")).join(rng.choices(vocabulary, weights=[1 / (i + 1) for i in range(len(vocabulary))], k=n))
    texts = [say(rng.choice((0, 1, 5, 40, 200))) for _ in range(400)] + ["", None, "!!!"] + ["same text"] * 70
    items = [(i, say(rng.choice((1, 3, 20)))) for i in range(20)] + [(90, ""), (91, None), (92, "unknown"), (93, "Same")]
    index = build_index(documents(rows_of(texts)).repartition(3), shard_bytes=20_000)
    got = search(index, spark.createDataFrame(items + items[:2], "item_id bigint, text string"), best=20).collect()
    assert sorted(map(tuple, got)) == brute_force(list(enumerate(texts, 1)), items, best=20)


def test_skipped_blocks_hold_none_of_the_best(small_blocks):
    """A shard alone, so that most of its blocks can be skipped."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["common", "often", "also", "rare"], weights=[90, 40, 20, 1], k=rng.randint(1, 30))) for _ in range(900)]
    ids, lengths, lists = ranked_search.index_shard(pa.array(range(900)), pa.array(texts))
    weights = {"common": 5, "often": 60, "also": 300, "rare": 4000}
    rows = lists.append_column("weight", pa.array([weights[t] for t in lists["term"].to_pylist()]))
    rows = rows.append_column("items", pa.array([[{"item_id": 1, "text_hash": 2}]] * len(rows)))
    unpacked = []
    original = ranked_search._Lists.scores
    ranked_search._Lists.scores = lambda self, term, part: unpacked.append((term, part)) or original(self, term, part)
    try:
        found = ranked_search.search_shard(rows, ids, lengths, 900, int(lengths.sum()), 5)
    finally:
        ranked_search._Lists.scores = original
    strength = lambda text, t: 10**9 * text.split().count(t) // (1000 * text.split().count(t) + 20 * (50 + 50 * len(text.split()) * 900 // int(lengths.sum())) )
    scores = sorted(((sum(w * strength(text, t) for t, w in weights.items()), -i) for i, text in enumerate(texts)), reverse=True)
    assert list(zip(found["score"].to_pylist(), found["doc_id"].to_pylist())) == [(s, -i) for s, i in scores[:5]]
    assert len(set(unpacked)) < 0.6 * sum(len(np.frombuffer(b, ranked_search.BLOCK)) for b in lists["blocks"].to_pylist())


def test_odd_and_empty_tables(spark, documents, odd_rows):
    items = spark.createDataFrame([(1, "text word5")], "item_id bigint, text string")
    got = search(build_index(documents(odd_rows)), items).collect()
    assert {r.doc_id for r in got} == {None, 4, 7, 9} and len(got) == 5
    assert search(build_index(documents([])), items).collect() == []
    assert search(build_index(documents(odd_rows)), items.limit(0)).collect() == []


def test_job_over_the_tables(spark, small_dir):
    table = lambda name: [tuple(r) for r in spark.read.parquet(f"{small_dir}/{name}.parquet").select({"documents": "doc_id", "benchmark": "item_id"}[name], "text").collect()]
    assert sorted(map(tuple, jobs.benchmark_search(spark, small_dir).collect())) == brute_force(table("documents"), table("benchmark"))
