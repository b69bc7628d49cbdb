"""Benchmark hits against a search of all windows."""

import random
import re

from demandkit.llm.decontamination import contamination_report

from tests.llm.conftest import rows_of


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, items):
    own, hit, names = words(text), set(), set()
    for name, item in items:
        theirs = words(item)
        n = min(10, len(theirs))
        windows = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                names.add(str(name))
    return len(own), len(hit), sorted(names)


def test_equals_a_search_of_all_windows(spark, documents):
    rng = random.Random(5)
    vocabulary = ["Red", "green", "Blau", "É", "é", "x1", "two", "three"]
    say = lambda n: rng.choice((" ", ", ", "-")).join(rng.choices(vocabulary, k=n))
    items = [(i, say(rng.choice((3, 9, 10, 11, 25)))) for i in range(12)] + [(90, ""), (91, None)]
    texts = [say(20) + " " + rng.choice(items[:12])[1].upper() + " " + say(8) if i % 2 else say(30) for i in range(30)]
    report = contamination_report(documents(rows_of(texts)), spark.createDataFrame(items, "item_id bigint, text string"))
    got = [(r.n_words, r.n_hit, r.item_ids) for r in report.orderBy("doc_id").collect()]
    assert got == [brute_force(t, items) for t in texts]


def test_texts_that_repeat_themselves(spark, documents):
    beat = lambda n, *words: " ".join((words * n)[:n])
    items = [(1, beat(14, "na")), (2, beat(17, "tick", "tock")), (3, beat(23, "one", "two", "three"))]
    texts = [beat(n, *w) + " end" for n in (9, 10, 31) for w in (("na",), ("tock", "tick"), ("two", "three", "one"))]
    report = contamination_report(documents(rows_of(texts)), spark.createDataFrame(items, "item_id bigint, text string"))
    got = [(r.n_words, r.n_hit, r.item_ids) for r in report.orderBy("doc_id").collect()]
    assert got == [brute_force(t, items) for t in texts]
