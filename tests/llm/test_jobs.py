"""The corpus jobs over the odd tables against short direct versions of what they report."""

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
import xxhash

from demandkit.llm import jobs

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def docs(spark, odd):
    return [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "lang", "source").collect()]


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def in_fold(doc_id, folds, fold):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == fold


def test_contamination(spark, odd, docs):
    windows = {}
    for item_id, text in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect():
        words = PLAIN.findall(lower(text))
        for i in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item_id))
    lengths, want = {len(w) for w in windows}, []
    for doc_id, text, *_ in docs:
        words, hit, items = PLAIN.findall(lower(text)), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if found := windows.get(tuple(words[i : i + n])):
                    hit |= set(range(i, i + n))
                    items |= found
        want.append((doc_id, len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    got = rows(jobs.benchmark_contamination(spark, odd), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == sorted(want, key=repr)


def test_fingerprints_and_groups(spark, odd, docs):
    prints = {}
    for doc_id, text, *_ in docs:
        words = SPACED.findall(lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(len(words) - 2, min(len(words), 1)))]
        votes = Counter(b for h in hashes for b in range(64) if h >> b & 1)
        prints.setdefault(sum(1 << b for b, n in votes.items() if 2 * n > len(hashes)), []).append(doc_id)
    group = {}
    for start in prints:
        stack, members = [start] if start not in group else [], []
        while stack:
            code = stack.pop()
            if code not in group:
                group[code] = members
                members += prints[code]
                stack += [c for c in prints if c not in group and (c ^ code).bit_count() <= 3]
    want = [(doc_id, f"{code:016x}", min(group[code])) for code, ids in prints.items() for doc_id in ids]
    assert rows(jobs.near_duplicate_groups(spark, odd), "doc_id", "fingerprint", "component_id") == sorted(want, key=repr)


def test_quality_figures(spark, odd, docs):
    want = []
    for doc_id, text, *_ in docs:
        words, text = SPACED.findall(text or ""), text or ""
        grams = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        again = {j for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = Counter(line for line in text.split("\n") if SPACED.search(line))
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        want.append((doc_id, len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(again), len(words) < 50 or len(again) > len(words) / 2))
    got = jobs.document_quality(spark, odd)
    assert rows(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == sorted(want, key=repr)
    assert got.where("kept AND base_failed").count() == 0


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, odd, docs):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    want = []
    for doc_id, text, *_ in docs:
        spans = [(m.start(), i, m.end(), kind) for i, (kind, (pattern, valid)) in enumerate(kinds.items()) for m in re.finditer(pattern, text or "") if valid(m[0])]
        counts = [sum(s[3] == kind for s in spans) for kind in kinds]
        want.append((doc_id, *counts, sha(",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)))))
    assert rows(jobs.personal_data_scan(spark, odd), "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == sorted(want, key=repr)


def test_mix(spark, odd, docs):
    size = Counter()
    for _, text, _, source in docs:
        size[source] += len(SPACED.findall(text or ""))
    sources = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    target, left, open_ = {}, 1.5 * sum(size.values()), set(sources)
    while full := {s for s in open_ if left * weight[s] / sum(weight[o] for o in open_) > 2 * size[s]}:
        target |= {s: 2.0 * size[s] for s in full}
        left, open_ = left - sum(2 * size[s] for s in full), open_ - full
    target |= {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
    taken, seen = Counter(), {doc_id: source for doc_id, _, _, source in docs}
    for r in jobs.source_mix(spark, odd).collect():
        source = seen[r.doc_id]
        assert (r.source_size, r.target) == (size[source], pytest.approx(target[source])) and 0 <= r.taken <= 2 * r["size"]
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 20 for s in sources)


def test_languages_of_held_out_documents(spark, odd, docs):
    lang = {doc_id: (text, lang) for doc_id, text, lang, _ in docs}
    got = jobs.document_language(spark, odd).collect()
    assert len(got) == len(docs) and all(r.held_out == in_fold(r.doc_id, 5, 0) and 0 <= r.score <= 1 for r in got)
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, lang[r.doc_id][0] or ""))) for r in got)
    told = [r.lang_pred == lang[r.doc_id][1] for r in got if r.held_out and r.lang_pred != "und" and lang[r.doc_id][1]]
    assert sum(told) >= 0.95 * len(told) > 50


def test_toxicity_of_held_out_documents(spark, medium_dir):
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    got = jobs.document_toxicity(spark, medium_dir).collect()
    assert all(r.held_out == in_fold(r.doc_id, 4, 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    clean = [r.predicted for r in got if r.held_out and toxic.get(r.doc_id) == 0]
    assert sum(clean) <= 0.1 * len(clean)


def test_page_texts(spark, odd):
    got = jobs.page_main_text(spark, odd).collect()
    assert len(got) == spark.read.parquet(f"{odd}/pages.parquet").count()
    assert all(r.n_chars == len(r.text) and r.text == r.text.strip() and "<p" not in r.text for r in got)
    assert sum(r.n_chars > 0 for r in got) > 0.9 * len(got)
