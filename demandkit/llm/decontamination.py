"""Finds benchmark passages in documents by winnowing.

A passage counts from ``window`` consecutive words. Every text is reduced to
the smallest hash of each run of neighbouring word k-grams. A shared passage
of ``window`` words always has such a hash in common, so joining the
fingerprints of documents and benchmark items misses none. Hits are then
extended word by word: a word is contaminated if it lies in a window that the
item also holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm.common import document_key, stored

WINDOW = 10
GRAM = 5
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of ASCII letters, digits and all non-ASCII characters, with A-Z in lower case."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def _grams(words: Column, size: int) -> Column:
    """A hash of every ``size`` consecutive words, in order; empty for shorter texts."""
    last = F.size(words) - (size - 1)
    at = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(F.slice(words, i, size)))


def _places(texts: DataFrame, key: str, size: int, span: int) -> DataFrame:
    """The winnowed grams of ``texts`` (key, words): key, print, at, lead and context.

    Of every ``span`` neighbouring grams the one with the smallest hash is chosen, the first of
    equal ones, so a passage that two texts share has its chosen gram at the same place in both.
    ``context`` holds the gram with up to ``span - 1`` words on each side, and ``lead`` how many stand
    ahead of it. Hits can be extended from these words alone, so no text is read again or shuffled.
    """
    margin = span - 1
    grams = texts.select(key, "words", _grams(F.col("words"), size).alias("grams"))
    last = F.size("grams") - margin
    starts = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    near = lambda i: F.slice("grams", i, span)
    chosen = F.array_distinct(F.transform(starts, lambda i: (i + F.array_position(near(i), F.array_min(near(i))) - 2).cast("int"))) if span > 1 else F.transform(starts, lambda i: i - 1)
    places = F.transform(
        chosen,
        lambda at: F.struct(
            F.get("grams", at).alias("print"),
            at.alias("at"),
            F.least(at, F.lit(margin)).alias("lead"),
            F.slice("words", F.greatest(at - margin, F.lit(0)) + 1, F.least(at, F.lit(margin)) + size + margin).alias("context"),
        ),
    )
    return grams.select(key, F.explode(places).alias("g")).select(key, "g.*")


def _extended(pairs: DataFrame, size: int, window: int) -> DataFrame:
    """The windows that both sides of each hit hold: doc, item_id, start (in the document)."""
    margin = window - size
    # Windows that hold the gram start 0 to ``margin`` words ahead of it.
    shift = F.explode(F.sequence(F.lit(0), F.lit(margin)))
    rows = pairs.withColumn("shift", shift).where((F.col("shift") <= F.col("lead")) & (F.col("shift") <= F.col("item_lead")))
    ours = F.slice("context", F.col("lead") - F.col("shift") + 1, window)
    theirs = F.slice("item_context", F.col("item_lead") - F.col("shift") + 1, window)
    same = (F.size(ours) == window) & (ours == theirs)
    return rows.where(same).select("doc", "item_id", (F.col("at") - F.col("shift")).alias("start"))


def _matches(docs: DataFrame, items: DataFrame, size: int, span: int, window: int) -> DataFrame:
    """Shared windows of ``window`` words: doc, item_id, start, length."""
    item_places = _places(items, "item", size, span).select(
        F.col("item.item_id").alias("item_id"), "print", F.col("lead").alias("item_lead"), F.col("context").alias("item_context")
    )
    item_places = stored(item_places.distinct(), "benchmark_places")
    # Few grams of the corpus are in the benchmark, so their hashes are looked up before anything else.
    known = stored(item_places.select("print").distinct(), "benchmark_prints")
    words = docs.select(document_key().alias("doc"), words_of(F.col("text")).alias("words"))
    hits = stored(_places(words, "doc", size, span).join(known, "print"), "document_hits")
    pairs = hits.join(item_places, "print")
    return _extended(pairs, size, window).distinct().withColumn("length", F.lit(window))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Every window of a benchmark item in every document: doc, item_id, start and length (in words).

    An item shorter than ``window`` words, but not empty, is one window.
    """
    items = benchmark.select(
        F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item"), words_of(F.col("text")).alias("words")
    ).where(F.size("words") > 0).distinct()
    length = F.least(F.size("words"), F.lit(window))
    items = stored(items.withColumn("length", length), "benchmark_words")
    found = None
    # At most ``window`` lengths, whatever the size of the benchmark.
    for row in items.select("length").distinct().orderBy("length").collect():
        n = row["length"]
        size = min(gram, n) if n == window else n
        part = _matches(docs, items.where(F.col("length") == n).drop("length"), size, n - size + 1, n)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.select(document_key().alias("doc"), F.lit(None).cast("bigint").alias("item_id"), F.lit(0).alias("start"), F.lit(0).alias("length")).limit(0)
    return found


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words inside a benchmark window), item_ids and contaminated.

    Null and empty texts have no words and no hits. An empty benchmark
    contaminates nothing. Rows that repeat both id and text get the same
    figures. Items without an id taint words but are not listed. Extra
    columns of either table are ignored.
    """
    docs = docs.select("doc_id", "text")
    found = stored(benchmark_matches(docs, benchmark, window, gram), "benchmark_matches")
    end = F.col("start") + F.col("length") - 1
    words = found.select("doc", F.explode(F.sequence("start", end)).alias("at")).distinct().groupBy("doc").count()
    items = found.groupBy("doc").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    hits = words.join(items, "doc").withColumnRenamed("count", "n_hit")
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    rows = docs.select("doc_id", document_key().alias("doc"), n_words.alias("n_words")).join(hits, "doc", "left")
    return rows.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), F.col("n_hit").isNotNull().alias("contaminated"),
    )
