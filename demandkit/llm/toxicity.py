"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick.

Disguised spellings are folded first: look-alike letters of other scripts and
digits that stand for letters. The lexicon holds whole words and word
beginnings (so inflected forms match), each weighted by how much more often
labelled toxic texts contain it than clean ones. Phrases that clean texts hold
are exceptions. The weights found in a text are normalised by its length.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm.common import stored

THRESHOLD = 0.3
# Labelled texts of either kind to learn from. This also bounds the lexicon, whose entries each need some of them.
TRAIN_DOCS = 10_000
# An entry weighs its log odds less CAUTION standard errors, and counts if that is at least MIN_ODDS.
# Lower values find words of fewer texts, but in large samples also harmless words that toxic texts hold a little more often.
MIN_DOCS = 3
MIN_ODDS = 1.0
CAUTION = 2.5
STEMS = range(4, 8)

# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕԁһӏκοανρτ", "aeopcyxijsdhlkoavpt"))
# Digits and signs that stand for letters.
LEET = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a"}


def _folding() -> dict[int, str]:
    """Single characters to what they are read as; ASCII that is no part of a word becomes a space."""
    table = {code: " " for code in range(128) if not chr(code).isalnum()}
    table |= {ord(a): b for a, b in (LOOKALIKES | LEET).items()}
    # Full-width and mathematical letters have a plain letter as their compatibility form.
    for code in [*range(0xFF21, 0xFF5B), *range(0x1D400, 0x1D7CC)]:
        plain = unicodedata.normalize("NFKC", chr(code)).lower()
        if plain.isascii() and plain.isalpha():
            table[code] = plain
    return table


FOLDING = _folding()


def fold(text: str | None) -> str:
    """``text`` in lower case with disguises undone, words separated by spaces and a space at both ends."""
    return f" {(text or '').lower().translate(FOLDING)} "


@dataclass
class Lexicon:
    """Weights of entries: ``" word "`` matches a whole word, ``" stem"`` a beginning. Exceptions are phrases."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)

    def automaton(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            machine.add_word(entry, (len(entry), weight))
        if self.weights:
            machine.make_automaton()
        return machine


def hits(folded: str, machine: ahocorasick.Automaton) -> Iterator[tuple[str, str, str, float]]:
    """Each matched word with the words before and after it, and the weight of its heaviest entry."""
    if not len(machine):
        return
    found: dict[int, float] = {}
    for end, (size, weight) in machine.iter(folded):
        start = end - size + 2
        found[start] = max(weight, found.get(start, 0.0))
    for start, weight in found.items():
        end = folded.index(" ", start)
        before = folded[max(start - 60, 0) : start].split()[-1:]
        after = folded[end : end + 60].split()[:1]
        yield "".join(before), folded[start:end], "".join(after), weight


def _contexts(folded: str, machine: ahocorasick.Automaton) -> set[tuple[str, str]]:
    """Each entry found, with the words around it."""
    found = set()
    for end, (size, _) in machine.iter(folded):
        start = end - size + 1
        stop = folded.index(" ", start + 1)
        found.add((folded[start : end + 1], f"{folded[max(start - 20, 0) : start]}|{folded[stop : stop + 20]}"))
    return found


def _terms(folded: str) -> set[str]:
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEMS if len(w) >= n}


def _phrases(folded: str, machine: ahocorasick.Automaton) -> set[str]:
    return {p for before, word, after, _ in hits(folded, machine) for p in (f"{before} {word}", f"{word} {after}")}


def _document_counts(rows: DataFrame, split) -> DataFrame:
    """How many toxic and clean texts hold each term that ``split`` finds: term, toxic, clean."""

    def count(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            totals = {0: Counter(), 1: Counter()}
            for text, toxic in zip(table["text"], table["toxic"]):
                totals[int(toxic)].update(split(fold(text)))
            terms = list(totals[0].keys() | totals[1].keys())
            if terms:
                yield pd.DataFrame({"term": terms, "toxic": [totals[1][t] for t in terms], "clean": [totals[0][t] for t in terms]})

    counted = rows.mapInPandas(count, "term string, toxic bigint, clean bigint")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _context_counts(rows: DataFrame, machine: ahocorasick.Automaton) -> DataFrame:
    """In how many different surroundings toxic texts hold each entry: term, contexts."""

    def look(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            found = {pair for text in table["text"] for pair in _contexts(fold(text), machine)}
            if found:
                yield pd.DataFrame(list(found), columns=["term", "context"])

    found = rows.where("toxic = 1").select("text").mapInPandas(look, "term string, context string").distinct()
    return found.groupBy("term").agg(F.count("*").alias("contexts"))


def sample_labels(labels: DataFrame, max_docs: int = TRAIN_DOCS) -> DataFrame:
    """About ``max_docs`` rows of each label of ``labels`` (doc_id, toxic), chosen by a hash of the id.

    The sample is small whatever the number of labels, so it can be broadcast to the texts.
    """
    rows = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    chance = F.when(F.col("toxic") == 1, min(1.0, max_docs / sizes.get(1, 1))).otherwise(min(1.0, max_docs / sizes.get(0, 1)))
    return rows.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(2**53)) <= chance)


def fit_lexicon(labelled: DataFrame) -> Lexicon:
    """A lexicon from ``labelled`` (text, toxic) rows; rows without either are ignored.

    The texts are read several times, so they are stored first. Pass a bounded
    number of them (see ``sample_labels``).
    """
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text is not null and toxic in (0, 1)")
    rows = stored(rows, "labelled_texts")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon({})
    toxic, clean = sizes[1] + 1, sizes[0] + 1
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    weight = odds - CAUTION * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    telling = (F.col("toxic") >= MIN_DOCS) & (weight >= MIN_ODDS)
    counts = _document_counts(rows, _terms).where(telling)
    terms = {r["term"]: r for r in counts.collect()}
    # Copies of one toxic text make all its words look toxic. Those always have the same
    # neighbours, so an entry counts only as often as its surroundings differ.
    candidates = Lexicon(dict.fromkeys(terms, 0.0)).automaton()
    seen = rows.sparkSession.createDataFrame([(t, r["toxic"], r["clean"]) for t, r in terms.items()], "term string, toxic bigint, clean bigint")
    if terms:
        seen = seen.join(_context_counts(rows, candidates), "term").withColumn("toxic", F.least("toxic", "contexts"))
    lexicon = Lexicon({r["term"]: r["weight"] for r in seen.where(telling).select("term", weight.alias("weight")).collect()})

    machine = lexicon.automaton()
    phrases = _document_counts(rows, lambda folded: _phrases(folded, machine))
    harmless = phrases.where((F.col("clean") >= MIN_DOCS) & (F.col("toxic") == 0))
    lexicon.exceptions = {r["term"] for r in harmless.collect()}
    return lexicon


def toxicity(text: str | None, lexicon: Lexicon, machine: ahocorasick.Automaton) -> float:
    """A score from 0 to 1: the weights found, over a length term that grows with the logarithm of the words."""
    folded = fold(text)
    total = sum(
        weight
        for before, word, after, weight in hits(folded, machine)
        if f"{before} {word}" not in lexicon.exceptions and f"{word} {after}" not in lexicon.exceptions
    )
    if not total:
        return 0.0
    return 1 - math.exp(-total / (2 + 2 * math.log1p(folded.count(" ") / 200)))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD``).

    Null and empty texts score 0, and so does everything under an empty
    lexicon. Every row is scored alone, so repeated rows get equal scores.
    Other columns stay; those named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        machine = shared.value.automaton()
        return pd.Series([toxicity(t, shared.value, machine) for t in texts], dtype="float64")

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
