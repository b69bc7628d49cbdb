"""Language identification that allows for several languages in one text.

Each language has probabilities of hashed byte trigrams, learned from
labelled texts. A text is a mixture: each of its words is in one language, and
expectation-maximisation estimates the shares of the languages. A further
language joins the set only if the likelihood gains more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 16
TRAIN_DOCS = 2_000
ROUNDS = 20
# Share of a text that its main language needs to be trusted.
MAIN_SHARE = 1 / 3
# Bytes that are no part of a word become spaces: ASCII other than letters.
_FOLD = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint32)


@dataclass
class LanguageModel:
    """Known languages and, per trigram bucket, their log probabilities (buckets x languages)."""

    languages: list[str]
    log_probs: np.ndarray


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed trigrams of ``text`` and where each of its words starts among them."""
    raw = f"  {text.lower()} ".encode("utf-8", "replace")
    codes = _FOLD[np.frombuffer(raw, dtype=np.uint8)]
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    keep = (b != 32) | (c != 32)  # runs of spaces say nothing
    hashed = (a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA6B) + c * np.uint32(0xC2B2AE35)) >> np.uint32(16)
    starts = (b == 32) & (c != 32)
    return hashed[keep], np.flatnonzero(starts[keep])


def fit_languages(labelled: DataFrame, max_docs: int = TRAIN_DOCS) -> LanguageModel:
    """A model from ``labelled`` (text, lang) rows; rows without either are ignored.

    It learns from about ``max_docs`` texts of each language, chosen by a hash of the text.
    """
    rows = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    chances = {r["lang"]: min(1.0, max_docs / r["count"]) for r in rows.groupBy("lang").count().collect()}
    languages = sorted(chances)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), dtype=np.float32))

    def count(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for table in tables:
            for text, lang in zip(table["text"], table["lang"]):
                totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                totals[lang] += np.bincount(trigrams(text)[0], minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            if len(seen):
                yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    chance = F.create_map(*[F.lit(x) for pair in chances.items() for x in pair])[F.col("lang")]
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(2**53))
    counted = rows.where(draw <= chance).mapInPandas(count, "lang string, bucket bigint, n bigint")
    # One row per language and bucket at most.
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((BUCKETS, len(languages)), 0.1)
    column = table["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(dtype=int)
    counts[table["bucket"].to_numpy(dtype=int), column] += table["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _mixture(words: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the columns of ``words`` (log likelihoods, words x languages), and the log likelihood."""
    top = words.max(axis=1, keepdims=True)
    likely = np.exp(words - top)
    shares = np.full(words.shape[1], 1 / words.shape[1])
    for _ in range(ROUNDS):
        joint = likely * shares
        new = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
        done = np.abs(new - shares).max() < 1e-3
        shares = new
        if done:
            break
    return shares, float((np.log(likely @ shares) + top[:, 0]).sum())


def language_shares(text: str | None, model: LanguageModel) -> dict[str, float]:
    """Languages of ``text`` with their shares of its words; empty if it has no letter or no language is known."""
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return {}
    grams, starts = trigrams(text)
    words = np.add.reduceat(model.log_probs[grams], starts, axis=0).astype(np.float64)
    single = words.sum(axis=0)
    chosen, best = [int(single.argmax())], float(single.max())
    shares = np.ones(1)
    penalty = 0.5 * np.log(len(words)) + np.log(len(model.languages)) + 3.0
    # No mixture can beat the best language of every word, so most texts end here.
    if float(words.max(axis=1).sum()) - best > penalty:
        order = np.argsort(-_mixture(words)[0])
        for size in range(2, len(order) + 1):
            found, likelihood = _mixture(words[:, order[:size]])
            if likelihood - penalty * (size - 1) <= best:
                break
            chosen, best, shares = order[:size].tolist(), likelihood - penalty * (size - 1), found
    return {model.languages[i]: float(s) for i, s in zip(chosen, shares)}


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, the main language of the text, and score, its share of the words.

    lang_pred is ``und``, with score 0, where the text is null or has no
    letter, and everywhere if the model knows no language. Of equal shares the
    first found counts. Other columns stay; those named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = [max(language_shares(t, shared.value).items(), key=lambda x: x[1], default=(UNKNOWN, 0.0)) for t in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    rows = docs.withColumn("__lang", identify("text"))
    return rows.withColumns({"lang_pred": F.col("__lang.lang_pred"), "score": F.col("__lang.score")}).drop("__lang")
