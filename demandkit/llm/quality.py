"""Quality rules that reject texts made of repetitions.

The rules measure how much of a text lies inside duplicated word n-grams and
duplicated lines. N-grams of several lengths are compared by rolling hashes in
NumPy, and characters are counted once however many n-grams cover them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5
# Largest share of characters inside duplicated n-grams, by n-gram length in words.
MAX_GRAM_SHARE = {5: 0.35, 7: 0.32, 10: 0.30}
# Largest share of characters inside lines that are equal to an earlier one.
MAX_LINE_SHARE = 0.30
# Most symbols per word.
MAX_SYMBOLS = 0.10
BASE = np.uint64(0x9E3779B97F4A7C15)

SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "gram_share double, line_share double, base_failed boolean, kept boolean"
)


def rolling_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive codes."""
    total = np.zeros(max(len(codes) - size + 1, 0), dtype=np.uint64)
    for step in range(size if len(total) else 0):
        total = total * BASE + codes[step : step + len(total)]
    return total


def covered(codes: np.ndarray, size: int, later_only: bool) -> np.ndarray:
    """Which words lie in a ``size``-word window that occurs twice or more.

    With ``later_only``, the first occurrence of a window covers nothing.
    """
    hashes = rolling_hashes(codes, size)
    _, first, inverse, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    repeated = counts[inverse] > 1
    if later_only:
        repeated[first] = False
    change = np.zeros(len(codes) + 1, dtype=np.int64)
    at = np.flatnonzero(repeated)
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    return np.cumsum(change[:-1]) > 0


def repetition(text: str | None) -> tuple:
    """The values of ``SCHEMA`` for one text; null counts as empty."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids) + 1) for w in words), dtype=np.uint64, count=n)
    chars = len(text) - sum(text.count(c) for c in SPACES)
    symbols = sum(text.count(c) for c in SYMBOLS)

    seen: set[str] = set()
    dup_lines = dup_chars = 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            if line in seen:
                dup_lines += 1
                dup_chars += len(line)
            seen.add(line)

    repeats = int(covered(codes, 3, later_only=False).sum()) if n else 0
    base_failed = n < MIN_WORDS or repeats > MAX_REPEAT_SHARE * n
    gram_share, fits = 0.0, True
    if n:
        lengths = np.array([len(w.decode("utf-8", "surrogatepass")) for w in ids], dtype=np.int64)[codes.astype(np.int64) - 1]
        for size, most in MAX_GRAM_SHARE.items():
            share = float(lengths[covered(codes, size, later_only=True)].sum() / chars)
            gram_share = max(gram_share, share)
            fits &= share <= most
    line_share = dup_chars / len(text) if text else 0.0
    fits &= line_share <= MAX_LINE_SHARE and symbols <= MAX_SYMBOLS * n
    return n, chars, symbols, dup_lines, repeats, gram_share, line_share, base_failed, bool(fits and not base_failed)


def quality_rules(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and the columns of ``SCHEMA``.

    Words are separated by ASCII white space. ``n_repeat_words`` counts words in
    3-word windows that occur twice or more, ``gram_share`` is the largest share
    of characters in later copies of the longer n-grams, and ``kept`` is the
    verdict. Null and empty texts have no words and are not kept. Every row is
    judged alone, so repeated rows get equal results. Extra columns are ignored.
    """

    @F.pandas_udf(SCHEMA)
    def measure(texts: pd.Series) -> pd.DataFrame:
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        return pd.DataFrame([repetition(t) for t in texts], columns=names)

    return docs.select("doc_id", measure("text").alias("m")).select("doc_id", "m.*")
