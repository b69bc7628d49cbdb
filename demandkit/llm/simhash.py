"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

Each document becomes one 64-bit fingerprint, and fingerprints within
``max_bits`` differing bits are linked. The linked pairs come from a
hierarchical index, held in several bit rotations:

* Two fingerprints that differ in at most k bits agree fully in one of k + 1
  bands of bits. Each rotation puts another band in front, and fingerprints
  with the same leading band share its top node.
* Below that, fingerprints are sorted by Gray rank, which puts neighbours with
  few differing bits side by side. Nodes of the sorted order keep the bits that
  all their members share. The differences between two such patterns are a
  lower bound for all pairs below them, so whole groups are pruned at once.

Each task reports only enough links to connect what belongs together, never
all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm.common import stored

BITS = 64
SEED = 42
SHINGLE = 3
MAX_BITS = 3
# Fingerprints that one task compares at a time, and members of the lowest index nodes.
TASK_ROWS = 20_000
NODE = 32


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of the word shingles of ``text``, as a signed 64-bit number.

    Words are separated by ASCII white space, with A-Z in lower case. A bit is
    set if more than half of the shingle hashes have it. A text of fewer words
    is one shingle, and one of no words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    stops = (ends - 1).tolist()[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], dtype=np.uint64)
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounds the unpacked bits of a very long text
        part = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * votes > len(hashes))
    return int.from_bytes(bits.tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with a ``fingerprint`` column (bigint)."""

    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", prints("text"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _roots(n: int, a: np.ndarray, b: np.ndarray, root: np.ndarray | None = None) -> np.ndarray:
    """For each of ``n`` members, the smallest one it is connected to by the pairs (a, b)."""
    root = np.arange(n) if root is None else root
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(jumped := root[root], root):
            root = jumped
        differ = root[a] != root[b]
        a, b = a[differ], b[differ]
    return root


def _shared_bits(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each ``size`` codes in a row: the mask of the bits that all share, and their values."""
    at = np.arange(0, len(codes), size)
    every, some = np.bitwise_and.reduceat(codes, at), np.bitwise_or.reduceat(codes, at)
    return ~(every ^ some), every


def _close_nodes(mask: np.ndarray, value: np.ndarray, fan: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of nodes whose shared bits differ in at most ``max_bits``, found from the top node down."""
    if len(mask) <= fan:
        a, b = np.triu_indices(len(mask))
    else:
        at = np.arange(0, len(mask), fan)
        same = np.bitwise_and.reduceat(mask, at)
        every, some = np.bitwise_and.reduceat(value, at), np.bitwise_or.reduceat(value, at)
        up_a, up_b = _close_nodes(same & ~(every ^ some), every, fan, max_bits)
        below = np.arange(fan)
        a = (up_a[:, None, None] * fan + below[None, :, None] + np.zeros(fan, dtype=int)).ravel()
        b = (up_b[:, None, None] * fan + below[None, None, :] + np.zeros((fan, 1), dtype=int)).ravel()
        inside = (a <= b) & (b < len(mask))
        a, b = a[inside], b[inside]
    close = np.bitwise_count((value[a] ^ value[b]) & mask[a] & mask[b]) <= max_bits
    return a[close], b[close]


def _link_large(codes: np.ndarray, max_bits: int) -> np.ndarray:
    """Roots of the members of one top node, given in Gray order."""
    n = len(codes)
    root = np.arange(n)
    left, right = _close_nodes(*_shared_bits(codes, NODE), 16, max_bits)
    inner = np.arange(NODE)
    for at in range(0, len(left), 2048):  # two million pairs at a time
        a = (left[at : at + 2048, None, None] * NODE + inner[None, :, None] + np.zeros(NODE, dtype=int)).ravel()
        b = (right[at : at + 2048, None, None] * NODE + inner[None, None, :] + np.zeros((NODE, 1), dtype=int)).ravel()
        valid = (a < b) & (b < n)
        a, b = a[valid], b[valid]
        close = np.bitwise_count(codes[a] ^ codes[b]) <= max_bits
        root = _roots(n, a[close], b[close], root)
    return root


def link_codes(top: np.ndarray, codes: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Root index of each code, linking codes under the same ``top`` node within ``max_bits`` bits.

    Rows are sorted by top node and, below it, by Gray rank.
    """
    n = len(codes)
    first = np.flatnonzero(np.r_[True, top[1:] != top[:-1]]) if n else np.array([], dtype=int)
    size = np.diff(np.r_[first, n])
    root = np.arange(n)
    small = np.repeat(size <= NODE, size)
    last = np.repeat(first + size, size)
    found_a, found_b = [], []
    at = np.flatnonzero(small)
    for step in range(1, NODE):
        at = at[at + step < last[at]]
        if not len(at):
            break
        close = at[np.bitwise_count(codes[at] ^ codes[at + step]) <= max_bits]
        found_a.append(close)
        found_b.append(close + step)
    if found_a:
        root = _roots(n, np.concatenate(found_a), np.concatenate(found_b), root)
    for start, length in zip(first[size > NODE], size[size > NODE]):
        root[start : start + length] = start + _link_large(codes[start : start + length], max_bits)
    return root


def _links(prints: DataFrame, max_bits: int, task_rows: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other."""
    spark = prints.sparkSession
    bands = max_bits + 1
    width = BITS // bands
    n = prints.count()
    rotated = F.explode(F.array(*[
        F.struct(
            F.lit(r).alias("band"),
            F.shiftrightunsigned(
                F.shiftleft("fingerprint", r * width).bitwiseOR(F.shiftrightunsigned("fingerprint", (BITS - r * width) % BITS) if r else F.lit(0).cast("bigint")),
                BITS - width,
            ).alias("lead"),
        )
        for r in range(bands)
    ]))
    rows = prints.select("fingerprint", rotated.alias("t")).select("fingerprint", "t.*")
    # A top node too large for one task is cut into parts, and every two parts meet in a task.
    sizes = rows.groupBy("band", "lead").count().where(F.col("count") > task_rows)
    rows = rows.join(sizes, ["band", "lead"], "left")
    parts = F.coalesce(F.ceil(F.col("count") / task_rows), F.lit(1)).cast("int")
    rows = rows.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: (p != F.col("part")) | (F.col("parts") == 1))
    rows = rows.withColumn("other", F.explode(others))
    rows = rows.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    tasks = max(1, -(-n * bands // task_rows))
    task = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("band", "lead"), F.lit(tasks))).otherwise(-1 - F.abs(F.xxhash64("band", "lead", "low", "high") / 2).cast("bigint"))

    def link(table: pd.DataFrame) -> pd.DataFrame:
        codes = table["fingerprint"].to_numpy().view(np.uint64)
        band = table["band"].to_numpy().astype(np.uint64)
        turn = band * np.uint64(width)
        turned = np.where(band == 0, codes, (codes << turn) | (codes >> (np.uint64(BITS) - np.maximum(turn, np.uint64(1)))))
        rank = gray_rank(turned)
        order = np.lexsort((rank, band))
        codes, top = codes[order], (rank[order] >> np.uint64(BITS - width)) + (band[order] << np.uint64(width))
        root = link_codes(top, codes, max_bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        signed = codes.view(np.int64)
        return pd.DataFrame({"a": signed[linked], "b": signed[root[linked]]})

    pairs = rows.select(task.alias("task"), "band", "fingerprint").groupBy("task").applyInPandas(link, "a bigint, b bigint")
    return stored(pairs, "fingerprint_links")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours. The number of
    links never grows, and a node with many neighbours is only ever reduced to
    their minimum before it is joined.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component_links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large, "component_links")
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = stored(small.where("a != b").distinct(), "component_links")
        now = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("digest")).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, task_rows: int = TASK_ROWS, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per document: doc_id, fingerprint (bigint), component_id and component, the group's smallest fingerprint.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and component_id is the smallest doc_id reachable over links. It
    is null only if no document of the group has an id. Texts without words
    (null and empty ones too) share fingerprint 0 and so belong together.
    Extra columns are ignored, apart from those that ``keep`` names.
    """
    rows = stored(with_fingerprints(docs.select("doc_id", "text", *keep), shingle).select("doc_id", "fingerprint", *keep), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = stored(connected_components(_links(prints.select("fingerprint"), max_bits, task_rows)), "fingerprint_components")
    named = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = named.select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = named.join(smallest, "root").select("fingerprint", "component_id", F.col("root").alias("component"))
    return rows.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id", "component", *keep)
