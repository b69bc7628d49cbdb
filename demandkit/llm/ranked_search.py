"""Ranked full-text search: the best documents for each of many queries.

Documents are dealt to shards, and each shard has an inverted index of its own.
Within a shard, documents are numbered from the shortest to the longest, and
the list of a term is cut into blocks by ranges of these numbers. So a block
holds documents of similar length, and its largest count gives a close upper
bound for the scores in it.

A search goes through a shard range by range. The score that a document needs to
be among the best so far splits the lists of a query by their upper bounds:
documents that only occur in the lists with low bounds cannot reach it. The
other lists name the candidates. A block of a low list is unpacked only if,
with the bounds of the blocks left, a candidate can still get there. The best of
all shards are merged at the end.

Scores are whole numbers: rare terms count more, further occurrences of a term
less and less, and long documents need more of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandkit.llm.common import stored
from demandkit.llm.decontamination import NOT_WORD, words_of

BEST = 50
SHARD_BYTES = 12_000_000
BLOCK_DOCS = 1024
# Queries that a task answers at a time.
TASK_QUERIES = 256
#: A block of a term's list: its range of documents, first posting, largest count and shortest document (in terms).
BLOCK = np.dtype([("range", "<u4"), ("first", "<u4"), ("count", "<u4"), ("length", "<u8")])
PLACE = np.dtype("<u2")


def _in_shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Documents in tables of about ``size`` bytes of text."""
    parts, held = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            parts.append(batch.slice(at, 64))
            held += pc.sum(pc.binary_length(parts[-1]["text"])).as_py() or 0
            if held >= size:
                yield pa.Table.from_batches(parts).combine_chunks()
                parts, held = [], 0
    if parts:
        yield pa.Table.from_batches(parts).combine_chunks()


def _binaries(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value for the stretch of ``values`` from each of ``starts`` to the next."""
    offsets = np.append(starts, len(values)).astype(np.int64) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]).cast(pa.binary())


def index_shard(doc_ids: pa.Array, texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Table]:
    """The documents of a shard from the shortest to the longest, their lengths in terms, and the lists of all terms."""
    words = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), NOT_WORD)
    doc, word = pc.list_parent_indices(words).to_numpy(), pc.list_flatten(words)
    real = pc.not_equal(word, "")
    doc, coded = doc[real.to_numpy(zero_copy_only=False)], word.filter(real).dictionary_encode()
    lengths = np.bincount(doc, minlength=len(texts))
    order = np.argsort(lengths, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    lengths = lengths[order]

    pairs, counts = np.unique(coded.indices.to_numpy().astype(np.int64) * len(order) + place[doc], return_counts=True)
    term, at = np.divmod(pairs, max(len(order), 1))
    part = at // BLOCK_DOCS
    changed = lambda *keys: np.flatnonzero(np.logical_or.reduce([np.diff(key, prepend=-1) != 0 for key in keys]))
    lists, starts = changed(term), changed(term, part)
    blocks = np.zeros(len(starts), BLOCK)
    blocks["range"], blocks["length"] = part[starts], lengths[at[starts]]
    blocks["first"] = starts - lists[term[starts]]
    if len(starts):
        blocks["count"] = np.maximum.reduceat(counts, starts)
    table = pa.table({
        "term": coded.dictionary, "n_docs": np.diff(np.append(lists, len(at))), "blocks": _binaries(blocks, np.searchsorted(starts, lists)),
        "places": _binaries((at % BLOCK_DOCS).astype(PLACE), lists), "counts": _binaries(counts.astype(np.min_scalar_type(counts.max(initial=0))), lists),
    })
    return doc_ids.take(pa.array(order)), lengths, table


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The stored index of all ``docs`` (doc_id, text).

    A shard has one row for each term (term, n_docs and its packed list), and one with a null term for its
    documents (doc_ids, lengths, n_words and the n_docs that have any term).
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, table in enumerate(_in_shards(batches, shard_bytes)):
            ids, lengths, lists = index_shard(*(pa.concat_arrays(table[name].chunks) for name in ("doc_id", "text")))
            own = pa.table({
                "n_docs": [np.count_nonzero(lengths)], "n_words": [lengths.sum()], "lengths": [lengths],
                "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            })
            rows = pa.concat_tables([own, lists], promote_options="default")
            rows = rows.append_column("shard", pa.array(np.full(len(rows), task + number)))
            yield from rows.select(names).to_batches(max_chunksize=10_000)

    schema = f"shard bigint, term string, n_docs bigint, blocks binary, places binary, counts binary, n_words bigint, doc_ids array<{id_type}>, lengths array<bigint>"
    names = [part.split()[0] for part in schema.split(", ")]
    return stored(docs.mapInArrow(index, schema), "search_index")


def _strength(count: np.ndarray, length: np.ndarray, n_docs: int, n_words: int) -> np.ndarray:
    """What ``count`` occurrences of a term are worth in a document of ``length`` terms, up to a million."""
    return 1_000_000_000 * count // (1000 * count + 20 * (50 + 50 * length * n_docs // n_words))


class _Lists:
    """The lists that a task searches, with the bound of every block by range. Blocks are unpacked when first asked for."""

    def __init__(self, rows: pa.Table, lengths: np.ndarray, n_docs: int, n_words: int):
        self.lengths, self.totals = lengths, (n_docs, n_words)
        self.weights = rows["weight"].to_numpy()
        self.blocks = [np.frombuffer(b, BLOCK) for b in rows["blocks"].to_pylist()]
        self.places = [np.frombuffer(b, PLACE) for b in rows["places"].to_pylist()]
        self.counts = [np.frombuffer(b, f"<u{len(b) // len(p)}") for b, p in zip(rows["counts"].to_pylist(), self.places)]
        self.bounds = np.zeros((len(self.blocks), -(-len(lengths) // BLOCK_DOCS)), np.int64)
        for bound, weight, blocks in zip(self.bounds, self.weights, self.blocks):
            bound[blocks["range"]] = weight * _strength(blocks["count"].astype(np.int64), blocks["length"].astype(np.int64), n_docs, n_words)
        self.at, self.unpacked = -1, {}

    def scores(self, term: int, part: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents of range ``part`` that hold ``term``."""
        if part != self.at:
            self.at, self.unpacked = part, {}
        if term not in self.unpacked:
            blocks = self.blocks[term]
            own = np.searchsorted(blocks["range"], part)
            of = slice(blocks["first"][own], blocks["first"][own + 1] if own + 1 < len(blocks) else None)
            places = self.places[term][of]
            lengths = self.lengths[part * BLOCK_DOCS + places.astype(np.int64)]
            self.unpacked[term] = places, self.weights[term] * _strength(self.counts[term][of].astype(np.int64), lengths, *self.totals)
        return self.unpacked[term]


def _range_scores(lists: _Lists, terms: np.ndarray, highest: np.ndarray, part: int, needed: int) -> np.ndarray | None:
    """Scores of the documents of a range, right for all that reach ``needed``; None if there is no such document.

    ``terms`` are the query's lists by rising ``highest``, their bounds over all ranges.
    """
    bounds = lists.bounds[terms, part]
    if bounds.sum() < needed:
        return None
    low = int(np.searchsorted(np.cumsum(highest), needed))  # the lists before this one cannot reach ``needed`` together
    total = np.zeros(BLOCK_DOCS, np.int64)
    for i in range(len(terms) - 1, -1, -1):
        if i < low and total.max() + bounds[: i + 1].sum() < needed:
            return None
        if bounds[i]:
            places, scores = lists.scores(terms[i], part)
            total[places] += scores
    return total


def search_shard(rows: pa.Table, doc_ids: pa.Array, lengths: np.ndarray, n_docs: int, n_words: int, best: int) -> pa.Table:
    """The ``best`` documents of a shard for each query (item, doc_id, score); ``rows`` are the lists of the queries' terms."""
    lists = _Lists(rows, lengths, n_docs, n_words)
    queries: dict[tuple, list[int]] = {}
    for term, items in enumerate(rows["items"].to_pylist()):
        for item in items:
            queries.setdefault(tuple(item.values()), []).append(term)
    id_rank = np.empty(len(doc_ids), np.int64)
    id_rank[pc.array_sort_indices(doc_ids).to_numpy()] = np.arange(len(doc_ids))
    highest = lists.bounds.max(axis=1, initial=0)
    terms = {item: np.array(sorted(found, key=highest.__getitem__)) for item, found in queries.items()}
    found = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in queries}
    for part in np.argsort(-lists.bounds.sum(axis=0), kind="stable").tolist():
        for item, own in terms.items():
            docs, scores = found[item]
            needed = int(scores[-1]) if len(scores) == best else 1
            total = _range_scores(lists, own, highest[own], part, needed)
            if total is None:
                continue
            near = np.flatnonzero(total >= needed)
            docs, scores = np.append(docs, part * BLOCK_DOCS + near), np.append(scores, total[near])
            keep = np.lexsort((id_rank[docs], -scores))[:best]
            found[item] = docs[keep], scores[keep]
    sizes = [len(docs) for docs, _ in found.values()]
    docs, scores = (np.concatenate([pair[i] for pair in found.values()] or [np.zeros(0, np.int64)]) for i in (0, 1))
    item = np.repeat(np.arange(len(found)), sizes)
    keys = [pa.array([item[i] for item in found]).take(pa.array(item)) for i in (0, 1)] if found else [pa.array([], pa.int64())] * 2
    return pa.table({"item_id": keys[0], "text_hash": keys[1], "doc_id": doc_ids.take(pa.array(docs)), "score": scores})


def search(index: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of ``index`` for each row of ``queries`` (item_id, text): item_id, rank, doc_id, score.

    Documents of equal score rank by id, nulls first. Only scores above 0 count, so a null or empty
    query, or one of terms that no document holds, finds nothing. Repeated query rows count once,
    and different texts of one item_id are ranked apart. Documents that repeat an id are all ranked.
    """
    own = index.where("term IS NULL")
    size = own.agg(F.sum("n_docs").alias("docs"), F.sum("n_words").alias("words")).first()
    n_docs, n_words = size["docs"] or 0, size["words"] or 1
    item = F.struct("item_id", F.xxhash64("text").alias("text_hash"))
    items = stored(queries.select(item.alias("item"), F.array_distinct(words_of(F.col("text"))).alias("terms")).distinct(), "search_queries")
    groups = items.count() // TASK_QUERIES + 1
    terms = items.select(F.pmod(F.xxhash64("item"), F.lit(groups)).cast("int").alias("group"), "item", F.explode("terms").alias("term"))

    lists = index.where("term IS NOT NULL")
    holding = lists.select("term", "n_docs").join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("n_docs").alias("n"))
    weight = F.floor(1000 * F.log((2 * F.lit(float(n_docs)) + 2) / (2 * F.col("n") + 1)))
    wanted = terms.groupBy("group", "term").agg(F.collect_list("item").alias("items")).join(holding.select("term", weight.alias("weight")), "term")
    wanted = stored(wanted.where("weight > 0"), "search_terms")
    hits = lists.join(wanted, "term").select("shard", "group", "weight", "items", "blocks", "places", "counts")
    shards = own.select(F.col("shard").alias("of"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("for"), "doc_ids", "lengths")

    def answer(rows: pa.Table, docs: pa.Table) -> pa.Table:
        ids, lengths = (docs[name].combine_chunks().flatten() for name in ("doc_ids", "lengths"))
        return search_shard(rows, ids, lengths.to_numpy(), n_docs, n_words, best).cast(form)

    types = {"item_id": queries.schema["item_id"].dataType, "text_hash": "bigint", "doc_id": index.schema["doc_ids"].dataType.elementType, "score": "bigint"}
    schema = ", ".join(f"{name} {kind if isinstance(kind, str) else kind.simpleString()}" for name, kind in types.items())
    form = to_arrow_schema(StructType.fromDDL(schema))
    found = hits.groupBy("shard", "group").cogroup(shards.groupBy("of", "for")).applyInArrow(answer, schema)
    ranked = Window.partitionBy("item_id", "text_hash").orderBy(F.desc("score"), F.asc("doc_id"))
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")

