"""Packs the tokens of documents into training sequences of equal length.

Long documents are cut at every full sequence. The rest is packed by first-fit
decreasing, in random groups of pieces, so that no task sees more than one
group. A group finds the first sequence with room in a tournament tree of the
room left, which takes logarithmic time for each piece.

A null or empty text still has its end mark. Repeated rows are packed once for
each row, an empty table gives no rows, and columns other than doc_id and text
are ignored.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandkit.llm.common import stored

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_PIECES = 8192
SEED = 20
ID_BYTES = 4
#: How the vocabulary's publisher splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The ids of a byte-level vocabulary: a line holds a token in base 64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The tokens of every document in pieces of at most ``size``.

    Returns doc_id, start (tokens of the document before the piece), length,
    doc_tokens (with the end mark) and ids: unsigned 32-bit little-endian
    numbers. Marks such as ``<|endoftext|>`` in a text count as plain text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            rows, places = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array(encoding.encode_ordinary(text or "") + [end_id], dtype="<u4")
                for at in range(0, len(ids), size):
                    rows.append(row)
                    places.append((at, min(size, len(ids) - at), len(ids), ids[at : at + size].tobytes()))
            columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), *map(pa.array, zip(*places))]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, ids binary")


def first_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there: longest first, each into the first bin with room."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [size] * (2 * leaves)  # a node holds the most room below it; its children are 2n and 2n + 1
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[piece], offsets[piece] = node - leaves, size - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES, seed: int = SEED) -> DataFrame:
    """Adds sequence_id and offset to pieces with a ``length`` of at most ``size``.

    All other columns stay. Leave out ``ids`` where only the places are wanted:
    whatever the pieces carry is stored and shuffled once. The random draw is
    stored too, so a lost executor cannot deal pieces to other groups.
    """
    drawn = stored(pieces.drop("sequence_id", "offset").withColumn("__draw", F.rand(seed)), "token_pieces")
    groups = max(1, math.ceil(drawn.count() / group_pieces))

    def pack(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), size)
        places = {"sequence_id": pa.array((key[0].as_py() << 32) + bins), "offset": pa.array(offsets)}
        return pa.table({name: group[name] for name in kept} | places)

    kept = [name for name in drawn.columns if name != "__draw"]
    schema = StructType([drawn.schema[name] for name in kept]).add("sequence_id", "long").add("offset", "long")
    return drawn.withColumn("__group", F.floor(F.col("__draw") * groups)).groupBy("__group").applyInArrow(pack, schema)


def sequences(packed: DataFrame, size: int = SEQUENCE_TOKENS, pad_id: int = 0) -> DataFrame:
    """The packed sequences themselves: sequence_id, n_tokens and ids.

    A sequence is filled up to ``size`` with ``pad_id``, unless its length is a
    power of two, which hardware takes as it is. A sequence has at most
    ``size`` pieces, so no group grows with the data.
    """
    in_order = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), in_order.alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    padded = F.rpad(ids, F.lit(size * ID_BYTES), F.lit(int(pad_id).to_bytes(ID_BYTES, "little")))
    return joined.select("sequence_id", "n_tokens", F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"))
