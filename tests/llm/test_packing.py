"""Packing: ids against the tokenizer library, whole documents back from sequences, and little padding."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandkit.llm import jobs, packing
from tests.llm.conftest import rows_of

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


@pytest.fixture(scope="module")
def ranks():
    return packing.read_ranks(VOCABULARY + ".tiktoken")


@pytest.fixture(scope="module")
def library_ids():
    """The ids by the other library that reads this vocabulary."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY + ".json")
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]


def test_pieces_hold_every_id_once(spark, documents, odd_rows, ranks, library_ids):
    odd_texts = ["two  spaces\n\n tabs\t", "<|endoftext|> as plain text", "déjà vu 漢字 😀 ١٢٣", "x" * 5000]
    docs = documents(rows_of(odd_texts) + odd_rows)
    pieces = packing.token_pieces(docs, ranks).collect()
    found = {}
    for p in sorted(pieces, key=lambda p: p.start):
        assert 0 < p.length <= packing.SEQUENCE_TOKENS
        found.setdefault((p.doc_id, p.doc_tokens), []).append(np.frombuffer(p.ids, "<u4").tolist())
    for row in docs.dropDuplicates().collect():
        ids = library_ids(row.text)
        copies = docs.where(F.col("doc_id").eqNullSafe(row.doc_id) & F.col("text").eqNullSafe(row.text)).count()
        assert sum(found[row.doc_id, len(ids)], []) == ids * copies


def test_first_fit_takes_the_first_bin_with_room():
    lengths = np.array([5, 7, 5, 3, 2, 4, 10, 1])
    room, expected = [10] * len(lengths), {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        chosen = next(b for b, left in enumerate(room) if left >= lengths[i])
        expected[i] = (chosen, 10 - room[chosen])
        room[chosen] -= lengths[i]
    bins, offsets = packing.first_fit_decreasing(lengths, 10)
    assert {i: (int(b), int(o)) for i, (b, o) in enumerate(zip(bins, offsets))} == expected


def test_sequences_are_gapless_and_nearly_full(spark, documents, ranks):
    docs = documents(rows_of([f"word{i} " * (i * 37 % 900) for i in range(400)]))
    packed = packing.pack_pieces(packing.token_pieces(docs, ranks), group_pieces=200).collect()
    by_sequence = {}
    for p in packed:
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= packing.SEQUENCE_TOKENS
    tokens = sum(p.length for p in packed)
    assert len(by_sequence) <= tokens / packing.SEQUENCE_TOKENS + 4


def test_sequences_are_padded_except_at_powers_of_two(spark):
    pieces = spark.createDataFrame([(1, 3, 7, 0, bytearray(b"\1\0\0\0" * 3)), (2, 1, 7, 3, bytearray(b"\2\0\0\0")), (3, 3, 8, 0, bytearray(b"\3\0\0\0" * 3))],
                                   "doc_id int, length bigint, sequence_id bigint, offset bigint, ids binary")
    rows = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.sequences(pieces, size=6, pad_id=9).collect()}
    assert rows == {7: [1, 1, 1, 2], 8: [3, 3, 3, 9, 9, 9]}


def test_empty_table(spark, documents, ranks):
    assert packing.pack_pieces(packing.token_pieces(documents([]), ranks)).count() == 0


def test_job_reports_places_and_checksums(spark, small_dir, library_ids):
    rows = jobs.packed_sequences(spark, small_dir).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        ids = library_ids(texts[r.doc_id])
        piece = np.array(ids[r.start : r.start + r.length], "<u4")
        assert (r.doc_tokens, r.ids_crc32) == (len(ids), zlib.crc32(piece.tobytes()))
    assert sum(r.length for r in rows) == sum(len(library_ids(t)) for t in texts.values())
