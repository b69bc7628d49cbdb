"""Fingerprints and groups against direct computations."""

import random

import numpy as np
import pytest
import xxhash

from demandkit.llm.simhash import _links, connected_components, fingerprint, gray_rank, link_codes


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The quick\tbrown FOX jumps over the lazy dog"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) % 2**64 == bits
    assert fingerprint("two words") % 2**64 == xxhash.xxh64_intdigest("two words", 42)


def test_gray_neighbours_differ_in_one_bit():
    codes = np.arange(256, dtype=np.uint64)
    order = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(order[1:] ^ order[:-1]).tolist()) == {1}


def roots_by_search(codes):
    """The smallest code each code reaches over steps of at most three bits."""
    root = {}
    for start in sorted(codes):
        stack = [start] if start not in root else []
        while stack:
            code = stack.pop()
            if code not in root:
                root[code] = start
                stack += [c for c in codes if c not in root and ((c ^ code) % 2**64).bit_count() <= 3]
    return root


@pytest.mark.parametrize("task_rows", [40, 20_000])
def test_links_connect_exactly_what_is_close(spark, task_rows):
    """With 40 rows a task, the dense cluster is cut into parts that meet pairwise."""
    rng = random.Random(1)
    center = rng.getrandbits(62)
    codes = {center ^ sum(1 << b for b in rng.sample(range(62), rng.choice((1, 2, 5)))) for _ in range(150)} | {rng.getrandbits(62) for _ in range(200)}
    links = _links(spark.createDataFrame([(c,) for c in codes], "fingerprint bigint"), 3, task_rows)
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert {c: got.get(c, c) for c in codes} == roots_by_search(codes)


def test_large_top_nodes_are_searched_whole():
    rng = np.random.default_rng(0)
    codes = np.unique(rng.integers(0, 2**14, 900).astype(np.uint64))
    codes = codes[np.argsort(gray_rank(codes))]
    root = link_codes(np.zeros(len(codes), dtype=np.uint64), codes, 1)
    close = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 1
    assert (root[:, None] == root[None, :])[close].all()
    assert len(set(root)) == len(set(roots_of(close)))


def roots_of(close):
    root = np.arange(len(close))
    for _ in range(len(close)):
        new = np.where(close, root[None, :], len(close)).min(axis=1)
        if (new == root).all():
            break
        root = new
    return root.tolist()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
