"""The tree of conversation beginnings: which turns conversations share, and what sharing saves.

Every distinct beginning of a conversation is a node. Training on a shared
beginning once instead of once for each conversation saves its tokens.

Conversations become sequences of turn codes. Equal ones are counted before
anything else, and the distinct ones are sorted and dealt to tasks in ranges, so
a first turn that a third of all conversations share is spread over many
tasks. Each task packs its range into a double-array trie and walks it. Only
the beginnings that two neighbouring ranges share are merged afterwards.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.llm.common import stored

TASK_TURNS = 200_000
# A turn code: the MD5 digest of its role and text, then the text's length in bytes.
DIGEST, CODE = 16, 20
# Members of a sequence whose ids are joined at a time: 2 to this power.
ID_BITS = 10
SEQUENCE = "turns binary, n_convs bigint, conv_id bigint, ends_sha256 string"
NODE = (
    "key binary, parent_key binary, conv_id bigint, depth bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)
NO_ENDS = hashlib.sha256(b"").hexdigest()


class DoubleArray:
    """A trie in two arrays: node ``s`` has a child for turn id ``t`` at ``base[s] + t`` if ``check`` there is ``s``.

    Built from sorted distinct sequences of codes. Turns get dense ids in the
    order in which the levels of the trie show them. ``slots`` lists the nodes,
    parents first.
    """

    def __init__(self, sequences: list[bytes], width: int = CODE):
        self.ids: dict[bytes, int] = {}
        self.base, self.check, self.slots = [0], [-1], [0]
        self._free = 1
        level = [(0, 0, len(sequences))]
        start = 0
        while level:
            below = []
            for slot, low, high in level:
                # A sequence that ends here sorts before those that go on.
                low += low < high and len(sequences[low]) == start
                children: list[tuple[int, int, int]] = []
                while low < high:
                    code = sequences[low][start : start + width]
                    first = low
                    while low < high and sequences[low][start : start + width] == code:
                        low += 1
                    children.append((self.ids.setdefault(code, len(self.ids)), first, low))
                if children:
                    self._place(slot, [c[0] for c in children])
                    below += [(self.base[slot] + t, a, b) for t, a, b in children]
            self.slots += [slot for slot, _, _ in below]
            level, start = below, start + width

    def _place(self, slot: int, turns: list[int]) -> None:
        """Gives ``slot`` the first base at which the places of all its children are free."""
        check, least, most = self.check, min(turns), max(turns)
        while self._free < len(check) and check[self._free] != -2:
            self._free += 1
        at = self._free
        while any(p < len(check) and (p < 1 or check[p] != -2) for p in (at - least + t for t in turns)):
            at += 1
        room = at - least + most + 1 - len(check)
        if room > 0:
            self.check += [-2] * room
            self.base += [0] * room
        self.base[slot] = at - least
        for t in turns:
            check[at - least + t] = slot

    def walk(self, sequence: bytes, width: int = CODE) -> list[int]:
        """The nodes on the way of ``sequence``, from the root as far as the trie holds it."""
        path = [0]
        for start in range(0, len(sequence), width):
            turn = self.ids.get(sequence[start : start + width], -1)
            place = self.base[path[-1]] + turn
            if turn < 0 or not 0 < place < len(self.check) or self.check[place] != path[-1]:
                break
            path.append(place)
        return path


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """Each conversation as conv_id and ``turns``, the codes of its turns in order."""
    silent = F.col("turn").isNull() & F.col("role").isNull() & F.col("text").isNull()
    rows = conversations.where("conv_id IS NOT NULL").select("conv_id", "turn", silent.alias("silent"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    digest = F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    code = F.concat(digest, F.lpad(F.hex(F.octet_length("text")), 2 * (CODE - DIGEST), "0"))
    numbered = rows.select("conv_id", F.row_number().over(in_order).alias("at"), F.when(~F.col("silent"), code).alias("code"))
    listed = F.array_sort(F.collect_list(F.when(F.col("code").isNotNull(), F.struct("at", "code"))))
    return numbered.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(listed, lambda t: t["code"]), "")).alias("turns"))


def _count_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sequence from rows sorted by turns and member ids, of which a sequence may have any number."""
    names = [part.split()[0] for part in SEQUENCE.split(", ")]
    turns, count, least, digest = None, 0, 0, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["turns"] != turns:
                if digest:
                    done.append((turns, count, least, digest.hexdigest()))
                turns, count, least, digest = row["turns"], 0, row["conv_id"], hashlib.sha256()
            digest.update((("," if count else "") + row["ids"]).encode())
            count += row["n"]
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (turns, count, least, digest.hexdigest())], names)


def _shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many first turns two sequences have in common; -1 if one is missing, as then not even the root is shared."""
    return -1 if a is None or b is None else len(os.path.commonprefix([a, b])) // CODE


def _range_nodes(rows: pa.Table, neighbours: pa.Table) -> pa.Table:
    """The nodes of one range of sequences, as ``NODE``.

    A node that a neighbouring range also holds has a ``key``, and its figures
    are this range's part. What both hold is counted by the earlier range.
    """
    order = sorted(range(rows.num_rows), key=(turns := rows["turns"].to_pylist()).__getitem__)
    counts, ids, ends = (rows[name].to_pylist() for name in ("n_convs", "conv_id", "ends_sha256"))
    trie = DoubleArray([turns[i] for i in order])
    near = neighbours.to_pylist()[0]
    first, last = turns[order[0]], turns[order[-1]]
    known, onwards = _shared_turns(near["before"], first), _shared_turns(last, near["after"])

    size = len(trie.check)
    n, least, tokens, depth, end = [0] * size, [None] * size, [0] * size, [0] * size, [None] * size
    for i in order:
        path = trie.walk(turns[i])
        for d, slot in enumerate(path):
            n[slot] += counts[i]
            if least[slot] is None or ids[i] < least[slot]:
                least[slot] = ids[i]
            if slot and not tokens[slot]:
                depth[slot], tokens[slot] = d, int.from_bytes(turns[i][d * CODE - CODE + DIGEST : d * CODE], "big")
        end[path[-1]] = ends[i]

    keys: dict[int, bytes] = {}
    for sequence, shared in ((first, known), (last, onwards)):
        state = hashlib.blake2b(digest_size=DIGEST)
        for d, slot in enumerate(trie.walk(sequence)[: shared + 1]):
            state.update(sequence[d * CODE - CODE : d * CODE] if d else b"")
            keys[slot] = state.digest()
    old = set(trie.walk(first)[: known + 1])
    goes_on = trie.walk(last)[-1] if onwards == len(last) // CODE else None

    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for slot in reversed(trie.slots):
        if not children[slot] and slot != goes_on and slot not in old:
            leaves[slot] = 1
        saved[slot] += (n[slot] - (slot not in old)) * tokens[slot]
        if slot:
            parent = trie.check[slot]
            children[parent] += slot not in old
            leaves[parent] += leaves[slot]
            saved[parent] += saved[slot]
    parents = [trie.check[slot] if slot else None for slot in trie.slots]
    columns = [
        [keys.get(slot) for slot in trie.slots], [keys.get(p) for p in parents], [least[slot] for slot in trie.slots], [depth[slot] for slot in trie.slots],
        [None if p is None or p in keys else least[p] for p in parents], *([of[slot] for slot in trie.slots] for of in (n, children, leaves, saved, end)),
    ]
    types = {"binary": pa.binary(), "bigint": pa.int64(), "string": pa.string()}
    fields = [part.split() for part in NODE.split(", ")]
    return pa.table({name: pa.array(column, types[kind]) for (name, kind), column in zip(fields, columns)})


def conversation_tree(conversations: DataFrame, task_turns: int = TASK_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations (conv_id, turn, role, text), the empty one included.

    conv_id (its smallest member) and depth name a node, parent_conv_id its
    parent. n_convs counts the conversations that begin so, n_children its
    nodes one turn longer and n_leaves the nodes below it that no conversation
    continues. saved_tokens are the text bytes saved by keeping each shared
    turn below it once. ends_sha256 is the digest of the comma-joined ids of
    the conversations that end here, in ascending order.

    Turns are ordered by number, nulls first, then by role and text. A null role
    or text counts as empty, and repeated rows are repeated turns. A row with
    neither turn, role nor text only says that its conversation exists, and one
    without conv_id belongs to none. An empty table has no nodes. Extra columns
    are ignored.
    """
    sequences = stored(turn_sequences(conversations), "turn_sequences")
    n_turns = sequences.agg(F.sum(F.octet_length("turns"))).first()[0] or 0
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    members = sequences.groupBy("turns", F.shiftright("conv_id", ID_BITS).alias("block")).agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), ids.alias("ids"))
    dealt = members.repartitionByRange(n_turns // CODE // task_turns + 1, "turns").sortWithinPartitions("turns", "block")
    distinct = stored(dealt.mapInArrow(_count_members, SEQUENCE).withColumn("range", F.spark_partition_id()), "distinct_sequences")

    in_order = Window.orderBy("range")  # one row for each range
    limits = distinct.groupBy("range").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    neighbours = limits.select("range", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    nodes = stored(distinct.groupBy("range").cogroup(neighbours.groupBy("range")).applyInArrow(_range_nodes, NODE), "conversation_nodes")

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("key IS NOT NULL").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256")
    )
    merged = stored(merged, "shared_nodes")
    own = nodes.where("key IS NULL")
    hanging = own.where("parent_key IS NOT NULL").drop("parent_conv_id").unionByName(merged.where("parent_key IS NOT NULL"))
    hanging = hanging.join(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key")
    root = merged.where("parent_key IS NULL").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    whole = own.where("parent_key IS NULL").unionByName(hanging).unionByName(root)
    return whole.drop("key", "parent_key").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
