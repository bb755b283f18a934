"""The prefix trie of all conversations: which openings they share and what sharing them saves.

A conversation is the path of its turns, each a digest of role and text, so equal openings are equal
path prefixes and sorted paths visit the trie in depth-first order. Paths are range-partitioned at
splitters taken from a sample. Only prefixes of splitters can have members in several partitions: this
skeleton goes to every task, which finishes all other nodes of its sorted shard and gives partial sums
for the skeleton's nodes. These are added up, and the few skeleton nodes are totalled along the trie.

A very common conversation or opening is thus split over many shards like any other range of paths.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.storage import stored

#: Bytes of a turn in a path: a 128-bit digest and the number of code points of its text.
TURN_BYTES = 20
#: Most conversations of a shard on average, sampled conversations for each shard, and ids hashed as one piece.
SHARD_CONVERSATIONS, SAMPLED, PIECE_IDS = 200_000, 50, 5_000
#: Finished nodes that a task returns together.
NODES_TOGETHER = 50_000

_FINISHED = ("skeleton int, above int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
             "saved_tokens long, ends binary")
_COLUMNS = [c.split()[0] for c in _FINISHED.split(", ")]
_SCHEMA = pa.schema([(c.split()[0], {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]])
                     for c in _FINISHED.split(", ")])
_NO_ENDS = hashlib.sha256(b"").digest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: `conv_id` and the `path` of its turns."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary"))
    turn = F.struct("turn", F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0")).alias("code"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(
            rows.schema["turn"].dataType).alias("turn")))
    codes = F.sort_array(F.collect_list("turn"))["code"]
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(codes, "")).alias("path"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from their start."""
    at, end = 0, min(len(a), len(b))
    while at < end and a[at:at + TURN_BYTES] == b[at:at + TURN_BYTES]:
        at += TURN_BYTES
    return at // TURN_BYTES


def splitters(paths: DataFrame, shards: int, count: int) -> list[tuple[bytes, int]]:
    """Sorted (path, conversation) pairs that cut the conversations into about that many even shards.

    Each path is cut after the first turn that tells it from the splitter before, so the skeleton
    goes no deeper than needed.
    """
    every = max(1, count // (shards * SAMPLED))
    sample = paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(every)) == 0)
    ranked = sample.withColumn("rank", F.row_number().over(Window.orderBy("path", "conv_id")))  # a sample of bounded size
    picked, before = [], b""
    for row in ranked.where(F.col("rank") % SAMPLED == 0).orderBy("rank").select("path", "conv_id").toLocalIterator():
        path, number = bytes(row.path), row.conv_id
        if path != before:
            cut = path[:(shared_turns(before, path) + 1) * TURN_BYTES]
            number = number if cut == path else -2**63
            before, path = path, cut
        picked.append((path, number))
    return picked


def skeleton_of(cuts: list[tuple[bytes, int]]) -> dict[tuple[int, bytes], int]:
    """The trie of the splitters' paths: from a node and the next turn to the node below. The root is 0, nodes follow their parents."""
    below: dict[tuple[int, bytes], int] = {}
    for path, _ in cuts:
        node = 0
        for at in range(0, len(path), TURN_BYTES):
            node = below.setdefault((node, path[at:at + TURN_BYTES]), len(below) + 1)
    return below


class Node:
    """A trie node on the path that a task is at, with sums over what it has seen of its subtree."""

    __slots__ = ("skeleton", "chars", "least", "convs", "children", "leaves", "saved", "ends", "rows")

    def __init__(self, skeleton: int | None, chars: int):
        self.skeleton, self.chars = skeleton, chars
        self.least, self.convs, self.children, self.leaves, self.saved = 2**63 - 1, 0, 0, 0, 0
        self.ends: list[int] = []
        self.rows: list[int] = []


class Shard:
    """Walks sorted paths depth first and collects rows of finished nodes and partial sums of skeleton nodes."""

    def __init__(self, below: dict[tuple[int, bytes], int]):
        self.below, self.path, self.open, self.out = below, b"", [Node(0, 0)], []

    def add(self, path: bytes, number: int) -> None:
        """The next conversation; ids ascend within a path."""
        if path != self.path:
            shared = shared_turns(self.path, path)
            while len(self.open) > shared + 1:
                self.close()
            for at in range(shared * TURN_BYTES, len(path), TURN_BYTES):
                turn, above = path[at:at + TURN_BYTES], self.open[-1].skeleton
                self.open.append(Node(None if above is None else self.below.get((above, turn)), int.from_bytes(turn[16:], "big")))
            self.path = path
        node = self.open[-1]
        node.ends.append(number)
        if node.skeleton is not None and len(node.ends) == PIECE_IDS:
            self.give_ends(node)

    def give_ends(self, node: Node) -> None:
        """Hand over ids of conversations that end at a skeleton node, as others may end there in other shards."""
        if node.ends:
            self.out.append([node.skeleton, None, node.ends[0], None, None, len(node.ends), 0, 0, 0, ",".join(map(str, node.ends)).encode()])
            node.ends = []

    def close(self) -> None:
        """Leave the deepest open node."""
        node, depth = self.open.pop(), len(self.open)
        if node.skeleton is not None:
            self.give_ends(node)
            self.out.append([node.skeleton, None, node.least, depth, None, node.convs, node.children, node.leaves, node.saved, None])
            return
        above, ends = self.open[-1], node.ends
        convs, least = node.convs + len(ends), min(node.least, ends[0]) if ends else node.least
        leaves, saved = node.leaves or 1, node.saved + (convs - 1) * node.chars
        for row in node.rows:
            self.out[row][4] = least
        if above.skeleton is None:
            above.rows.append(len(self.out))
        self.out.append([None, above.skeleton, least, depth, None, convs, node.children, leaves, saved,
                         hashlib.sha256(",".join(map(str, ends)).encode()).digest() if ends else _NO_ENDS])
        above.convs += convs
        above.least = min(above.least, least)
        above.children += 1
        above.leaves += leaves
        above.saved += saved

    def taken(self) -> Iterator[pa.RecordBatch]:
        """The rows so far, unless some wait for their parent's id."""
        if self.out and self.open[-1].skeleton is not None:
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*self.out), _SCHEMA)], schema=_SCHEMA)
            self.out = []


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie of conversations, from the root (no turns) down.

    `turns` has `conv_id`, `turn`, `role` and `text`; a conversation's turns are ordered by `turn`, nulls
    first, and equal numbers by content. Null roles and texts are empty; rows without a `conv_id` are left
    out; repeated rows are repeated turns; other columns are ignored. `conversations` may list ids
    (`conv_id`) that count even if they have no turns. Without any conversation there is no node.

    A node is a distinct sequence of first turns, its members are the conversations that start with it:
    `conv_id` (the least member), `depth`, `parent_conv_id`, `n_convs` (members), `n_children`, `n_leaves`
    (childless nodes of its subtree, itself included), `saved_tokens` (over its subtree, code points of
    each node's last text for every member but one) and `ends_sha256`, a digest of the ascending ids of
    the members that end there.
    """
    spark, paths = turns.sparkSession, stored(conversation_paths(turns, conversations))
    count = paths.count()
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // SHARD_CONVERSATIONS))
    cuts = splitters(paths, shards, count)
    below = skeleton_of(cuts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            yield batch.append_column("shard", pa.array([bisect_right(cuts, key) for key in keys], type=pa.int32()))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(below)
        for batch in batches:
            for number, path in zip(batch.column("conv_id").to_pylist(), batch.column("path").to_pylist()):
                shard.add(path, number)
                if len(shard.out) > NODES_TOGETHER:
                    yield from shard.taken()
        if shard.path or shard.open[0].ends or shard.out:
            while shard.open:
                shard.close()
            shard.open = [Node(0, 0)]
            yield from shard.taken()

    dealt = paths.mapInArrow(deal, "conv_id long, path binary, shard int").repartitionById(len(cuts) + 1, "shard")
    nodes = stored(dealt.drop("shard").sortWithinPartitions("path", "conv_id").mapInArrow(walk, _FINISHED))
    finished, partial = nodes.where("skeleton is null"), nodes.where("skeleton is not null")
    skeleton = F.broadcast(skeleton_nodes(partial, below))  # prefixes of one splitter for each shard
    parents = skeleton.select(F.col("skeleton").alias("above"), F.col("conv_id").alias("above_conv_id"))
    finished = finished.join(F.broadcast(parents), "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.lower(F.hex("ends")).alias("ends_sha256")]
    return finished.select(columns).unionByName(skeleton.select(columns))


def skeleton_nodes(partial: DataFrame, below: dict[tuple[int, bytes], int]) -> DataFrame:
    """Skeleton nodes from the partial sums of all shards."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((s, e) for b in batches for s, e in zip(b.column("skeleton").to_pylist(), b.column("ends").to_pylist()))
        for number, group in groupby(pieces, key=lambda p: p[0]):
            digest = hashlib.sha256(next(group)[1])
            for _, ends in group:
                digest.update(b"," + ends)
            yield pa.RecordBatch.from_pylist([{"skeleton": number, "ends": digest.digest()}], schema=pa.schema(
                [("skeleton", pa.int32()), ("ends", pa.binary())]))

    pieces = partial.where("ends is not null").select("skeleton", "conv_id", "ends")
    ends = pieces.repartition("skeleton").sortWithinPartitions("skeleton", "conv_id").select("skeleton", "ends").mapInArrow(
        digests, "skeleton int, ends binary")
    sums = partial.groupBy("skeleton").agg(F.min("conv_id").alias("least"), *[F.sum(c).alias(c) for c in (
        "n_convs", "n_children", "n_leaves", "saved_tokens")]).join(ends, "skeleton", "left")
    found = {r.skeleton: r.asDict() for r in sums.toLocalIterator()}
    above, depth, chars = {0: None}, {0: 0}, {0: 0}
    for (parent, turn), node in below.items():
        above[node], depth[node], chars[node] = parent, depth[parent] + 1, int.from_bytes(turn[16:], "big")
    for node in sorted(found, reverse=True):  # children come after their parents
        own = found[node]
        own["n_leaves"] = own["n_leaves"] or 1
        own["saved_tokens"] += (own["n_convs"] - 1) * chars[node]
        if node:
            parent = found[above[node]]
            parent["least"] = min(parent["least"], own["least"])
            parent["n_children"] += 1
            for c in ("n_convs", "n_leaves", "saved_tokens"):
                parent[c] += own[c]
    rows = [(n, None, r["least"], depth[n], found[above[n]]["least"] if n else None, r["n_convs"], r["n_children"], r["n_leaves"],
             r["saved_tokens"], bytes(r["ends"] or _NO_ENDS)) for n, r in found.items()]
    return partial.sparkSession.createDataFrame(rows, _FINISHED)
