"""Shared beginnings of conversations, found with z-fast tries.

A conversation is a sequence of turns (role, text).  Every beginning of one gets
a 128-bit key, the running sum of hashes of (place, turn), so equal beginnings
have equal keys wherever they are computed.

Conversations are inserted in batches, each into a z-fast trie of its own: a
compacted trie whose nodes are found by the key of one beginning, that at the
"two-fattest" depth of their edge.  A binary search over such depths leads to the
node where a conversation leaves the trie in a logarithmic number of look-ups.
Then the edges are expanded into one row per beginning, and equal beginnings of
all batches are summed by key.  A beginning that many conversations share so
leaves a batch as one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalens.llm.storage import written
from visalens.llm.token_hash import BASE, U, mix

BATCH = 20_000
#: Conversation ids that are joined to one piece of text before hashing.
PIECE = 4096
ROOT = bytes(16)
#: A node is crowded if it is the parent of one in CROWDED of all nodes or more, so there are at most CROWDED such nodes.
CROWDED = 1000


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the largest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """An edge and its lower end: the beginnings of ``keys`` longer than ``above`` and up to ``depth``."""

    __slots__ = ("keys", "rest", "above", "depth", "children", "ends", "first", "count", "beyond")

    def __init__(self, keys: list[bytes], rest: list[int], above: int, depth: int) -> None:
        self.keys, self.rest, self.above, self.depth = keys, rest, above, depth
        self.children: dict[bytes, Node] = {}
        self.ends, self.first = 0, None


class ZFastTrie:
    """A compacted trie of sequences given by the keys of their beginnings, the empty one first."""

    def __init__(self) -> None:
        self.root = Node([ROOT], [0, 0], -1, 0)
        self.handles: dict[bytes, Node] = {}

    def locate(self, keys: list[bytes]) -> Node:
        """The deepest node whose handle is a beginning of ``keys``, by fat binary search."""
        node, low, high = self.root, 0, len(keys) - 1
        while low < high:
            depth = two_fattest(low, high)
            found = self.handles.get(keys[depth])
            if found is None:
                high = depth - 1
            else:
                node, low = found, found.depth
        return node

    def insert(self, keys: list[bytes], rest: list[int], member: int) -> None:
        """Adds a sequence; ``rest`` has the length of all texts from each depth on, and a final 0."""
        last, node = len(keys) - 1, self.locate(keys)
        if node.depth < last and keys[node.depth] == node.keys[node.depth]:
            node = node.children.get(keys[node.depth + 1], node)
        low, high = max(node.above, 0), min(node.depth, last)
        while low < high:  # the deepest common beginning lies on this node's edge
            middle = (low + high + 1) // 2
            low, high = (middle, high) if keys[middle] == node.keys[middle] else (low, middle - 1)
        if low < node.depth:
            node = self.split(node, low)
        if low < last:
            child = node.children[keys[low + 1]] = Node(keys, rest, low, last)
            self.handles[keys[two_fattest(low, last)]] = child
            node = child
        node.ends += 1
        node.first = member if node.first is None else min(node.first, member)

    def split(self, node: Node, depth: int) -> Node:
        """Cuts the edge of ``node`` at ``depth``; returns the new upper part."""
        upper = Node(node.keys, node.rest, node.above, depth)
        parent = self.parent_of(node)
        parent.children[node.keys[node.above + 1]] = upper
        del self.handles[node.keys[two_fattest(node.above, node.depth)]]
        node.above = depth
        upper.children[node.keys[depth + 1]] = node
        self.handles[node.keys[two_fattest(upper.above, depth)]] = upper
        self.handles[node.keys[two_fattest(depth, node.depth)]] = node
        return upper

    def parent_of(self, node: Node) -> Node:
        return self.locate(node.keys[: node.above + 1])

    def beginnings(self) -> Iterator[tuple]:
        """(key, parent's key, depth, members, smallest member, text of all members from that depth on) of every beginning."""
        order, todo = [], [self.root]
        while todo:
            node = todo.pop()
            order.append(node)
            todo += node.children.values()
        for node in reversed(order):
            node.count, node.beyond = node.ends, 0
            for child in node.children.values():
                node.count += child.count
                node.beyond += child.beyond + child.count * (child.rest[node.depth + 1] - child.rest[child.depth + 1])
                node.first = child.first if node.first is None else min(node.first, child.first)
            if not node.count:  # the root of a trie without members
                continue
            for depth in range(node.above + 1, node.depth + 1):
                own = node.rest[max(depth, 1)] - node.rest[node.depth + 1] if depth else 0
                parent = node.keys[depth - 1] if depth else None
                yield node.keys[depth], parent, depth, node.count, node.first, node.beyond + node.count * own


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of all beginnings, for many conversations at once."""
    for batch in batches:
        turns = batch.column("turns")
        sizes = np.diff(turns.offsets.to_numpy()) if len(batch) else np.zeros(0, np.int64)
        flat, starts = turns.flatten(), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        place = (np.arange(len(owner)) - starts[owner] + 1).astype(U)
        keys = np.zeros((len(owner) + 1, 2), U)
        for lane, name in enumerate(("a", "b")):
            turn = flat.field(name).to_numpy(zero_copy_only=False).view(U)
            np.cumsum(mix(turn + place * BASE), out=keys[1:, lane])
        raw = [(keys[s : e + 1] - keys[s]).tobytes() for s, e in zip(starts[:-1], starts[1:])]
        sums = np.concatenate([[0], np.cumsum(flat.field("length").to_numpy(zero_copy_only=False).astype(np.int64))])
        rest = [np.concatenate([sums[e : e + 1] - sums[s], sums[e] - sums[s : e + 1]]) for s, e in zip(starts[:-1], starts[1:])]
        columns = [batch.column("conv_id"), pa.array([[r[k : k + 16] for k in range(0, len(r), 16)] for r in raw], pa.list_(pa.binary())), pa.array(rest, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "keys", "rest"])


def _beginnings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["node", "parent", "depth", "n_convs", "conv_id", "mass"]
    trie, size = ZFastTrie(), 0
    for frame in frames:
        for member, keys, rest in zip(frame["conv_id"].tolist(), frame["keys"], frame["rest"]):
            trie.insert(list(keys), rest.tolist(), member)
            size += 1
            if size == BATCH:
                yield pd.DataFrame(list(trie.beginnings()), columns=names)
                trie, size = ZFastTrie(), 0
    if size:
        yield pd.DataFrame(list(trie.beginnings()), columns=names)


def _pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by (node, conv_id) as comma-joined pieces of at most PIECE ids."""
    for frame in frames:
        if not len(frame):
            continue
        node, ids = frame["node"].to_numpy(), frame["conv_id"].to_numpy()
        new = np.concatenate([[True], node[1:] != node[:-1]])
        first = np.flatnonzero(new)
        inside = np.arange(len(node)) - first[np.cumsum(new) - 1]
        cuts = np.flatnonzero(inside % PIECE == 0)
        text = list(map(str, ids.tolist()))
        yield pd.DataFrame({"node": node[cuts], "first": ids[cuts], "ids": [",".join(text[a:b]) for a, b in zip(cuts, [*cuts[1:], len(text)])]})


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of each node's pieces, read in order; only the running hash is held."""
    node, digest = None, None
    for frame in frames:
        out = []
        for key, ids in zip(frame["node"], frame["ids"]):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                out.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield pd.DataFrame(out, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, keys of all beginnings of that conversation, and the length of its texts from each depth on.

    Turns are ordered by turn, null first, ties by role and text hash.  Null
    roles and texts are empty ones.  ``conversations`` names further conv_ids,
    which may have no turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"), F.length(text).alias("length"))
    listed = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        listed = listed.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    grouped = listed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return grouped.select("conv_id", "turns").mapInArrow(_paths, "conv_id long, keys array<binary>, rest array<long>")


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has conv_id, turn, role and text; see ``conversation_paths`` for
    order, nulls and ``conversations``.  Members of a beginning are the
    conversations that start with it.  Returns

    * conv_id: its smallest member; depth: its number of turns
    * parent_conv_id: conv_id of the beginning without the last turn
    * n_convs: members; n_children: distinct beginnings with one turn more
    * n_leaves: beginnings below it, or itself, that no conversation continues
    * saved_tokens: characters that are stored once instead of once for each
      member, over it and all below
    * ends_sha256: hash of the comma-joined conv_ids of members that end there

    Tables without conversations give no rows.  Other columns play no part.  A
    conversation is held in memory as a whole, at some 40 bytes a turn.
    """
    paths = written(conversation_paths(turns, conversations), "conversation-paths")
    found = paths.mapInPandas(_beginnings, "node binary, parent binary, depth int, n_convs long, conv_id long, mass long")
    same = (F.first(c).alias(c) for c in ("parent", "depth"))
    summed = found.groupBy("node").agg(*same, F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("mass").alias("mass"))
    nodes = written(summed, "beginnings")

    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "beginnings")

    # A conversation owns the beginnings of which it is the smallest member: those from some depth on.
    # It adds their texts, and its leaf, to every beginning on its path.
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    steps = paths.join(owners, "conv_id").select("rest", "owned", "leaf", F.posexplode("keys").alias("depth", "node"))
    once = F.sum(F.get("rest", F.greatest("depth", "owned"))).alias("once")
    below = steps.groupBy("node").agg(F.sum("leaf").alias("n_leaves"), once)

    ends = paths.select(F.element_at("keys", -1).alias("node"), "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = ends.mapInPandas(_pieces, "node binary, first long, ids string").repartition("node").sortWithinPartitions("node", "first")
    digests = pieces.mapInPandas(_digests, "node binary, ends_sha256 string")

    whole = nodes.join(below, "node").join(digests, "node", "left").select(
        "parent", "conv_id", "depth", "n_convs", "n_children", "n_leaves", (F.col("mass") - F.col("once")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
    return _with_parents(whole, nodes)


def _with_parents(whole: DataFrame, nodes: DataFrame) -> DataFrame:
    """Adds parent_conv_id.  The few parents that very many nodes share go to every task, the others are joined."""
    total = nodes.count()
    parents = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowded = parents.filter(F.col("n_children") * CROWDED >= total).drop("n_children")
    others = parents.filter(F.col("n_children") * CROWDED < total).drop("n_children")
    near = whole.join(F.broadcast(crowded), "parent")
    far = whole.filter("parent IS NOT NULL").join(F.broadcast(crowded), "parent", "left_anti").join(others, "parent")
    top = whole.filter("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return near.select(columns).unionByName(far.select(columns)).unionByName(top.select(columns))
