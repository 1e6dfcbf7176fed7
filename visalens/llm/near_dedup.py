"""Near-duplicate documents by a multi-index Hamming join of min-hash signatures.

Every document has a signature of b-bit coordinates; two documents agree in a
coordinate with a probability equal to the Jaccard similarity of their word
shingles.  The first coordinates are cut into chunks of six.  The join enumerates,
per chunk, the six ways of leaving one coordinate out and meets on what is left,
so it finds all pairs with a chunk that differs in one coordinate at most.  The
number of chunks follows from the threshold, so that a pair at it has no such
chunk once in 100,000.  Five coordinates on which to meet keep those apart that
share a passage only, however many documents have it.  Those that meet are
neighbours if their whole signatures are as close as the threshold asks for.

Found neighbours form clusters; inside a cluster links are confirmed on the
full shingle sets, and only links that connect something new are written.  No
step lists all pairs of a group: equal sets are merged first, keys with the same
members count once, and large groups are dealt over tiles that meet only where
their members are not connected yet.  Keys take turns, few at first: a key whose
members are all connected by then is not looked at again, and what else meets a
cluster is compared with it once, whatever the number of keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, comb, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visalens.llm.groups import components, whole_groups
from visalens.llm.storage import written
from visalens.llm.token_hash import U, mix, shingle_sets, slices

CHUNK = 6
COORDINATES = 128
TILE = 512
#: The keys of the first chunk have the first turn, all others the second.
TURNS = (CHUNK,)
COORDINATE_BITS = 16
RARELY = 1e-5


def chunks_for(threshold: float) -> int:
    """Chunks among which a pair of that similarity has none with at most one difference once in 100,000."""
    found = threshold**CHUNK + CHUNK * (1 - threshold) * threshold ** (CHUNK - 1)
    chunks = ceil(log(RARELY) / log(1 - found)) if found < 1 else 1
    if chunks > 99:
        raise ValueError("the threshold is too low for signatures")
    return chunks


def distance_for(threshold: float, n: int) -> int:
    """Differing coordinates of ``n`` that a pair of that similarity exceeds once in 100,000."""
    beyond = 1.0
    for k in range(n + 1):
        beyond -= comb(n, k) * (1 - threshold) ** k * threshold ** (n - k)
        if beyond < RARELY:
            return k
    return n


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """``size`` b-bit min-hash coordinates for each non-empty set."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    items = np.concatenate(sets)
    seeds = mix(np.arange(1, 2 * size + 1, dtype=U))
    out = np.empty((len(sets), size), U)
    for k in range(size):
        out[:, k] = np.minimum.reduceat((items ^ seeds[2 * k]) * (seeds[2 * k + 1] | U(1)), starts)
    return mix(out) & U((1 << COORDINATE_BITS) - 1)


def chunk_keys(signature: np.ndarray, chunk: int = 4) -> np.ndarray:
    """Per signature the keys it is found by: each chunk with one of its coordinates left out.

    Signatures that differ in fewer than twice as many coordinates as there are chunks share one.
    """
    rows, size = signature.shape
    out = np.empty((rows, size), U)
    for c in range(0, size, chunk):
        for left_out in range(chunk):
            key = np.full(rows, c + left_out + 1, U)
            for k in range(c, c + chunk):
                if k != c + left_out:
                    key = mix(key * U(3) + signature[:, k])
            out[:, c + left_out] = key
    return out


def _sketch(width: int, size: int):
    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = frame["doc_id"].to_numpy()
            for first, raws in slices(frame["text"], lower=True):
                sets = shingle_sets(raws, width)
                full = [i for i, s in enumerate(sets) if len(s)]
                out = pd.DataFrame({"doc_id": ids[first : first + len(raws)], "n_shingles": [len(s) for s in sets]})
                out["set_a"] = [int(s.sum(dtype=U).view(np.int64)) for s in sets]
                out["set_b"] = [int(mix(s).sum(dtype=U).view(np.int64)) for s in sets]
                out["signature"] = None
                if full:
                    found = signatures([sets[i] for i in full], size).astype(np.uint16).view(np.int16)
                    column = np.empty(len(raws), object)
                    for i, row in zip(full, found):
                        column[i] = row
                    out["signature"] = column
                yield out

    return sketch


def _keys(chunks: int):
    def keys_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                keys = chunk_keys(np.stack(frame["signature"])[:, : chunks * CHUNK].astype(U), CHUNK).view(np.int64)
                turn = np.searchsorted(TURNS, np.arange(keys.shape[1]), side="right")
                yield pd.DataFrame(
                    {"node": np.repeat(frame["node"].to_numpy(), keys.shape[1]), "key": keys.ravel(), "turn": np.tile(turn, len(keys)).astype(np.int32)}
                )

    return keys_of


def forest(linked: np.ndarray, ids: np.ndarray, parts: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what the boolean matrix ``linked`` does, where nodes of one part are connected already.

    There is one link for each part but the first of those that come together.
    """
    linked = linked | (parts[:, None] == parts)
    todo, out = np.ones(len(ids), bool), []
    for root in range(len(ids)):
        if not todo[root]:
            continue
        todo[root], border, joined = False, [root], {parts[root]}
        while border:
            new = linked[border].any(axis=0) & todo
            todo &= ~new
            border = np.flatnonzero(new).tolist()
            for i in border:
                if parts[i] not in joined:
                    joined.add(parts[i])
                    out.append((int(ids[i]), int(ids[root])))
    return out


def _close_signatures(most: int):
    def close(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[int, int]] = []
        for group in whole_groups(frames, ["group", "tile"]):
            signature = np.stack(group["signature"])
            differ = np.zeros((len(group), len(group)), np.int16)
            for column in signature.T:
                differ += column[:, None] != column
            found += forest(differ <= most, group["node"].to_numpy(), group["part"].to_numpy())
            if len(found) > 50_000:
                yield pd.DataFrame(found, columns=["a", "b"])
                found = []
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return close


def shared_items(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, from products of 0/1 matrices over blocks of the items that two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, item, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1
    keep = count[item] > 1
    owner, item = owner[keep], number[item[keep]]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    last = int(item[-1]) + 1 if len(item) else 0
    for a in range(0, last, 4096):
        i, j = np.searchsorted(item, [a, a + 4096])
        block = np.zeros((len(sets), min(4096, last - a)), np.float32)
        block[owner[i:j], item[i:j] - a] = 1
        common += block @ block.T
    return common.astype(np.int64)


def _confirm(width: int, percent: int):
    def confirm(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(frames, ["group", "tile"]):
            sets = [s for _, raws in slices(group["text"], lower=True) for s in shingle_sets(raws, width)]
            sizes, common = np.array([len(s) for s in sets]), shared_items(sets)
            linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
            found = forest(linked, group["node"].to_numpy(), group["part"].to_numpy())
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return confirm


def tiles(n: str) -> Column:
    return F.ceil(F.col(n) / TILE).cast("int")


def own_tile(count: Column) -> Column:
    return F.pmod(F.xxhash64("node"), count).cast("int")


def connected(members: DataFrame, payload: DataFrame, compare: Callable, known: DataFrame | None = None) -> DataFrame:
    """(node, component) after linking all close members of each group; component is the smallest node reached.

    ``members`` has group and node, ``payload`` what ``compare`` needs of a node, and
    ``known`` the components found so far.  Groups inside one component are done.
    ``compare`` gets sorted partitions of (group, tile, node, part, payload), compares
    all pairs in a tile and gives the links (a, b) between different parts.  A group is
    dealt over tiles of about TILE members, each joined by the group's head, its
    smallest node.  In a group of copies that already connects everything.  Only
    members that are then still apart from their head meet the rest of the group,
    each tile of them with each tile of the others.
    """
    if known is None:
        known = members.sparkSession.createDataFrame([], "node long, component long")
    part = F.coalesce("component", "node").alias("part")
    members = written(members.join(known, "node", "left").select("group", "node", part), "members")
    groups = members.groupBy("group").agg(F.count("*").alias("n"), F.min(F.struct("node", "part")).alias("head"), F.max("part").alias("last"), F.min("part").alias("first"))
    groups = written(groups.filter("first < last").select("group", "n", "head"), "groups")
    if groups.isEmpty():
        return known

    def compared(dealt: DataFrame) -> DataFrame:
        whole = dealt.join(payload, "node").repartition("group", "tile").sortWithinPartitions("group", "tile")
        return whole.select("group", "tile", "part", *payload.columns).mapInPandas(compare, "a long, b long")

    def as_links(parts: DataFrame) -> DataFrame:
        return parts.select(F.col("node").alias("a"), F.col("component").alias("b"))

    large = groups.filter(F.col("n") > TILE)
    heads = large.select("group", F.explode(F.sequence(F.lit(0), tiles("n") - 1)).alias("tile"), "head.*")
    own = members.join(groups, "group").select("group", own_tile(tiles("n")).alias("tile"), "node", "part")
    found = components(compared(own.unionByName(heads)).unionByName(as_links(known)))
    if not large.head(1):
        return found

    head_part = found.select(F.col("node").alias("head"), F.col("component").alias("head_part"))
    placed = members.drop("part").join(large.select("group", "n", F.col("head.node").alias("head")), "group")
    placed = placed.join(found, "node", "left").join(head_part, "head", "left").select("group", "node", "n", part, F.coalesce("head_part", "head").alias("head_part"))
    placed = written(placed.withColumn("apart", F.col("part") != F.col("head_part")), "placed")
    wanted = placed.join(placed.filter("apart").groupBy("group").agg(F.count("*").alias("n_apart")), "group")
    rows, columns = tiles("n_apart"), tiles("n")
    place = ["group", "node", "part", columns.alias("columns")]
    down = wanted.filter("apart").select(*place, own_tile(rows).alias("row"), F.explode(F.sequence(F.lit(0), columns - 1)).alias("column"))
    across = wanted.select(*place, F.explode(F.sequence(F.lit(0), rows - 1)).alias("row"), own_tile(columns).alias("column"))
    crossed = down.unionByName(across).select("group", (F.col("row") * F.col("columns") + F.col("column")).alias("tile"), "node", "part")
    links = written(compared(crossed), "links")
    return found if links.isEmpty() else components(links.unionByName(as_links(found)))


def around_components(members: DataFrame, known: DataFrame) -> DataFrame:
    """``members`` (group, node) with one group in place of all that have most members in the same known component.

    It holds that component and all nodes that met it, so that these are compared with
    it once, not under every key that its members share.  Groups inside one component go.
    """
    part = F.coalesce("component", "node").alias("part")
    members = written(members.join(known, "node", "left").select("group", "node", part), "met")
    parts = members.groupBy("group", "part").agg(F.count("*").alias("size"))
    groups = parts.groupBy("group").agg(F.sum("size").alias("n"), F.max(F.struct("size", "part")).alias("most")).filter("most.size < n")
    groups = groups.select("group", F.when(F.expr("2 * most.size > n"), F.col("most.part")).alias("around"))
    met = written(members.join(groups, "group").select(F.coalesce("around", "group").alias("group"), "node", "around").distinct(), "around")
    centres = met.filter("around IS NOT NULL").select(F.col("around").alias("component")).distinct()
    whole = known.join(centres, "component").select(F.col("component").alias("group"), "node")
    return met.select("group", "node").unionByName(whole).distinct()


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Groups of documents whose ``width``-word shingle sets are alike.

    Two documents are linked if their sets' intersection is at least
    ``percent`` / 100 of the union.  Words are split at ASCII white space and A-Z
    lower-cased; a text of fewer words counts as one shingle.  Returns doc_id,
    n_shingles, component_id (smallest doc_id that links lead to) and kept (the
    document is that one).  Null and empty texts have no shingles and no links.
    Other columns of ``docs`` play no part.
    """
    chunks = chunks_for(percent / 100)
    size = max(COORDINATES, chunks * CHUNK)
    sketches = written(
        docs.select("doc_id", "text").mapInPandas(
            _sketch(width, size),
            "doc_id long, n_shingles long, set_a long, set_b long, signature array<smallint>",
        ),
        "sketches",
    )
    full = sketches.filter("n_shingles > 0")
    same = ["n_shingles", "set_a", "set_b"]
    texts = written(full.groupBy(*same).agg(F.min_by("signature", "doc_id").alias("signature"), F.min("doc_id").alias("node")), "texts")

    # Keys that two texts share; keys with the same members count once.
    keys = texts.select("node", "signature").mapInPandas(_keys(chunks), "node long, key long, turn int")
    members = F.sum(F.xxhash64("node").cast("decimal(20,0)"))
    met = keys.groupBy("key").agg(F.count("*").alias("n"), members.alias("members"), F.min("turn").alias("turn")).filter("n > 1")
    met = met.groupBy("n", "members").agg(F.min(F.struct("turn", "key")).alias("first")).select("first.*")
    candidates = written(keys.drop("turn").join(met, "key").select(F.col("key").alias("group"), "node", "turn"), "candidates")
    clusters = None
    for turn in range(len(TURNS) + 1):
        met = candidates.filter(F.col("turn") == turn).select("group", "node")
        met = met if clusters is None else around_components(met, clusters)
        clusters = connected(met, texts.select("node", "signature"), _close_signatures(distance_for(percent / 100, size)), clusters)

    # Within a cluster of neighbours, links are confirmed on the full sets.
    clusters = clusters.withColumnRenamed("component", "group")
    linked = connected(clusters, docs.select(F.col("doc_id").alias("node"), "text"), _confirm(width, percent))

    group = texts.join(linked, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    found = sketches.select("doc_id", *same).join(group, same, "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest doc_id."""
    kept = near_duplicates(docs, percent, width).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
