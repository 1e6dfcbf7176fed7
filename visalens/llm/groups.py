"""Whole groups out of sorted partitions, and connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalens.llm.storage import shared_folder, written

EDGES_AT_ONCE = 1_000_000


def whole_groups(frames: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of a partition that is sorted by ``keys``, each in one frame.

    Costs far less per group than a grouped function call, which matters for
    many small groups.  Only the group at hand is held in memory.
    """
    open_group: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        values = [frame[k].to_numpy() for k in keys]
        new = np.zeros(len(frame), bool)
        new[0] = not open_group or any(v[0] != open_group[-1][k].iloc[-1] for k, v in zip(keys, values))
        for v in values:
            new[1:] |= v[1:] != v[:-1]
        cuts = np.flatnonzero(new)
        if not len(cuts):
            open_group.append(frame)
            continue
        if open_group:
            if cuts[0]:
                open_group.append(frame.iloc[: cuts[0]])
            yield pd.concat(open_group, ignore_index=True)
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield frame.iloc[a:b]
        open_group = [frame.iloc[cuts[-1] :]]
    if open_group:
        yield pd.concat(open_group, ignore_index=True)


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of every node to the smallest one that the links between ``a`` and ``b`` lead to."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(ids))
    while (root[a] != root[b]).any():
        least, joined = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(joined, root[a], least)
        np.minimum.at(joined, root[b], least)
        while (joined != joined[joined]).any():
            joined = joined[joined]
        root = joined
    linked = root != np.arange(len(ids))
    return ids[linked], ids[root[linked]]


def _own_stars(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    for frame in chain(frames, [None]):
        if frame is not None:
            held.append(frame)
        if held and (frame is None or sum(map(len, held)) >= EDGES_AT_ONCE):
            edges = pd.concat(held)
            yield pd.DataFrame(dict(zip("ab", stars(edges["a"].to_numpy(), edges["b"].to_numpy()))))
            held = []


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of an edge table (a, b); component is the smallest node that can be reached.

    Every task first connects what its own edges do, a bounded number at a time.
    If fewer than EDGES_AT_ONCE are left, one task connects these.  Otherwise two
    steps alternate until each node has one link and that leads to a root: every
    node links its larger neighbours to its smallest neighbour, then its smaller
    ones.  The number of rounds grows with the logarithm of the longest path, the
    edge table never grows, and each round is cut off by a checkpoint in shared
    storage.
    """
    shared_folder(edges.sparkSession)
    edges = edges.select("a", "b").filter("a <> b")
    edges = written(edges.mapInPandas(_own_stars, "a long, b long"), "edges")
    few = edges.count() < EDGES_AT_ONCE
    edges = written(edges.coalesce(1).mapInPandas(_own_stars, "a long, b long"), "stars") if few else edges.distinct().checkpoint()
    while not few:
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
        ends = ends.unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).agg(F.max(F.expr("up > 1 - down"))).first()[0] is not True:
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = (
            small.select("a", F.col("m").alias("b"))
            .unionByName(small.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
            .distinct()
            .checkpoint()
        )
    root = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(root)
