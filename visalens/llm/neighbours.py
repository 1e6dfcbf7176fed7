"""Nearest neighbours by inner product from a permutation index.

Vectors are described by the order of a fixed set of pivots, nearest first.  A
vector is posted in the inverted files of its few nearest pivots; a query opens
the files of its own nearest pivots, ranks what it finds by the footrule distance
between the two orders, and computes exact products for the best share only.

Files and queries are cut into blocks of bounded size, so a common vector or a
popular pivot is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILE_BLOCK = 4096
QUERY_BLOCK = 1024


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors with finite components that are not all zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", "embedding").filter(~bad & F.exists("embedding", lambda x: x != 0))


def choose_pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """``count`` different vectors by the order of their hashes, all of the most frequent length, scaled to length 1."""
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1)
    size = [r[0] for r in sizes.collect()]
    if not size:
        return np.zeros((0, 0))
    hashed = vectors.filter(F.size("embedding") == size[0]).groupBy(F.xxhash64("embedding").alias("hash"))
    rows = hashed.agg(F.any_value("embedding").alias("embedding")).orderBy("hash").limit(count).collect()
    pivots = np.array([r["embedding"] for r in rows], float)
    return pivots / np.linalg.norm(pivots, axis=1, keepdims=True)


def places(orders: pd.Series) -> np.ndarray:
    """For each order of the pivots the place of every pivot in it."""
    orders = np.stack(orders)
    count = orders.shape[1]
    out = np.empty(orders.shape, np.min_scalar_type(-count))
    np.put_along_axis(out, orders.astype(np.int64), np.arange(count, dtype=out.dtype)[None, :], axis=1)
    return out


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, pivots: int = 128, posted: int = 4, opened: int = 32, share: float = 0.2) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` vectors with the largest inner product, for each query.

    ``vectors`` has vec_id and embedding; ``is_query`` tells which of them are
    queries.  All others, and the other queries, are candidates.  Each vector is
    ``posted`` in so many files, each query opens ``opened`` ones and takes the
    ``share`` with the smallest footrule distance of each (never fewer than 10 k)
    for exact products.  Null and zero vectors, those with null or non-finite
    components and those of another length than most take no part.
    """
    usable = _usable(vectors)
    chosen = choose_pivots(usable, pivots)
    dimension = chosen.shape[1]
    shared = vectors.sparkSession.sparkContext.broadcast(chosen)

    @F.pandas_udf("array<short>")
    def order(embeddings: pd.Series) -> pd.Series:
        """Pivots from the nearest to the farthest."""
        if not len(embeddings):
            return pd.Series([], dtype=object)
        return pd.Series(list(np.argsort(-(np.stack(embeddings) @ shared.value.T), axis=1, kind="stable").astype(np.int16)))

    indexed = usable.filter(F.size("embedding") == dimension).withColumn("pivots", order("embedding"))
    posts = indexed.select("vec_id", "embedding", "pivots", F.explode(F.slice("pivots", 1, posted)).alias("file"))
    asks = indexed.filter(is_query).select("vec_id", "embedding", "pivots", F.explode(F.slice("pivots", 1, opened)).alias("file"))

    # One row for each pivot: into how many blocks its file and its queries are cut.
    sizes = posts.groupBy("file").agg(F.ceil(F.count("*") / FILE_BLOCK).cast("int").alias("blocks"))
    asked = asks.groupBy("file").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("query_blocks"))
    cut = F.broadcast(sizes.join(asked, "file"))
    own = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    posts = posts.join(cut, "file").select("file", own("blocks").alias("block"), every("query_blocks").alias("query_block"), "vec_id", "embedding", "pivots")
    asks = asks.join(cut, "file").select("file", every("blocks").alias("block"), own("query_blocks").alias("query_block"), "vec_id", "embedding", "pivots")

    def search(queries: pd.DataFrame, file: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(file):
            file = file.sort_values("vec_id")
            ids, vectors = file["vec_id"].to_numpy(), np.stack(file["embedding"]).astype(float)
            # One row for each pivot, so that the distances are summed row by row.
            place, asked = places(file["pivots"]).T.copy(), places(queries["pivots"])
            most, apart = max(10 * k, int(share * len(ids))), np.empty_like(place)
            distance = np.min_scalar_type(-(len(place) ** 2))
            for query, embedding, own in zip(queries["vec_id"], queries["embedding"], asked):
                np.subtract(place, own[:, None], out=apart)
                footrule = np.abs(apart, out=apart).sum(axis=0, dtype=distance)
                best = np.argsort(footrule, kind="stable")[: most + 1]
                best = best[ids[best] != query]
                score = (vectors.take(best, axis=0) * np.asarray(embedding, float)).sum(axis=1)
                top = np.lexsort((ids[best], -score))[:k]
                found.append((np.full(len(top), query), ids[best[top]], score[top]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)) if found else ([], [], []))))

    group = ["file", "block", "query_block"]
    asks = asks.toDF(*asks.columns)  # new column identities: both sides stem from one table
    found = asks.groupBy(*group).cogroup(posts.groupBy(*group)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
