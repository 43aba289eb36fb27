"""Exact top-k inner-product search with two cover trees.

Queries and data are indexed alike.  A bounded sample of the vectors gives
nested covers: the centres of a level lie at least a radius apart and cover
the sample within it, and each level shrinks the radius.  Every vector
descends from the root to the nearest child of each node it passes, down to
a leaf, and each node keeps a radius that covers all vectors below it.

The triangle inequality bounds every inner product between a query node and a
data node.  Each query leaf is first searched against its own data leaf and
those with the highest products between centres; the worst k-th score found
there is the leaf's bar, and the lowest bar of the leaves below is a node's.
Both trees are then descended together from their roots, and a pair of nodes
whose bound is under the query node's bar is dropped with all below it.  The
leaf pairs left are searched exactly, so the result is exact however the
sample fell.  A leaf's vectors are dealt to more tasks the more there are, and
searched in chunks, so no task holds a leaf whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.sources import map_batches, stored
from skyfold.sources.tables import table_path

#: The covers are chosen from about this many vectors.
SAMPLE = 4000
#: Leaves of the tree at most.
LEAVES = 64
#: Each level's radius is this many times the next one's.
SHRINKING = 1.3
#: Vectors of a leaf that are searched together, and queries that meet them at once.
CHUNK, QUERY_CHUNK = 4096, 1024
#: Chunks of a leaf that one task reads; the queries are sent to each such task.
CHUNKS_TOGETHER = 8
NEIGHBOURS = 20
QUERY_EVERY = 20
SCALE = 64


@dataclass
class CoverTree:
    """Nested covers: the nodes of level ``i`` are the first ``len(parents[i])`` centres.

    ``parents[i]`` holds each node's parent in the level above; the root is its own.
    """

    centres: np.ndarray
    parents: list[np.ndarray]

    def leaves_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf that each vector descends to, and its distance from the leaf's centre."""
        distance = (self.centres**2).sum(axis=1) - 2 * vectors @ self.centres.T
        node = np.zeros(len(vectors), dtype=np.int64)
        for parents in self.parents[1:]:
            node = np.where(parents == node[:, None], distance[:, : len(parents)], np.inf).argmin(axis=1)
        return node, np.sqrt(((vectors - self.centres[node]) ** 2).sum(axis=1))

    def radii(self, of_leaves: dict[int, float]) -> list[dict[int, float]]:
        """Covering radii of the nodes of each level that have vectors below them, from those of the leaves."""
        levels = [of_leaves]
        for parents in self.parents[:0:-1]:
            above: dict[int, float] = {}
            for node, radius in levels[0].items():
                parent = int(parents[node])
                away = float(np.linalg.norm(self.centres[node] - self.centres[parent]))
                above[parent] = max(above.get(parent, 0.0), away + radius)
            levels.insert(0, above)
        return levels

    def close_pairs(
        self, query_radii: dict[int, float], data_radii: dict[int, float], bars: dict[int, float]
    ) -> list[tuple[int, int]]:
        """Pairs of a query leaf and a data leaf that may hold a product of at least the query leaf's bar.

        The arguments hold one value for each leaf with queries, or with data.
        """
        levels = [bars]
        for parents in self.parents[:0:-1]:
            above: dict[int, float] = {}
            for node, bar in levels[0].items():
                above[int(parents[node])] = min(above.get(int(parents[node]), np.inf), bar)
            levels.insert(0, above)
        norms = np.linalg.norm(self.centres, axis=1)
        alive = [(0, 0)]
        for parents, q_radii, radii, level_bars in zip(self.parents, self.radii(query_radii), self.radii(data_radii), levels):
            below = {parent: np.flatnonzero(parents == parent).tolist() for parent in {x for pair in alive for x in pair}}
            pairs = [(q, x) for a, b in alive for q in below[a] if q in q_radii for x in below[b] if x in radii]
            alive = []
            for q, x in pairs:
                highest = (
                    self.centres[q] @ self.centres[x] + norms[q] * radii[x] + norms[x] * q_radii[q] + q_radii[q] * radii[x]
                )
                if highest + 1e-6 * abs(highest) + 1e-6 >= level_bars[q]:
                    alive.append((q, x))
        return alive


def cover_tree(sample: np.ndarray, leaves: int = LEAVES) -> CoverTree:
    """A tree over a sample of at least one vector.

    The farthest point from all centres becomes the next one, so any first
    part of the sequence is a cover whose radius is the next distance.
    """
    chosen, distance = [0], np.linalg.norm(sample - sample[0], axis=1)
    radius, sizes = distance.max(), [1]
    while len(chosen) < leaves:
        far = int(distance.argmax())
        if distance[far] == 0:
            break
        if distance[far] <= radius / SHRINKING:
            sizes.append(len(chosen))
            radius = distance[far]
        chosen.append(far)
        distance = np.minimum(distance, np.linalg.norm(sample - sample[far], axis=1))
    centres = sample[chosen]
    parents = [np.zeros(1, dtype=np.int64)]
    for above, size in zip(sizes, [*sizes[1:], len(chosen)]):
        away = ((centres[:size, None] - centres[None, :above]) ** 2).sum(axis=2)
        parents.append(away.argmin(axis=1))  # a centre of the level above is its own parent
    return CoverTree(centres, parents)


def _leaf_of(tree: CoverTree):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            leaf, away = tree.leaves_of(np.array(batch.column("vector").to_pylist(), dtype=np.float64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(leaf, pa.int32()), pa.array(away)],
                names=["vec_id", "vector", "leaf", "away"],
            )

    return assign


def _search(k: int):
    """The ``k`` best data vectors of each query in a pair of chunks."""

    def search(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pairs:
            found: list[tuple[np.ndarray, ...]] = []
            for i in range(batch.num_rows):
                q_ids, q, ids, x = (batch.column(c)[i].values for c in ("q_ids", "q_vectors", "ids", "vectors"))
                q_ids, ids = q_ids.to_numpy(), ids.to_numpy()
                q, x = (v.flatten().to_numpy().reshape(n, -1).astype(np.float64) for v, n in ((q, len(q_ids)), (x, len(ids))))
                scores = (q @ x.T).astype(np.int64)  # products of integers below 2**53 are exact in doubles
                for query, row in zip(q_ids, scores):
                    other = np.flatnonzero(ids != query)
                    if len(other) > k:
                        least = np.partition(row[other], len(other) - k)[len(other) - k]
                        other = other[row[other] >= least]
                    best = other[np.lexsort((ids[other], -row[other]))[:k]]
                    found.append((np.full(len(best), query), ids[best], row[best]))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "vec_id", "score"]
                )

    return search


def top_neighbours(
    vectors: DataFrame, is_query: F.Column, k: int = NEIGHBOURS, leaves: int = LEAVES, sample: int = SAMPLE
) -> DataFrame:
    """The ``k`` rows of highest inner product with each query, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers; shorter
    and empty ones count as filled up with zeros.  A query's own id is no
    candidate.  Returns ``query_id, rank, vec_id, score``; with fewer than
    ``k`` candidates, all of them.
    """
    total, width = vectors.agg(F.count("*"), F.greatest(F.lit(1), F.max(F.size("vector")))).first()
    filling = F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector"))
    vectors = vectors.withColumn("vector", F.concat("vector", filling))
    share = min(1.0, sample / max(1, total))
    drawn = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < F.lit(share * 1_000_000)).select("vector")
    # sorted for equal trees on reruns; repeated ids may draw more than the share
    points = [r["vector"] for r in drawn.orderBy("vector").limit(2 * sample).collect()]
    if not points:  # so small a table may leave the sample empty
        points = [r["vector"] for r in vectors.select("vector").limit(1).collect()]
    if not points:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    tree = cover_tree(np.array(points, dtype=np.float64), leaves)
    indexed = stored(
        map_batches(vectors, _leaf_of(tree), "vec_id bigint, vector array<bigint>, leaf int, away double")
        .withColumn("is_query", is_query),
        "vector-index",
    )
    sizes = indexed.groupBy("leaf").agg(
        F.count("*").alias("n"), F.max("away").alias("radius"),
        F.count(F.when(F.col("is_query"), 1)).alias("n_queries"), F.max(F.when(F.col("is_query"), F.col("away"))).alias("query_radius"),
    ).collect()  # at most one row a leaf
    held = {r["leaf"]: r["n"] for r in sizes}
    asked = {r["leaf"]: r["n_queries"] for r in sizes if r["n_queries"]}
    if not asked:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")

    def gathered(rows: DataFrame, counts: dict[int, int], together: int) -> DataFrame:
        """The leaves' vectors in chunks: ``leaf, chunk, ids, vectors``; a chunk is picked by hash."""
        chunks = F.create_map(*[F.lit(x) for leaf, n in counts.items() for x in (leaf, -(-n // together))])
        return rows.groupBy("leaf", F.pmod(F.xxhash64("vec_id"), chunks[F.col("leaf")]).alias("chunk")).agg(
            F.collect_list(F.struct("vec_id", "vector")).alias("rows")
        ).select("leaf", "chunk", F.col("rows.vec_id").alias("ids"), F.col("rows.vector").alias("vectors"))

    parts = {leaf: -(-n // (CHUNK * CHUNKS_TOGETHER)) for leaf, n in held.items()}
    part = F.pmod("chunk", F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])[F.col("leaf")])
    data = stored(gathered(indexed, held, CHUNK).withColumn("part", part), "vector-leaves")
    queries = stored(
        gathered(indexed.filter("is_query"), asked, QUERY_CHUNK).select(
            F.col("leaf").alias("q_leaf"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors")
        ),
        "query-leaves",
    )

    def searched(pairs: list[tuple[int, int]]) -> DataFrame:
        plan = vectors.sparkSession.createDataFrame(
            [(q, leaf, parts[leaf]) for q, leaf in pairs], "q_leaf int, leaf int, parts bigint"
        )  # at most leaves x leaves
        sent = queries.join(F.broadcast(plan), "q_leaf").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        joined = sent.join(data, ["leaf", "part"]).select("q_ids", "q_vectors", "ids", "vectors")
        return map_batches(joined, _search(k), "query_id bigint, vec_id bigint, score bigint")

    products = tree.centres @ tree.centres.T
    first: list[tuple[int, int]] = []
    for q in asked:
        met = 0
        for turn, leaf in enumerate(sorted(held, key=lambda x: (x != q, -products[q, x]))):
            first.append((q, leaf))
            met += held[leaf]
            if met > k and turn:
                break
    found = stored(searched(first), "nearest-first")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    kth = found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") == k).select("query_id", "score")
    of_leaf = indexed.filter("is_query").select(F.col("vec_id").alias("query_id"), "leaf")
    bars = {
        r["leaf"]: r["bar"]
        for r in of_leaf.join(kth, "query_id", "left").groupBy("leaf")
        .agg(F.min(F.coalesce("score", F.lit(-(1 << 62)))).alias("bar")).collect()
    }
    close = tree.close_pairs(
        {r["leaf"]: r["query_radius"] for r in sizes if r["n_queries"]}, {r["leaf"]: r["radius"] for r in sizes}, bars
    )
    rest = sorted(set(close) - set(first))
    if rest:
        found = found.unionByName(searched(rest))
    return found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def quantised(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Vectors as integers, ``floor(64 * x)``; those null or with null or non-finite components are left out."""
    vector = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        embeddings.select(F.col(id_column).alias("vec_id"), vector.alias("vector"))
        .filter(F.col("vector").isNotNull() & ~odd)
        .select("vec_id", F.transform("vector", lambda x: F.floor(SCALE * x)).alias("vector"))
    )


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = quantised(spark.read.parquet(table_path(source_dir, "embeddings")))
    return top_neighbours(vectors, F.col("vec_id") % QUERY_EVERY == 0)
