"""Nearest neighbours by cosine: a few stable projections, kd-trees over them, and a chi-square test of when to stop.

Unit vectors are projected onto ``PROJECTIONS`` normal random directions. The
squared length of what is left of a difference ``d`` is chi-square distributed,
times ``|d|**2``. So once everything unseen lies too far away in the
projection, anything nearer than the neighbours in hand is unlikely to be there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.session import materialize, new_run_dir

PROJECTIONS = 8
LEAF_ROWS = 64
SHARD_ROWS = 20_000
MOST_CELLS = 4096
SAMPLE_ROWS = 20_000
QUERIES_AT_ONCE = 5_000


def chi_square_quantile(chance: float, degrees: int) -> float:
    """The value that a chi-square variable of an even number of degrees stays under with ``chance``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        half = (low + high) / 4
        above = sum(math.exp(i * math.log(half) - half - math.lgamma(i + 1)) for i in range(degrees // 2))
        low, high = (2 * half, high) if 1 - above < chance else (low, 2 * half)
    return high


def project(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors of ``vectors`` in the projected space."""
    directions = np.random.default_rng(20).standard_normal((vectors.shape[1], PROJECTIONS))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ directions


def kd_tree(points: np.ndarray, leaves: int) -> tuple | None:
    """Cuts at medians of the widest side, as (side, cut, below, above), for about ``leaves`` leaves; None is a leaf."""
    if leaves < 2 or len(points) < 2:
        return None
    side = int(np.ptp(points, axis=0).argmax())
    values = points[:, side]
    cut = np.median(values)
    if not (values > cut).any():
        lower = values[values < cut]
        if not len(lower):
            return None
        cut = lower.max()
    below = values <= cut
    return side, float(cut), kd_tree(points[below], leaves - leaves // 2), kd_tree(points[~below], leaves // 2)


def leaf_of(tree: tuple | None, points: np.ndarray) -> np.ndarray:
    """The number of the leaf that each point falls into."""
    found, count = np.zeros(len(points), np.int64), 0
    open_ = [(tree, np.arange(len(points)))]
    while open_:
        node, rows = open_.pop()
        if node is None:
            found[rows] = count
            count += 1
        else:
            side, cut, below, above = node
            low = points[rows, side] <= cut
            open_ += [(above, rows[~low]), (below, rows[low])]
    return found


def _gap(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances from a projected point to boxes."""
    return (np.maximum(0, np.maximum(low - point, point - high)) ** 2).sum(axis=1)


class ShardIndex:
    """The vectors of a shard in the leaves of a kd-tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        points = project(vectors)
        leaf = leaf_of(kd_tree(points, -(-len(ids) // LEAF_ROWS)), points)
        order = np.argsort(leaf, kind="stable")
        starts = np.flatnonzero(np.diff(leaf[order], prepend=-1))
        self.ids, self.vectors = ids[order], vectors[order]
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))
        self.bounds = np.append(starts, len(ids))
        self.low, self.high = (f.reduceat(points[order], starts) for f in (np.minimum, np.maximum))

    def nearest(self, own: int, vector: np.ndarray, k: int, reach: float, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest found, taking leaves from the nearest on until the test stops it.

        ``limit`` is a squared distance within which ``k`` neighbours are known from elsewhere.
        """
        gaps = _gap(project(vector[None])[0], self.low, self.high)
        norm = np.sqrt((vector**2).sum())
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for leaf in np.argsort(gaps):
            if gaps[leaf] > reach * limit:
                break
            rows = slice(self.bounds[leaf], self.bounds[leaf + 1])
            # Row by row, so that equal vectors get equal scores.
            cosines = (self.vectors[rows] * vector).sum(axis=1) / (self.norms[rows] * norm)
            other = self.ids[rows] != own
            ids, scores = np.append(ids, self.ids[rows][other]), np.append(scores, cosines[other])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                limit = min(limit, max(0.0, 2 - 2 * scores[-1]) + 1e-9)
        return ids, scores


def usable_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` of rows that can be compared, one per id.

    Left out: rows without id, vectors that are null, zero, of another length
    than most, or that hold nulls or non-finite numbers. Of several vectors
    with one id the least stays.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col(vector_col).cast("array<double>")
    rows = table.select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    )
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).select("n").scalar()
    return rows.where(F.size("vector") == usual).groupBy("id").agg(F.min("vector").alias("vector"))


def _search(queries: DataFrame, shards: DataFrame, k: int, reach: float) -> DataFrame:
    """Neighbours (query_id, vec_id, score) of each query in the shard that its row names."""
    # A shard that many queries look into is copied, so that each group stays small.
    load = queries.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / QUERIES_AT_ONCE).cast("int").alias("parts"))
    asked = queries.join(load, "shard").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    held = shards.join(load, "shard").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(wanted):
            index = ShardIndex(rows["id"].to_numpy(), np.stack(rows["vector"]))
            for own, vector, limit in zip(wanted["id"], wanted["vector"], wanted["limit"]):
                ids, scores = index.nearest(own, vector, k, reach, limit)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["shard", "part"]
    return (
        held.select(*keys, "id", "vector")
        .groupBy(*keys)
        .cogroup(asked.select(*keys, "id", "vector", "limit").groupBy(*keys))
        .applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    )


def nearest_neighbours(
    table: DataFrame,
    is_query: Column,
    k: int = 5,
    certainty: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest other vectors of each query, by cosine: query_id, rank, vec_id, score.

    ``is_query`` is a condition on the column ``id``. Each neighbour is found
    with a chance of at least ``certainty``; its score is exact. Equal scores
    are ranked by id. See ``usable_vectors`` for the rows that take part. With
    fewer than ``k`` others, all are returned; an only vector has no row.

    The projected space is cut into cells by the medians of a sample of
    ``SAMPLE_ROWS`` vectors. Every vector goes to its cell, and cells that are
    too full are split by hash. A query searches its own cell first, then the
    cells that the distances found there don't rule out.
    """
    spark = table.sparkSession
    run = new_run_dir(spark, "neighbours")
    reach = chi_square_quantile(certainty, PROJECTIONS)

    @F.pandas_udf("array<double>")
    def projected(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(project(np.stack(vectors)))) if len(vectors) else vectors

    points = materialize(usable_vectors(table, id_col, vector_col).withColumn("point", projected("vector")), f"{run}/points")
    # Of equal vectors only the k + 1 with the smallest ids can be among anyone's k nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    candidates = points.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")

    total = points.count()
    sample = points.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("point").collect()
    tree = kd_tree(np.array([r.point for r in sample]), min(MOST_CELLS, -(-total // SHARD_ROWS))) if sample else None

    @F.pandas_udf("int")
    def cell(points: pd.Series) -> pd.Series:
        return pd.Series(leaf_of(tree, np.stack(points)) if len(points) else [], dtype="int32")

    placed = materialize(candidates.withColumn("cell", cell("point")), f"{run}/placed")
    sides = [f(F.col("point")[i]).alias(f"{n}{i}") for n, f in (("low", F.min), ("high", F.max)) for i in range(PROJECTIONS)]
    # At most MOST_CELLS rows.
    cells = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), *sides).orderBy("cell").collect()
    numbers = np.array([c.cell for c in cells], np.int64)
    low, high = (np.array([[c[f"{n}{i}"] for i in range(PROJECTIONS)] for c in cells]) for n in ("low", "high"))
    slices = F.create_map(*[F.lit(x) for c in cells for x in (c.cell, -(-c.n // SHARD_ROWS))]) if cells else F.create_map(F.lit(0), F.lit(1))
    shard = lambda part: F.struct("cell", part.cast("int").alias("slice")).alias("shard")
    shards = placed.select("id", "vector", shard(F.pmod(F.xxhash64("id"), slices[F.col("cell")])))

    def in_cells(queries: DataFrame) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), slices[F.col("cell")].cast("int") - 1))
        return queries.withColumn("slice", every).select("id", "vector", "limit", shard(F.col("slice")))

    asked = points.where(is_query).withColumn("cell", cell("point"))
    at_home = materialize(_search(in_cells(asked.withColumn("limit", F.lit(4.0))), shards, k, reach), f"{run}/home")
    known = at_home.groupBy("query_id").agg(F.sort_array(F.collect_list("score"), asc=False).alias("scores"))

    @F.pandas_udf("array<int>")
    def others(points: pd.Series, homes: pd.Series, limits: pd.Series) -> pd.Series:
        near = lambda p, home, limit: numbers[(_gap(p, low, high) <= reach * limit) & (numbers != home)]
        return pd.Series([near(*row) for row in zip(points, homes, limits)], dtype=object)

    limit = F.coalesce(F.lit(2.0) - 2 * F.get("scores", F.lit(k - 1)) + 1e-9, F.lit(4.0))
    open_ = asked.join(known, asked["id"] == known["query_id"], "left").withColumn("limit", F.greatest(limit, F.lit(0.0)))
    away = open_.withColumn("cell", F.explode(others("point", "cell", "limit")))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        at_home.unionByName(_search(in_cells(away), shards, k, reach))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
