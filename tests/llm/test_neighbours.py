"""Nearest vectors against all pairs, on invented vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carestar.llm import neighbours


def exact(vectors, ids, query, k):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = np.round(unit @ unit[ids == query][0], 12)
    order = np.lexsort((ids, -scores))
    return [int(i) for i in ids[order] if i != query][:k]


@pytest.mark.parametrize("shard_rows", [20_000, 150])
def test_most_neighbours_are_found(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", shard_rows)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 24))
    vectors = np.concatenate([centres[rng.integers(0, 12, 1500)] + 0.4 * rng.standard_normal((1500, 24)), np.tile(centres[0], (600, 1))])
    ids = rng.permutation(len(vectors))
    rows = [(int(i), v.tolist(), 0) for i, v in zip(ids, vectors)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24, [None] + [1.0] * 23, [], [1.0, 2.0]]
    rows += [(100_000 + 50 * i, v, 0) for i, v in enumerate(odd)] + [(None, vectors[0].tolist(), 0), rows[0]]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, vector int")
    found = neighbours.nearest_neighbours(table, F.col("id") % 50 == 0).orderBy("query_id", "rank").collect()
    got = {}
    for r in found:
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == {int(i) for i in ids if i % 50 == 0}
    hits = [len(set(near) & set(exact(vectors, ids, query, 5))) for query, near in got.items()]
    assert all(len(near) == 5 for near in got.values()) and np.mean(hits) / 5 >= 0.9
    copies = sorted(int(i) for i in ids[1500:])
    for query in [i for i in copies if i % 50 == 0]:
        assert got[query] == [i for i in copies if i != query][:5]  # ties go to the smaller ids


def test_few_vectors(spark):
    pair = spark.createDataFrame([(0, [1.0, 0.0]), (1, [3.0, 4.0])], "vec_id int, embedding array<float>")
    assert list(map(tuple, neighbours.nearest_neighbours(pair, F.col("id") == 0).collect())) == [(0, 1, 1, 0.6)]
    for few in (pair.limit(1), pair.limit(0)):
        assert neighbours.nearest_neighbours(few, F.lit(True)).count() == 0
    assert neighbours.chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)
