"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.session import materialize, new_run_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node that it knows of."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them. Edges point to smaller nodes."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node that it is connected with) for the nodes of ``edges``.

    ``edges`` has two columns of one orderable type; direction, repeats,
    self-links and nulls don't matter. Alternating large and small stars
    needs about log(nodes) steps even for long chains, never gathers a
    node's neighbours in memory, and each step is written to the shared
    folder, so lost executors cost one step at most. A component's smallest
    node appears too, with itself.
    """
    spark = edges.sparkSession
    run = new_run_dir(spark, "components")
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    step, before = 0, None
    while True:
        edges = materialize(_small_star(_large_star(edges)), f"{run}/step-{step}")
        now = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if now == before:
            break
        step, before = step + 1, now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
