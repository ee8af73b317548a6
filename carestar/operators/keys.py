"""Repeatable dense surrogate keys.

``monotonically_increasing_id`` depends on partitioning and a global
``row_number`` funnels every row through one task. Instead the rows are
range-partitioned and sorted on the ordering key and written out with their
partition and place in it (range bounds are sampled, so they must be fixed by
materializing). Per-partition row counts give each partition its starting
offset; the place plus that offset is the global rank, so rows are shuffled once.
For a total order (distinct keys) the result is the same under any
partitioning or parallelism.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.session import materialize, new_run_dir, shuffle_partitions

# monotonically_increasing_id: the partition above the lower 33 bits, the row's place in those.
_PLACE, _PLACE_BITS = "_range_place", 33


def _sort_keys(order_by: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order_by]


def assign_surrogate_keys(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str = "id",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order_by`` order.

    Rows that tie on the whole key get adjacent ids in an unspecified
    order, so pass a key that is unique when the ids must be repeatable.
    """
    spark = df.sparkSession
    n_parts = partitions or shuffle_partitions(spark)
    ranged = (
        df.repartitionByRange(n_parts, *_sort_keys(order_by))
        .sortWithinPartitions(*_sort_keys(order_by))
        .withColumn(_PLACE, F.monotonically_increasing_id())
    )
    tagged = materialize(ranged, new_run_dir(spark, "keys"))

    part = F.shiftright(_PLACE, _PLACE_BITS).cast("int")
    # At most n_parts rows.
    sizes = dict(tagged.groupBy(part).agg(F.count(F.lit(1))).collect())
    firsts = accumulate((sizes.get(i, 0) for i in range(n_parts - 1)), initial=int(start))
    first = F.element_at(F.array(*[F.lit(n).cast("bigint") for n in firsts]), part + 1)
    place = F.col(_PLACE).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return tagged.withColumn(id_col, first + place).drop(_PLACE)
