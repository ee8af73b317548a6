"""Approximate, bounded-memory summaries: distinct identities, bill quantiles, heavy hitters."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.columns import rows


def approx_distinct_identities(records: DataFrame, group: str = "hospital", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (name, age, gender) identities per group.

    Nulls are kept as values of the identity. ``rsd`` is the target relative
    standard deviation; each task holds one fixed-size sketch per group.
    """
    identity = F.struct("name", "age", "gender")
    return (
        records.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.approx_count_distinct(identity, rsd=rsd).cast("double").alias("estimated_identities"))
    )


def approx_bill_quantiles(
    billed: DataFrame,
    group: str = "provider_name",
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of positive bills per group; each is an actual bill.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error at most n / ``accuracy``.
    """
    q = F.percentile_approx(F.col("billing_amount").cast("double"), list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    out = billed.where(F.col("billing_amount") > 0).groupBy(group).agg(q.alias("_q"))
    return out.select(group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("item", T.StringType()), T.StructField("count", T.LongType())]
)


def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition with at most ``capacity`` counters.

    Every count undercounts by at most (partition rows) / (capacity + 1).
    """
    counters: dict[str, int] = {}
    for batch in batches:
        for item, n in batch["item"].dropna().value_counts().items():
            counters[item] = counters.get(item, 0) + int(n)
        if len(counters) > capacity:
            cut = sorted(counters.values(), reverse=True)[capacity]
            counters = {k: v - cut for k, v in counters.items() if v > cut}
    yield pd.DataFrame({"item": list(counters.keys()), "count": list(counters.values())}, columns=["item", "count"])


def approx_heavy_hitters(
    df: DataFrame,
    column: str = "doctor_name",
    report_share: float = 0.005,
    error_share: float = 0.0005,
) -> DataFrame:
    """Items holding at least ``report_share`` of all rows, with approximate counts.

    One pass: each partition keeps a Misra-Gries summary of
    ``ceil(1 / error_share)`` counters (bounded memory per task); summaries
    are summed by item. Estimates undercount by at most ``error_share`` of
    all rows, so items are reported when the estimate reaches
    ``report_share - error_share``: every item at or above ``report_share``
    is reported, and none below ``report_share - error_share``.
    """
    capacity = int(-(-1 // error_share))
    total = df.agg(rows()).scalar()
    summaries = df.select(F.col(column).alias("item")).mapInPandas(
        lambda it: _misra_gries(it, capacity), schema=_SUMMARY_SCHEMA
    )
    merged = summaries.groupBy("item").agg(F.sum("count").alias("estimated"))
    threshold = (report_share - error_share) * total
    return merged.where(F.col("estimated") >= threshold).select(
        F.col("item").alias(column), F.col("estimated").cast("double").alias("estimated_cases")
    )
