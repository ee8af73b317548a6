"""How each month's records fill the coded columns, against all months before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.columns import rows
from carestar.operators.completion import landing_day
from carestar.operators.normalize import RECORDS_CTE

WATCHED = ["gender", "blood_type", "medical_condition", "insurance_provider", "admission_type", "medication", "test_results"]


def feed_drift_monitor(records: DataFrame) -> DataFrame:
    """Per landing month and watched column: nulls, values never seen before, and the distance from earlier months.

    The distance is half the sum of the differences between a value's share of
    the month and of all earlier records: 0 if both are filled alike, 1 if they
    have nothing in common, null in the first month. Null counts as a value.
    Records without a landing time belong to no month.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in WATCHED])
    values = (
        records.where("landed_at IS NOT NULL")
        .select(F.trunc(landing_day(), "month").alias("landed_month"), F.inline(cells))
        .groupBy("landed_month", "column_name", "value")
        .agg(rows().alias("n"))
    )
    months = values.groupBy("landed_month", "column_name").agg(F.sum("n").alias("records"))
    # Both windows run over counts: a row per month, or per month and value.
    before = lambda *key: Window.partitionBy(*key).orderBy("landed_month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("earlier", F.sum("records").over(before("column_name")))
    values = values.withColumn("seen", F.coalesce(F.sum("n").over(before("column_name", "value")), F.lit(0)))
    # Shares that both have, times both totals: whole numbers, so equal shares give exactly 0.
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    common = F.sum(F.least(whole("n") * whole("earlier"), whole("seen") * whole("records")))
    both = whole("records") * whole("earlier")
    return (
        values.join(months, ["landed_month", "column_name"])
        .groupBy("landed_month", "column_name", "records", "earlier")
        .agg(
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_records"),
            F.count_if(F.col("value").isNotNull() & (F.col("seen") == 0)).alias("new_values"),
            common.alias("common"),
        )
        .select(
            "landed_month",
            "column_name",
            "records",
            "null_records",
            "new_values",
            ((both - F.col("common")).cast("double") / both.cast("double")).alias("distance"),
        )
    )


# The same result in DuckDB, over the landed records: every value of both sides is compared.
FEED_DRIFT_MONITOR_SQL = "WITH " + RECORDS_CTE + ", long AS (" + " UNION ALL ".join(
    f"SELECT CAST(date_trunc('month', landed_at AT TIME ZONE 'UTC') AS DATE) AS m, '{c}' AS c, {c} AS v FROM records" for c in WATCHED
) + """),
t AS (SELECT m, c, count(*) AS n, count(*) FILTER (WHERE v IS NULL) AS nulls FROM long GROUP BY ALL),
n AS (SELECT m, c, v, count(*) AS n FROM long GROUP BY ALL),
p AS (SELECT t.m, t.c, n.v, sum(n.n) AS n FROM t JOIN n ON n.c = t.c AND n.m < t.m GROUP BY ALL),
e AS (SELECT m, c, sum(n) AS n FROM p GROUP BY ALL),
d AS (
  SELECT coalesce(n.m, p.m) AS m, coalesce(n.c, p.c) AS c, coalesce(n.v, p.v) AS v, n.n AS now, p.n AS before
  FROM n FULL JOIN p ON n.m = p.m AND n.c = p.c AND n.v IS NOT DISTINCT FROM p.v)
SELECT t.m AS landed_month, t.c AS column_name, t.n AS records, t.nulls AS null_records,
  count(*) FILTER (WHERE d.v IS NOT NULL AND d.before IS NULL) AS new_values,
  CASE WHEN e.n IS NOT NULL THEN sum(abs(coalesce(d.now, 0) / t.n - coalesce(d.before, 0) / e.n)) / 2 END AS distance
FROM t JOIN d ON d.m = t.m AND d.c = t.c LEFT JOIN e ON e.m = t.m AND e.c = t.c GROUP BY t.m, t.c, t.n, t.nulls, e.n"""
