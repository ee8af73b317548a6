"""How the records of an admission month build up as they land."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.columns import rows
from carestar.operators.normalize import MODEL_CTES

DAY_MICROS = 86_400_000_000


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def landing_day() -> Column:
    """The day in UTC on which a record landed, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / DAY_MICROS).cast("int"))


def billing_completion_triangle(records: DataFrame) -> DataFrame:
    """Records and bills of each admission month that have landed by each lag, in calendar months.

    Every month has all lags from 0 to its largest, and its last row is
    complete. Records that land before their admission month have lag 0; those
    without an admission date are left out. A null bill counts as 0.
    """
    lag = F.greatest(_month_number(landing_day()) - _month_number(F.col("admission_date")), F.lit(0))
    cells = (
        records.where("admission_date IS NOT NULL")
        .groupBy(F.trunc("admission_date", "month").alias("admission_month"), lag.cast("int").alias("lag_months"))
        .agg(rows().alias("n"), F.sum("billing_amount").cast("decimal(38,5)").alias("billed"))
    )
    lags = cells.groupBy("admission_month").agg(F.sum("n").alias("total"), F.max("lag_months").alias("last"))
    grid = lags.select("admission_month", "total", F.explode(F.sequence(F.lit(0), "last")).alias("lag_months"))
    # A month has few lags, however many records.
    so_far = Window.partitionBy("admission_month").orderBy("lag_months")
    to_date = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(so_far)
    return (
        grid.join(cells, ["admission_month", "lag_months"], "left")
        .withColumn("records_to_date", to_date("n"))
        .select(
            "admission_month",
            "lag_months",
            "records_to_date",
            to_date("billed").cast("decimal(38,5)").alias("billed_to_date"),
            (F.col("records_to_date") / F.col("total")).alias("completeness"),
        )
    )


# The same result in DuckDB, over the landed records: each cell counted on its own.
BILLING_COMPLETION_TRIANGLE_SQL = MODEL_CTES + """, r AS (
  SELECT CAST(date_trunc('month', admission_date) AS DATE) AS admission_month, billing_amount,
    greatest(0, date_diff('month', date_trunc('month', admission_date), date_trunc('month', landed_at AT TIME ZONE 'UTC'))) AS lag
  FROM records WHERE admission_date IS NOT NULL),
grid AS (SELECT admission_month, unnest(range(CAST(max(lag) AS BIGINT) + 1)) AS lag_months, count(*) AS total FROM r GROUP BY 1)
SELECT g.admission_month, CAST(g.lag_months AS INTEGER) AS lag_months, count(r.lag) AS records_to_date,
  CAST(coalesce(sum(r.billing_amount), 0) AS DECIMAL(38,5)) AS billed_to_date, count(r.lag) / max(g.total) AS completeness
FROM grid g LEFT JOIN r ON r.admission_month = g.admission_month AND r.lag <= g.lag_months
GROUP BY g.admission_month, g.lag_months"""
