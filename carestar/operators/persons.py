"""Reports on persons over time: what held for them when, what they cost, and how soon they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.columns import rows
from carestar.operators.analytics import linkage_key, patient_record_linkage
from carestar.operators.cleaning import dedupe_billing_import
from carestar.operators.coding import standard_or_delivered, standard_sql
from carestar.operators.keys import assign_surrogate_keys
from carestar.operators.normalize import MODEL_CTES, RECORDS_CTE
from carestar.operators.visits import BUILD_PERSON_VISIT_FACT_SQL, PERSONS_CTE


def build_person_history_dim(records: DataFrame) -> DataFrame:
    """Each person's medical condition and payer over time, one row per period in which both stay the same.

    A record's values hold from its admission date until a later record states
    others; a null states nothing. Of one day, the record with the largest id
    has the last word. ``valid_to`` is null for the period that still lasts.
    Records without an admission date, name, age or gender are left out.
    """
    persons = patient_record_linkage(records).select("record_id", F.col("cluster_id").alias("person_id"))
    said = records.where("admission_date IS NOT NULL").select(
        "record_id",
        F.col("admission_date").alias("valid_from"),
        standard_or_delivered("medical_condition").alias("medical_condition"),
        linkage_key("insurance_provider").alias("payer"),
    )
    values = ["medical_condition", "payer"]
    last_word = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("record_id"))).alias(c) for c in values]
    # One row per person and day before any window.
    days = said.join(persons, "record_id").groupBy("person_id", "valid_from").agg(*last_word)
    in_order = Window.partitionBy("person_id").orderBy("valid_from")
    held = days.withColumns({c: F.last(c, ignorenulls=True).over(in_order) for c in values})
    before = F.lag(F.struct(*values)).over(in_order)
    return (
        held.withColumn("_goes_on", before.eqNullSafe(F.struct(*values)))
        .where("NOT _goes_on")
        .withColumn("valid_to", F.date_sub(F.lead("valid_from").over(in_order), 1))
        .select("person_id", "valid_from", "valid_to", *values)
    )


def cost_concentration_by_person(visits: DataFrame, billing: DataFrame) -> DataFrame:
    """Persons ranked by what their visits cost, summed up per percentile from the costliest down.

    A visit's bill is the largest re-imported amount of its record; visits
    without one above 0 are left out.
    """
    bills = dedupe_billing_import(billing).select(
        F.col("id").alias("record_id"), F.round("clean_amount", 5).cast("decimal(38,5)").alias("bill")
    )
    costs = (
        visits.join(bills.where("bill > 0"), "record_id")
        .groupBy("person_id")
        .agg(F.sum("bill").cast("decimal(38,5)").alias("cost"))
        .withColumn("_down", -F.col("cost"))
    )
    ranked = assign_surrogate_keys(costs, ["_down", "person_id"], id_col="rank")
    n = ranked.agg(rows()).scalar()
    percentiles = ranked.groupBy(F.ceil(F.col("rank") * 100 / n).cast("int").alias("percentile")).agg(
        rows().alias("persons"),
        F.sum("cost").cast("decimal(38,5)").alias("total_billed"),
        F.min("cost").alias("lowest_cost"),
    )
    # At most a hundred rows.
    so_far, all_ = Window.orderBy("percentile"), Window.partitionBy()
    total = lambda w: F.sum("total_billed").over(w).cast("double")
    return percentiles.withColumn("cumulative_share", total(so_far) / total(all_))


def time_to_readmission_curve(visits: DataFrame) -> DataFrame:
    """The share of discharged patients still without a readmission after so many days, per condition (Kaplan-Meier).

    A visit is followed from its discharge to the person's next admission, or
    to the latest admission of all. Visits without both dates, that end before
    they begin or after that day are not followed, but can be readmissions.
    """
    end = visits.agg(F.max("admission_date")).scalar()
    visits = visits.withColumn("medical_condition", standard_or_delivered("medical_condition"))
    ends = "admission_date IS NOT NULL AND discharge_date >= admission_date"
    common = ["person_id", "medical_condition"]
    admitted = visits.where("admission_date IS NOT NULL").select(
        *common, F.col("admission_date").alias("day"), F.col("visit_number").alias("place"), F.col("admission_date").alias("next"), F.lit(False).alias("leaves")
    )
    # Someone who leaves on the day of admission can only come back by a later visit of that day.
    same_day = F.when(F.col("discharge_date") == F.col("admission_date"), F.col("visit_number")).otherwise(0)
    left = visits.where(ends).select(
        *common, F.col("discharge_date").alias("day"), same_day.alias("place"), F.lit(None).cast("date").alias("next"), F.lit(True).alias("leaves")
    )
    # Read from the latest day back, the least admission so far is the next one; no frame is held.
    back = Window.partitionBy("person_id").orderBy(F.desc("day"), F.desc("place"), F.desc("leaves"))
    stays = (
        admitted.union(left)
        .withColumn("next", F.min("next").over(back.rowsBetween(Window.unboundedPreceding, -1)))
        .where(F.col("leaves") & (F.col("day") <= end))
        .groupBy("medical_condition", F.datediff(F.coalesce("next", end), "day").alias("days"))
        .agg(rows().alias("n"), F.count("next").alias("readmitted"))
    )
    # A condition has no more rows than days.
    later = Window.partitionBy("medical_condition").orderBy(F.desc("days"))
    earlier = Window.partitionBy("medical_condition").orderBy("days")
    return (
        stays.withColumn("at_risk", F.sum("n").over(later))
        .where("readmitted > 0")
        .withColumn("share_without", F.product(1 - F.col("readmitted") / F.col("at_risk")).over(earlier))
        .select("medical_condition", "days", "at_risk", "readmitted", "share_without")
    )


# The same results in DuckDB, over the landed tables.
BUILD_PERSON_HISTORY_DIM_SQL = MODEL_CTES + ", " + PERSONS_CTE + f""",
said AS (
  SELECT person_id, admission_date AS day, record_id, coalesce({standard_sql("medical_condition")}, medical_condition) AS condition,
    lower(trim(regexp_replace(insurance_provider, '[\\s\\p{{Z}}]+', ' ', 'g'))) AS payer
  FROM records JOIN p USING (record_id) WHERE admission_date IS NOT NULL),
held AS (
  SELECT person_id, day, last_value(condition IGNORE NULLS) OVER w AS condition, last_value(payer IGNORE NULLS) OVER w AS payer,
    row_number() OVER (PARTITION BY person_id, day ORDER BY record_id DESC) AS from_last
  FROM said WINDOW w AS (PARTITION BY person_id ORDER BY day, record_id)),
days AS (
  SELECT *, row_number() OVER w = 1 OR lag(condition) OVER w IS DISTINCT FROM condition OR lag(payer) OVER w IS DISTINCT FROM payer AS starts
  FROM held WHERE from_last = 1 WINDOW w AS (PARTITION BY person_id ORDER BY day))
SELECT person_id, day AS valid_from, CAST(lead(day) OVER (PARTITION BY person_id ORDER BY day) - 1 AS DATE) AS valid_to,
  condition AS medical_condition, payer FROM days WHERE starts"""

COST_CONCENTRATION_BY_PERSON_SQL = f"""WITH f AS ({BUILD_PERSON_VISIT_FACT_SQL}),
b AS (SELECT id, round(max(new_billing_amount), 5) AS bill FROM billing_reimport GROUP BY id),
c AS (SELECT person_id, CAST(sum(bill) AS DECIMAL(38,5)) AS cost FROM f JOIN b ON id = record_id WHERE bill > 0 GROUP BY 1),
r AS (SELECT cost, (100 * row_number() OVER (ORDER BY cost DESC) + count(*) OVER () - 1) // count(*) OVER () AS percentile FROM c),
s AS (SELECT percentile, count(*) AS persons, sum(cost) AS total, min(cost) AS lowest FROM r GROUP BY 1)
SELECT CAST(percentile AS INTEGER) AS percentile, persons, CAST(total AS DECIMAL(38,5)) AS total_billed, lowest AS lowest_cost,
  CAST(sum(total) OVER (ORDER BY percentile) AS DOUBLE) / CAST(sum(total) OVER () AS DOUBLE) AS cumulative_share FROM s"""

TIME_TO_READMISSION_CURVE_SQL = f"""WITH {RECORDS_CTE}, f AS ({BUILD_PERSON_VISIT_FACT_SQL}),
v AS (
  SELECT person_id, visit_number, admission_date AS a, discharge_date AS d, max(admission_date) OVER () AS fin,
    coalesce({standard_sql("medical_condition")}, medical_condition) AS condition
  FROM f JOIN records USING (record_id)),
n AS (
  SELECT v.condition, v.d, v.fin, min(w.a) AS again
  FROM v LEFT JOIN v w ON w.person_id = v.person_id AND w.visit_number > v.visit_number AND w.a >= v.d
  WHERE v.d >= v.a AND v.d <= v.fin GROUP BY v.person_id, v.visit_number, v.condition, v.d, v.fin),
t AS (
  SELECT condition, date_diff('day', d, coalesce(again, fin)) AS days, count(*) AS n, count(again) AS readmitted FROM n GROUP BY 1, 2),
r AS (SELECT *, sum(n) OVER (PARTITION BY condition ORDER BY days DESC) AS at_risk FROM t)
SELECT condition AS medical_condition, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, readmitted,
  list_product(list(1 - readmitted / at_risk) OVER (PARTITION BY condition ORDER BY days)) AS share_without
FROM r WHERE readmitted > 0"""
