"""Patient-flow analytics: readmissions, daily census, room conflicts, record linkage.

Each is shaped so no group larger than a calendar span reaches one task:
identities are reduced to their distinct admission days before windowing,
room conflicts are found by a time-bucketed equi-join instead of all pairs
per room, and linkage clusters come from gaps-and-islands over distinct
ages rather than a graph traversal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.columns import rows
from carestar.operators.normalize import MODEL_CTES

IDENTITY = ["name", "age", "gender"]


def readmissions_within_30_days(records: DataFrame, window_days: int = 30) -> DataFrame:
    """Records followed by the same identity's next admission within ``window_days`` of discharge.

    next = the identity's record with the earliest admission date strictly
    after this record's (ties: smallest record_id). Each identity is read from
    its last day backwards, so the next record is a running minimum and records are shuffled once.
    """
    usable = records.where(
        F.col("name").isNotNull()
        & F.col("age").isNotNull()
        & F.col("gender").isNotNull()
        & F.col("admission_date").isNotNull()
        & F.col("discharge_date").isNotNull()
    )
    later = Window.partitionBy(*IDENTITY).orderBy(F.unix_date("admission_date").desc()).rangeBetween(Window.unboundedPreceding, -1)
    following = F.min(F.struct("admission_date", "record_id")).over(later)
    return (
        usable.select("record_id", "discharge_date", following.alias("next"))
        .select(
            "record_id",
            F.col("next.record_id").alias("next_record_id"),
            F.datediff("next.admission_date", "discharge_date").cast("int").alias("gap_days"),
        )
        .where(F.col("gap_days").between(0, window_days))
    )


def daily_census(admissions: DataFrame) -> DataFrame:
    """Admissions in house per (hospital, day): admission day up to the day before discharge.

    A same-day stay occupies its admission day. Stays are shuffled as one row
    for each month they touch, and only then expand to their days; a busy
    hospital is spread over its months.
    """
    stays = admissions.where(
        F.col("admission_date").isNotNull()
        & F.col("discharge_date").isNotNull()
        & (F.col("discharge_date") >= F.col("admission_date"))
    )
    last_day = F.greatest(F.date_sub("discharge_date", 1), F.col("admission_date"))
    months = F.sequence(F.trunc("admission_date", "month"), last_day, F.expr("INTERVAL 1 MONTH"))
    parts = stays.select("hospital_name", "admission_date", last_day.alias("last_day"), F.explode(months).alias("month"))
    first, last = F.greatest("admission_date", "month"), F.least("last_day", F.last_day("month"))
    days = parts.repartition("hospital_name", "month").select("hospital_name", "month", F.explode(F.sequence(first, last)).alias("day"))
    return days.groupBy("hospital_name", "month", "day").agg(rows().cast("bigint").alias("in_house")).drop("month")


def room_overlap_conflicts(records: DataFrame, bucket_days: int = 30) -> DataFrame:
    """Pairs of stays in the same hospital room that share at least one day.

    Stays cover admission through discharge inclusive. Each stay is listed
    under every ``bucket_days`` time bucket it touches and joined on
    (hospital, room, bucket); a pair is kept only in the bucket holding the
    first shared day, so each conflict appears once and stays far apart in
    time are never compared.
    """
    stays = records.where(
        F.col("hospital").isNotNull()
        & F.col("room_number").isNotNull()
        & F.col("admission_date").isNotNull()
        & F.col("discharge_date").isNotNull()
        & (F.col("discharge_date") >= F.col("admission_date"))
    ).select("record_id", "hospital", "room_number", "admission_date", "discharge_date")

    def bucket_of(day: F.Column) -> F.Column:
        return F.floor(F.unix_date(day) / F.lit(bucket_days)).cast("bigint")

    bucketed = stays.withColumn(
        "bucket", F.explode(F.sequence(bucket_of(F.col("admission_date")), bucket_of(F.col("discharge_date"))))
    )
    a = bucketed.alias("a")
    b = bucketed.alias("b")
    pairs = a.join(
        b,
        (F.col("a.hospital") == F.col("b.hospital"))
        & (F.col("a.room_number") == F.col("b.room_number"))
        & (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.record_id") < F.col("b.record_id"))
        & (F.col("a.admission_date") <= F.col("b.discharge_date"))
        & (F.col("b.admission_date") <= F.col("a.discharge_date")),
    )
    first_shared = F.greatest("a.admission_date", "b.admission_date")
    last_shared = F.least("a.discharge_date", "b.discharge_date")
    return pairs.where(bucket_of(first_shared) == F.col("a.bucket")).select(
        F.col("a.record_id").alias("first_record_id"),
        F.col("b.record_id").alias("second_record_id"),
        F.col("a.hospital").alias("hospital"),
        F.col("a.room_number").alias("room_number"),
        (F.datediff(last_shared, first_shared) + 1).cast("int").alias("overlap_days"),
    )


def linkage_key(text: str) -> F.Column:
    """Trim, collapse inner white space to one space, lower-case (Unicode rules)."""
    collapsed = F.regexp_replace(F.col(text), r"[\s\p{Z}]+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def patient_record_linkage(records: DataFrame, age_drift: int = 1) -> DataFrame:
    """Cluster records of likely one person: equal name and gender keys, ages chaining within one year.

    Within a (name key, gender key) group, records link when ages differ by
    at most ``age_drift``, so clusters are runs of distinct ages with no
    larger gap. Those
    runs are found on the distinct ages of each group (gaps and islands),
    never on pairs of records.
    """
    keyed = records.where(
        F.col("name").isNotNull() & F.col("age").isNotNull() & F.col("gender").isNotNull()
    ).select("record_id", "age", linkage_key("name").alias("_kn"), linkage_key("gender").alias("_kg"))
    ages = keyed.groupBy("_kn", "_kg", "age").agg(
        F.min("record_id").alias("_min_id"), rows().alias("_n")
    )
    w = Window.partitionBy("_kn", "_kg").orderBy("age")
    starts_run = F.coalesce(F.col("age") - F.lag("age").over(w) > F.lit(age_drift), F.lit(True))
    islands = ages.withColumn("_run", F.sum(starts_run.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    w_run = Window.partitionBy("_kn", "_kg", "_run")
    clusters = islands.select(
        "_kn",
        "_kg",
        "age",
        F.min("_min_id").over(w_run).alias("cluster_id"),
        F.sum("_n").over(w_run).cast("bigint").alias("cluster_size"),
    )
    return keyed.join(clusters, ["_kn", "_kg", "age"]).select("record_id", "cluster_id", "cluster_size")



# ------------------------------------------------------------ reference SQL
# Brute-force DuckDB statements (pairwise within an identity or a room) that
# state what the distributed versions above return.

READMISSIONS_WITHIN_30_DAYS_SQL = MODEL_CTES + """, u AS (
  SELECT * FROM records WHERE name IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL
    AND admission_date IS NOT NULL AND discharge_date IS NOT NULL),
cand AS (
  SELECT r.record_id, r.name, r.age, r.gender, r.discharge_date, min(s.admission_date) AS next_date
  FROM u r JOIN u s ON r.name = s.name AND r.age = s.age AND r.gender = s.gender
    AND s.admission_date > r.admission_date
  GROUP BY 1, 2, 3, 4, 5)
SELECT c.record_id, min(s.record_id) AS next_record_id,
  CAST(date_diff('day', c.discharge_date, c.next_date) AS INTEGER) AS gap_days
FROM cand c JOIN u s ON c.name = s.name AND c.age = s.age AND c.gender = s.gender AND s.admission_date = c.next_date
GROUP BY c.record_id, c.discharge_date, c.next_date
HAVING date_diff('day', c.discharge_date, c.next_date) BETWEEN 0 AND 30"""

ROOM_OVERLAP_CONFLICTS_SQL = MODEL_CTES + """, st AS (
  SELECT record_id, hospital, room_number, admission_date, discharge_date FROM records
  WHERE hospital IS NOT NULL AND room_number IS NOT NULL AND admission_date IS NOT NULL
    AND discharge_date IS NOT NULL AND discharge_date >= admission_date)
SELECT a.record_id AS first_record_id, b.record_id AS second_record_id, a.hospital, a.room_number,
  CAST(date_diff('day', greatest(a.admission_date, b.admission_date), least(a.discharge_date, b.discharge_date)) + 1
    AS INTEGER) AS overlap_days
FROM st a JOIN st b ON a.hospital = b.hospital AND a.room_number = b.room_number AND a.record_id < b.record_id
  AND a.admission_date <= b.discharge_date AND b.admission_date <= a.discharge_date"""
