"""One master spelling for each hospital."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import rows
from carestar.operators.coding import without_space
from carestar.operators.normalize import RECORDS_CTE


def build_hospital_master(records: DataFrame) -> DataFrame:
    """Each delivered hospital name with the master name of its hospital, and the records under both.

    Names that differ only in white space, commas or case are one hospital. Its
    master name is the spelling that most records carry; on a tie, the first in
    code point order.
    """
    spellings = (
        records.where("hospital IS NOT NULL")
        .groupBy(F.col("hospital").alias("hospital_name"))
        .agg(rows().alias("records"))
        .withColumn("_hospital", F.lower(F.regexp_replace(without_space("hospital_name"), ",", "")))
    )
    masters = spellings.groupBy("_hospital").agg(
        F.min_by("hospital_name", F.struct(-F.col("records"), F.col("hospital_name"))).alias("master_name"),
        F.sum("records").alias("master_records"),
    )
    return spellings.join(masters, "_hospital").select("hospital_name", "records", "master_name", "master_records")


# The same result in DuckDB, over the landed records.
BUILD_HOSPITAL_MASTER_SQL = "WITH " + RECORDS_CTE + """, s AS (
  SELECT hospital AS hospital_name, count(*) AS records, lower(regexp_replace(hospital, '[,\\s\\x{0B}\\x{85}\\p{Z}]+', '', 'g')) AS k
  FROM records WHERE hospital IS NOT NULL GROUP BY 1)
SELECT hospital_name, records, first_value(hospital_name) OVER (PARTITION BY k ORDER BY records DESC, hospital_name) AS master_name,
  CAST(sum(records) OVER (PARTITION BY k) AS BIGINT) AS master_records FROM s"""
