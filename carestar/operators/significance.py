"""Whether differences between groups are more than chance."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import age_band, is_emergency, rows, stay_days
from carestar.operators.coding import without_space


def chi_square_tail(statistic: float | None, degrees: int | None) -> float | None:
    """Chance of a chi-square of at least ``statistic``, as the finite sum for whole degrees of freedom."""
    if statistic is None or degrees is None:
        return None
    half = statistic / 2
    if half <= 0:
        return 1.0
    tail = math.erfc(math.sqrt(half)) if degrees % 2 else 0.0
    powers = ((degrees % 2) / 2 + i for i in range(degrees // 2))
    return min(1.0, tail + sum(math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers))


def emergency_rate_significance(records: DataFrame) -> DataFrame:
    """Pearson's chi-square test of emergency admission against age group, gender, condition and payer.

    ``records`` have standard codes. A record without a factor's value is left
    out of that factor's test. Where there are fewer than two groups, or only
    emergencies, or none, the statistics are null.
    """
    factors = {
        "age_group": F.when(F.col("age").isNotNull(), age_band("age")),
        "gender": F.col("gender"),
        "medical_condition": F.col("medical_condition"),
        "provider_name": F.lower(without_space("insurance_provider")),
    }
    cells = F.array(*[F.struct(F.lit(name).alias("factor"), value.alias("value")) for name, value in factors.items()])
    groups = (
        records.select(is_emergency().alias("emergency"), F.inline(cells))
        .where("value IS NOT NULL")
        .groupBy("factor", "value")
        .agg(rows().alias("n"), F.count_if("emergency").alias("hits"))
    )
    totals = groups.groupBy("factor").agg(
        F.sum("n").alias("records"), F.sum("hits").alias("emergencies"), rows().alias("groups")
    )
    expected = F.col("n") * F.col("emergencies") / F.col("records")
    others = F.col("n") - expected
    gap = F.pow(F.col("hits") - expected, F.lit(2))
    tests = (
        groups.join(totals, "factor")
        .where("groups > 1 AND emergencies > 0 AND emergencies < records")
        .groupBy("factor")
        .agg(
            F.sum(F.try_divide(gap, expected) + F.try_divide(gap, others)).alias("chi_square"),
            F.min(F.least(expected, others)).alias("smallest_expected"),
        )
    )
    names = records.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, factors))).alias("factor"))
    tail = F.udf(chi_square_tail, "double")
    return (
        names.join(totals, "factor", "left")
        .join(tests, "factor", "left")
        .withColumn("degrees_of_freedom", F.when(F.col("chi_square").isNotNull(), F.col("groups") - 1))
        .select(
            "factor",
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("groups", F.lit(0)).cast("bigint").alias("groups"),
            "chi_square",
            "degrees_of_freedom",
            F.round(tail("chi_square", "degrees_of_freedom"), 6).alias("p_value"),
            F.sqrt(F.try_divide("chi_square", "records")).alias("cramers_v"),
            "smallest_expected",
        )
    )


def beta_share(x: float, a: float, b: float) -> float:
    """The regularized incomplete beta function, by its continued fraction."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - beta_share(1 - x, b, a)
    front = math.exp(a * math.log(x) + b * math.log1p(-x) + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)) / a
    c, d = 1.0, 1 / (1 - (a + b) * x / (a + 1))
    fraction = d
    for m in range(1, 10_000):
        for step in (
            m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
            -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)),
        ):
            d = 1 / (1 + step * d)
            c = 1 + step / c
            fraction *= c * d
        if abs(c * d - 1) < 1e-14:
            break
    return front * fraction


def statistic_tail(statistic: float | None, df1: int | None, df2: int | None) -> float | None:
    """Chance of a statistic at least this large: F with two degrees of freedom, chi-square with one."""
    if statistic is None or df1 is None:
        return None
    if df2 is None:
        return chi_square_tail(statistic, df1)
    return beta_share(df2 / (df2 + df1 * statistic), df2 / 2, df1 / 2)


def _independence(cells: DataFrame) -> DataFrame:
    """Pearson's test per claim on counts ``n`` of the values ``a`` and ``b``."""
    total = lambda *keys: cells.groupBy("claim", *keys).agg(F.sum("n").alias("n_" + "_".join(("all", *keys))))
    sizes = cells.groupBy("claim").agg(
        F.sum("n").alias("cases"), F.count_distinct("a").alias("r"), F.count_distinct("b").alias("c")
    )
    expected = F.col("n_all_a") * F.col("n_all_b") / F.col("cases")
    return (
        total("a")
        .join(total("b"), "claim")  # every pair of values, also those that never meet
        .join(cells, ["claim", "a", "b"], "left")
        .join(sizes, "claim")
        .groupBy("claim", "cases", "r", "c")
        .agg(F.sum(F.pow(F.coalesce("n", F.lit(0)) - expected, F.lit(2)) / expected).alias("chi_square"))
        .withColumn("df1", (F.col("r") - 1) * (F.col("c") - 1))
        .select(
            "claim",
            "cases",
            F.when(F.col("df1") > 0, F.col("chi_square")).alias("statistic"),
            "df1",
            F.lit(None).cast("bigint").alias("df2"),
            F.sqrt(F.try_divide("chi_square", F.col("cases") * (F.least("r", "c") - 1))).alias("effect_size"),
        )
    )


def _equal_means(values: DataFrame) -> DataFrame:
    """One-way analysis of variance per claim of ``x`` over the groups ``a``."""
    groups = values.groupBy("claim", "a").agg(rows().alias("n"), F.avg("x").alias("mean"), F.var_pop("x").alias("spread"))
    means = groups.groupBy("claim").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("whole"))
    sums = (
        groups.join(means, "claim")
        .groupBy("claim")
        .agg(
            F.sum("n").alias("cases"),
            (rows() - 1).alias("df1"),
            (F.sum("n") - rows()).alias("df2"),
            F.sum(F.col("n") * F.pow(F.col("mean") - F.col("whole"), F.lit(2))).alias("between"),
            F.sum(F.col("n") * F.col("spread")).alias("within"),
        )
    )
    ratio = (F.col("between") / F.col("df1")) / (F.col("within") / F.col("df2"))
    defined = (F.col("df1") > 0) & (F.col("df2") > 0) & (F.col("within") > 0)
    effect = F.try_divide("between", F.col("between") + F.col("within"))
    return sums.select("claim", "cases", F.when(defined, ratio).alias("statistic"), "df1", "df2", effect.alias("effect_size"))


def uniformity_claim_tests(records: DataFrame, staged: DataFrame) -> DataFrame:
    """Whether conditions differ by gender, billing errors by payer, and stays and bills by admission type.

    ``records`` have standard codes; ``staged`` holds a bill (clean_amount)
    for each record id. A record that lacks one of a claim's two values is
    left out of it. Columns after ``cases`` are null where the test is undefined.
    """
    bills = staged.where("id IS NOT NULL").select(F.col("id").alias("record_id"), F.col("clean_amount").alias("bill"))
    known = records.join(bills, "record_id", "left")
    row = lambda claim, **values: F.struct(F.lit(claim).alias("claim"), *[v.alias(k) for k, v in values.items()])
    payer = F.lower(without_space("insurance_provider"))
    pairs = F.array(
        row("gender_by_condition", a=F.col("gender"), b=F.col("medical_condition")),
        row("negative_bill_by_payer", a=(F.col("bill") < 0).cast("string"), b=payer),
    )
    measures = F.array(
        row("stay_by_type", a=F.col("admission_type"), x=stay_days().cast("double")),
        row("bill_by_type", a=F.col("admission_type"), x=F.col("bill").cast("double")),
    )
    cells = known.select(F.inline(pairs)).where("a IS NOT NULL AND b IS NOT NULL").groupBy("claim", "a", "b").agg(rows().alias("n"))
    values = known.select(F.inline(measures)).where("a IS NOT NULL AND x IS NOT NULL")
    claims = ["gender_by_condition", "negative_bill_by_payer", "stay_by_type", "bill_by_type"]
    names = records.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, claims))).alias("claim"))
    tail = F.udf(statistic_tail, "double")
    found = names.join(_independence(cells).unionByName(_equal_means(values)), "claim", "left")
    shown = lambda c: F.when(F.col("statistic").isNotNull(), F.col(c)).alias(c)
    return found.withColumn("p_value", F.round(tail("statistic", "df1", "df2"), 6)).select(
        "claim", F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases"), "statistic", *map(shown, ("df1", "df2", "p_value", "effect_size"))
    )
