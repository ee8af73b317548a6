"""How far each factor changes the odds of an emergency admission, the others held equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.columns import age_band, is_emergency, rows
from carestar.operators.analytics import linkage_key
from carestar.session import materialize, new_run_dir

FACTORS = ["age_group", "gender", "medical_condition", "payer"]


def _derivatives(cells: DataFrame, effects: np.ndarray, penalty: float) -> tuple[float, np.ndarray, np.ndarray]:
    """The penalized log-likelihood at ``effects``, its gradient and its negative second derivatives, in one pass."""
    table = F.array(*map(F.lit, effects.tolist()))
    score = F.aggregate("places", F.lit(0.0), lambda total, i: total + F.get(table, i))
    chance = 1 / (1 + F.exp(-F.col("score")))
    # log(1 + exp(score)), safe for large scores.
    likelihood = F.col("hits") * F.col("score") - F.col("n") * (F.greatest("score", F.lit(0.0)) + F.log1p(F.exp(-F.abs("score"))))
    sums = (
        cells.withColumn("score", score)
        .select("places", F.explode("places").alias("i"), (F.col("n") * chance * (1 - chance)).alias("h"), (F.col("hits") - F.col("n") * chance).alias("g"), likelihood.alias("l"))
        .select("i", F.explode("places").alias("j"), "h", "g", "l")
        .groupBy("i", "j")
        .agg(F.sum("h"), F.sum("g"), F.sum("l"))
        .collect()  # a row per pair of levels
    )
    shrink = np.full(len(effects), 2 * penalty)
    shrink[0] = 0
    curve, slope, value = np.diag(shrink), -shrink * effects, -(shrink * effects**2).sum() / 2
    for i, j, h, g, l in sums:
        curve[i, j] += h
        if i == j:
            slope[i] += g
            value += l if i == 0 else 0
    return value, slope, curve


def adjusted_emergency_odds(records: DataFrame, penalty: float = 0.01) -> DataFrame:
    """Odds ratios of emergency admission by age group, gender, condition and payer, from one logistic regression.

    ``records`` have standard codes; those that lack a factor are left out. A
    factor's reference is its most frequent level, with an odds ratio of 1.
    ``penalty`` times the squares of the coefficients keeps rare levels finite.
    With only or no emergencies there is nothing to compare, and both
    statistics are null.

    The records are counted per combination of levels once; each step of
    Newton's method reads those counts. The driver holds a matrix of levels by
    levels, so payers must be some thousands at most.
    """
    cells = (
        records.withColumns({"age_group": F.when(F.col("age").isNotNull(), age_band("age")), "payer": linkage_key("insurance_provider")})
        .dropna(subset=FACTORS)
        .groupBy(*FACTORS)
        .agg(rows().alias("n"), F.count_if(is_emergency()).alias("hits"))
    )
    folder = new_run_dir(records.sparkSession, "odds")
    cells = materialize(cells, f"{folder}/cells")
    pairs = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in FACTORS])
    counts = cells.select("n", F.inline(pairs)).groupBy("factor", "level").agg(F.sum("n").alias("records"))
    in_factor = F.row_number().over(Window.partitionBy("factor").orderBy(F.desc("records"), "level"))
    levels = counts.withColumn("order", in_factor).orderBy("factor", "order").collect()
    # Place 0 is the intercept; references have none.
    place = {(r.factor, r.level): i for i, r in enumerate((r for r in levels if r.order > 1), 1)}

    schema = "factor string, level string, records bigint, odds_ratio double, standard_error double"
    make = lambda statistics: records.sparkSession.createDataFrame(
        [(r.factor, r.level, r.records, *statistics(r)) for r in levels], schema
    )
    n, hits = cells.agg(F.sum("n"), F.sum("hits")).first()
    if not hits or hits == n:
        return make(lambda r: (None, None))

    if place:
        known = F.map_from_entries(F.array(*[F.struct(F.struct(F.lit(f).alias("factor"), F.lit(l).alias("level")), F.lit(i)) for (f, l), i in place.items()]))
        found = F.array_compact(F.transform(pairs, lambda x: F.try_element_at(known, x)))
    else:
        found = F.array().cast("array<int>")
    design = materialize(cells.select("n", "hits", F.concat(F.array(F.lit(0)), found).alias("places")), f"{folder}/design")

    effects = np.zeros(len(place) + 1)
    effects[0] = np.log(hits / (n - hits))
    value, slope, curve = _derivatives(design, effects, penalty)
    for _ in range(100):
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < 1e-10:
            break
        after = _derivatives(design, effects + step, penalty)
        while after[0] < value - 1e-9 * abs(value):
            step = step / 2
            after = _derivatives(design, effects + step, penalty)
        effects = effects + step
        value, slope, curve = after
    errors = np.sqrt(np.diag(np.linalg.inv(curve)))

    def statistics(r) -> tuple[float, float | None]:
        i = place.get((r.factor, r.level))
        return (1.0, None) if i is None else (float(np.exp(effects[i])), float(errors[i]))

    return make(statistics)
