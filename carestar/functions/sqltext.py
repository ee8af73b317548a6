"""Text builders for the reference SQL (DuckDB dialect) kept beside each query.

The reference SQL states what a query returns in plain SQL over the landed
tables, registered as views named ``admission_records``, ``billing_reimport``
and ``payer_registry``; tests compare each Spark job with it. Exact decimal
means are computed with integer arithmetic, because the SQL engine's mean
of a decimal is a double.
"""

from __future__ import annotations


def exact_mean(expr: str, scale: int, places: int) -> str:
    """Mean of a decimal ``expr`` with ``scale`` digits, rounded half away from zero, as DECIMAL(38, places)."""
    unit = 10 ** (scale - places)
    s = f"sum({expr})"
    n = f"count({expr})"
    units = f"CAST(abs({s}) * {10 ** scale} AS HUGEINT)"
    rounded = f"(2 * {units} + {unit} * {n}) // (2 * {unit} * {n})"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL ELSE "
        f"CAST(sign({s}) * {rounded} AS DECIMAL(38,0)) * CAST({10.0 ** -places:.{places}f} AS DECIMAL(18,{places})) END)"
    )


def exact_int_mean(expr: str, places: int = 2) -> str:
    """Mean of an integer ``expr`` rounded half away from zero, as DECIMAL(38, places)."""
    s = f"sum({expr})"
    n = f"count({expr})"
    scale = 10**places
    rounded = f"(2 * abs({s}) * {scale} + {n}) // (2 * {n})"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL ELSE "
        f"CAST(sign({s}) * {rounded} AS DECIMAL(38,0)) * CAST({10.0 ** -places:.{places}f} AS DECIMAL(18,{places})) END)"
    )


def exact_share(part: str, whole: str, places: int) -> str:
    """100 * part / whole for non-negative counts, rounded half away from zero."""
    scale = 10**places
    rounded = f"(2 * CAST({part} AS HUGEINT) * 100 * {scale} + {whole}) // (2 * {whole})"
    return f"(CAST({rounded} AS DECIMAL(38,0)) * CAST({10.0 ** -places:.{places}f} AS DECIMAL(18,{places})))"


def rounded_total(expr: str, places: int = 2) -> str:
    return f"CAST(round(sum({expr}), {places}) AS DECIMAL(38,{places}))"


def rate(condition: str) -> str:
    """Unrounded percentage of rows meeting ``condition`` (a double; null on no rows)."""
    return f"(CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE {condition}) / count(*) END)"
