"""Column expressions shared by the reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMERGENCY = "Emergency"

# Age bands used by the demographic reports.
PEDIATRIC, ADULT, OLDER_ADULT = "Pediatric", "Adult", "Older Adult"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_band(age: str | Column = "age") -> Column:
    """At most 17 is Pediatric, 18 to 64 Adult, anything else (null too) Older Adult."""
    a = col_(age)
    return F.when(a <= 17, PEDIATRIC).when(a.between(18, 64), ADULT).otherwise(OLDER_ADULT)


def is_emergency(admission_type: str | Column = "admission_type", kind: str = EMERGENCY) -> Column:
    """Exact match; null and variant spellings are not emergencies."""
    return F.coalesce(col_(admission_type) == F.lit(kind), F.lit(False))


def rows() -> Column:
    return F.count(F.lit(1))


def percent_of_rows(condition: Column) -> Column:
    """Unrounded percentage of rows meeting ``condition``; null on no rows."""
    return F.try_divide(F.count_if(condition).cast("double") * F.lit(100.0), rows().cast("double"))


def decimal_mean(value: str | Column, places: int) -> Column:
    """Exact decimal mean of non-null values, rounded half away from zero."""
    v = col_(value)
    mean = F.try_divide(F.sum(v), F.count(v).cast("decimal(20,0)"))
    return F.round(mean, places).cast(f"decimal(38,{places})")


def decimal_total(value: str | Column, places: int) -> Column:
    """Exact sum of non-null values, rounded half away from zero."""
    return F.round(F.sum(col_(value)), places).cast(f"decimal(38,{places})")


def stay_days(admission: str = "admission_date", discharge: str = "discharge_date") -> Column:
    """Whole days from admission to discharge; null unless both dates are present."""
    return F.datediff(F.col(discharge), F.col(admission))


def mean_stay(stay: Column, places: int = 2) -> Column:
    """Exact mean of integer stays, rounded half away from zero."""
    mean = F.try_divide(F.sum(stay).cast("decimal(20,0)"), F.count(stay).cast("decimal(20,0)"))
    return F.round(mean, places).cast(f"decimal(38,{places})")


def share_percent(part: str | Column, whole: str | Column, places: int) -> Column:
    """100 * part / whole in decimal arithmetic, rounded half away from zero."""
    p = col_(part).cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)")
    return F.round(F.try_divide(p, col_(whole).cast("decimal(20,0)")), places).cast(
        f"decimal(38,{places})"
    )


def title_case(text: str | Column) -> Column:
    """Upper-case the first character of each run of letters and digits, lower-case the rest.

    Every other character stays in place, so the letter after an apostrophe
    or hyphen is capitalised and spaces are neither trimmed nor merged. The
    string is split just after each non-alphanumeric character; each piece
    then starts a run (or is a lone separator). The dot that a capital dotted I
    leaves behind in lower case belongs to its letter.
    """
    pieces = F.split(col_(text), r"(?<=[^\p{L}\p{Nd}])(?<!i\u0307)")
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.initcap(F.substring(p, 1, 1)), F.lower(F.substring(p, F.lit(2), F.length(p)))),
    )
    return F.when(col_(text).isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(cased, "")
    )


def weekday_name_padded(date: str | Column) -> Column:
    """Lower-case English weekday, right-padded with spaces to nine characters."""
    return F.rpad(F.lower(F.date_format(col_(date), "EEEE")), 9, " ")


def epoch_day_start_seconds(date: str | Column) -> Column:
    """Seconds since the epoch of 00:00 UTC on ``date``, independent of the session zone."""
    return F.unix_date(col_(date)).cast("bigint") * F.lit(86400)
