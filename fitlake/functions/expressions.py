"""Column expressions used across the cleaning job, summaries and reports.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text: Column | str) -> Column:
    """Parse text as a yyyy-MM-dd calendar date, else null.

    Only exactly four, two and two ASCII digits that form a real date parse;
    surrounding spaces, a time of day, single-digit months or ``2025-02-30``
    give null instead of an error.
    """
    t = _col(text)
    # Under the shape check a plain cast is exactly as strict as a
    # yyyy-MM-dd pattern (it also rejects impossible days) and much cheaper.
    return F.when(t.rlike(_DATE_SHAPE), t.try_cast("date"))


def bmi(weight_kg: Column | str, height_cm: Column | str) -> Column:
    """Body-mass index: kg over squared metres, rounded half up to 2 places.

    Every step is in double precision and its shortest decimal form is rounded, so
    94.4 kg at 160 cm, a tie on paper (36.875), gives 36.87. A zero height gives
    null; a negative height squares like a positive one.
    """
    metres = _col(height_cm).cast("double") / 100
    return F.round(F.try_divide(_col(weight_kg).cast("double"), F.pow(metres, F.lit(2))), 2)


def bmi_category(bmi_value: Column | str) -> Column:
    """Bucket a rounded BMI: <18.5 Underweight, <25 Normal, <30 Overweight, else Obese.

    The buckets apply to the already rounded value (24.9975 rounds to 25.0 and
    is Overweight), and a null BMI falls through to Obese.
    """
    b = _col(bmi_value)
    return (
        F.when(b < 18.5, "Underweight")
        .when(b < 25.0, "Normal")
        .when(b < 30.0, "Overweight")
        .otherwise("Obese")
    )


def intensity_score(label: Column | str) -> Column:
    """Ordinal intensity: exactly 'High' 3, exactly 'Medium' 2, anything else 1."""
    s = _col(label)
    return F.when(s == "High", 3).when(s == "Medium", 2).otherwise(1)


def iso_week(date: Column | str) -> Column:
    """ISO-8601 week number (1..53) of a date."""
    return F.weekofyear(_col(date))


def iso_weekday0(date: Column | str) -> Column:
    """Day of the ISO week, Monday 0 through Sunday 6."""
    return F.weekday(_col(date))


def iso_week_start(date: Column | str) -> Column:
    """The Monday that starts the ISO week of a date."""
    d = _col(date)
    return F.date_sub(d, iso_weekday0(d))


def iso_year(date: Column | str) -> Column:
    """ISO-8601 week-numbering year: the calendar year of the week's Thursday."""
    d = _col(date)
    return F.year(F.date_add(d, F.lit(3) - iso_weekday0(d)))


def month_start(date: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(date), "month")


def mean2(value: Column | str) -> Column:
    """Exact mean of the non-null values of an integer column, half up to 2 places, as double.

    The mean is the exact quotient of a long sum and a count, so rounding
    sees the true mean rather than a binary approximation, and each row costs
    one long addition; the single decimal division happens once per group.
    Null when every value is null.
    """
    v = _col(value)
    return rounded_ratio(F.sum(v.cast("bigint")), F.count(v), 2)


def mean2_cents(value: Column | str) -> Column:
    """Exact mean of a column already rounded to 2 places, half up to 2 places, as double.

    Values are taken as whole cents (their nearest multiple of 0.01), summed
    as longs and divided once per group.
    """
    v = _col(value)
    cents = F.round(v * 100).cast("bigint")
    return rounded_ratio(F.sum(cents), F.count(v) * 100, 2)


def rounded_ratio(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """numerator / denominator computed in decimal, rounded half up, as double.

    Null when the denominator is 0 or null.
    """
    num = _col(numerator).cast("decimal(28,0)")
    den = _col(denominator).cast("decimal(28,0)")
    return F.round(F.try_divide(num, F.nullif(den, F.lit(0).cast("decimal(28,0)"))), places).cast("double")


def sum_or_zero(value: Column | str) -> Column:
    """Sum of the non-null values as bigint, 0 when there is nothing to sum."""
    return F.coalesce(F.sum(_col(value).cast("bigint")), F.lit(0).cast("bigint"))


def folded_label(text: Column | str) -> Column:
    """Text trimmed of white space at both ends and case-folded, for matching labels.

    Lower-casing covers almost all of Unicode case folding; the folds that
    lower-casing misses and that can turn into ASCII letters (sharp s to
    "ss", long s to "s", ligatures to their letters) are applied first.
    """
    t = F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")
    t = F.regexp_replace(F.regexp_replace(t, "[ßẞ]", "ss"), "ſ", "s")
    for ligature, letters in {"ﬀ": "ff", "ﬁ": "fi", "ﬂ": "fl", "ﬃ": "ffi", "ﬄ": "ffl", "ﬅ": "st", "ﬆ": "st"}.items():
        t = F.replace(t, F.lit(ligature), F.lit(letters))
    return F.lower(t)
