"""Scalar and aggregate column expressions."""

from fitlake.functions.expressions import (
    bmi,
    bmi_category,
    folded_label,
    intensity_score,
    iso_week,
    iso_week_start,
    iso_weekday0,
    iso_year,
    mean2,
    mean2_cents,
    month_start,
    rounded_ratio,
    strict_date,
    sum_or_zero,
)

__all__ = [
    "bmi",
    "bmi_category",
    "folded_label",
    "intensity_score",
    "iso_week",
    "iso_week_start",
    "iso_weekday0",
    "iso_year",
    "mean2",
    "mean2_cents",
    "month_start",
    "rounded_ratio",
    "strict_date",
    "sum_or_zero",
]
