"""Scalar expressions: BMI, its categories, intensity scores, strict dates and ISO calendar parts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fitlake.functions import (
    bmi,
    bmi_category,
    intensity_score,
    iso_week,
    iso_week_start,
    iso_year,
    mean2,
    mean2_cents,
    rounded_ratio,
    strict_date,
)


def _one(spark, expr, schema, *values):
    return spark.createDataFrame([values], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "weight, height, expected",
    [
        (70.0, 175.0, 22.86),
        (82.3, 178.0, 25.98),
        (70.0, 0.0, None),
        (70.0, -175.0, 22.86),
        (99.99, 200.0, 25.0),
        (88.5, 200.0, 22.13),
        (94.4, 160.0, 36.87),
        (None, 170.0, None),
    ],
)
def test_bmi(spark, weight, height, expected):
    got = _one(spark, bmi("w", "h"), "w double, h double", weight, height)
    assert got == expected


@pytest.mark.parametrize(
    "value, expected",
    [
        (18.0, "Underweight"),
        (18.5, "Normal"),
        (24.9, "Normal"),
        (25.0, "Overweight"),
        (29.9, "Overweight"),
        (30.0, "Obese"),
        (None, "Obese"),
    ],
)
def test_bmi_category(spark, value, expected):
    assert _one(spark, bmi_category("b"), "b double", value) == expected


def test_bmi_category_uses_rounded_value(spark):
    # 99.99 kg at 200 cm is 24.9975, which rounds to 25.0 and is Overweight.
    row = spark.createDataFrame([(99.99, 200.0)], "w double, h double").select(
        bmi_category(bmi("w", "h")).alias("c")
    )
    assert row.first()["c"] == "Overweight"


@pytest.mark.parametrize(
    "label, expected",
    [("High", 3), ("Medium", 2), ("Low", 1), ("Unknown", 1), (None, 1), ("high", 1), (" Medium", 1)],
)
def test_intensity_score(spark, label, expected):
    assert _one(spark, intensity_score("s"), "s string", label) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-04-01", dt.date(2025, 4, 1)),
        ("nope", None),
        ("2025-02-30", None),
        ("2025-4-1", None),
        ("2025-04-01 10:00:00", None),
        (" 2025-04-01", None),
        ("03/15/2025", None),
        ("", None),
        (None, None),
    ],
)
def test_strict_date(spark, text, expected):
    assert _one(spark, strict_date("s"), "s string", text) == expected


@pytest.mark.parametrize(
    "day, week, year, monday",
    [
        (dt.date(2024, 12, 30), 1, 2025, dt.date(2024, 12, 30)),
        (dt.date(2021, 1, 1), 53, 2020, dt.date(2020, 12, 28)),
        (dt.date(2025, 6, 29), 26, 2025, dt.date(2025, 6, 23)),
    ],
)
def test_iso_calendar(spark, day, week, year, monday):
    df = spark.createDataFrame([(day,)], "d date").select(
        iso_week("d").alias("w"), iso_year("d").alias("y"), iso_week_start("d").alias("m"), F.year("d").alias("cy")
    )
    row = df.first()
    assert (row["w"], row["y"], row["m"]) == (week, year, monday)
    assert (row["y"], row["w"]) == tuple(day.isocalendar()[:2])


def test_mean2_is_exact_half_up(spark):
    # The mean of 0.12 and 0.13 is the tie 0.125; in binary it is a hair
    # below, so only an exact decimal mean rounds it up to 0.13.
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    assert df.agg(mean2("x")).first()[0] == 1.5
    df = spark.createDataFrame([(0.12,), (0.13,)], "x double")
    assert df.agg(mean2_cents("x")).first()[0] == 0.13
    df = spark.createDataFrame([(-1,), (-2,)], "x int")
    assert df.agg(mean2("x")).first()[0] == -1.5
    assert spark.createDataFrame([(None,)], "x int").agg(mean2("x")).first()[0] is None


def test_rounded_ratio(spark):
    df = spark.createDataFrame([(800, 15, 0), (700, 15, 0)], "a long, b long, z long")
    got = [r[0] for r in df.select(rounded_ratio("a", "b", 1)).collect()]
    assert got == [53.3, 46.7]
    assert df.select(rounded_ratio("a", "z", 1)).first()[0] is None


@pytest.mark.parametrize(
    "text, expected",
    [
        (" Weight Loß ", "weight loss"),
        ("ſtrength", "strength"),
        ("HIGH\t", "high"),
        (" Yoga", "yoga"),
        ("Cardio & HIIT", "cardio & hiit"),
        (None, None),
    ],
)
def test_folded_label(spark, text, expected):
    from fitlake.functions import folded_label

    assert _one(spark, folded_label("s"), "s string", text) == expected
