"""Exact rounding, truncating division and calendar arithmetic."""

import datetime as dt

from pyspark.sql import functions as F

from starlens.functions import completed_age, int_div, month_diff, pct2, ratio2, year_diff


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first().v


def test_ratio2_rounds_exact_halves_away_from_zero(spark):
    assert one(spark, pct2(F.lit(201), F.lit(20000))) == 1.01
    assert one(spark, ratio2(F.lit(-1), F.lit(8))) == -0.13
    assert one(spark, ratio2(F.lit(1), F.lit(-8))) == -0.13
    assert one(spark, ratio2(F.lit(5), F.lit(1000))) == 0.01
    assert one(spark, ratio2(F.lit(-5), F.lit(1000))) == -0.01
    assert one(spark, ratio2(F.lit(1), F.lit(3))) == 0.33
    assert one(spark, ratio2(F.lit(0), F.lit(7))) == 0.0


def test_ratio2_null_for_zero_or_null_divisor(spark):
    assert one(spark, ratio2(F.lit(5), F.lit(0))) is None
    assert one(spark, ratio2(F.lit(5), F.lit(None).cast("bigint"))) is None
    assert one(spark, ratio2(F.lit(None).cast("bigint"), F.lit(3))) is None


def test_ratio2_handles_values_beyond_64_bits_in_between(spark):
    big = F.lit(9_000_000_000_000_000_000).cast("decimal(38,0)")
    assert one(spark, ratio2(big, F.lit(3_000_000_000_000_000_000).cast("decimal(38,0)"))) == 3.0


def test_int_div_truncates_toward_zero(spark):
    assert one(spark, int_div(F.lit(-3), F.lit(2))) == -1
    assert one(spark, int_div(F.lit(7), F.lit(2))) == 3
    assert one(spark, int_div(F.lit(7), F.lit(0))) is None


def test_calendar_differences(spark):
    a, b = F.lit(dt.date(2020, 12, 31)), F.lit(dt.date(2021, 1, 1))
    assert one(spark, year_diff(a, b)) == 1
    assert one(spark, month_diff(a, b)) == 1
    assert one(spark, month_diff(F.lit(dt.date(2020, 1, 31)), F.lit(dt.date(2022, 2, 11)))) == 25


def test_completed_age_on_leap_day_birthdays(spark):
    born = F.lit(dt.date(1964, 2, 29))
    assert one(spark, completed_age(born, F.lit(dt.date(2025, 2, 28)))) == 61
    assert one(spark, completed_age(born, F.lit(dt.date(2025, 2, 27)))) == 60
    assert one(spark, completed_age(F.lit(dt.date(1975, 12, 31)), F.lit(dt.date(2025, 2, 28)))) == 49
