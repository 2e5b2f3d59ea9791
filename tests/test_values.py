"""Lenient reading of numbers, ages, months and blanks from text."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from exportlens.functions import (blank_to_null, bucket_label, bucket_position, int_or_null,
                                  is_numeral, number_or_default, order_month)


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_number_or_default_reads_numerals_only(spark):
    values = ["57", " 57", "57.25", "3e2", "1E2", "-12", "+5", "12,345", "1 234", "$57", "NaN",
              "inf", "12d", "0x10", "N/A", "--", "#VALUE!", "", None]
    got = _one(spark, values, number_or_default)
    want = [57, 57, Decimal("57.25"), 300, 100, -12, 5] + [0] * 12
    assert [Decimal(g) for g in got] == [Decimal(w) for w in want]


def test_is_numeral_keeps_null_unknown(spark):
    assert _one(spark, ["3e2", "12d", None], is_numeral) == [True, False, None]


def test_int_or_null_truncates_toward_zero(spark):
    values = ["17.9", "-0.5", "45.0", " 45 ", "1e1", "n/a", "", "inf", "1e30", None, "-1"]
    assert _one(spark, values, int_or_null) == [17, 0, 45, 45, 10, None, None, None, None, None, -1]


def test_bucket_edges_are_left_closed(spark):
    ages = [-1, 0, 17, 18, 29, 30, 44, 45, 59, 60, 199, 200, None]
    df = spark.createDataFrame([(a,) for a in ages], "y bigint")
    rows = df.select(bucket_label(F.col("y")), bucket_position(F.col("y"))).collect()
    assert [tuple(r) for r in rows] == [
        (None, None), ("<18", 1), ("<18", 1), ("18-29", 2), ("18-29", 2), ("30-44", 3), ("30-44", 3),
        ("45-59", 4), ("45-59", 4), ("60+", 5), ("60+", 5), (None, None), (None, None)]


def test_order_month_reads_day_month_two_digit_year(spark):
    values = ["01/09/21", "15/03/22", "31/02/22", "15/13/21", "1/9/21", "2021-09-07", "n/a", None]
    assert _one(spark, values, order_month) == [date(2021, 9, 1), date(2022, 3, 1)] + [None] * 6


def test_blank_to_null_keeps_spaces_and_zero(spark):
    assert _one(spark, ["", " ", "0", None], blank_to_null) == [None, " ", "0", None]


def test_numerals_outside_the_decimal_range_and_long_fractions(spark):
    from exportlens.functions.values import int_or_null, number_as_double
    texts = ["1e40", "0.0000004", "57\n", "17.9999999", "-0.9999999", ".5", "179e-1", "99999999999999999999", "1.79999999e1", "-9.999999999e-1", "1e19"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", number_as_double("t").alias("n"), int_or_null("t").alias("i"))
    found = {r.t: (r.n, r.i) for r in rows.collect()}
    assert found["1e40"][0] == 1e40 and found["0.0000004"][0] == 4e-7 and found["57\n"] == (0.0, None)
    assert [found[t][1] for t in texts[3:]] == [17, 0, 0, 17, None, 17, 0, None]
