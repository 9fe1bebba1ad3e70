import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions import (clean_money, fractional_days, month_index, normalize_category,
                                  normalize_payment_type, parse_mixed_ts)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_mixed_timestamps(spark):
    got = _one_col(spark, ["2016-01-05 07:23:00", "01/15/2016 07:23:00", "2016-01-05 07:23:00.123456789",
                           "2016-01-05 07:23:00.5", " 2016-01-05 07:23:00 ", "15/01/2016 07:23:00", "", "x", None,
                           "2016-02-30 00:00:00", "13/01/2016 00:00:00", "not available"], parse_mixed_ts)
    assert got[:5] == [dt.datetime(2016, 1, 5, 7, 23), dt.datetime(2016, 1, 15, 7, 23),
                       dt.datetime(2016, 1, 5, 7, 23, 0, 123456), dt.datetime(2016, 1, 5, 7, 23, 0, 500000),
                       dt.datetime(2016, 1, 5, 7, 23)]
    assert got[5:] == [None] * 7


def test_money(spark):
    got = _one_col(spark, ["R$ 1,234.50", "r$5", " 12 ", "-5.0", "abc", "nan", "", None, "n/a", "-", "R$ -9.90"],
                   clean_money)
    assert got == [Decimal("1234.50"), Decimal("5.00"), Decimal("12.00"), Decimal("-5.00"), None, None, None, None,
                   None, None, Decimal("-9.90")]


def test_category_and_payment_type(spark):
    assert _one_col(spark, [" Credit_Card", "BOLETO", None, "  "], normalize_category) == \
        ["credit_card", "boleto", "unknown", "unknown"]
    assert _one_col(spark, [" Credit Card", "BANK_TRANSFER ", "debit  card", "voucher"], normalize_payment_type) == \
        ["credit_card", "bank_transfer", "debit_card", "voucher"]


def test_delay_and_month_index(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 1, 2, 12), dt.datetime(2016, 1, 1), dt.date(2016, 3, 1),
                                 dt.date(2015, 12, 31))], "a timestamp_ntz, b timestamp_ntz, c date, d date")
    row = df.select(fractional_days("a", "b").alias("x"), month_index("c", "d").alias("m")).first()
    assert row.x == 1.5 and row.m == 3


def test_any_white_space_around_a_value_is_ignored(spark):
    assert _one_col(spark, ["\tToys\n", "toys"], normalize_category) == ["toys", "toys"]
    assert _one_col(spark, ["\tCredit Card\r\n"], normalize_payment_type) == ["credit_card"]
    assert _one_col(spark, ["\tR$ 5.00\n"], clean_money) == [Decimal("5.00")]
    assert _one_col(spark, ["\t2016-01-05 07:23:00\n", "01/05-2016 07:23:00"], parse_mixed_ts) == [dt.datetime(2016, 1, 5, 7, 23), None]
