"""Column functions: event-time parsing, cents rounding, half-up ratios."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.functions import cents, money_mean, money_sum, parse_event_time, percent, rounded_ratio


def test_event_time_accepts_only_iso_forms(spark):
    cases = {
        "2026-05-01T10:00:00.123456": dt.datetime(2026, 5, 1, 10, 0, 0, 123456),
        "2026-05-01 10:00:00": dt.datetime(2026, 5, 1, 10, 0, 0),
        "2026-05-01T10:00": dt.datetime(2026, 5, 1, 10, 0),
        "2026-05-01": dt.datetime(2026, 5, 1),
        "2026-05-01T10:00:00.123Z": dt.datetime(2026, 5, 1, 10, 0, 0, 123000),
        "2026-03-07T03:15:22+05:30": dt.datetime(2026, 3, 6, 21, 45, 22),
        "2026-02-30T10:00:00": None,
        "not-a-time": None,
        "": None,
        "1781311046361": None,
        "31/05/2026 10:22": None,
        "2026-05-01T10:00:00.1234567": None,
        "2026-5-1": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_event_time("t").alias("ts")).collect()}
    assert got == cases


def test_cents_round_half_up_on_decimal_text(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (0.125,), (float("nan"),), (float("inf"),), (None,)], "a double")
    got = [r[0] for r in df.select(cents("a").cast("string")).collect()]
    assert got == ["1.01", "2.68", "0.13", None, None, None]


def test_half_up_ratios_are_exact(spark):
    df = spark.createDataFrame([(1, 8, 1), (1, 3, 2), (2, 3, 1), (5, 0, 1)], "num long, den long, extra long")
    got = df.select(
        rounded_ratio("num", "den").alias("r"), percent("num", "den").alias("p")
    ).collect()
    # 1/8 = 0.125 -> 0.13; 1/3 -> 0.33; 2/3 -> 0.67; a zero divisor gives null.
    assert [r["r"] for r in got] == [0.13, 0.33, 0.67, None]
    assert [r["p"] for r in got] == [12.5, 33.33, 66.67, None]


def test_money_mean_rounds_cents_half_up(spark):
    df = spark.createDataFrame([(150.01, 2), (0.05, 2), (10.0, 0)], "s double, n long")
    got = [r[0] for r in df.select(money_mean(F.col("s").cast("decimal(18,2)"), "n")).collect()]
    assert got == [75.01, 0.03, None]


def test_large_amounts_count_and_too_large_ones_raise(spark):
    df = spark.createDataFrame([(1e17,), (1e17,), (0.25,), (float("nan"),)], "a double")
    assert df.select(money_sum("a").cast("string")).first()[0] == "200000000000000000.25"
    with pytest.raises(Exception, match="too large"):
        spark.createDataFrame([(1e40,)], "a double").select(money_sum("a")).collect()
