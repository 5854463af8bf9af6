"""Value rules: dates, numbers, cleaned results and periods, including malformed text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortforge.functions.rules import (clean_result, parse_event_date, parse_number,
                                         period_from_2003, period_from_year)


def _eval(spark, fn, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_dates(spark):
    values = ["12/31/2018", "1/2/2018", "2018-01-02", "2018-1-2", "02/17/2017 11:56 AM",
              "02/17/2017 12:05 AM", "02/17/2017 12:05 PM", "02/17/2017 1:05 PM",
              "5/30/2016 17:35", "2016-05-30 17:35:09", "13/01/2018", "02/30/2018",
              "02/17/2017 13:05 PM", "02/17/2017 24:00", "02/17/2017 10:60", "2016-05-30 17:35:60",
              "", " ", None, "see note", "2018/01/02", "12/31/2018 ", "12/31/18"]
    got = _eval(spark, parse_event_date, values)
    want = [dt.datetime(2018, 12, 31), dt.datetime(2018, 1, 2), dt.datetime(2018, 1, 2),
            dt.datetime(2018, 1, 2), dt.datetime(2017, 2, 17, 11, 56), dt.datetime(2017, 2, 17, 0, 5),
            dt.datetime(2017, 2, 17, 12, 5), dt.datetime(2017, 2, 17, 13, 5),
            dt.datetime(2016, 5, 30, 17, 35), dt.datetime(2016, 5, 30, 17, 35, 9),
            None, None, None, None, None, None, None, None, None, None, None, None, None]
    assert got == want


def test_numbers(spark):
    values = ["7.2", " 7.2 ", "-1", "+.5", "1.", "1e3", "6.8%", ">60", "<0.30", "182 lb", "128/76",
              "see comment", "", " ", None, "1_0", "0x1p3", "NaN", "5d", "Infinity"]
    got = _eval(spark, parse_number, values)
    assert got == [7.2, 7.2, -1.0, 0.5, 1.0, 1000.0] + [None] * 14


def test_clean_result(spark):
    got = _eval(spark, clean_result, ["6.5%", "7.1 H", "<5.0", "see note", "6.9%", None, ""])
    assert got == [6.5, 7.1, None, None, 6.9, None, None]


@pytest.mark.parametrize("year,period", [(1999, 1), (2000, 1), (2002, 1), (2003, 2), (2004, 2),
                                         (2005, 3), (2019, 10), (2020, 10), (2021, 11)])
def test_period_from_2003(spark, year, period):
    got = _eval(spark, period_from_2003, [dt.datetime(year, 6, 1)], "timestamp_ntz")
    assert got == [period]


def test_period_from_2003_undated(spark):
    assert _eval(spark, period_from_2003, [None], "timestamp_ntz") == [1]


def test_period_from_year(spark):
    got = _eval(spark, period_from_year, [2000, 2001, 2002, 2003, 2020, 2021, None], "int")
    assert got == [1, 1, 1, 2, 10, 11, None]
