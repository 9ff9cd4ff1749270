import datetime as dt

import pytest
from pyspark.sql import functions as F

from sellerpulse.functions import calendar


@pytest.mark.parametrize(
    "start,end,expected",
    [
        ("2017-01-01", "2017-03-01", ["2017-01-01", "2017-02-01", "2017-03-01"]),
        ("2017-01-15", "2017-03-10", ["2017-01-15", "2017-02-01", "2017-03-01", "2017-04-01"]),
        ("2017-01-31", "2017-01-31", ["2017-01-31"]),
        ("2017-01-01", "2017-01-02", ["2017-01-01", "2017-02-01"]),
        ("2017-01-10", "2017-01-20", ["2017-01-10", "2017-02-01"]),
        ("2017-12-31", "2018-02-01", ["2017-12-31", "2018-01-01", "2018-02-01"]),
    ],
)
def test_snapshot_dates(start, end, expected):
    got = [d.isoformat() for d in calendar.snapshot_dates(start, end)]
    assert got == expected


@pytest.mark.parametrize("start,end", [("2017-03-01", "2017-01-01"), ("2017-02-30", "2017-03-01"), ("2017/01/01", "2017-02-01")])
def test_bad_ranges_raise(start, end):
    with pytest.raises(ValueError):
        calendar.snapshot_dates(start, end)


def test_offsets_are_added_to_the_snapshot_directly():
    lo, mid, hi = calendar.window_bounds(dt.date(2017, 8, 31))
    assert mid == dt.datetime(2018, 2, 28)
    assert hi == dt.datetime(2018, 5, 31)


def test_bounds_match_spark_interval_arithmetic(spark):
    days = calendar.snapshot_dates("2019-08-31", "2021-03-01")
    cal = calendar.snapshot_calendar(spark, "2019-08-31", "2021-03-01")
    spark_bounds = cal.select(
        "snapshot_month",
        (F.col("window_start") + F.make_ym_interval(F.lit(0), F.lit(6))).alias("mid"),
        (F.col("window_start") + F.make_ym_interval(F.lit(0), F.lit(9))).alias("hi"),
        "observation_end",
        "outcome_end",
    ).collect()
    assert len(spark_bounds) == len(days)
    for r in spark_bounds:
        assert r["mid"] == r["observation_end"]
        assert r["hi"] == r["outcome_end"]


def test_explicit_dates_share_no_month():
    with pytest.raises(ValueError):
        calendar.checked_dates(["2017-01-01", "2017-01-15"])
