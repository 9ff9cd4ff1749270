import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sellerpulse.functions import calendar, casts
from sellerpulse.operators import tree
from sellerpulse.sources import tables


def test_long_ranges_have_every_month():
    days = calendar.snapshot_dates("1900-01-01", "2050-01-01")
    assert len(days) == 150 * 12 + 1
    assert days[-1] == dt.date(2050, 1, 1)


@pytest.mark.parametrize("text", ["2022", "2022-01", "2022-01-31 08:15:00+05:00", "soon"])
def test_incomplete_timestamps_fail(spark, text):
    with pytest.raises(PySparkException):
        spark.createDataFrame([(text,)], "t string").select(casts.cast_timestamp(F.col("t"))).collect()


def test_replaced_month_without_rows_ends_empty(spark, scratch):
    old = spark.createDataFrame([("2022-01", 1), ("2022-02", 2), ("2022-03", 3)], "snapshot_month string, x int")
    tables.sink_append(old, scratch)
    new = spark.createDataFrame([("2022-01", 9)], "snapshot_month string, x int")
    tables.replace_partitions(new, scratch, values=["2022-01", "2022-02"])
    rows = spark.read.schema(old.schema).parquet(scratch).collect()
    assert sorted((r.snapshot_month, r.x) for r in rows) == [("2022-01", 9), ("2022-03", 3)]


def test_same_rows_give_the_same_tree_under_any_partitioning(spark):
    rows = spark.range(3000).select(
        (F.xxhash64("id") % 1000).cast("double").alias("a"), (F.xxhash64("id", F.lit(1)) % 7 == 0).cast("int").alias("churned")
    )
    trees = [tree.fit_tree(rows.repartition(n), ["a"], max_depth=12, max_bins=32).model.toDebugString for n in (1, 5)]
    assert trees[0].split("\n", 1)[1] == trees[1].split("\n", 1)[1]


def test_reading_a_missing_table_fails(spark, scratch):
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        tables.table_scan(spark, scratch + "/mistyped")
    assert tables.stored_months(spark, scratch + "/not-yet") == []
