"""Streaming jobs on small made-up feeds: items before orders, late rows, restarts."""

import shutil
from decimal import Decimal

import pytest
from helpers import rows, ts
from sellerpulse.sources import schemas
from sellerpulse.functions import calendar


def order(order_id, status, approved, exported):
    return (order_id, 900 + order_id, status, None, ts(approved) if approved else None, None, ts("2022-12-01 00:00:00"), ts(exported))


def item(order_id, n, seller, product, price):
    return (order_id, n, product, seller, ts("2022-12-01 00:00:00"), Decimal(price) if price else None, Decimal("2.00"))


# Made-up feeds. First half: items 1 and 3 arrive before their orders; order 2 has no items yet.
ORDERS_1 = [order(2, "delivered", "2022-02-03 10:00:00", "2022-02-04 00:00:00"), order(4, "canceled", "2022-02-05 10:00:00", "2022-02-06 00:00:00")]
ITEMS_1 = [item(1, 1, 7, 70, "10.00"), item(3, 1, 8, 80, "5.00"), item(3, 1, 8, 80, "5.00")]
# Second half: the orders arrive (order 1 exported months late), order 2 gets an item, order 4 too.
ORDERS_2 = [order(1, "delivered", "2022-01-10 09:00:00", "2022-06-01 00:00:00"), order(3, "delivered", "2022-02-20 00:00:00", "2022-02-21 00:00:00"),
            order(3, "delivered", "2022-02-20 00:00:00", "2022-02-21 00:00:00"), order(5, "Delivered", "2022-02-22 00:00:00", "2022-02-23 00:00:00")]
ITEMS_2 = [item(2, 1, 7, None, None), item(4, 1, 9, 90, "1.00"), item(5, 1, 9, 90, "1.00")]


def publish(spark, rows_, schema, folder):
    spark.createDataFrame(rows_, schema).coalesce(1).write.mode("append").parquet(folder)


def run_twice(spark, scratch, start):
    o_dir, i_dir = scratch + "/feed/orders", scratch + "/feed/items"
    for o_rows, i_rows in ((ORDERS_1, ITEMS_1), (ORDERS_2, ITEMS_2)):
        publish(spark, o_rows, schemas.MARKET_ORDERS, o_dir)
        publish(spark, i_rows, schemas.ORDER_ITEMS, i_dir)
        query = start(o_dir, i_dir)
        query.awaitTermination()
        assert query.exception() is None


def batch_inputs(spark):
    return (
        spark.createDataFrame(ORDERS_1 + ORDERS_2, schemas.MARKET_ORDERS),
        spark.createDataFrame(ITEMS_1 + ITEMS_2, schemas.ORDER_ITEMS),
    )


def test_closed_snapshots():
    import datetime as dt

    closed = calendar.closed_snapshots(dt.date(2021, 1, 1), dt.datetime(2021, 10, 1, 0, 0, 1))
    assert closed == [dt.date(2021, 1, 1)]
    assert calendar.closed_snapshots(dt.date(2021, 1, 1), dt.datetime(2021, 10, 1)) == []
