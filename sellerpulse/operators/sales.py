"""Delivered sales: orders filtered by status and expanded to their items."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELIVERED = "delivered"


def is_delivered(status: Column, value: str = DELIVERED) -> Column:
    """Exact status match: case, spaces and translations all count, NULL is no match."""
    return status == F.lit(value)


def filter_status(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Keep the orders whose status text equals `status` exactly; repeats are kept."""
    return orders.where(is_delivered(F.col("order_status"), status)).select(
        "order_id", "order_status", "order_approved_at"
    )


def approved_within(ts: Column, span: tuple[dt.datetime, dt.datetime] | None) -> Column:
    """Non-NULL approval inside the closed `span`; a literal filter the scan can push down."""
    if span is None:
        return ts.isNotNull()
    lo, hi = span
    return ts.between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz"))


def join_order_items(
    orders: DataFrame,
    items: DataFrame,
    status: str = DELIVERED,
    span: tuple[dt.datetime, dt.datetime] | None = None,
    keep_unapproved: bool = True,
) -> DataFrame:
    """Each delivered order row paired with each of its item rows, or with none.

    A delivered order without items gives one row whose item columns are NULL
    (so it forms the NULL-seller group downstream). Items whose order is
    missing or not delivered drop out; repeated rows on either side multiply.
    `span` (optional) keeps only approvals inside it; it is applied to the
    orders before the join so that it reaches the Parquet scan.
    """
    o = orders.where(is_delivered(F.col("order_status"), status))
    if span is not None or not keep_unapproved:
        o = o.where(approved_within(F.col("order_approved_at"), span))
    o = o.select("order_id", "order_approved_at")
    i = items.select(
        F.col("order_id").alias("item_order_id"), "seller_id", "product_id", "price"
    )
    return o.join(i, o["order_id"] == i["item_order_id"], "left").select(
        "order_id", "order_approved_at", "item_order_id", "seller_id", "product_id", "price"
    )


def seller_month_activity(sales: DataFrame) -> DataFrame:
    """Delivered sales per seller and calendar month of approval.

    `sales` are rows of `join_order_items`. NULL seller is one group; repeated
    rows add to sums and counts but not to the distinct order count.
    """
    ts = F.col("order_approved_at")
    return (
        sales.where(ts.isNotNull())
        .groupBy("seller_id", F.date_format(ts, "yyyy-MM").alias("month"))
        .agg(
            F.max(ts).alias("last_sale_at"),
            F.sum("price").cast("double").alias("revenue"),
            F.count("item_order_id").alias("item_rows"),
            F.count("product_id").alias("items_with_product"),
            F.count_distinct("item_order_id").alias("orders"),
        )
    )


# Check SQL (DuckDB) over the raw tables.
FILTER_STATUS_SQL = """SELECT order_id, order_status, order_approved_at
FROM market_orders WHERE order_status = 'delivered'"""

JOIN_ORDER_ITEMS_SQL = """SELECT o.order_id, o.order_approved_at, i.order_id AS item_order_id,
       i.seller_id, i.product_id, i.price
FROM market_orders o LEFT JOIN order_items i ON o.order_id = i.order_id
WHERE o.order_status = 'delivered'"""

SELLER_MONTH_ACTIVITY_SQL = """SELECT i.seller_id, strftime(o.order_approved_at, '%Y-%m') AS month,
       max(o.order_approved_at) AS last_sale_at, CAST(sum(i.price) AS DOUBLE) AS revenue,
       count(i.order_id) AS item_rows, count(i.product_id) AS items_with_product,
       count(DISTINCT i.order_id) AS orders
FROM market_orders o LEFT JOIN order_items i ON o.order_id = i.order_id
WHERE o.order_status = 'delivered' AND o.order_approved_at IS NOT NULL
GROUP BY 1, 2"""
