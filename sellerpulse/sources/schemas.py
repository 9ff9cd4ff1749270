"""Declared schemas of the marketplace tables and of the tables the jobs write.

Reading with a declared schema (instead of inferring one) keeps a job's types
stable when a new export arrives with a slightly different physical layout,
and lets the Parquet reader skip schema merging.
"""

from __future__ import annotations

from pyspark.sql import types as T

MARKET_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
        T.StructField("order_approved_at", T.TimestampNTZType()),
        T.StructField("order_delivered_customer_date", T.TimestampNTZType()),
        T.StructField("order_estimated_delivery_date", T.TimestampNTZType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_item_id", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("shipping_limit_date", T.TimestampNTZType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("freight_value", T.DecimalType(18, 2)),
    ]
)

SELLERS = T.StructType(
    [
        T.StructField("seller_id", T.LongType()),
        T.StructField("seller_zip_code_prefix", T.IntegerType()),
        T.StructField("seller_city", T.StringType()),
        T.StructField("seller_state", T.StringType()),
    ]
)

BUYERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_unique_id", T.LongType()),
        T.StructField("customer_zip_code_prefix", T.IntegerType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
    ]
)

TABLES = {
    "market_orders": MARKET_ORDERS,
    "order_items": ORDER_ITEMS,
    "sellers": SELLERS,
    "buyers": BUYERS,
}

# The analytical base table: one row per snapshot month and observed seller
# (times the seller's register rows), in the order the jobs write it.
ABT = T.StructType(
    [
        T.StructField("snapshot_month", T.StringType()),
        T.StructField("seller_city", T.StringType()),
        T.StructField("seller_state", T.StringType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("last_sale_at", T.TimestampNTZType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("item_count", T.LongType()),
        T.StructField("distinct_products", T.LongType()),
        T.StructField("avg_item_price", T.DoubleType()),
        T.StructField("churned", T.IntegerType()),
    ]
)

ABT_COLUMNS = [f.name for f in ABT.fields]

# The six model inputs, in ABT order.
FEATURES = [
    "revenue",
    "order_count",
    "avg_order_value",
    "item_count",
    "distinct_products",
    "avg_item_price",
]

# Columns that identify or describe a row, and the label: never model inputs.
NON_FEATURES = [
    "snapshot_month",
    "seller_city",
    "seller_state",
    "seller_id",
    "last_sale_at",
    "churned",
]

LABEL = "churned"

SCORES = T.StructType(
    [
        T.StructField("snapshot_month", T.StringType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("churn_score", T.DoubleType()),
    ]
)
