"""Seller features, outcome activity and the churn label per snapshot.

All functions take sale rows already assigned to snapshots (see
`operators.windows.join_snapshot_windows`) and aggregate them by
`(snapshot_month, seller_id)`, where a NULL seller (delivered orders without
items, items without a seller) is one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_COLUMNS = [
    "snapshot_month",
    "seller_id",
    "last_sale_at",
    "revenue",
    "order_count",
    "avg_order_value",
    "item_count",
    "distinct_products",
    "avg_item_price",
]


def ratio(numerator: Column, denominator: Column) -> Column:
    """`numerator / denominator` as double, NULL when either is NULL or the divisor is 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def with_ratios(df: DataFrame, revenue_col: str = "revenue") -> DataFrame:
    """Add the two averages: revenue per distinct order and per counted item."""
    rev = F.col(revenue_col)
    return df.withColumn("avg_order_value", ratio(rev, F.col("order_count"))).withColumn(
        "avg_item_price", ratio(rev, F.col("item_count"))
    )


def seller_features(windowed: DataFrame) -> DataFrame:
    """The six-month features per snapshot and seller observed in the window.

    Revenue is summed as decimal, so the total is exact, then cast to double;
    order_count counts distinct item orders (0 for item-less orders);
    item_count counts items with a product; an item without a product adds to
    revenue only. Repeated rows add to sums and counts but not distinct counts.
    """
    obs = windowed.where(F.col("in_observation"))
    agg = obs.groupBy("snapshot_month", "seller_id").agg(
        F.max("order_approved_at").alias("last_sale_at"),
        F.sum("price").cast("double").alias("revenue"),
        F.count_distinct("item_order_id").alias("order_count"),
        F.count("product_id").alias("item_count"),
        F.count_distinct("product_id").alias("distinct_products"),
    )
    return with_ratios(agg).select(*FEATURE_COLUMNS)


def active_sellers(windowed: DataFrame) -> DataFrame:
    """Per snapshot, the distinct non-NULL sellers with a sale in the outcome window."""
    return (
        windowed.where(F.col("in_outcome") & F.col("seller_id").isNotNull())
        .select("snapshot_month", "seller_id")
        .distinct()
    )


def join_future_activity(features: DataFrame, active: DataFrame) -> DataFrame:
    """Flag each observed (snapshot, seller) row that also appears among `active`.

    Plain equality: the NULL seller never matches. `active` is distinct, so no
    left row is lost or repeated.
    """
    marked = active.select("snapshot_month", "seller_id", F.lit(True).alias("_active"))
    return features.join(marked, ["snapshot_month", "seller_id"], "left").select(
        "snapshot_month",
        "seller_id",
        F.coalesce(F.col("_active"), F.lit(False)).alias("active_later"),
    )


def churn_flag(seller_id: Column, active_later: Column) -> Column:
    """1 unless the seller is known and active in the outcome window."""
    return F.when(seller_id.isNotNull() & active_later, F.lit(0)).otherwise(F.lit(1)).cast("int")


def labelled_features(windowed: DataFrame) -> DataFrame:
    """Features and churn label in one aggregation over both windows.

    One group per snapshot and seller seen in either window; groups with no
    observation-window row are dropped, so a seller active only later gives no
    row. The label is 1 for the NULL seller and for sellers with no outcome
    sale.
    """
    obs = F.col("in_observation")
    out = F.col("in_outcome")
    agg = (
        windowed.groupBy("snapshot_month", "seller_id")
        .agg(
            F.max(obs.cast("int")).alias("_observed"),
            F.max(out.cast("int")).alias("_active"),
            F.max(F.when(obs, F.col("order_approved_at"))).alias("last_sale_at"),
            F.sum(F.when(obs, F.col("price"))).cast("double").alias("revenue"),
            F.count_distinct(F.when(obs, F.col("item_order_id"))).alias("order_count"),
            F.count(F.when(obs, F.col("product_id"))).alias("item_count"),
            F.count_distinct(F.when(obs, F.col("product_id"))).alias("distinct_products"),
        )
        .where(F.col("_observed") == 1)
    )
    return with_ratios(agg).select(
        *FEATURE_COLUMNS,
        churn_flag(F.col("seller_id"), F.col("_active") == 1).alias("churned"),
    )


def churn_label(labelled: DataFrame) -> DataFrame:
    return labelled.select("snapshot_month", "seller_id", "churned")


def join_seller_location(panel: DataFrame, sellers: DataFrame) -> DataFrame:
    """Attach city and state from every register row with the seller's id.

    No time condition and no de-duplication: a seller registered twice gives
    two rows, an unregistered one gets NULLs, the NULL seller never matches.
    Spark picks broadcast or shuffle for the register at run time from its
    measured size (adaptive execution), so a register too large to broadcast
    is shuffled instead.
    """
    reg = sellers.select(
        F.col("seller_id").alias("_reg_seller_id"), "seller_city", "seller_state"
    )
    return panel.join(reg, panel["seller_id"] == reg["_reg_seller_id"], "left").drop(
        "_reg_seller_id"
    )
