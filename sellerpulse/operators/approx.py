"""Approximate variants for ranges too large for exact distinct counts and sorts.

HyperLogLog sketches merge map-side and keep a fixed few kilobytes per group,
so a seller with a third of all sales costs no more memory than any other,
and sketches of parts can be unioned into the sketch of a whole window.
`percentile_approx` keeps a bounded summary per group and returns actual
values of the column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse.operators import features, rollup, sales

# HyperLogLog sketches with 2^12 buckets: relative error about 1.6%, so almost
# every estimate lies within 5% of the exact count.
SKETCH_LG_K = 12
# There are few sketches of sellers, one per time cell, so they can be finer (0.8% standard error).
SELLER_LG_K = 14
QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]
QUANTILE_ACCURACY = 10000


def approx_seller_features(
    orders: DataFrame,
    items: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    status: str = sales.DELIVERED,
) -> DataFrame:
    """Seller features with sketched distinct counts of orders and products.

    Sales are reduced to one row per (seller, cell) carrying exact sums and
    HyperLogLog sketches of its orders and products; each such row is spread
    over the snapshots whose observation window holds its cell, and the
    sketches of a window are unioned. Sketches of small sets are exact, so
    counts of 0 and 1 come out exact.
    """
    sold, cal = rollup.windowed_cells(orders, items, start, end, status)
    observed = sold.where(F.col("obs_first").isNotNull())
    per_cell = observed.groupBy("seller_id", "cell", "obs_first", "obs_last").agg(
        F.max("ts").alias("last_ts"),
        F.sum("price_total").alias("price_total"),
        F.sum("priced_rows").alias("priced_rows"),
        F.coalesce(F.sum(F.when(F.col("product_id").isNotNull(), F.col("item_rows"))), F.lit(0)).alias("items"),
        F.hll_sketch_agg(F.when(F.col("has_item"), F.col("order_id")), SKETCH_LG_K).alias("orders_hll"),
        F.hll_sketch_agg("product_id", SKETCH_LG_K).alias("products_hll"),
    )
    spread = per_cell.withColumn("snapshot_index", F.explode(F.sequence("obs_first", "obs_last")))
    per_snapshot = spread.groupBy("seller_id", "snapshot_index").agg(
        F.max("last_ts").alias("last_sale_at"),
        F.when(F.sum("priced_rows") > 0, F.sum("price_total")).cast("double").alias("revenue"),
        F.sum("items").cast("long").alias("item_count"),
        F.hll_sketch_estimate(F.hll_union_agg("orders_hll")).alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("products_hll")).alias("distinct_products"),
    )
    named = per_snapshot.join(F.broadcast(cal.select("snapshot_index", "snapshot_month")), "snapshot_index")
    return features.with_ratios(named).select(*features.FEATURE_COLUMNS)


def approx_active_sellers(
    orders: DataFrame,
    items: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    status: str = sales.DELIVERED,
) -> DataFrame:
    """Per snapshot, sketched counts of known sellers selling in each window.

    One sketch of sellers per cell (a few cells per month, merged map-side),
    then a union of the sketches of the cells each window holds.
    """
    sold, cal = rollup.windowed_cells(orders, items, start, end, status)
    per_cell = (
        sold.where(F.col("seller_id").isNotNull())
        .groupBy("cell", "obs_first", "obs_last", "out_first", "out_last")
        .agg(F.hll_sketch_agg("seller_id", SELLER_LG_K).alias("sellers_hll"))
    )

    def count_over(first: str, last: str, name: str) -> DataFrame:
        spread = per_cell.where(F.col(first).isNotNull()).select(
            F.explode(F.sequence(first, last)).alias("snapshot_index"), "sellers_hll"
        )
        return spread.groupBy("snapshot_index").agg(
            F.hll_sketch_estimate(F.hll_union_agg("sellers_hll")).alias(name)
        )

    observed = count_over("obs_first", "obs_last", "observed_sellers")
    active = count_over("out_first", "out_last", "active_sellers")
    # Every snapshot gets a row, with 0 when no sale fell in its windows.
    return (
        cal.select("snapshot_index", "snapshot_month")
        .join(observed, "snapshot_index", "left")
        .join(active, "snapshot_index", "left")
        .select(
            "snapshot_month",
            F.coalesce("observed_sellers", F.lit(0)).cast("long").alias("observed_sellers"),
            F.coalesce("active_sellers", F.lit(0)).cast("long").alias("active_sellers"),
        )
    )


def approx_revenue_quantiles(abt: DataFrame, quantiles: list[float] = QUANTILES) -> DataFrame:
    """Per snapshot month: exact count and approximate quantiles of non-NULL revenue."""
    q = F.percentile_approx("revenue", quantiles, QUANTILE_ACCURACY)
    agg = (
        abt.where(F.col("revenue").isNotNull())
        .groupBy("snapshot_month")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    names = ["p" + str(round(x * 100)) for x in quantiles]
    return agg.select(
        "snapshot_month", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )
