"""Seller cohorts: of those who first sold in a month, how many still sell in each later one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerpulse.functions import calendar
from sellerpulse.operators import sales


def selling_months(orders: DataFrame, items: DataFrame, status: str = sales.DELIVERED) -> DataFrame:
    """Each known seller with every month in which it made a delivered sale, once."""
    ts = F.col("order_approved_at")
    sold = orders.where(sales.is_delivered(F.col("order_status"), status) & ts.isNotNull())
    sold = sold.select(F.col("order_id").alias("sold_id"), calendar.month_index(ts).alias("month")).distinct()
    sellers = items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    return sellers.join(sold, F.col("order_id") == F.col("sold_id")).select("seller_id", "month").distinct()


def seller_cohort_retention(orders: DataFrame, items: DataFrame, status: str = sales.DELIVERED) -> DataFrame:
    """Per cohort and month since its first sale: its sellers, those with a sale in that month, and their share.

    Every month up to the latest with any sale has a row, also those in which nobody sold. A
    seller who pauses counts again from its return.
    """
    months = selling_months(orders, items, status)
    first = F.min("month").over(Window.partitionBy("seller_id"))
    counts = months.withColumn("cohort", first).groupBy("cohort", "month").agg(F.count("*").alias("active"))
    # From here on there is at most one row per pair of months.
    last = F.max(F.max("month")).over(Window.partitionBy(F.lit(0)))
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("active_in")
    cohorts = counts.groupBy("cohort").agg(by_month, last.alias("last"))
    grid = cohorts.withColumn("month", F.explode(F.sequence("cohort", "last")))
    size, active = F.expr("active_in[cohort]"), F.coalesce(F.expr("active_in[month]"), F.lit(0))
    start = F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1))
    return grid.select(
        F.date_format(start, "yyyy-MM").alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        size.alias("cohort_sellers"),
        active.alias("active_sellers"),
        (active / size).alias("retention"),
    )


# Check SQL (DuckDB) over the raw tables.
SELLER_COHORT_RETENTION_SQL = """WITH months AS (
  SELECT DISTINCT seller_id, date_trunc('month', order_approved_at) AS month
  FROM order_items JOIN market_orders USING (order_id)
  WHERE order_status = 'delivered' AND order_approved_at IS NOT NULL AND seller_id IS NOT NULL
),
cohorts AS (SELECT seller_id, min(month) AS cohort FROM months GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS sellers FROM cohorts GROUP BY 1),
active AS (SELECT cohort, month, count(*) AS n FROM months JOIN cohorts USING (seller_id) GROUP BY ALL),
grid AS (
  SELECT cohort, sellers, unnest(generate_series(cohort, (SELECT max(month) FROM months), INTERVAL 1 MONTH)) AS month
  FROM sizes
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, month) AS INT) AS months_since,
       sellers AS cohort_sellers, coalesce(n, 0) AS active_sellers, coalesce(n, 0) / sellers AS retention
FROM grid LEFT JOIN active USING (cohort, month)"""
