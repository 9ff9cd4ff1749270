"""Reports over the ABT: per-month totals, churn rates, feature drift, seller history.

Each is one aggregation over the ABT rows (map-side partial aggregation, then
a shuffle of at most one row per group and partition), so its cost grows with
the ABT, never with one hot seller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse.sources import schemas
from sellerpulse.plans.abt import ABT_SQL, panel_sql


def abt_summary(abt: DataFrame) -> DataFrame:
    """Per snapshot: rows, churned rows, NULL-seller rows, summed counts and revenue."""
    return abt.groupBy("snapshot_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("churned") == 1, 1).otherwise(0)).cast("long").alias("churned_rows"),
        F.sum(F.when(F.col("seller_id").isNull(), 1).otherwise(0)).cast("long").alias("null_seller_rows"),
        F.sum("order_count").cast("long").alias("order_count_sum"),
        F.sum("item_count").cast("long").alias("item_count_sum"),
        F.sum("distinct_products").cast("long").alias("distinct_products_sum"),
        F.sum("revenue").cast("double").alias("revenue_sum"),
    )


def _rates(df: DataFrame, keys: list[str]) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(F.col("churned") == 1, 1).otherwise(0)).cast("long").alias("churned_rows"),
        )
        .withColumn("churn_rate", F.col("churned_rows") / F.col("rows"))
    )


def churn_rate_by_month(abt: DataFrame) -> DataFrame:
    """Share of ABT rows flagged churned per snapshot month, every row counted."""
    return _rates(abt, ["snapshot_month"])


def churn_rate_by_state(abt: DataFrame) -> DataFrame:
    """Churn rate per snapshot month and state text as stored (NULL is one group)."""
    return _rates(abt, ["snapshot_month", "seller_state"])


def feature_profile_by_month(abt: DataFrame, features: list[str] = schemas.FEATURES) -> DataFrame:
    """Per snapshot and feature: filled and NULL counts, mean, min and max.

    The features are unpivoted with `stack` inside one pass, so each ABT row
    is read once and the aggregation has one group per (month, feature).
    """
    pairs = ", ".join(f"'{f}', CAST(`{f}` AS DOUBLE)" for f in features)
    long = abt.selectExpr("snapshot_month", f"stack({len(features)}, {pairs}) AS (feature, value)")
    return long.groupBy("snapshot_month", "feature").agg(
        F.count("value").alias("filled"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("long").alias("nulls"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def seller_churn_history(labels: DataFrame) -> DataFrame:
    """Per known seller: snapshots observed, snapshots churned, first and last month.

    `labels` has one row per (snapshot, seller), before the register join, so
    a seller registered twice is not counted twice.
    """
    return (
        labels.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.sum(F.when(F.col("churned") == 1, 1).otherwise(0)).cast("long").alias("churned_snapshots"),
            F.min("snapshot_month").alias("first_month"),
            F.max("snapshot_month").alias("last_month"),
        )
    )


def preview(abt: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` ABT rows in a stated order: month, seller (NULL first), city, state.

    `orderBy(...).limit(n)` plans a top-k: each partition keeps its best `n`
    rows and only those reach the final merge.
    """
    return abt.orderBy(
        F.col("snapshot_month").asc_nulls_first(),
        F.col("seller_id").asc_nulls_first(),
        F.col("seller_city").asc_nulls_first(),
        F.col("seller_state").asc_nulls_first(),
    ).limit(n)


def max_snapshot(abt: DataFrame) -> DataFrame:
    """The greatest snapshot month (text order) and its row count; an empty ABT is an error.

    Counting per month first keeps this one small aggregation; only its top
    row reaches the driver.
    """
    per_month = abt.groupBy("snapshot_month").agg(F.count(F.lit(1)).alias("rows"))
    top = per_month.orderBy(F.col("snapshot_month").desc()).limit(1).collect()
    if not top:
        raise ValueError("the ABT is empty")
    return abt.sparkSession.createDataFrame(top, "snapshot_month string, rows bigint")


def top_churn_risk_sellers(scores: DataFrame, month: str, k: int = 20) -> DataFrame:
    """The `k` known sellers of `month` with the highest churn score, ties by id."""
    latest = (
        scores.where((F.col("snapshot_month") == month) & F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.max("churn_score").alias("churn_score"))
    )
    top = latest.orderBy(F.col("churn_score").desc(), F.col("seller_id").asc()).limit(k)
    from pyspark.sql import Window

    # `top` holds at most k rows, so numbering them in one window is cheap.
    w = Window.orderBy(F.col("churn_score").desc(), F.col("seller_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "seller_id", "churn_score"
    )


def seller_feature_trend(panel: DataFrame) -> DataFrame:
    """Per known seller and snapshot, the change of revenue and orders since its previous snapshot.

    `panel` has one row per (snapshot, seller). The window is partitioned by
    seller and holds at most one row per snapshot, so a seller with a third of
    all sales is still a short partition here.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("seller_id").orderBy("snapshot_month")
    known = panel.where(F.col("seller_id").isNotNull())
    return known.select(
        "snapshot_month",
        "seller_id",
        F.lag("snapshot_month").over(w).alias("previous_month"),
        "revenue",
        (F.col("revenue") - F.lag("revenue").over(w)).alias("revenue_change"),
        "order_count",
        (F.col("order_count") - F.lag("order_count").over(w)).alias("order_count_change"),
        "churned",
    )


def churn_score_calibration(scored: DataFrame) -> DataFrame:
    """Per snapshot month and split: rows, mean churn score and actual churn rate.

    A well-calibrated model has the two close; a gap growing over months
    shows the inputs drifting away from the training months.
    """
    return scored.groupBy("snapshot_month", "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("churn_score").alias("mean_score"),
        F.avg(F.col("churned").cast("double")).alias("churn_rate"),
    )


# Check SQL (DuckDB) over the ABT of the standard range.

ABT_SUMMARY_SQL = f"""SELECT snapshot_month, count(*) AS rows,
       sum(CASE WHEN churned = 1 THEN 1 ELSE 0 END) AS churned_rows,
       sum(CASE WHEN seller_id IS NULL THEN 1 ELSE 0 END) AS null_seller_rows,
       sum(order_count) AS order_count_sum, sum(item_count) AS item_count_sum,
       sum(distinct_products) AS distinct_products_sum, CAST(sum(revenue) AS DOUBLE) AS revenue_sum
FROM ({ABT_SQL}) abt GROUP BY snapshot_month"""

CHURN_RATE_BY_MONTH_SQL = f"""SELECT snapshot_month, count(*) AS rows,
       sum(churned) AS churned_rows, sum(churned) / count(*) AS churn_rate
FROM ({ABT_SQL}) abt GROUP BY snapshot_month"""

CHURN_RATE_BY_STATE_SQL = f"""SELECT snapshot_month, seller_state, count(*) AS rows,
       sum(churned) AS churned_rows, sum(churned) / count(*) AS churn_rate
FROM ({ABT_SQL}) abt GROUP BY snapshot_month, seller_state"""

FEATURE_PROFILE_BY_MONTH_SQL = f"""WITH abt AS ({ABT_SQL}),
long AS (
  SELECT snapshot_month, 'revenue' AS feature, CAST(revenue AS DOUBLE) AS value FROM abt
  UNION ALL SELECT snapshot_month, 'order_count', CAST(order_count AS DOUBLE) FROM abt
  UNION ALL SELECT snapshot_month, 'avg_order_value', CAST(avg_order_value AS DOUBLE) FROM abt
  UNION ALL SELECT snapshot_month, 'item_count', CAST(item_count AS DOUBLE) FROM abt
  UNION ALL SELECT snapshot_month, 'distinct_products', CAST(distinct_products AS DOUBLE) FROM abt
  UNION ALL SELECT snapshot_month, 'avg_item_price', CAST(avg_item_price AS DOUBLE) FROM abt
)
SELECT snapshot_month, feature, count(value) AS filled, count(*) - count(value) AS nulls,
       avg(value) AS mean, min(value) AS min, max(value) AS max
FROM long GROUP BY snapshot_month, feature"""

SELLER_CHURN_HISTORY_SQL = f"""SELECT seller_id, count(*) AS snapshots, sum(churned) AS churned_snapshots,
       min(snapshot_month) AS first_month, max(snapshot_month) AS last_month
FROM ({panel_sql()}) p WHERE seller_id IS NOT NULL GROUP BY seller_id"""

PREVIEW_SQL = f"""SELECT * FROM ({ABT_SQL}) abt
ORDER BY snapshot_month NULLS FIRST, seller_id NULLS FIRST, seller_city NULLS FIRST,
         seller_state NULLS FIRST
LIMIT 5"""

MAX_SNAPSHOT_SQL = f"""SELECT snapshot_month, count(*) AS rows FROM ({ABT_SQL}) abt
GROUP BY snapshot_month ORDER BY snapshot_month DESC LIMIT 1"""

TABLE_SCAN_SQL = ABT_SQL

SELLER_FEATURE_TREND_SQL = f"""SELECT snapshot_month, seller_id,
       lag(snapshot_month) OVER w AS previous_month, revenue,
       revenue - lag(revenue) OVER w AS revenue_change, order_count,
       order_count - lag(order_count) OVER w AS order_count_change, churned
FROM ({panel_sql()}) p WHERE seller_id IS NOT NULL
WINDOW w AS (PARTITION BY seller_id ORDER BY snapshot_month)"""
