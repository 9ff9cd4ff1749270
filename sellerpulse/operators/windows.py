"""Assignment of sales to the snapshots whose windows cover them.

Spark has no range join: a condition `d <= ts <= d + 9 months` alone plans a
nested loop. Every window starts and ends inside a known set of calendar
months, so the calendar is expanded to (snapshot, month) rows and joined on
the month index, with the exact bounds checked after the equi-join. The
expanded calendar has at most ten rows per snapshot and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse.functions.calendar import month_index


def _assign(
    rows: DataFrame,
    months: DataFrame,
    ts_col: str,
    lo_col: str,
    hi_col: str,
) -> DataFrame:
    ts = F.col(ts_col)
    keyed = rows.where(ts.isNotNull()).withColumn("_month_index", month_index(ts))
    cal = months.withColumnRenamed("month_index", "_month_index")
    return keyed.join(F.broadcast(cal), "_month_index").where(
        ts.between(F.col(lo_col), F.col(hi_col))
    )


def observation_window(orders: DataFrame, months: DataFrame) -> DataFrame:
    """Per snapshot, the order rows approved in `[d, d + 6 months]`.

    `orders` should already hold only delivered orders; `months` is
    `calendar_months(...)`. Repeated rows appear as often as they occur.
    """
    return _assign(orders, months, "order_approved_at", "window_start", "observation_end").select(
        "snapshot_month", "order_id", "order_approved_at"
    )


def outcome_window(orders: DataFrame, months: DataFrame) -> DataFrame:
    """Per snapshot, the order rows approved in `[d + 6 months, d + 9 months]`."""
    return _assign(orders, months, "order_approved_at", "observation_end", "outcome_end").select(
        "snapshot_month", "order_id", "order_approved_at"
    )


def in_observation() -> Column:
    return F.col("order_approved_at") <= F.col("observation_end")


def in_outcome() -> Column:
    return F.col("order_approved_at") >= F.col("observation_end")


def join_snapshot_windows(sales: DataFrame, months: DataFrame) -> DataFrame:
    """Each sale row paired with every snapshot whose windows cover its approval.

    Flags say which window(s): both are true at exactly `d + 6 months`.
    """
    return (
        _assign(sales, months, "order_approved_at", "window_start", "outcome_end")
        .withColumn("in_observation", in_observation())
        .withColumn("in_outcome", in_outcome())
    )


# Check SQL (DuckDB) for the standard range of month-start snapshots.
_SNAPS = """WITH snaps AS (
  SELECT CAST(d AS TIMESTAMP) AS d
  FROM (SELECT unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2022-12-01', INTERVAL 1 MONTH)) AS d)
)"""

OBSERVATION_WINDOW_SQL = f"""{_SNAPS}
SELECT strftime(s.d, '%Y-%m') AS snapshot_month, o.order_id, o.order_approved_at
FROM snaps s JOIN market_orders o
  ON o.order_approved_at BETWEEN s.d AND s.d + INTERVAL 6 MONTH
WHERE o.order_status = 'delivered'"""

OUTCOME_WINDOW_SQL = f"""{_SNAPS}
SELECT strftime(s.d, '%Y-%m') AS snapshot_month, o.order_id, o.order_approved_at
FROM snaps s JOIN market_orders o
  ON o.order_approved_at BETWEEN s.d + INTERVAL 6 MONTH AND s.d + INTERVAL 9 MONTH
WHERE o.order_status = 'delivered'"""

JOIN_SNAPSHOT_WINDOWS_SQL = f"""{_SNAPS}
SELECT strftime(s.d, '%Y-%m') AS snapshot_month, o.order_id, i.order_id AS item_order_id,
       i.seller_id, i.product_id, i.price,
       o.order_approved_at <= s.d + INTERVAL 6 MONTH AS in_observation,
       o.order_approved_at >= s.d + INTERVAL 6 MONTH AS in_outcome
FROM snaps s
JOIN market_orders o ON o.order_approved_at BETWEEN s.d AND s.d + INTERVAL 9 MONTH
LEFT JOIN order_items i ON o.order_id = i.order_id
WHERE o.order_status = 'delivered'"""

ACTIVE_SELLERS_SQL = f"""{_SNAPS}
SELECT DISTINCT strftime(s.d, '%Y-%m') AS snapshot_month, i.seller_id
FROM snaps s
JOIN market_orders o
  ON o.order_approved_at BETWEEN s.d + INTERVAL 6 MONTH AND s.d + INTERVAL 9 MONTH
JOIN order_items i ON o.order_id = i.order_id
WHERE o.order_status = 'delivered' AND i.seller_id IS NOT NULL"""
