"""How well sellers serve their buyers, per snapshot: delivery, freight, and who comes back.

Sums such as late orders roll up over time cells like the sales features do (see
`operators.rollup`). Buyers need more: a snapshot counts a buyer once however often they
bought, and as a repeat buyer if at least two of their orders lie in its window. Every cell is
seen by a contiguous run of snapshots, and later cells by later runs. So over a buyer's cells
in order,

* the buyer is present from the first run on until none of the runs goes on, and
* present twice where a cell holds two orders, or where the run of a cell has begun before
  that of the one before has ended.

Each stretch enters the sweep as +1 at its first snapshot and -1 after its last, so no order is
copied to the snapshots that see it and no group holds more than one row per cell.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerpulse.functions import calendar
from sellerpulse.operators import rollup, sales

MICROSECONDS_A_DAY = 24 * 3600 * 1_000_000

#: Totals that the sweep keeps, with the type that holds their sums.
TOTALS = {
    "present": "bigint",
    "late": "bigint",
    "arrived": "bigint",
    "travel": "bigint",
    "freight": "decimal(38,2)",
    "buyers": "bigint",
    "repeat_buyers": "bigint",
}


def delivered_orders(orders: DataFrame, buyers: DataFrame, span, status: str) -> DataFrame:
    """One row per delivered order approved in `span`: when it was sold, how it arrived, and to whom.

    Copies of an order count once. The buyer is NULL where the customer is not registered.
    """
    ts, arrival = F.col("order_approved_at"), F.col("order_delivered_customer_date")
    late = F.to_date(arrival) > F.to_date("order_estimated_delivery_date")
    travel = F.timestamp_diff("MICROSECOND", ts, arrival)
    facts = F.struct(
        ts.alias("ts"), travel.alias("travel"), F.coalesce(late, F.lit(False)).cast("int").alias("late"), "customer_id"
    )
    once = (
        orders.where(sales.is_delivered(F.col("order_status"), status) & sales.approved_within(ts, span))
        .groupBy("order_id")
        .agg(F.max(facts).alias("facts"))
        .select("order_id", "facts.*")
    )
    person = buyers.groupBy(F.col("customer_id").alias("known_id")).agg(F.max("customer_unique_id").alias("buyer"))
    return once.join(person, F.col("customer_id") == F.col("known_id"), "left").drop("customer_id", "known_id")


def seller_freight(items: DataFrame) -> DataFrame:
    """One row per order and known seller with the freight of its items; copies of an item count once."""
    facts = F.struct("seller_id", "freight_value")
    once = items.groupBy("order_id", "order_item_id").agg(F.max(facts).alias("facts"))
    known = once.where(F.col("facts.seller_id").isNotNull())
    return known.groupBy(F.col("order_id").alias("item_order_id"), F.col("facts.seller_id").alias("seller_id")).agg(
        F.sum("facts.freight_value").alias("freight")
    )


def buyer_cells(orders: DataFrame, freight: DataFrame, cells: DataFrame) -> DataFrame:
    """Totals per seller, buyer and time cell, for the cells that some observation window holds."""
    joined = orders.join(freight, F.col("order_id") == F.col("item_order_id"))
    placed = rollup.in_cells(joined, cells).where(F.col("obs_first").isNotNull())
    return placed.groupBy("seller_id", "buyer", "cell", "obs_first", "obs_last").agg(
        F.count("*").alias("present"),
        F.sum("late").alias("late"),
        F.count("travel").alias("arrived"),
        F.coalesce(F.sum("travel"), F.lit(0)).alias("travel"),
        F.coalesce(F.sum("freight"), F.lit(0)).alias("freight"),
    )


def _changes(begin: str, end: str, applies: str, values: dict[str, str]) -> list[Column]:
    """Two events: the values are added at snapshot `begin` and taken away after `end`; none unless it applies."""
    return [
        F.when(
            F.expr(applies),
            F.struct(
                F.expr(at).cast("int").alias("idx"),
                *[F.expr(f"{sign}({values.get(c, '0')})").cast(kind).alias(c) for c, kind in TOTALS.items()],
                F.lit(None).cast("timestamp_ntz").alias("last_ts"),
            ),
        )
        for at, sign in ((begin, "+"), (f"{end} + 1", "-"))
    ]


def sweep_events(cells: DataFrame) -> DataFrame:
    """What enters and leaves each seller's windows, by snapshot index."""
    order = Window.partitionBy("seller_id", "buyer").orderBy("cell")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # Two orders are in one window all along if the cell holds two, else while the last cell is still seen.
    twice_to = F.when(F.col("present") > 1, F.col("obs_last")).otherwise(F.lag("obs_last").over(order))
    # Each stretch begins where those of earlier cells have ended.
    runs = cells.withColumn("twice_to", twice_to).select(
        "*",
        *[
            F.greatest("obs_first", F.max(to).over(before) + 1).alias(begin)
            for begin, to in (("once_from", "obs_last"), ("twice_from", "twice_to"))
        ],
    )
    sums = {c: c for c in ("present", "late", "arrived", "travel", "freight")}
    known = "buyer IS NOT NULL AND"
    events = F.array(
        *_changes("obs_first", "obs_last", "true", sums),
        *_changes("once_from", "obs_last", f"{known} once_from <= obs_last", {"buyers": "1"}),
        *_changes("twice_from", "twice_to", f"{known} twice_from <= twice_to", {"repeat_buyers": "1"}),
    )
    changes = runs.select("seller_id", F.explode(F.array_compact(events)).alias("change"))
    return changes.select("seller_id", "change.*")


def seller_service_features(
    orders: DataFrame,
    items: DataFrame,
    buyers: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    status: str = sales.DELIVERED,
) -> DataFrame:
    """Per snapshot and known seller observed in it, over its six months of delivered sales:

    `orders`, `late_orders` (arrived on a later day than promised), `avg_delivery_days` from
    approval to arrival (NULL if nothing has arrived), `freight`, distinct `buyers`, and
    `repeat_buyers` with two orders or more. Copies count once.
    """
    spark = orders.sparkSession
    days = calendar.snapshot_dates(start, end)
    cells = rollup.cell_table(spark, None, None, calendar.OBSERVATION_MONTHS, calendar.OUTCOME_MONTHS, days)
    span = calendar.overall_span(None, None, dates=days)
    sold = buyer_cells(delivered_orders(orders, buyers, span, status), seller_freight(items), cells)
    swept = rollup.sweep(sweep_events(sold), len(days), [*TOTALS])
    months = calendar.snapshot_calendar(spark, None, None, dates=days).select("snapshot_index", "snapshot_month")
    travel = F.col("travel") / F.col("arrived") / MICROSECONDS_A_DAY
    return swept.join(F.broadcast(months), "snapshot_index").select(
        "snapshot_month",
        "seller_id",
        F.col("present").alias("orders"),
        F.col("late").alias("late_orders"),
        F.when(F.col("arrived") > 0, travel).alias("avg_delivery_days"),
        F.col("freight").cast("double").alias("freight"),
        "buyers",
        "repeat_buyers",
    )


# Check SQL (DuckDB) for the standard range: one direct join per snapshot window.
SELLER_SERVICE_FEATURES_SQL = """WITH snaps AS (
  SELECT CAST(d AS TIMESTAMP) AS d
  FROM (SELECT unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2022-12-01', INTERVAL 1 MONTH)) AS d)
),
o AS (SELECT DISTINCT * EXCLUDE (exported_at) FROM market_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT order_id, order_item_id, seller_id, freight_value FROM order_items WHERE seller_id IS NOT NULL),
sold AS (
  SELECT order_id, seller_id, sum(freight_value) AS freight, any_value(order_approved_at) AS ts,
         any_value(order_delivered_customer_date) AS arrival, any_value(order_estimated_delivery_date) AS promised,
         any_value(customer_unique_id) AS buyer
  FROM o JOIN i USING (order_id) LEFT JOIN buyers USING (customer_id)
  GROUP BY order_id, seller_id
),
seen AS (SELECT * FROM snaps JOIN sold ON ts BETWEEN d AND d + INTERVAL 6 MONTH),
visits AS (SELECT d, seller_id, buyer, count(*) AS n FROM seen WHERE buyer IS NOT NULL GROUP BY ALL),
people AS (
  SELECT d, seller_id, count(*) AS buyers, count(*) FILTER (n > 1) AS repeat_buyers FROM visits GROUP BY ALL
)
SELECT strftime(d, '%Y-%m') AS snapshot_month, seller_id, count(*) AS orders,
       count(*) FILTER (CAST(arrival AS DATE) > CAST(promised AS DATE)) AS late_orders,
       avg(date_diff('microsecond', ts, arrival)) / 86400000000 AS avg_delivery_days,
       CAST(sum(freight) AS DOUBLE) AS freight,
       coalesce(any_value(buyers), 0) AS buyers, coalesce(any_value(repeat_buyers), 0) AS repeat_buyers
FROM seen LEFT JOIN people USING (d, seller_id)
GROUP BY d, seller_id"""
