"""How goods travel between states: how fast, how late and at what cost on each route.

Delivery times are counted before they are ranked. A percentile is found in two steps: first the
minute that holds it, from the totals of all minutes, then its exact place among that minute's
times. So however many orders a route has, no task sorts more than the minutes of its longest
delivery, or the distinct times within one minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerpulse.operators import cleaning, sales
from sellerpulse.operators.service import MICROSECONDS_A_DAY

ROUTE = ["from_state", "to_state"]
PERCENTILES = {"median_days": 50, "p90_days": 90}


def delivered_trips(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, buyers: DataFrame, status: str = sales.DELIVERED
) -> DataFrame:
    """One row per delivered order and route with an item on it: `late` (0 or 1), `travel` (microseconds) and `freight`.

    Copies of an order or item count once. A state is NULL where the register does not name one.
    """
    arrival = F.col("order_delivered_customer_date")
    late = F.coalesce((F.to_date(arrival) > F.to_date("order_estimated_delivery_date")).cast("int"), F.lit(0))
    travel = F.timestamp_diff("MICROSECOND", F.col("order_approved_at"), arrival)
    facts = F.struct("customer_id", late.alias("late"), travel.alias("travel"))
    sold = orders.where(sales.is_delivered(F.col("order_status"), status))
    sold = sold.groupBy("order_id").agg(F.max(facts).alias("facts")).select("order_id", "facts.*")

    once = items.groupBy("order_id", "order_item_id").agg(F.max(F.struct("seller_id", "freight_value")).alias("item"))
    sent = once.groupBy("order_id", F.col("item.seller_id").alias("seller_id")).agg(F.sum("item.freight_value").alias("freight"))

    origin = cleaning.clean_sellers(sellers).select("seller_id", F.col("seller_state").alias("from_state"))
    home = buyers.groupBy("customer_id").agg(F.max("customer_state").alias("state"))
    # Each spelling is brought to its plain form once, not for every buyer.
    spelled = home.select("state").distinct().withColumn("plain", cleaning.decomposed("state"))
    spelled = spelled.select("state", F.upper(cleaning.plain_text(F.col("plain"))).alias("to_state"))
    target = home.join(spelled, "state", "left").select("customer_id", "to_state")
    trips = sold.join(sent, "order_id").join(origin, "seller_id", "left").join(target, "customer_id", "left")
    return trips.groupBy("order_id", *ROUTE).agg(
        F.max("late").alias("late"), F.max("travel").alias("travel"), F.sum("freight").alias("freight")
    )


def travel_percentiles(counted: DataFrame) -> DataFrame:
    """Per route, the least travel time that 50 and 90 percent of its timed orders don't exceed, in days.

    `counted` holds the number of `orders` for each route and travel time.
    """
    timed = counted.where("travel IS NOT NULL").withColumn("minute", F.expr("travel DIV 60000000"))
    route = Window.partitionBy(*ROUTE)
    minutes = timed.groupBy(*ROUTE, "minute").agg(F.sum("orders").alias("n"))
    minutes = minutes.withColumns({"upto": F.sum("n").over(route.orderBy("minute")), "total": F.sum("n").over(route)})
    wanted = minutes.withColumn("percent", F.explode(F.lit([*PERCENTILES.values()])))
    wanted = wanted.where("100 * upto >= percent * total AND 100 * (upto - n) < percent * total").select(
        *[F.col(c).alias(f"its_{c}") for c in [*ROUTE, "minute"]], "percent", "total", (F.col("upto") - F.col("n")).alias("before")
    )
    same = [F.col(c).eqNullSafe(F.col(f"its_{c}")) for c in [*ROUTE, "minute"]]
    within = Window.partitionBy(*ROUTE, "percent").orderBy("travel")
    reached = timed.join(wanted, same).withColumn("upto", F.col("before") + F.sum("orders").over(within))
    least = {name: F.min(F.when(F.col("percent") == p, F.col("travel"))) for name, p in PERCENTILES.items()}
    return reached.where("100 * upto >= percent * total").groupBy(*ROUTE).agg(
        *[(value / MICROSECONDS_A_DAY).alias(name) for name, value in least.items()]
    )


def delivery_by_route(trips: DataFrame) -> DataFrame:
    """One row per route of `delivered_trips`: orders, late ones, median and 90th percentile of days, and freight.

    Days run from approval to arrival, in fractions; they are NULL on a route where no order has both times.
    """
    counted = trips.groupBy(*ROUTE, "travel").agg(
        F.count("*").alias("orders"), F.sum("late").alias("late"), F.sum("freight").alias("freight")
    )
    totals = counted.groupBy(*ROUTE).agg(
        F.sum("orders").alias("orders"), F.sum("late").alias("late_orders"), F.sum("freight").cast("double").alias("freight")
    )
    days = travel_percentiles(counted).withColumnsRenamed({c: f"its_{c}" for c in ROUTE})
    same = [F.col(c).eqNullSafe(F.col(f"its_{c}")) for c in ROUTE]
    return totals.join(days, same, "left").select(*ROUTE, "orders", "late_orders", *PERCENTILES, "freight")


# Check SQL (DuckDB) over the raw tables.
DELIVERY_BY_ROUTE_SQL = r"""WITH o AS (SELECT DISTINCT * EXCLUDE (exported_at) FROM market_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT order_id, order_item_id, seller_id, freight_value FROM order_items),
plain AS (
  SELECT seller_id, nullif(trim(regexp_replace(upper(strip_accents(seller_state)), '[\s\x0B\x{85}\p{Z}]+', ' ', 'g')), '') AS state
  FROM sellers
),
s AS (SELECT seller_id, CASE WHEN count(DISTINCT state) = 1 THEN any_value(state) END AS from_state FROM plain GROUP BY seller_id),
b AS (
  SELECT customer_id,
         nullif(trim(regexp_replace(upper(strip_accents(max(customer_state))), '[\s\x0B\x{85}\p{Z}]+', ' ', 'g')), '') AS to_state
  FROM buyers GROUP BY customer_id
),
trips AS (
  SELECT from_state, to_state, order_id, sum(freight_value) AS freight,
         any_value(coalesce(CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE), false)) AS late,
         any_value(date_diff('microsecond', order_approved_at, order_delivered_customer_date)) AS travel
  FROM o JOIN i USING (order_id) LEFT JOIN s USING (seller_id) LEFT JOIN b USING (customer_id)
  GROUP BY ALL
),
ranked AS (
  SELECT *, count(travel) OVER (PARTITION BY from_state, to_state ORDER BY travel NULLS LAST) AS upto,
         count(travel) OVER (PARTITION BY from_state, to_state) AS total
  FROM trips
)
SELECT from_state, to_state, count(*) AS orders, count(*) FILTER (late) AS late_orders,
       min(travel) FILTER (100 * upto >= 50 * total) / 86400000000 AS median_days,
       min(travel) FILTER (100 * upto >= 90 * total) / 86400000000 AS p90_days,
       CAST(sum(freight) AS DOUBLE) AS freight
FROM ranked GROUP BY from_state, to_state"""
