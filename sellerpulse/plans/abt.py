"""Build the analytical base table (ABT): the labelled monthly seller panel.

For every snapshot `d` of a date range and every seller with a delivered sale
approved in `[d, d + 6 months]`, one row of six-month sales features and a
label `churned` = 1 when the seller made no delivered sale in
`[d + 6 months, d + 9 months]`. City and state come from the seller register.

All snapshots of a range are computed in one plan: the sales are read once,
joined to their orders once, reduced to compact time cells and swept across
the snapshots (see `operators.rollup`), so no sale row is copied per
snapshot. Jobs here also append the table, rebuild chosen months in place and
resume a build that stopped part way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse.functions import calendar
from sellerpulse.operators import features, rollup, sales, windows
from sellerpulse.sources import schemas, tables

DEFAULT_START = "2021-01-01"
DEFAULT_END = "2022-12-01"


def labelled_panel(
    orders: DataFrame,
    items: DataFrame,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
    status: str = sales.DELIVERED,
    dates=None,
) -> DataFrame:
    """Features and churn label per snapshot and seller, before the register join.

    The snapshots are those of `start` to `end`, or the explicit `dates`; a bad
    range is rejected before any data is read.
    """
    days = calendar.resolve_dates(start, end, dates)
    return rollup.labelled_panel(orders, items, status=status, dates=days, start=None, end=None)


def labelled_panel_by_windows(
    orders: DataFrame,
    items: DataFrame,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
    status: str = sales.DELIVERED,
) -> DataFrame:
    """The same panel computed directly: each sale row copied to each snapshot covering it.

    Simpler but it multiplies the item rows by up to ten before aggregating;
    kept as a cross-check of the roll-up plan.
    """
    spark = orders.sparkSession
    months = calendar.calendar_months(spark, start, end)
    span = calendar.overall_span(start, end)
    sold = sales.join_order_items(orders, items, status, span=span)
    windowed = windows.join_snapshot_windows(sold, months)
    return features.labelled_features(windowed)


def build_abt(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
    status: str = sales.DELIVERED,
    dates=None,
) -> DataFrame:
    """The ABT for the snapshots of `start` to `end` (or `dates`), in table column order."""
    panel = labelled_panel(orders, items, start, end, status, dates)
    located = features.join_seller_location(panel, sellers)
    return located.select(*schemas.ABT_COLUMNS)


def read_inputs(spark: SparkSession, lake: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    from sellerpulse.sources import lake as lake_io

    return (
        lake_io.read_orders(spark, lake),
        lake_io.read_items(spark, lake),
        lake_io.read_sellers(spark, lake),
    )


def append_abt(abt: DataFrame, path: str) -> None:
    """Append ABT rows to the table at `path`, partitioned by snapshot month.

    One write covers every snapshot, so a failure fails the whole run rather
    than leaving some months silently missing.
    """
    tables.sink_append(abt, path, tables.PARTITION_COLUMN)


def build_and_append(
    spark: SparkSession,
    lake: str,
    path: str,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
) -> DataFrame:
    """Build the ABT from the lake tables, append it to `path` and return the stored rows."""
    calendar.snapshot_dates(start, end)
    orders, items, sellers = read_inputs(spark, lake)
    append_abt(build_abt(orders, items, sellers, start, end), path)
    months = [calendar.month_key(d) for d in calendar.snapshot_dates(start, end)]
    return tables.table_scan(spark, path, months)


def stack_snapshots(parts: list[DataFrame]) -> DataFrame:
    """Stack ABT results built separately, by column name, keeping duplicates."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rebuild_months(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    path: str,
    start: str | dt.date,
    end: str | dt.date,
) -> None:
    """Re-run the snapshots of `start` to `end` and replace just their partitions.

    Partitions of other months are not touched, so re-running is idempotent.
    """
    abt = build_abt(orders, items, sellers, start, end)
    months = [calendar.month_key(d) for d in calendar.snapshot_dates(start, end)]
    tables.replace_partitions(abt, path, tables.PARTITION_COLUMN, months)


LOG_FOLDER = "_snapshot_log"
LOG_SCHEMA = "snapshot_month string, committed_at timestamp"


def snapshot_log(spark: SparkSession, path: str) -> str:
    """Folder beside the table's partitions that records completed snapshots.

    Its name starts with an underscore, so readers of the table skip it.
    """
    return f"{path}/{LOG_FOLDER}"


def completed_months(spark: SparkSession, path: str) -> set[str]:
    """Snapshot months recorded as completely written to the table at `path`."""
    log = tables.read_or_empty(spark, snapshot_log(spark, path), LOG_SCHEMA)
    return {r[0] for r in log.select("snapshot_month").distinct().collect()}


def build_abt_resumable(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    path: str,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
    batch_snapshots: int = 6,
    max_batches: int | None = None,
) -> list[str]:
    """Build the range into the table at `path`, resuming where an earlier run stopped.

    Snapshots go out in batches of `batch_snapshots`. Each batch replaces the
    partitions of its months (so a snapshot left half-written by a stopped run
    is rewritten whole, never added to) and is then recorded as complete.
    A restart skips the recorded months, and a run over a finished table
    writes nothing. `max_batches` bounds the work of one call. Returns the
    months written by this call.
    """
    spark = orders.sparkSession
    days = calendar.snapshot_dates(start, end)
    done = completed_months(spark, path)
    pending = [d for d in days if calendar.month_key(d) not in done]
    written: list[str] = []
    batches = [pending[i : i + batch_snapshots] for i in range(0, len(pending), batch_snapshots)]
    for batch in batches[:max_batches] if max_batches is not None else batches:
        abt = build_abt(orders, items, sellers, dates=batch)
        months = [calendar.month_key(d) for d in batch]
        tables.replace_partitions(abt, path, tables.PARTITION_COLUMN, months)
        marks = spark.createDataFrame(
            [(m, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) for m in months], LOG_SCHEMA
        )
        marks.write.mode("append").parquet(snapshot_log(spark, path))
        written.extend(months)
    return written


def latest_delivered_approval(orders: DataFrame, status: str = sales.DELIVERED):
    """Greatest approval time among delivered orders (one small aggregate)."""
    delivered = orders.where(sales.is_delivered(F.col("order_status"), status))
    return delivered.agg(F.max("order_approved_at")).first()[0]


def build_closed_abt(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    first: str | dt.date = DEFAULT_START,
    status: str = sales.DELIVERED,
) -> DataFrame:
    """The ABT of every monthly snapshot from `first` whose outcome window has closed.

    A snapshot closes once the data holds a delivered approval after its
    outcome window; later snapshots are left out rather than labelled churned
    for want of data.
    """
    days = calendar.closed_snapshots(first, latest_delivered_approval(orders, status))
    if not days:
        return orders.sparkSession.createDataFrame([], schemas.ABT)
    return build_abt(orders, items, sellers, status=status, dates=days)


def max_month(df: DataFrame) -> str:
    """Greatest snapshot month by text order; an empty table is an error."""
    row = df.agg(F.max("snapshot_month")).first()
    if row is None or row[0] is None:
        raise ValueError("the ABT is empty")
    return row[0]


# Check SQL (DuckDB) for the standard range, written independently of the
# plan above: one join per snapshot window and a correlated EXISTS for the
# label, as a per-month SQL query would do it.
SNAPSHOTS_CTE = """snaps AS (
  SELECT CAST(d AS TIMESTAMP) AS d
  FROM (SELECT unnest(generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 MONTH)) AS d)
)"""

DELIVERED_SALES_CTE = """sales AS (
  SELECT o.order_id, o.order_approved_at AS ts, i.order_id AS item_order_id,
         i.seller_id, i.product_id, i.price
  FROM market_orders o LEFT JOIN order_items i ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered'
)"""

SELLER_FEATURES_CTE = """feat AS (
  SELECT strftime(s.d, '%Y-%m') AS snapshot_month, s.d, x.seller_id,
         max(x.ts) AS last_sale_at, CAST(sum(x.price) AS DOUBLE) AS revenue,
         count(DISTINCT x.item_order_id) AS order_count, count(x.product_id) AS item_count,
         count(DISTINCT x.product_id) AS distinct_products
  FROM snaps s JOIN sales x ON x.ts BETWEEN s.d AND s.d + INTERVAL 6 MONTH
  GROUP BY 1, 2, 3
)"""

LABELLED_SELECT = """SELECT f.snapshot_month, f.seller_id, f.last_sale_at, f.revenue, f.order_count,
       CASE WHEN f.order_count > 0 THEN f.revenue / f.order_count END AS avg_order_value,
       f.item_count, f.distinct_products,
       CASE WHEN f.item_count > 0 THEN f.revenue / f.item_count END AS avg_item_price,
       CAST(CASE WHEN f.seller_id IS NOT NULL AND EXISTS (
              SELECT 1 FROM sales y
              WHERE y.seller_id = f.seller_id
                AND y.ts BETWEEN f.d + INTERVAL 6 MONTH AND f.d + INTERVAL 9 MONTH)
            THEN 0 ELSE 1 END AS INTEGER) AS churned
FROM feat f"""


def panel_sql(start: str = DEFAULT_START, end: str = DEFAULT_END) -> str:
    """Features and label per snapshot and seller (no location), for month-start ranges."""
    snaps = SNAPSHOTS_CTE.format(start=start, end=end)
    return f"WITH {snaps},\n{DELIVERED_SALES_CTE},\n{SELLER_FEATURES_CTE}\n{LABELLED_SELECT}"


def abt_sql(start: str = DEFAULT_START, end: str = DEFAULT_END) -> str:
    """The ABT in table column order, for month-start ranges."""
    return f"""SELECT p.snapshot_month, r.seller_city, r.seller_state, p.seller_id, p.last_sale_at,
       p.revenue, p.order_count, p.avg_order_value, p.item_count, p.distinct_products,
       p.avg_item_price, p.churned
FROM ({panel_sql(start, end)}) p LEFT JOIN sellers r ON p.seller_id = r.seller_id"""


ABT_SQL = abt_sql()
STACK_SNAPSHOTS_SQL = abt_sql("2022-01-01", "2022-03-01")
SINK_APPEND_SQL = f"{abt_sql('2022-01-01', '2022-01-01')}\nUNION ALL\n{abt_sql('2022-01-01', '2022-01-01')}"
SELLER_FEATURES_SQL = f"""SELECT snapshot_month, seller_id, last_sale_at, revenue, order_count,
       avg_order_value, item_count, distinct_products, avg_item_price
FROM ({panel_sql()}) p"""
CHURN_LABEL_SQL = f"SELECT snapshot_month, seller_id, churned FROM ({panel_sql()}) p"
CHURN_SLICE_SQL = f"SELECT seller_id, churned FROM ({panel_sql('2022-01-01', '2022-01-01')}) p"
JOIN_FUTURE_ACTIVITY_SQL = f"""WITH p AS ({panel_sql()})
SELECT snapshot_month, seller_id, churned = 0 AS active_later FROM p"""
JOIN_SELLER_LOCATION_SQL = f"""SELECT p.snapshot_month, p.seller_id, r.seller_city, r.seller_state
FROM ({panel_sql()}) p LEFT JOIN sellers r ON p.seller_id = r.seller_id"""

CLOSED_ABT_SQL = f"""WITH latest AS (
  SELECT max(order_approved_at) AS ts FROM market_orders WHERE order_status = 'delivered'
),
snaps AS (
  SELECT CAST(d AS TIMESTAMP) AS d
  FROM (SELECT unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2120-01-01', INTERVAL 1 MONTH)) AS d)
  WHERE d + INTERVAL 9 MONTH < (SELECT ts FROM latest)
),
{DELIVERED_SALES_CTE},
{SELLER_FEATURES_CTE},
p AS ({LABELLED_SELECT})
SELECT p.snapshot_month, r.seller_city, r.seller_state, p.seller_id, p.last_sale_at,
       p.revenue, p.order_count, p.avg_order_value, p.item_count, p.distinct_products,
       p.avg_item_price, p.churned
FROM p LEFT JOIN sellers r ON p.seller_id = r.seller_id"""
