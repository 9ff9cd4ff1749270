"""Seller panel by roll-up: compact sales cells swept across snapshot ranges.

Copying every sale row to each of the (up to ten) snapshots whose windows cover
it multiplies the largest table by ten before any aggregation, and two exact
distinct counts triple that again. This plan never copies a sale:

1. Delivered orders collapse to one row per order (with their copy count)
   and items to one row per (order, seller, product) before they are
   shuffled, so repeated rows and hot groups of copies shrink map-side.
2. The window bounds of all snapshots cut time into *cells*: each bound
   instant is a cell and so is each open stretch between consecutive bounds.
   Every window is a contiguous run of cells, and every cell lies in a
   contiguous run of snapshots (its *range*). The cell table is built from the
   calendar, not from data, and is broadcast.
3. Sales aggregate to one row per (seller, product, cell); each order is
   credited to one of its product rows, so distinct orders still add up.
4. A sweep turns each cell row into "+value at the first snapshot of its
   range, -value after the last"; running sums per seller over snapshot
   index then give every window's totals. Distinct products use the union of
   a product's ranges, so a product counts once per window. The seller's
   latest sale is a running maximum.

Every shuffle is preceded by a map-side partial aggregation, so a hot seller
or product is collapsed before it moves; the change events are summed per
(seller, snapshot index) before the running sums, so each seller's sweep holds
at most one row per snapshot, even for a seller with a third of all sales.
The result has exactly one row per (snapshot, observed seller).
"""

from __future__ import annotations

import bisect
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerpulse.functions import calendar
from sellerpulse.operators import features, sales

CELL_SCHEMA = T.StructType(
    [
        T.StructField("_month_index", T.IntegerType(), False),
        T.StructField("cell", T.IntegerType(), False),
        T.StructField("cell_lo", T.TimestampNTZType(), False),
        T.StructField("cell_hi", T.TimestampNTZType(), True),
        T.StructField("is_point", T.BooleanType(), False),
        T.StructField("obs_first", T.IntegerType(), True),
        T.StructField("obs_last", T.IntegerType(), True),
        T.StructField("out_first", T.IntegerType(), True),
        T.StructField("out_last", T.IntegerType(), True),
    ]
)


def _month_of(ts: dt.datetime) -> int:
    return ts.year * 12 + ts.month - 1


def cell_ranges(
    start: str | dt.date,
    end: str | dt.date,
    observation_months: int = calendar.OBSERVATION_MONTHS,
    outcome_months: int = calendar.OUTCOME_MONTHS,
    dates=None,
) -> list[tuple]:
    """Cells of a calendar with the snapshot ranges whose windows contain them.

    Bounds b_0 < ... < b_{m-1}; cell 2j+1 is the instant b_j and cell 2j+2 the
    open stretch (b_j, b_{j+1}). Returns one row per (calendar month, cell)
    the cell touches, matching `CELL_SCHEMA`.
    """
    days = calendar.resolve_dates(start, end, dates)
    windows = [calendar.window_bounds(d, observation_months, outcome_months) for d in days]
    bounds = sorted({b for w in windows for b in w})
    pos = {b: j for j, b in enumerate(bounds)}
    obs_lo = [2 * pos[w[0]] + 1 for w in windows]
    obs_hi = [2 * pos[w[1]] + 1 for w in windows]
    out_lo = [2 * pos[w[1]] + 1 for w in windows]
    out_hi = [2 * pos[w[2]] + 1 for w in windows]

    def first_last(lo: list[int], hi: list[int], cell: int) -> tuple[int | None, int | None]:
        # Windows are increasing in both bounds, so the snapshots containing a
        # cell form one run: from the first whose end reaches it to the last
        # whose start is at or before it.
        first = bisect.bisect_left(hi, cell)
        last = bisect.bisect_right(lo, cell) - 1
        if first > last:
            return None, None
        return first, last

    rows = []
    for cell in range(1, 2 * len(bounds)):
        j, is_open = divmod(cell - 1, 2)
        lo = bounds[j]
        hi = bounds[j + 1] if is_open else None
        of, ol = first_last(obs_lo, obs_hi, cell)
        uf, ul = first_last(out_lo, out_hi, cell)
        if of is None and uf is None:
            continue
        months = range(_month_of(lo), _month_of(hi if hi else lo) + 1)
        for m in months:
            rows.append((m, cell, lo, hi, not is_open, of, ol, uf, ul))
    return rows


def cell_table(
    spark: SparkSession, start, end, observation_months, outcome_months, dates=None
) -> DataFrame:
    rows = cell_ranges(start, end, observation_months, outcome_months, dates)
    return spark.createDataFrame(rows, CELL_SCHEMA)


def order_rows(
    orders: DataFrame, span: tuple[dt.datetime, dt.datetime], status: str
) -> DataFrame:
    """One row per delivered order approved in `span`, with its number of copies."""
    return (
        orders.where(sales.is_delivered(F.col("order_status"), status))
        .where(sales.approved_within(F.col("order_approved_at"), span))
        .groupBy("order_id")
        .agg(
            F.max("order_approved_at").alias("ts"),
            F.count(F.lit(1)).alias("copies"),
        )
    )


def item_groups(items: DataFrame) -> DataFrame:
    """One row per (order, seller, product) with its item rows, priced rows and price total."""
    return items.groupBy("order_id", "seller_id", "product_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count("price").alias("priced_rows"),
        F.sum("price").alias("price_total"),
    )


def in_cells(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Each row with the cell that holds its time `ts`, found through the calendar month."""
    ts = F.col("ts")
    keyed = rows.withColumn("_month_index", calendar.month_index(ts))
    return keyed.join(F.broadcast(cells), "_month_index").where(
        F.when(F.col("is_point"), ts == F.col("cell_lo")).otherwise((ts > F.col("cell_lo")) & (ts < F.col("cell_hi")))
    )


def cell_sales(
    orders: DataFrame,
    items: DataFrame,
    cells: DataFrame,
    span: tuple[dt.datetime, dt.datetime],
    status: str,
) -> DataFrame:
    """Delivered sales at (order, seller, product) grain, each with its cell and ranges.

    An order without items gives one row with NULL seller and product and
    `has_item` false. Every count and the price total are multiplied by the
    order's copy count, as a plain join of the raw rows would.
    """
    o = order_rows(orders, span, status)
    i = item_groups(items).withColumnRenamed("order_id", "item_order_id")
    joined = o.join(i, o["order_id"] == i["item_order_id"], "left")
    return in_cells(joined, cells).select(
        "order_id",
        "ts",
        "seller_id",
        "product_id",
        F.col("item_order_id").isNotNull().alias("has_item"),
        (F.col("item_rows") * F.col("copies")).alias("item_rows"),
        (F.col("priced_rows") * F.col("copies")).alias("priced_rows"),
        (F.col("price_total") * F.col("copies")).alias("price_total"),
        "cell",
        "obs_first",
        "obs_last",
        "out_first",
        "out_last",
    )


RANGE_KEYS = ["cell", "obs_first", "obs_last", "out_first", "out_last"]


def product_cells(sold: DataFrame) -> DataFrame:
    """Totals per (seller, product, cell), each order credited to one of its product rows.

    An order lies in one cell, so crediting each (order, seller) pair to a
    single product row (the least product id) lets distinct orders add up
    over products and cells. The window runs on the join's output, which is
    already partitioned by order.
    """
    per_order = Window.partitionBy("order_id", "seller_id").orderBy(
        F.col("product_id").asc_nulls_first()
    )
    credited = sold.withColumn(
        "_order_credit",
        F.when(F.col("has_item") & (F.row_number().over(per_order) == 1), 1).otherwise(0),
    )
    return credited.groupBy("seller_id", "product_id", *RANGE_KEYS).agg(
        F.max("ts").alias("last_ts"),
        F.sum("_order_credit").alias("orders"),
        F.coalesce(
            F.sum(F.when(F.col("product_id").isNotNull(), F.col("item_rows"))), F.lit(0)
        ).alias("product_rows"),
        F.coalesce(F.sum("priced_rows"), F.lit(0)).alias("priced_rows"),
        F.sum("price_total").alias("price_total"),
    )


DELTA_COLUMNS = ["present", "orders", "product_rows", "priced_rows", "price_total", "active", "products"]
_EVENT_TYPES = ["boolean", "int"] + ["bigint"] * 4 + ["decimal(38,2)"] + ["bigint"] * 2 + ["timestamp_ntz"]
_EVENT_NAMES = ["valid", "idx", *DELTA_COLUMNS, "last_ts"]

# The six change events of one (seller, product, cell) row, one per line:
# (applies, snapshot index, present, orders, product_rows, priced_rows,
#  price_total, active, products, last_ts).
_EVENTS = [
    # its totals enter the first observation window holding the cell ...
    ("obs_first IS NOT NULL", "obs_first", "1", "orders", "product_rows", "priced_rows", "price_total", "0", "0", "last_ts"),
    # ... and leave after the last one
    ("obs_first IS NOT NULL", "obs_last + 1", "-1", "-orders", "-product_rows", "-priced_rows", "-price_total", "0", "0", "NULL"),
    # a known seller's outcome activity enters and leaves the same way
    ("_later", "out_first", "0", "0", "0", "0", "0", "1", "0", "NULL"),
    ("_later", "out_last + 1", "0", "0", "0", "0", "0", "-1", "0", "NULL"),
    # a product enters where a run of snapshots not yet covering it begins
    ("_run", "_run_first", "0", "0", "0", "0", "0", "0", "1", "NULL"),
    ("_run", "obs_last + 1", "0", "0", "0", "0", "0", "0", "-1", "NULL"),
]


def _stack_events() -> str:
    values = ", ".join(
        f"CAST({v} AS {t})" for event in _EVENTS for v, t in zip(event, _EVENT_TYPES)
    )
    return f"stack({len(_EVENTS)}, {values}) AS ({', '.join(_EVENT_NAMES)})"


def sweep_events(cells: DataFrame) -> DataFrame:
    """Change events per seller and snapshot index: what enters or leaves its windows.

    A row's totals enter at the first snapshot whose observation window holds
    its cell and leave after the last. A product enters when one of its cells
    does, unless an earlier cell of the same product already covers that
    snapshot, so each window counts it once. Outcome activity enters and
    leaves the same way over outcome windows.
    """
    w = Window.partitionBy("seller_id", "product_id").orderBy("cell")
    covered = F.max("obs_last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    run_first = F.when(
        F.col("product_id").isNotNull(),
        F.greatest(F.col("obs_first"), F.coalesce(covered + 1, F.col("obs_first"))),
    )
    flagged = cells.select(
        "*",
        run_first.alias("_run_first"),
        (F.col("out_first").isNotNull() & F.col("seller_id").isNotNull()).alias("_later"),
    ).withColumn("_run", F.coalesce(F.col("_run_first") <= F.col("obs_last"), F.lit(False)))
    return (
        flagged.selectExpr("seller_id", _stack_events())
        .where("valid")
        .drop("valid")
    )


def sweep(events: DataFrame, n_snapshots: int, columns: list[str] = DELTA_COLUMNS) -> DataFrame:
    """Running totals of `columns` per seller over snapshot index, one row per observed snapshot.

    A snapshot is observed where the total of `present` is above 0.
    """
    points = events.groupBy("seller_id", "idx").agg(
        *[F.sum(c).alias(c) for c in columns], F.max("last_ts").alias("last_ts")
    )
    w = Window.partitionBy("seller_id").orderBy("idx")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = points.select(
        "seller_id",
        "idx",
        F.lead("idx").over(w).alias("next_idx"),
        *[F.sum(c).over(upto).alias(c) for c in columns],
        F.max("last_ts").over(upto).alias("last_sale_at"),
    )
    observed = running.where(F.col("present") > 0)
    stop = F.least(F.coalesce(F.col("next_idx"), F.lit(n_snapshots)), F.lit(n_snapshots)) - 1
    return observed.where(F.col("idx") <= stop).withColumn(
        "snapshot_index", F.explode(F.sequence(F.col("idx"), stop))
    )


def labelled_panel(
    orders: DataFrame,
    items: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    status: str = sales.DELIVERED,
    observation_months: int = calendar.OBSERVATION_MONTHS,
    outcome_months: int = calendar.OUTCOME_MONTHS,
    dates=None,
) -> DataFrame:
    """Features and churn label per (snapshot, seller), NULL seller as one group.

    The snapshots are those of `start` to `end`, or the explicit `dates`.
    """
    spark = orders.sparkSession
    days = calendar.resolve_dates(start, end, dates)
    cal = calendar.snapshot_calendar(spark, None, None, observation_months, outcome_months, days)
    n = len(days)
    cells = cell_table(spark, None, None, observation_months, outcome_months, days)
    span = calendar.overall_span(None, None, observation_months, outcome_months, days)

    sold = cell_sales(orders, items, cells, span, status)
    swept = sweep(sweep_events(product_cells(sold)), n)

    revenue = F.when(F.col("priced_rows") > 0, F.col("price_total")).cast("double")
    panel = swept.join(
        F.broadcast(cal.select("snapshot_index", "snapshot_month")), "snapshot_index"
    ).select(
        "snapshot_month",
        "seller_id",
        "last_sale_at",
        revenue.alias("revenue"),
        F.col("orders").alias("order_count"),
        F.col("product_rows").alias("item_count"),
        F.col("products").alias("distinct_products"),
        features.churn_flag(F.col("seller_id"), F.col("active") > 0).alias("churned"),
    )
    return features.with_ratios(panel).select(*features.FEATURE_COLUMNS, "churned")


def seller_month_totals(
    orders: DataFrame, items: DataFrame, status: str = sales.DELIVERED
) -> DataFrame:
    """Delivered sales per seller and approval month, from pre-aggregated orders and items.

    Same result as `sales.seller_month_activity` over the raw order-item join,
    but copies are collapsed before the shuffle join and multiplied back as
    counts, so a hot group of repeated rows never becomes a hot join key.
    """
    o = (
        orders.where(sales.is_delivered(F.col("order_status"), status))
        .where(F.col("order_approved_at").isNotNull())
        .groupBy("order_id")
        .agg(F.max("order_approved_at").alias("ts"), F.count(F.lit(1)).alias("copies"))
    )
    i = item_groups(items).withColumnRenamed("order_id", "item_order_id")
    joined = o.join(i, o["order_id"] == i["item_order_id"], "left")
    rows_ = F.col("item_rows") * F.col("copies")
    return joined.groupBy("seller_id", F.date_format("ts", "yyyy-MM").alias("month")).agg(
        F.max("ts").alias("last_sale_at"),
        F.sum(F.col("price_total") * F.col("copies")).cast("double").alias("revenue"),
        F.coalesce(F.sum(rows_), F.lit(0)).alias("item_rows"),
        F.coalesce(F.sum(F.when(F.col("product_id").isNotNull(), rows_)), F.lit(0)).alias(
            "items_with_product"
        ),
        F.count_distinct("item_order_id").alias("orders"),
    )


def windowed_cells(
    orders: DataFrame,
    items: DataFrame,
    start,
    end,
    status: str = sales.DELIVERED,
    dates=None,
) -> tuple[DataFrame, DataFrame]:
    """Sales with their cells and snapshot ranges, and the calendar they refer to."""
    spark = orders.sparkSession
    days = calendar.resolve_dates(start, end, dates)
    cal = calendar.snapshot_calendar(spark, None, None, dates=days)
    cells = cell_table(spark, None, None, calendar.OBSERVATION_MONTHS, calendar.OUTCOME_MONTHS, days)
    span = calendar.overall_span(None, None, dates=days)
    return cell_sales(orders, items, cells, span, status), cal


def active_sellers(
    orders: DataFrame, items: DataFrame, start, end, status: str = sales.DELIVERED, dates=None
) -> DataFrame:
    """Per snapshot, the distinct known sellers with a sale in the outcome window.

    Sellers are first reduced to the distinct (seller, outcome range) pairs of
    their cells, and only those compact pairs are spread over the snapshots
    of their range.
    """
    sold, cal = windowed_cells(orders, items, start, end, status, dates)
    ranges = (
        sold.where(F.col("seller_id").isNotNull() & F.col("out_first").isNotNull())
        .select("seller_id", "out_first", "out_last")
        .distinct()
    )
    spread = ranges.select(
        "seller_id", F.explode(F.sequence("out_first", "out_last")).alias("snapshot_index")
    ).distinct()
    return spread.join(
        F.broadcast(cal.select("snapshot_index", "snapshot_month")), "snapshot_index"
    ).select("snapshot_month", "seller_id")
