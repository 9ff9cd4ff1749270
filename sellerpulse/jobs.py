"""Ready-to-run jobs over a lake folder holding the marketplace tables.

Each job takes a Spark session and the folder that holds `market_orders`,
`order_items` and `sellers` (one Parquet table each), runs over the whole
tables for the standard range of snapshots (2021-01-01 to 2022-12-01) and
returns its result as a DataFrame. Jobs that write tables write them to a
fresh folder below the cluster's shared folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse.functions import calendar
from sellerpulse.operators import (
    approx,
    cleaning,
    cohorts,
    evaluation,
    features,
    reports,
    rollup,
    routes,
    sales,
    service,
    splits,
    tree,
    windows,
)
from sellerpulse.plans import abt as abt_plan
from sellerpulse.plans import forecasting, scoring, tuning
from sellerpulse.session import new_run_folder
from sellerpulse.sources import lake as lake_io
from sellerpulse.sources import schemas, tables

START = abt_plan.DEFAULT_START
END = abt_plan.DEFAULT_END
SLICE_SNAPSHOT = "2022-01-01"


def _inputs(spark: SparkSession, lake: str):
    return abt_plan.read_inputs(spark, lake)


def _abt(spark: SparkSession, lake: str, start: str = START, end: str = END) -> DataFrame:
    orders, items, sellers = _inputs(spark, lake)
    return abt_plan.build_abt(orders, items, sellers, start, end)


def _stored_abt(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """The ABT written to a table of this run and read back, for jobs that read it many times."""
    path = new_run_folder(spark, name) + "/abt"
    return abt_plan.build_and_append(spark, lake, path, START, END)


def _sales(spark: SparkSession, lake: str) -> DataFrame:
    orders = lake_io.read_orders(spark, lake)
    items = lake_io.read_items(spark, lake)
    return sales.join_order_items(orders, items)


def _windowed(spark: SparkSession, lake: str) -> DataFrame:
    orders = lake_io.read_orders(spark, lake)
    items = lake_io.read_items(spark, lake)
    span = calendar.overall_span(START, END)
    sold = sales.join_order_items(orders, items, span=span)
    return windows.join_snapshot_windows(sold, calendar.calendar_months(spark, START, END))


def _panel(spark: SparkSession, lake: str, start: str = START, end: str = END) -> DataFrame:
    orders = lake_io.read_orders(spark, lake)
    items = lake_io.read_items(spark, lake)
    return abt_plan.labelled_panel(orders, items, start, end)


# --- sales, windows and features -------------------------------------------


def filter_status(spark: SparkSession, lake: str) -> DataFrame:
    return sales.filter_status(lake_io.read_orders(spark, lake))


def join_order_items(spark: SparkSession, lake: str) -> DataFrame:
    return _sales(spark, lake)


def observation_window(spark: SparkSession, lake: str) -> DataFrame:
    delivered = sales.filter_status(lake_io.read_orders(spark, lake))
    return windows.observation_window(delivered, calendar.calendar_months(spark, START, END))


def outcome_window(spark: SparkSession, lake: str) -> DataFrame:
    delivered = sales.filter_status(lake_io.read_orders(spark, lake))
    return windows.outcome_window(delivered, calendar.calendar_months(spark, START, END))


def join_snapshot_windows(spark: SparkSession, lake: str) -> DataFrame:
    return _windowed(spark, lake).select(
        "snapshot_month",
        "order_id",
        "item_order_id",
        "seller_id",
        "product_id",
        "price",
        "in_observation",
        "in_outcome",
    )


def seller_month_activity(spark: SparkSession, lake: str) -> DataFrame:
    orders = lake_io.read_orders(spark, lake)
    items = lake_io.read_items(spark, lake)
    return rollup.seller_month_totals(orders, items)


def seller_features(spark: SparkSession, lake: str) -> DataFrame:
    return _panel(spark, lake).select(*features.FEATURE_COLUMNS)


def active_sellers(spark: SparkSession, lake: str) -> DataFrame:
    orders = lake_io.read_orders(spark, lake)
    items = lake_io.read_items(spark, lake)
    return rollup.active_sellers(orders, items, START, END)


def join_future_activity(spark: SparkSession, lake: str) -> DataFrame:
    """Each seller of each snapshot, and whether it sells later: that is, has not churned."""
    panel = _panel(spark, lake)
    return panel.select("snapshot_month", "seller_id", (F.col("churned") == 0).alias("active_later"))


def churn_label(spark: SparkSession, lake: str) -> DataFrame:
    return features.churn_label(_panel(spark, lake))


def join_seller_location(spark: SparkSession, lake: str) -> DataFrame:
    located = features.join_seller_location(
        seller_features(spark, lake), lake_io.read_sellers(spark, lake)
    )
    return located.select("snapshot_month", "seller_id", "seller_city", "seller_state")


def churn_slice_entry(spark: SparkSession, lake: str) -> DataFrame:
    """Sellers who sold in the six months from 2022-01-01, flagged if they then sold nothing."""
    return _panel(spark, lake, SLICE_SNAPSHOT, SLICE_SNAPSHOT).select("seller_id", "churned")


def seller_service_features(spark: SparkSession, lake: str) -> DataFrame:
    """Late deliveries, delivery time, freight, buyers and repeat buyers per snapshot and seller."""
    orders, items = lake_io.read_orders(spark, lake), lake_io.read_items(spark, lake)
    return service.seller_service_features(orders, items, lake_io.read_buyers(spark, lake), START, END)


def delivery_by_route(spark: SparkSession, lake: str) -> DataFrame:
    """How fast, late and costly deliveries are between each two states."""
    orders, items = lake_io.read_orders(spark, lake), lake_io.read_items(spark, lake)
    return routes.delivery_by_route(
        routes.delivered_trips(orders, items, lake_io.read_sellers(spark, lake), lake_io.read_buyers(spark, lake))
    )


def seller_cohort_retention(spark: SparkSession, lake: str) -> DataFrame:
    """The share of each month's new sellers that still sells in every later month."""
    return cohorts.seller_cohort_retention(lake_io.read_orders(spark, lake), lake_io.read_items(spark, lake))


def snapshot_calendar(spark: SparkSession, lake: str) -> DataFrame:
    """Every snapshot that the order data reaches, and whether its outcome is known."""
    delivered = sales.filter_status(lake_io.read_orders(spark, lake))
    return calendar.reached_snapshots(delivered.agg(F.max("order_approved_at").alias("latest")), START)


# --- clean tables -------------------------------------------------------------


def clean_sales(spark: SparkSession, lake: str) -> DataFrame:
    """Write usable sales and set-aside ones to a table each; return both together."""
    folder = new_run_folder(spark, "clean_sales") + "/sales"
    written = cleaning.clean_sales(lake_io.read_orders(spark, lake), lake_io.read_items(spark, lake), folder)
    return written.clean(spark).unionByName(written.quarantine(spark), allowMissingColumns=True)


def clean_sellers(spark: SparkSession, lake: str) -> DataFrame:
    """The seller register with each seller once and contradictions marked."""
    return cleaning.clean_sellers(lake_io.read_sellers(spark, lake))


# --- the ABT and its reports -------------------------------------------------


def build_abt(spark: SparkSession, lake: str) -> DataFrame:
    """Build the ABT and append it to a new table partitioned by month; return its rows."""
    path = new_run_folder(spark, "build_abt") + "/abt"
    return abt_plan.build_and_append(spark, lake, path, START, END)


def abt_closed_snapshots(spark: SparkSession, lake: str) -> DataFrame:
    """The ABT of every snapshot from 2021-01 whose outcome window the data has closed."""
    orders, items, sellers = _inputs(spark, lake)
    return abt_plan.build_closed_abt(orders, items, sellers, START)


def stack_snapshots(spark: SparkSession, lake: str) -> DataFrame:
    orders, items, sellers = _inputs(spark, lake)
    parts = [
        abt_plan.build_abt(orders, items, sellers, d, d)
        for d in ("2022-01-01", "2022-02-01", "2022-03-01")
    ]
    return abt_plan.stack_snapshots(parts)


def abt_summary(spark: SparkSession, lake: str) -> DataFrame:
    return reports.abt_summary(_abt(spark, lake))


def churn_rate_by_month(spark: SparkSession, lake: str) -> DataFrame:
    return reports.churn_rate_by_month(_abt(spark, lake))


def churn_rate_by_state(spark: SparkSession, lake: str) -> DataFrame:
    return reports.churn_rate_by_state(_abt(spark, lake))


def feature_profile_by_month(spark: SparkSession, lake: str) -> DataFrame:
    return reports.feature_profile_by_month(_abt(spark, lake))


def seller_churn_history(spark: SparkSession, lake: str) -> DataFrame:
    return reports.seller_churn_history(churn_label(spark, lake))


def seller_feature_trend(spark: SparkSession, lake: str) -> DataFrame:
    return reports.seller_feature_trend(_panel(spark, lake))


def preview(spark: SparkSession, lake: str) -> DataFrame:
    return reports.preview(_abt(spark, lake))


def max_snapshot(spark: SparkSession, lake: str) -> DataFrame:
    return reports.max_snapshot(_abt(spark, lake))


def latest_snapshot(spark: SparkSession, lake: str) -> DataFrame:
    return splits.latest_snapshot(_stored_abt(spark, lake, "latest_snapshot"))


def earlier_snapshots(spark: SparkSession, lake: str) -> DataFrame:
    return splits.earlier_snapshots(_stored_abt(spark, lake, "earlier_snapshots"))


def exclude_columns(spark: SparkSession, lake: str) -> DataFrame:
    cols = _abt(spark, lake).columns
    return spark.createDataFrame(tree.feature_positions(cols), "feature string, position int")


def features_by_type(spark: SparkSession, lake: str) -> DataFrame:
    schema = _abt(spark, lake).schema
    kinds = tree.features_by_type(schema, scoring.DIAGNOSE_EXCLUDE)
    return spark.createDataFrame(kinds, "feature string, kind string")


def approx_seller_features(spark: SparkSession, lake: str) -> DataFrame:
    orders = lake_io.read_orders(spark, lake)
    items = lake_io.read_items(spark, lake)
    return approx.approx_seller_features(orders, items, START, END)


def approx_active_sellers(spark: SparkSession, lake: str) -> DataFrame:
    orders = lake_io.read_orders(spark, lake)
    items = lake_io.read_items(spark, lake)
    return approx.approx_active_sellers(orders, items, START, END)


def approx_revenue_quantiles(spark: SparkSession, lake: str) -> DataFrame:
    return approx.approx_revenue_quantiles(_abt(spark, lake))


# --- stored tables -------------------------------------------------------------


def table_scan(spark: SparkSession, lake: str) -> DataFrame:
    """Write the ABT table, then read it back whole."""
    path = new_run_folder(spark, "table_scan") + "/abt"
    abt_plan.append_abt(_abt(spark, lake), path)
    return tables.table_scan(spark, path)


def sink_append(spark: SparkSession, lake: str) -> DataFrame:
    """Append the 2022-01 snapshot twice to a new table and return the table's rows."""
    path = new_run_folder(spark, "sink_append") + "/abt"
    rows = _abt(spark, lake, SLICE_SNAPSHOT, SLICE_SNAPSHOT)
    built = new_run_folder(spark, "sink_append") + "/abt"
    abt_plan.append_abt(rows, built)
    for _ in range(2):
        abt_plan.append_abt(tables.table_scan(spark, built), path)
    return tables.table_scan(spark, path)


def rebuild_abt_months(spark: SparkSession, lake: str) -> DataFrame:
    """Fill an ABT table for the whole range, re-run 2022-06 to 2022-09 in place, return it."""
    path = new_run_folder(spark, "rebuild_abt_months") + "/abt"
    orders, items, sellers = _inputs(spark, lake)
    abt_plan.append_abt(abt_plan.build_abt(orders, items, sellers, START, END), path)
    abt_plan.rebuild_months(orders, items, sellers, path, "2022-06-01", "2022-09-01")
    return tables.table_scan(spark, path)


# --- model -----------------------------------------------------------------------


def _score_run(spark: SparkSession, lake: str, name: str) -> scoring.ScoreRun:
    folder = new_run_folder(spark, name)
    abt = abt_plan.build_and_append(spark, lake, folder + "/abt", START, END)
    return scoring.score_churn(abt, folder, score_table=folder + "/churn_scores")


def score_churn(spark: SparkSession, lake: str) -> DataFrame:
    """Split, fit, evaluate and score every ABT row; also writes the score table."""
    return _score_run(spark, lake, "score_churn").scores()


def sink_replace(spark: SparkSession, lake: str) -> DataFrame:
    """Write the score table, write it again in replace mode, return what it holds."""
    run = _score_run(spark, lake, "sink_replace")
    path = new_run_folder(spark, "sink_replace") + "/churn_scores"
    rows = run.scored.select(*schemas.SCORES.fieldNames())
    tables.sink_replace(rows, path)
    tables.sink_replace(rows, path)
    return spark.read.schema(schemas.SCORES).parquet(path)


def accuracy_by_split(spark: SparkSession, lake: str) -> DataFrame:
    return _score_run(spark, lake, "accuracy_by_split").accuracy


def top_features(spark: SparkSession, lake: str) -> DataFrame:
    return _score_run(spark, lake, "top_features").top_features


def churn_score_calibration(spark: SparkSession, lake: str) -> DataFrame:
    return reports.churn_score_calibration(_score_run(spark, lake, "churn_score_calibration").scored)


def top_churn_risk_sellers(spark: SparkSession, lake: str) -> DataFrame:
    run = _score_run(spark, lake, "top_churn_risk_sellers")
    month = abt_plan.max_month(run.scored)
    return reports.top_churn_risk_sellers(run.scored, month)


def train_test_split(spark: SparkSession, lake: str) -> DataFrame:
    abt = _stored_abt(spark, lake, "train_test_split")
    dev = splits.earlier_snapshots(abt)
    return splits.train_test_split(dev).select("snapshot_month", "seller_id", "churned", "split")


def feature_matrix(spark: SparkSession, lake: str) -> DataFrame:
    return tree.feature_matrix(_abt(spark, lake))


def fit_tree_bounded(spark: SparkSession, lake: str) -> DataFrame:
    """Leaves of a depth-10 tree fitted on every ABT row."""
    abt = _stored_abt(spark, lake, "fit_tree_bounded")
    model = tree.fit_tree(abt, schemas.FEATURES, max_depth=scoring.DIAGNOSE_DEPTH)
    return tree.describe_leaves(model, abt)


def fit_tree_full(spark: SparkSession, lake: str) -> DataFrame:
    """Leaves of the unlimited-depth tree of `score_churn`, described over its training rows."""
    run = _score_run(spark, lake, "fit_tree_full")
    return tree.describe_leaves(run.model, run.train)


def forecast_churn(spark: SparkSession, lake: str) -> DataFrame:
    """Learn from snapshots whose outcome is known, store the tree, and score today's sellers with it."""
    orders, items = lake_io.read_orders(spark, lake), lake_io.read_items(spark, lake)
    folder = new_run_folder(spark, "forecast_churn") + "/tree"
    forecasting.train_forecast(orders, items, folder, START)
    return forecasting.forecast_churn(spark, orders, items, folder, START)


def explain_churn_scores(spark: SparkSession, lake: str) -> DataFrame:
    """What each feature adds to the churn score of each of today's sellers."""
    orders, items = lake_io.read_orders(spark, lake), lake_io.read_items(spark, lake)
    fitted = forecasting.train_forecast(orders, items, new_run_folder(spark, "explain_churn") + "/tree", START)
    return forecasting.explain_churn(fitted, forecasting.newest_snapshot(orders, items, START))


def tune_churn_tree(spark: SparkSession, lake: str) -> DataFrame:
    """Compare depth limits by cross-validation over sellers; also stores the chosen tree and its check."""
    work = new_run_folder(spark, "tune_churn_tree")
    return tuning.tune_churn_tree(_stored_abt(spark, lake, "tune_churn_tree"), work).candidates


def predict_probability(spark: SparkSession, lake: str) -> DataFrame:
    """Churn and stay score of every ABT row from the unlimited-depth tree."""
    run = _score_run(spark, lake, "predict_probability")
    return run.scored.select(
        "snapshot_month",
        "seller_id",
        "churn_score",
        (F.lit(1.0) - F.col("churn_score")).alias("stay_score"),
    )


def predict_class(spark: SparkSession, lake: str) -> DataFrame:
    """Majority class of each ABT row's leaf (a tie gives 0), with its churn score."""
    run = _score_run(spark, lake, "predict_class")
    return run.scored.select("snapshot_month", "seller_id", "churn_score", "predicted")


def feature_importances(spark: SparkSession, lake: str) -> DataFrame:
    """Normalised impurity decrease per feature in the depth-10 tree."""
    abt = _stored_abt(spark, lake, "feature_importances")
    model = tree.fit_tree(abt, schemas.FEATURES, max_depth=scoring.DIAGNOSE_DEPTH)
    return tree.importance_frame(spark, model)


def confusion_matrix(spark: SparkSession, lake: str) -> DataFrame:
    """Confusion matrix of a fixed rule: predict churn when a seller had at most one order."""
    rule = _abt(spark, lake).select(
        F.col("churned").alias("actual"),
        (F.col("order_count") <= 1).cast("int").alias("predicted"),
    )
    return evaluation.confusion_matrix(rule, "actual", "predicted")


def diagnose_tree(spark: SparkSession, lake: str) -> DataFrame:
    """Confusion matrix of a depth-10 tree fitted on every ABT row; writes no table.

    The ABT is kept in memory for the job's few passes; lost blocks are
    recomputed from the tables.
    """
    abt = _abt(spark, lake).persist()
    try:
        confusion = scoring.diagnose_tree(abt).confusion
        return spark.createDataFrame(confusion.collect(), confusion.schema)
    finally:
        abt.unpersist()
