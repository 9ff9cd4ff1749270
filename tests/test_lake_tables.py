"""The jobs on the given tables, against DuckDB and against each other."""

import os

import duckdb
import pytest

from helpers import rows
from sellerpulse.operators import features, reports, sales, windows
from sellerpulse.plans import abt as abt_plan
from sellerpulse.sources import lake, schemas

TABLES = ["market_orders", "order_items", "sellers"]


def duck_for(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_abt_matches_check_sql(spark, folder):
    o, i, s = abt_plan.read_inputs(spark, folder)
    got = abt_plan.build_abt(o, i, s).collect()
    want = duck_for(folder).execute(abt_plan.ABT_SQL).fetchall()
    assert len(got) > 0
    assert rows(got) == rows(want)


def test_window_and_sales_operators_match_check_sql(spark, folder):
    con = duck_for(folder)
    o, i = lake.read_orders(spark, folder), lake.read_items(spark, folder)
    from sellerpulse import jobs

    for job, sql in [
        (jobs.join_order_items, sales.JOIN_ORDER_ITEMS_SQL),
        (jobs.seller_month_activity, sales.SELLER_MONTH_ACTIVITY_SQL),
        (jobs.active_sellers, windows.ACTIVE_SELLERS_SQL),
        (jobs.outcome_window, windows.OUTCOME_WINDOW_SQL),
        (jobs.abt_summary, reports.ABT_SUMMARY_SQL),
        (jobs.feature_profile_by_month, reports.FEATURE_PROFILE_BY_MONTH_SQL),
    ]:
        assert rows(job(spark, folder).collect()) == rows(con.execute(sql).fetchall()), job.__name__


def test_one_run_equals_stacked_single_months(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    o, i, s = abt_plan.read_inputs(spark, folder)
    whole = abt_plan.build_abt(o, i, s, "2022-01-01", "2022-04-01")
    parts = [abt_plan.build_abt(o, i, s, d, d) for d in ("2022-01-01", "2022-02-01", "2022-03-01", "2022-04-01")]
    assert rows(whole.collect()) == rows(abt_plan.stack_snapshots(parts).collect())


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    o, i, s = abt_plan.read_inputs(spark, folder)
    base = abt_plan.build_abt(o, i, s).collect()
    shuffled = abt_plan.build_abt(o.repartition(13), i.repartition(5), s.repartition(3)).collect()
    assert rows(base) == rows(shuffled)


def test_abt_is_the_composition_of_its_parts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    o, i, s = abt_plan.read_inputs(spark, folder)
    from sellerpulse import jobs

    feats = jobs.seller_features(spark, folder)
    active = jobs.active_sellers(spark, folder)
    marked = features.join_future_activity(feats, active)
    label = marked.selectExpr(
        "snapshot_month", "seller_id",
        "CAST(CASE WHEN seller_id IS NOT NULL AND active_later THEN 0 ELSE 1 END AS INT) AS churned",
    )
    composed = features.join_seller_location(
        feats.join(label, ["snapshot_month", "seller_id"], "inner").where("seller_id IS NOT NULL")
        .unionByName(feats.join(label.where("seller_id IS NULL"), ["snapshot_month"], "inner")
                     .drop(label["seller_id"]).where(feats["seller_id"].isNull()), allowMissingColumns=False),
        s,
    ).select(*schemas.ABT_COLUMNS)
    assert rows(composed.collect()) == rows(abt_plan.build_abt(o, i, s).collect())


def test_plan_reads_each_fact_table_once_without_nested_loops_or_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    o, i, s = abt_plan.read_inputs(spark, folder)
    df = abt_plan.build_abt(o, i, s)
    df.collect()
    # The adaptive plan prints the final plan, then the initial one.
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("market_orders.parquet") == 1, plan
    assert plan.count("order_items.parquet") == 1, plan
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    scan = next(line for line in plan.splitlines() if "market_orders.parquet" in line)
    for pushed in (
        "EqualTo(order_status,delivered)",
        "GreaterThanOrEqual(order_approved_at,2021-01-01T00:00)",
        "LessThanOrEqual(order_approved_at,2023-09-01T00:00)",
    ):
        assert pushed in scan, scan
    assert "ReadSchema: struct<order_id:bigint,order_status:string,order_approved_at:timestamp_ntz>" in scan
