"""Clean tables, seller service, cohorts and the data's own calendar, on made-up and given rows."""

import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import rows, ts
from sellerpulse import jobs
from sellerpulse.functions import calendar
from sellerpulse.operators import cleaning, cohorts, routes, service
from sellerpulse.sources import schemas

CHECKED = {
    "seller_service_features": service.SELLER_SERVICE_FEATURES_SQL,
    "seller_cohort_retention": cohorts.SELLER_COHORT_RETENTION_SQL,
    "snapshot_calendar": calendar.REACHED_SNAPSHOTS_SQL,
    "delivery_by_route": routes.DELIVERY_BY_ROUTE_SQL,
    "clean_sales": cleaning.CLEAN_SALES_SQL,
    "clean_sellers": cleaning.CLEAN_SELLERS_SQL,
}


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_sql(spark, data_dir, folder, name):
    lake = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for table in schemas.TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{lake}/{table}.parquet'")
    found = getattr(jobs, name)(spark, lake)
    query = con.execute(CHECKED[name])
    assert found.columns == [c[0] for c in query.description]
    assert rows(found.collect()) == rows(query.fetchall())


def order(order_id, customer, approved, arrived=None, promised="2021-12-01 00:00:00", status="delivered"):
    time = lambda text: text and ts(text)
    return (order_id, customer, status, None, time(approved), time(arrived), ts(promised), ts("2023-01-01 00:00:00"))


def item(order_id, number, seller, freight="1.00", product=1, price="5.00"):
    return (order_id, number, product, seller, ts("2021-01-01 00:00:00"), price and Decimal(price), Decimal(freight))


def table(spark, data, schema):
    return spark.createDataFrame(data, schema)


def test_buyers_who_come_back(spark):
    """Made-up orders of two people with seller 7; windows open on the first of January to August 2021."""
    orders = [
        order(1, 11, "2021-02-10 00:00:00", "2021-02-12 12:00:00", "2021-02-12 00:00:00"),
        order(2, 12, "2021-07-20 00:00:00", "2021-07-21 00:00:00", "2021-07-20 00:00:00"),
        order(3, 13, "2021-07-25 00:00:00"),
        order(4, 99, "2021-07-26 00:00:00"),
    ]
    people = [(11, 1, 0, None, None), (12, 1, 0, None, None), (13, 2, 0, None, None)]
    items = [item(1, 1, 7), item(1, 1, 7), item(1, 2, 7, "0.50"), item(2, 1, 7), item(3, 1, 7), item(4, 1, 7), item(4, 2, None)]
    found = service.seller_service_features(
        table(spark, orders + orders[:2], schemas.MARKET_ORDERS),
        table(spark, items, schemas.ORDER_ITEMS),
        table(spark, people, schemas.BUYERS),
        "2021-01-01",
        "2021-08-01",
    )
    assert {r.snapshot_month: tuple(r)[2:] for r in found.collect()} == {
        "2021-01": (1, 0, 2.5, 1.5, 1, 0),
        "2021-02": (4, 1, 1.75, 4.5, 2, 1),
        **{f"2021-0{m}": (3, 1, 1.0, 3.0, 2, 0) for m in range(3, 8)},
    }


def test_more_copies_change_no_clean_sale(spark, scratch):
    orders = [order(1, 1, "2021-01-05 00:00:00", status=" Delivered\t"), order(2, 2, None, status=" 　"), order(3, 3, None, status="entregue")]
    items = [item(1, 1, 7), item(1, 2, None, product=None), item(2, 1, 7, product=None), item(3, 1, 7, price=None), item(9, 1, None)]
    found = []
    for copies in (1, 4):
        written = cleaning.clean_sales(
            table(spark, orders * copies, schemas.MARKET_ORDERS),
            table(spark, items * copies, schemas.ORDER_ITEMS),
            f"{scratch}/{copies}",
        )
        found.append((rows(written.clean(spark).collect()), rows(written.quarantine(spark).collect())))
    assert found[0] == found[1]
    (clean,) = written.clean(spark).collect()
    assert (clean.order_id, clean.order_status) == (1, "delivered")
    problems = {(r.order_id, r.order_item_id): (r.order_status, r.problem) for r in written.quarantine(spark).collect()}
    assert problems == {
        (1, 2): ("delivered", "no_seller"),
        (2, 1): (None, "no_product"),
        (3, 1): ("entregue", "no_price"),
        (9, 1): (None, "no_order"),
    }


def test_spelling_is_no_conflict(spark):
    """Made-up register rows: one place in several spellings, a true conflict, and missing values."""
    register = [
        (1, 100, "São  Paulo ", "sp"),
        (1, 100, "SAO PAULO", " SP"),
        (1, None, "São Paulo", None),
        (2, 200, "Łódź", "X"),
        (2, 201, "lodz", "x"),
        (3, None, "  ", ""),
    ]
    found = cleaning.clean_sellers(table(spark, register + register[:1], schemas.SELLERS)).collect()
    assert sorted(map(tuple, found)) == [
        (1, 100, "sao paulo", "SP", 0, 4),
        (2, None, None, "X", 2, 2),
        (3, None, None, None, 0, 1),
    ]


def test_sellers_who_pause_and_return(spark):
    sold = [(1, "2021-01-31 23:00:00"), (2, "2021-04-01 00:00:00"), (3, "2021-01-02 00:00:00"), (4, "2021-03-09 00:00:00")]
    orders = [order(i, i, day) for i, day in sold] + [order(5, 5, "2021-09-01 00:00:00", status="canceled"), order(6, 6, None)]
    items = [item(1, 1, 7), item(2, 1, 7), item(3, 1, 8), item(4, 1, 9), item(4, 2, 9), item(5, 1, 9), item(6, 1, 9), item(1, 2, None)]
    found = cohorts.seller_cohort_retention(table(spark, orders, schemas.MARKET_ORDERS), table(spark, items * 2, schemas.ORDER_ITEMS))
    assert sorted(map(tuple, found.collect())) == [
        ("2021-01", 0, 2, 2, 1.0),
        ("2021-01", 1, 2, 0, 0.0),
        ("2021-01", 2, 2, 0, 0.0),
        ("2021-01", 3, 2, 1, 0.5),
        ("2021-03", 0, 1, 1, 1.0),
        ("2021-03", 1, 1, 0, 0.0),
    ]


@pytest.mark.parametrize(
    ("start", "latest", "months", "closed"),
    [
        ("2021-08-31", "2022-05-31 00:00:00", 10, 0),
        ("2021-08-31", "2022-05-31 00:00:01", 10, 1),
        ("2021-01-01", "2021-01-01 00:00:00", 1, 0),
        ("2021-01-02", "2021-01-01 00:00:00", 0, 0),
        ("2021-01-01", "9999-01-01 00:00:00", 7978 * 12 + 1, 7977 * 12 + 3),
        ("2021-01-01", None, 0, 0),
    ],
)
def test_calendar_ends_with_the_data(spark, start, latest, months, closed):
    df = spark.createDataFrame([(latest and ts(latest),)], "latest timestamp_ntz")
    found = calendar.reached_snapshots(df, start)
    assert found.agg(F.count("*"), F.count_if("closed")).first()[:] == (months, closed)
    if start == "2021-08-31":
        first = found.orderBy("snapshot_month").first()
        assert (first.observation_end, first.outcome_end) == (ts("2022-02-28 00:00:00"), ts("2022-05-31 00:00:00"))
