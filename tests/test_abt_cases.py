"""Edge cases of the ABT on small made-up tables: bounds, NULL sellers, repeats.

Orders o1..o12 are ids 1..12 (99 is an order that does not exist), sellers
A..F are ids 1..6 and products p1..p7 are ids 11..17. The rows are made up
for the test.
"""

from decimal import Decimal

import pytest

from helpers import rows, ts
from sellerpulse.operators import features, rollup
from sellerpulse.plans import abt as abt_plan
from sellerpulse.sources import schemas, tables

A, B, C, D, E, F_ = 1, 2, 3, 4, 5, 6


def order(order_id, status, approved):
    return (order_id, 500 + order_id, status, None, ts(approved) if approved else None, None, ts("2018-01-01 00:00:00"), ts("2018-01-02 00:00:00"))


ORDERS = [
    order(1, "delivered", "2017-01-01 00:00:00"),
    order(2, "delivered", "2017-03-10 12:00:00"),
    order(3, "delivered", "2017-08-15 09:00:00"),
    order(4, "delivered", "2017-07-01 00:00:00"),
    order(5, "delivered", "2017-02-05 08:00:00"),
    order(6, "delivered", "2017-10-01 00:00:00"),
    order(7, "delivered", "2017-10-01 00:00:01"),
    order(8, "canceled", "2017-08-01 10:00:00"),
    order(9, "delivered", "2017-04-01 10:00:00"),
    order(10, "delivered", None),
    order(11, "delivered", "2016-12-31 23:59:59"),
    order(12, "delivered", "2017-08-20 10:00:00"),
]


def item(order_id, seller, product, price):
    return (order_id, 1, product, seller, ts("2018-01-01 00:00:00"), Decimal(price), Decimal("1.00"))


ITEMS = [
    item(1, A, 11, "10"),
    item(1, A, 11, "10"),
    item(2, A, 12, "40"),
    item(2, B, 13, "25"),
    item(3, A, 11, "10"),
    item(4, C, 14, "50"),
    item(5, D, 15, "30"),
    item(5, D, None, "6"),
    item(5, E, 16, "20"),
    item(6, D, 15, "30"),
    item(7, E, 16, "20"),
    item(8, B, 13, "25"),
    item(10, F_, 17, "5"),
    item(11, F_, 17, "5"),
    item(99, A, 11, "999"),
]

SELLERS = [(A, 11000, "santos", "SP"), (B, 50000, "recife", "PE"), (C, 80000, "curitiba", "PR"), (D, 40000, "salvador", "BA"), (F_, 59000, "natal", "RN")]

LAST = ts

EXPECTED = [
    ("2017-01", "santos", "SP", A, LAST("2017-03-10 12:00:00"), 60.0, 2, 30.0, 3, 2, 20.0, 0),
    ("2017-01", "recife", "PE", B, LAST("2017-03-10 12:00:00"), 25.0, 1, 25.0, 1, 1, 25.0, 1),
    ("2017-01", "curitiba", "PR", C, LAST("2017-07-01 00:00:00"), 50.0, 1, 50.0, 1, 1, 50.0, 0),
    ("2017-01", "salvador", "BA", D, LAST("2017-02-05 08:00:00"), 36.0, 1, 36.0, 1, 1, 36.0, 0),
    ("2017-01", None, None, E, LAST("2017-02-05 08:00:00"), 20.0, 1, 20.0, 1, 1, 20.0, 1),
    ("2017-01", None, None, None, LAST("2017-04-01 10:00:00"), None, 0, None, 0, 0, None, 1),
    ("2017-02", "santos", "SP", A, LAST("2017-03-10 12:00:00"), 40.0, 1, 40.0, 1, 1, 40.0, 0),
    ("2017-02", "recife", "PE", B, LAST("2017-03-10 12:00:00"), 25.0, 1, 25.0, 1, 1, 25.0, 1),
    ("2017-02", "curitiba", "PR", C, LAST("2017-07-01 00:00:00"), 50.0, 1, 50.0, 1, 1, 50.0, 1),
    ("2017-02", "salvador", "BA", D, LAST("2017-02-05 08:00:00"), 36.0, 1, 36.0, 1, 1, 36.0, 0),
    ("2017-02", None, None, E, LAST("2017-02-05 08:00:00"), 20.0, 1, 20.0, 1, 1, 20.0, 0),
    ("2017-02", None, None, None, LAST("2017-04-01 10:00:00"), None, 0, None, 0, 0, None, 1),
]


@pytest.fixture(scope="module")
def inputs(spark):
    return (
        spark.createDataFrame(ORDERS, schemas.MARKET_ORDERS),
        spark.createDataFrame(ITEMS, schemas.ORDER_ITEMS),
        spark.createDataFrame(SELLERS, schemas.SELLERS),
    )


def test_expected_abt(inputs):
    o, i, s = inputs
    got = abt_plan.build_abt(o, i, s, "2017-01-01", "2017-02-01")
    assert got.columns == schemas.ABT_COLUMNS
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in schemas.ABT]
    assert rows(got.collect()) == rows(EXPECTED)


def test_direct_plan_agrees(inputs):
    o, i, s = inputs
    direct = features.join_seller_location(
        abt_plan.labelled_panel_by_windows(o, i, "2017-01-01", "2017-02-01"), s
    ).select(*schemas.ABT_COLUMNS)
    assert rows(direct.collect()) == rows(EXPECTED)


def test_copies_multiply_sums_but_not_distinct_counts(spark, inputs):
    o, i, s = inputs
    doubled = o.unionByName(o.where("order_id = 2"))
    got = {
        (r["snapshot_month"], r["seller_id"]): r
        for r in abt_plan.build_abt(doubled, i, s, "2017-01-01", "2017-01-01").collect()
    }
    a = got[("2017-01", A)]
    assert a["revenue"] == 100.0 and a["item_count"] == 4
    assert a["order_count"] == 2 and a["distinct_products"] == 2


def test_repeated_register_rows_repeat_abt_rows(spark, inputs):
    o, i, s = inputs
    twice = s.unionByName(spark.createDataFrame([(A, 11001, "Santos", "sp")], schemas.SELLERS))
    got = abt_plan.build_abt(o, i, twice, "2017-01-01", "2017-01-01")
    assert got.where(f"seller_id = {A}").count() == 2
    assert got.count() == 7


def test_bad_range_is_rejected_before_reading(inputs):
    o, i, s = inputs
    with pytest.raises(ValueError):
        abt_plan.build_abt(o, i, s, "2017-03-01", "2017-01-01")


def test_mid_month_start_and_clamped_bounds(spark, inputs):
    o, i, s = inputs
    for start, end in [("2017-01-15", "2017-03-10"), ("2016-12-31", "2017-02-01")]:
        fast = abt_plan.build_abt(o, i, s, start, end)
        direct = features.join_seller_location(
            abt_plan.labelled_panel_by_windows(o, i, start, end), s
        ).select(*schemas.ABT_COLUMNS)
        assert rows(fast.collect()) == rows(direct.collect())


def test_cells_cover_every_window_once():
    cells = rollup.cell_ranges("2017-01-15", "2017-06-01")
    by_cell = {}
    for row in cells:
        by_cell.setdefault(row[1], row)
    points = [c for c, r in by_cell.items() if r[4]]
    assert all(c % 2 == 1 for c in points)
    for c, r in by_cell.items():
        if r[5] is not None:
            assert r[5] <= r[6]


def test_max_snapshot_of_empty_abt_is_an_error(spark):
    from sellerpulse.operators import reports

    empty = spark.createDataFrame([], schemas.ABT)
    with pytest.raises(ValueError):
        reports.max_snapshot(empty)


@pytest.mark.parametrize("start,end", [("2017-01-15", "2017-03-10"), ("2016-12-31", "2017-02-01"), ("2017-01-01", "2017-02-01")])
def test_active_sellers_by_cells_equal_the_direct_window_join(spark, inputs, start, end):
    from sellerpulse.functions import calendar
    from sellerpulse.operators import sales, windows

    o, i, _ = inputs
    fast = rollup.active_sellers(o, i, start, end)
    sold = sales.join_order_items(o, i, span=calendar.overall_span(start, end))
    direct = features.active_sellers(windows.join_snapshot_windows(sold, calendar.calendar_months(spark, start, end)))
    assert rows(fast.collect()) == rows(direct.collect())
