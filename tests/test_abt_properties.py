"""Random small tables: the roll-up plan always equals the direct plan.

Approvals are drawn around window bounds (exact midnights of month starts,
one second either side, month ends), with NULLs, copies and items without
orders. The tables are made up for the test.
"""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import rows
from sellerpulse.functions import calendar
from sellerpulse.operators import features
from sellerpulse.plans import abt as abt_plan
from sellerpulse.sources import schemas

BASE = dt.datetime(2021, 1, 1)


@st.composite
def instants(draw):
    month = draw(st.integers(0, 14))
    day = calendar.add_months(BASE, month)
    kind = draw(st.sampled_from(["start", "before", "after", "mid", "end"]))
    if kind == "start":
        return day
    if kind == "before":
        return day - dt.timedelta(seconds=1)
    if kind == "after":
        return day + dt.timedelta(seconds=1)
    if kind == "end":
        return calendar.add_months(day, 1) - dt.timedelta(days=1)
    return day + dt.timedelta(days=draw(st.integers(1, 27)), hours=draw(st.integers(0, 23)))


@st.composite
def tables(draw):
    n_orders = draw(st.integers(1, 25))
    orders = []
    for oid in range(1, n_orders + 1):
        status = draw(st.sampled_from(["delivered", "delivered", "delivered", "canceled", "Delivered", None]))
        approved = draw(st.one_of(st.none(), instants()))
        row = (oid, oid, status, None, approved, None, BASE, BASE)
        orders += [row] * draw(st.integers(1, 2))
    items = []
    for _ in range(draw(st.integers(0, 40))):
        oid = draw(st.integers(1, n_orders + 2))
        seller = draw(st.one_of(st.none(), st.integers(1, 4)))
        product = draw(st.one_of(st.none(), st.integers(1, 5)))
        price = draw(st.one_of(st.none(), st.integers(0, 9999).map(lambda c: Decimal(c) / 100)))
        row = (oid, 1, product, seller, BASE, price, Decimal("0.00"))
        items += [row] * draw(st.integers(1, 2))
    sellers = [(s, 1000 + s, f"c{s}", "ST") for s in range(1, 4)] + [(2, 1002, "C2", "st")]
    start = draw(st.sampled_from(["2021-01-01", "2021-01-31", "2021-02-15", "2021-03-01"]))
    months = draw(st.integers(0, 5))
    end = calendar.add_months(calendar.parse_date(start), months).isoformat()
    return orders, items, sellers, start, end


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(tables())
def test_rollup_equals_direct_plan(spark, data):
    orders, items, sellers, start, end = data
    o = spark.createDataFrame(orders, schemas.MARKET_ORDERS)
    i = spark.createDataFrame(items, schemas.ORDER_ITEMS)
    s = spark.createDataFrame(sellers, schemas.SELLERS)
    fast = abt_plan.build_abt(o, i, s, start, end)
    direct = features.join_seller_location(
        abt_plan.labelled_panel_by_windows(o, i, start, end), s
    ).select(*schemas.ABT_COLUMNS)
    assert rows(fast.collect()) == rows(direct.collect())
