"""Hot keys: one seller with a third of all items, large groups of copies.

The tables are made up for the test.
"""

import datetime as dt
import random
from decimal import Decimal

from helpers import rows
from sellerpulse.operators import features
from sellerpulse.plans import abt as abt_plan
from sellerpulse.sources import schemas


def skewed_tables(spark, n_orders=3000, seed=7):
    rnd = random.Random(seed)
    start = dt.datetime(2021, 1, 1)
    orders, items = [], []
    for oid in range(1, n_orders + 1):
        approved = start + dt.timedelta(days=rnd.randrange(0, 900), seconds=rnd.choice([0, 0, 3600, 45000]))
        status = rnd.choice(["delivered"] * 8 + ["canceled", "Delivered"])
        orders.append((oid, oid, status, None, approved, None, approved, approved))
        for line in range(1, rnd.randrange(0, 4) + 1):
            seller = 1 if rnd.random() < 1 / 3 else rnd.randrange(2, 60)
            product = rnd.randrange(1, 40) if rnd.random() > 0.05 else None
            price = Decimal(rnd.randrange(0, 50000)) / 100 if rnd.random() > 0.01 else None
            items.append((oid, line, product, seller, approved, price, Decimal("1.00")))
    hot_order = orders[10]
    orders += [hot_order] * 200
    hot_item = next(i for i in items if i[3] == 1)
    items += [hot_item] * 300
    sellers = [(s, 10000 + s, f"city {s}", "SP") for s in range(1, 60)] + [(1, 10001, "CITY 1", "sp")]
    return (
        spark.createDataFrame(orders, schemas.MARKET_ORDERS),
        spark.createDataFrame(items, schemas.ORDER_ITEMS),
        spark.createDataFrame(sellers, schemas.SELLERS),
    )


def test_hot_seller_and_copies(spark):
    o, i, s = skewed_tables(spark)
    fast = abt_plan.build_abt(o, i, s, "2021-01-01", "2022-12-01")
    direct = features.join_seller_location(
        abt_plan.labelled_panel_by_windows(o, i, "2021-01-01", "2022-12-01"), s
    ).select(*schemas.ABT_COLUMNS)
    got = fast.collect()
    assert len(got) > 0
    assert rows(got) == rows(direct.collect())
    hot = [r for r in got if r["seller_id"] == 1]
    assert len(hot) == 48
