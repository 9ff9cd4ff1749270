"""Sketched distinct counts and approximate quantiles against exact values."""

import math
import os

import duckdb
import pytest

from sellerpulse.operators import approx
from sellerpulse.plans import abt as abt_plan


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return abt_plan.read_inputs(spark, os.path.join(data_dir, "sf0.01"))


@pytest.fixture(scope="module")
def exact_features(data_dir):
    con = duckdb.connect()
    for t in ("market_orders", "order_items", "sellers"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, 'sf0.01', t)}.parquet'")
    return {(r[0], r[1]): r for r in con.execute(abt_plan.SELLER_FEATURES_SQL).fetchall()}


def test_sketched_counts_are_close_and_small_ones_exact(inputs, exact_features):
    o, i, _ = inputs
    got = {(r[0], r[1]): r for r in approx.approx_seller_features(o, i, "2021-01-01", "2022-12-01").collect()}
    assert set(got) == set(exact_features)
    for key, r in got.items():
        e = exact_features[key]
        assert r["item_count"] == e[6] and r["last_sale_at"] == e[2]
        for have, want in ((r["order_count"], e[4]), (r["distinct_products"], e[7])):
            assert abs(have - want) <= 0.15 * want
            if want <= 1:
                assert have == want


def test_quantiles_are_actual_values_of_near_rank(spark, inputs):
    o, i, s = inputs
    abt = abt_plan.build_abt(o, i, s).persist()
    values = {}
    for r in abt.select("snapshot_month", "revenue").collect():
        if r[1] is not None:
            values.setdefault(r[0], []).append(r[1])
    for r in approx.approx_revenue_quantiles(abt).collect():
        vals = sorted(values[r["snapshot_month"]])
        assert r["n"] == len(vals)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p99", 0.99)):
            ranks = [k + 1 for k, v in enumerate(vals) if v == r[name]]
            assert ranks and min(abs(k - math.ceil(q * len(vals))) for k in ranks) <= 0.01 * len(vals) + 1
    abt.unpersist()
