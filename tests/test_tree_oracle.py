"""A depth-1 tree on the given tables against an exhaustive search over thresholds."""

import os

import pytest

from sellerpulse.operators import tree
from sellerpulse.plans import abt as abt_plan

COUNTS = ["order_count", "item_count", "distinct_products"]


def best_split(rows):
    """Largest impurity decrease over every midpoint threshold of every feature."""
    n = len(rows)
    total = sum(r[-1] for r in rows)

    def impurity(count, churned):
        p = churned / count
        return p * (1 - p)

    parent = impurity(n, total)
    best = (0.0, None)
    for f in range(len(COUNTS)):
        values = sorted({r[f] for r in rows})
        for lo, hi in zip(values, values[1:]):
            t = (lo + hi) / 2
            left = [r for r in rows if r[f] <= t]
            nl, cl = len(left), sum(r[-1] for r in left)
            nr, cr = n - nl, total - cl
            gain = parent - (nl / n) * impurity(nl, cl) - (nr / n) * impurity(nr, cr)
            if gain > best[0] + 1e-15:
                best = (gain, (f, t, cl / nl, cr / nr))
    return best


def test_depth_one_tree_finds_the_best_split(spark, data_dir):
    o, i, s = abt_plan.read_inputs(spark, os.path.join(data_dir, "sf0.01"))
    abt = abt_plan.build_abt(o, i, s).persist()
    rows = [tuple(r) for r in abt.select(*COUNTS, "churned").collect()]
    gain, (feature, threshold, left_share, right_share) = best_split(rows)
    model = tree.fit_tree(abt, COUNTS, max_depth=1)
    text = model.model.toDebugString
    assert f"feature {feature} <= {threshold}" in text
    shares = {r["leaf"]: r["churn_share"] for r in tree.describe_leaves(model, abt).collect()}
    assert shares == pytest.approx({"L": left_share, "R": right_share})
    scored = {round(r["churn_score"], 12) for r in model.score(abt).select("churn_score").distinct().collect()}
    assert scored == {round(left_share, 12), round(right_share, 12)}
    assert dict(model.importances())[COUNTS[feature]] == pytest.approx(1.0)
    abt.unpersist()
