"""The churn tree on small made-up rows: leaf shares, classes, importances, NULLs."""

import pytest
from pyspark.sql import functions as F

from sellerpulse.operators import tree

# x = 1: four rows, three churned; x = 5: four rows, none; x = 9: a tie. k is constant.
TEN = [(1, 7, 1), (1, 7, 1), (1, 7, 1), (1, 7, 0), (5, 7, 0), (5, 7, 0), (5, 7, 0), (5, 7, 0), (9, 7, 1), (9, 7, 0)]


@pytest.fixture(scope="module")
def ten(spark):
    return spark.createDataFrame(TEN, "x int, k int, churned int")


@pytest.fixture(scope="module")
def fitted(ten):
    return tree.fit_tree(ten, ["x", "k"], max_depth=10)


def test_scores_are_leaf_churn_shares(ten, fitted):
    scored = fitted.score(ten).select("x", "churn_score").distinct().collect()
    assert {r["x"]: r["churn_score"] for r in scored} == {1: 0.75, 5: 0.0, 9: 0.5}


def test_importances(fitted):
    assert dict(fitted.importances()) == pytest.approx({"x": 1.0, "k": 0.0})


def test_leaves_partition_the_rows(ten, fitted):
    leaves = tree.describe_leaves(fitted, ten).collect()
    assert sum(r["rows"] for r in leaves) == 10
    assert sum(r["churned_rows"] for r in leaves) == 4
    assert sorted(r["churn_share"] for r in leaves) == [0.0, 0.5, 0.75]
    assert len({r["leaf"] for r in leaves}) == len(leaves)
    assert all(r["depth"] == len(r["leaf"]) for r in leaves)
    thresholds = sorted(float(t) for t in __import__("re").findall(r"<= ([0-9.]+)", fitted.model.toDebugString))
    assert thresholds == [3.0, 7.0]


def test_missing_values_get_their_own_branch(spark):
    df = spark.createDataFrame([(0.0, 0), (0.0, 0), (5.0, 0), (None, 1), (None, 1)], "x double, churned int")
    model = tree.fit_tree(df, ["x"], max_depth=5)
    scored = {(r["x"], r["churn_score"]) for r in model.score(df).collect()}
    assert scored == {(0.0, 0.0), (5.0, 0.0), (None, 1.0)}
    assert dict(model.importances()) == pytest.approx({"x": 1.0})


def test_one_class_gives_one_leaf(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 0)], "x int, churned int")
    model = tree.fit_tree(df, ["x"])
    leaves = tree.describe_leaves(model, df).collect()
    assert [(r["leaf"], r["depth"], r["rows"], r["churn_share"]) for r in leaves] == [("root", 0, 3, 0.0)]
    assert dict(model.importances()) == {"x": 0.0}


def test_stored_tree_scores_alike(spark, ten, fitted):
    again = tree.ChurnTree.load(spark, fitted.folder)
    assert again.features == ["x", "k"]
    assert sorted(again.score(ten).collect()) == sorted(fitted.score(ten).collect())


def test_shares_under_lower_limits_are_those_of_shallower_trees(spark):
    df = spark.range(400).selectExpr("id AS x", "hash(id) % 9 AS k", "CAST(abs(hash(id DIV 5)) % 2 AS INT) AS churned")
    full = tree.fit_tree(df, ["x", "k"])
    leaf = full.score(df).select("x", F.col(tree.LEAF_COL).cast("int").alias("leaf"))
    shares = leaf.join(full.shares_by_depth([1, 4, 0]), "leaf").collect()
    for limit in (1, 4, 0):
        alone = full if limit == 0 else tree.fit_tree(df, ["x", "k"], max_depth=limit)
        expected = {r.x: r.churn_score for r in alone.score(df).collect()}
        assert {r.x: r.churn_share for r in shares if r.max_depth == limit} == pytest.approx(expected)


def test_weights_count_as_repeated_rows(ten):
    counted = ten.groupBy("x", "k", "churned").agg(F.count("*").alias("n"))
    one, other = (tree.fit_tree(df, ["x"], weight=w) for df, w in ((ten, None), (counted, "n")))
    assert one.nodes().collect() == other.nodes().collect()


def test_leaf_paths(fitted):
    leaves = fitted.nodes().where("leaf IS NOT NULL").orderBy("leaf").select("leaf", "path").collect()
    assert [tuple(r) for r in leaves] == [(0, "L"), (1, "RL"), (2, "RR")]


def open_leaves(model, df, features, max_depth):
    """Leaves that some threshold could still improve, found by trying every one."""
    rows, found = {}, []
    for r in model.score(df).collect():
        rows.setdefault(r[tree.LEAF_COL], []).append(r)
    depth = {r.leaf: len(r.path) for r in model.nodes().where("leaf IS NOT NULL").collect()}
    for leaf, own in rows.items():
        share = sum(r.churned for r in own) / len(own)
        for f in features:
            own.sort(key=lambda r: r[f])
            seen = 0
            for k, r in enumerate(own[:-1], 1):
                seen += r.churned
                if r[f] < own[k][f] and abs(seen / k - share) > 1e-9 and depth[leaf] < max_depth:
                    found.append((leaf, f, r[f]))
    return found


def test_no_leaf_can_be_split_further(spark):
    """25,000 distinct values in 900 stretches of one class, far finer than any histogram."""
    df = spark.range(25_000).selectExpr(
        "id * 0.37D AS x", "CAST(hash(id) % 3 AS INT) AS k", "CAST(abs(hash(id DIV 28)) % 2 AS INT) AS churned"
    )
    model = tree.fit_tree(df, ["x", "k"])
    assert open_leaves(model, df, ["x", "k"], tree.MAX_ENGINE_DEPTH) == []
    leaves = tree.describe_leaves(model, df).collect()
    assert sum(r["rows"] for r in leaves) == 25_000 and sum(0 < r["churn_share"] < 1 for r in leaves) < len(leaves) / 50


def test_leaves_too_large_for_a_task_are_grown_alike(spark, monkeypatch):
    df = spark.range(3000).selectExpr("id AS x", "CAST(abs(hash(id DIV 3)) % 2 AS INT) AS churned")
    monkeypatch.setattr(tree, "HISTOGRAM_DEPTH", 3)
    monkeypatch.setattr(tree, "LEAF_ROWS", 200)
    model = tree.fit_tree(df, ["x"], max_bins=8)
    assert open_leaves(model, df, ["x"], tree.MAX_ENGINE_DEPTH) == []


def test_no_rows_are_an_error(ten):
    with pytest.raises(ValueError):
        tree.fit_tree(ten.limit(0), ["x"])


def test_feature_selection_rules(spark):
    from sellerpulse.sources import schemas

    cols = schemas.ABT_COLUMNS
    assert [f for f, _ in tree.feature_positions(cols)] == schemas.FEATURES
    assert tree.feature_positions(cols)[0] == ("revenue", 6)
    with pytest.raises(ValueError):
        tree.exclude_columns(cols, ["no_such_column"])
    kinds = dict(tree.features_by_type(schemas.ABT, ["snapshot_month", "seller_id", "seller_city", "seller_state", "churned"]))
    assert kinds["last_sale_at"] == "categorical"
    assert all(kinds[f] == "numeric" for f in schemas.FEATURES)
