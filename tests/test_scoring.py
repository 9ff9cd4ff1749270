"""Model jobs on the smallest tables: split sizes, score laws, reports."""

import math
import os

import pytest
from pyspark.sql import functions as F

from sellerpulse.plans import abt as abt_plan
from sellerpulse.plans import scoring
from sellerpulse.sources import tables


@pytest.fixture(scope="module")
def stored_abt(spark, data_dir):
    from sellerpulse.session import new_run_folder

    folder = new_run_folder(spark, "scoring-test")
    abt = abt_plan.build_and_append(spark, os.path.join(data_dir, "sf0.01"), folder + "/abt")
    return abt, folder


@pytest.fixture(scope="module")
def run(stored_abt):
    abt, folder = stored_abt
    return scoring.score_churn(abt, folder, score_table=folder + "/scores")


def test_every_row_scored_once_with_exact_splits(run, stored_abt):
    abt, _ = stored_abt
    n_all = abt.count()
    scored = run.scores()
    assert scored.count() == n_all
    last = abt.agg(F.max("snapshot_month")).first()[0]
    n_oot = abt.where(F.col("snapshot_month") == last).count()
    counts = {r[0]: r[1] for r in scored.groupBy("split").count().collect()}
    assert counts["oot"] == n_oot
    assert counts["test"] == math.ceil(0.2 * (n_all - n_oot))
    assert counts["train"] == n_all - n_oot - counts["test"]
    key = ["snapshot_month", "seller_id"]
    assert scored.select(*key).exceptAll(abt.select(*key)).count() == 0


def test_score_is_the_training_churn_share_of_its_leaf(run):
    train = run.scored.where(F.col("split") == "train")
    check = train.groupBy("churn_score").agg(F.avg("churned").alias("share")).collect()
    for r in check:
        assert r["share"] == pytest.approx(r["churn_score"], abs=1e-12)
    bounds = run.scored.agg(F.min("churn_score"), F.max("churn_score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_reports(run):
    acc = {r["split"]: r for r in run.accuracy.collect()}
    assert set(acc) == {"train", "test", "oot"}
    for r in acc.values():
        assert 0.0 <= r["accuracy"] <= 1.0
        assert r["accuracy"] == pytest.approx(r["correct"] / r["rows"])
    top = run.top_features.collect()
    assert [r["rank"] for r in top] == list(range(1, 7))
    assert sum(r["importance"] for r in top) == pytest.approx(1.0)


def test_reports_are_stored_beside_the_scores(spark, run, stored_abt):
    _, folder = stored_abt
    for name, report in (("accuracy", run.accuracy), ("top_features", run.top_features)):
        assert sorted(spark.read.parquet(f"{folder}/{name}").collect()) == sorted(report.collect())


def test_score_table_replaced(spark, run, stored_abt):
    _, folder = stored_abt
    back = spark.read.parquet(folder + "/scores")
    assert back.columns == ["snapshot_month", "seller_id", "churn_score"]
    assert back.count() == run.scored.count()


def test_same_input_same_scores(run, stored_abt):
    abt, folder = stored_abt
    again = scoring.score_churn(abt, folder + "/again")
    a = run.scores().groupBy("snapshot_month", "seller_id", "split", "churn_score").count()
    b = again.scores().groupBy("snapshot_month", "seller_id", "split", "churn_score").count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_diagnose_tree_laws(stored_abt, capsys):
    abt, _ = stored_abt
    diag = scoring.diagnose_tree(abt)
    printed = capsys.readouterr().out
    assert "seller_city" in printed and "distinct_products" in printed and "importance" in printed
    cells = {(r[0], r[1]): r[2] for r in diag.confusion.collect()}
    assert set(cells) == {(0, 0), (0, 1), (1, 0), (1, 1)}
    assert sum(cells.values()) == abt.count()
    assert cells[(1, 0)] + cells[(1, 1)] == abt.where("churned = 1").count()
    assert sum(r["importance"] for r in diag.importances.collect()) == pytest.approx(1.0)
    leaves = diag.leaves.collect()
    assert all(r["depth"] <= 10 and r["rows"] > 0 for r in leaves)
    assert sum(r["rows"] for r in leaves) == abt.count()
    assert diag.preview.count() == 5
