"""Model jobs: train, validate and score churn; diagnose an exploratory tree.

`score_churn` holds out the latest month (out of time), splits the other rows
80/20 with a fixed seed, fits a tree without depth limit on the training rows,
and writes a churn score for every ABT row. Beside the scores it stores two
reports: accuracy on train, test and out-of-time rows (`accuracy`), and the ten
most important features (`top_features`).

`diagnose_tree` fits a depth-10 tree on every row and reports its in-sample
confusion matrix and feature importances. It stores nothing, so it prints the
first rows and the importances.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse.operators import evaluation, reports, splits, tree
from sellerpulse.sources import schemas, tables

DIAGNOSE_DEPTH = 10
DIAGNOSE_EXCLUDE = ["snapshot_month", "seller_id", "seller_city", "seller_state", "churned"]


@dataclass
class ScoreRun:
    scored: DataFrame  # snapshot_month, seller_id, split, churned, churn_score, predicted
    accuracy: DataFrame  # split, rows, correct, accuracy
    importances: DataFrame  # feature, importance
    top_features: DataFrame  # rank, feature, importance
    model: tree.ChurnTree
    train: DataFrame

    def scores(self) -> DataFrame:
        return self.scored.select("snapshot_month", "seller_id", "split", "churn_score")


def score_churn(
    abt: DataFrame,
    work: str,
    score_table: str | None = None,
    fraction: float = splits.TEST_FRACTION,
    seed: int = splits.SEED,
    max_depth: int = tree.MAX_ENGINE_DEPTH,
    top_k: int = 10,
) -> ScoreRun:
    """Split, fit, evaluate and score every ABT row; `work` is a folder for this run.

    The tagged rows and the scores are written below `work` and read back, so
    the fit and the reports work from stored rows rather than from a long
    recomputable lineage.
    """
    spark: SparkSession = abt.sparkSession
    tagged_path = f"{work}/tagged"
    splits.tag_splits(abt, fraction, seed).write.mode("overwrite").parquet(tagged_path)
    tagged = spark.read.parquet(tagged_path)

    train = tagged.where(F.col("split") == "train")
    model = tree.fit_tree(train, schemas.FEATURES, max_depth=max_depth)

    scored_path = f"{work}/scored"
    (
        model.score(tagged)
        .select(
            "snapshot_month",
            "seller_id",
            "split",
            "churned",
            "churn_score",
            tree.predicted_class(F.col("churn_score")).alias("predicted"),
        )
        .write.mode("overwrite")
        .parquet(scored_path)
    )
    scored = spark.read.parquet(scored_path)

    accuracy = evaluation.accuracy_by_split(scored)
    importances = tree.importance_frame(spark, model)
    top = tree.top_features(importances, top_k)
    for name, report in (("accuracy", accuracy), ("top_features", top)):
        tables.sink_replace(report, f"{work}/{name}")

    if score_table is not None:
        tables.sink_replace(scored.select(*schemas.SCORES.fieldNames()), score_table)
    return ScoreRun(scored, accuracy, importances, top, model, train)


@dataclass
class DiagnoseRun:
    preview: DataFrame
    confusion: DataFrame
    importances: DataFrame
    leaves: DataFrame
    predictions: DataFrame
    model: tree.ChurnTree


def diagnose_tree(abt: DataFrame, max_depth: int = DIAGNOSE_DEPTH) -> DiagnoseRun:
    """Fit on every ABT row and report in-sample errors and importances; writes nothing."""
    spark = abt.sparkSession
    first = reports.preview(abt)
    first.show(truncate=False)
    features = tree.numeric_features(abt.schema, DIAGNOSE_EXCLUDE)
    model = tree.fit_tree(abt, features, max_depth=max_depth)
    predictions = model.score(abt).withColumn(
        "predicted", tree.predicted_class(F.col("churn_score"))
    )
    confusion = evaluation.confusion_matrix(predictions, schemas.LABEL, "predicted", (0, 1))
    importances = tree.importance_frame(spark, model)
    importances.show(len(features), truncate=False)
    return DiagnoseRun(
        first, confusion, importances, tree.describe_leaves(model, abt), predictions, model
    )
