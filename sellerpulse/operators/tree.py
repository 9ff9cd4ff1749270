"""Churn tree: feature selection, fitting, leaves, scores and importances.

The score of a row is the churn share of the training rows in its leaf. MLlib's
`DecisionTreeClassifier` merges sibling leaves that predict the same class,
which blurs those shares, so the tree is a `DecisionTreeRegressor` on the 0/1
label instead: for a binary label the variance of a node is half its Gini
impurity, so both rank every split the same way, and a regression leaf
predicts exactly the mean label of its training rows.

MLlib rejects NULL inputs. Each feature that may be NULL is filled with 0 and
joined by a 0/1 indicator of missingness, so the tree can still send missing
values their own way; an indicator's importance is added to its feature's.

Equal training rows are counted first, so that each distinct row is handled once with its
count as weight, and the same rows give the same tree however they are partitioned. MLlib then
fits the upper levels from histograms of at most 256 thresholds per feature. Impure leaves are
grown on, each from its own rows and every threshold between their values, until they are pure,
cannot be improved or reach the depth limit; the leaves are dealt to tasks, and one with too
many rows for a task gets histograms of its own first. The finished tree is stored as an
ordinary MLlib model. Like any MLlib tree it lives on the driver; without a depth limit it can
have a leaf for every few training rows, so limit the depth on very large tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerpulse.session import new_run_folder
from sellerpulse.sources import schemas

FEATURES_COL = "_features"
LEAF_COL = "_leaf"
# MLlib's deepest tree; a tree "without depth limit" stops here at the latest.
MAX_ENGINE_DEPTH = 30
# Levels fitted from histograms at a time, and thresholds per feature in these.
HISTOGRAM_DEPTH = 10
MAX_BINS = 256
# Distinct training rows in a partition, and in a leaf that one task grows on.
PARTITION_ROWS = 50_000
LEAF_ROWS = 500_000
TREE_SEED = 144


def exclude_columns(columns: list[str], remove: list[str] = schemas.NON_FEATURES) -> list[str]:
    """`columns` minus `remove`, in order; naming a column that is absent is an error."""
    missing = [c for c in remove if c not in columns]
    if missing:
        raise ValueError(f"cannot exclude unknown columns: {missing}")
    return [c for c in columns if c not in set(remove)]


def feature_positions(columns: list[str], remove: list[str] = schemas.NON_FEATURES) -> list[tuple[str, int]]:
    """Each remaining feature with its 1-based position among `columns`."""
    kept = exclude_columns(columns, remove)
    return [(c, columns.index(c) + 1) for c in kept]


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def features_by_type(schema: T.StructType, remove: list[str]) -> list[tuple[str, str]]:
    """Candidate features with kind `numeric` (integer, long, decimal, floating) or `categorical`."""
    kept = exclude_columns(schema.fieldNames(), remove)
    kinds = {f.name: ("numeric" if is_numeric(f.dataType) else "categorical") for f in schema.fields}
    return [(c, kinds[c]) for c in kept]


def numeric_features(schema: T.StructType, remove: list[str]) -> list[str]:
    """Numeric candidate features in schema order (a timestamp is not numeric)."""
    return [c for c, kind in features_by_type(schema, remove) if kind == "numeric"]


def feature_matrix(abt: DataFrame, features: list[str] = schemas.FEATURES) -> DataFrame:
    """Per ABT row: month, seller, the features as array<double> (NULL kept) and the label."""
    return abt.select(
        "snapshot_month",
        "seller_id",
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col(schemas.LABEL).cast("int").alias("label"),
    )


def _indicator(name: str) -> str:
    return f"{name}__missing"


def model_inputs(df: DataFrame, features: list[str]) -> DataFrame:
    """Add the assembled feature vector: each feature filled with 0, then the NULL indicators."""
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_{c}") for c in features]
    flags = [F.col(c).isNull().cast("double").alias(_indicator(c)) for c in features]
    wide = df.select("*", *filled, *flags)
    inputs = [f"_{c}" for c in features] + [_indicator(c) for c in features]
    assembler = VectorAssembler(inputCols=inputs, outputCol=FEATURES_COL, handleInvalid="error")
    return assembler.transform(wide).drop(*inputs)


class Node(NamedTuple):
    """A node of a tree: its path of L and R from the root, its training rows, and its split if any."""

    path: str
    rows: int
    churned: int
    gain: float = -1.0
    feature: int = -1
    threshold: float | None = None


# MLlib's own layout of a stored tree, and each node's path and leaf number beside it.
NODE_SCHEMA = """id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
gain double, leftChild int, rightChild int,
split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>,
path string, leaf int"""


@dataclass
class ChurnTree:
    """A fitted tree, the names of the features it was given, and the folder that holds it."""

    model: DecisionTreeRegressionModel
    features: list[str]
    folder: str

    def score(self, df: DataFrame) -> DataFrame:
        """Add `churn_score` (leaf churn share) and `_leaf` (leaf index) to `df`'s rows."""
        scored = self.model.transform(model_inputs(df, self.features))
        return scored.withColumnRenamed("prediction", "churn_score").drop(FEATURES_COL)

    def importances(self) -> list[tuple[str, float]]:
        """Normalised impurity decrease per feature, indicators folded in; all 0 for one leaf."""
        vec = self.model.featureImportances.toArray()
        k = len(self.features)
        raw = [float(vec[i]) + float(vec[k + i]) for i in range(k)]
        total = sum(raw)
        return [(f, (v / total if total > 0 else 0.0)) for f, v in zip(self.features, raw)]

    def nodes(self) -> DataFrame:
        """Every node as stored: MLlib's columns, `path` and, for a leaf, its number `leaf`."""
        return SparkSession.active().read.schema(NODE_SCHEMA).parquet(f"{self.folder}/model/data")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ChurnTree:
        """The tree stored in `folder`, as fitted."""
        names = spark.read.parquet(f"{folder}/features").orderBy("position").collect()
        return cls(DecisionTreeRegressionModel.load(f"{folder}/model"), [r["feature"] for r in names], folder)

    def shares_by_depth(self, limits: list[int]) -> DataFrame:
        """(leaf, max_depth, churn_share): what each leaf's rows would score under other depth limits.

        A tree with a lower limit is this one cut off there, so the score is the churn share of
        the leaf's ancestor at that depth. A limit of 0 means none.
        """
        nodes = self.nodes()
        limit = F.explode(F.lit(limits))
        leaves = nodes.where("leaf IS NOT NULL").select("leaf", "path", limit.alias("max_depth"))
        path = F.expr("IF(max_depth = 0, path, left(path, max_depth))")
        shares = nodes.select("path", F.col("prediction").alias("churn_share"))
        return leaves.withColumn("path", path).join(shares, "path").select("leaf", "max_depth", "churn_share")

    def contributions(self) -> DataFrame:
        """(leaf, moved_by, contribution): how far splits on each feature move the churn share on the way to a leaf."""
        nodes = self.nodes()
        steps = nodes.where("leaf IS NOT NULL AND path != ''").select("leaf", F.expr("explode(sequence(1, length(path)))").alias("depth"), F.col("path").alias("way"))
        steps = steps.select("leaf", F.expr("left(way, depth)").alias("path"), F.expr("left(way, depth - 1)").alias("parent"))
        after = nodes.select("path", F.col("prediction").alias("after"))
        index = F.col("split.featureIndex") % len(self.features)
        before = nodes.select(F.col("path").alias("parent"), F.col("prediction").alias("before"), index.alias("index"))
        feature = F.element_at(F.lit(self.features), F.col("index") + 1)
        moved = steps.join(after, "path").join(before, "parent").withColumn("moved_by", feature)
        return moved.groupBy("leaf", "moved_by").agg(F.sum(F.col("after") - F.col("before")).alias("contribution"))


def best_split(values: np.ndarray, rows: np.ndarray, churned: np.ndarray) -> tuple[float, int, float | None]:
    """(gain, feature, threshold) of the split that lowers impurity most; no gain if none does.

    All thresholds halfway between neighbouring values count; the first of equal ones wins.
    """
    best = (0.0, -1, None)
    n, c = rows.sum(), churned.sum()
    for feature in range(values.shape[1]):
        order = np.argsort(values[:, feature], kind="stable")
        own = values[order, feature]
        at = np.flatnonzero(own[1:] > own[:-1])
        if len(at):
            left, left_churned = rows[order].cumsum()[at], churned[order].cumsum()[at]
            right = n - left
            apart = (left_churned * right - (c - left_churned) * left).astype(float)
            gain = apart**2 / (float(n) ** 2 * left * right)
            top = int(gain.argmax())
            if gain[top] > best[0]:
                low, high = own[at[top]], own[at[top] + 1]
                middle = low + (high - low) / 2
                best = (float(gain[top]), feature, float(middle if middle < high else low))
    return best


def grow_leaf(values: np.ndarray, rows: np.ndarray, churned: np.ndarray, depth: int) -> list[Node]:
    """The subtree of a leaf's distinct rows, each counted `rows` times and `churned` times in class 1."""
    nodes, open_nodes = [], [("", np.arange(len(rows)))]
    while open_nodes:
        path, own = open_nodes.pop()
        n, c = int(rows[own].sum()), int(churned[own].sum())
        gain, feature, threshold = 0.0, -1, None
        if 0 < c < n and len(path) < depth:
            gain, feature, threshold = best_split(values[own], rows[own], churned[own])
        if threshold is None:
            nodes.append(Node(path, n, c))
            continue
        nodes.append(Node(path, n, c, gain, feature, threshold))
        left = values[own, feature] <= threshold
        open_nodes += [(path + "L", own[left]), (path + "R", own[~left])]
    return nodes


def _leaf_grower(depths: dict[int, int]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def grown(rows: pd.DataFrame) -> pd.DataFrame:
        leaf = int(rows[LEAF_COL].iloc[0])
        count = rows["_weight"].to_numpy(np.int64)
        churned = np.where(rows["_label"] > 0, count, 0)
        nodes = grow_leaf(np.stack(rows["_values"]), count, churned, depths[leaf])
        return pd.DataFrame(nodes).assign(leaf=leaf)

    return grown


def grow(rows: DataFrame, max_depth: int, max_bins: int = MAX_BINS) -> tuple[DecisionTreeRegressionModel, list[Node]]:
    """Fit on weighted rows; returns MLlib's model of the upper levels, and the nodes of the whole tree."""
    spark = rows.sparkSession
    regressor = DecisionTreeRegressor(
        featuresCol=FEATURES_COL,
        labelCol="_label",
        weightCol="_weight",
        leafCol=LEAF_COL,
        impurity="variance",
        maxDepth=min(max_depth, HISTOGRAM_DEPTH),
        maxBins=max_bins,
        minInstancesPerNode=1,
        minInfoGain=0.0,
        seed=TREE_SEED,
    )
    model = regressor.fit(rows)
    folder = new_run_folder(spark, "upper-tree")
    model.save(folder)
    nodes = upper_nodes(spark.read.parquet(f"{folder}/data").orderBy("id").collect())
    leaves = [node for node in nodes if node.threshold is None]
    depths = {i: max_depth - len(leaf.path) for i, leaf in enumerate(leaves)}

    # At most 2 ** HISTOGRAM_DEPTH leaves.
    placed = model.transform(rows)
    sizes = placed.groupBy(LEAF_COL).agg(F.count("*").alias("n"), F.min("_label") != F.max("_label")).collect()
    impure = {int(leaf): n for leaf, n, mixed in sizes if mixed and n > 1 and depths[int(leaf)] > 0}
    # A root that its own histograms could not split is not handed on again.
    small = [leaf for leaf, n in impure.items() if n <= LEAF_ROWS or len(nodes) == 1]
    grown: dict[int, list[Node]] = {}
    if small:
        found = (
            placed.where(F.col(LEAF_COL).isin(small))
            .select(LEAF_COL, vector_to_array(FEATURES_COL).alias("_values"), "_label", "_weight")
            .groupBy(LEAF_COL)
            .applyInPandas(
                _leaf_grower(depths),
                "path string, rows long, churned long, gain double, feature int, threshold double, leaf int",
            )
        )
        for *node, leaf in found.collect():
            grown.setdefault(leaf, []).append(Node(*node))
    for leaf in impure.keys() - set(small):
        own = placed.where(F.col(LEAF_COL) == leaf).select(*rows.columns)
        grown[leaf] = grow(own, depths[leaf], max_bins)[1]
    for leaf, subtree in grown.items():
        start = leaves[leaf].path
        nodes.remove(leaves[leaf])
        nodes += [node._replace(path=start + node.path) for node in subtree]
    return model, nodes


def upper_nodes(stored: Iterable) -> list[Node]:
    """The nodes of a tree in MLlib's layout, ordered by id, with their paths."""
    paths, nodes = {0: ""}, []
    for r in stored:
        path = paths[r["id"]]
        rows, churned = (round(x) for x in r["impurityStats"][:2])
        if r["leftChild"] < 0:
            nodes.append(Node(path, rows, churned))
            continue
        paths[r["leftChild"]], paths[r["rightChild"]] = path + "L", path + "R"
        nodes.append(Node(path, rows, churned, r["gain"], r["split"][0], r["split"][1][0]))
    return nodes


def stored_rows(nodes: list[Node]) -> list[tuple]:
    """Nodes in MLlib's layout: numbered so that each comes before its left and then its right subtree."""
    nodes = sorted(nodes)
    ids = {node.path: i for i, node in enumerate(nodes)}
    rows, leaves = [], 0
    for i, (path, n, churned, gain, feature, threshold) in enumerate(nodes):
        share, inner = churned / n, threshold is not None
        children = (ids[path + "L"], ids[path + "R"]) if inner else (-1, -1)
        split = (feature, [threshold] if inner else [], -1)
        stats = [float(n), float(churned), float(churned)]
        rows.append((i, share, share * (1 - share), stats, n, gain, *children, split, path, None if inner else leaves))
        leaves += not inner
    return rows


def store_tree(
    model: DecisionTreeRegressionModel, nodes: list[Node], features: list[str], folder: str | None = None
) -> ChurnTree:
    """Store a tree of the given nodes as an MLlib model, in a fresh folder unless one is named.

    Settings other than the nodes are those of `model`.
    """
    spark = SparkSession.active()
    folder = folder or new_run_folder(spark, "tree")
    model.save(f"{folder}/model")
    table = spark.createDataFrame(stored_rows(nodes), NODE_SCHEMA).coalesce(1)
    table.write.mode("overwrite").parquet(f"{folder}/model/data")
    names = spark.createDataFrame([*enumerate(features)], "position int, feature string")
    names.coalesce(1).write.parquet(f"{folder}/features")
    return ChurnTree.load(spark, folder)


def weighted_rows(train: DataFrame, features: list[str], label: str, weight: str | None) -> DataFrame:
    """Distinct training rows with their count as `_weight`, dealt by value to as many partitions as they need."""
    count = F.sum(weight) if weight else F.count("*")
    counted = train.groupBy(*features, F.col(label).cast("double").alias("_label")).agg(
        count.cast("double").alias("_weight")
    )
    parts = 1 + counted.count() // PARTITION_ROWS
    values = [*features, "_label"]
    dealt = counted.repartition(parts, *values).sortWithinPartitions(*values)
    return model_inputs(dealt, features).select(FEATURES_COL, "_label", "_weight")


def fit_tree(
    train: DataFrame,
    features: list[str] = schemas.FEATURES,
    label: str = schemas.LABEL,
    max_depth: int = MAX_ENGINE_DEPTH,
    max_bins: int = MAX_BINS,
    weight: str | None = None,
    folder: str | None = None,
) -> ChurnTree:
    """Fit a Gini-equivalent tree of depth at most `max_depth` on `train`; no rows are an error.

    Where `weight` names a column, a row counts that many times. The tree is stored in `folder`
    (by default in one of its own), from where `ChurnTree.load` reads it.
    """
    if max_depth > MAX_ENGINE_DEPTH:
        raise ValueError(f"MLlib trees are at most {MAX_ENGINE_DEPTH} deep")
    rows = weighted_rows(train, features, label, weight).persist()
    try:
        if rows.isEmpty():
            raise ValueError("there are no rows to fit a tree on")
        return store_tree(*grow(rows, max_depth, max_bins), list(features), folder)
    finally:
        rows.unpersist()


def describe_leaves(tree: ChurnTree, rows: DataFrame, label: str = schemas.LABEL) -> DataFrame:
    """One row per leaf: path, depth, rows reaching it, churned rows and churn share."""
    stats = (
        tree.score(rows)
        .groupBy(F.col(LEAF_COL).cast("int").alias("leaf_number"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col(label).cast("long")).alias("churned_rows"),
        )
    )
    names = tree.nodes().where("leaf IS NOT NULL").select(F.col("leaf").alias("leaf_number"), "path")
    return stats.join(names, "leaf_number").select(
        F.when(F.col("path") == "", "root").otherwise(F.col("path")).alias("leaf"),
        F.length("path").alias("depth"),
        "rows",
        "churned_rows",
        (F.col("churned_rows") / F.col("rows")).alias("churn_share"),
    )


def predicted_class(score) -> object:
    """Majority class of a leaf: 1 when its churn share exceeds one half; a tie gives 0."""
    return (score > F.lit(0.5)).cast("int")


def importance_frame(spark: SparkSession, tree: ChurnTree) -> DataFrame:
    return spark.createDataFrame(tree.importances(), "feature string, importance double")


def top_features(importances: DataFrame, k: int) -> DataFrame:
    """The `k` most important features, ties by name, ranked from 1."""
    from pyspark.sql import Window

    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    # One row per feature: a handful, so a single ordered window is cheap.
    return (
        importances.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")
        .where(F.col("rank") <= k)
    )
