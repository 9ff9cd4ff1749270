"""Mix documents to target weights by source, language and topic.

The target share of every source, language and topic is its share of the words raised to a
power below one and rescaled, which lifts small ones and tempers large ones. Raking
(iterative proportional fitting) scales the words of each combination until all three sets of
shares are met at once. A document is then kept with the probability that its combination
calls for: the largest possible without repeating any, the same for all its documents, and
decided by a hash of its doc_id, so a rerun picks the same ones.

Every value has a target of its own, however many there are. The words of each combination are
stored as a table. A small one is raked on the driver, a larger one by Spark, with one sum and
one join for each dimension in turn.

Null is a value like any other. Documents without words count as one word. An empty table
gives an empty one. All columns come back, whatever their names.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse.llm.tables import spare, store

#: Most combinations that are raked on the driver.
GATHERED = 1 << 17
POWER = 0.95
SEED = 23


def topic() -> Column:
    """What a text is mainly about, as far as its form tells."""
    text = F.coalesce("text", F.lit(""))
    return (
        F.when(text.contains("License") | text.contains("Copyright"), "licence")
        .when(text.contains(" | "), "table")
        .when(text.contains("@") | text.contains("http"), "contact")
        .otherwise("prose")
    )


def word_count() -> Column:
    """Words of a text, counted by its spaces."""
    text = F.coalesce("text", F.lit(""))
    return (F.length(text) - F.length(F.replace(text, F.lit(" "))) + 1).cast("long")


def rake(cells: list[tuple], words: np.ndarray, power: float = POWER, rounds: int = 500) -> np.ndarray:
    """Words wanted of each cell (a tuple of values), so that every value meets its target share."""
    wanted = words.astype(float)
    margins = []
    for values in zip(*cells, strict=True):
        listed = {v: i for i, v in enumerate(dict.fromkeys(values))}
        at = np.array([listed[v] for v in values])
        target = np.bincount(at, words) ** power
        margins.append((at, target / target.sum() * words.sum()))
    for _ in range(rounds):
        before = wanted.copy()
        for at, target in margins:
            wanted *= (target / np.bincount(at, wanted))[at]
        if np.allclose(wanted, before, rtol=1e-9):
            break
    return wanted


def rake_table(cells: DataFrame, names: list[str], power: float = POWER, rounds: int = 500) -> DataFrame:
    """Add `wanted` to a table of combinations, as `rake` does, to a millionth."""
    total = cells.agg(F.sum("words")).first()[0]
    targets = []
    for name in names:
        target = store(cells.groupBy(F.col(name).alias("value")).agg((F.sum("words") ** power).alias("target")), "targets")
        scale = total / target.agg(F.sum("target")).first()[0]
        targets.append(target.withColumn("target", F.col("target") * scale))
    now = cells.withColumn("wanted", F.col("words").cast("double"))
    for _ in range(rounds):
        now = now.withColumn("before", F.col("wanted"))
        for name, target in zip(names, targets, strict=True):
            sums = now.groupBy(F.col(name).alias("found")).agg(F.sum("wanted").alias("sum"))
            factor = sums.join(target, F.col("found").eqNullSafe(F.col("value"))).select("found", (F.col("target") / F.col("sum")).alias("factor"))
            scaled = now.join(store(factor, "factors"), F.col(name).eqNullSafe(F.col("found")))
            now = store(scaled.select(*names, "words", (F.col("wanted") * F.col("factor")).alias("wanted"), "before"), "raked")
        if now.agg(F.max(F.abs(F.col("wanted") / F.col("before") - 1))).first()[0] < 1e-6:
            break
    return now.drop("before")


def _raked_here(cells: DataFrame, names: list[str], power: float) -> DataFrame:
    rows = [tuple(r) for r in cells.orderBy(*names).collect()]
    wanted = rake([r[:-1] for r in rows], np.array([r[-1] for r in rows], float), power)
    fields = ", ".join(f"{n} string" for n in names)
    return cells.sparkSession.createDataFrame([(*r, float(w)) for r, w in zip(rows, wanted, strict=True)], f"{fields}, words long, wanted double")


def mix(docs: DataFrame, dimensions: dict[str, Column], words: Column | None = None, power: float = POWER) -> tuple[DataFrame, DataFrame]:
    """The documents kept, and the table of combinations: words had, words wanted, probability."""
    words = word_count() if words is None else words
    names, values = [f"d{i}" for i in range(len(dimensions))], [c.cast("string") for c in dimensions.values()]
    keyed = docs.select(*[v.alias(n) for n, v in zip(names, values, strict=True)], words.alias("words"))
    cells = store(keyed.groupBy(*names).agg(F.sum("words").alias("words")), "combinations")
    few = cells.count() <= GATHERED
    table = _raked_here(cells, names, power) if few else rake_table(cells, names, power)
    share = F.col("wanted") / F.col("words")
    table = table.withColumn("probability", share / F.lit(table.agg(F.max(share)).first()[0] or 1.0))

    chance, own, other = spare(docs, "chance"), [spare(docs, f"own_{n}") for n in names], [spare(docs, f"cell_{n}") for n in names]
    chances = table.select(*[F.col(n).alias(o) for n, o in zip(names, other, strict=True)], F.col("probability").alias(chance))
    same = reduce(and_, [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(own, other, strict=True)])
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(SEED)), 11) / F.lit(2.0**53)
    marked = docs.withColumns(dict(zip(own, values, strict=True))).join(F.broadcast(chances) if few else chances, same)
    kept = marked.where(draw < F.col(chance)).select(*[F.col(f"`{c}`") for c in docs.columns])
    return kept, table.select(*[F.col(n).alias(k) for n, k in zip(names, dimensions, strict=True)], "words", "wanted", "probability")
