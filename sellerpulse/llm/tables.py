"""Reading the corpus tables, storing intermediate results, and connected components."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse.session import new_run_folder


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table `name` below the folder `root`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """`doc_id` and `text` alone, a null text as the empty one."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def spare(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` is called so."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def frugal(rows: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """`rows`, a function for `mapInArrow`, made to leave no memory taken when a task ends.

    Spark keeps a Python worker for later tasks, and allocators keep what was freed: workers
    that only wait would take up the executor's memory. So Arrow shares the system's allocator
    with NumPy, and that one gives its free memory back, where it can (glibc).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_memory_pool(pa.system_memory_pool())
        yield from rows(batches)
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return run


def store(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh table in the cluster's shared folder and read it back.

    This cuts the lineage: an executor lost later costs only a re-read.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def block_pairs(rows: DataFrame, key: str, row_id: str, size: int) -> DataFrame:
    """Divide the comparison of all rows of a group into tasks of bounded size.

    `rows` has the group's size in column `n`. Every group is cut into parts of about `size`
    rows; each pair of parts (i, j), i <= j, is one block, and a row goes to every block of
    its part. Adds `part`, `i` and `j`; group by key, i and j to compare part i with part j.
    """
    parts = F.ceil(F.col("n") / size)
    cut = rows.withColumn("part", F.pmod(F.xxhash64(F.col(row_id), F.lit(3)), parts))
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    return cut.withColumn("other", other).select(
        *rows.columns, "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")
    )


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Connected components of an undirected graph given as edges (a, b).

    Returns (id, component_id) for every id on an edge that is not its component's
    smallest id; component_id is that smallest id. Each round links every node's larger
    neighbours to its smallest one, then every node and its smaller neighbours likewise
    (large-star and small-star), so chains shrink geometrically and no task ever holds
    a node's neighbour list.
    """
    links = store(_ordered(edges), name)
    before = _signature(links)
    while before[0]:
        both = links.union(links.select(F.col("b"), F.col("a"))).toDF("a", "b")
        low = both.groupBy("a").agg(F.min("b").alias("m"))
        low = low.select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _ordered(large)
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(small, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = store(_ordered(small), name)
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))


def _ordered(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a != b")
        .distinct()
    )


def _signature(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
