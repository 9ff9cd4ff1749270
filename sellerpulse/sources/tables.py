"""Stored tables: append, replace, replace chosen partitions, and read back.

Tables are Parquet folders, partitioned by `snapshot_month` where they hold
monthly rows, so that a read of chosen months touches only those folders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from sellerpulse.sources import schemas

PARTITION_COLUMN = "snapshot_month"


def sink_append(df: DataFrame, path: str, partition_by: str | None = PARTITION_COLUMN) -> None:
    """Append rows, creating the table with `df`'s schema when it is absent.

    Appending never removes or changes rows already there, so appending the
    same rows twice keeps both copies.
    """
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def sink_replace(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the table's rows and schema with `df`."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def replace_partitions(
    df: DataFrame, path: str, partition_by: str = PARTITION_COLUMN, values: Iterable[str] = ()
) -> None:
    """Replace the partitions present in `df`; others are left as they are.

    Partitions named in `values` for which `df` has no row are left without rows.
    """
    values, seen = list(values), Observation()
    if values:
        counts = [F.count(F.when(F.col(partition_by) == v, 1)).alias(v) for v in values]
        df = df.observe(seen, *counts)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )
    for value in [v for v in values if not seen.get.get(v)]:
        nothing = df.sparkSession.createDataFrame([], df.drop(partition_by).schema)
        nothing.write.mode("overwrite").parquet(f"{path}/{partition_by}={value}")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a table that a job fills over time; before its first write it has no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def table_scan(
    spark: SparkSession,
    path: str,
    months: Iterable[str] | None = None,
    schema: T.StructType = schemas.ABT,
) -> DataFrame:
    """Read a stored monthly table, whole or for chosen snapshot months.

    The declared schema keeps `snapshot_month` as text; the filter on it
    prunes partition folders, and a month not in the table simply gives no rows.
    A path that does not exist is an error.
    """
    df = spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
    if months is not None:
        wanted = sorted(set(months))
        df = df.where(F.col(PARTITION_COLUMN).isin(wanted)) if wanted else df.limit(0)
    return df


def stored_months(spark: SparkSession, path: str) -> list[str]:
    """Snapshot months that have a partition in the table; none before its first write."""
    df = read_or_empty(spark, path, schemas.ABT)
    return sorted(r[0] for r in df.select(PARTITION_COLUMN).distinct().collect())
