"""Reads of the marketplace tables from a lake folder, each with its declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sellerpulse.sources import schemas


def table_path(root: str, name: str) -> str:
    """Location of table `name` under the lake folder `root`."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one marketplace table with its declared schema.

    Column pruning and filters applied later reach the Parquet scan, so a job
    that needs four columns of `order_items` reads only those four.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_orders")


def read_items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_items")


def read_sellers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sellers")


def read_buyers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "buyers")
