"""Clean copies of the raw tables: usable sales, and a register with one row per seller.

Both first collapse copies by key, before anything is joined or shuffled whole, so a row that
was exported a million times costs no more than one. Nothing missing is filled in.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerpulse.sources import tables

#: White space of any kind, in regular expressions: \\s alone misses what other alphabets use.
BLANK = r"[\s\x{0B}\x{85}\p{Z}]"

CLEAN_SALES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_item_id", T.IntegerType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("freight_value", T.DecimalType(18, 2)),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_approved_at", T.TimestampNTZType()),
        T.StructField("problem", T.StringType()),
    ]
)


def trimmed(text: Column) -> Column:
    """Text without white space of any kind at either end; NULL if nothing is left."""
    bare = F.regexp_replace(text, f"^{BLANK}+|{BLANK}+$", "")
    return F.when(bare != "", bare)


def checked_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per distinct item with its order's status and approval, and the first `problem` found.

    Copies are rows equal in order_id, for items also in order_item_id. Should copies differ
    after all, the greatest values are taken together from one of them.
    """
    item = F.max(F.struct("seller_id", "product_id", "price", "freight_value")).alias("item")
    once = items.groupBy("order_id", "order_item_id").agg(item).select("order_id", "order_item_id", "item.*")
    facts = F.max(F.struct("order_approved_at", "order_status")).alias("facts")
    known = orders.groupBy(F.col("order_id").alias("known_id")).agg(facts).select("known_id", "facts.*")
    problems = [("known_id", "no_order"), ("seller_id", "no_seller"), ("product_id", "no_product"), ("price", "no_price")]
    problem = F.coalesce(*[F.when(F.isnull(column), F.lit(name)) for column, name in problems])
    return once.join(known, F.col("order_id") == F.col("known_id"), "left").select(
        *once.columns,
        F.lower(trimmed(F.col("order_status"))).alias("order_status"),
        "order_approved_at",
        problem.alias("problem"),
    )


@dataclass
class SalesTables:
    """Where the sales of one run lie: those fit for use, and those set aside with their problem."""

    folder: str

    def read(self, spark: SparkSession, usable: bool) -> DataFrame:
        return tables.read_or_empty(spark, f"{self.folder}/usable={str(usable).lower()}", CLEAN_SALES)

    def clean(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, True).drop("problem")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, False)


def clean_sales(orders: DataFrame, items: DataFrame, folder: str) -> SalesTables:
    """Write the usable items and the others to a table each below `folder`, in one pass over the sales."""
    checked = checked_sales(orders, items).withColumn("usable", F.isnull("problem"))
    checked.write.mode("overwrite").partitionBy("usable").parquet(folder)
    return SalesTables(folder)


@F.pandas_udf(T.StringType())
def decomposed(text: pd.Series) -> pd.Series:
    """Accented letters as a plain letter followed by its marks (Unicode's canonical decomposition)."""
    return text.str.normalize("NFD")


def plain_text(text: Column) -> Column:
    """Text without accents, with single spaces between words and none at either end; NULL if blank."""
    return trimmed(F.regexp_replace(F.regexp_replace(text, r"\p{M}+", ""), f"{BLANK}+", " "))


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """The register with one row per seller: place and zip code where its rows agree, NULL where they differ.

    `conflicts` counts the columns with several values, `register_rows` the seller's rows. A
    missing value never contradicts another.
    """
    places = ["seller_zip_code_prefix", "seller_city", "seller_state"]
    counted = sellers.groupBy("seller_id", *places).agg(F.count("*").alias("n"))
    bare = counted.withColumns({c: decomposed(c) for c in places[1:]})
    plain = bare.withColumns(
        {"seller_city": F.lower(plain_text(F.col("seller_city"))), "seller_state": F.upper(plain_text(F.col("seller_state")))}
    )
    # Values agree where the least is the greatest.
    ends = [end(c).alias(f"{name}_{c}") for c in places for end, name in ((F.min, "least"), (F.max, "most"))]
    found = plain.groupBy("seller_id").agg(*ends, F.sum("n").alias("register_rows"))
    agreed = {c: F.when(F.col(f"least_{c}") == F.col(f"most_{c}"), F.col(f"least_{c}")) for c in places}
    several = [F.coalesce((F.col(f"least_{c}") != F.col(f"most_{c}")).cast("int"), F.lit(0)) for c in places]
    return found.select(
        "seller_id", *[value.alias(c) for c, value in agreed.items()], sum(several[1:], several[0]).alias("conflicts"), "register_rows"
    )


# Check SQL (DuckDB) over the raw tables.
CLEAN_SALES_SQL = r"""WITH o AS (SELECT DISTINCT order_id, order_status, order_approved_at FROM market_orders),
i AS (SELECT DISTINCT * EXCLUDE (shipping_limit_date) FROM order_items)
SELECT i.order_id, i.order_item_id, i.seller_id, i.product_id, i.price, i.freight_value,
       nullif(lower(regexp_replace(o.order_status, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')), '') AS order_status,
       o.order_approved_at,
       CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN i.seller_id IS NULL THEN 'no_seller'
            WHEN i.product_id IS NULL THEN 'no_product' WHEN i.price IS NULL THEN 'no_price' END AS problem
FROM i LEFT JOIN o ON i.order_id = o.order_id"""

CLEAN_SELLERS_SQL = r"""WITH plain AS (
  SELECT seller_id, seller_zip_code_prefix AS zip,
         nullif(trim(regexp_replace(lower(strip_accents(seller_city)), '[\s\x0B\x{85}\p{Z}]+', ' ', 'g')), '') AS city,
         nullif(trim(regexp_replace(upper(strip_accents(seller_state)), '[\s\x0B\x{85}\p{Z}]+', ' ', 'g')), '') AS state
  FROM sellers
)
SELECT seller_id, CASE WHEN count(DISTINCT zip) = 1 THEN any_value(zip) END AS seller_zip_code_prefix,
       CASE WHEN count(DISTINCT city) = 1 THEN any_value(city) END AS seller_city,
       CASE WHEN count(DISTINCT state) = 1 THEN any_value(state) END AS seller_state,
       CAST((count(DISTINCT zip) > 1)::INT + (count(DISTINCT city) > 1)::INT + (count(DISTINCT state) > 1)::INT AS INT) AS conflicts,
       count(*) AS register_rows
FROM plain GROUP BY seller_id"""
