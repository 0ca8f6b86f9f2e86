"""Typed readers for the input tables.

Every table is read with its declared schema, so company codes stay strings
and Catalyst can push filters and column selections into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.functions import nan_to_null
from factorlake.schemas import TABLE_SCHEMAS
from factorlake.session import partitions_by_size


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one input table (item master, company list, pages, facts or prices)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def scan_facts(facts: DataFrame) -> DataFrame:
    """Year-on-year fact rows that feed the multiples, repeated rows once.

    Seven items come from the trailing-twelve-month table and dividend per
    share from the annual one; the predicate reaches the Parquet scan.
    """
    from factorlake.operators.valuation import select_input_facts
    return select_input_facts(facts).dropDuplicates(["fin_typ", "term_typ", "cmp_cd", "item_cd", "yymm"])


SCAN_FACTS_SQL = """
SELECT DISTINCT fin_typ, term_typ, cmp_cd, item_cd, yymm, val
FROM fin_facts
WHERE freq = 'yoy'
  AND ((term_typ = 'ttm' AND item_cd IN (121000, 121200, 121500, 122700, 123000, 115000, 315000))
       OR (term_typ = 'y' AND item_cd = 423400))
"""


def merge_price_deliveries(prices: DataFrame) -> DataFrame:
    """One current row per (cmp_cd, trade_date): the delivery with the highest batch_id wins.

    One shuffle by company and day, over as many partitions as the input's
    size asks for: a company whose history is re-sent many times spreads over
    all its days, and no task receives it whole.  NaN prices become null; a
    null in the newest delivery stays null.
    """
    newest = lambda c: F.max_by(c, "batch_id").alias(c)
    return (prices.repartition(partitions_by_size(prices), "cmp_cd", "trade_date")
            .groupBy("cmp_cd", "trade_date")
            .agg(newest("close"), newest("market_cap"), newest("volume"),
                 F.max("batch_id").alias("batch_id"),
                 F.count_distinct("batch_id").cast("int").alias("deliveries"))
            .select("cmp_cd", "trade_date",
                    nan_to_null("close").alias("close"),
                    nan_to_null("market_cap").alias("market_cap"),
                    "volume", "batch_id", "deliveries"))


MERGE_PRICE_DELIVERIES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cmp_cd, trade_date ORDER BY batch_id DESC) AS rn,
         count(DISTINCT batch_id) OVER (PARTITION BY cmp_cd, trade_date) AS deliveries
  FROM stock_prices
)
SELECT cmp_cd, trade_date,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END AS market_cap,
       volume, batch_id, CAST(deliveries AS INTEGER) AS deliveries
FROM ranked WHERE rn = 1
"""


def current_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged daily price table for every company."""
    return merge_price_deliveries(read_table(spark, tables_dir, "stock_prices"))
