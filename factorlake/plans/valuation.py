"""Valuation jobs: current prices, point-in-time multiples and their stored tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake import specs
from factorlake.operators import valuation as ops
from factorlake.schemas import CURRENT_PRICES, MULTIPLES
from factorlake.session import fresh_dir
from factorlake.sources import store
from factorlake.sources.tables import merge_price_deliveries as merge_prices
from factorlake.sources.tables import read_table, scan_facts as scan

MULTIPLE_COLUMNS = ["date", "cmp_cd", "item_cd", "val", "multiple"]


def fact_table(spark, tables_dir):
    """The stored long fact table."""
    return read_table(spark, tables_dir, "fin_facts")


def current_price_table(spark, tables_dir):
    """The merged current daily prices (newest delivery per company and day)."""
    return merge_prices(read_table(spark, tables_dir, "stock_prices"))


def today() -> str:
    return _dt.date.today().isoformat()


# ---------------------------------------------------------------- building blocks

def asof_frame(facts: DataFrame, prices: DataFrame, keep_flags: bool = False,
               items: list[int] | None = None) -> DataFrame:
    """The as-of table of every priced company in the TTM universe and the input items."""
    universe = ops.valuation_universe(facts)
    inputs = ops.select_input_facts(facts)
    if items:
        inputs = inputs.filter(F.col("item_cd").isin(items))
    dated = ops.dated_facts(ops.prefer_consolidated(inputs))
    return ops.asof_join_prices(dated, prices, universe, keep_flags=keep_flags, items=items)


def scaled_frame(facts: DataFrame, prices: DataFrame, start: str = specs.PRICE_START,
                 keep_flags: bool = False, items: list[int] | None = None) -> DataFrame:
    return ops.scale_cap(ops.filter_priced_rows(asof_frame(facts, prices, keep_flags, items), start))


def multiples_frame(facts: DataFrame, prices: DataFrame, start: str = specs.PRICE_START,
                    keep_flags: bool = False) -> DataFrame:
    """Exact daily multiples; with ``keep_flags`` also ``cap_reported`` for the band stage."""
    return ops.daily_multiples(scaled_frame(facts, prices, start, keep_flags))


def narrow_multiples(facts: DataFrame, prices: DataFrame, start: str = specs.PRICE_START) -> DataFrame:
    return ops.narrow_types(multiples_frame(facts, prices, start))


def store_multiples(spark: SparkSession, multiples: DataFrame, store_dir: str, run_date: str) -> str:
    """Snapshot the previous multiples, replace them, and store both read layouts.

    `multiples` come in partitions of neighbouring companies, in series order.
    """
    root = store_dir.rstrip("/")
    target = f"{root}/multiples"
    store.snapshot_table(spark, store.read_current(spark, target, MULTIPLES),
                         f"{root}/multiples_snapshots", run_date, MULTIPLES)
    version = store.replace_table(multiples.select(*MULTIPLE_COLUMNS), target)
    store.write_layouts(spark, target, version, MULTIPLES, f"{root}/multiples_by_company", f"{root}/multiples_by_date")
    return version


def in_series_order(multiples: DataFrame) -> DataFrame:
    """Each partition's rows in order of company, item and date, as `store_multiples` wants them."""
    return multiples.sortWithinPartitions("cmp_cd", "item_cd", "date")


# ---------------------------------------------------------------- jobs

def merge_price_deliveries(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge every price delivery into the current daily price table and store it.

    Rerunning over the same deliveries writes the same table.
    """
    target = f"{(store_dir or fresh_dir(spark, 'prices')).rstrip('/')}/current_prices"
    version = store.replace_table(current_price_table(spark, tables_dir), target)
    return store.read_table_version(spark, target, version, CURRENT_PRICES.fieldNames(), CURRENT_PRICES)


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.forward_fill(current_price_table(spark, tables_dir))


def scan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan(fact_table(spark, tables_dir))


def prefer_consolidated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.prefer_consolidated(ops.select_input_facts(fact_table(spark, tables_dir)))


def valuation_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.valuation_universe(fact_table(spark, tables_dir))


def period_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    from factorlake.functions import period_to_date as to_date
    return fact_table(spark, tables_dir).select("yymm").distinct().select("yymm", to_date("yymm").alias("period_date"))


def announce_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    from factorlake.functions import announce_date as publish
    return fact_table(spark, tables_dir).select("yymm").distinct().select("yymm", publish("yymm").alias("announce_date"))


def asof_join_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return asof_frame(fact_table(spark, tables_dir), current_price_table(spark, tables_dir))


def filter_priced_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.filter_priced_rows(asof_frame(fact_table(spark, tables_dir), current_price_table(spark, tables_dir)))


def scale_market_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaled_frame(fact_table(spark, tables_dir), current_price_table(spark, tables_dir))


def daily_multiples_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multiples_frame(fact_table(spark, tables_dir), current_price_table(spark, tables_dir))


def pit_price_to_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's daily price-to-sales ratio from revenue published by that day."""
    scaled = scaled_frame(fact_table(spark, tables_dir), current_price_table(spark, tables_dir),
                          items=[specs.REVENUE_ITEM_CD])
    return ops.price_to_sales(scaled)


def narrow_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return narrow_multiples(fact_table(spark, tables_dir), current_price_table(spark, tables_dir))


def order_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.order_series(narrow_types(spark, tables_dir))


def build_multiples(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                    run_date: str | None = None) -> DataFrame:
    """Build, snapshot and store the daily multiples table; returns it read back in series order."""
    store_dir = store_dir or fresh_dir(spark, "valuation")
    version = store_multiples(spark, in_series_order(narrow_types(spark, tables_dir)), store_dir, run_date or today())
    stored = store.read_table_version(spark, f"{store_dir.rstrip('/')}/multiples", version, MULTIPLE_COLUMNS,
                                      MULTIPLES)
    return ops.order_series(stored)


def layout_by_company(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the multiples clustered by company; returns the stored copy read back."""
    store_dir = store_dir or fresh_dir(spark, "valuation")
    target = f"{store_dir.rstrip('/')}/multiples_by_company"
    version = store.layout_by_company(narrow_types(spark, tables_dir), target)
    return store.read_table_version(spark, target, version, MULTIPLE_COLUMNS, MULTIPLES)
