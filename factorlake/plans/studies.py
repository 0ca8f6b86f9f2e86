"""Study jobs: they read the input tables and store nothing but intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlake.operators import market
from factorlake.operators import studies as ops
from factorlake.operators.valuation import narrow_types
from factorlake.plans import upside, valuation
from factorlake.plans.statements import listed_companies


def _scaled(spark: SparkSession, tables_dir: str, items: list[int]) -> DataFrame:
    return valuation.scaled_frame(valuation.fact_table(spark, tables_dir), valuation.current_price_table(spark, tables_dir),
                                  keep_flags=True, items=items)


def sector_valuation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the market valued each sector as a whole on every trading day."""
    return ops.sector_valuation(_scaled(spark, tables_dir, ops.SECTOR_ITEMS), listed_companies(spark, tables_dir))


def fair_price_to_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares that are cheap or dear for their profitability, on every trading day."""
    return ops.fair_price_to_book(_scaled(spark, tables_dir, [ops.EQUITY, ops.NET_INCOME]))


def market_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a whole market is cheap or dear against its own past five years."""
    flagged = valuation.multiples_frame(valuation.fact_table(spark, tables_dir), valuation.current_price_table(spark, tables_dir), keep_flags=True)
    return market.market_bands(narrow_types(flagged.where("cap_reported")), listed_companies(spark, tables_dir))


def adjusted_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company's closing prices without the jumps of share splits."""
    return ops.adjusted_prices(valuation.current_price_table(spark, tables_dir))


def factor_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether shares that looked cheap against their own history earned more in the month after."""
    prices = valuation.current_price_table(spark, tables_dir)
    flagged = valuation.multiples_frame(valuation.fact_table(spark, tables_dir), prices, keep_flags=True)
    monthly = ops.month_ends(upside.upside_rows(flagged, quantiles=(0.5,))).checkpoint()
    return ops.factor_backtest(monthly, prices)
