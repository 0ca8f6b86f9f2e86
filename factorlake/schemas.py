"""Declared schemas of the input tables and of every stored result."""

from pyspark.sql.types import (
    DateType, DoubleType, FloatType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from factorlake.specs import BAND_QUANTILES

PAGE_KEY = ["cmp_cd", "statement", "fin_typ", "term_typ"]
SERIES_KEY = ["fin_typ", "term_typ", "cmp_cd", "item_cd"]
FACT_KEY = ["fin_typ", "term_typ", "cmp_cd", "item_cd", "yymm", "freq"]


def _struct(*fields):
    return StructType([StructField(name, typ, True) for name, typ in fields])


FINANCE_MASTER = _struct(("item_cd", IntegerType()), ("item_typ", StringType()), ("item_nm", StringType()))

LISTED_COMPANIES = _struct(
    ("Symbol", StringType()), ("Name", StringType()), ("Market", StringType()),
    ("Sector", StringType()), ("ListingDate", DateType()),
)

FIN_PAGES = _struct(
    ("fetch_id", LongType()), ("cmp_cd", StringType()), ("statement", StringType()),
    ("fin_typ", IntegerType()), ("term_typ", StringType()), ("fetched_at", TimestampType()),
    ("status", IntegerType()), ("html", StringType()),
)

FIN_FACTS = _struct(
    ("fin_typ", IntegerType()), ("term_typ", StringType()), ("cmp_cd", StringType()),
    ("item_cd", IntegerType()), ("yymm", IntegerType()), ("val", DoubleType()),
    ("change_val", DoubleType()), ("change_pct", DoubleType()), ("freq", StringType()),
)

STOCK_PRICES = _struct(
    ("cmp_cd", StringType()), ("trade_date", DateType()), ("close", DoubleType()),
    ("market_cap", DoubleType()), ("volume", LongType()), ("batch_id", LongType()),
    ("loaded_at", TimestampType()),
)

CELLS = _struct(
    ("cmp_cd", StringType()), ("statement", StringType()), ("fin_typ", IntegerType()),
    ("term_typ", StringType()), ("row_pos", IntegerType()), ("col_pos", IntegerType()),
    ("label", StringType()), ("period_label", StringType()), ("raw", StringType()),
)

CURRENT_PRICES = _struct(
    ("cmp_cd", StringType()), ("trade_date", DateType()), ("close", DoubleType()),
    ("market_cap", DoubleType()), ("volume", LongType()), ("batch_id", LongType()), ("deliveries", IntegerType()),
)

MULTIPLES = _struct(
    ("date", DateType()), ("cmp_cd", StringType()), ("item_cd", IntegerType()),
    ("val", IntegerType()), ("multiple", FloatType()),
)

UPSIDE = _struct(
    ("date", DateType()), ("cmp_cd", StringType()), ("item_cd", IntegerType()),
    ("history_multiple", FloatType()), ("upside", FloatType()), ("value_q", FloatType()),
)

# The upside rows of one company, multiple and day side by side: history and upside of each quartile, lowest first.
UPSIDE_DAYS = _struct(
    ("date", DateType()), ("cmp_cd", StringType()), ("item_cd", IntegerType()),
    *((f"{name}{k}", FloatType()) for k in range(len(BAND_QUANTILES)) for name in "hu"),
)

FIGURES = _struct(
    ("fin_typ", IntegerType()), ("term_typ", StringType()), ("cmp_cd", StringType()), ("item_cd", IntegerType()),
    ("yymm", IntegerType()), ("val", DoubleType()), ("known_from", TimestampType()), ("known_to", TimestampType()),
)

TABLE_SCHEMAS = {
    "finance_master": FINANCE_MASTER,
    "listed_companies": LISTED_COMPANIES,
    "fin_pages": FIN_PAGES,
    "history_pages": FIN_PAGES,
    "fin_facts": FIN_FACTS,
    "stock_prices": STOCK_PRICES,
}
