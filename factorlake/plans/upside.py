"""Upside jobs: trimmed rolling quartile bands of each multiple and their stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake import specs
from factorlake.operators import bands as ops
from factorlake.operators.valuation import NARROW_TYPES_SQL, narrow_types
from factorlake.plans import valuation as val
from factorlake.schemas import MULTIPLES, UPSIDE, UPSIDE_DAYS
from factorlake.session import fresh_dir
from factorlake.sources import commits, store

UPSIDE_COLUMNS = ["date", "cmp_cd", "item_cd", "history_multiple", "upside", "value_q"]

# Read layouts of the upside table.  They hold a day's quartiles side by side, which takes a third of the rows.
BY_COMPANY, BY_DATE = "upside_days_by_company", "upside_days_by_date"

# The stored upside table: trading-day upside rows in stored column order.
UPSIDE_TABLE_SQL = f"""
SELECT date, cmp_cd, item_cd, history_multiple, upside, value_q FROM ({ops.RESTRICT_TO_TRADING_DAYS_SQL})
"""


def _multiples(spark, tables_dir):
    return val.narrow_types(spark, tables_dir)


def upside_rows(flagged: DataFrame, quantiles=tuple(specs.BAND_QUANTILES),
                window: int = specs.BAND_WINDOW, min_periods: int = specs.BAND_MIN_PERIODS,
                factor: float = specs.OUTLIER_FACTOR) -> DataFrame:
    """Upside rows on trading days from exact multiples that carry ``cap_reported``.

    The flag comes from the as-of window, so the trading-day filter needs no
    second join against the price table.
    """
    banded = ops.build_bands(_narrow_with_flag(flagged), quantiles, window, min_periods, factor,
                             traded_col="cap_reported")
    return banded.select(*UPSIDE_COLUMNS)


def upside_days(flagged: DataFrame) -> DataFrame:
    """The rows of `upside_rows` with the quartiles of a day side by side, as `store_upside` wants them."""
    return ops.daily_bands(_narrow_with_flag(flagged), traded_col="cap_reported")


def _narrow_with_flag(flagged: DataFrame) -> DataFrame:
    return flagged.select(
        "date", "cmp_cd", F.col("item_cd").cast("int").alias("item_cd"),
        F.col("multiple").cast("float").alias("multiple"), "cap_reported")


def store_upside(spark: SparkSession, days: DataFrame, store_dir: str, run_date: str) -> str:
    """Snapshot the previous upside table, replace it, and store both read layouts.

    `days` (see `upside_days`) come as the band kernel leaves them: partitions of neighbouring companies, in order
    of item and date.  The layout by company is stored first; the table and the layout by date are made from it.
    """
    root = store_dir.rstrip("/")
    target = f"{root}/upside"
    store.snapshot_table(spark, store.read_current(spark, target, UPSIDE),
                         f"{root}/upside_snapshots", run_date, UPSIDE)
    version = store.replace_table(days.select(*UPSIDE_DAYS.fieldNames()), f"{root}/{BY_COMPANY}")
    store.write_layouts(spark, f"{root}/{BY_COMPANY}", version, UPSIDE_DAYS, target, f"{root}/{BY_DATE}", ops.by_quantile)
    return version


def compute_and_store(spark: SparkSession, facts: DataFrame, prices: DataFrame, store_dir: str,
                      run_date: str, approximate: bool = False,
                      with_multiples: bool = True) -> tuple[str | None, str]:
    """Multiples and upside, stored. Returns their versions.

    Each table comes from its own as-of pass over the prices, since the eight
    multiples of every day take far more space than the prices.  Without
    ``with_multiples`` only the upside table is stored.
    """
    flagged = val.multiples_frame(facts, prices, keep_flags=True)
    mult_version = None
    if with_multiples:
        mult_version = val.store_multiples(spark, val.in_series_order(narrow_types(flagged)), store_dir, run_date)
    days = approx_upside_days(flagged) if approximate else upside_days(flagged)
    up_version = store_upside(spark, days, store_dir, run_date)
    return mult_version, up_version


def approx_upside_days(flagged: DataFrame) -> DataFrame:
    """Upside days whose bands may carry a bounded rank error.

    The exact incremental kernel already runs in O(n log w) per series and has
    rank error 0, which is inside every permitted bound, so it serves this
    request too; no sketch would be cheaper at these window sizes.
    """
    return upside_days(flagged)


# ---------------------------------------------------------------- jobs

def trim_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.trim_outliers(_multiples(spark, tables_dir))


def rolling_quantile_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rolling_quantile_bands(_multiples(spark, tables_dir))


def attach_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.attach_bands(_multiples(spark, tables_dir))


def upside_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.upside_ratio(ops.attach_bands(_multiples(spark, tables_dir)))


def restrict_to_trading_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.restrict_to_trading_days(upside_ratio(spark, tables_dir), val.current_price_table(spark, tables_dir))


def _build(spark, tables_dir, store_dir, run_date, approximate, with_multiples=True):
    store_dir = store_dir or fresh_dir(spark, "valuation")
    _m, version = compute_and_store(spark, val.fact_table(spark, tables_dir), val.current_price_table(spark, tables_dir),
                                    store_dir, run_date or val.today(), approximate, with_multiples)
    return store_dir, version


def build_upside(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                 run_date: str | None = None) -> DataFrame:
    """Build and store the daily upside table of every company, multiple and quartile."""
    store_dir, version = _build(spark, tables_dir, store_dir, run_date, False, with_multiples=False)
    return store.read_table_version(spark, f"{store_dir.rstrip('/')}/upside", version, UPSIDE_COLUMNS, UPSIDE)


def approx_quantile_bands(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                          run_date: str | None = None) -> DataFrame:
    """The upside table with approximate rolling quartiles of bounded rank error."""
    store_dir, version = _build(spark, tables_dir, store_dir, run_date, True, with_multiples=False)
    return store.read_table_version(spark, f"{store_dir.rstrip('/')}/upside", version, UPSIDE_COLUMNS, UPSIDE)


def layout_by_date(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build the upside table and return its by-date copy read back (layout column dropped)."""
    store_dir, version = _build(spark, tables_dir, store_dir, None, False, with_multiples=False)
    days = store.read_version(spark, f"{store_dir.rstrip('/')}/{BY_DATE}", version, store.with_year(UPSIDE_DAYS))
    return ops.by_quantile(days).select(*UPSIDE_COLUMNS)


def latest_day(spark: SparkSession, store_dir: str) -> str | None:
    """The latest date of the upside table that lookups read."""
    version, target = commits.committed_versions(spark, store_dir).get("upside"), f"{store_dir.rstrip('/')}/{BY_DATE}"
    year = store.newest_year(spark, target, version)
    if year is None:
        return None
    stored = store.read_version(spark, target, version, store.with_year(UPSIDE_DAYS))
    return stored.where(F.col("year") == year).agg(F.max("date")).first()[0].isoformat()


def cross_section(spark: SparkSession, store_dir: str, date: str | None = None) -> DataFrame:
    """Multiples, median band and upside of every company on one day, from the stored layouts.

    Reads the last complete refresh, so a refresh that stopped halfway changes
    nothing.  A store without a complete refresh is read at its newest versions.
    """
    root = store_dir.rstrip("/")
    versions = commits.committed_versions(spark, store_dir)
    date = date or latest_day(spark, store_dir)
    if date is None:
        return spark.createDataFrame([], "cmp_cd string, item_cd int, multiple float, history_multiple float, upside float")
    days = store.read_by_date(spark, f"{root}/{BY_DATE}", date, UPSIDE_DAYS, versions.get("upside"))
    up = ops.by_quantile(days).filter(F.col("value_q") == 0.5)
    mult = store.read_by_date(spark, f"{root}/multiples_by_date", date, MULTIPLES, versions.get("multiples"))
    return (up.join(mult.select("cmp_cd", "item_cd", "date", "multiple"), ["cmp_cd", "item_cd", "date"], "left")
            .select("cmp_cd", "item_cd", "multiple", "history_multiple", "upside"))


def company_history(spark: SparkSession, store_dir: str, cmp_cd: str) -> DataFrame:
    """One company's daily multiples, bands and upside from the by-company layouts of the last complete refresh."""
    root = store_dir.rstrip("/")
    versions = commits.committed_versions(spark, store_dir)
    up = ops.by_quantile(store.read_by_company(spark, f"{root}/{BY_COMPANY}", cmp_cd, UPSIDE_DAYS, versions.get("upside")))
    mult = store.read_by_company(spark, f"{root}/multiples_by_company", cmp_cd, MULTIPLES, versions.get("multiples"))
    return (up.join(mult.select("item_cd", "date", "multiple"), ["item_cd", "date"], "left")
            .select("date", "item_cd", "value_q", "multiple", "history_multiple", "upside")
            .orderBy("item_cd", "value_q", "date"))


def valuation_cross_section(spark: SparkSession, tables_dir: str, date: str | None = None,
                            store_dir: str | None = None) -> DataFrame:
    """Every company's multiples, median band and upside on day ``date`` (default: the latest)."""
    store_dir, _version = _build(spark, tables_dir, store_dir, None, False)
    return cross_section(spark, store_dir, date)


VALUATION_CROSS_SECTION_SQL = f"""
WITH upside AS ({UPSIDE_TABLE_SQL}),
multiples AS ({NARROW_TYPES_SQL})
SELECT u.cmp_cd, u.item_cd, m.multiple, u.history_multiple, u.upside
FROM upside u
LEFT JOIN multiples m ON m.cmp_cd = u.cmp_cd AND m.item_cd = u.item_cd AND m.date = u.date
WHERE u.value_q = 0.5 AND u.date = (SELECT max(date) FROM upside)
"""


def company_valuation_history(spark: SparkSession, tables_dir: str, cmp_cd: str = "00000Q",
                              store_dir: str | None = None) -> DataFrame:
    """One company's full daily history of multiples, bands and upside (exact code match)."""
    store_dir, _version = _build(spark, tables_dir, store_dir, None, False)
    return company_history(spark, store_dir, cmp_cd)


COMPANY_VALUATION_HISTORY_SQL = f"""
WITH upside AS ({UPSIDE_TABLE_SQL}),
multiples AS ({NARROW_TYPES_SQL})
SELECT u.date, u.item_cd, u.value_q, m.multiple, u.history_multiple, u.upside
FROM upside u
LEFT JOIN multiples m ON m.cmp_cd = u.cmp_cd AND m.item_cd = u.item_cd AND m.date = u.date
WHERE u.cmp_cd = '00000Q'
"""


def band_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where upside is defined: per company and multiple, trading days, days with a median band,
    the first such day, the covered share and the mean upside on covered days.

    A band needs 255 surviving rows, so young listings and multiples that
    are rarely positive stay uncovered for long; this report shows it.
    The grouping key matches the kernel's partitioning, so it adds no shuffle.
    """
    flagged = val.multiples_frame(val.fact_table(spark, tables_dir), val.current_price_table(spark, tables_dir), keep_flags=True)
    rows = upside_rows(flagged).filter(F.col("value_q") == 0.5)
    banded = F.col("history_multiple") > 0
    return (rows.groupBy("cmp_cd", "item_cd")
            .agg(F.count(F.lit(1)).alias("trading_days"),
                 F.count(F.when(banded, True)).alias("banded_days"),
                 F.min(F.when(banded, F.col("date"))).alias("first_band_date"),
                 F.avg(F.when(banded, F.col("upside").cast("double"))).alias("mean_upside"))
            .withColumn("banded_share", F.col("banded_days") / F.col("trading_days"))
            .select("cmp_cd", "item_cd", "trading_days", "banded_days", "banded_share", "first_band_date",
                    "mean_upside"))


BAND_COVERAGE_SQL = f"""
SELECT cmp_cd, item_cd, count(*) AS trading_days,
       count(*) FILTER (WHERE history_multiple > 0) AS banded_days,
       count(*) FILTER (WHERE history_multiple > 0) / count(*) AS banded_share,
       min(date) FILTER (WHERE history_multiple > 0) AS first_band_date,
       avg(CAST(upside AS DOUBLE)) FILTER (WHERE history_multiple > 0) AS mean_upside
FROM ({UPSIDE_TABLE_SQL})
WHERE value_q = 0.5
GROUP BY cmp_cd, item_cd
"""
