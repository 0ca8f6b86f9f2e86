"""Point-in-time valuation multiples.

Facts are dated by their assumed publication date and joined "as of" each
price day: per company and input item the price days and publication days
form one timeline, and the last known figure, close and market cap are
carried forward along it.  The as-of join is one union plus one window
partitioned by (cmp_cd, item_cd), so it costs a single shuffle; every
partition holds one company's series, bounded by the calendar rather than by
the number of companies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake import specs
from factorlake.session import partitions_by_size
from factorlake.sources.tables import MERGE_PRICE_DELIVERIES_SQL
from factorlake.functions import (
    announce_date, divide_multiple, sanitize_multiple, scale_market_cap, to_int_or_null,
)


def prefer_consolidated(facts: DataFrame) -> DataFrame:
    """One value per (term_typ, cmp_cd, item_cd, yymm): the row of the highest fin_typ.

    A zero consolidated value still beats a separate one, and a series may
    switch basis between periods.
    """
    return (facts.groupBy("term_typ", "cmp_cd", "item_cd", "yymm")
            .agg(F.max("fin_typ").alias("fin_typ"), F.max_by("val", "fin_typ").alias("val"))
            .select("term_typ", "cmp_cd", "item_cd", "yymm", "fin_typ", "val"))


PREFER_CONSOLIDATED_SQL = """
WITH s AS (
  SELECT DISTINCT fin_typ, term_typ, cmp_cd, item_cd, yymm, val FROM fin_facts
  WHERE freq = 'yoy'
    AND ((term_typ = 'ttm' AND item_cd IN (121000, 121200, 121500, 122700, 123000, 115000, 315000))
         OR (term_typ = 'y' AND item_cd = 423400))
)
SELECT term_typ, cmp_cd, item_cd, yymm, fin_typ, val FROM (
  SELECT *, row_number() OVER (PARTITION BY term_typ, cmp_cd, item_cd, yymm ORDER BY fin_typ DESC) AS rn FROM s
) WHERE rn = 1
"""


def valuation_universe(facts: DataFrame) -> DataFrame:
    """Companies present in the trailing-twelve-month facts, with their count of items."""
    return (facts.filter(F.col("term_typ") == "ttm")
            .groupBy("cmp_cd").agg(F.count_distinct("item_cd").alias("n_items")))


VALUATION_UNIVERSE_SQL = """
SELECT cmp_cd, count(DISTINCT item_cd) AS n_items FROM fin_facts WHERE term_typ = 'ttm' GROUP BY cmp_cd
"""


def select_input_facts(facts: DataFrame) -> DataFrame:
    """The year-on-year rows of the eight multiple inputs (seven TTM items, annual DPS)."""
    wanted = (
        (F.col("freq") == "yoy")
        & (((F.col("term_typ") == "ttm") & F.col("item_cd").isin(specs.TTM_INPUT_ITEMS))
           | ((F.col("term_typ") == "y") & F.col("item_cd").isin(specs.ANNUAL_INPUT_ITEMS)))
    )
    return facts.filter(wanted).select("fin_typ", "term_typ", "cmp_cd", "item_cd", "yymm", "val")


def dated_facts(preferred: DataFrame) -> DataFrame:
    """Input facts of the multiples dated by publication: (cmp_cd, item_cd, date, yymm, val)."""
    wanted = (((F.col("term_typ") == "ttm") & F.col("item_cd").isin(specs.TTM_INPUT_ITEMS))
              | ((F.col("term_typ") == "y") & F.col("item_cd").isin(specs.ANNUAL_INPUT_ITEMS)))
    return (preferred.filter(wanted)
            .select("cmp_cd", "item_cd", announce_date("yymm").alias("date"), "yymm", "val")
            .filter(F.col("date").isNotNull()))


def forward_fill(prices: DataFrame) -> DataFrame:
    """Last non-null close and market cap of each company at or before each trade date."""
    w = (Window.partitionBy("cmp_cd").orderBy("trade_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return prices.select(
        "cmp_cd", "trade_date",
        F.last("close", ignorenulls=True).over(w).alias("close_filled"),
        F.last("market_cap", ignorenulls=True).over(w).alias("market_cap_filled"),
    )


FORWARD_FILL_SQL = """
WITH m AS (
  SELECT cmp_cd, trade_date,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END AS market_cap
  FROM (SELECT *, row_number() OVER (PARTITION BY cmp_cd, trade_date ORDER BY batch_id DESC) AS rn
        FROM stock_prices) WHERE rn = 1
)
SELECT cmp_cd, trade_date,
  last(close IGNORE NULLS) OVER (PARTITION BY cmp_cd ORDER BY trade_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_filled,
  last(market_cap IGNORE NULLS) OVER (PARTITION BY cmp_cd ORDER BY trade_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS market_cap_filled
FROM m
"""


def asof_join_prices_by_item(facts: DataFrame, prices: DataFrame, universe: DataFrame,
                             keep_flags: bool = False) -> DataFrame:
    """Backward as-of join of published facts onto each company's price days.

    ``facts``: output of :func:`dated_facts`; ``prices``: merged daily prices
    (cmp_cd, trade_date, close, market_cap); ``universe``: companies to price.
    For every priced company in the universe and each of the eight input
    items, the timeline is the union of its price days and the item's
    publication days.  val, market_cap and close are the last non-null value
    at or before each date (a zero is a value).  When two periods share a
    publication date the later period wins.  With ``keep_flags`` the column
    ``cap_reported`` tells whether the date itself carried a market cap.

    This form explodes prices to items before the shuffle; it is kept as the
    cross-check of :func:`asof_join_prices`.
    """
    items = F.array(*[F.lit(code) for code in specs.INPUT_ITEMS])
    price_rows = (prices.join(universe.select("cmp_cd"), "cmp_cd", "left_semi")
                  .select("cmp_cd", F.explode(items).alias("item_cd"),
                          F.col("trade_date").alias("date"),
                          F.lit(None).cast("int").alias("yymm"),
                          F.lit(None).cast("double").alias("val"),
                          "market_cap", "close", F.lit(True).alias("is_price")))
    fact_rows = facts.select("cmp_cd", "item_cd", "date", "yymm", "val",
                             F.lit(None).cast("double").alias("market_cap"),
                             F.lit(None).cast("double").alias("close"),
                             F.lit(False).alias("is_price"))
    timeline = price_rows.unionByName(fact_rows)

    ordered = Window.partitionBy("cmp_cd", "item_cd").orderBy("date", F.col("yymm").asc_nulls_first())
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = timeline.select(
        "cmp_cd", "item_cd", "date",
        F.last("val", ignorenulls=True).over(running).alias("val"),
        F.last("market_cap", ignorenulls=True).over(running).alias("market_cap"),
        F.last("close", ignorenulls=True).over(running).alias("close"),
        (F.lead("date").over(ordered).isNull() | (F.lead("date").over(ordered) != F.col("date")))
        .alias("last_of_date"),
        (F.last(F.when(F.col("is_price") & F.col("market_cap").isNotNull(), F.col("date")),
                ignorenulls=True).over(running) == F.col("date")).alias("cap_reported"),
        F.max("is_price").over(whole).alias("priced"),
    )
    cols = ["cmp_cd", "item_cd", "date", "val", "market_cap", "close"]
    if keep_flags:
        cols.append("cap_reported")
    return filled.filter(F.col("last_of_date") & F.col("priced")).select(*cols)


def asof_join_prices(facts: DataFrame, prices: DataFrame, universe: DataFrame,
                     keep_flags: bool = False, items: list[int] | None = None) -> DataFrame:
    """Backward as-of join of published facts onto each company's price days.

    Same result as :func:`asof_join_prices_by_item`, planned for scale: the
    window is keyed by company alone, so every price row crosses the shuffle
    once instead of once per item.  Rows are expanded to items only after the
    window, and each item keeps the company's price days plus its own
    publication days.  Each partition holds neighbouring companies, few enough
    for one task whatever the size of the input, which also serves any later
    grouping by company and storing by company.  ``items`` limits the input
    items carried (all eight by default).
    """
    codes = list(items or specs.INPUT_ITEMS)
    facts = facts.filter(F.col("item_cd").isin(codes))
    none_d, none_i = F.lit(None).cast("double"), F.lit(None).cast("int")
    price_rows = (prices.join(F.broadcast(universe.select("cmp_cd")), "cmp_cd", "left_semi")
                  .select("cmp_cd", F.col("trade_date").alias("date"), none_i.alias("yymm"), "market_cap", "close",
                          F.lit(True).alias("is_price"), none_i.alias("item_cd"), none_d.alias("val")))
    fact_rows = facts.select("cmp_cd", "date", "yymm", none_d.alias("market_cap"), none_d.alias("close"),
                             F.lit(False).alias("is_price"), "item_cd", "val")
    timeline = price_rows.unionByName(fact_rows).repartitionByRange(partitions_by_size(prices), "cmp_cd")
    ordered = Window.partitionBy("cmp_cd").orderBy("date", F.col("yymm").asc_nulls_first())
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    on_this_date = lambda flag: F.coalesce(
        F.last(F.when(flag, F.col("date")), ignorenulls=True).over(running) == F.col("date"), F.lit(False))
    filled = timeline.select(
        "cmp_cd", "date",
        F.last("market_cap", ignorenulls=True).over(running).alias("market_cap"),
        F.last("close", ignorenulls=True).over(running).alias("close"),
        *[F.last(F.when(F.col("item_cd") == c, F.col("val")), ignorenulls=True).over(running).alias(f"v{k}") for k, c in enumerate(codes)],
        on_this_date(F.col("is_price")).alias("price_day"),
        *[on_this_date(F.col("item_cd") == c).alias(f"a{k}") for k, c in enumerate(codes)],
        F.coalesce(F.last(F.when(F.col("is_price") & F.col("market_cap").isNotNull(), F.col("date")),
                          ignorenulls=True).over(running) == F.col("date"), F.lit(False)).alias("cap_reported"),
        (F.lead("date").over(ordered).isNull() | (F.lead("date").over(ordered) != F.col("date"))).alias("last_of_date"),
        F.max("is_price").over(whole).alias("priced"),
    ).filter(F.col("last_of_date") & F.col("priced"))
    per_item = F.array(*[F.struct(F.lit(c).alias("item_cd"), F.col(f"v{k}").alias("val"),
                                  (F.col("price_day") | F.col(f"a{k}")).alias("on_timeline"))
                         for k, c in enumerate(codes)])
    rows = (filled.select("cmp_cd", "date", "market_cap", "close", "cap_reported", F.inline(per_item))
            .filter(F.col("on_timeline")))
    cols = ["cmp_cd", "item_cd", "date", "val", "market_cap", "close"]
    if keep_flags:
        cols.append("cap_reported")
    return rows.select(*cols)


ASOF_JOIN_PRICES_SQL = f"""
WITH merged AS ({MERGE_PRICE_DELIVERIES_SQL}),
preferred AS ({PREFER_CONSOLIDATED_SQL}),
dated AS (
  SELECT cmp_cd, item_cd, yymm, val,
         CAST(make_date(yymm // 100, yymm % 100, 20)
              + to_months(CASE WHEN yymm % 100 = 12 THEN 3 ELSE 2 END) AS DATE) AS date
  FROM preferred WHERE yymm % 100 BETWEEN 1 AND 12
),
published AS (
  SELECT cmp_cd, item_cd, date, val FROM (
    SELECT *, row_number() OVER (PARTITION BY cmp_cd, item_cd, date ORDER BY yymm DESC) AS rn
    FROM dated WHERE val IS NOT NULL
  ) WHERE rn = 1
),
priced AS (
  SELECT DISTINCT cmp_cd FROM merged
  WHERE cmp_cd IN (SELECT cmp_cd FROM fin_facts WHERE term_typ = 'ttm')
),
items AS (SELECT unnest([121000, 121200, 121500, 122700, 115000, 315000, 123000, 423400]) AS item_cd),
timeline AS (
  SELECT m.cmp_cd, i.item_cd, m.trade_date AS date FROM merged m JOIN priced USING (cmp_cd) CROSS JOIN items i
  UNION
  SELECT d.cmp_cd, d.item_cd, d.date FROM dated d JOIN priced USING (cmp_cd)
),
caps AS (SELECT cmp_cd, trade_date, market_cap FROM merged WHERE market_cap IS NOT NULL),
closes AS (SELECT cmp_cd, trade_date, close FROM merged WHERE close IS NOT NULL)
SELECT t.cmp_cd, CAST(t.item_cd AS INTEGER) AS item_cd, t.date, p.val, k.market_cap, c.close
FROM timeline t
ASOF LEFT JOIN published p ON t.cmp_cd = p.cmp_cd AND t.item_cd = p.item_cd AND t.date >= p.date
ASOF LEFT JOIN caps k ON t.cmp_cd = k.cmp_cd AND t.date >= k.trade_date
ASOF LEFT JOIN closes c ON t.cmp_cd = c.cmp_cd AND t.date >= c.trade_date
"""


def filter_priced_rows(asof: DataFrame, start: str = specs.PRICE_START) -> DataFrame:
    """Keep rows with a positive carried market cap from ``start`` on; null val and close become 0."""
    return (asof.filter((F.col("market_cap") > 0) & (F.col("date") >= F.lit(start).cast("date")))
            .withColumn("val", F.coalesce("val", F.lit(0.0)))
            .withColumn("close", F.coalesce("close", F.lit(0.0))))


FILTER_PRICED_ROWS_SQL = f"""
SELECT cmp_cd, item_cd, date, coalesce(val, 0.0) AS val, market_cap, coalesce(close, 0.0) AS close
FROM ({ASOF_JOIN_PRICES_SQL})
WHERE market_cap > 0 AND date >= DATE '2000-01-01'
"""

SCALE_MARKET_CAP_SQL = f"""
SELECT cmp_cd, item_cd, date, val, CAST(trunc(market_cap / 100000000) AS BIGINT) AS cap, close
FROM ({FILTER_PRICED_ROWS_SQL})
"""


def scale_cap(priced: DataFrame) -> DataFrame:
    """Replace market_cap by ``cap``: whole units of 100 million won, truncated."""
    cols = [c if c != "market_cap" else scale_market_cap("market_cap").alias("cap") for c in priced.columns]
    return priced.select(*cols)


def _multiple_expr() -> F.Column:
    expr = None
    for out_cd, in_cd, _term, kind in specs.MULTIPLE_SPECS:
        if kind == "cap":
            value = divide_multiple("cap", "val")
        elif kind == "close":
            value = divide_multiple("close", "val")
        else:
            value = divide_multiple("val", "close", scale=100.0)
        cond = F.col("item_cd") == in_cd
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def output_code() -> F.Column:
    """Code of the multiple that the input item in item_cd feeds."""
    expr = None
    for out_cd, in_cd, _term, _kind in specs.MULTIPLE_SPECS:
        cond = F.col("item_cd") == in_cd
        expr = F.when(cond, F.lit(out_cd)) if expr is None else expr.when(cond, F.lit(out_cd))
    return expr


def daily_multiples(scaled: DataFrame) -> DataFrame:
    """All eight multiples in double precision, recoded to 9000xx; extra columns pass through."""
    extra = [c for c in scaled.columns if c not in ("cmp_cd", "item_cd", "date", "val", "cap", "close")]
    return scaled.select(
        "cmp_cd", output_code().alias("item_cd"), "date", "val",
        sanitize_multiple(_multiple_expr()).alias("multiple"), *extra)


DAILY_MULTIPLES_EXACT_SQL = f"""
WITH scaled AS ({SCALE_MARKET_CAP_SQL}),
raw AS (
  SELECT cmp_cd, item_cd, date, val,
         CASE WHEN item_cd = 315000 THEN CAST(close AS DOUBLE) ELSE CAST(cap AS DOUBLE) END AS num,
         val AS den, 1.0 AS scale
  FROM scaled WHERE item_cd <> 423400
  UNION ALL
  SELECT cmp_cd, item_cd, date, val, val AS num, close AS den, 100.0 AS scale
  FROM scaled WHERE item_cd = 423400
),
ratio AS (
  SELECT cmp_cd, item_cd, date, val,
         CASE WHEN den = 0 THEN (CASE WHEN num > 0 THEN 0.0 END) ELSE num / den * scale END AS m
  FROM raw
)
SELECT cmp_cd,
       CASE item_cd WHEN 121000 THEN 900001 WHEN 121200 THEN 900002 WHEN 121500 THEN 900003
                    WHEN 122700 THEN 900004 WHEN 115000 THEN 900005 WHEN 315000 THEN 900006
                    WHEN 123000 THEN 900007 WHEN 423400 THEN 900008 END AS item_cd,
       date, val,
       CASE WHEN isnan(m) THEN NULL WHEN m = 'infinity'::DOUBLE THEN 0.0 ELSE m END AS multiple
FROM ratio
"""


def narrow_types(multiples: DataFrame) -> DataFrame:
    """Stored compact types: val truncated to int (null outside the range), multiple as float."""
    return multiples.select(
        "date", "cmp_cd", F.col("item_cd").cast("int").alias("item_cd"),
        to_int_or_null("val").alias("val"), F.col("multiple").cast("float").alias("multiple"))


NARROW_TYPES_SQL = f"""
SELECT date, cmp_cd, CAST(item_cd AS INTEGER) AS item_cd,
       CASE WHEN trunc(val) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(val) AS INTEGER) END AS val,
       CAST(multiple AS FLOAT) AS multiple
FROM ({DAILY_MULTIPLES_EXACT_SQL})
"""


def order_series(multiples: DataFrame) -> DataFrame:
    """Rows in ascending order of company code (as text), item and date."""
    return multiples.orderBy("cmp_cd", "item_cd", "date")


def price_to_sales(scaled: DataFrame) -> DataFrame:
    """Daily price-to-sales from the revenue rows of the as-of table."""
    return (scaled.filter(F.col("item_cd") == specs.REVENUE_ITEM_CD)
            .select("cmp_cd", "date", F.col("val").alias("revenue_ttm"), "cap",
                    divide_multiple("cap", "val").alias("psr")))


PIT_PRICE_TO_SALES_SQL = f"""
SELECT cmp_cd, date, val AS revenue_ttm, cap,
       CASE WHEN val = 0 THEN (CASE WHEN cap > 0 THEN 0.0 END) ELSE cap / val END AS psr
FROM ({SCALE_MARKET_CAP_SQL})
WHERE item_cd = 121000
"""
