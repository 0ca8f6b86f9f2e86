"""Studies on top of prices and multiples: split-adjusted prices, sector and fair valuations, a factor backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.operators.bands import RESTRICT_TO_TRADING_DAYS_SQL
from factorlake.operators.valuation import FORWARD_FILL_SQL, SCALE_MARKET_CAP_SQL, output_code
from factorlake.sources.tables import MERGE_PRICE_DELIVERIES_SQL

#: Input items of the sector multiples: revenue, gross, operating and net profit, equity, EBITDA.
SECTOR_ITEMS = [121000, 121200, 121500, 122700, 115000, 123000]
EQUITY, NET_INCOME = 115000, 122700

#: Shares of bucket 1 look cheapest.
BUCKETS = 5

#: The exchange's daily price limit.
DAILY_LIMIT = 0.3

# Days with a reported market cap.
TRADING_DAYS_SQL = f"SELECT cmp_cd, trade_date AS date FROM ({MERGE_PRICE_DELIVERIES_SQL}) WHERE market_cap IS NOT NULL"


def sector_valuation(scaled: DataFrame, companies: DataFrame) -> DataFrame:
    """Total market cap over total figure of each sector, day and item.

    `scaled` holds the as-of rows with their market cap and the flag
    cap_reported.  A figure of 0 counts as not published.  Large companies weigh
    more, and a sector with a total loss has a negative multiple.  Companies
    without a sector form one group.  Sums are combined before the shuffle, so a
    large sector is no obstacle.
    """
    kept = scaled.where(F.col("cap_reported") & (F.col("val") != 0)).join(
        companies.select(F.col("Symbol").alias("cmp_cd"), "Sector"), "cmp_cd")
    totals = kept.groupBy("date", "Sector", output_code().alias("item_cd")).agg(
        F.count("*").alias("companies"), F.sum("cap").alias("total_cap"), F.sum("val").alias("total_val"))
    return totals.withColumn("multiple", F.try_divide("total_cap", "total_val"))


SECTOR_VALUATION_SQL = f"""
SELECT s.date, c.Sector,
       CASE s.item_cd WHEN 121000 THEN 900001 WHEN 121200 THEN 900002 WHEN 121500 THEN 900003
                      WHEN 122700 THEN 900004 WHEN 115000 THEN 900005 WHEN 123000 THEN 900007 END AS item_cd,
       count(*) AS companies, CAST(sum(s.cap) AS BIGINT) AS total_cap, sum(s.val) AS total_val,
       CASE WHEN sum(s.val) <> 0 THEN sum(s.cap) / sum(s.val) END AS multiple
FROM ({SCALE_MARKET_CAP_SQL}) s
JOIN listed_companies c ON c.Symbol = s.cmp_cd
JOIN ({TRADING_DAYS_SQL}) t ON t.cmp_cd = s.cmp_cd AND t.date = s.date
WHERE s.val <> 0 AND s.item_cd IN (121000, 121200, 121500, 122700, 115000, 123000)
GROUP BY ALL
"""


def fair_price_to_book(scaled: DataFrame) -> DataFrame:
    """Price-to-book of each company and day against what the market pays that day for the same return on equity.

    Per day, the logarithm of price-to-book is fitted by a least-squares line on
    return on equity.  Upside above 1 marks a share that is cheap for its
    profitability; the upsides of a day multiply to 1.  A net income of 0 counts as
    not published.  Days with fewer than three companies or a single return
    on equity have no rows.
    """
    value = lambda item: F.max(F.when(F.col("item_cd") == item, F.col("val")))
    rows = (scaled.where(F.col("cap_reported") & F.col("item_cd").isin(EQUITY, NET_INCOME)).groupBy("cmp_cd", "date")
            .agg(F.max("cap").alias("cap"), value(EQUITY).alias("equity"), value(NET_INCOME).alias("income"))
            .where("cap > 0 and equity > 0 and income <> 0")
            .select("cmp_cd", "date", (F.col("income") / F.col("equity") * 100).alias("roe"), (F.col("cap") / F.col("equity")).alias("price_to_book")))
    line = rows.groupBy("date").agg(
        F.count("*").alias("n"), F.min("roe").alias("lo"), F.max("roe").alias("hi"),
        F.regr_slope(F.log("price_to_book"), "roe").alias("slope"), F.avg("roe").alias("mean_roe"),
        F.avg(F.log("price_to_book")).alias("mean_log")).where("n >= 3 and lo < hi")
    fair = F.exp(F.col("mean_log") + F.col("slope") * (F.col("roe") - F.col("mean_roe")))
    return (rows.join(line, "date").withColumn("fair_price_to_book", fair)
            .select("cmp_cd", "date", "roe", "price_to_book", "fair_price_to_book",
                    (F.col("fair_price_to_book") / F.col("price_to_book")).alias("upside")))


FAIR_PRICE_TO_BOOK_SQL = f"""
WITH figures AS (
  SELECT s.cmp_cd, s.date, max(s.cap) AS cap, max(s.val) FILTER (WHERE s.item_cd = 115000) AS equity,
         max(s.val) FILTER (WHERE s.item_cd = 122700) AS income
  FROM ({SCALE_MARKET_CAP_SQL}) s JOIN ({TRADING_DAYS_SQL}) t ON t.cmp_cd = s.cmp_cd AND t.date = s.date
  GROUP BY s.cmp_cd, s.date
),
kept AS (
  SELECT cmp_cd, date, income / equity * 100 AS roe, cap / equity AS price_to_book FROM figures
  WHERE cap > 0 AND equity > 0 AND income <> 0
),
line AS (
  SELECT date, regr_slope(ln(price_to_book), roe) AS slope, regr_intercept(ln(price_to_book), roe) AS intercept
  FROM kept GROUP BY date HAVING count(*) >= 3 AND min(roe) < max(roe)
)
SELECT cmp_cd, date, roe, price_to_book, exp(intercept + slope * roe) AS fair_price_to_book,
       exp(intercept + slope * roe) / price_to_book AS upside
FROM kept JOIN line USING (date)
"""


def adjusted_prices(prices: DataFrame, limit: float = DAILY_LIMIT) -> DataFrame:
    """Closing prices with the jumps of share splits taken out of the days before them.

    `prices` are the merged daily prices.  A close that moves beyond the daily
    limit while the market cap stays within it is a split.  Closes since a
    company's last split are unchanged.
    """
    days = Window.partitionBy("cmp_cd").orderBy("trade_date")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("cmp_cd").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    filled = prices.select("cmp_cd", "trade_date", "close", F.last("close", True).over(so_far).alias("price"),
                           F.last("market_cap", True).over(so_far).alias("cap"))
    known = F.when((F.col("price") > 0) & (F.col("cap") > 0), F.struct("price", "cap"))
    moved = filled.withColumn("now", known).withColumn("past", F.last("now", True).over(before))
    p, m = F.col("now.price") / F.col("past.price"), F.col("now.cap") / F.col("past.cap")
    split = ((p < 1 - limit) | (p > 1 + limit)) & m.between(1 - limit, 1 + limit)
    factors = moved.withColumn("factor", F.when(split, p / m))
    adjustment = F.aggregate(F.collect_list("factor").over(later), F.lit(1.0), lambda a, b: a * b)
    return (factors.select("cmp_cd", "trade_date", "close", adjustment.alias("adjustment"))
            .withColumn("adjusted_close", F.col("close") * F.col("adjustment")))


ADJUSTED_PRICES_SQL = f"""
WITH filled AS (
  SELECT f.*, m.close FROM ({FORWARD_FILL_SQL}) f
  JOIN ({MERGE_PRICE_DELIVERIES_SQL}) m ON m.cmp_cd = f.cmp_cd AND m.trade_date = f.trade_date
),
moves AS (
  SELECT cmp_cd, trade_date, close_filled / lag(close_filled) OVER w AS p, market_cap_filled / lag(market_cap_filled) OVER w AS m
  FROM filled WHERE close_filled > 0 AND market_cap_filled > 0
  WINDOW w AS (PARTITION BY cmp_cd ORDER BY trade_date)
),
splits AS (SELECT cmp_cd, trade_date, p / m AS factor FROM moves WHERE (p < 0.7 OR p > 1.3) AND m BETWEEN 0.7 AND 1.3),
adjusted AS (
  SELECT f.cmp_cd, f.trade_date, f.close,
         coalesce((SELECT product(s.factor) FROM splits s WHERE s.cmp_cd = f.cmp_cd AND s.trade_date > f.trade_date), 1.0) AS adjustment
  FROM filled f
)
SELECT *, close * adjustment AS adjusted_close FROM adjusted
"""


def month_ends(upside: DataFrame) -> DataFrame:
    """The last row of each company, item and month (cmp_cd, item_cd, month, date, upside).

    The month's latest day of all companies can only be the last one of a
    company, so a month of rows shrinks to one before anything is shuffled.
    """
    return (upside.groupBy("cmp_cd", "item_cd", F.trunc("date", "month").alias("month"))
            .agg(F.max(F.struct("date", "upside")).alias("last")).select("cmp_cd", "item_cd", "month", "last.date", "last.upside"))


def factor_backtest(monthly: DataFrame, prices: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Mean return to the next formation day of shares ranked by upside (item_cd, date, bucket, members, mean_return).

    `monthly` comes from `month_ends`.  Formation days are the latest date of
    each month.  Companies with a row on that day, a positive upside and a price
    fall into equal buckets per item, the highest upside first.  A price is the
    last known close, so delisted companies stay in at theirs.
    """
    # One row per month: small whatever the number of companies.
    days = monthly.groupBy("month").agg(F.max("date").alias("day"))
    months = (prices.select(F.trunc("trade_date", "month").alias("month")).union(days.select("month")).distinct()
              .join(days, "month", "left"))
    ahead = Window.orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    months = months.withColumn("next", F.first("day", True).over(ahead))

    # The last close of each company up to each formation day since the one before.
    closes = prices.where("close is not null").withColumn("month", F.trunc("trade_date", "month")).join(F.broadcast(months), "month")
    day = F.when(F.col("trade_date") <= F.col("day"), F.col("day")).otherwise(F.col("next"))
    closes = closes.groupBy("cmp_cd", day.alias("day")).agg(F.max_by("close", "trade_date").alias("close")).where("day is not null")

    chosen = (monthly.join(F.broadcast(months.where("day is not null")), "month").where("date = day and next is not null and upside > 0")
              .select("cmp_cd", "day", "next", F.struct("item_cd", "upside").alias("factor")))
    timeline = (chosen.groupBy("cmp_cd", "day", "next").agg(F.collect_list("factor").alias("factors"))  # eight items at most
                .join(closes, ["cmp_cd", "day"], "full"))
    carried = F.last("close", True).over(Window.partitionBy("cmp_cd").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    following = F.lead("close").over(Window.partitionBy("cmp_cd").orderBy("day"))
    next_day = F.lead("day").over(Window.partitionBy("cmp_cd").orderBy("day"))
    # Without a close of its own, the next formation day has the carried one.
    members = (timeline.select("cmp_cd", "day", "next", "factors", carried.alias("close"),
                               F.when(next_day == F.col("next"), following).alias("later"))
               .where("factors is not null and close > 0")
               .select("cmp_cd", "day", (F.coalesce("later", "close") / F.col("close") - 1).alias("gain"), F.inline("factors")))
    group = Window.partitionBy("item_cd", "day")
    position = F.row_number().over(group.orderBy(F.desc("upside"), "cmp_cd")) - 1
    ranked = members.withColumn("bucket", (F.floor(position * buckets / F.count("*").over(group)) + 1).cast("int"))
    return ranked.groupBy("item_cd", F.col("day").alias("date"), "bucket").agg(
        F.count("*").alias("members"), F.avg("gain").alias("mean_return"))


FACTOR_BACKTEST_SQL = f"""
WITH rows AS (SELECT cmp_cd, item_cd, date, upside FROM ({RESTRICT_TO_TRADING_DAYS_SQL}) WHERE value_q = 0.5),
days AS (SELECT max(date) AS day FROM rows GROUP BY date_trunc('month', date)),
periods AS (SELECT day, lead(day) OVER (ORDER BY day) AS next FROM days),
closes AS (SELECT cmp_cd, trade_date, close FROM ({MERGE_PRICE_DELIVERIES_SQL}) WHERE close IS NOT NULL),
chosen AS (SELECT r.cmp_cd, r.item_cd, r.upside, p.day, p.next FROM rows r JOIN periods p ON r.date = p.day WHERE r.upside > 0 AND p.next IS NOT NULL),
priced AS (
  SELECT c.*, a.close AS close, b.close AS later
  FROM chosen c ASOF JOIN closes a ON a.cmp_cd = c.cmp_cd AND c.day >= a.trade_date
  ASOF JOIN closes b ON b.cmp_cd = c.cmp_cd AND c.next >= b.trade_date
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_cd, day ORDER BY upside DESC, cmp_cd) - 1 AS p,
         count(*) OVER (PARTITION BY item_cd, day) AS n
  FROM priced WHERE close > 0
)
SELECT item_cd, day AS date, CAST(5 * p // n + 1 AS INTEGER) AS bucket, count(*) AS members, avg(later / close - 1) AS mean_return
FROM ranked GROUP BY ALL
"""
