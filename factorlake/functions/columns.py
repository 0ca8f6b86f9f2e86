"""Column expressions built only from Spark's built-in functions.

All of them stay inside whole-stage code generation; none raises under ANSI
mode for dirty input (bad numbers and bad months give null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorlake import specs

# Plain decimal numbers after thousands commas are removed: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric_text(raw) -> Column:
    """True when the text, trimmed and with commas removed, is a plain decimal number."""
    return F.regexp_replace(F.trim(_col(raw)), ",", "").rlike(NUMBER_PATTERN)


def parse_amount(raw) -> Column:
    """Statement cell text -> double; commas dropped, markers and junk give null."""
    text = F.regexp_replace(F.trim(_col(raw)), ",", "")
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_period(label) -> Column:
    """Period header such as '2021.12' -> 202112 from its first four and last two characters."""
    label = _col(label)
    digits = F.concat(F.substring(label, 1, 4), F.substring(label, -2, 2))
    return F.when((F.length(label) >= 6) & digits.rlike("^[0-9]{6}$"), digits.cast("int"))


def period_to_date(yymm) -> Column:
    """YYYYMM -> first day of that month; months outside 1..12 give null."""
    yymm = _col(yymm)
    year, month = F.floor(yymm / 100).cast("int"), F.pmod(yymm, F.lit(100))
    return F.when(month.between(1, 12), F.make_date(year, month, F.lit(1)))


def announce_date(yymm) -> Column:
    """Assumed publication date of a fiscal period, the guard against look-ahead.

    The 20th of the second month after the period ends, or of the third month
    for December year ends (annual reports take longer).
    """
    yymm = _col(yymm)
    year, month = F.floor(yymm / 100).cast("int"), F.pmod(yymm, F.lit(100))
    lag_months = F.when(month == 12, F.lit(3)).otherwise(F.lit(2))
    return F.when(month.between(1, 12), F.add_months(F.make_date(year, month, F.lit(20)), lag_months))


def nan_to_null(c) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def scale_market_cap(market_cap) -> Column:
    """Market cap in won -> whole units of 100 million won, truncated toward zero."""
    return (_col(market_cap) / F.lit(float(specs.MARKET_CAP_UNIT))).cast("long")


def divide_multiple(numerator, divisor, scale: float | None = None) -> Column:
    """numerator / divisor (times scale); a zero divisor gives 0 for a positive numerator, else null."""
    numerator, divisor = _col(numerator).cast("double"), _col(divisor).cast("double")
    ratio = numerator / divisor
    if scale is not None:
        ratio = ratio * F.lit(scale)
    return (F.when(divisor == 0, F.when(numerator > 0, F.lit(0.0)))
            .otherwise(ratio))


def sanitize_growth(pct) -> Column:
    """Infinite growth is stored as +-9999; NaN becomes null."""
    pct = _col(pct)
    return (F.when(F.isnan(pct), F.lit(None).cast("double"))
            .when(pct == float("inf"), F.lit(specs.GROWTH_INF))
            .when(pct == float("-inf"), F.lit(-specs.GROWTH_INF))
            .otherwise(pct))


def sanitize_multiple(multiple) -> Column:
    """A multiple of +infinity is stored as 0; NaN becomes null."""
    multiple = _col(multiple)
    return (F.when(F.isnan(multiple), F.lit(None).cast("double"))
            .when(multiple == float("inf"), F.lit(0.0))
            .otherwise(multiple))


def to_int_or_null(c) -> Column:
    """Truncate toward zero to a 32-bit int; values outside the int range give null."""
    return _col(c).try_cast("int")


PERIOD_TO_DATE_SQL = """
SELECT yymm, CASE WHEN yymm % 100 BETWEEN 1 AND 12 THEN make_date(yymm // 100, yymm % 100, 1) END AS period_date
FROM (SELECT DISTINCT yymm FROM fin_facts)
"""

ANNOUNCE_DATE_SQL = """
SELECT yymm,
       CASE WHEN yymm % 100 BETWEEN 1 AND 12 THEN
         CAST(make_date(yymm // 100, yymm % 100, 20)
              + to_months(CASE WHEN yymm % 100 = 12 THEN 3 ELSE 2 END) AS DATE) END AS announce_date
FROM (SELECT DISTINCT yymm FROM fin_facts)
"""

# The same column rules for DuckDB SQL: a period label as YYYYMM and statement cell text as a number.
PERIOD_NUMBER_SQL = ("CASE WHEN length({c}) >= 6 AND regexp_matches(substr({c}, 1, 4) || right({c}, 2), '^[0-9]{{6}}$') "
                     "THEN CAST(substr({c}, 1, 4) || right({c}, 2) AS INTEGER) END")
AMOUNT_SQL = ("CASE WHEN regexp_matches(replace(trim({c}), ',', ''), '" + NUMBER_PATTERN + "') "
              "THEN CAST(replace(trim({c}), ',', '') AS DOUBLE) END")


def sql_literal(value) -> str:
    """A Python string or number as a SQL literal."""
    return "'" + value.replace("'", "''") + "'" if isinstance(value, str) else repr(value)


def sql_list(values) -> str:
    return "(" + ", ".join(sql_literal(v) for v in values) + ")"
