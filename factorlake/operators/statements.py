"""Statement cells -> clean long facts.

Page-level rules (financial layout, annual stub, invalid revenue periods,
margins) are windows or aggregations keyed by the page.  Cells come out of
the page parser still hash-partitioned by the page key (the latest-fetch
aggregation put them there), so these steps add no shuffle; the
completeness rule and the growth windows then share one exchange on
(cmp_cd, fin_typ, term_typ).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake import specs
from factorlake.functions import parse_amount, parse_period
from factorlake.functions.columns import AMOUNT_SQL, PERIOD_NUMBER_SQL, sql_list, sql_literal
from factorlake.operators.growth import growth_by_frequency_sql
from factorlake.schemas import PAGE_KEY
from factorlake.sources.pages import PARSE_STATEMENT_PAGES_SQL

FACT_COLUMNS = ["fin_typ", "term_typ", "cmp_cd", "item_cd", "yymm", "val"]
CELL_COLUMNS = ["cmp_cd", "statement", "fin_typ", "term_typ", "row_pos", "col_pos", "label",
                "period_label", "raw"]


# ---------------------------------------------------------------- reference SQL building blocks
# Each takes the SQL of a cell set and returns the SQL of the rule applied to it (DuckDB dialect).

_PAGE_MATCH = "{a}.cmp_cd = {b}.cmp_cd AND {a}.statement = {b}.statement AND {a}.fin_typ = {b}.fin_typ " \
              "AND {a}.term_typ = {b}.term_typ"


def _with_yymm_sql(cells: str) -> str:
    return f"SELECT *, {PERIOD_NUMBER_SQL.format(c='period_label')} AS yymm FROM ({cells})"


def _flags_sql(cells: str) -> str:
    return f"""
SELECT cmp_cd, statement, fin_typ, term_typ,
       NOT bool_or(coalesce(label = CASE WHEN statement = 'income' THEN {sql_literal(specs.REVENUE_LABEL)}
                                         ELSE {sql_literal(specs.TOTAL_ASSETS_LABEL)} END, false)) AS financial
FROM ({cells})
WHERE statement IN ('income', 'balancesheet')
GROUP BY cmp_cd, statement, fin_typ, term_typ
"""


def _drop_stub_sql(cells: str) -> str:
    return f"""
WITH cells AS ({cells}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cmp_cd, statement, fin_typ, term_typ ORDER BY yymm DESC) AS rk
  FROM (SELECT DISTINCT cmp_cd, statement, fin_typ, term_typ, yymm FROM cells WHERE yymm IS NOT NULL)
),
stubs AS (
  SELECT a.cmp_cd, a.statement, a.fin_typ, a.term_typ, a.yymm
  FROM ranked a JOIN ranked b ON {_PAGE_MATCH.format(a="b", b="a")} AND b.rk = 2
  WHERE a.rk = 1 AND a.term_typ = 'y' AND a.yymm % 100 <> b.yymm % 100
)
SELECT c.* FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM stubs s WHERE {_PAGE_MATCH.format(a="s", b="c")} AND s.yymm = c.yymm)
"""


def _drop_invalid_sql(cells: str) -> str:
    return f"""
WITH cells AS ({cells}),
bad AS (
  SELECT DISTINCT cmp_cd, statement, fin_typ, term_typ, col_pos FROM cells
  WHERE statement = 'income' AND label = {sql_literal(specs.REVENUE_LABEL)}
    AND (raw = {sql_literal(specs.INVALID_REVENUE_MARKER)} OR {AMOUNT_SQL.format(c="raw")} <= 0)
)
SELECT c.* FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE {_PAGE_MATCH.format(a="b", b="c")} AND b.col_pos = c.col_pos)
"""


def _named_sql(cells: str, flags: str) -> str:
    """Cells plus ``financial`` and ``item_nm`` (income aliases, financial balance totals)."""
    income = " ".join(f"WHEN c.statement = 'income' AND c.label = {sql_literal(raw)} THEN {sql_literal(name)}"
                      for raw, name in specs.INCOME_ALIASES.items())
    balance = " ".join(
        f"WHEN c.statement = 'balancesheet' AND f.financial AND c.label = {sql_literal(raw)} THEN {sql_literal(name)}"
        for raw, name in specs.FINANCIAL_BALANCE_ALIASES.items())
    return f"""
SELECT c.*, f.financial, CASE {income} {balance} ELSE c.label END AS item_nm
FROM ({cells}) c JOIN ({flags}) f ON {_PAGE_MATCH.format(a="f", b="c")}
"""


def _master_items_sql(named: str) -> str:
    kinds = " ".join(f"WHEN {sql_literal(stmt)} THEN {sql_literal(typ)}" for stmt, typ in specs.STATEMENT_ITEM_TYPES.items())
    return f"""
SELECT n.* FROM ({named}) n
WHERE EXISTS (SELECT 1 FROM finance_master m
              WHERE m.item_nm = n.item_nm AND m.item_typ = CASE n.statement {kinds} END)
"""


def _excluded_sql(items: str) -> str:
    return f"""
SELECT * FROM ({items})
WHERE NOT coalesce((statement = 'income' AND fin_typ = 1 AND item_nm IN {sql_list(specs.SEPARATE_EXCLUDED_ITEMS)})
                   OR (statement = 'income' AND financial AND item_nm IN {sql_list(specs.FINANCIAL_EXCLUDED_ITEMS)}),
                   false)
"""


def _ratios_sql(named: str) -> str:
    """Margin ratio rows (fin_typ, term_typ, cmp_cd, statement, item_nm, yymm, val) of non-financial income pages."""
    items = [specs.REVENUE_ITEM] + list(specs.MARGIN_RATIOS.values())
    values = ", ".join(f"max({AMOUNT_SQL.format(c='raw')}) FILTER (WHERE item_nm = {sql_literal(n)}) AS v{i}"
                       for i, n in enumerate(items))
    rows = " UNION ALL ".join(
        f"SELECT fin_typ, term_typ, cmp_cd, 'income' AS statement, {sql_literal(name)} AS item_nm, yymm, "
        f"CASE WHEN v0 = 0 THEN NULL ELSE v{items.index(num)} / v0 * 100 END AS val FROM per_period"
        for name, num in specs.MARGIN_RATIOS.items())
    return f"""
WITH per_period AS (
  SELECT cmp_cd, fin_typ, term_typ, yymm, {values}
  FROM ({named}) WHERE statement = 'income' AND NOT financial
  GROUP BY cmp_cd, statement, fin_typ, term_typ, yymm
)
{rows}
"""


def _long_sql(rows: str) -> str:
    return f"SELECT fin_typ, term_typ, cmp_cd, statement, item_nm, yymm, {AMOUNT_SQL.format(c='raw')} AS val FROM ({rows})"


def _coded_sql(long: str) -> str:
    return f"""
SELECT l.fin_typ, l.term_typ, l.cmp_cd, m.item_cd, l.yymm, l.val
FROM ({long}) l JOIN finance_master m ON m.item_nm = l.item_nm
"""


def _page():
    return Window.partitionBy(*PAGE_KEY)


def with_financial_flag(cells: DataFrame) -> DataFrame:
    """Adds ``financial``: income pages without a revenue row, balance pages without total assets."""
    marker = (F.when(F.col("statement") == "income", F.lit(specs.REVENUE_LABEL))
              .when(F.col("statement") == "balancesheet", F.lit(specs.TOTAL_ASSETS_LABEL)))
    has_marker = F.bool_or(F.coalesce(F.col("label") == marker, F.lit(False))).over(_page())
    return cells.withColumn("financial", F.when(marker.isNotNull(), ~has_marker).otherwise(F.lit(False)))


def flag_financial_layout(cells: DataFrame) -> DataFrame:
    """One row per income or balance page with its financial-sector flag."""
    scoped = cells.filter(F.col("statement").isin("income", "balancesheet"))
    marker = (F.when(F.col("statement") == "income", F.lit(specs.REVENUE_LABEL))
              .otherwise(F.lit(specs.TOTAL_ASSETS_LABEL)))
    return (scoped.groupBy(*PAGE_KEY)
            .agg((~F.bool_or(F.coalesce(F.col("label") == marker, F.lit(False)))).alias("financial")))


FLAG_FINANCIAL_LAYOUT_SQL = _flags_sql(PARSE_STATEMENT_PAGES_SQL)


def with_yymm(cells: DataFrame) -> DataFrame:
    return cells.withColumn("yymm", parse_period("period_label"))


def drop_annual_stub(cells: DataFrame) -> DataFrame:
    """On annual pages, drop the newest period when its month differs from the next newest."""
    cells = cells if "yymm" in cells.columns else with_yymm(cells)
    newest = F.max("yymm").over(_page())
    annual = cells.withColumn("_newest", newest)
    annual = annual.withColumn("_second", F.max(F.when(F.col("yymm") < F.col("_newest"), F.col("yymm")))
                               .over(_page()))
    stub = ((F.col("term_typ") == "y") & F.col("_second").isNotNull()
            & (F.pmod(F.col("_newest"), F.lit(100)) != F.pmod(F.col("_second"), F.lit(100)))
            & (F.col("yymm") == F.col("_newest")))
    return annual.filter(~F.coalesce(stub, F.lit(False))).drop("_newest", "_second")


DROP_ANNUAL_STUB_SQL = _drop_stub_sql(_with_yymm_sql(PARSE_STATEMENT_PAGES_SQL))


def drop_invalid_revenue_periods(cells: DataFrame) -> DataFrame:
    """Drop every cell of an income period whose revenue is the invalid marker or not positive.

    Financial pages have no revenue row, so no period of theirs is invalid.
    """
    revenue = (F.col("statement") == "income") & (F.col("label") == specs.REVENUE_LABEL)
    bad = revenue & ((F.col("raw") == specs.INVALID_REVENUE_MARKER) | (parse_amount("raw") <= 0))
    period = Window.partitionBy(*PAGE_KEY, "col_pos")
    return (cells.withColumn("_bad", F.bool_or(F.coalesce(bad, F.lit(False))).over(period))
            .filter(~F.col("_bad")).drop("_bad"))


DROP_INVALID_REVENUE_PERIODS_SQL = _drop_invalid_sql(PARSE_STATEMENT_PAGES_SQL)


def _alias_expr(label: F.Column, mapping: dict) -> F.Column:
    expr = None
    for raw, name in mapping.items():
        expr = F.when(label == raw, F.lit(name)) if expr is None else expr.when(label == raw, F.lit(name))
    return expr


def normalize_labels(cells: DataFrame) -> DataFrame:
    """Adds ``item_nm``: income aliases, and totals for financial balance pages; others unchanged."""
    cells = cells if "financial" in cells.columns else with_financial_flag(cells)
    label = F.col("label")
    income = _alias_expr(label, specs.INCOME_ALIASES)
    balance = _alias_expr(label, specs.FINANCIAL_BALANCE_ALIASES)
    name = (F.when((F.col("statement") == "income") & income.isNotNull(), income)
            .when((F.col("statement") == "balancesheet") & F.col("financial") & balance.isNotNull(), balance)
            .otherwise(label))
    return cells.withColumn("item_nm", name)



NORMALIZE_LABELS_SQL = f"""
SELECT cmp_cd, statement, fin_typ, term_typ, row_pos, col_pos, label, item_nm FROM ({_named_sql(
    f"SELECT * FROM ({PARSE_STATEMENT_PAGES_SQL}) WHERE statement IN ('income', 'balancesheet')",
    FLAG_FINANCIAL_LAYOUT_SQL)})
"""


def master_names(master: DataFrame) -> DataFrame:
    """(statement, item_nm) pairs that each statement may keep, from the item master."""
    statement = None
    for stmt, typ in specs.STATEMENT_ITEM_TYPES.items():
        cond = F.col("item_typ") == typ
        statement = F.when(cond, F.lit(stmt)) if statement is None else statement.when(cond, F.lit(stmt))
    return (master.select(statement.alias("statement"), "item_nm")
            .filter(F.col("statement").isNotNull()).distinct())


def select_statement_items(cells: DataFrame, master: DataFrame) -> DataFrame:
    """Keep income and balance cells whose item_nm is a master item of that statement."""
    return cells.join(master_names(master), ["statement", "item_nm"], "left_semi")


SELECT_STATEMENT_ITEMS_SQL = f"""
SELECT cmp_cd, statement, fin_typ, term_typ, row_pos, col_pos, label, item_nm
FROM ({_master_items_sql(NORMALIZE_LABELS_SQL)})
"""


def exclude_inapplicable_items(cells: DataFrame) -> DataFrame:
    """Separate statements lose controlling/non-controlling income; financial pages lose revenue items."""
    income = F.col("statement") == "income"
    drop = ((income & (F.col("fin_typ") == 1) & F.col("item_nm").isin(specs.SEPARATE_EXCLUDED_ITEMS))
            | (income & F.col("financial") & F.col("item_nm").isin(specs.FINANCIAL_EXCLUDED_ITEMS)))
    return cells.filter(~F.coalesce(drop, F.lit(False)))


EXCLUDE_INAPPLICABLE_ITEMS_SQL = f"""
SELECT cmp_cd, statement, fin_typ, term_typ, row_pos, col_pos, label, item_nm
FROM ({_excluded_sql(_master_items_sql(_named_sql(
    f"SELECT * FROM ({PARSE_STATEMENT_PAGES_SQL}) WHERE statement IN ('income', 'balancesheet')",
    FLAG_FINANCIAL_LAYOUT_SQL)))})
"""


def margin_ratios(cells: DataFrame) -> DataFrame:
    """GPM, OPM, NPM and cost ratio per non-financial income page and period.

    Input: renamed income cells (``item_nm``) of kept periods.  The page's
    items are pivoted with conditional aggregates grouped by page and
    period, which the page partitioning already satisfies.
    """
    cells = cells if "yymm" in cells.columns else with_yymm(cells)
    scoped = cells.filter((F.col("statement") == "income") & ~F.col("financial"))
    value = parse_amount("raw")
    needed = [specs.REVENUE_ITEM] + list(specs.MARGIN_RATIOS.values())
    pivot = (scoped.groupBy(*PAGE_KEY, "yymm")
             .agg(*[F.max(F.when(F.col("item_nm") == n, value)).alias(f"v{i}") for i, n in enumerate(needed)]))
    revenue = F.col("v0")
    ratios = F.array(*[
        F.struct(F.lit(name).alias("item_nm"),
                 (F.try_divide(F.col(f"v{needed.index(num)}"), revenue) * F.lit(100.0)).alias("val"))
        for name, num in specs.MARGIN_RATIOS.items()])
    return pivot.select("cmp_cd", "fin_typ", "term_typ", "yymm", F.inline(ratios))


MARGIN_RATIOS_SQL = f"""
SELECT cmp_cd, fin_typ, term_typ, yymm, item_nm, val FROM ({_ratios_sql(_named_sql(
    _with_yymm_sql(_drop_invalid_sql(f"SELECT * FROM ({PARSE_STATEMENT_PAGES_SQL}) WHERE statement = 'income'")),
    FLAG_FINANCIAL_LAYOUT_SQL))})
"""


def select_indicators(cells: DataFrame) -> DataFrame:
    """Keep the eleven investment indicators with their standard names."""
    name = _alias_expr(F.col("label"), specs.INDICATOR_NAMES)
    return (cells.filter(F.col("statement") == "investment")
            .withColumn("item_nm", name).filter(F.col("item_nm").isNotNull()))


SELECT_INDICATORS_SQL = f"""
SELECT cmp_cd, fin_typ, term_typ, row_pos, col_pos, label,
       CASE {" ".join(f"WHEN label = {sql_literal(raw)} THEN {sql_literal(name)}" for raw, name in specs.INDICATOR_NAMES.items())}
       END AS item_nm,
       period_label, raw
FROM ({PARSE_STATEMENT_PAGES_SQL})
WHERE statement = 'investment' AND label IN {sql_list(list(specs.INDICATOR_NAMES))}
"""


def ttm_balance_from_quarterly(cells: DataFrame) -> DataFrame:
    """Balance cells plus a 'ttm' copy of every quarterly balance cell (ttm balance pages ignored)."""
    balance = cells.filter((F.col("statement") == "balancesheet") & (F.col("term_typ") != "ttm"))
    copies = balance.filter(F.col("term_typ") == "q").withColumn("term_typ", F.lit("ttm"))
    return balance.unionByName(copies)


TTM_BALANCE_FROM_QUARTERLY_SQL = f"""
WITH balance AS (
  SELECT cmp_cd, fin_typ, term_typ, row_pos, col_pos, label, period_label, raw FROM ({PARSE_STATEMENT_PAGES_SQL})
  WHERE statement = 'balancesheet' AND term_typ <> 'ttm'
)
SELECT * FROM balance
UNION ALL
SELECT cmp_cd, fin_typ, 'ttm' AS term_typ, row_pos, col_pos, label, period_label, raw FROM balance WHERE term_typ = 'q'
"""


def unused_labels(cells: DataFrame, master: DataFrame) -> DataFrame:
    """One reject row per body row whose label no rule or master item uses.

    Income and balance labels are judged after renaming, against the
    master's items of that statement; investment labels against the eleven
    indicators.  Same columns as the page reject list, reason
    ``unused_label`` and the label as ``raw``.
    """
    rows = cells.filter(F.col("col_pos") == 1)
    statements = with_financial_flag(rows.filter(F.col("statement").isin("income", "balancesheet")))
    unknown = (normalize_labels(statements)
               .join(master_names(master), ["statement", "item_nm"], "left_anti"))
    indicators = rows.filter((F.col("statement") == "investment")
                             & ~F.coalesce(F.col("label").isin(list(specs.INDICATOR_NAMES)), F.lit(False)))
    cols = [*PAGE_KEY, "row_pos", F.lit(None).cast("int").alias("col_pos"),
            F.lit("unused_label").alias("reason"), F.col("label").alias("raw")]
    return unknown.select(*cols).unionByName(indicators.select(*cols))


def wide_to_long(cells: DataFrame) -> DataFrame:
    """Cells -> (fin_typ, term_typ, cmp_cd, statement, item_nm, yymm, val); nulls kept."""
    name = F.col("item_nm") if "item_nm" in cells.columns else F.col("label")
    return cells.select("fin_typ", "term_typ", "cmp_cd", "statement", name.alias("item_nm"),
                        parse_period("period_label").alias("yymm"), parse_amount("raw").alias("val"))


WIDE_TO_LONG_SQL = f"""
SELECT fin_typ, term_typ, cmp_cd, statement, label AS item_nm,
       {PERIOD_NUMBER_SQL.format(c="period_label")} AS yymm, {AMOUNT_SQL.format(c="raw")} AS val
FROM ({PARSE_STATEMENT_PAGES_SQL})
"""

PARSE_PERIOD_SQL = f"""
SELECT period_label, {PERIOD_NUMBER_SQL.format(c="period_label")} AS yymm
FROM (SELECT DISTINCT period_label FROM ({PARSE_STATEMENT_PAGES_SQL}))
"""


def map_item_codes(long: DataFrame, master: DataFrame) -> DataFrame:
    """Attach item_cd by exact item name over the whole master; unknown names drop out."""
    codes = master.select("item_nm", "item_cd")
    return long.join(codes, "item_nm", "inner")


def income_facts(cells: DataFrame, master: DataFrame) -> DataFrame:
    """Clean income facts with margin ratios, one row per page key, item and period."""
    income = with_financial_flag(with_yymm(cells.filter(F.col("statement") == "income")))
    kept = drop_invalid_revenue_periods(drop_annual_stub(income))
    named = normalize_labels(kept)
    items = exclude_inapplicable_items(select_statement_items(named, master))
    long = items.select("fin_typ", "term_typ", "cmp_cd", "statement", "item_nm", "yymm",
                        parse_amount("raw").alias("val"))
    ratios = (margin_ratios(named)
              .select("fin_typ", "term_typ", "cmp_cd", F.lit("income").alias("statement"),
                      "item_nm", "yymm", "val"))
    return map_item_codes(long.unionByName(ratios), master).select(*FACT_COLUMNS)


def balance_facts(cells: DataFrame, master: DataFrame) -> DataFrame:
    """Clean balance-sheet facts, with trailing-twelve-month copies of quarterly balances."""
    balance = with_financial_flag(with_yymm(ttm_balance_from_quarterly(cells)))
    named = normalize_labels(drop_annual_stub(balance))
    items = select_statement_items(named, master)
    long = items.select("fin_typ", "term_typ", "cmp_cd", "statement", "item_nm", "yymm",
                        parse_amount("raw").alias("val"))
    return map_item_codes(long, master).select(*FACT_COLUMNS)


def indicator_facts(cells: DataFrame, master: DataFrame) -> DataFrame:
    """Clean per-share and ratio indicator facts of every investment page."""
    named = drop_annual_stub(with_yymm(select_indicators(cells)))
    long = named.select("fin_typ", "term_typ", "cmp_cd", "statement", "item_nm", "yymm",
                        parse_amount("raw").alias("val"))
    return map_item_codes(long, master).select(*FACT_COLUMNS)


def union_statements(income: DataFrame, balance: DataFrame, indicators: DataFrame) -> DataFrame:
    """Stack the three fact sets with ``statement`` naming the source."""
    tag = lambda df, name: df.select("fin_typ", "term_typ", "cmp_cd", F.lit(name).alias("statement"),
                                     "item_cd", "yymm", "val")
    return tag(income, "income").unionByName(tag(balance, "balancesheet")).unionByName(
        tag(indicators, "investment"))


def restrict_to_universe(facts: DataFrame, companies: DataFrame, bases=tuple(specs.BASES)) -> DataFrame:
    """Facts of listed companies (exact code match) on the given bases."""
    listed = companies.select(F.col("Symbol").alias("cmp_cd"))
    return facts.filter(F.col("fin_typ").isin(list(bases))).join(listed, "cmp_cd", "left_semi") \
        .select(*facts.columns)


def require_complete_statements(facts: DataFrame) -> DataFrame:
    """Keep a (cmp_cd, fin_typ, term_typ) only when all three statements yielded rows."""
    group = Window.partitionBy("cmp_cd", "fin_typ", "term_typ")
    return (facts.withColumn("_n", F.size(F.collect_set("statement").over(group)))
            .filter(F.col("_n") == len(specs.STATEMENTS)).drop("_n"))


def fill_and_cast_values(facts: DataFrame) -> DataFrame:
    """Missing values become 0.0 before growth is computed."""
    return facts.withColumn("val", F.coalesce(F.col("val").cast("double"), F.lit(0.0)))


def splice_history(old: DataFrame, new: DataFrame, cutoff: int = specs.SPLICE_CUTOFF) -> DataFrame:
    """Old rows up to ``cutoff`` plus new rows after it; growth values are kept as they are."""
    cols = new.columns
    return old.filter(F.col("yymm") <= cutoff).select(*cols).unionByName(new.filter(F.col("yymm") > cutoff))


def dedupe_facts(facts: DataFrame, order: list | None = None,
                 key=("fin_typ", "term_typ", "cmp_cd", "item_cd", "yymm", "freq")) -> DataFrame:
    """One row per fact key.  With ``order`` the first row in that order wins; without it
    any row wins, which is exact when rows sharing a key are copies."""
    key = list(key)
    if not order:
        return facts.dropDuplicates(key)
    first = Window.partitionBy(*key).orderBy(*order)
    return (facts.withColumn("_rank", F.row_number().over(first))
            .filter(F.col("_rank") == 1).drop("_rank"))


def known_spans(shown: DataFrame) -> DataFrame:
    """Turn figures as pages showed them into spans of time in which each value was the known one.

    `shown` has a fact's key, val, and the fetched_at and fetch_id of the page.
    A value holds until a later page shows another; pages that repeat it or
    lack the fact change nothing.  Of pages fetched at one moment the highest
    fetch_id counts.  A value that returns after another starts a new span.
    """
    key = ["fin_typ", "term_typ", "cmp_cd", "item_cd", "yymm"]
    moments = (shown.where("val is not null").groupBy(*key, "fetched_at")
               .agg(F.max(F.struct("fetch_id", "val")).getField("val").alias("val")))
    in_time = Window.partitionBy(*key).orderBy("fetched_at")
    turns = moments.withColumn("before", F.lag("val").over(in_time)).where("before is null or before <> val")
    return turns.select(*key, "val", F.col("fetched_at").alias("known_from"), F.lead("fetched_at").over(in_time).alias("known_to"))


def restatement_diff(stored: DataFrame, rebuilt: DataFrame, cutoff: int = specs.SPLICE_CUTOFF,
                     rel_tol: float = 1e-6, abs_tol: float = 0.01) -> DataFrame:
    """Facts whose rebuilt value differs from the stored value of the same fact key.

    A fact key is (fin_typ, term_typ, cmp_cd, item_cd, yymm); the growth rows
    of one fact share its value, so repeated rows count once on each side.
    Values differ by more than max(abs_tol, rel_tol * the larger absolute
    value), or one side is null.  ``replaced`` tells whether the splice
    takes the rebuilt value (periods after ``cutoff``); earlier restatements
    stay stored and are only reported.  Keys found on one side alone are not
    restatements and give no row.  One shuffle join on the fact key.
    """
    key = ["fin_typ", "term_typ", "cmp_cd", "item_cd", "yymm"]
    old = stored.select(*key, F.col("val").alias("stored_val")).distinct()
    new = rebuilt.select(*key, F.col("val").alias("rebuilt_val")).distinct()
    a, b = F.col("stored_val"), F.col("rebuilt_val")
    tol = F.greatest(F.lit(abs_tol), F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b)))
    differs = F.coalesce(F.abs(b - a) > tol, a.isNull() != b.isNull())
    return (old.join(new, key, "inner").filter(differs)
            .select(*key, "stored_val", "rebuilt_val", (b - a).alias("change"),
                    (F.col("yymm") > cutoff).alias("replaced")))


RESTRICT_TO_UNIVERSE_SQL = """
SELECT f.* FROM fin_facts f
WHERE f.fin_typ IN (1, 31) AND f.cmp_cd IN (SELECT Symbol FROM listed_companies)
"""

DEDUPE_FACTS_SQL = "SELECT DISTINCT * FROM fin_facts"


# ---------------------------------------------------------------- reference SQL of the fact-building jobs

_INCOME_CELLS_SQL = f"SELECT * FROM ({PARSE_STATEMENT_PAGES_SQL}) WHERE statement = 'income'"
_INCOME_NAMED_SQL = _named_sql(_drop_invalid_sql(_drop_stub_sql(_with_yymm_sql(_INCOME_CELLS_SQL))),
                               _flags_sql(_INCOME_CELLS_SQL))
INCOME_FACTS_SQL = _coded_sql(
    f"{_long_sql(_excluded_sql(_master_items_sql(_INCOME_NAMED_SQL)))} UNION ALL ({_ratios_sql(_INCOME_NAMED_SQL)})")

_BALANCE_CELLS_SQL = f"""
SELECT cmp_cd, statement, fin_typ, term_typ, row_pos, col_pos, label, period_label, raw
FROM ({PARSE_STATEMENT_PAGES_SQL}) WHERE statement = 'balancesheet' AND term_typ <> 'ttm'
UNION ALL
SELECT cmp_cd, statement, fin_typ, 'ttm', row_pos, col_pos, label, period_label, raw
FROM ({PARSE_STATEMENT_PAGES_SQL}) WHERE statement = 'balancesheet' AND term_typ = 'q'
"""
BALANCE_FACTS_SQL = _coded_sql(_long_sql(_master_items_sql(
    _named_sql(_drop_stub_sql(_with_yymm_sql(_BALANCE_CELLS_SQL)), _flags_sql(_BALANCE_CELLS_SQL)))))

_INDICATOR_CELLS_SQL = f"""
SELECT *, CASE {" ".join(f"WHEN label = {sql_literal(raw)} THEN {sql_literal(name)}"
                         for raw, name in specs.INDICATOR_NAMES.items())} END AS item_nm
FROM ({PARSE_STATEMENT_PAGES_SQL})
WHERE statement = 'investment' AND label IN {sql_list(list(specs.INDICATOR_NAMES))}
"""
INDICATOR_FACTS_SQL = _coded_sql(_long_sql(_drop_stub_sql(_with_yymm_sql(_INDICATOR_CELLS_SQL))))

UNION_STATEMENTS_SQL = f"""
SELECT fin_typ, term_typ, cmp_cd, 'income' AS statement, item_cd, yymm, val FROM ({INCOME_FACTS_SQL})
UNION ALL SELECT fin_typ, term_typ, cmp_cd, 'balancesheet', item_cd, yymm, val FROM ({BALANCE_FACTS_SQL})
UNION ALL SELECT fin_typ, term_typ, cmp_cd, 'investment', item_cd, yymm, val FROM ({INDICATOR_FACTS_SQL})
"""

MAP_ITEM_CODES_SQL = f"""
WITH long AS (
  {_long_sql(_with_yymm_sql(_named_sql(
      f"SELECT * FROM ({PARSE_STATEMENT_PAGES_SQL}) WHERE statement IN ('income', 'balancesheet')",
      FLAG_FINANCIAL_LAYOUT_SQL)))}
  UNION ALL
  {_long_sql(_with_yymm_sql(_INDICATOR_CELLS_SQL))}
)
SELECT l.fin_typ, l.term_typ, l.cmp_cd, l.statement, m.item_cd, l.yymm, l.val
FROM long l JOIN finance_master m ON m.item_nm = l.item_nm
"""

REQUIRE_COMPLETE_STATEMENTS_SQL = f"""
WITH listed AS (
  SELECT * FROM ({UNION_STATEMENTS_SQL})
  WHERE cmp_cd IN (SELECT Symbol FROM listed_companies) AND fin_typ IN {sql_list(specs.BASES)}
), complete AS (
  SELECT cmp_cd, fin_typ, term_typ FROM listed GROUP BY cmp_cd, fin_typ, term_typ HAVING count(DISTINCT statement) = 3
)
SELECT l.* FROM listed l
JOIN complete c ON c.cmp_cd = l.cmp_cd AND c.fin_typ = l.fin_typ AND c.term_typ = l.term_typ
"""

FILL_AND_CAST_VALUES_SQL = f"""
SELECT fin_typ, term_typ, cmp_cd, statement, item_cd, yymm, coalesce(CAST(val AS DOUBLE), 0.0) AS val
FROM ({REQUIRE_COMPLETE_STATEMENTS_SQL})
"""

SPLICE_HISTORY_SQL = f"""
SELECT fin_typ, term_typ, cmp_cd, item_cd, yymm, val, change_val, change_pct, freq
FROM fin_facts WHERE yymm <= {specs.SPLICE_CUTOFF}
UNION ALL
SELECT fin_typ, term_typ, cmp_cd, item_cd, yymm, val, change_val, change_pct, freq
FROM ({growth_by_frequency_sql(
    f"SELECT fin_typ, term_typ, cmp_cd, item_cd, yymm, val FROM ({FILL_AND_CAST_VALUES_SQL})")})
WHERE yymm > {specs.SPLICE_CUTOFF}
"""

BUILD_STATEMENTS_SQL = f"""
SELECT fin_typ, term_typ, cmp_cd, item_cd, yymm, val, change_val,
       CASE WHEN isnan(change_pct) THEN NULL
            WHEN change_pct = 'infinity'::DOUBLE THEN {float(specs.GROWTH_INF)}
            WHEN change_pct = '-infinity'::DOUBLE THEN {-float(specs.GROWTH_INF)}
            ELSE change_pct END AS change_pct,
       freq
FROM (SELECT DISTINCT * FROM ({SPLICE_HISTORY_SQL}))
"""

RESTATEMENT_DIFF_SQL = f"""
WITH stored AS (SELECT DISTINCT fin_typ, term_typ, cmp_cd, item_cd, yymm, val AS stored_val FROM fin_facts),
rebuilt AS (
  SELECT fin_typ, term_typ, cmp_cd, item_cd, yymm, val AS rebuilt_val FROM ({FILL_AND_CAST_VALUES_SQL})
  WHERE yymm > {specs.SPLICE_CUTOFF}
  UNION
  SELECT fin_typ, term_typ, cmp_cd, item_cd, yymm, val FROM (
    WITH fin_pages AS (SELECT * FROM history_pages) SELECT * FROM ({FILL_AND_CAST_VALUES_SQL}))
  WHERE yymm <= {specs.SPLICE_CUTOFF}
)
SELECT s.fin_typ, s.term_typ, s.cmp_cd, s.item_cd, s.yymm, s.stored_val, r.rebuilt_val,
       r.rebuilt_val - s.stored_val AS change, s.yymm > {specs.SPLICE_CUTOFF} AS replaced
FROM stored s JOIN rebuilt r
  ON r.fin_typ = s.fin_typ AND r.term_typ = s.term_typ AND r.cmp_cd = s.cmp_cd AND r.item_cd = s.item_cd
 AND r.yymm = s.yymm
WHERE coalesce(abs(r.rebuilt_val - s.stored_val)
                 > greatest(0.01, 1e-6 * greatest(abs(s.stored_val), abs(r.rebuilt_val))),
               (s.stored_val IS NULL) <> (r.rebuilt_val IS NULL))
"""

# Every fetch stands for a company of its own, so that the page rules read it alone.
FIGURES_AS_KNOWN_SQL = f"""
WITH shown AS (
  WITH fin_pages AS (
    SELECT fetch_id, concat(fetch_id, '|', epoch_us(fetched_at), '|', cmp_cd) AS cmp_cd, statement, fin_typ, term_typ, fetched_at, status, html
    FROM (SELECT * FROM fin_pages UNION ALL SELECT * FROM history_pages)
  )
  SELECT fin_typ, term_typ, regexp_replace(cmp_cd, '^[0-9]*[|][-0-9]*[|]', '') AS cmp_cd, item_cd, yymm, val,
         make_timestamp(CAST(split_part(cmp_cd, '|', 2) AS BIGINT)) AS fetched_at, CAST(split_part(cmp_cd, '|', 1) AS BIGINT) AS fetch_id
  FROM ({UNION_STATEMENTS_SQL}) WHERE val IS NOT NULL
),
moments AS (
  SELECT fin_typ, term_typ, cmp_cd, item_cd, yymm, fetched_at, max({{'fetch_id': fetch_id, 'val': val}}).val AS val FROM shown GROUP BY ALL
),
turns AS (
  SELECT *, lag(val) OVER w AS before FROM moments WINDOW w AS (PARTITION BY fin_typ, term_typ, cmp_cd, item_cd, yymm ORDER BY fetched_at)
)
SELECT fin_typ, term_typ, cmp_cd, item_cd, yymm, val, fetched_at AS known_from, lead(fetched_at) OVER w AS known_to
FROM turns WHERE before IS DISTINCT FROM val
WINDOW w AS (PARTITION BY fin_typ, term_typ, cmp_cd, item_cd, yymm ORDER BY fetched_at)
"""
