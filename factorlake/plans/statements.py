"""Statement jobs: pages -> cells -> clean facts -> growth -> the stored fact tables."""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake import specs
from factorlake.functions import parse_period as period_number
from factorlake.functions import sanitize_growth
from factorlake.operators import growth as gr
from factorlake.operators import statements as st
from factorlake.schemas import FIGURES, FIN_FACTS
from factorlake.session import fresh_dir
from factorlake.sources import pages as pg
from factorlake.sources import commits, store
from factorlake.sources.tables import read_table

FACT_TABLE_COLUMNS = [f.name for f in FIN_FACTS.fields]


def pages_table(spark, d):
    """The raw fetch log of statement pages."""
    return read_table(spark, d, "fin_pages")


def latest_pages(spark, d):
    """The latest usable fetch of every page key."""
    return pg.latest_landed_pages(pages_table(spark, d))


def parsed_cells(spark, d):
    """Long cells of every latest usable page."""
    return pg.parse_statement_pages(latest_pages(spark, d))


def item_master(spark, d):
    """The item master (codes, statement types, standard names)."""
    return read_table(spark, d, "finance_master")


def listed_companies(spark, d):
    """The exchange's list of listed companies."""
    return read_table(spark, d, "listed_companies")


def stored_facts(spark, d):
    """The previously stored long fact table."""
    if not store.path_exists(spark, f"{d.rstrip('/')}/fin_facts.parquet"):  # the first run has no history
        return spark.createDataFrame([], FIN_FACTS).select(*FACT_TABLE_COLUMNS)
    return read_table(spark, d, "fin_facts")


# ---------------------------------------------------------------- building blocks

def statement_facts(cells: DataFrame, master: DataFrame) -> DataFrame:
    return st.union_statements(st.income_facts(cells, master), st.balance_facts(cells, master),
                               st.indicator_facts(cells, master))


def complete_facts(cells: DataFrame, master: DataFrame, companies: DataFrame) -> DataFrame:
    return st.require_complete_statements(st.restrict_to_universe(statement_facts(cells, master), companies))


def new_growth_rows(cells: DataFrame, master: DataFrame, companies: DataFrame) -> DataFrame:
    """Rebuilt facts of all three terms with their growth rows."""
    filled = st.fill_and_cast_values(complete_facts(cells, master, companies))
    return gr.growth_by_frequency(filled.drop("statement"))


def rebuilt_fact_table(cells: DataFrame, master: DataFrame, companies: DataFrame, previous: DataFrame,
                       cutoff: int = specs.SPLICE_CUTOFF) -> DataFrame:
    """Stored history up to the cut, rebuilt facts after it, one row per fact key."""
    spliced = st.splice_history(previous.select(*FACT_TABLE_COLUMNS),
                                new_growth_rows(cells, master, companies).select(*FACT_TABLE_COLUMNS), cutoff)
    return st.dedupe_facts(spliced).withColumn("change_pct", sanitize_growth("change_pct"))


def store_statements(spark: SparkSession, table: DataFrame, rejects: DataFrame, store_dir: str,
                     version: str) -> str:
    """Replace the fact table (partitioned by term) and store the reject list under one version."""
    root = store_dir.rstrip("/")
    store.replace_table(rejects, f"{root}/statement_rejects", version)
    store.replace_table(table.select(*FACT_TABLE_COLUMNS), f"{root}/fin_facts", version, partition_by=["term_typ"])
    return version


def read_fact_table(spark: SparkSession, store_dir: str, version: str | None = None) -> DataFrame:
    target = f"{store_dir.rstrip('/')}/fin_facts"
    path = (f"{target}/{store.VERSION_COL}={version}" if version else store.current_version_path(spark, target))
    return spark.read.schema(FIN_FACTS).parquet(path).select(*FACT_TABLE_COLUMNS)


def previous_facts(spark: SparkSession, tables_dir: str, store_dir: str, history: bool = True) -> DataFrame:
    """The fact table before a rebuild: the stored one, else the input's (with `history`), else an empty one."""
    if commits.committed_paths(spark, store_dir, "fin_facts"):
        return commits.read_committed(spark, store_dir, "fin_facts", FIN_FACTS)
    return stored_facts(spark, tables_dir) if history else spark.createDataFrame([], FIN_FACTS)


def refresh_statements(spark: SparkSession, tables_dir: str, store_dir: str, run_date: str, history: bool = True) -> str:
    """Rebuild and store the fact tables; see `previous_facts` for what the history comes from.

    The snapshot of the previous table and the page parse are independent,
    so they run as concurrent jobs; the snapshot is committed before the
    fact table is replaced.
    """
    root = store_dir.rstrip("/")
    previous = previous_facts(spark, tables_dir, store_dir, history)
    with ThreadPoolExecutor(max_workers=2) as pool:
        snapshot = pool.submit(store.snapshot_table, spark, previous, f"{root}/fin_facts_snapshots",
                               run_date, FIN_FACTS)
        # Parse every page once: the checkpoint keeps the page-key partitioning, so the
        # page rules that follow need no shuffle, and all statements share the parse.
        grid = pg.page_grid(latest_pages(spark, tables_dir)).checkpoint()
        snapshot.result()
    cells = pg.grid_cells(grid)
    table = rebuilt_fact_table(cells, item_master(spark, tables_dir), listed_companies(spark, tables_dir), previous)
    rejects = pg.statement_rejects(pages_table(spark, tables_dir), grid=grid).unionByName(
        st.unused_labels(cells, item_master(spark, tables_dir)))
    return store_statements(spark, table, rejects, store_dir, store.new_version_id())


# ---------------------------------------------------------------- jobs

def latest_landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_pages(spark, tables_dir)


def statement_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.statement_manifest(listed_companies(spark, tables_dir), pages_table(spark, tables_dir))


def parse_statement_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_cells(spark, tables_dir)


def statement_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.statement_rejects(pages_table(spark, tables_dir))


def parse_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = parsed_cells(spark, tables_dir).select("period_label").distinct()
    return labels.select("period_label", period_number("period_label").alias("yymm"))


def wide_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.wide_to_long(parsed_cells(spark, tables_dir))


def flag_financial_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.flag_financial_layout(parsed_cells(spark, tables_dir))


def normalize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = parsed_cells(spark, tables_dir).filter(F.col("statement").isin("income", "balancesheet"))
    return st.normalize_labels(cells).select(*st.PAGE_KEY, "row_pos", "col_pos", "label", "item_nm")


def select_statement_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = parsed_cells(spark, tables_dir).filter(F.col("statement").isin("income", "balancesheet"))
    return (st.select_statement_items(st.normalize_labels(cells), item_master(spark, tables_dir))
            .select(*st.PAGE_KEY, "row_pos", "col_pos", "label", "item_nm"))


def exclude_inapplicable_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = parsed_cells(spark, tables_dir).filter(F.col("statement").isin("income", "balancesheet"))
    named = st.select_statement_items(st.normalize_labels(cells), item_master(spark, tables_dir))
    return st.exclude_inapplicable_items(named).select(*st.PAGE_KEY, "row_pos", "col_pos", "label", "item_nm")


def drop_invalid_revenue_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.drop_invalid_revenue_periods(parsed_cells(spark, tables_dir)).select(*st.CELL_COLUMNS)


def drop_annual_stub(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.drop_annual_stub(parsed_cells(spark, tables_dir)).select(*st.CELL_COLUMNS, "yymm")


def margin_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    income = parsed_cells(spark, tables_dir).filter(F.col("statement") == "income")
    kept = st.drop_invalid_revenue_periods(income)
    return st.margin_ratios(st.normalize_labels(kept)).select(
        "cmp_cd", "fin_typ", "term_typ", "yymm", "item_nm", "val")


def select_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.select_indicators(parsed_cells(spark, tables_dir)).select(
        "cmp_cd", "fin_typ", "term_typ", "row_pos", "col_pos", "label", "item_nm", "period_label", "raw")


def ttm_balance_from_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.ttm_balance_from_quarterly(parsed_cells(spark, tables_dir)).select(
        "cmp_cd", "fin_typ", "term_typ", "row_pos", "col_pos", "label", "period_label", "raw")


def map_item_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long rows after renaming (income/balance aliases, indicator names) with their item codes."""
    cells = parsed_cells(spark, tables_dir)
    named = st.normalize_labels(cells.filter(F.col("statement").isin("income", "balancesheet")))
    indicators = st.select_indicators(cells)
    long = st.wide_to_long(named.select(*st.CELL_COLUMNS, "item_nm")).unionByName(
        st.wide_to_long(indicators.select(*st.CELL_COLUMNS, "item_nm")))
    return st.map_item_codes(long, item_master(spark, tables_dir)).select(
        "fin_typ", "term_typ", "cmp_cd", "statement", "item_cd", "yymm", "val")


def income_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.income_facts(parsed_cells(spark, tables_dir), item_master(spark, tables_dir))


def balance_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.balance_facts(parsed_cells(spark, tables_dir), item_master(spark, tables_dir))


def indicator_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.indicator_facts(parsed_cells(spark, tables_dir), item_master(spark, tables_dir))


def union_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statement_facts(parsed_cells(spark, tables_dir), item_master(spark, tables_dir))


def restrict_to_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.restrict_to_universe(stored_facts(spark, tables_dir), listed_companies(spark, tables_dir))


def require_complete_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complete_facts(parsed_cells(spark, tables_dir), item_master(spark, tables_dir), listed_companies(spark, tables_dir))


def fill_and_cast_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.fill_and_cast_values(require_complete_statements(spark, tables_dir))


def splice_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    new = new_growth_rows(parsed_cells(spark, tables_dir), item_master(spark, tables_dir), listed_companies(spark, tables_dir))
    return st.splice_history(stored_facts(spark, tables_dir), new.select(*FACT_TABLE_COLUMNS))


def restatement_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts that the site's pages now show otherwise, with the splice decision.

    Periods up to the cut come from the site's historical pages, later ones from
    the current pages; the splice keeps the stored value of the former.
    """
    master, companies = item_master(spark, tables_dir), listed_companies(spark, tables_dir)

    def shown(table: str) -> DataFrame:
        cells = pg.parse_statement_pages(pg.latest_landed_pages(read_table(spark, tables_dir, table)))
        return st.fill_and_cast_values(complete_facts(cells, master, companies))

    later = F.col("yymm") > specs.SPLICE_CUTOFF
    return st.restatement_diff(stored_facts(spark, tables_dir),
                               shown("fin_pages").where(later).unionByName(shown("history_pages").where(~later)))


def figures_as_known(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store every figure that any fetched page showed, with the time span in which it was the known one.

    Each fetch is read on its own: it takes the place of the company in the page
    rules, so that two fetches of one page never mix.
    """
    fetched = read_table(spark, tables_dir, "fin_pages").unionByName(read_table(spark, tables_dir, "history_pages"))
    name = F.concat_ws("|", "fetch_id", F.unix_micros("fetched_at"), "cmp_cd")
    fetches = fetched.where(pg.is_usable()).withColumn("cmp_cd", name)
    cells = pg.grid_cells(pg.page_grid(fetches).checkpoint())
    facts = statement_facts(cells, item_master(spark, tables_dir))
    parts = F.split("cmp_cd", r"\|", 3)
    shown = facts.select("fin_typ", "term_typ", parts[2].alias("cmp_cd"), "item_cd", "yymm", "val",
                         F.timestamp_micros(parts[1].cast("long")).alias("fetched_at"), parts[0].cast("long").alias("fetch_id"))
    target = f"{(store_dir or fresh_dir(spark, 'figures')).rstrip('/')}/figures_as_known"
    version = store.replace_table(st.known_spans(shown), target)
    return store.read_table_version(spark, target, version, FIGURES.fieldNames(), FIGURES)


def figures_at(figures: DataFrame, moment: str) -> DataFrame:
    """All figures as they were known at a moment, one row per fact; `figures` come from `figures_as_known`."""
    at = F.lit(moment).cast("timestamp")
    return figures.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))


def dedupe_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.dedupe_facts(stored_facts(spark, tables_dir))


def series_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.series_start(gr.facts_from_stored(stored_facts(spark, tables_dir)))


def period_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.period_change(gr.facts_from_stored(stored_facts(spark, tables_dir)))


def growth_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.growth_pct(period_change(spark, tables_dir))


def mask_warmup(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = gr.series_start(gr.facts_from_stored(stored_facts(spark, tables_dir)))
    return gr.mask_warmup(gr.growth_pct(gr.period_change(facts)))


def growth_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.growth_by_frequency(gr.facts_from_stored(stored_facts(spark, tables_dir)))


def stored_growth_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.stored_growth_audit(stored_facts(spark, tables_dir))


def build_statements(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                     run_date: str | None = None) -> DataFrame:
    """Rebuild the q, y and ttm fact tables from pages, splice onto stored history and store them."""
    store_dir = store_dir or fresh_dir(spark, "statements")
    version = refresh_statements(spark, tables_dir, store_dir, run_date or _dt.date.today().isoformat())
    return read_fact_table(spark, store_dir, version)


TERMS = ("q", "y", "ttm")


def rebuild_term(spark: SparkSession, tables_dir: str, term: str = "ttm", store_dir: str | None = None,
                 run_date: str | None = None) -> DataFrame:
    """Rebuild the stored facts of one term from its pages; returns the whole fact table.

    The new version holds the files of that term only.  The commit points to
    the older files of the other terms, so their rows stay as they are,
    and a rebuild that stops halfway changes nothing.
    """
    if term not in TERMS:
        raise ValueError(f"unknown term {term!r}")
    store_dir = (store_dir or fresh_dir(spark, "statements")).rstrip("/")
    if not commits.committed_paths(spark, store_dir, "fin_facts"):  # the input's fact table is the first version
        first = store.replace_table(stored_facts(spark, tables_dir), f"{store_dir}/fin_facts", partition_by=["term_typ"])
        commits.commit_tables(spark, store_dir, {"fin_facts": first})
    versions = commits.committed_versions(spark, store_dir)
    previous = commits.read_committed(spark, store_dir, "fin_facts", FIN_FACTS).where(F.col("term_typ") == term)
    previous = store.snapshot_table(spark, previous, f"{store_dir}/fin_facts_{term}_snapshots",
                                    run_date or _dt.date.today().isoformat(), FIN_FACTS)

    # Trailing-twelve-month balances are copies of the quarterly ones.
    pages = pages_table(spark, tables_dir).where(
        (F.col("term_typ") == term) | (F.lit(term == "ttm") & (F.col("term_typ") == "q") & (F.col("statement") == "balancesheet")))
    cells = pg.grid_cells(pg.page_grid(pg.latest_landed_pages(pages)).checkpoint())
    table = rebuilt_fact_table(cells, item_master(spark, tables_dir), listed_companies(spark, tables_dir), previous)
    version = store.replace_table(table.where(F.col("term_typ") == term).select(*FACT_TABLE_COLUMNS), f"{store_dir}/fin_facts",
                                  partition_by=["term_typ"])
    older = versions.get("fin_facts")
    parts = {f"fin_facts/term_typ={t}": versions.get(f"fin_facts/term_typ={t}", older) for t in TERMS}
    commits.commit_tables(spark, store_dir, parts | {f"fin_facts/term_typ={term}": version})
    return commits.read_committed(spark, store_dir, "fin_facts", FIN_FACTS)


# The stored table before the job, with the chosen term's rows replaced by those of the full rebuild.
REBUILD_TERM_SQL = f"""
SELECT * FROM ({st.BUILD_STATEMENTS_SQL}) WHERE term_typ = 'ttm'
UNION ALL
SELECT fin_typ, term_typ, cmp_cd, item_cd, yymm, val, change_val, change_pct, freq FROM fin_facts WHERE term_typ <> 'ttm'
"""


def replace_table(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replace a stored fact table in full with the de-duplicated facts; returns it read back."""
    target = f"{(store_dir or fresh_dir(spark, 'tables')).rstrip('/')}/fin_facts"
    version = store.replace_table(st.dedupe_facts(stored_facts(spark, tables_dir)), target)
    return store.read_table_version(spark, target, version, FACT_TABLE_COLUMNS, FIN_FACTS)


def snapshot_table(spark: SparkSession, tables_dir: str, run_date: str | None = None,
                   store_dir: str | None = None) -> DataFrame:
    """Keep the current fact table under the run date; returns that snapshot read back."""
    root = (store_dir or fresh_dir(spark, "snapshots")).rstrip("/")
    return store.snapshot_table(spark, stored_facts(spark, tables_dir), f"{root}/fin_facts_snapshots",
                                run_date or _dt.date.today().isoformat(), FIN_FACTS)
