"""Physical plans: pushdown, broadcast dimensions, shared exchanges, no single-partition funnels."""

import contextlib
import io
import re

from factorlake.operators import statements as st
from factorlake.plans import statements as statement_jobs
from factorlake.plans import upside as upside_jobs
from factorlake.plans import valuation as valuation_jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_fact_filters_reach_the_scan(spark, sf001):
    text = plan(valuation_jobs.scan_facts(spark, sf001))
    pushed = re.search(r"PushedFilters: (.*)", text).group(1)
    assert "EqualTo(freq,yoy)" in pushed and "In(item_cd" in pushed and "EqualTo(term_typ,ttm)" in pushed


def test_only_needed_columns_are_read(spark, sf001):
    text = plan(valuation_jobs.valuation_universe(spark, sf001))
    assert re.search(r"ReadSchema: struct<term_typ:string,cmp_cd:string,item_cd:int>", text)


def test_dimensions_are_broadcast(spark, sf001):
    text = plan(statement_jobs.income_facts(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text


def test_page_rules_add_no_shuffle(spark, sf001):
    cells = statement_jobs.parsed_cells(spark, sf001)
    ruled = st.drop_invalid_revenue_periods(st.drop_annual_stub(st.with_financial_flag(st.with_yymm(cells))))
    text = plan(ruled)
    # the only exchange is the latest-fetch aggregation by page key
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange") == 1


def test_asof_and_bands_share_one_exchange_by_company(spark, sf001):
    flagged = valuation_jobs.multiples_frame(valuation_jobs.fact_table(spark, sf001),
                                             valuation_jobs.current_price_table(spark, sf001), keep_flags=True)
    text = plan(upside_jobs.upside_rows(flagged))
    tree = text.split("\n\n")[0]
    kernel_at = tree.index("FlatMapGroupsInPandas")
    window_at = tree.index("Window")
    assert "Exchange" not in tree[kernel_at:window_at]
    assert re.search(r"hashpartitioning\(cmp_cd#\d+, \d+\)", text)


def test_no_plan_funnels_into_one_partition(spark, sf001):
    for df in [statement_jobs.growth_by_frequency(spark, sf001), valuation_jobs.daily_multiples_exact(spark, sf001),
               statement_jobs.income_facts(spark, sf001), valuation_jobs.forward_fill(spark, sf001)]:
        assert "SinglePartition" not in plan(df)
