import datetime as dt

import pytest

from factorlake.operators import valuation as ops
from factorlake.plans.valuation import multiples_frame

FACTS = "fin_typ int, term_typ string, cmp_cd string, item_cd int, yymm int, val double, " \
        "change_val double, change_pct double, freq string"
PRICES = "cmp_cd string, trade_date date, close double, market_cap double, volume bigint, batch_id bigint, " \
         "deliveries int"


def _fact(fin_typ, yymm, val, item=122700, term="ttm", cmp="000010"):
    return (fin_typ, term, cmp, item, yymm, val, 0.0, 0.0, "yoy")


def _price(day, cap, close=1000.0, cmp="000010"):
    return (cmp, dt.date.fromisoformat(day), close, cap, 1, 1, 1)


@pytest.fixture
def per_case(spark):
    facts = spark.createDataFrame([
        _fact(1, 202009, 40.0), _fact(31, 202009, 50.0), _fact(1, 202012, -20.0),
        _fact(1, 202009, 40.0),                                                         # a repeated row
        (1, "ttm", "000010", 122700, 202009, 40.0, 0.0, 0.0, "qoq"),                   # qoq rows are ignored
        _fact(31, 202009, 7.0, cmp="999999"),                                           # no prices: skipped
    ], FACTS)
    prices = spark.createDataFrame([
        _price("2020-11-19", 100_090_000_000.0), _price("2020-11-20", 110_090_000_000.0),
        _price("2021-03-19", 120_000_000_000.0), _price("2021-03-22", None),
        _price("2021-03-23", 0.0),
    ], PRICES)
    return facts, prices


def test_point_in_time_per(spark, per_case):
    facts, prices = per_case
    rows = {r.date.isoformat(): r for r in multiples_frame(facts, prices).filter("item_cd = 900004").collect()}
    assert sorted(rows) == ["2020-11-19", "2020-11-20", "2021-03-19", "2021-03-20", "2021-03-22"]
    assert (rows["2020-11-19"].val, rows["2020-11-19"].multiple) == (0.0, 0.0)  # nothing published yet
    assert (rows["2020-11-20"].val, rows["2020-11-20"].multiple) == (50.0, 22.0)
    assert (rows["2021-03-19"].val, rows["2021-03-19"].multiple) == (50.0, 24.0)
    assert (rows["2021-03-20"].val, rows["2021-03-20"].multiple) == (-20.0, -60.0)
    assert (rows["2021-03-22"].val, rows["2021-03-22"].multiple) == (-20.0, -60.0)


def test_items_without_facts_give_zero_rows(spark, per_case):
    facts, prices = per_case
    psr = multiples_frame(facts, prices).filter("item_cd = 900001").collect()
    assert len(psr) == 4 and all(r.val == 0.0 for r in psr)
    assert {r.multiple for r in psr} == {0.0}


def test_later_period_wins_a_shared_date(spark):
    facts = spark.createDataFrame([_fact(1, 202012, 5.0, item=423400, term="y"),
                                   _fact(1, 202101, 9.0, item=423400, term="y"),
                                   _fact(1, 202012, 1.0)], FACTS)
    prices = spark.createDataFrame([_price("2021-03-19", 1e12, close=100.0),
                                    _price("2021-03-22", 1e12, close=100.0)], PRICES)
    rows = multiples_frame(facts, prices).filter("item_cd = 900008").collect()
    assert {r.date.isoformat(): r.multiple for r in rows} == {"2021-03-19": 0.0, "2021-03-20": 9.0,
                                                               "2021-03-22": 9.0}


def test_dividend_yield_and_cap_truncation(spark):
    facts = spark.createDataFrame([_fact(1, 201912, 500.0, item=423400, term="y"),
                                   _fact(1, 201912, 0.0, item=121000)], FACTS)
    prices = spark.createDataFrame([_price("2020-04-01", 50_000_000.0, close=20000.0)], PRICES)
    rows = {r.item_cd: r for r in multiples_frame(facts, prices).collect()}
    assert rows[900008].multiple == pytest.approx(2.5)
    assert rows[900001].multiple is None  # cap truncates to 0 and revenue is 0


def test_prefer_consolidated_keeps_zero_consolidated(spark):
    facts = spark.createDataFrame([_fact(1, 202009, 40.0), _fact(31, 202009, 0.0), _fact(1, 202012, 3.0)], FACTS)
    got = {(r.yymm, r.fin_typ, r.val) for r in ops.prefer_consolidated(ops.select_input_facts(facts)).collect()}
    assert got == {(202009, 31, 0.0), (202012, 1, 3.0)}


def test_narrow_types(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 2), "A", 900001, 3e10, 1.1), (dt.date(2020, 1, 2), "A", 900002,
                                                                             -7.9, None)],
                               "date date, cmp_cd string, item_cd int, val double, multiple double")
    rows = ops.narrow_types(df).collect()
    assert [r.val for r in rows] == [None, -7]
    assert rows[0].multiple == pytest.approx(1.1, rel=1e-7) and rows[1].multiple is None


def test_company_window_asof_matches_per_item_form(spark, sf001):
    from factorlake.plans.valuation import current_price_table, fact_table
    facts, prices = fact_table(spark, sf001), current_price_table(spark, sf001)
    universe = ops.valuation_universe(facts)
    dated = ops.dated_facts(ops.prefer_consolidated(ops.select_input_facts(facts)))
    fast = ops.asof_join_prices(dated, prices, universe, keep_flags=True)
    slow = ops.asof_join_prices_by_item(dated, prices, universe, keep_flags=True)
    assert fast.count() == slow.count()
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def test_price_to_sales_with_revenue_only_matches_all_items(spark, sf001):
    from factorlake.plans import valuation as jobs
    narrow = jobs.pit_price_to_sales(spark, sf001)
    full = ops.price_to_sales(jobs.scaled_frame(jobs.fact_table(spark, sf001), jobs.current_price_table(spark, sf001)))
    assert narrow.count() == full.count()
    assert narrow.exceptAll(full).count() == 0
