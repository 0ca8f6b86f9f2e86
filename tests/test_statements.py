import pytest
from pyspark.sql import functions as F

from factorlake.operators import statements as st
from factorlake.sources.pages import latest_landed_pages, parse_statement_pages, statement_rejects

PAGES = "fetch_id bigint, cmp_cd string, statement string, fin_typ int, term_typ string, " \
        "fetched_at timestamp, status int, html string"
MASTER = [(121000, "손익계산서", "매출액"), (800101, "손익계산서", "매출원가"), (121200, "손익계산서", "매출총이익"),
          (121500, "손익계산서", "영업이익"), (122700, "손익계산서", "당기순이익"),
          (800103, "손익계산서", "지배지분 순이익"), (800201, "재무상태표", "자산총계"), (115000, "재무상태표", "자본총계"),
          (800202, "재무상태표", "부채총계"), (800301, "투자지표", "EPS"), (800304, "투자지표", "부채비율(%)"),
          (800310, "투자지표", "GPM"), (800311, "투자지표", "OPM"), (800312, "투자지표", "NPM"),
          (800313, "투자지표", "매출원가율(%)")]


def page(corner, periods, rows, extra=""):
    """An invented statement page in the site's table layout."""
    head = "".join(f"<th>{p}</th>" for p in periods)
    body = "".join("<tr><th>\n   " + label + "\n   </th>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"
                   for label, cells in rows)
    return (f"<html><body><div><table class='tbl_fin'><thead><tr><th>{corner}</th>{head}</tr></thead>"
            f"<tbody>{body}</tbody></table></div>{extra}<footer>made up for the test</footer></body></html>")


def ess(shown, rounded):
    return f'<span class="ess">{rounded}</span><span>{shown}</span>'


@pytest.fixture
def master(spark):
    return spark.createDataFrame(MASTER, "item_cd int, item_typ string, item_nm string")


def _pages(spark, rows):
    import datetime as dt
    return spark.createDataFrame([(i, *r[:4], dt.datetime(2026, 12, 1, i), r[4], r[5]) for i, r in enumerate(rows)],
                                 PAGES)


def test_parse_first_table_drops_ess_and_keeps_text(spark):
    html = page("손익계산서", ["2021.12", "2021.09"],
                [("매출액(수익)", [ess("1,234.5", "1,235"), "N/A"]), ("영업이익", ["&lt;5&gt;"])],
                extra="<table class='note'><tr><td>단위</td></tr></table>")
    latest = latest_landed_pages(_pages(spark, [("000010", "income", 31, "q", 200, html)]))
    cells = {(r.row_pos, r.col_pos): (r.label, r.period_label, r.raw) for r in parse_statement_pages(latest).collect()}
    assert cells == {(0, 1): ("매출액(수익)", "2021.12", "1,234.5"), (0, 2): ("매출액(수익)", "2021.09", "N/A"),
                     (1, 1): ("영업이익", "2021.12", "<5>"), (1, 2): ("영업이익", "2021.09", None)}


def test_character_references_are_decoded(spark):
    html = page("투자지표", ["2021.12"], [("&#51088;&#xBCF8; &amp; A&nbsp;&#x42;", ["1&#44;000"])])
    cells = parse_statement_pages(latest_landed_pages(_pages(spark, [("000010", "investment", 1, "y", 200, html)])))
    row = cells.collect()[0]
    assert (row.label, row.raw) == ("자본 & A B", "1,000")


@pytest.mark.parametrize("written, text", [
    ("&#65536;&#x1F4C8;", "\U00010000\U0001F4C8"), ("a&middot;b&ndash;c", "a·b–c"), ("&#38;lt;", "&lt;"), ("&amp;amp;", "&amp;"),
    ("&#x000000041;", "A"), ("&#99999999999999999999;", "\ufffd"), ("&unknown; & &#;", "&unknown; & &#;"), ("&#0065;", "A")])
def test_each_reference_is_decoded_once(spark, written, text):
    html = page("투자지표", ["2021.12"], [(written, ["1"])])
    cells = parse_statement_pages(latest_landed_pages(_pages(spark, [("000010", "investment", 1, "y", 200, html)])))
    assert cells.first().label == text


def test_latest_usable_fetch_and_rejects(spark):
    good_old = page("재무상태표", ["2021.12"], [("자산총계", ["1"])])
    good_new = page("재무상태표", ["2021.12"], [("자산총계", ["2"])])
    login = "<html><body><p>login required</p></body></html>"
    pages = _pages(spark, [
        ("000010", "balancesheet", 1, "q", 200, good_old),
        ("000010", "balancesheet", 1, "q", 200, good_new),
        ("000010", "balancesheet", 1, "q", 500, None),
        ("000010", "balancesheet", 1, "y", 200, login),
        ("000010", "balancesheet", 31, "q", 200, page("재무상태표", ["2021.12"], [])),
        ("000010", "income", 1, "q", 200, page("손익계산서", ["2021.12"], [("매출액(수익)", ["1.2.3"])])),
    ])
    latest = latest_landed_pages(pages)
    assert {(r.fin_typ, r.term_typ, r.statement): r.fetch_id for r in latest.collect()} == {
        (1, "q", "balancesheet"): 1, (31, "q", "balancesheet"): 4, (1, "q", "income"): 5}
    reasons = {(r.statement, r.fin_typ, r.term_typ, r.reason) for r in statement_rejects(pages).collect()}
    assert reasons == {("balancesheet", 1, "y", "no_usable_fetch"), ("balancesheet", 31, "q", "empty_table"),
                       ("income", 1, "q", "bad_cell")}


def _cells(spark, rows):
    return parse_statement_pages(latest_landed_pages(_pages(spark, rows)))


def test_income_page_golden(spark, master):
    html = page("손익계산서", ["2021.12", "2021.09", "2021.06", "2021.03"], [
        ("매출액(수익)", ["200", "0", "N/AN/A", ""]),
        ("매출원가", ["120", "5", "N/AN/A", "30"]),
        ("매출총이익", ["80", "-5", "N/AN/A", "10"]),
        ("영업이익", ["30", "-9", "N/AN/A", "4"]),
        ("*(지배주주지분)연결당기순이익", ["-10", "-9", "N/AN/A", "2"]),
    ])
    facts = st.income_facts(_cells(spark, [("000010", "income", 31, "q", 200, html)]), master)
    got = {(r.yymm, r.item_cd): r.val for r in facts.collect()}
    assert {y for y, _ in got} == {202112, 202103}
    assert got[(202112, 800310)] == pytest.approx(40) and got[(202112, 800311)] == pytest.approx(15)
    assert got[(202112, 800312)] == pytest.approx(-5) and got[(202112, 800313)] == pytest.approx(60)
    assert got[(202112, 122700)] == -10
    assert got[(202103, 121000)] is None and got[(202103, 800310)] is None


def test_bank_pages(spark, master):
    income = page("손익계산서", ["2021.12"], [("이자수익", ["5"]), ("영업이익", ["3"]), ("지배지분 순이익", ["1"]),
                                           ("매출원가", ["9"])])
    balance = page("재무상태표", ["2021.12"], [("자산", ["100"]), ("자본", ["10"]), ("부채", ["90"])])
    cells = _cells(spark, [("000030", "income", 31, "q", 200, income), ("000030", "balancesheet", 31, "q", 200, balance)])
    flags = {r.statement: r.financial for r in st.flag_financial_layout(cells).collect()}
    assert flags == {"income": True, "balancesheet": True}
    inc = {r.item_cd for r in st.income_facts(cells, master).collect()}
    assert inc == {121500}
    bal = {(r.term_typ, r.item_cd): r.val for r in st.balance_facts(cells, master).collect()}
    assert bal == {("q", 800201): 100.0, ("q", 115000): 10.0, ("q", 800202): 90.0,
                   ("ttm", 800201): 100.0, ("ttm", 115000): 10.0, ("ttm", 800202): 90.0}


def test_annual_stub_dropped_for_every_item(spark, master):
    html = page("재무상태표", ["2023.06", "2022.12", "2021.12"], [("자산총계", ["3", "2", "1"]), ("자본총계", ["3", "2", "1"])])
    facts = st.balance_facts(_cells(spark, [("000010", "balancesheet", 1, "y", 200, html)]), master)
    assert sorted({r.yymm for r in facts.collect()}) == [202112, 202212]


def test_indicators_and_separate_exclusions(spark, master):
    inv = page("투자지표", ["2021.12"], [("주당순이익 EPS(원)", ["1,000"]), ("부채비율(%)", ["55.5"]),
                                       ("PER(배)", ["9"])])
    income = page("손익계산서", ["2021.12"], [("매출액(수익)", ["10"]), ("지배지분 순이익", ["1"])])
    cells = _cells(spark, [("000010", "investment", 1, "y", 200, inv), ("000010", "income", 1, "y", 200, income)])
    assert {(r.item_cd, r.val) for r in st.indicator_facts(cells, master).collect()} == {(800301, 1000.0),
                                                                                         (800304, 55.5)}
    assert 800103 not in {r.item_cd for r in st.income_facts(cells, master).collect()}


def test_unused_labels(spark, master):
    income = page("손익계산서", ["2021.12"], [("매출액(수익)", ["1"]), ("이자수익", ["2"])])
    inv = page("투자지표", ["2021.12"], [("PER(배)", ["9"]), ("부채비율(%)", ["5"])])
    cells = _cells(spark, [("000010", "income", 31, "q", 200, income), ("000010", "investment", 31, "q", 200, inv)])
    got = {(r.statement, r.row_pos, r.raw) for r in st.unused_labels(cells, master).collect()}
    assert got == {("income", 1, "이자수익"), ("investment", 0, "PER(배)")}


def test_completeness_and_universe(spark):
    schema = "fin_typ int, term_typ string, cmp_cd string, statement string, item_cd int, yymm int, val double"
    facts = spark.createDataFrame([
        (1, "q", "000010", "income", 1, 202112, 1.0), (1, "q", "000010", "balancesheet", 2, 202112, 1.0),
        (1, "q", "000010", "investment", 3, 202112, None),
        (31, "q", "000010", "income", 1, 202112, 1.0), (31, "q", "000010", "balancesheet", 2, 202112, 1.0),
        (1, "q", " 000010", "income", 1, 202112, 1.0), (5, "q", "000010", "income", 1, 202112, 1.0),
    ], schema)
    companies = spark.createDataFrame([("000010",)], "Symbol string")
    kept = st.require_complete_statements(st.restrict_to_universe(facts, companies))
    assert {(r.fin_typ, r.statement) for r in kept.collect()} == {(1, "income"), (1, "balancesheet"), (1, "investment")}
    assert {r.val for r in st.fill_and_cast_values(kept).collect()} == {1.0, 0.0}


def test_splice_and_dedupe(spark):
    schema = "fin_typ int, term_typ string, cmp_cd string, item_cd int, yymm int, val double, " \
             "change_val double, change_pct double, freq string"
    old = spark.createDataFrame([(1, "q", "A", 1, 201312, 1.0, 0.0, 0.0, "yoy"), (1, "q", "A", 1, 201312, 1.0, 0.0, 0.0, "yoy"),
                                 (1, "q", "A", 1, 201403, 2.0, 0.0, 0.0, "yoy")], schema)
    new = spark.createDataFrame([(1, "q", "A", 1, 201312, 9.0, 0.0, 0.0, "yoy"),
                                 (1, "q", "A", 1, 201403, 8.0, 0.0, 0.0, "yoy")], schema)
    spliced = st.splice_history(old, new)
    assert sorted((r.yymm, r.val) for r in spliced.collect()) == [(201312, 1.0), (201312, 1.0), (201403, 8.0)]
    assert sorted((r.yymm, r.val) for r in st.dedupe_facts(spliced).collect()) == [(201312, 1.0), (201403, 8.0)]
    ordered = st.dedupe_facts(spliced.union(new), order=[F.col("val").desc()])
    assert sorted((r.yymm, r.val) for r in ordered.collect()) == [(201312, 9.0), (201403, 8.0)]
