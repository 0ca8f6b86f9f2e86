"""Statement queries against a plain-Python version built on the standard HTML parser."""

import html as htmllib
import os
import re
from collections import defaultdict
from html.parser import HTMLParser

import pytest

from factorlake.plans import statements as jobs
from factorlake.sources.tables import read_table

NUMBER = re.compile(r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


class FirstTable(HTMLParser):
    """Rows of cell texts of the first table, elements of class 'ess' dropped."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.rows, self.depth, self.done, self.skip, self.cell, self.row = [], 0, False, 0, None, None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if self.skip:
            self.skip += 1
            return
        if tag == "table":
            self.depth += 1
            return
        if self.depth == 0:
            return
        if "ess" in (dict(attrs).get("class") or "").split():
            self.skip = 1
            return
        if tag == "tr":
            self.row = []
        elif tag in ("td", "th"):
            self.cell = []

    def handle_endtag(self, tag):
        if self.done:
            return
        if self.skip:
            self.skip -= 1
            return
        if tag == "table" and self.depth:
            self.depth -= 1
            self.done = self.depth == 0
        elif tag in ("td", "th") and self.cell is not None and self.row is not None:
            text = re.sub(r"\s+", " ", htmllib.unescape("".join(self.cell))).strip()
            self.row.append(text)
            self.cell = None
        elif tag == "tr" and self.row is not None:
            self.rows.append(self.row)
            self.row = None

    def handle_data(self, data):
        if self.depth and not self.skip and self.cell is not None:
            self.cell.append(data)

    def handle_entityref(self, name):
        self.handle_data(f"&{name};")

    def handle_charref(self, name):
        self.handle_data(f"&#{name};")


def latest_pages(pages):
    best = {}
    for p in pages:
        if p["status"] != 200 or p["html"] is None or "<table" not in p["html"].lower():
            continue
        key = (p["cmp_cd"], p["statement"], p["fin_typ"], p["term_typ"])
        if key not in best or (p["fetched_at"], p["fetch_id"]) > (best[key]["fetched_at"], best[key]["fetch_id"]):
            best[key] = p
    return best


def parse_cells(best):
    cells = []
    for key, p in best.items():
        parser = FirstTable()
        parser.feed(p["html"])
        if len(parser.rows) < 2:
            continue
        periods = parser.rows[0][1:]
        for row_pos, row in enumerate(parser.rows[1:]):
            for j, period in enumerate(periods, start=1):
                cells.append((*key, row_pos, j, row[0] if row else None, period, row[j] if j < len(row) else None))
    return cells


def yymm(label):
    if label is None or len(label) < 6:
        return None
    digits = label[:4] + label[-2:]
    return int(digits) if re.fullmatch(r"[0-9]{6}", digits) else None


def amount(raw):
    if raw is None:
        return None
    text = raw.strip().replace(",", "")
    return float(text) if NUMBER.match(text) else None


def by_page(cells):
    pages = defaultdict(list)
    for c in cells:
        pages[c[:4]].append(c)
    return pages


def drop_stub(cells):
    if not cells or cells[0][3] != "y":
        return cells
    periods = sorted({yymm(c[7]) for c in cells if yymm(c[7]) is not None}, reverse=True)
    if len(periods) >= 2 and periods[0] % 100 != periods[1] % 100:
        return [c for c in cells if yymm(c[7]) != periods[0]]
    return cells


def income_reference(cells, master):
    names = {nm for _cd, typ, nm in master if typ == "손익계산서"}
    codes = {nm: cd for cd, _typ, nm in master}
    out = {}
    for key, page in by_page([c for c in cells if c[1] == "income"]).items():
        financial = not any(c[6] == "매출액(수익)" for c in page)
        page = drop_stub(page)
        bad = {c[5] for c in page if c[6] == "매출액(수익)" and (c[8] == "N/AN/A" or (amount(c[8]) is not None
                                                                                   and amount(c[8]) <= 0))}
        page = [c for c in page if c[5] not in bad]
        rename = {"매출액(수익)": "매출액", "*(지배주주지분)연결당기순이익": "당기순이익"}
        named = [(c, rename.get(c[6], c[6])) for c in page]
        dropped = set()
        if key[2] == 1:
            dropped |= {"지배지분 순이익", "비지배지분 순이익"}
        if financial:
            dropped |= {"매출액", "매출원가", "매출총이익", "판매비와관리비", "EBITDA", "지배지분 순이익", "비지배지분 순이익"}
        for c, nm in named:
            if nm in names and nm not in dropped and nm in codes:
                out[(key[2], key[3], key[0], codes[nm], yymm(c[7]))] = amount(c[8])
        if not financial:
            per = defaultdict(dict)
            for c, nm in named:
                per[yymm(c[7])][nm] = amount(c[8])
            for ym, vals in per.items():
                r = vals.get("매출액")
                for ratio, num in [("GPM", "매출총이익"), ("OPM", "영업이익"), ("NPM", "당기순이익"), ("매출원가율(%)", "매출원가")]:
                    if ratio in codes:
                        n = vals.get(num)
                        out[(key[2], key[3], key[0], codes[ratio], ym)] = \
                            None if n is None or r is None or r == 0 else n / r * 100
    return out


def balance_reference(cells, master):
    names = {nm for _cd, typ, nm in master if typ == "재무상태표"}
    codes = {nm: cd for cd, _typ, nm in master}
    balance = [c for c in cells if c[1] == "balancesheet" and c[3] != "ttm"]
    balance += [(c[0], c[1], c[2], "ttm", *c[4:]) for c in balance if c[3] == "q"]
    out = {}
    for key, page in by_page(balance).items():
        financial = not any(c[6] == "자산총계" for c in page)
        for c in drop_stub(page):
            nm = {"자산": "자산총계", "자본": "자본총계", "부채": "부채총계"}.get(c[6], c[6]) if financial else c[6]
            if nm in names:
                out[(key[2], key[3], key[0], codes[nm], yymm(c[7]))] = amount(c[8])
    return out


INDICATORS = {"주당순이익 EPS(원)": "EPS", "주당순자산 BPS(원)": "BPS", "주당배당금 DPS(원)": "DPS",
              "주당매출액 SPS(원)": "SPS", "주당현금흐름 CPS(원)": "CFPS", "자기자본이익률 ROE(%)": "ROE",
              "총자산이익률 ROA(%)": "ROA", "투하자본이익률ROIC(%)": "ROIC", "부채비율(%)": "부채비율(%)",
              "유동비율(%)": "유동비율(%)", "배당수익률(%)": "배당수익률(%)"}


def indicator_reference(cells, master):
    codes = {nm: cd for cd, _typ, nm in master}
    out = {}
    for key, page in by_page([c for c in cells if c[1] == "investment" and c[6] in INDICATORS]).items():
        for c in drop_stub(page):
            nm = INDICATORS[c[6]]
            if nm in codes:
                out[(key[2], key[3], key[0], codes[nm], yymm(c[7]))] = amount(c[8])
    return out


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= 1e-9 * max(1, abs(b)))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    pages = [r.asDict() for r in read_table(spark, folder, "fin_pages").collect()]
    master = [(r.item_cd, r.item_typ, r.item_nm) for r in read_table(spark, folder, "finance_master").collect()]
    return folder, parse_cells(latest_pages(pages)), master


def test_parsed_cells(spark, case):
    folder, cells, _master = case
    got = sorted(tuple(r) for r in jobs.parse_statement_pages(spark, folder).collect())
    assert got == sorted(cells)


@pytest.mark.parametrize("name,reference", [("income_facts", income_reference),
                                            ("balance_facts", balance_reference),
                                            ("indicator_facts", indicator_reference)])
def test_statement_facts(spark, case, name, reference):
    folder, cells, master = case
    want = reference(cells, master)
    got = {(r.fin_typ, r.term_typ, r.cmp_cd, r.item_cd, r.yymm): r.val for r in getattr(jobs, name)(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(_close(got[k], want[k]) for k in want)
