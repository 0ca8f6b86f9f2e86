"""Daily multiples against a plain pandas version that walks each company's timeline."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from factorlake.plans import valuation as jobs

TTM_ITEMS = [121000, 121200, 121500, 122700, 123000, 115000, 315000]
CODES = {121000: 900001, 121200: 900002, 121500: 900003, 122700: 900004, 115000: 900005, 315000: 900006,
         123000: 900007, 423400: 900008}


def publish(yymm):
    y, m = divmod(int(yymm), 100)
    d = dt.date(y, m, 20)
    months = 3 if m == 12 else 2
    total = d.month - 1 + months
    return dt.date(d.year + total // 12, total % 12 + 1, 20)


def reference(folder):
    prices = pd.read_parquet(os.path.join(folder, "stock_prices.parquet"))
    prices = prices.sort_values("batch_id").drop_duplicates(["cmp_cd", "trade_date"], keep="last")
    facts = pd.read_parquet(os.path.join(folder, "fin_facts.parquet"))
    universe = set(facts.loc[facts["term_typ"] == "ttm", "cmp_cd"])
    wanted = facts[(facts["freq"] == "yoy") & (((facts["term_typ"] == "ttm") & facts["item_cd"].isin(TTM_ITEMS))
                                               | ((facts["term_typ"] == "y") & (facts["item_cd"] == 423400)))]
    wanted = wanted.sort_values("fin_typ").drop_duplicates(["term_typ", "cmp_cd", "item_cd", "yymm"], keep="last")
    wanted = wanted.assign(date=wanted["yymm"].map(publish)).sort_values("yymm")
    wanted = wanted.drop_duplicates(["cmp_cd", "item_cd", "date"], keep="last")
    out = []
    for cmp_cd, day_rows in prices[prices["cmp_cd"].isin(universe)].groupby("cmp_cd"):
        day_rows = day_rows.assign(date=pd.to_datetime(day_rows["trade_date"]).dt.date).set_index("date").sort_index()
        for item, code in CODES.items():
            f = wanted[(wanted["cmp_cd"] == cmp_cd) & (wanted["item_cd"] == item)].set_index("date")["val"]
            timeline = sorted(set(day_rows.index) | set(f.index))
            val = f.reindex(timeline).ffill()
            cap = day_rows["market_cap"].reindex(timeline).ffill()
            close = day_rows["close"].reindex(timeline).ffill()
            frame = pd.DataFrame({"val": val, "market_cap": cap, "close": close})
            frame = frame[(frame["market_cap"] > 0) & (frame.index >= dt.date(2000, 1, 1))].fillna({"val": 0.0, "close": 0.0})
            c = np.trunc(frame["market_cap"] / 1e8)
            if item == 423400:
                num, den, scale = frame["val"], frame["close"], 100.0
            elif item == 315000:
                num, den, scale = frame["close"], frame["val"], 1.0
            else:
                num, den, scale = c, frame["val"], 1.0
            with np.errstate(divide="ignore", invalid="ignore"):
                mult = np.where(den == 0, np.where(num > 0, 0.0, np.nan), num / den * scale)
            for d, v, m in zip(frame.index, frame["val"], mult):
                out.append((cmp_cd, code, d, v, m))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_multiples_match_reference(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    want = {(c, i, d): (v, m) for c, i, d, v, m in reference(folder)}
    got = {(r.cmp_cd, r.item_cd, r.date): (r.val, r.multiple)
           for r in jobs.daily_multiples_exact(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, (v, m) in want.items():
        gv, gm = got[k]
        assert gv == pytest.approx(v, rel=1e-12, abs=1e-12)
        assert (gm is None and np.isnan(m)) or gm == pytest.approx(m, rel=1e-12, abs=1e-12)
