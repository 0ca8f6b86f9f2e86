"""Market-wide bands against sorted windows in plain Python."""

import os
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from factorlake.operators.market import market_bands
from factorlake.operators.valuation import narrow_types
from factorlake.plans import studies, valuation
from factorlake.plans.statements import listed_companies


def check(found, rows, window, min_days, rank_error):
    """Every row of `found` against the multiples `rows` of (Market, item_cd, date, multiple)."""
    groups = defaultdict(lambda: defaultdict(list))
    for market, item, day, multiple in rows:
        groups[market, item][day].append(multiple)
    found = {(r.Market, r.item_cd, r.date, round(r.value_q, 2)): r for r in found}
    expected = 0
    for (market, item), days in groups.items():
        dates = sorted(days)
        flat, ends = np.concatenate([days[d] for d in dates]), np.cumsum([0, *(len(days[d]) for d in dates)])
        for i in range(min_days - 1, len(dates)):
            values = np.sort(flat[ends[max(0, i - window + 1)]:ends[i + 1]])
            own, n = np.sort(days[dates[i]]), len(values)
            for q in (0.25, 0.5, 0.75):
                row = found[market, item, dates[i], q]
                rank = round(q * (n - 1)) + 1
                low, high = np.searchsorted(values, row.band, "left") + 1, np.searchsorted(values, row.band, "right")
                assert low <= high and low <= rank + rank_error * n and high >= rank - rank_error * n
                assert (row.window_values, row.current) == (n, own[round(q * (len(own) - 1))])
                expected += 1
    assert len(found) == expected


@pytest.mark.parametrize("rank_error", [0.01, 0.1])
def test_ranks_stay_within_the_permitted_error(spark, rank_error):
    rng = np.random.default_rng(4)
    companies = [(f"c{i}", ("A", "B", None)[i % 3 if i < 9 else 0]) for i in range(45)]
    rows = [(code, 900001 + i % 2, date(2020, 1, 1) + timedelta(day), float(np.float32(np.round(np.exp(rng.normal(day / 40)), 1))))
            for i, (code, _) in enumerate(companies) for day in range(70) if rng.random() < 0.9]
    odd = [("c0", 900001, date(2019, 1, 1), 0.0), ("c0", 900001, date(2019, 1, 2), None), ("C1", 900001, date(2019, 1, 3), 5.0)]
    multiples = spark.createDataFrame(rows + odd, "cmp_cd string, item_cd int, date date, multiple float")
    listed = spark.createDataFrame(companies, "Symbol string, Market string")
    found = market_bands(multiples, listed, window=20, min_days=5, rank_error=rank_error).collect()
    markets = dict(companies)
    check(found, [(markets[c], item, day, m) for c, item, day, m in rows if m > 0], 20, 5, rank_error)
    assert market_bands(multiples.limit(0), listed).count() == 0


def test_market_bands_of_stored_tables(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    flagged = valuation.multiples_frame(valuation.fact_table(spark, tables), valuation.current_price_table(spark, tables), keep_flags=True)
    markets = {r.Symbol: r.Market for r in listed_companies(spark, tables).collect()}
    rows = narrow_types(flagged.where("cap_reported and multiple > 0")).select("cmp_cd", "item_cd", "date", "multiple").collect()
    rows = [(markets[r.cmp_cd], *r[1:]) for r in rows if r.cmp_cd in markets and r.multiple > 0]
    found = studies.market_bands(spark, tables).collect()
    assert found
    check(found, rows, 1275, 255, 0.01)
