import datetime as dt

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorlake.operators import bands


def test_band_golden_case():
    """Window 4, at least 2 rows, factor 3, median band."""
    pdf = pd.DataFrame({
        "date": [dt.date(2020, 1, d) for d in range(1, 8)],
        "cmp_cd": "000010", "item_cd": 900004,
        "multiple": np.array([10, 12, -5, 100, 8, 0, 14], dtype="float32"),
    })
    out = bands.series_bands(pdf, [0.5], window=4, min_periods=2, factor=3)
    assert list(out["history_multiple"]) == [0, 10, 10, 10, 10, 10, 12]
    assert out["upside"].tolist() == pytest.approx([0, 10 / 12, 0, 0.1, 1.25, 0, 12 / 14], abs=1e-6)


def test_trim_uses_trailing_median_of_positive_rows():
    m = np.array([10, 12, -5, 100, 8, 0, 14], dtype="float64")
    positive, kept, median = bands.trim_series(m, window=4, factor=3)
    assert list(kept) == [True, True, False, False, True, False, True]
    assert median[positive].tolist() == [10, 11, 12, 11, 13]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=50), min_size=1, max_size=60),
       st.sampled_from([0.25, 0.5, 0.75]), st.integers(min_value=2, max_value=9), st.integers(min_value=1, max_value=5))
def test_rolling_band_matches_bruteforce(values, q, window, min_periods):
    vals = np.array(values, dtype="float64")
    fast = bands.band_series(vals, q, window, min(min_periods, window))
    slow = bands.band_series_bruteforce(vals, q, window, min(min_periods, window))
    assert np.array_equal(np.isnan(fast), np.isnan(slow))
    assert np.array_equal(fast[~np.isnan(fast)], slow[~np.isnan(slow)])


def test_nearest_rank_rounds_half_to_even():
    assert list(bands.nearest_rank_index(0.5, np.array([2, 4, 5]))) == [0, 2, 2]


def test_full_size_window_matches_bruteforce():
    rng = np.random.default_rng(7)
    vals = rng.integers(1, 400, size=1600).astype("float32").astype("float64")
    for q in (0.25, 0.5, 0.75):
        fast = bands.band_series(vals, q)
        slow = bands.band_series_bruteforce(vals, q)
        assert np.array_equal(np.isnan(fast), np.isnan(slow))
        assert np.array_equal(fast[~np.isnan(fast)], slow[~np.isnan(slow)])


def test_spark_bands_order_and_trading_filter(spark):
    rows = [(dt.date(2020, 1, 1) + dt.timedelta(days=i), "A", 900001, float(1 + i % 7), i % 5 != 0)
            for i in range(40)]
    df = spark.createDataFrame(rows, "date date, cmp_cd string, item_cd int, multiple float, flag boolean")
    every = bands.build_bands(df, window=10, min_periods=3).toPandas()
    assert len(every) == 3 * 40
    wide = every.pivot_table(index="date", columns="value_q", values="history_multiple")
    assert (wide[0.25] <= wide[0.5]).all() and (wide[0.5] <= wide[0.75]).all()
    traded = bands.build_bands(df, window=10, min_periods=3, traded_col="flag").toPandas()
    assert len(traded) == 3 * 32
    merged = traded.merge(every, on=["date", "cmp_cd", "item_cd", "value_q"], suffixes=("", "_all"))
    assert (merged["history_multiple"] == merged["history_multiple_all"]).all()


def test_wide_and_long_kernels_agree():
    rng = np.random.default_rng(3)
    n = 700
    pdf = pd.DataFrame({"date": pd.date_range("2001-01-01", periods=n).date, "cmp_cd": "A", "item_cd": 1,
                        "multiple": rng.normal(10, 4, n).astype("float32")})
    long = bands.series_bands(pdf, [0.25, 0.5, 0.75], 300, 50, 3.0)
    wide = bands.series_bands_wide(pdf, [0.25, 0.5, 0.75], 300, 50, 3.0)
    for k, q in enumerate([0.25, 0.5, 0.75]):
        part = long[long["value_q"] == np.float32(q)]
        assert np.array_equal(part["history_multiple"].to_numpy(), wide[f"h{k}"].to_numpy())
        assert np.array_equal(part["upside"].to_numpy(), wide[f"u{k}"].to_numpy())


def test_upside_ratio_rules(spark):
    rows = [("A", 1, dt.date(2020, 1, 1), 0.5, 2.0, 4.0), ("A", 1, dt.date(2020, 1, 2), 0.5, 0.0, 4.0),
            ("A", 1, dt.date(2020, 1, 3), 0.5, -2.0, 4.0), ("A", 1, dt.date(2020, 1, 4), 0.5, 2.0, None),
            ("A", 1, dt.date(2020, 1, 5), 0.5, None, 4.0)]
    df = spark.createDataFrame(rows, "cmp_cd string, item_cd int, date date, value_q float, multiple float, "
                                     "history_multiple float")
    got = [(r.history_multiple, r.upside) for r in bands.upside_ratio(df).orderBy("date").collect()]
    assert got == [(4.0, 2.0), (4.0, 0.0), (4.0, 0.0), (0.0, 0.0), (4.0, 0.0)]


def test_band_coverage_counts_match_upside_rows(spark, sf001):
    from pyspark.sql import functions as F

    from factorlake.plans import upside as jobs
    from factorlake.plans import valuation as val
    report = {(r.cmp_cd, r.item_cd): r for r in jobs.band_coverage(spark, sf001).collect()}
    flagged = val.multiples_frame(val.fact_table(spark, sf001), val.current_price_table(spark, sf001), keep_flags=True)
    rows = jobs.upside_rows(flagged).filter(F.col("value_q") == 0.5).toPandas()
    assert len(report) == rows.groupby(["cmp_cd", "item_cd"]).ngroups
    for (cmp_cd, item_cd), group in rows.groupby(["cmp_cd", "item_cd"]):
        r = report[(cmp_cd, item_cd)]
        assert r.trading_days == len(group)
        assert r.banded_days == int((group["history_multiple"] > 0).sum())


def test_fused_upside_equals_composed_steps(spark, sf001):
    from factorlake.plans import upside as jobs
    from factorlake.plans import valuation as val
    facts, prices = val.fact_table(spark, sf001), val.current_price_table(spark, sf001)
    fused = jobs.upside_rows(val.multiples_frame(facts, prices, keep_flags=True))
    composed = bands.restrict_to_trading_days(
        bands.upside_ratio(bands.attach_bands(val.narrow_multiples(facts, prices))), prices
    ).select(*jobs.UPSIDE_COLUMNS)
    assert fused.count() == composed.count()
    assert fused.exceptAll(composed).count() == 0


def test_native_windows_agree_with_kernel(spark, data_dir):
    import os

    from factorlake.plans import valuation as val
    folder = os.path.join(data_dir, "sf0.001")
    mult = val.narrow_types(spark, folder)
    params = dict(window=60, min_periods=20, factor=3.0)
    kernel = bands.rolling_quantile_bands(mult, **params)
    native = bands.native_bands(mult, **params).select(*kernel.columns)
    assert kernel.count() == native.count() > 0
    assert kernel.exceptAll(native).count() == 0


def test_all_windows_at_once_match_sorted_windows():
    values = np.random.default_rng(3).integers(1, 40, 500).astype("float64")
    first, size = bands.window_starts(len(values), 60)
    found = bands.window_values(values, first, np.stack([size // 4, size - 1]))
    for i in range(len(values)):
        window = np.sort(values[first[i]: i + 1])
        assert list(found[:, i]) == [window[size[i] // 4], window[-1]]
