"""Restated facts: rebuilt values against stored ones, checked by brute force on built rows."""

import itertools

from factorlake.operators import statements as st

KEY = ["fin_typ", "term_typ", "cmp_cd", "item_cd", "yymm"]
SCHEMA = "fin_typ int, term_typ string, cmp_cd string, item_cd int, yymm int, freq string, val double"


def _brute(stored, rebuilt, cutoff=201312):
    out = set()
    old = {(tuple(r[:5]), r[6]) for r in stored}
    new = {(tuple(r[:5]), r[6]) for r in rebuilt}
    for (k1, a), (k2, b) in itertools.product(old, new):
        if k1 != k2:
            continue
        if a is None or b is None:
            if (a is None) != (b is None):
                out.add(k1 + (a, b, None, k1[4] > cutoff))
            continue
        if abs(b - a) > max(0.01, 1e-6 * max(abs(a), abs(b))):
            out.add(k1 + (a, b, b - a, k1[4] > cutoff))
    return out


def test_restatements_match_brute_force(spark):
    stored = [
        (1, "q", "000010", 121000, 201309, "yoy", 100.0),      # unchanged
        (1, "q", "000010", 121000, 201312, "yoy", 100.0),      # restated before the cut: reported, kept
        (1, "q", "000010", 121000, 202103, "yoy", 100.0),      # restated after the cut: replaced
        (1, "q", "000010", 121000, 202103, "qoq", 100.0),      # growth row of the same fact
        (1, "q", "000010", 121000, 202106, "yoy", 1e9),        # within the relative tolerance
        (1, "q", "000010", 121000, 202109, "yoy", None),       # null stored, value rebuilt
        (1, "q", "000010", 121000, 202112, "yoy", None),       # null on both sides
        (31, "y", "000010", 121000, 202112, "yoy", 5.0),       # separate basis, stored only
        (1, "ttm", "000020", 115000, 202112, "yoy", -3.0),     # repeated row
        (1, "ttm", "000020", 115000, 202112, "yoy", -3.0),
        (1, "ttm", "000020", 115000, 202203, "yoy", 0.0),      # two stored values for one key
        (1, "ttm", "000020", 115000, 202203, "yoy", 7.0),
    ]
    rebuilt = [
        (1, "q", "000010", 121000, 201309, "yoy", 100.0),
        (1, "q", "000010", 121000, 201312, "yoy", 90.0),
        (1, "q", "000010", 121000, 202103, "yoy", 100.5),
        (1, "q", "000010", 121000, 202103, "qoq", 100.5),
        (1, "q", "000010", 121000, 202106, "yoy", 1e9 + 100.0),
        (1, "q", "000010", 121000, 202109, "yoy", 4.0),
        (1, "q", "000010", 121000, 202112, "yoy", None),
        (1, "ttm", "000020", 115000, 202112, "yoy", 3.0),
        (1, "ttm", "000020", 115000, 202203, "yoy", 0.0),
        (1, "ttm", "000030", 115000, 202203, "yoy", 1.0),      # rebuilt only
    ]
    got = st.restatement_diff(spark.createDataFrame(stored, SCHEMA), spark.createDataFrame(rebuilt, SCHEMA))
    assert got.columns == KEY + ["stored_val", "rebuilt_val", "change", "replaced"]
    rows = {tuple(r) for r in got.collect()}
    assert len(rows) == got.count()
    assert rows == _brute(stored, rebuilt)
    assert (1, "q", "000010", 121000, 201312, 100.0, 90.0, -10.0, False) in rows
