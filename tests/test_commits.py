"""Refreshes that stop halfway, repeat or touch a part of the store."""

import datetime as dt
import os

import pytest

from factorlake.operators import statements as st
from factorlake.plans import statements, upside
from factorlake.session import fresh_dir
from factorlake.sources import store


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def same_rows(a, b):
    columns = a.columns
    return a.exceptAll(b.select(*columns)).isEmpty() and b.select(*columns).exceptAll(a).isEmpty()


def test_rebuilding_every_term_equals_the_full_rebuild(spark, tables):
    root = fresh_dir(spark, "terms")
    for term in ("y", "ttm", "q"):
        rebuilt = statements.rebuild_term(spark, tables, term, root)
    assert same_rows(rebuilt, statements.build_statements(spark, tables))
    with pytest.raises(ValueError):
        statements.rebuild_term(spark, tables, "w", root)


def test_spans_of_known_figures(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    fact = (1, "q", "000010", 121000, 202603)
    shown = [(*fact, 5.0, day(1), 1), (*fact, 5.0, day(2), 2), (*fact, None, day(3), 3), (*fact, 7.0, day(4), 4), (*fact, 6.0, day(4), 5),
             (*fact, 5.0, day(6), 6), (*fact[:4], 202512, 1.0, day(2), 7)]
    spans = st.known_spans(spark.createDataFrame(
        shown, "fin_typ int, term_typ string, cmp_cd string, item_cd int, yymm int, val double, fetched_at timestamp, fetch_id long"))
    assert sorted(tuple(r)[4:] for r in spans.collect()) == [
        (202512, 1.0, day(2), None), (202603, 5.0, day(1), day(4)), (202603, 5.0, day(6), None), (202603, 6.0, day(4), day(6))]
    assert {r.yymm: r.val for r in statements.figures_at(spans, "2026-01-05").collect()} == {202512: 1.0, 202603: 6.0}
