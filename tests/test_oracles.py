"""Library queries against SQL that states their result, run by DuckDB over the same tables."""

import os

import duckdb
import pandas as pd
import pytest

from factorlake.functions import columns
from factorlake.sources import pages, tables


def _frames_equal(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    cols = list(got.columns)
    got = got.sort_values(cols).reset_index(drop=True)
    want = want.sort_values(cols).reset_index(drop=True)
    for c in cols:
        a, b = got[c], want[c]
        assert (a.isna() == b.isna()).all(), c
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            diff = (a.astype(float) - b.astype(float)).abs().fillna(0)
            assert (diff <= 1e-9 * b.astype(float).abs().fillna(0) + 1e-9).all(), c
        else:
            assert (a[a.notna()].astype(str).values == b[b.notna()].astype(str).values).all(), c


def test_page_parse_sql_on_built_pages(spark, tmp_path):
    """The parse statement and the Spark parse agree on invented pages with references and odd rows."""
    import datetime as dt

    from factorlake.schemas import FIN_PAGES
    from factorlake.sources.pages import latest_landed_pages, parse_statement_pages

    def table(corner, periods, rows, extra=""):
        head = "".join(f"<th scope='col'>{p}</th>" for p in periods)
        body = "".join("<tr><th>\n " + label + " </th>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"
                       for label, cells in rows)
        return (f"<html><body><TABLE class='tbl_fin'><thead><tr><th>{corner}</th>{head}</tr></thead>"
                f"<tbody>{body}</tbody></TABLE>{extra}<footer>made up for the test</footer></body></html>")

    ess = '<span class="num ess">1,235</span><span>1,234.5</span>'
    built = [
        ("000010", "income", 1, "q",
         table("손익계산서", ["2021.12", "2021.09", "2021.06"],
               [("&#51088;&#xBCF8; &amp; A&nbsp;&#x42;", [ess, "N/A", "<b>-7</b>"]),
                ("&lt;영업이익&gt;", ["1&#44;000"]),
                ("매출액\t(수익)", ["", "&quot;x&quot;", "&apos;y&#39;"])],
               extra="<table><tr><td>second table</td></tr></table>")),
        ("000010", "balancesheet", 31, "y", table("재무상태표", ["2021.12"], [])),
        ("000020", "investment", 1, "ttm", "<html><table><tr><th>x</th></tr>"),
    ]
    rows = [(i, *p, dt.datetime(2026, 12, 1, i), 200, html) for i, (*p, html) in enumerate(built)]
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, FIN_PAGES).write.parquet(str(folder / "fin_pages.parquet"))
    got = parse_statement_pages(latest_landed_pages(spark.read.schema(FIN_PAGES).parquet(str(folder / "fin_pages.parquet"))))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW fin_pages AS SELECT * FROM read_parquet('{folder}/fin_pages.parquet')")
    want = con.execute(pages.PARSE_STATEMENT_PAGES_SQL).df()
    assert len(want) == 9
    assert set(want["label"]) == {"자본 & A B", "<영업이익>", "매출액 (수익)"}
    assert {"1,234.5", "-7", "1,000", "", '"x"', "'y'"} <= set(want["raw"].dropna())
    _frames_equal(got.toPandas(), want)
