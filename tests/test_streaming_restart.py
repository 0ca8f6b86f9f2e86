"""A stream that is stopped between writing rows and committing them loses nothing."""

import pytest

from factorlake.plans import statements
from factorlake.session import fresh_dir
from factorlake.sources import store
from factorlake.sources.tables import merge_price_deliveries, read_table
from factorlake.streaming import jobs


def same_rows(a, b):
    b = b.select(a.columns)
    return a.count() == b.count() and a.exceptAll(b).isEmpty()


@pytest.mark.parametrize("name, start, read", [
    ("stock_prices", jobs.start_current_prices, jobs.read_current_prices),
    ("fin_pages", jobs.start_latest_pages, jobs.read_latest_pages)])
def test_stop_before_commit(spark, sf001, monkeypatch, name, start, read):
    root = fresh_dir(spark, "test-restart")
    source, table, progress = f"{root}/source", f"{root}/table", f"{root}/progress"
    raw = read_table(spark, sf001, name)
    raw.repartition(3).write.parquet(source)
    commit, calls = store.replace_table, []

    def stop_once(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped before the commit")
        return commit(*args, **kwargs)

    monkeypatch.setattr(store, "replace_table", stop_once)
    with pytest.raises(Exception, match="stopped before the commit"):
        start(spark, source, table, progress, max_files=1).awaitTermination()
    assert 0 < read(spark, table).count()
    start(spark, source, table, progress, max_files=1).awaitTermination()
    assert len(calls) == 4
    expected = merge_price_deliveries(raw) if name == "stock_prices" else statements.latest_landed_pages(spark, sf001)
    assert same_rows(read(spark, table), expected)
