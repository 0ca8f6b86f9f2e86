import datetime as dt

from pyspark.sql import functions as F

from factorlake.functions import (
    announce_date, divide_multiple, parse_amount, parse_period, period_to_date, scale_market_cap,
    to_int_or_null,
)


def test_announce_dates(spark):
    periods = [202003, 202006, 202009, 202010, 202011, 202012, 202101, 202113]
    df = spark.createDataFrame([(p,) for p in periods], "yymm int")
    got = dict(df.select("yymm", announce_date("yymm").alias("d")).collect())
    assert got == {
        202003: dt.date(2020, 5, 20), 202006: dt.date(2020, 8, 20), 202009: dt.date(2020, 11, 20),
        202010: dt.date(2020, 12, 20), 202011: dt.date(2021, 1, 20), 202012: dt.date(2021, 3, 20),
        202101: dt.date(2021, 3, 20), 202113: None,
    }


def test_period_to_date(spark):
    df = spark.createDataFrame([(202112,), (202100,), (199903,)], "yymm int")
    got = dict(df.select("yymm", period_to_date("yymm")).collect())
    assert got == {202112: dt.date(2021, 12, 1), 202100: None, 199903: dt.date(1999, 3, 1)}


def test_parse_period_and_amount(spark):
    rows = [("2021.12", "1,234.5"), ("2026.09", "-1,235"), ("2021", "N/A"), ("abcd.ef", "N/AN/A"),
            ("2021/12", ""), (None, None), ("2021.1", "1e5"), ("2021.12", " 7 ")]
    df = spark.createDataFrame(rows, "label string, raw string")
    got = df.select(parse_period("label").alias("p"), parse_amount("raw").alias("v")).collect()
    assert [r.p for r in got] == [202112, 202609, None, None, 202112, None, None, 202112]
    assert [r.v for r in got] == [1234.5, -1235.0, None, None, None, None, None, 7.0]


def test_divide_multiple_zero_guard(spark):
    rows = [(10.0, 2.0), (10.0, 0.0), (0.0, 0.0), (-3.0, 0.0), (None, 1.0), (6.0, -3.0)]
    df = spark.createDataFrame(rows, "n double, d double")
    got = [r[0] for r in df.select(divide_multiple("n", "d")).collect()]
    assert got == [5.0, 0.0, None, None, None, -2.0]


def test_scale_market_cap_truncates(spark):
    df = spark.createDataFrame([(110_090_000_000.0,), (50_000_000.0,), (120_000_000_000.0,)], "m double")
    assert [r[0] for r in df.select(scale_market_cap("m")).collect()] == [1100, 0, 1200]


def test_to_int_or_null(spark):
    df = spark.createDataFrame([(1.9,), (-1.9,), (3e10,), (None,)], "v double")
    assert [r[0] for r in df.select(to_int_or_null(F.col("v"))).collect()] == [1, -1, None, None]


def test_cluster_settings_scale_with_input():
    from factorlake.session import cluster_settings
    assert cluster_settings(10 << 20, 8)["spark.sql.shuffle.partitions"] == "24"
    big = cluster_settings(100 * (1 << 40), 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) // (128 << 20)
