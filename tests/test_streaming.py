import datetime as dt

from factorlake.session import fresh_dir
from factorlake.streaming import jobs

PRICES = "cmp_cd string, trade_date date, close double, market_cap double, volume bigint, batch_id bigint, " \
         "loaded_at timestamp"


def test_price_stream_survives_restart_and_late_rows(spark):
    root = fresh_dir(spark, "test-stream")
    src, table, ckpt = f"{root}/src", f"{root}/table", f"{root}/ckpt"
    d1, d2 = dt.date(2020, 1, 2), dt.date(2021, 1, 4)
    t = dt.datetime(2021, 2, 1)
    deliveries = [
        [("000010", d1, 100.0, 1e9, 5, 1, t), ("000010", d2, 110.0, float("nan"), 6, 1, t)],
        [("000010", d1, 105.0, 2e9, 7, 3, t)],                       # a correction
        [("000010", d1, 999.0, 9e9, 9, 2, t), ("000010", d1, 105.0, 2e9, 7, 3, t)],  # late, older batch + repeat
        [("00010", d2, 1.0, 1.0, 1, 1, t)],                          # another code, not the same company
    ]
    for i, rows in enumerate(deliveries[:2]):
        spark.createDataFrame(rows, PRICES).coalesce(1).write.parquet(f"{src}/d{i}")
    jobs.start_current_prices(spark, f"{src}/*", table, ckpt, max_files=1).awaitTermination()
    for i, rows in enumerate(deliveries[2:], start=2):
        spark.createDataFrame(rows, PRICES).coalesce(1).write.parquet(f"{src}/d{i}")
    jobs.start_current_prices(spark, f"{src}/*", table, ckpt, max_files=1).awaitTermination()
    got = {(r.cmp_cd, r.trade_date): (r.close, r.market_cap, r.batch_id)
           for r in jobs.read_current_prices(spark, table).collect()}
    assert got == {("000010", d1): (105.0, 2e9, 3), ("000010", d2): (110.0, None, 1), ("00010", d2): (1.0, 1.0, 1)}
