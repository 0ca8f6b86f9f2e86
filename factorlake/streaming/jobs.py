"""Streaming refresh of the latest statement pages and of the current daily prices.

Both read newly arrived Parquet files of the raw tables as a stream, keep a
checkpoint of their progress, and upsert each micro-batch into a keyed
table.  The end state does not depend on arrival order, duplicates or late
rows: a page keeps its usable fetch with the latest ``fetched_at`` (ties to
the higher ``fetch_id``), a price day keeps its row of the highest
``batch_id``.  No row is dropped for lateness, so no watermark is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from factorlake.functions import nan_to_null
from factorlake.schemas import FIN_PAGES, PAGE_KEY, STOCK_PRICES
from factorlake.sources.pages import is_usable, latest_landed_pages
from factorlake.streaming.upsert import read_table, upsert_latest

PAGE_BUCKETS = 64
PRICE_BUCKETS = 16
PAGE_COLUMNS = [*PAGE_KEY, "fetch_id", "fetched_at", "html"]
PRICE_COLUMNS = ["cmp_cd", "trade_date", "close", "market_cap", "volume", "batch_id"]


def _stream(spark: SparkSession, source_dir: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _start(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def page_batch_handler(table_dir: str, buckets: int = PAGE_BUCKETS):
    def handle(batch: DataFrame, batch_id: int) -> None:
        best = latest_landed_pages(batch.filter(is_usable()))
        best = best.withColumn("bucket", F.pmod(F.xxhash64(*PAGE_KEY), F.lit(buckets)).cast("int"))
        upsert_latest(best, table_dir, PAGE_KEY, ["fetched_at", "fetch_id"], ["bucket"])
    return handle


def start_latest_pages(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep the latest usable page per key at ``table_dir`` as fetch files arrive in ``source_dir``."""
    stream = _stream(spark, source_dir, FIN_PAGES, max_files)
    return _start(stream, page_batch_handler(table_dir), checkpoint_dir, available_now, None)


def read_latest_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, StructType([FIN_PAGES[c] for c in PAGE_COLUMNS]))


def price_batch_handler(table_dir: str, buckets: int = PRICE_BUCKETS):
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("cmp_cd", "trade_date", nan_to_null("close").alias("close"),
                            nan_to_null("market_cap").alias("market_cap"), "volume", "batch_id",
                            F.year("trade_date").alias("trade_year"),
                            F.pmod(F.xxhash64("cmp_cd"), F.lit(buckets)).cast("int").alias("cmp_bucket"))
        newest = (rows.groupBy("cmp_cd", "trade_date")
                  .agg(*[F.max_by(c, "batch_id").alias(c) for c in ("close", "market_cap", "volume",
                                                                    "trade_year", "cmp_bucket")],
                       F.max("batch_id").alias("batch_id"))
                  .select(*rows.columns))
        upsert_latest(newest, table_dir, ["cmp_cd", "trade_date"], ["batch_id"], ["trade_year", "cmp_bucket"])
    return handle


def start_current_prices(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Apply price deliveries arriving in ``source_dir`` to the current price table at ``table_dir``.

    The table is partitioned by trade year and a hash bucket of the company,
    so a day's delivery rewrites only the (year, bucket) folders it touches,
    and a company's re-sent history rewrites only its own bucket of each
    year.  Each micro-batch is first reduced to its newest row per day.
    """
    stream = _stream(spark, source_dir, STOCK_PRICES, max_files)
    return _start(stream, price_batch_handler(table_dir), checkpoint_dir, available_now, None)


def read_current_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, StructType([STOCK_PRICES[c] for c in PRICE_COLUMNS]))
