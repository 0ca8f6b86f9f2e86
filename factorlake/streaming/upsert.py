"""Keyed upsert of micro-batches into a partitioned Parquet table.

The rows of a partition lie in the folder of the write that last changed it.
A small manifest, itself a stored table, lists the current folder of every
partition.  A micro-batch is merged with the stored rows of the partitions it
touches, the result goes into a new folder, and a new manifest then makes it
current.  Nothing that readers use is changed in place, so a stop at any point
leaves the table as it was before the micro-batch.  The merge keeps the
greatest row per key under a fixed ordering, so replaying a micro-batch after a
restart, or receiving a row twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorlake.sources import store

MANIFEST = "partition string, folder string"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def current_folders(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """The folder that holds each partition; there are as many entries as partitions."""
    manifest = store.read_current(spark, f"{table_dir}/manifest")
    return {} if manifest is None else {row.partition: row.folder for row in manifest.collect()}


def _read(spark: SparkSession, table_dir: str, folders: dict[str, str], schema: StructType) -> DataFrame:
    names = schema.fieldNames()
    if not folders:
        return spark.createDataFrame([], schema)
    paths = [f"{table_dir}/rows/{folder}/{partition}" for partition, folder in folders.items()]
    return spark.read.schema(schema).option("basePath", f"{table_dir}/rows").parquet(*paths).select(*names)


def read_table(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The table as of the last committed micro-batch, empty before the first one."""
    return _read(spark, table_dir, current_folders(spark, table_dir), schema)


def upsert_latest(batch: DataFrame, table_dir: str, key: list[str], order: list[str],
                  partition_cols: list[str]) -> None:
    """Merge ``batch`` into the table at ``table_dir``: per key the row greatest in ``order`` wins.

    ``batch`` must carry ``partition_cols``, functions of the key with a
    bounded number of values; only the partitions the batch touches are read
    and written.  One writer at a time.  Folders that no manifest names any
    more stay until they are removed from outside.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        touched = ["/".join(f"{c}={NULL_FOLDER if row[c] is None else row[c]}" for c in partition_cols)
                   for row in batch.select(*partition_cols).distinct().collect()]
        if not touched:
            return
        folders = current_folders(spark, table_dir)
        stored = _read(spark, table_dir, {p: folders[p] for p in touched if p in folders}, batch.schema)
        ranked = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
        merged = (batch.unionByName(stored).withColumn("_rank", F.row_number().over(ranked))
                  .filter(F.col("_rank") == 1).drop("_rank"))
        versions = store.list_versions(spark, f"{table_dir}/manifest")
        number = f"{int(versions[-1]) + 1 if versions else 0:012d}"
        folder = f"write={number}"
        # A write that was stopped before its manifest left this folder unused; it is written anew.
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "static")
            .partitionBy(*partition_cols).parquet(f"{table_dir}/rows/{folder}"))
        folders |= dict.fromkeys(touched, folder)
        store.replace_table(spark.createDataFrame(sorted(folders.items()), MANIFEST).coalesce(1), f"{table_dir}/manifest", number)
    finally:
        batch.unpersist()
