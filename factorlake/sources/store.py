"""Stored results: full replacement, dated snapshots and read-optimized layouts.

A stored table is a folder of versions, ``<target>/version=<id>/``.  Each
version is written into its own folder and counts as committed only once
Spark's job commit has left its ``_SUCCESS`` marker there: a failed write
leaves the previous version current, and readers always see the newest
committed version.  Rewriting the same version id (a restarted run)
replaces exactly that version.  An empty result is a committed, empty
version, so replacing a table with nothing empties it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorlake.schemas import UPSIDE_DAYS
from factorlake.session import partitions_by_size

VERSION_COL = "version"
SNAPSHOT_COL = "snapshot_date"

# Stored bytes that one task copies into another layout; its rows take about forty times that when sorted.
COPIED_BYTES = 12 << 20

# Days follow each other and figures hardly repeat across companies.  A dictionary of them only takes space:
# the second version of the format stores days by their differences, and zstd finds figures carried from day to day.
WRITE_OPTIONS = {
    "compression": "zstd", "parquet.writer.version": "v2",
    **{f"parquet.enable.dictionary#{c}": "false"
       for c in ("date", "multiple", "history_multiple", "upside", *UPSIDE_DAYS.fieldNames()[3:])},
}


def new_version_id() -> str:
    """Sortable version id: UTC time to the microsecond."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def list_versions(spark: SparkSession, target: str) -> list[str]:
    """Committed version ids of a stored table, oldest first."""
    prefix = f"{VERSION_COL}="
    root = target.rstrip("/")
    names = sorted(name for name in list_children(spark, target) if name.startswith(prefix))
    return [name[len(prefix):] for name in names if path_exists(spark, f"{root}/{name}/_SUCCESS")]


def current_version_path(spark: SparkSession, target: str) -> str | None:
    versions = list_versions(spark, target)
    return f"{target.rstrip('/')}/{VERSION_COL}={versions[-1]}" if versions else None


def _read_folder(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_current(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest committed version of a stored table, or None when there is none.

    Give ``schema`` for tables that may be empty.  Partition columns of a
    layout come back as strings and are left for the caller to drop.
    """
    path = current_version_path(spark, target)
    return None if path is None else _read_folder(spark, path, schema)


def _versioned_write(df: DataFrame, target: str, version: str, partition_by: list[str] | None = None):
    # Tasks may move their own files into place, as no one reads a version before its marker is there.
    writer = df.write.mode("overwrite").options(**WRITE_OPTIONS, **{"mapreduce.fileoutputcommitter.algorithm.version": "2"})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{target.rstrip('/')}/{VERSION_COL}={version}")


def replace_table(df: DataFrame, target: str, version: str | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Make ``df`` the full content of the stored table; returns the version id written."""
    version = version or new_version_id()
    _versioned_write(df, target, version, partition_by)
    return version


def read_table_version(spark: SparkSession, target: str, version: str, columns: list[str],
                       schema: StructType | None = None) -> DataFrame:
    """One version of a stored table; give ``schema`` for tables that may be empty."""
    return _read_folder(spark, f"{target.rstrip('/')}/{VERSION_COL}={version}", schema).select(*columns)


def snapshot_table(spark: SparkSession, current: DataFrame | None, snapshot_root: str,
                   run_date: str, schema: StructType) -> DataFrame:
    """Copy the current version of a table under ``snapshot_date = run_date``.

    Other dates are untouched and a rerun on the same date overwrites only
    that date, also with an empty table.  A missing table gives an empty
    snapshot.  Returns the snapshot of ``run_date`` read back.
    """
    cols = [field.name for field in schema.fields]
    folder = f"{snapshot_root.rstrip('/')}/{SNAPSHOT_COL}={run_date}"
    if current is None:
        # Nothing to keep: the snapshot of this date reads back empty.
        empty = spark.createDataFrame([], schema).withColumn(SNAPSHOT_COL, F.lit(run_date).cast("date"))
        if not path_exists(spark, folder):
            return empty
        current = spark.createDataFrame([], schema)
    current.select(*cols).write.mode("overwrite").options(**WRITE_OPTIONS, partitionOverwriteMode="static").parquet(folder)
    return (spark.read.schema(schema).parquet(folder)
            .withColumn(SNAPSHOT_COL, F.lit(run_date).cast("date")))


def layout_by_company(df: DataFrame, target: str, version: str | None = None,
                      num_files: int | None = None) -> str:
    """Store rows clustered by company and sorted by item and date within each file.

    Range partitioning gives each file a narrow band of company codes, so
    Parquet min/max statistics let a one-company read skip almost every file.
    """
    n = num_files or partitions_by_size(df)
    clustered = df.repartitionByRange(n, "cmp_cd").sortWithinPartitions("cmp_cd", "item_cd", "date")
    return replace_table(clustered, target, version)


def layout_by_date(df: DataFrame, target: str, version: str | None = None,
                   num_files: int | None = None) -> str:
    """Store rows partitioned by year and sorted by date within files.

    A one-day read prunes to one year folder, and date statistics within it
    skip the row groups of other days.
    """
    n = num_files or partitions_by_size(df)
    clustered = (df.withColumn("year", F.year("date").cast("string"))
                 .repartitionByRange(n, "date", "cmp_cd").sortWithinPartitions("year", "date", "cmp_cd"))
    return replace_table(clustered, target, version, partition_by=["year"])


def write_layouts(spark: SparkSession, target: str, version: str, schema: StructType, copy: str, by_date: str,
                  change: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Store two copies of one version of a table as two concurrent jobs, without a shuffle.

    The table's files hold neighbouring companies each, in order of company, item
    and date.  The first copy keeps that order; `change` may give its rows another
    form.  For the copy by date each task sorts a few files' rows by date and puts
    them into the folders of their years.
    """
    session = spark.newSession()  # its settings only hold for these two jobs
    session.conf.set("spark.sql.files.maxPartitionBytes", str(COPIED_BYTES))
    rows = _read_folder(session, f"{target.rstrip('/')}/{VERSION_COL}={version}", schema)
    dated = rows.withColumn("year", F.year("date")).sortWithinPartitions("year", "date", "cmp_cd")
    with ThreadPoolExecutor(max_workers=2) as pool:
        jobs = [pool.submit(replace_table, change(rows), copy, version),
                pool.submit(replace_table, dated, by_date, version, ["year"])]
        for job in jobs:
            job.result()


def newest_year(spark: SparkSession, target: str, version: str | None) -> str | None:
    """The latest year folder of a by-date layout."""
    path = f"{target.rstrip('/')}/{VERSION_COL}={version}" if version else current_version_path(spark, target)
    years = [name[len("year="):] for name in list_children(spark, path) if name.startswith("year=")] if path else []
    return max((y for y in years if y.isdigit()), default=None)


def read_version(spark: SparkSession, target: str, version: str | None, schema: StructType | None = None) -> DataFrame | None:
    """One version of a stored table, by default the newest committed one."""
    if version is None:
        return read_current(spark, target, schema)
    return _read_folder(spark, f"{target.rstrip('/')}/{VERSION_COL}={version}", schema)


def read_by_company(spark: SparkSession, target: str, cmp_cd: str, schema: StructType | None = None,
                    version: str | None = None) -> DataFrame:
    """Rows of one company from a by-company layout (Parquet statistics skip the other files)."""
    df = read_version(spark, target, version, schema)
    return df.filter(F.col("cmp_cd") == cmp_cd)


def with_year(schema: StructType) -> StructType:
    """A layout schema: the table's columns plus the ``year`` folder column."""
    from pyspark.sql.types import StringType, StructField
    return StructType(list(schema.fields) + [StructField("year", StringType(), True)])


def read_by_date(spark: SparkSession, target: str, date: str, schema: StructType | None = None,
                 version: str | None = None) -> DataFrame:
    """Rows of one day from a by-date layout (only that year's folder is listed and read)."""
    df = read_version(spark, target, version, with_year(schema) if schema is not None else None)
    d = _dt.date.fromisoformat(str(date))
    return (df.filter((F.col("year") == str(d.year)) & (F.col("date") == F.lit(d.isoformat()).cast("date")))
            .drop("year"))
