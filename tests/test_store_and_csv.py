import datetime as dt
import re

from pyspark.sql import functions as F

from factorlake.plans import statements, upside
from factorlake.schemas import FIN_FACTS, MULTIPLES, UPSIDE, UPSIDE_DAYS
from factorlake.session import fresh_dir, partitions_by_size
from factorlake.sources import store
from factorlake.sources.tables import merge_price_deliveries

def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


ROWS = [(1, "q", "000010", 121000, 202112, 1.5, 0.0, 0.0, "yoy"),
        (31, "y", "000010", 121000, 202112, -2.0, 1.0, 9999.0, "yoy")]


def test_replace_keeps_only_the_new_version(spark):
    target = fresh_dir(spark, "test-replace")
    first = spark.createDataFrame(ROWS, FIN_FACTS)
    v1 = store.replace_table(first, target)
    second = spark.createDataFrame(ROWS[:1], FIN_FACTS)
    v2 = store.replace_table(second, target)
    assert v2 > v1
    current = store.read_current(spark, target, FIN_FACTS)
    assert sorted(current.drop(store.VERSION_COL).collect()) == sorted(second.collect())
    # a rerun with the same version id replaces exactly that version
    store.replace_table(first, target, v2)
    assert store.read_current(spark, target, FIN_FACTS).count() == 2
    # replacing with nothing empties the table, partitioned or not
    store.replace_table(first.limit(0), target)
    assert store.read_current(spark, target, FIN_FACTS).count() == 0
    parted = fresh_dir(spark, "test-replace-parted")
    store.replace_table(first, parted, partition_by=["term_typ"])
    store.replace_table(first.limit(0), parted, partition_by=["term_typ"])
    assert store.read_current(spark, parted, FIN_FACTS).count() == 0


def test_uncommitted_version_is_ignored(spark):
    target = fresh_dir(spark, "test-uncommitted")
    good = store.replace_table(spark.createDataFrame(ROWS, FIN_FACTS), target)
    # a folder without the commit marker, as a failed write would leave it
    spark.createDataFrame(ROWS[:1], FIN_FACTS).write.parquet(f"{target}/version=99999999999999999999")
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/version=99999999999999999999/_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(marker, False)
    assert store.list_versions(spark, target) == [good]
    assert store.read_current(spark, target, FIN_FACTS).count() == 2


def test_snapshot_rerun_same_day_and_missing_table(spark):
    root = fresh_dir(spark, "test-snapshots")
    df = spark.createDataFrame(ROWS + ROWS[:1], FIN_FACTS)
    assert store.snapshot_table(spark, df, root, "2026-01-01", FIN_FACTS).count() == 3
    assert store.snapshot_table(spark, df.limit(1), root, "2026-01-02", FIN_FACTS).count() == 1
    assert store.snapshot_table(spark, df.limit(2), root, "2026-01-01", FIN_FACTS).count() == 2
    everything = spark.read.parquet(root)
    assert {r.snapshot_date: r.n for r in everything.groupBy("snapshot_date").agg(F.count("*").alias("n")).collect()} \
        == {"2026-01-01": 2, "2026-01-02": 1}
    assert store.snapshot_table(spark, None, fresh_dir(spark, "test-empty"), "2026-01-03", FIN_FACTS).count() == 0
    assert store.snapshot_table(spark, df.limit(0), root, "2026-01-01", FIN_FACTS).count() == 0
    assert [r[0] for r in spark.read.parquet(root).select("snapshot_date").collect()] == ["2026-01-02"]


def test_facts_of_a_first_run_are_empty(spark):
    facts = statements.stored_facts(spark, fresh_dir(spark, "test-first-run"))
    assert facts.count() == 0


def test_files_by_date_are_sorted(spark):
    rows = [(dt.date(2020, 1, 1) + dt.timedelta(days=i * 37 % 700), f"{i % 5:05d}Q", i) for i in range(600)]
    target = fresh_dir(spark, "test-date-order")
    version = store.layout_by_date(spark.createDataFrame(rows, "date date, cmp_cd string, val int"), target, num_files=3)
    files = spark.read.parquet(f"{target}/version={version}").withColumn("file", F.input_file_name())
    stored = files.select("file", "date", F.monotonically_increasing_id().alias("row")).orderBy("file", "row").collect()
    assert all(a.date <= b.date for a, b in zip(stored, stored[1:]) if a.file == b.file)


def test_layouts_round_trip_and_prune(spark):
    rows = [(dt.date(2019 + i % 3, 1 + i % 12, 1 + i % 27), f"{i % 5:05d}Q", 900001 + i % 8, i, float(i))
            for i in range(300)]
    df = spark.createDataFrame(rows, "date date, cmp_cd string, item_cd int, val int, multiple float")
    by_company = fresh_dir(spark, "test-by-company")
    v = store.layout_by_company(df, by_company, num_files=4)
    back = spark.read.parquet(f"{by_company}/version={v}")
    assert sorted(back.select(*df.columns).collect()) == sorted(df.collect())
    assert back.schema["cmp_cd"].dataType.simpleString() == "string"
    one = store.read_by_company(spark, by_company, "00003Q")
    assert one.count() == 60
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(cmp_cd,00003Q\)", _plan(one))
    by_date = fresh_dir(spark, "test-by-date")
    store.layout_by_date(df, by_date, num_files=4)
    day = store.read_by_date(spark, by_date, "2020-02-02")
    assert day.count() == sum(1 for r in rows if r[0] == dt.date(2020, 2, 2))
    assert re.search(r"PartitionFilters: \[[^\]]*year", _plan(day))


def test_tasks_get_no_larger_with_the_input(spark, tmp_path):
    rows = spark.range(200_000).selectExpr("concat(id % 50, 'Q') AS cmp_cd", "date_add(date'2000-01-01', int(id / 50)) AS trade_date",
                                           "rand(1) AS close", "rand(2) AS market_cap", "id AS volume", "1L AS batch_id")
    rows.repartition(4).write.parquet(f"{tmp_path}/some")
    rows.repartition(4).union(rows.repartition(4)).write.parquet(f"{tmp_path}/more")
    some, more = (partitions_by_size(spark.read.parquet(f"{tmp_path}/{name}"), 100_000) for name in ("some", "more"))
    assert some > 20 and abs(more - 2 * some) <= 1
    merged = merge_price_deliveries(spark.read.parquet(f"{tmp_path}/some"))
    assert f", {partitions_by_size(spark.read.parquet(f'{tmp_path}/some'))})" in _plan(merged)


def test_layouts_of_a_stored_table_keep_companies_together(spark):
    rows = [(dt.date(2019 + i % 3, 1 + i % 12, 1), f"{i % 7:05d}Q", 900001 + i % 8, i, float(i)) for i in range(400)]
    df = spark.createDataFrame(rows, MULTIPLES.fieldNames()).select(*(F.col(f.name).cast(f.dataType) for f in MULTIPLES.fields))
    root = fresh_dir(spark, "test-layouts")
    version = store.replace_table(df.repartitionByRange(3, "cmp_cd").sortWithinPartitions("cmp_cd", "item_cd", "date"), f"{root}/t")
    store.write_layouts(spark, f"{root}/t", version, MULTIPLES, f"{root}/c", f"{root}/d")
    for layout in "cd":
        back = spark.read.parquet(f"{root}/{layout}/version={version}")
        assert sorted(back.select(*df.columns).collect()) == sorted(df.collect())
    assert store.newest_year(spark, f"{root}/d", version) == store.newest_year(spark, f"{root}/d", None) == "2021"


def test_upside_layouts_hold_a_day_in_one_row(spark):
    # Days of two companies with made-up figures, six of them for each item: history and upside of three quartiles.
    rows = [(dt.date(2019 + i, 5, 1), cmp_cd, item, *(float(item + i + k) for k in range(6)))
            for cmp_cd in ("00001Q", "00002Q") for item in (1, 2) for i in range(3)]
    days = spark.createDataFrame(rows, UPSIDE_DAYS).coalesce(1)
    root = fresh_dir(spark, "test-upside")
    version = upside.store_upside(spark, days, root, "2026-01-01")
    table = store.read_current(spark, f"{root}/upside", UPSIDE)
    expected = sorted((r[0], r[1], r[2], r[3 + 2 * k], r[4 + 2 * k], q) for r in rows for k, q in enumerate((0.25, 0.5, 0.75)))
    assert sorted(tuple(r) for r in table.collect()) == expected
    for layout in (upside.BY_COMPANY, upside.BY_DATE):
        assert store.read_version(spark, f"{root}/{layout}", version).count() == len(rows)
    assert upside.latest_day(spark, root) == "2021-05-01"


def test_stored_days_and_snapshots_take_little_space(spark):
    days = spark.range(20_000).select(F.date_add(F.lit("1990-01-01").cast("date"), F.col("id").cast("int")).alias("date"),
                                      F.lit("00001Q").alias("cmp_cd"), F.lit(900001).alias("item_cd"), F.lit(1).alias("val"),
                                      F.lit(1.5).cast("float").alias("multiple")).coalesce(1)
    root = fresh_dir(spark, "test-space")
    version = store.replace_table(days, f"{root}/t")
    snapshot = store.snapshot_table(spark, store.read_current(spark, f"{root}/t", MULTIPLES), f"{root}/s", "2026-01-01", MULTIPLES)
    assert sorted(snapshot.select(*days.columns).collect()) == sorted(days.collect())
    for folder in (f"{root}/t/version={version}", f"{root}/s/snapshot_date=2026-01-01"):
        sizes = [entry.getLen() for entry in store._fs_path(spark, folder)[0].listStatus(store._fs_path(spark, folder)[1])]
        assert sum(sizes) < 10_000  # less than half a byte for each day


def test_statement_rebuild_rerun_gives_same_table(spark, data_dir):
    from factorlake.plans import statements as jobs
    folder = f"{data_dir}/sf0.001"
    root = fresh_dir(spark, "test-rebuild")
    first = jobs.build_statements(spark, folder, store_dir=root, run_date="2026-12-31")
    second = jobs.build_statements(spark, folder, store_dir=root, run_date="2026-12-31")
    assert first.count() == second.count() > 0
    assert first.exceptAll(second).count() == 0
    snapshots = spark.read.parquet(f"{root}/fin_facts_snapshots")
    assert [r.snapshot_date for r in snapshots.select("snapshot_date").distinct().collect()] == ["2026-12-31"]
    assert store.read_current(spark, f"{root}/statement_rejects") is not None
