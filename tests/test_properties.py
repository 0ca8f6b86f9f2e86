"""Properties of the valuation stages on the real tables."""

import datetime as dt

from pyspark.sql import functions as F

from factorlake.functions import announce_date
from factorlake.plans import statements as statement_jobs
from factorlake.plans import upside as upside_jobs
from factorlake.plans import valuation as val
from factorlake.sources.tables import merge_price_deliveries, read_table


def _multiples(facts, prices):
    return val.narrow_multiples(facts, prices)


def test_changing_a_fact_never_alters_earlier_days(spark, sf001):
    facts, prices = val.fact_table(spark, sf001), val.current_price_table(spark, sf001)
    target = (facts.filter("term_typ = 'ttm' AND item_cd = 121000 AND freq = 'yoy'")
              .orderBy("cmp_cd", "yymm").select("cmp_cd", "yymm").limit(1).collect()[0])
    published = spark.range(1).select(announce_date(F.lit(target.yymm)).alias("d")).first().d
    hit = (F.col("cmp_cd") == target.cmp_cd) & (F.col("yymm") == target.yymm) & (F.col("item_cd") == 121000)
    changed = facts.withColumn("val", F.when(hit, F.col("val") * 7 + 1).otherwise(F.col("val")))
    before = _multiples(facts, prices).filter(F.col("date") < F.lit(published))
    after_change = _multiples(changed, prices).filter(F.col("date") < F.lit(published))
    assert before.exceptAll(after_change).count() == 0 and after_change.exceptAll(before).count() == 0
    on_day = _multiples(changed, prices).filter((F.col("date") >= F.lit(published))
                                               & (F.col("cmp_cd") == target.cmp_cd) & (F.col("item_cd") == 900001))
    assert on_day.exceptAll(_multiples(facts, prices)).count() > 0


def test_results_do_not_depend_on_partitioning_or_order(spark, sf001):
    facts, prices = val.fact_table(spark, sf001), val.current_price_table(spark, sf001)
    shuffled_facts = facts.repartition(11, F.rand(5)).sortWithinPartitions(F.rand(6))
    shuffled_prices = merge_price_deliveries(read_table(spark, sf001, "stock_prices").repartition(3, F.rand(7)))
    a = upside_jobs.upside_rows(val.multiples_frame(facts, prices, keep_flags=True))
    b = upside_jobs.upside_rows(val.multiples_frame(shuffled_facts, shuffled_prices, keep_flags=True))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_keys_are_unique(spark, sf001):
    mult = val.narrow_types(spark, sf001)
    assert mult.count() == mult.select("cmp_cd", "item_cd", "date").distinct().count()
    rows = upside_jobs.upside_rows(val.multiples_frame(val.fact_table(spark, sf001), val.current_price_table(spark, sf001),
                                                       keep_flags=True))
    assert rows.count() == rows.select("cmp_cd", "item_cd", "date", "value_q").distinct().count()
    facts = statement_jobs.growth_by_frequency(spark, sf001)
    key = ["fin_typ", "term_typ", "cmp_cd", "item_cd", "yymm", "freq"]
    assert facts.count() == facts.select(*key).distinct().count()


def test_multiples_start_in_2000_with_positive_caps(spark, sf001):
    flagged = val.multiples_frame(val.fact_table(spark, sf001), val.current_price_table(spark, sf001))
    assert flagged.filter(F.col("date") < F.lit(dt.date(2000, 1, 1))).count() == 0
    assert set(r.item_cd for r in flagged.select("item_cd").distinct().collect()) == set(range(900001, 900009))
