"""The physical plans Spark picks for the main reports."""

import os
import tempfile

from pyspark.sql import functions as F

from tidewater.operators.layout import resize
from tidewater.operators.ordering import top_k
from tidewater.plans import property, taxi
from tidewater.sources.io import load_table, write_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_parquet_scan(spark, sf01):
    trips = load_table(spark, sf01, "taxi_trips")
    p = plan(taxi.hourly_tips(trips))
    assert "PushedFilters: [IsNotNull(payment_type), EqualTo(payment_type,1)]" in p
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,payment_type:bigint,tip_amount:double>" in p


def test_flagship_aggregates_before_a_broadcast_lookup(spark, sf01):
    trips, zones = load_table(spark, sf01, "taxi_trips"), load_table(spark, sf01, "taxi_zones")
    p = plan(taxi.zone_revenue(trips, zones))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    assert "partial_sum" in p and "TakeOrderedAndProject" in p


def test_coalesce_has_no_exchange_and_repartition_has_one(spark, sf01):
    trips = load_table(spark, sf01, "taxi_trips")
    assert "Exchange" not in plan(resize(trips, 2, shuffle=False))
    assert "Exchange RoundRobinPartitioning" in plan(resize(trips, 8, shuffle=True))


def test_top_k_merges_task_level_top_k(spark, sf01):
    trips = load_table(spark, sf01, "taxi_trips")
    assert "TakeOrderedAndProject" in plan(top_k(trips, [F.desc("total_amount")], 10))


def test_department_read_prunes_partitions_and_keeps_codes_as_text(spark, sf01):
    rows = property.demo_clean(load_table(spark, sf01, "property_mutations"))
    path = os.path.join(tempfile.mkdtemp(prefix="tidewater-dept-"), "by_department")
    write_table(rows, path, "parquet", partition_by=["code_departement"])
    back = property.read_department(spark, path, "01")
    p = plan(back)
    part_filters = p[p.index("PartitionFilters: ["):].split("]", 1)[0]
    assert "code_departement" in part_filters and "= 01)" in part_filters
    assert "EqualTo(code_departement,01)" not in p
    assert dict(back.dtypes)["code_departement"] == "string"
    assert {r[0] for r in back.select("code_departement").distinct().collect()} <= {"01"}
    expected = rows.where(F.col("code_departement") == "01").count()
    assert back.count() == expected
