"""Merging small files never changes a row."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.reference import assert_same_rows
from tidewater.plans import taxi, taxi_sql
from tidewater.sources import compaction
from tidewater.sources.io import load_table, read_parquet
from tidewater.workspace import fresh_dir


@pytest.fixture()
def dataset(spark, sf01, tmp_path):
    trips = load_table(spark, sf01, "taxi_trips").withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    trips.repartition(6).write.partitionBy("pickup_date").parquet(str(tmp_path / "trips"))
    return trips, str(tmp_path / "trips")


@pytest.mark.parametrize("max_rows", [100, 1000, 100_000])
def test_dates_get_few_full_files_and_keep_all_rows(spark, duck01, dataset, max_rows):
    trips, path = dataset
    found = taxi.run_compaction(spark, path, max_rows)
    assert_same_rows(found.drop("files"), duck01, taxi_sql.DAILY_TRIPS_SQL)
    after = read_parquet(spark, path, taxi.DAILY_SCHEMA)
    assert trips.exceptAll(after.select(trips.columns)).isEmpty() and after.count() == trips.count()
    for row in found.collect():
        needed = -(-row.trips // max_rows)
        assert needed <= row.files <= 2 * needed
    assert max(r.largest for r in compaction.file_layout(spark, path, taxi.DAILY_SCHEMA, "pickup_date").collect()) <= max_rows


def test_good_partitions_stay_and_odd_values_survive(spark, tmp_path):
    path, schema = str(tmp_path / "codes"), StructType().add("n", "integer").add("code", "string")
    rows = [(i, "01") for i in range(40)] + [(i, None) for i in range(30)] + [(1, "1"), (2, "a b/c")]
    spark.createDataFrame(rows, schema).repartition(5).write.partitionBy("code").parquet(path)
    files = lambda: {r[0] for r in read_parquet(spark, path, schema).select("_metadata.file_path", "code").where("code IN ('1', 'a b/c')").collect()}
    single = files()
    assert compaction.compact(spark, path, schema, "code", 20, fresh_dir(spark, "staging")) == 2
    assert files() == single
    assert sorted(map(str, read_parquet(spark, path, schema).collect())) == sorted(map(str, spark.createDataFrame(rows, schema).collect()))
    assert compaction.compact(spark, path, schema, "code", 20, fresh_dir(spark, "staging")) == 0


def test_a_wrong_copy_leaves_the_old_files(spark, dataset, monkeypatch):
    _, path = dataset
    before = {r[0] for r in read_parquet(spark, path, taxi.DAILY_SCHEMA).select("_metadata.file_path").distinct().collect()}
    write = compaction.write_table
    monkeypatch.setattr(compaction, "write_table", lambda df, *a, **k: write(df.where("pulocationid <> 132"), *a, **k))
    with pytest.raises(RuntimeError, match="nothing was replaced"):
        taxi.run_compaction(spark, path, 1000)
    assert before == {r[0] for r in read_parquet(spark, path, taxi.DAILY_SCHEMA).select("_metadata.file_path").distinct().collect()}
