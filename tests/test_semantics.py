"""Behaviours that are easy to get wrong: header binding, NULL-safe UDFs,
weekday numbering, tie-breaks, and SQL text agreeing with DataFrame code."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.functions.udfs import upper_builtin, upper_udf, upper_vector
from tidewater.plans import crashes, sql, stations, taxi
from tidewater.sources.io import load_table, read_csv


def test_csv_header_must_match_the_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="tidewater-header-")
    with open(os.path.join(folder, "x.csv"), "w") as f:
        f.write("b,a\n1,x\n")
    schema = spark.createDataFrame([], "a string, b int").schema
    with pytest.raises(Exception):
        read_csv(spark, folder, schema).collect()


def test_upper_casing_forms_agree_and_pass_nulls(spark):
    df = spark.createDataFrame([("Beacon Field",), (None,), (" trailing ",)], "zone string")
    rows = df.select(upper_udf("zone").alias("a"), upper_vector("zone").alias("b"), upper_builtin("zone").alias("c")).collect()
    assert [tuple(r) for r in rows] == [("BEACON FIELD",) * 3, (None,) * 3, (" TRAILING ",) * 3]


def test_weekday_counts_sunday_as_one(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2024-01-07 10:00:00' AS tpep_pickup_datetime")
    assert df.select(F.dayofweek("tpep_pickup_datetime")).first()[0] == 1
    crash = spark.createDataFrame([(1, 7, 1, 2024, "10:05")], "num_acc long, jour int, mois int, an int, hrmn string")
    assert crashes.time_profile(crash).first()["weekday"] == 1


def test_clock_text_parsing(spark):
    cases = ["23:27", "915", "1745", "24:00", "12:60", "7:05", "", "ab", None, "0005"]
    df = spark.createDataFrame([(c,) for c in cases], "hrmn string")
    h, m = crashes.clock_parts(F.col("hrmn"))
    got = [(r.h, r.m) for r in df.select(h.alias("h"), m.alias("m")).collect()]
    assert got == [(23, 27), (9, 15), (17, 45), (None, None), (None, None), (7, 5), (None, None), (None, None), (None, None), (0, 5)]
    hours = [r[0] for r in df.select(crashes.clock_hour(F.col("hrmn"))).collect()]
    assert hours == [23, 9, 17, None, 12, 7, None, None, None, 0]


def test_decimal_comma_coordinates(spark):
    df = spark.createDataFrame([("44,8261811",), ("0,0000000",), ("-0,0126936",), ("n/a",), (None,)], "v string")
    assert [r[0] for r in df.select(crashes.decimal_comma(F.col("v"))).collect()] == [44.8261811, None, -0.0126936, None, None]


def test_feed_fields_accept_numbers_sent_as_text(spark):
    # Made-up description document: capacity as a JSON string, a missing field.
    body = '{"data": {"stations": [{"station_id": 7, "name": "A ", "capacity": "70", "stationCode": "01234"}, {"station_id": 8, "capacity": 12.0}]}}'
    docs = spark.createDataFrame([(None, "station_information", body), (None, "station_information", '{"data": ')], "fetched_at timestamp_ntz, feed string, body string")
    got = [(r.station_id, r.name, r.capacity, r.station_code, r.rental_methods) for r in stations.info_entries(docs).collect()]
    assert got == [(7, "A ", 70, "01234", None), (8, None, 12, None, None)]


def test_top_fares_ties_break_reproducibly(spark, sf01):
    trips = load_table(spark, sf01, "taxi_trips")
    a = [tuple(r) for r in taxi.top_fares(trips, 25).collect()]
    b = [tuple(r) for r in taxi.top_fares(trips.repartition(5), 25).collect()]
    assert a == b


@pytest.mark.parametrize(
    "sql_job, frame",
    [
        (taxi.run_hourly_tips, lambda t, z: taxi.hourly_tips(t)),
        (sql.run_card_payments, lambda t, z: sql.card_payments(t)),
        (sql.run_zone_summary, lambda t, z: sql.zone_summary(t, z)),
    ],
)
def test_sql_text_and_dataframe_code_agree(spark, sf01, sql_job, frame):
    trips, zones = load_table(spark, sf01, "taxi_trips"), load_table(spark, sf01, "taxi_zones")
    from_sql = sql_job(spark, sf01)
    from_frame = frame(trips, zones)
    assert from_sql.columns == from_frame.columns
    assert Counter(map(tuple, from_sql.collect())) == Counter(map(tuple, from_frame.collect()))


def test_borough_counts_do_not_depend_on_the_join_strategy(spark, sf01):
    trips, zones = load_table(spark, sf01, "taxi_trips"), load_table(spark, sf01, "taxi_zones")
    results = [
        sorted(map(tuple, taxi.borough_counts(trips, zones, s).collect()), key=str) for s in ("broadcast", "merge")
    ] + [sorted(map(tuple, taxi.borough_counts_row_join(trips, zones, s).collect()), key=str) for s in ("broadcast", "merge", "salted")]
    assert all(r == results[0] for r in results)


def test_cached_and_uncached_summaries_agree(spark, sf01):
    trips = load_table(spark, sf01, "taxi_trips")
    assert taxi.positive_summary(trips, cache=True).collect() == taxi.positive_summary(trips, cache=False).collect()


def test_command_line_runs_a_report(spark, sf01, tmp_path, capsys):
    from tidewater.__main__ import main

    assert main(["--list"]) == 0
    assert "zone_tips" in capsys.readouterr().out
    out = str(tmp_path / "zone_tips")
    assert main(["taxi", "zone_tips", sf01, out]) == 0
    assert spark.read.parquet(out).count() == taxi.run_zone_tips(spark, sf01).count()
