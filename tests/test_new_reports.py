"""Reports on small rows written by hand."""

import datetime as dt
import json

from tidewater.operators.aggregate import column_audit
from tidewater.plans import crashes, films, stations, taxi
from tidewater.sources.io import load_table


def test_empty_spells_end_at_the_next_reading_with_a_bike(spark):
    day = dt.datetime(2024, 3, 1)
    document = lambda *bikes: json.dumps({"data": {"stations": [{"station_id": i, "num_bikes_available": b} for i, b in bikes]}})
    bodies = [document((1, 0), (2, 3)), document((1, 0)), "{cut off", document((1, 4), (2, 0)), document((1, 0), (2, None)), document((1, 2))]
    rows = [(day + dt.timedelta(minutes=5 * i), "status", body) for i, body in enumerate(bodies)]
    status = spark.createDataFrame(rows + rows[:1], "fetched_at timestamp_ntz, feed string, body string")
    info = spark.createDataFrame([(day, "info", '{"data": {"stations": [{"station_id": 1, "name": "Quay"}]}}')], status.schema)
    found = {tuple(r) for r in stations.empty_spells(status, info).collect()}
    at = lambda i: day + dt.timedelta(minutes=5 * i)
    assert found == {(1, "Quay", at(0), at(3), 2, 15.0), (1, "Quay", at(4), at(5), 1, 5.0), (2, None, at(3), None, 1, None)}


def test_tenth_degree_rounds_down_from_the_digits(spark):
    cases = {"48,8566": 488, "-0,0211": -1, " -1,20 ": -12, "7": 70, "0,0000000": None, "": None, "4.5": None, "0,09": 0, None: None, "-3,30001": -34}
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert {r.text: r.cell for r in df.withColumn("cell", crashes.tenth_degree(df.text)).collect()} == cases


def test_column_audit_counts_blanks_codes_and_repeats(spark):
    df = spark.createDataFrame([("a", -1), ("a", -1), (" ", 2), (None, None), ("A", 2)], "t string, n int")
    found = {r.column_name: tuple(r)[1:] for r in column_audit(df, missing_number=-1).collect()}
    assert found == {"t": (5, 1, 2, 40.0, 2), "n": (5, 1, 3, 60.0, 1)}
    empty = column_audit(df.limit(0), missing_number=-1).collect()
    assert sorted(tuple(r) for r in empty) == [("n", 0, 0, 0, None, 0), ("t", 0, 0, 0, None, 0)]


def test_film_model_beats_the_mean_rating(spark, sf01):
    ratings = load_table(spark, sf01, "film_ratings")
    model, mean = sorted(films.model_metrics(ratings).collect(), key=lambda r: r.predictor != "model")
    assert model.rmse < mean.rmse and model.train + model.test == films.current_ratings(ratings).count()
    assert [tuple(r)[1:] for r in films.model_metrics(ratings.limit(0)).collect()] == [(0, 0, 0, None)] * 2


def test_zone_lists_add_up_to_all_valid_trips(spark, sf01):
    trips, zones = load_table(spark, sf01, "taxi_trips"), load_table(spark, sf01, "taxi_zones")
    named, unlisted = taxi.zone_profile(trips, zones.where("locationid > 100"))
    count = lambda df: sum(r.trips for r in df.collect())
    assert count(unlisted) > 0 and count(named) + count(unlisted) == taxi.valid_fare(trips).count()
