"""Trips under way, the demand forecast and films liked together, against plain counts."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.reference import assert_same_rows, tables_dir
from tidewater.plans import demand, film_pairs, films_sql, taxi_sql
from tidewater.plans.taxi import DROPOFF, PICKUP


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_reports_equal_their_statements(spark, tables, request):
    folder, con = request.getfixturevalue(tables), request.getfixturevalue("duck01" if tables == "sf01" else "duck_odd")
    assert_same_rows(demand.run_under_way(spark, folder), con, taxi_sql.UNDER_WAY_SQL)
    assert_same_rows(film_pairs.run_liked_together(spark, folder), con, films_sql.FILM_LIKED_TOGETHER_SQL)


def test_trips_under_way_at_midnight_and_at_equal_moments(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2024-03-{text}")
    rows = [
        (at("01 23:50"), at("02 00:00")),  # ends as the next date begins
        (at("04 23:00"), at("05 00:30")),
        (at("04 23:10"), at("05 00:10")),
        (at("05 00:10"), at("05 00:20")),  # begins as another ends
        (at("07 22:00"), at("09 01:00")),
        (at("10 08:00"), at("10 08:00")),
    ]
    found = demand.under_way(spark.createDataFrame(rows, f"{PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz"))
    day = lambda n: dt.date(2024, 3, n)
    assert {tuple(r) for r in found.collect()} == {
        (day(1), 1, 1, at("01 23:50")),
        (day(4), 2, 2, at("04 23:10")),
        (day(5), 1, 2, at("05 00:00")),
        (day(7), 1, 1, at("07 22:00")),
        (day(8), 0, 1, at("08 00:00")),
        (day(9), 0, 1, at("09 00:00")),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_week_before(spark, scale):
    folder = tables_dir(scale)
    found = {(r.locationid, r.hour_start): r for r in demand.run_forecast(spark, folder).collect()}
    trips = demand.clean(demand.enrich(demand.trips_table(spark, folder))).select("pulocationid", PICKUP).collect()
    came = Counter((r[0], r[1].replace(minute=0, second=0, microsecond=0)) for r in trips)
    hours = [dt.datetime(2024, 1, 25) + dt.timedelta(hours=h) for h in range(168)]
    assert set(found) == {(zone, hour) for zone in range(1, 266) for hour in hours}
    assert all(r.trips == came[key] and r.forecast >= 0 for key, r in found.items())
    error = lambda guess: math.sqrt(sum((came[key] - guess(key)) ** 2 for key in found) / len(found))
    week = dt.timedelta(days=7)
    assert error(lambda key: found[key].forecast) < 0.9 * error(lambda key: came[key[0], key[1] - week])


def test_forecast_sees_only_the_past(spark, sf01):
    trips, zones = demand.trips_table(spark, sf01), demand.zones_table(spark, sf01)
    guesses = lambda df: {(r.locationid, r.hour_start): r.forecast for r in demand.forecast(df, zones).collect()}
    assert guesses(trips) == guesses(trips.where(f"{PICKUP} < timestamp_ntz'2024-01-25'"))
    assert set(guesses(trips.limit(0)).values()) == {0.0}


@pytest.mark.parametrize("share", [0.3, 0.5, 1.0])
def test_films_liked_together_equal_all_pairs(spark, share):
    """Made-up ratings: some users like nearly all films, some films have the same fans."""
    pick = random.Random(5)
    likes = {(user, film) for film in range(60) for user in pick.sample(range(100 + 10 * (film % 7)), pick.randrange(2, 40))}
    likes |= {(user, film) for user in range(900, 906) for film in range(55)}
    likes |= {(user, 70 + film) for user in range(200, 220) for film in range(4) if film < 2 or user % 3}
    rows = [(u, f, pick.choice([4.0, 5.0]), 10) for u, f in likes] + [(u, f, 1.0, 5) for u, f in sorted(likes)[::3]]
    rows += [(user, 0, 3.5, 1) for user in range(2000, 2040)]
    ratings = spark.createDataFrame(rows + rows[:50], "userid long, movieid long, rating double, rated_at long")
    titles = spark.createDataFrame([(f, f"film {f}", "") for f in range(72)], "movieid long, title string, genres string")
    fans = defaultdict(set)
    for user, film in likes:
        fans[film].add(user)
    expected = set()
    for a, b in combinations(sorted(f for f in fans if len(fans[f]) >= 5), 2):
        common, either = len(fans[a] & fans[b]), len(fans[a] | fans[b])
        if common >= share * either - 1e-12:
            name = lambda f: f"film {f}" if f < 72 else None
            expected.add((a, b, name(a), name(b), len(fans[a]), len(fans[b]), common))
    found = [tuple(r)[:7] for r in film_pairs.liked_together(ratings, titles, 5, share).collect()]
    assert set(found) == expected and len(found) == len(expected) > 0
    assert film_pairs.liked_together(ratings.limit(0), titles).count() == 0
