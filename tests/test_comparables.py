"""Comparable homes against a search through all homes."""

import datetime as dt
import math
import random

import pytest

from tests.reference import assert_same_rows
from tidewater.plans import comparables
from tidewater.plans.property_sql import PROPERTY_COMPARABLES_SQL


def searched(homes, radius):
    def distance(a, b):
        (lon, lat), (lon2, lat2) = (map(math.radians, (h["longitude"], h["latitude"])) for h in (a, b))
        h = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(h))

    placed = [h for h in homes if h["longitude"] is not None and h["latitude"] is not None]
    for home in homes:
        year = [o for o in placed if o["type_local"] == home["type_local"] and 1 <= (home["date_mutation"] - o["date_mutation"]).days <= 365]
        near = sorted(o["price_m2"] for o in year if distance(home, o) <= radius) if home in placed else []
        yield (*home.values(), len(near), near[(len(near) - 1) // 2] if near else None)


def same(found, homes, radius):
    rows = [tuple(r) for r in found.collect()]
    order = lambda row: tuple(map(str, row))
    assert sorted((r[:-1] for r in rows), key=order) == sorted(searched(homes, radius), key=order)
    for *_, price, count, median, gap in rows:
        assert (gap is None) == (count == 0) and (gap is None or abs(gap - 100 * (price - median) / median) <= 0.0501)
    return sum(r[-3] for r in rows)


@pytest.mark.parametrize("radius,north", [(1.0, 48.8), (5.0, 0.0), (2.0, -69.9)])
def test_made_up_homes(spark, radius, north):
    pick = random.Random(int(radius))
    spread = 3 * radius / 111
    row = lambda: (
        dt.date(2019, 1, 2) + dt.timedelta(days=pick.choice([0, 1, 365, 366, pick.randrange(1200)])),
        "75", pick.choice(["Maison", "Appartement"]), 1e5, 50.0,
        pick.uniform(-spread, spread) / math.cos(math.radians(north)), north + pick.uniform(-spread, spread), float(pick.randrange(1000, 1040)),
    )
    rows = [row() for _ in range(350)]
    rows += rows[:30] + [(*r[:5], None, r[6], r[7]) for r in rows[:5]]
    names = "date_mutation date, code_departement string, type_local string, valeur_fonciere double, surface_reelle_bati double, longitude double, latitude double, price_m2 double"
    homes = spark.createDataFrame(rows, names)
    assert same(comparables.comparables(homes, radius), [r.asDict() for r in homes.collect()], radius) > 500
    assert comparables.comparables(homes.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_sold_homes_equal_their_statement(spark, tables, request):
    folder, con = request.getfixturevalue(tables), request.getfixturevalue("duck01" if tables == "sf01" else "duck_odd")
    assert_same_rows(comparables.run_comparables(spark, folder), con, PROPERTY_COMPARABLES_SQL)


def test_pairs_of_homes_are_not_shuffled(spark, sf01):
    found = comparables.run_comparables(spark, sf01)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # The join is the last step that moves rows.
    assert "SortMergeJoin" in plan and "Exchange" not in plan[: plan.index("SortMergeJoin")]
