"""The price index and the active-user summaries against known answers."""

import datetime as dt
import os
import random

import numpy as np
import pytest

from tidewater.plans import active_users
from tidewater.plans.price_index import price_index, run_price_index
from tidewater.plans.property import lab_clean
from tidewater.sources.io import load_table

HOMES = "code_departement string, nom_commune string, type_local string, date_mutation date, price_m2 double"
QUARTERS = [dt.date(2020 + q // 4, 3 * (q % 4) + 1, 1) for q in range(9)]


def test_known_factors_come_back(spark):
    """Made-up prices that are exactly a segment's price times a quarter's factor."""
    pick, factors = random.Random(1), [1.0, 1.1, 0.9, 1.3, 1.25, 1.6, 2.0]
    rows = []
    for segment in range(40):
        price = pick.uniform(1000, 9000)
        for q in pick.sample(range(7), 3):
            for _ in range(pick.randrange(1, 4)):
                name = pick.choice(["Ville {}", " ville {}", "VILLE {} "]).format(segment)
                rows.append(("01", name, "Maison", QUARTERS[q] + dt.timedelta(days=pick.randrange(80)), price * factors[q]))
    once = [("02", "Seule", "Maison", QUARTERS[2], 50_000.0)] * 5  # sold in one quarter only
    apart = [("03", "Loin", "Maison", QUARTERS[q], 4000.0) for q in (7, 8)]  # linked to each other alone
    found = price_index(spark.createDataFrame(rows + once + apart, HOMES)).collect()
    assert [r.quarter_start for r in found] == QUARTERS and found[2].sales >= 5
    first = next(factors[q] for q in range(7))
    assert [r.price_index for r in found[:7]] == pytest.approx([100 * f / first for f in factors])
    assert [r.price_index for r in found[7:]] == [None, None]
    assert price_index(spark.createDataFrame([], HOMES)).count() == 0


def test_index_equals_plain_least_squares(spark, sf01):
    homes = lab_clean(load_table(spark, sf01, "property_mutations")).toPandas()
    segment = (homes.code_departement + "|" + homes.nom_commune.str.strip().str.upper() + "|" + homes.type_local).astype("category").cat.codes
    quarter = np.array([d.year * 4 + (d.month - 1) // 3 for d in homes.date_mutation])
    quarter -= quarter.min()
    design = np.zeros((len(homes), quarter.max() + segment.max() + 1))
    rows = np.arange(len(homes))
    design[rows[quarter > 0], quarter[quarter > 0] - 1] = 1
    design[rows, quarter.max() + segment] = 1
    levels = np.linalg.lstsq(design, np.log(homes.price_m2), rcond=None)[0][: quarter.max()]
    found = [r.price_index for r in run_price_index(spark, sf01).orderBy("quarter_start").collect()]
    assert None not in found and found == pytest.approx([100, *(100 * np.exp(levels))])


def test_users_of_every_period_and_days_that_are_added_later(spark, tmp_path):
    pick, start = random.Random(5), 1_600_000_000 // 86400
    rows = [(pick.randrange(3000), start + pick.choice([*range(9), 20, 45])) for _ in range(9000)]
    frame = lambda rows: spark.createDataFrame([(u, 1, 4.0, d * 86400 + 5) for u, d in rows], "userid long, movieid long, rating double, rated_at long")
    store, periods = str(tmp_path / "store"), {"users_day": 1, "users_week": 7, "users_month": 30}
    active_users.add_days(spark, frame([r for r in rows if r[1] < start + 5]), store)
    files = {name: os.stat(f"{store}/{name}").st_mtime_ns for name in os.listdir(store) if name.startswith("part")}
    early = {tuple(r) for r in active_users.active_users(spark.read.parquet(store), periods).collect()}
    found = active_users.active_users(active_users.add_days(spark, frame(rows + rows[:99]), store), periods).collect()
    assert all(os.stat(f"{store}/{name}").st_mtime_ns == time for name, time in files.items())
    assert early <= {tuple(r) for r in found} and len(found) == 11
    for r in found:
        day = (r.active_date - dt.date(1970, 1, 1)).days
        for name, days in periods.items():
            assert r[name] == pytest.approx(len({u for u, d in rows if day - days < d <= day}), rel=0.05)
