"""The as-of join against a plain lookup."""

import datetime as dt
import random

from tidewater.operators.asof import asof_join


def test_asof_join_equals_a_plain_lookup(spark):
    pick, day = random.Random(2), dt.datetime(2024, 1, 1)
    at = lambda: day + dt.timedelta(hours=6 * pick.randrange(60))
    rows = [(pick.choice([1, 2, 3, 4, None]), at(), i) for i in range(400)]
    held = [(pick.choice([1, 1, 1, 2, 3, 9, None]), at() + dt.timedelta(days=2), pick.choice(["a", "b", None])) for _ in range(60)]
    left = spark.createDataFrame(rows, "k int, at timestamp_ntz, n int")
    right = spark.createDataFrame(held, "k int, at timestamp_ntz, v string")
    found = {(r.k, r.at, r.n, r.since, r.v) for r in asof_join(left, right, "k", "at", ["v"], "since").collect()}
    expected = set()
    for k, t, n in rows:
        known = [(u, v is not None, v) for key, u, v in held if key == k and k is not None and u <= t]
        since, _, v = max(known, key=lambda x: (x[0], x[1], x[2] or "")) if known else (None, None, None)
        expected.add((k, t, n, since, v))
    assert found == expected
    assert {r.since for r in asof_join(left, right.limit(0), "k", "at", ["v"], "since").collect()} == {None}
