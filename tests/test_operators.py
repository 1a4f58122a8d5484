"""Operators on small hand-built frames, checked against brute-force Python."""

import pytest
import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from tidewater.functions import bucket, half_up, minutes_between, safe_ratio, seconds_between
from tidewater.operators.aggregate import crosstab, describe, lower_median
from tidewater.operators.clean import Order, Step, fill_missing, funnel, keep_first
from tidewater.operators.ordering import with_group_ranks, with_position
from tidewater.operators.relational import lookup, orphans, salted_join
from tidewater.operators.text import vocabulary_size, word_count, words


def test_half_up_rounds_decimal_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-2.5,), (2.5,), (0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(half_up("x", 2).alias("r2"), half_up("x", 0).alias("r0")).select("r2").collect()]
    assert got == [1.01, 2.68, -2.5, 2.5, 0.13, None]
    got0 = [r[0] for r in df.select(half_up("x", 0)).collect()]
    assert got0 == [1.0, 3.0, -3.0, 3.0, 0.0, None]


def test_durations_use_whole_seconds_and_ignore_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql(
            "SELECT TIMESTAMP_NTZ'2024-03-10 01:50:00' AS a, TIMESTAMP_NTZ'2024-03-10 03:10:00' AS b "
            "UNION ALL SELECT TIMESTAMP_NTZ'2024-01-01 00:00:00.900', TIMESTAMP_NTZ'2024-01-01 00:00:02.100' "
            "UNION ALL SELECT TIMESTAMP_NTZ'2024-01-01 00:10:00', TIMESTAMP_NTZ'2024-01-01 00:00:00'"
        )
        rows = df.select(seconds_between("a", "b").alias("s"), minutes_between("a", "b", 1).alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [(r.s, r.m) for r in rows] == [(4800, 80.0), (2, 0.0), (-600, -10.0)]


def test_safe_ratio_and_bands_give_null_not_errors(spark):
    df = spark.createDataFrame([(10.0, 0.0), (10.0, -1.0), (10.0, 4.0), (None, 2.0)], "n double, d double")
    assert [r[0] for r in df.select(safe_ratio("n", "d")).collect()] == [None, None, 2.5, None]
    bands = spark.createDataFrame([(0.5,), (2.0,), (7.99,), (8.0,), (None,)], "km double")
    got = [r[0] for r in bands.select(bucket("km", [2, 8], ["short", "medium", "long"])).collect()]
    assert got == ["short", "medium", "medium", "long", None]


def _positions_ok(rows, key):
    positions = sorted(r["position"] for r in rows)
    assert positions == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r["position"])
    keys = [key(r) for r in ordered]
    assert keys == sorted(keys)


def test_with_position_numbers_a_skewed_global_sort(spark):
    rng = random.Random(3)
    # A third of the rows share one key; some keys are NULL.
    data = [(1, rng.randint(0, 5)) for _ in range(400)] + [(rng.choice([None, 2, 3, 4, 5, 6]), rng.randint(0, 50)) for _ in range(800)]
    df = spark.createDataFrame(data, "k int, v int").repartition(7)
    out = with_position(df, [F.asc_nulls_first("k"), F.desc("v")], "position", partitions=5).collect()
    assert len(out) == len(data)
    assert Counter((r.k, r.v) for r in out) == Counter(data)
    _positions_ok(out, lambda r: (r.k is not None, r.k or 0, -r.v))


def test_group_ranks_match_brute_force_with_a_hot_tie(spark):
    rng = random.Random(5)
    data = [("hot", 70.0)] * 300 + [("hot", float(rng.randint(1, 90))) for _ in range(300)]
    data += [("z%d" % rng.randint(0, 9), float(rng.randint(1, 20))) for _ in range(300)]
    df = spark.createDataFrame(data, "g string, v double").repartition(6)
    out = with_group_ranks(df, ["g"], "v", descending=True).collect()
    assert len(out) == len(data)
    by_group = {}
    for g, v in data:
        by_group.setdefault(g, []).append(v)
    for r in out:
        vals = by_group[r.g]
        assert r.rnk == 1 + sum(1 for x in vals if x > r.v)
        assert r.dense_rnk == 1 + len({x for x in vals if x > r.v})
    for g, vals in by_group.items():
        nums = sorted(r.row_num for r in out if r.g == g)
        assert nums == list(range(1, len(vals) + 1))
        # Row numbers follow the descending order of the values.
        pairs = sorted((r.row_num, r.v) for r in out if r.g == g)
        assert [v for _, v in pairs] == sorted(vals, reverse=True)


def test_keep_first_picks_the_ordered_survivor_per_key(spark):
    data = [
        ("a", 50.0, "p2", "Maison", 1), ("a", 50.0, "p1", None, 2), ("a", None, "p0", "Maison", 3),
        ("b", None, "p9", None, 4), ("b", None, "p3", "Appartement", 5),
        ("c", 10.0, "p1", "Maison", 6),
    ] + [("hot", float(i % 7), "p%d" % (i % 5), "Maison", i) for i in range(500)]
    df = spark.createDataFrame(data, "k string, area double, parcel string, kind string, n int")
    out = keep_first(df, ["k"], [Order("area", descending=True), Order("parcel"), Order("kind")], {"lines": F.count(F.lit(1))})
    got = {r.k: r for r in out.collect()}
    assert (got["a"].parcel, got["a"].kind, got["a"].lines) == ("p1", None, 3)
    assert (got["b"].parcel, got["b"].n) == ("p3", 5)
    hot = [d for d in data if d[0] == "hot"]
    best_area = max(d[1] for d in hot)
    best_parcel = min(d[2] for d in hot if d[1] == best_area)
    assert (got["hot"].area, got["hot"].parcel, got["hot"].lines) == (best_area, best_parcel, 500)


def test_funnel_counts_each_step_once(spark):
    rows = [(1, "x"), (1, "x"), (2, None), (3, "y"), (3, "y"), (-1, "y")]
    df = spark.createDataFrame(rows, "v int, t string")
    steps = [Step("raw"), Step("complete", F.col("t").isNotNull()), Step("distinct", distinct=True), Step("positive", F.col("v") > 0)]
    got = [(r.step, r.rows, r.dropped_pct) for r in funnel(df, steps).orderBy("step_no").collect()]
    assert got == [("raw", 6, None), ("complete", 5, 16.67), ("distinct", 3, 40.0), ("positive", 2, 33.33)]


def test_fill_missing_only_touches_nulls_of_listed_columns(spark):
    df = spark.createDataFrame([(None, None, " "), (2, None, ""), (None, 1.5, None)], "a int, b double, c string")
    out = fill_missing(df, {"a": 0, "c": "-"}).collect()
    assert [tuple(r) for r in out] == [(0, None, " "), (2, None, ""), (0, 1.5, "-")]


def test_salted_join_equals_plain_left_join_under_skew(spark):
    fact = spark.createDataFrame([(132, i) for i in range(600)] + [(k, i) for i, k in enumerate([1, 2, 3, None, 999] * 60)], "zone int, n int")
    dim = spark.createDataFrame([(132, "Airport"), (1, "A"), (2, "B"), (3, None)], "id int, name string")
    salted = salted_join(fact, dim, "zone", "id", how="left", buckets=8).collect()
    plain = fact.join(dim, fact.zone == dim.id, "left").drop("id").collect()
    assert Counter(map(tuple, salted)) == Counter(map(tuple, plain))


def test_lookup_broadcasts_only_small_dimensions(spark):
    fact = spark.range(1000).withColumn("k", F.col("id") % 10)
    dim = spark.range(10).withColumnRenamed("id", "k").withColumn("label", F.col("k") * 2)
    small = lookup(fact, dim, "k", "k")
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = lookup(fact, dim, "k", "k", max_broadcast_rows=5)
        plan = large._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_orphans_keep_rows_without_a_match(spark):
    people = spark.createDataFrame([(1, 10), (1, 11), (2, 20), (3, 30)], "acc int, veh int")
    vehicles = spark.createDataFrame([(1, 10), (2, 20), (2, 21)], "acc int, veh int")
    got = sorted(map(tuple, orphans(people, vehicles, ["acc", "veh"], ["acc", "veh"]).collect()))
    assert got == [(1, 11), (3, 30)]


def test_words_keep_empty_pieces_and_exact_text(spark):
    # Made-up tags with leading, trailing and doubled spaces, an empty tag and a no-break space.
    tags = [(" slow burn ",), ("slow  burn",), ("",), ("Slow\u00a0burn",), ("slow",)]
    df = spark.createDataFrame(tags, "tag string")
    got = [(r.pos, r.word) for r in words(df, "tag", []).collect()]
    expected = [(i, w) for (t,) in tags for i, w in enumerate(t.split(" "))]
    assert got == expected
    counts = Counter(w for (t,) in tags for w in t.split(" "))
    top = word_count(df, "tag", 3).collect()
    best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert [(r.word, r.occurrences) for r in top] == best
    assert vocabulary_size(df, "tag").first()["words"] == len(counts)


def test_crosstab_fills_zero_and_describe_handles_single_values(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "a"), (2, "c")], "r int, c string")
    got = {r.r: (r.a, r.b) for r in crosstab(df, "r", "c", ["a", "b"]).collect()}
    assert got == {1: (1, 1), None: (1, 0), 2: (0, 0)}
    prof = describe(spark.createDataFrame([(5.0,), (None,)], "x double"), ["x"]).first()
    assert (prof.n, prof.mean, prof.stddev, prof.min, prof.max) == (1, 5.0, None, 5.0, 5.0)


def test_lower_median_is_the_smaller_middle_value(spark):
    rng = random.Random(9)
    data = [(g, float(rng.randint(1, 30))) for g in "abc" for _ in range(rng.randint(1, 40))]
    df = spark.createDataFrame(data, "g string, v double")
    got = {r.g: r.m for r in df.groupBy("g").agg(lower_median("v").alias("m")).collect()}
    for g in "abc":
        vals = sorted(v for k, v in data if k == g)
        assert got[g] == vals[(len(vals) + 1) // 2 - 1]


def test_epoch_seconds_read_as_utc_wall_clock(spark):
    from tidewater.functions import epoch_to_wall_clock

    df = spark.createDataFrame([(1709510356,), (None,)], "e long")
    assert [r[0] for r in df.select(epoch_to_wall_clock("e")).collect()] == [dt.datetime(2024, 3, 3, 23, 59, 16), None]


def test_project_derive_and_coerce(spark):
    from tidewater.operators.clean import coerce, derive, project

    df = spark.createDataFrame([("1", "2024-01-31", "x", 2.0), ("n/a", "31/01/2024", None, 0.0)], "a string, d string, t string, v double")
    out = project(derive(df, w="v * 2", u=F.upper("t")), keep=["a", "d", "w", "u"], rename={"u": "upper_t"}, drop=["w"])
    typed = coerce(out, {"a": "int", "d": "date:yyyy-MM-dd"}).collect()
    assert [tuple(r) for r in typed] == [(1, dt.date(2024, 1, 31), "X"), (None, None, None)]


def test_with_position_spreads_a_third_of_identical_rows(spark):
    data = [(7, 1.0)] * 600 + [(k % 9, float(k % 13)) for k in range(1200)]
    df = spark.createDataFrame(data, "k int, v double").repartition(4)
    out = with_position(df, [F.asc("k"), F.desc("v")], "position", partitions=6)
    rows = out.collect()
    _positions_ok(rows, lambda r: (r.k, -r.v))
    per_slice = out.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_slice) < 600


def test_exact_quantiles_match_brute_force_with_a_hot_group(spark):
    import numpy as np

    from tidewater.operators.aggregate import exact_quantiles

    rng = random.Random(12)
    data = [("hot", float(rng.randint(0, 40))) for _ in range(900)] + [("hot", None)] * 30
    data += [(g, float(rng.randint(0, 9))) for g in ("a", "b") for _ in range(rng.randint(1, 12))] + [("c", 5.0)]
    df = spark.createDataFrame(data, "g string, v double").repartition(5)
    lin = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "q3": 0.75}).collect()}
    low = {r.g: r.m for r in exact_quantiles(df, ["g"], "v", {"m": 0.5}, method="lower").collect()}
    for g in {d[0] for d in data}:
        vals = sorted(v for k, v in data if k == g and v is not None)
        q1, q3 = np.quantile(vals, [0.25, 0.75])
        assert abs(lin[g].q1 - q1) < 1e-9 and abs(lin[g].q3 - q3) < 1e-9
        assert low[g] == vals[(len(vals) + 1) // 2 - 1]


def test_describe_merges_partial_moments_exactly(spark):
    rng = random.Random(21)
    vals = [rng.uniform(-50, 5000) for _ in range(3000)] + [None] * 10
    df = spark.createDataFrame([(v, None) for v in vals], "x double, empty double").repartition(9)
    got = {r.column_name: r for r in describe(df, ["x", "empty"], quantiles=(0.5,)).collect()}
    xs = [v for v in vals if v is not None]
    mean = sum(xs) / len(xs)
    sd = (sum((v - mean) ** 2 for v in xs) / (len(xs) - 1)) ** 0.5
    x = got["x"]
    assert x.n == len(xs) and abs(x.mean - mean) < 1e-9 * abs(mean) and abs(x.stddev - sd) < 1e-9 * sd
    assert (x.min, x.max) == (min(xs), max(xs)) and x.p50 in set(xs)
    e = got["empty"]
    assert (e.n, e.mean, e.stddev, e.min, e.max, e.p50) == (0, None, None, None, None, None)


def test_size_check_bounds_bytes(spark):
    from tidewater.operators.relational import is_small

    dim = spark.range(100).select(F.col("id"), F.repeat(F.lit("x"), 1000).alias("wide"))
    assert is_small(dim)
    assert not is_small(dim, max_bytes=10)


def test_tag_popularity_normalises_tags(spark):
    from tidewater.plans.tags import tag_popularity

    # Made-up tags: padding, doubled and no-break spaces, case, two tags in one, an empty one.
    rows = [(1, 10, " Slow  Burn "), (2, 10, "slow\u00a0burn"), (2, 10, "slow burn"), (3, 11, "slow burn, twist ending"), (4, 12, ""), (4, 12, " ,")]
    df = spark.createDataFrame(rows, "userid long, movieid long, tag string")
    got = {r.tag: (r.taggings, r.films, r.users) for r in tag_popularity(df).collect()}
    assert got == {"slow burn": (3, 2, 3), "twist ending": (1, 1, 1)}


@pytest.mark.parametrize("how", ["right", "full"])
def test_unmatched_dimension_rows_keep_their_key(spark, how):
    from tidewater.operators.relational import lookup

    fact = spark.createDataFrame([(1, "x")], "k int, v string")
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    assert sorted(map(tuple, lookup(fact, dim, "k", "id", how=how).collect())) == [(1, "x", "a"), (2, None, "b")]
