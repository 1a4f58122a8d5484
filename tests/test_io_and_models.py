"""Round trips through files and a database, save modes, upserts and models."""

import pytest
import datetime as dt
import csv
import os
import random
import tempfile
import uuid

from pyspark.sql import functions as F

from tidewater.operators.ml import split
from tidewater.plans import films, property, tip_model
from tidewater.sources.io import read_csv, read_parquet, write_table


def _tmp(label):
    return os.path.join(tempfile.mkdtemp(prefix=f"tidewater-{label}-"), "data")


def test_latin1_semicolon_csv_keeps_accents(spark):
    # Made-up commune names with accents and a separator inside the text.
    rows = [("2A", "Ajaccio; Corse-du-Sud", 1), ("01", "Bourg-en-Bresse", 2), ("971", "Pointe-à-Pitre é", 3)]
    df = spark.createDataFrame(rows, "dep string, name string, n int")
    path = _tmp("latin1")
    write_table(df, path, "csv", sep=";", encoding="ISO-8859-1")
    raw = b"".join(open(os.path.join(path, f), "rb").read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "à".encode("latin-1") in raw
    back = read_csv(spark, path, df.schema, sep=";", encoding="ISO-8859-1")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_save_modes_report_what_each_write_leaves(spark, sf01):
    muts = spark.read.parquet(os.path.join(sf01, "property_mutations.parquet"))
    report = property.save_modes(spark, muts, _tmp("modes")).orderBy("step_no").collect()
    n = property.lab_clean(muts).count()
    assert [(r.mode, r.succeeded, r.rows) for r in report] == [
        ("error", True, n), ("ignore", True, n), ("append", True, 2 * n), ("overwrite", True, n), ("error", False, n)
    ]


def test_upsert_rewrites_only_touched_partitions(spark):
    # Made-up layer: key k, department d, value v.
    layer = spark.createDataFrame([("a", "01", 1.0), ("b", "01", 2.0), ("c", "75", 3.0), ("d", "92", 4.0)], "k string, d string, v double")
    path = _tmp("layer")
    write_table(layer, path, "parquet", partition_by=["d"])
    untouched = sorted(os.listdir(os.path.join(path, "d=92")))
    # b changes value, c moves from 75 to 01 (leaving 75 empty), e is new.
    changes = spark.createDataFrame([("b", "01", 20.0), ("c", "01", 30.0), ("e", "2A", 5.0)], "k string, d string, v double")
    out = property.upsert(spark, path, changes, ["k"], "d", _tmp("staging"))
    got = sorted((r.k, r.d, r.v) for r in out.collect())
    assert got == [("a", "01", 1.0), ("b", "01", 20.0), ("c", "01", 30.0), ("d", "92", 4.0), ("e", "2A", 5.0)]
    assert sorted(os.listdir(os.path.join(path, "d=92"))) == untouched
    assert read_parquet(spark, path).where("d = '75'").count() == 0


def test_upsert_handles_null_and_awkward_partitions(spark):
    # Made-up layer: keys in a partition without a value and in one whose name needs escaping.
    schema = "k int, d string, v int"
    path = _tmp("layer")
    write_table(spark.createDataFrame([(1, "B/1", 1), (2, None, 2), (3, None, 3), (4, "A", 4)], schema), path, "parquet", partition_by=["d"])
    changes = spark.createDataFrame([(2, None, 20), (1, "A", 10)], schema)
    out = property.upsert(spark, path, changes, ["k"], "d", _tmp("staging"))
    assert sorted(map(tuple, out.collect())) == [(1, "A", 10), (2, None, 20), (3, None, 3), (4, "A", 4)]
    with pytest.raises(ValueError):
        property.upsert(spark, path, changes.union(changes), ["k"], "d", _tmp("staging"))


def test_csv_quotes_follow_the_common_form(spark):
    path = _tmp("quotes")
    os.makedirs(path)
    with open(os.path.join(path, "a.csv"), "w") as f:
        f.write('id,title\n1,"Made ""Up"" Film, The (1999)"\n')
    rows = read_csv(spark, path)
    assert rows.first().title == 'Made "Up" Film, The (1999)'
    copy = os.path.join(_tmp("copies"), "t")
    write_table(rows, copy, "csv")
    written = [os.path.join(copy, name) for name in os.listdir(copy) if name.endswith(".csv")]
    with open(written[0], newline="") as f:
        assert list(csv.reader(f))[1] == ["1", 'Made "Up" Film, The (1999)']


def test_split_is_reproducible_whatever_the_layout(spark):
    rng = random.Random(1)
    rows = [(rng.random() * 30, rng.random() * 100, rng.randint(1, 4), 1, rng.random() * 10) for _ in range(20000)]
    df = spark.createDataFrame(rows, "trip_distance double, fare_amount double, passenger_count long, payment_type long, tip_amount double")
    a = split(df, 0.2, 42).collect()
    b = split(df.repartition(13), 0.2, 42).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    share = sum(1 for r in a if r.part == "test") / len(a)
    assert abs(share - 0.2) <= 0.01


def test_tip_model_recovers_known_coefficients(spark):
    rng = random.Random(2)
    coef = (0.4, 0.6, 0.12, 0.3, -0.2)
    rows = []
    for _ in range(3000):
        d, f, p, t = rng.uniform(0.5, 20), rng.uniform(3, 150), rng.randint(1, 4), rng.choice([1, 2])
        tip = coef[0] + coef[1] * d + coef[2] * f + coef[3] * p + coef[4] * t
        rows.append((d, f, p, t, tip))
    # Made-up trips whose tip is an exact linear function of the features.
    df = spark.createDataFrame(rows, "trip_distance double, fare_amount double, passenger_count long, payment_type long, tip_amount double")
    model = tip_model.fit(df)
    got = dict(tip_model.coefficient_table(spark, model).collect())
    names = ["intercept"] + tip_model.FEATURES
    for name, want in zip(names, coef):
        assert abs(got[name] - want) < 1e-6
    m = tip_model.metrics(model, df).first()
    assert m.rmse < 1e-6 and m.r2 > 0.999999


def test_recommendations_follow_the_rules_and_beat_the_mean(spark):
    rng = random.Random(4)
    users, items = 80, 50
    uf = [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(users)]
    vf = [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(items)]
    rows = []
    for u in range(users):
        for i in rng.sample(range(items), 25):
            score = 3 + uf[u][0] * vf[i][0] + uf[u][1] * vf[i][1]
            rows.append((u + 1, i + 1, min(5.0, max(0.5, round(score * 2) / 2)), 1_600_000_000 + u * 100 + i))
    # Made-up low-rank rating matrix.
    ratings = spark.createDataFrame(rows, "userid long, movieid long, rating double, rated_at long")
    recs = films.recommend(ratings, k=5, rank=4, seed=7, max_iter=15).collect()
    rated = {(u, i) for u, i, _, _ in rows}
    by_user = {}
    for r in recs:
        by_user.setdefault(r.userid, []).append(r)
    assert set(by_user) == set(range(1, users + 1))
    for u, lst in by_user.items():
        lst.sort(key=lambda r: r.position)
        assert [r.position for r in lst] == list(range(1, 6))
        assert len({r.movieid for r in lst}) == 5 and all((u, r.movieid) not in rated for r in lst)
        assert all(a.score >= b.score for a, b in zip(lst, lst[1:]))
    train, test = ratings.randomSplit([0.8, 0.2], seed=11)
    from tidewater.operators.ml import fit_als

    model = fit_als(train, "userid", "movieid", "rating", rank=4, seed=7, max_iter=15)
    scored = model.transform(test).where(F.col("prediction").isNotNull())
    mean = train.agg(F.avg("rating")).first()[0]
    err = scored.agg(
        F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2)).alias("mean"),
    ).first()
    assert err.model < err.mean


def test_every_user_gets_unrated_films_however_long_the_history(spark):
    rng = random.Random(8)
    rows = []
    for u in range(1, 41):
        # Made-up ratings: a few heavy raters and many light ones.
        n = 30 if u <= 3 else rng.randint(2, 6)
        for i in rng.sample(range(1, 61), n):
            rows.append((u, i, float(rng.randint(1, 10)) / 2, 1_600_000_000 + u * 100 + i))
    ratings = spark.createDataFrame(rows, "userid long, movieid long, rating double, rated_at long")
    found = films.recommend(ratings, k=4, rank=3, seed=5, max_iter=5).collect()
    rated = {r[:2] for r in rows}
    assert len(found) == 40 * 4 and not any((r.userid, r.movieid) in rated for r in found)


def test_long_histories_add_nothing_to_the_lists_that_are_merged(spark):
    from tidewater.operators import ml

    rng = random.Random(21)
    # Made-up factors; the first user has rated all items but one, the second nothing.
    users, items = ([(i, [rng.gauss(0, 1) for _ in range(3)]) for i in range(n)] for n in (12, 300))
    rated = [(0, i) for i in range(299)] + [(u, i) for u in range(2, 12) for i in rng.sample(range(300), 100)]
    factors = lambda rows: spark.createDataFrame(rows, "id int, features array<float>")
    found = ml.best_unrated(factors(users), factors(items), spark.createDataFrame(rated, "user long, item long"), 4).collect()
    for user, its in users:
        listed = sorted(((r.score, r.item) for r in found if r.user == user), reverse=True)
        left = [(sum(a * b for a, b in zip(its, other)), i) for i, other in items if (user, i) not in set(rated)]
        assert [i for _, i in listed[:4]] == [i for _, i in sorted(left, reverse=True)[:4]]
        assert len(listed) <= 4 * ml.SCORE_BLOCKS


def test_recommendations_accept_ids_beyond_32_bits(spark):
    rng = random.Random(13)
    base = 10**12
    rows = []
    for u in range(1, 31):
        for i in rng.sample(range(1, 41), 8):
            # Made-up ratings keyed by very large ids.
            rows.append((base + u, base * 3 + i, float(rng.randint(1, 10)) / 2, 1_600_000_000 + u))
    ratings = spark.createDataFrame(rows, "userid long, movieid long, rating double, rated_at long")
    recs = films.recommend(ratings, k=3, rank=3, seed=5, max_iter=5).collect()
    rated = {(u, i) for u, i, _, _ in rows}
    films_seen = {i for _, i in rated}
    assert {r.userid for r in recs} == {u for u, _ in rated}
    assert all(r.movieid in films_seen and (r.userid, r.movieid) not in rated for r in recs)
    assert all(sum(1 for r in recs if r.userid == u) == 3 for u in {u for u, _ in rated})


def test_titles_with_commas_and_quotes_survive_csv(spark):
    from tidewater.sources import schemas

    # Made-up titles with the awkward characters real catalogues contain.
    rows = [(1, '"Frozen Mirror" (2023)', "Drama"), (2, "Lantern, The (1969)", "Crime|Drama"), (3, 'Say "Hi", Again', "(no genres listed)"),
            (4, "Back\\slash ", "Comedy"), (5, "Ünïcode 東京", "IMAX")]
    df = spark.createDataFrame(rows, schemas.FILM_TITLES)
    path = _tmp("titles")
    write_table(df, path, "csv")
    back = read_csv(spark, path, schemas.FILM_TITLES)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
