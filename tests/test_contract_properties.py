"""Reports without one fixed answer, checked by their rules on the sf0.01 tables:
approximate quantiles, samples, round trips, the tip model and recommendations."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidewater.plans import films, taxi, tip_model
from tidewater.sources.io import load_table


def _rank_ok(values, v, p, tol=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= p * n + tol * n and at_or_below >= p * n - tol * n


def test_band_medians_are_members_within_rank_error(spark, sf01, duck01):
    got = {r.distance_band: r for r in taxi.run_band_median(spark, sf01).collect()}
    from tidewater.plans.taxi_sql import ENRICHED_CTE

    rows = duck01.execute(f"WITH {ENRICHED_CTE} SELECT distance_band, fare_per_km FROM clean").fetchall()
    per_band = {}
    for band, v in rows:
        per_band.setdefault(band, []).append(v)
    assert set(got) == set(per_band)
    for band, values in per_band.items():
        assert got[band].trips == len(values)
        assert got[band].median_fare_per_km in set(values)
        assert _rank_ok(values, got[band].median_fare_per_km, 0.5)


def test_summary_quartiles_are_members_within_rank_error(spark, sf01):
    trips = load_table(spark, sf01, "taxi_trips")
    summary = {r.column_name: r for r in taxi.run_summary_quartiles(spark, sf01).collect()}
    exact = {r.column_name: r for r in taxi.run_describe(spark, sf01).collect()}
    for col in taxi.PROFILE_COLUMNS:
        values = [r[0] for r in trips.select(F.col(col).cast("double")).collect() if r[0] is not None]
        s = summary[col]
        assert (s.n, s.min, s.max) == (exact[col].n, exact[col].min, exact[col].max)
        assert math.isclose(s.mean, exact[col].mean, rel_tol=1e-9)
        for p, v in ((0.25, s.p25), (0.5, s.p50), (0.75, s.p75)):
            assert v in set(values) and _rank_ok(values, v, p)


def test_any_rows_and_sample_are_sub_multisets(spark, sf01):
    trips = load_table(spark, sf01, "taxi_trips")
    table = Counter(map(tuple, trips.collect()))
    n = sum(table.values())
    head = Counter(map(tuple, taxi.run_any_rows(spark, sf01).collect()))
    assert sum(head.values()) == 20 and not head - table
    sample = taxi.run_sample(spark, sf01)
    picked = Counter(map(tuple, sample.collect()))
    assert not picked - table
    assert abs(sum(picked.values()) - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)
    assert Counter(map(tuple, taxi.run_sample(spark, sf01).collect())) == picked


def test_tip_model_split_fit_predictions_and_metrics(spark, sf01):
    trips = load_table(spark, sf01, "taxi_trips")
    parts = tip_model.split_rows(trips)
    model_rows = Counter(map(tuple, tip_model.model_rows(trips).select(*tip_model.FEATURES, tip_model.LABEL).collect()))
    labelled = parts.collect()
    assert Counter(tuple(r)[:-1] for r in labelled) == model_rows
    test_share = sum(1 for r in labelled if r.part == "test") / len(labelled)
    assert len(labelled) >= 10_000 and abs(test_share - 0.2) <= 0.01

    model = tip_model.fit(trips)
    coef = dict(tip_model.coefficient_table(spark, model).collect())
    train = np.array([[r.trip_distance, r.fare_amount, r.passenger_count, r.payment_type, r.tip_amount] for r in labelled if r.part == "train"], dtype=float)
    design = np.column_stack([np.ones(len(train)), train[:, :4]])
    exact, *_ = np.linalg.lstsq(design, train[:, 4], rcond=None)
    ours = np.array([coef["intercept"]] + [coef[f] for f in tip_model.FEATURES])
    fitted_exact, fitted_ours = design @ exact, design @ ours
    assert np.max(np.abs(fitted_exact - fitted_ours)) <= 1e-6 * (fitted_exact.max() - fitted_exact.min())

    preds = tip_model.predictions(model, trips).collect()
    assert len(preds) == sum(1 for r in labelled if r.part == "test")
    for r in preds[:2000]:
        linear = ours[0] + ours[1] * r.trip_distance + ours[2] * r.fare_amount + ours[3] * r.passenger_count + ours[4] * r.payment_type
        assert abs(r.predicted_tip - linear) <= 0.01

    test = np.array([[r.trip_distance, r.fare_amount, r.passenger_count, r.payment_type, r.tip_amount] for r in labelled if r.part == "test"], dtype=float)
    pred = np.column_stack([np.ones(len(test)), test[:, :4]]) @ ours
    rmse = math.sqrt(np.mean((test[:, 4] - pred) ** 2))
    r2 = 1 - np.sum((test[:, 4] - pred) ** 2) / np.sum((test[:, 4] - test[:, 4].mean()) ** 2)
    m = tip_model.metrics(model, trips).first()
    assert m.test_rows == len(test)
    assert math.isclose(m.rmse, rmse, rel_tol=1e-6) and math.isclose(m.r2, r2, rel_tol=1e-6)


def test_recommendations_on_the_rating_table(spark, sf01):
    ratings, _ = films.tables(spark, sf01)
    current = films.current_ratings(ratings)
    rated = {(r.userid, r.movieid) for r in current.select("userid", "movieid").collect()}
    rated_films = {m for _, m in rated}
    users = {u for u, _ in rated}
    recs = films.recommend(ratings, k=10).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.userid, []).append(r)
    assert set(by_user) == users
    for u, lst in by_user.items():
        lst.sort(key=lambda r: r.position)
        unrated = len(rated_films) - sum(1 for m in rated_films if (u, m) in rated)
        assert len(lst) == min(10, unrated)
        assert [r.position for r in lst] == list(range(1, len(lst) + 1))
        assert all(r.movieid in rated_films and (u, r.movieid) not in rated for r in lst)
        assert len({r.movieid for r in lst}) == len(lst)
        assert all(a.score >= b.score for a, b in zip(lst, lst[1:]))


def test_factorisation_beats_the_training_mean_on_held_out_ratings(spark, sf01):
    from tidewater.operators.ml import fit_als

    ratings, _ = films.tables(spark, sf01)
    current = films.current_ratings(ratings).select("userid", "movieid", "rating")
    train, test = current.randomSplit([0.8, 0.2], seed=42)
    model = fit_als(train, "userid", "movieid", "rating")
    scored = model.transform(test).where(F.col("prediction").isNotNull())
    mean = train.agg(F.avg("rating")).first()[0]
    err = scored.agg(
        F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2)).alias("mean"),
    ).first()
    assert err.model < err.mean
