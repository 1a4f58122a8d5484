"""Film-rating analyses: current ratings, top films, genres, user activity,
recommendations by matrix factorisation, and a CSV -> Parquet medallion.

Users may rate a film again later, and rows can repeat exactly.  The current
rating of a (user, film) pair is its latest one, the larger rating on a tie;
picking it is a partial aggregate, so heavily repeated pairs are merged in
every task before the shuffle.  Film popularity is heavily skewed, so every
per-genre figure is built from per-film totals, never from exploded ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numeric import half_up
from tidewater.functions.temporal import epoch_to_wall_clock
from tidewater.operators.ml import best_unrated, fit_als, split
from tidewater.operators.ordering import top_k, with_position
from tidewater.operators.relational import lookup
from tidewater.operators.windows import top_n
from tidewater.sources import schemas
from tidewater.sources.io import load_table, read_csv, read_parquet, write_results, write_table
from tidewater.workspace import checkpoint_root

# Label films carry when they have no genre.
NO_GENRE = "(no genres listed)"


def tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, root, "film_ratings"), load_table(spark, root, "film_titles")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (userid, movieid): the latest rating, the larger one on a tie."""
    latest = F.max(F.struct("rated_at", "rating")).alias("_r")
    return ratings.groupBy("userid", "movieid").agg(latest).select("userid", "movieid", "_r.rating", "_r.rated_at")


def film_totals(current: DataFrame) -> DataFrame:
    """Per film: votes and the exact rating sum."""
    return current.groupBy("movieid").agg(F.count(F.lit(1)).alias("votes"), F.sum("rating").alias("_sum"))


def with_mean(totals: DataFrame) -> DataFrame:
    return totals.withColumn("mean_rating", half_up(F.col("_sum") / F.col("votes"), 2))


def genres(titles: DataFrame) -> DataFrame:
    """One row per (movieid, genre): the genres text split on '|', empty pieces
    dropped, a genre named twice in one film counted once."""
    exploded = titles.select("movieid", F.explode(F.array_distinct(F.split(F.col("genres"), r"\|", -1))).alias("genre"))
    return exploded.where(F.col("genre") != "")


def _current(ratings: DataFrame, already_current: bool) -> DataFrame:
    return ratings if already_current else current_ratings(ratings)


def top_rated(ratings: DataFrame, titles: DataFrame, min_votes: int = 30, k: int = 10, already_current: bool = False) -> DataFrame:
    """The ``k`` best mean ratings among films with at least ``min_votes`` votes, with titles.

    ``already_current`` skips picking current ratings when the input holds them.
    """
    films = with_mean(film_totals(_current(ratings, already_current))).where(F.col("votes") >= min_votes)
    best = top_k(films, [F.desc("mean_rating"), F.desc("votes"), F.asc("movieid")], k)
    # Only the titles of these k films leave their scan.
    wanted = titles.select("movieid", "title").join(F.broadcast(best.select("movieid")), "movieid", "left_semi")
    named = lookup(best, wanted, "movieid", "movieid", how="left")
    return named.select("position", "movieid", "title", "votes", "mean_rating")


def genre_popularity(ratings: DataFrame, titles: DataFrame, already_current: bool = False) -> DataFrame:
    """Votes, distinct rated films and mean rating per genre (titled films only)."""
    per_film = film_totals(_current(ratings, already_current))
    per_genre = lookup(per_film, genres(titles), "movieid", "movieid", how="inner", keep_dim_key=False)
    return per_genre.groupBy("genre").agg(
        F.sum("votes").cast("long").alias("votes"),
        F.count(F.lit(1)).alias("films"),
        half_up(F.sum("_sum") / F.sum("votes"), 2).alias("mean_rating"),
    )


def user_activity(ratings: DataFrame, already_current: bool = False) -> DataFrame:
    """Per user: current ratings, their mean (2 dp), and first and last rating times."""
    return _current(ratings, already_current).groupBy("userid").agg(
        F.count(F.lit(1)).alias("ratings"),
        half_up(F.avg("rating"), 2).alias("mean_rating"),
        F.min("rated_at").alias("first_rated"),
        F.max("rated_at").alias("last_rated"),
    )


def genre_rank(ratings: DataFrame, titles: DataFrame, min_votes: int = 30, n: int = 3) -> DataFrame:
    """The ``n`` best-rated titled films of each genre among films with enough votes."""
    films = with_mean(film_totals(current_ratings(ratings))).where(F.col("votes") >= min_votes)
    titled = lookup(films, titles.select("movieid", "title"), "movieid", "movieid", how="inner")
    per_genre = lookup(titled, genres(titles), "movieid", "movieid", how="inner")
    best = top_n(per_genre, ["genre"], [F.desc("mean_rating"), F.desc("votes"), F.asc("movieid")], n)
    return best.select("genre", F.col("position").cast("int"), "movieid", "title", "votes", "mean_rating")


def recommend(ratings: DataFrame, k: int = 10, rank: int = 10, seed: int = 42, max_iter: int = 10) -> DataFrame:
    """Top ``k`` unrated films for every user from an ALS factorisation.

    Films that a user has rated are left out while the films are scored, so the
    lists that are merged hold ``k`` films, however long a user's history is.
    """
    checkpoint_root(ratings.sparkSession)
    # Written once: the fit and the rated-film exclusion both read it.
    current = current_ratings(ratings).select("userid", "movieid", "rating").checkpoint(eager=True)
    current, user_ids, film_ids = _int_ids(current)
    model = fit_als(current, "userid", "movieid", "rating", rank=rank, seed=seed, max_iter=max_iter)
    rated = current.select(F.col("userid").alias("user"), F.col("movieid").alias("item"))
    found = best_unrated(model.userFactors, model.itemFactors, rated, k)
    unrated = found.select(F.col("user").alias("userid"), F.col("item").alias("movieid"), "score")
    best = top_n(unrated, ["userid"], [F.desc("score"), F.asc("movieid")], k)
    best = _original_ids(best, "userid", user_ids)
    best = _original_ids(best, "movieid", film_ids)
    return best.select("userid", F.col("position").cast("int"), "movieid", "score")


INT_MAX = 2**31 - 1


def _int_ids(current: DataFrame) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """ALS needs 32-bit ids: ids outside that range are replaced by dense
    positions, with the mapping kept to translate the results back."""
    bounds = current.agg(F.min("userid"), F.max("userid"), F.min("movieid"), F.max("movieid")).first()
    maps = []
    for i, col in enumerate(("userid", "movieid")):
        lo, hi = bounds[2 * i], bounds[2 * i + 1]
        if lo is None or (lo >= 0 and hi <= INT_MAX):
            maps.append(None)
            continue
        ids = with_position(current.select(col).distinct(), [F.col(col)], "_dense", spread_ties=False)
        mapping = ids.select(F.col(col).alias("_orig"), (F.col("_dense") - 1).alias("_dense"))
        current = current.join(mapping, current[col] == mapping["_orig"]).drop(col, "_orig").withColumnRenamed("_dense", col)
        maps.append(mapping)
    if any(m is not None for m in maps):
        current = current.checkpoint(eager=True)
    return current, maps[0], maps[1]


def _original_ids(df: DataFrame, col: str, mapping: DataFrame | None) -> DataFrame:
    if mapping is None:
        return df
    back = df.join(mapping, df[col] == mapping["_dense"]).drop(col, "_dense")
    return back.withColumnRenamed("_orig", col)


# --------------------------------------------------------------------------
# Medallion: CSV -> silver current ratings by year -> gold
# --------------------------------------------------------------------------


def rating_year(rated_at: F.Column) -> F.Column:
    """Calendar year (UTC) of epoch seconds."""
    return F.year(epoch_to_wall_clock(rated_at))


def yearly_totals(silver: DataFrame) -> DataFrame:
    """Per rating year: current ratings, distinct users, distinct films."""
    return silver.groupBy("year").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("userid").alias("users"),
        F.count_distinct("movieid").alias("films"),
    )


def run_medallion(spark: SparkSession, ratings_csv: str, titles_csv: str, root: str) -> DataFrame:
    """Rating and title CSVs to a silver layer of current ratings by year, then gold.

    Gold: top rated films and genre popularity as one small file each, user
    activity as a file set sized by adaptive execution; the yearly totals are
    returned, read back from silver.
    """
    ratings = read_csv(spark, ratings_csv, schemas.FILM_RATINGS)
    titles = read_csv(spark, titles_csv, schemas.FILM_TITLES)
    silver_path = f"{root.rstrip('/')}/silver/ratings"
    silver = current_ratings(ratings).withColumn("year", rating_year(F.col("rated_at")))
    write_table(silver, silver_path, "parquet", partition_by=["year"])
    back = read_parquet(spark, silver_path)
    write_table(titles, f"{root.rstrip('/')}/silver/titles", "parquet")
    films = read_parquet(spark, f"{root.rstrip('/')}/silver/titles")
    current = back.select("userid", "movieid", "rating", "rated_at")
    gold = {
        "top_rated": top_rated(current, films, already_current=True),
        "genre_popularity": genre_popularity(current, films, already_current=True),
        "user_activity": user_activity(current, already_current=True),
    }
    # One row per user grows with the data; the other results are bounded.
    write_results(gold, f"{root.rstrip('/')}/gold", large=["user_activity"])
    return yearly_totals(back).select(F.col("year").cast("int"), "ratings", "users", "films")


def run_top_rated(spark: SparkSession, root: str) -> DataFrame:
    return top_rated(*tables(spark, root))


def run_genre_popularity(spark: SparkSession, root: str) -> DataFrame:
    return genre_popularity(*tables(spark, root))


def run_user_activity(spark: SparkSession, root: str) -> DataFrame:
    return user_activity(tables(spark, root)[0])


def run_genre_rank(spark: SparkSession, root: str) -> DataFrame:
    return genre_rank(*tables(spark, root))


def run_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return recommend(tables(spark, root)[0])


def model_metrics(ratings: DataFrame, test_share: float = 0.2, rank: int = 10, seed: int = 42, max_iter: int = 10) -> DataFrame:
    """RMSE of the factorisation on held-out ratings, next to predicting the mean rating.

    Both predictors are scored on the test ratings whose user and film also
    occur in the train part.
    """
    spark = ratings.sparkSession
    checkpoint_root(spark)
    current = current_ratings(ratings).select("userid", "movieid", F.col("rating").cast("double").alias("rating"))
    parts, _, _ = _int_ids(split(current, test_share, seed, ["userid", "movieid"]).checkpoint(eager=True))
    train, test = (parts.where(F.col("part") == part) for part in ("train", "test"))
    n_train, mean = train.agg(F.count(F.lit(1)), F.avg("rating")).first()
    squares = lambda prediction: F.sqrt(F.avg((F.col("rating") - prediction) ** 2))
    scored, model_rmse, mean_rmse = 0, None, None
    if n_train:
        predicted = fit_als(train, "userid", "movieid", "rating", rank=rank, seed=seed, max_iter=max_iter).transform(test)
        scored, model_rmse, mean_rmse = predicted.agg(F.count(F.lit(1)), squares(F.col("prediction")), squares(F.lit(mean))).first()
    rows = [(name, n_train, test.count(), scored, rmse) for name, rmse in (("model", model_rmse), ("mean", mean_rmse))]
    return spark.createDataFrame(rows, "predictor string, train long, test long, scored long, rmse double")


def run_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    return model_metrics(tables(spark, root)[0])
