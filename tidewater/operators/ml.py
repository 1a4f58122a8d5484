"""Model building blocks on MLlib: reproducible splits, feature packing,
least-squares fits, predictions, metrics and collaborative filtering.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship these functions to Python workers by value, so the workers need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split(df: DataFrame, test_share: float = 0.2, seed: int = 42, key: Sequence[str] | None = None, name: str = "part") -> DataFrame:
    """Label every row 'train' or 'test' by a hash of the seed and its key columns.

    Unlike ``randomSplit``, the assignment depends only on the row's values,
    never on partitioning or file layout, so reruns agree.  ``key`` defaults
    to all columns.
    """
    cols = list(key) if key else df.columns
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(1_000_000))
    return df.withColumn(name, F.when(bucket < F.lit(int(round(test_share * 1_000_000))), F.lit("test")).otherwise(F.lit("train")))


def assemble(features: Sequence[str], output: str = "features") -> VectorAssembler:
    """Pack numeric columns, in this order, into one vector column."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error")


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Ordinary least squares with an intercept and no regularisation.

    The normal-equation solver aggregates the Gram matrix across tasks in one
    pass and solves it exactly on the Spark driver (its size is the number of
    features squared, not the number of rows).
    """
    lr = LinearRegression(
        featuresCol="features",
        labelCol=label,
        predictionCol="prediction",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
        solver="normal",
    )
    return Pipeline(stages=[assemble(features), lr]).fit(df)


def coefficients(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """(term, coefficient) pairs, intercept first, in feature order."""
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [(f, float(c)) for f, c in zip(features, lr.coefficients.toArray())]


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a fitted pipeline; adds ``prediction``."""
    return model.transform(df)


def regression_metrics(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: rows, RMSE and R² of ``prediction`` against ``label``, in one pass."""
    err = F.col(label) - F.col(prediction)
    return df.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.sum(err * err) / (F.var_pop(F.col(label)) * F.count(F.lit(1)))).alias("r2"),
    )


def fit_als(ratings: DataFrame, user: str, item: str, rating: str, rank: int = 10, seed: int = 42, max_iter: int = 10, reg: float = 0.1) -> ALSModel:
    """Matrix factorisation of explicit ratings (users and items with no factors are dropped)."""
    als = ALS(
        userCol=user,
        itemCol=item,
        ratingCol=rating,
        rank=rank,
        seed=seed,
        maxIter=max_iter,
        regParam=reg,
        coldStartStrategy="drop",
        nonnegative=False,
        checkpointInterval=5,
    )
    return als.fit(ratings)


#: Users and films are dealt into this many blocks each; every pair of blocks is scored in one go.
SCORE_BLOCKS = 16
#: Scores held at once while a pair of blocks is scored.
SCORES_AT_ONCE = 4_000_000


def _best_of_blocks(block: pa.Table, k: int) -> pa.Table:
    """The ``k`` best unrated items of each user within one block of users and one of items."""
    ids = {c: block[c].to_numpy(zero_copy_only=False) for c in ("kind", "user", "item")}
    users, items, rated = (np.flatnonzero(ids["kind"] == kind) for kind in (0, 1, 2))
    users, items = users[np.argsort(ids["user"][users])], items[np.argsort(ids["item"][items])]
    factors = lambda rows: block["features"].take(pa.array(rows)).combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    found = {"user": [], "item": [], "score": []}
    if len(users) and len(items):
        user_factors, item_factors = factors(users), factors(items).T
        users, items = ids["user"][users], ids["item"][items]
        rated = rated[np.argsort(ids["user"][rated])]
        rows, columns = np.searchsorted(users, ids["user"][rated]), np.searchsorted(items, ids["item"][rated])
        step, width = max(1, SCORES_AT_ONCE // len(items)), min(k, len(items))
        for start in range(0, len(users), step):
            scores = user_factors[start : start + step] @ item_factors
            first, after = np.searchsorted(rows, [start, start + step])
            scores[rows[first:after] - start, columns[first:after]] = -np.inf
            best = np.argpartition(scores, len(items) - width, axis=1)[:, len(items) - width :]
            values = np.take_along_axis(scores, best, axis=1)
            row, place = np.nonzero(values > -np.inf)
            found["user"].append(users[start + row])
            found["item"].append(items[best[row, place]])
            found["score"].append(values[row, place])
    whole = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.empty(0, kind)
    return pa.table({"user": whole(found["user"], "int64"), "item": whole(found["item"], "int64"), "score": whole(found["score"], "float64")})


def best_unrated(users: DataFrame, items: DataFrame, rated: DataFrame, k: int) -> DataFrame:
    """Candidates (user, item, score) that hold every user's ``k`` best unrated items.

    ``users`` and ``items`` are a model's factors (id, features), ``rated`` the
    pairs (user, item) to leave out.  Users and items are dealt into blocks, and
    each pair of blocks sends on at most ``k`` items per user, however many the
    user has rated.
    """
    block = lambda col: F.pmod(F.hash(F.col(col).cast("long")), F.lit(SCORE_BLOCKS))
    every = F.explode(F.sequence(F.lit(0), F.lit(SCORE_BLOCKS - 1)))
    no_id, features = F.lit(0).cast("long"), F.col("features").cast("array<float>")
    row = lambda df, kind, user_block, item_block, user, item, its: df.select(
        F.lit(kind).alias("kind"), user_block.alias("user_block"), item_block.alias("item_block"), user.cast("long").alias("user"), item.cast("long").alias("item"), its.alias("features")
    )
    rows = row(users, 0, block("id"), every, F.col("id"), no_id, features)
    rows = rows.unionByName(row(items, 1, every, block("id"), no_id, F.col("id"), features))
    rows = rows.unionByName(row(rated, 2, block("user"), block("item"), F.col("user"), F.col("item"), F.lit(None).cast("array<float>")))
    best = lambda table: _best_of_blocks(table, k)
    return rows.groupBy("user_block", "item_block").applyInArrow(best, "user long, item long, score double")
