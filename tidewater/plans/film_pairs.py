"""Pairs of films liked by largely the same people.

Comparing all films, or all films of every user, grows with the square of the
busiest user.  Two films that share enough fans also share one among their
fans with few likes, so users who like nearly everything never bring films
together; they are only counted for the few pairs that can still pass.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.numeric import half_up
from tidewater.operators.relational import lookup
from tidewater.plans.films import current_ratings, tables
from tidewater.workspace import checkpoint_root

#: Ratings from here on count as liking a film.
LIKED_FROM = 4


def _reaches(common: Column, fans: Column, share: Fraction) -> Column:
    """Whether ``common`` of both films' ``fans`` (added up) are at least ``share`` of all who like either."""
    return common * share.denominator >= (fans - common) * share.numerator


def _likes(ratings: DataFrame, min_fans: int) -> DataFrame:
    """(userid, movieid, fans, liked): who likes which film, the film's fans and the user's liked films."""
    likes = current_ratings(ratings).where(F.col("rating") >= LIKED_FROM).select("userid", "movieid").checkpoint()
    fans = likes.groupBy("movieid").agg(F.count("*").alias("fans")).where(F.col("fans") >= min_fans)
    likes = lookup(likes, fans, "movieid", "movieid", how="inner")
    return lookup(likes, likes.groupBy("userid").agg(F.count("*").alias("liked")), "userid", "userid", how="inner").checkpoint()


def _busy_fans(likes: DataFrame, share: Fraction) -> DataFrame:
    """Per film its busiest fans, fewer than ``share`` of all: (movieid, cut, busy).

    They are the ``busy`` fans who like at least ``cut`` films.
    """
    steps = likes.groupBy("movieid", "fans", "liked").agg(F.count("*").alias("n"))
    steps = steps.withColumn("upwards", F.sum("n").over(Window.partitionBy("movieid").orderBy(F.desc("liked"))))
    few = F.col("upwards") * share.denominator < F.col("fans") * share.numerator
    cut = F.coalesce(F.min(F.when(few, F.col("liked"))), F.lit(2**62))
    return steps.groupBy("movieid").agg(cut.alias("cut"), F.coalesce(F.max(F.when(few, F.col("upwards"))), F.lit(0)).alias("busy"))


def _candidates(likes: DataFrame, share: Fraction) -> DataFrame:
    """Pairs that can reach ``share``: (one, other, fans_one, fans_other, busy, seen).

    ``seen`` common fans are known; more can only be among the ``busy`` ones of film ``one``.
    """
    # Films whose numbers of fans are too far apart can't pass: they are two bands or more apart.
    width = 1.001 * max(math.log(1 / share), math.log(2))
    calm = likes.where("liked < cut").withColumn("band", F.floor(F.ln("fans") / width))
    small = calm.select("userid", "band", *(F.col(c).alias(f"{c}_a") for c in ("movieid", "fans", "cut", "busy")))
    large = calm.withColumn("band", F.explode(F.array(F.col("band"), F.col("band") - 1)))
    large = large.select("userid", "band", *(F.col(c).alias(f"{c}_b") for c in ("movieid", "fans", "cut", "busy")))
    ordered = (F.col("fans_a") < F.col("fans_b")) | ((F.col("fans_a") == F.col("fans_b")) & (F.col("movieid_a") < F.col("movieid_b")))
    near = F.col("fans_a") * share.denominator >= F.col("fans_b") * share.numerator
    met = small.join(large, ["userid", "band"]).where(ordered & near)
    a_first = F.col("cut_a") <= F.col("cut_b")
    pick = lambda name, first: F.when(a_first, F.col(f"{name}_{'a' if first else 'b'}")).otherwise(F.col(f"{name}_{'b' if first else 'a'}"))
    pairs = met.groupBy(
        pick("movieid", True).alias("one"),
        pick("movieid", False).alias("other"),
        pick("fans", True).alias("fans_one"),
        pick("fans", False).alias("fans_other"),
        pick("busy", True).alias("busy"),
    ).agg(F.count("*").alias("seen"))
    return pairs.where(_reaches(F.col("seen") + F.col("busy"), F.col("fans_one") + F.col("fans_other"), share))


def liked_together(ratings: DataFrame, titles: DataFrame, min_fans: int = 10, min_overlap: float = 0.3) -> DataFrame:
    """All pairs of films of whose fans at least ``min_overlap`` like both, with their titles.

    A film's fans are the users whose current rating of it is 4 or more; films
    with fewer than ``min_fans`` are left out.  The overlap is compared exactly
    and shown with four decimal places.
    """
    share = Fraction(str(min_overlap))
    if not 0 < share <= 1:
        raise ValueError("min_overlap must be above 0 and at most 1")
    checkpoint_root(ratings.sparkSession)
    likes = _likes(ratings, min_fans)
    likes = lookup(likes, _busy_fans(likes, share), "movieid", "movieid", how="inner")
    pairs = _candidates(likes, share).checkpoint()
    busy = likes.where("liked >= cut").select(F.col("movieid").alias("one"), "userid")
    both = pairs.select("one", "other").join(busy, "one").join(likes.select(F.col("movieid").alias("other"), "userid"), ["other", "userid"])
    pairs = pairs.join(both.groupBy("one", "other").agg(F.count("*").alias("more")), ["one", "other"], "left")
    common, fans = F.col("seen") + F.coalesce("more", F.lit(0)), F.col("fans_one") + F.col("fans_other")
    in_order = F.col("one") < F.col("other")
    found = pairs.where(_reaches(common, fans, share)).select(
        F.least("one", "other").alias("movieid_a"),
        F.greatest("one", "other").alias("movieid_b"),
        F.when(in_order, F.col("fans_one")).otherwise(F.col("fans_other")).alias("fans_a"),
        F.when(in_order, F.col("fans_other")).otherwise(F.col("fans_one")).alias("fans_b"),
        common.alias("common"),
        half_up(common / (fans - common), 4).alias("overlap"),
    )
    for side in ("a", "b"):
        found = lookup(found, titles.select("movieid", F.col("title").alias(f"title_{side}")), f"movieid_{side}", "movieid")
    return found.select("movieid_a", "movieid_b", "title_a", "title_b", "fans_a", "fans_b", "common", "overlap")


def run_liked_together(spark: SparkSession, root: str) -> DataFrame:
    return liked_together(*tables(spark, root))
