"""Price index of homes, adjusted for where and what kind of home was sold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.property import lab_clean, mutations
from tidewater.workspace import checkpoint_root

_RESULT = "quarter_start date, sales long, price_index double"


def _levels(size: int, pairs: list[tuple[int, int, float]], excess: list[float]) -> list[float | None]:
    """Solve for each quarter's level over the first one's; None where no chain of pairs leads to it."""
    matrix = np.zeros((size, size))
    for a, b, weight in pairs:
        matrix[a, b] = weight
    linked, waiting = {0}, [0]
    while waiting:
        new = set(np.flatnonzero(matrix[waiting.pop()]).tolist()) - linked
        linked |= new
        waiting += new
    rest = sorted(linked - {0})
    system = np.diag(matrix.sum(1)) - matrix
    found = np.linalg.solve(system[np.ix_(rest, rest)], np.array(excess)[rest]) if rest else []
    levels = {0: 0.0} | dict(zip(rest, found))
    return [None if i not in levels else float(levels[i]) for i in range(size)]


def price_index(homes: DataFrame) -> DataFrame:
    """Quarterly index (first quarter = 100) of ``homes`` with their price_m2.

    Least squares over all homes: ln(price_m2) is the level of the home's segment
    (department, commune and type) plus that of its quarter.  Spark adds up the
    sales per segment and quarter and takes the segments out, which leaves one
    equation per quarter: as many as the calendar has, however many homes there
    are.  Quarters that no chain of segments links to the first have no index.
    """
    checkpoint_root(homes.sparkSession)
    segment = ["code_departement", F.upper(F.trim("nom_commune")).alias("commune"), "type_local"]
    sold = homes.select(*segment, F.trunc("date_mutation", "quarter").alias("quarter"), F.ln("price_m2").alias("y"))
    cells = sold.groupBy("code_departement", "commune", "type_local", "quarter").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y"))
    of_segment = Window.partitionBy("code_departement", "commune", "type_local")
    cells = cells.withColumns({"all_n": F.sum("n").over(of_segment), "all_y": F.sum("y").over(of_segment)}).checkpoint()

    # One row per quarter, and one per pair of quarters.
    excess = F.sum(F.when(F.col("n") < F.col("all_n"), F.col("y") - F.col("n") * F.col("all_y") / F.col("all_n")).otherwise(0.0))
    quarters = cells.groupBy("quarter").agg(F.sum("n").alias("sales"), excess.alias("excess")).orderBy("quarter").collect()
    if not quarters:
        return homes.sparkSession.createDataFrame([], _RESULT)
    series = F.collect_list(F.struct("quarter", "n"))
    segments = cells.where("n < all_n").groupBy("code_departement", "commune", "type_local", "all_n").agg(series.alias("one"))
    pairs = segments.select("all_n", F.col("one").alias("other"), F.explode("one").alias("a")).select("all_n", "a", F.explode("other").alias("b"))
    weight = F.sum(F.col("a.n") * F.col("b.n") / F.col("all_n"))
    pairs = pairs.where("a.quarter <> b.quarter").groupBy(F.col("a.quarter").alias("a"), F.col("b.quarter").alias("b")).agg(weight).collect()

    place = {row.quarter: i for i, row in enumerate(quarters)}
    levels = _levels(len(quarters), [(place[a], place[b], w) for a, b, w in pairs], [row.excess for row in quarters])
    rows = [(q.quarter, q.sales, None if level is None else 100.0 * float(np.exp(level))) for q, level in zip(quarters, levels)]
    return homes.sparkSession.createDataFrame(rows, _RESULT)


def run_price_index(spark: SparkSession, root: str) -> DataFrame:
    return price_index(lab_clean(mutations(spark, root)))
