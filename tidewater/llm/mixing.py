"""Mix documents of many sources to target weights within a token budget.

Sources hang in a tree: domain, language, source.  Each level divides its
parent's budget by weight.  What a branch can't fill goes to its siblings
first; only what all of them together can't fill reaches the level above.  Each
source then gives whole seeded epochs and the beginning of one more.

Everything is SQL over three small tables (one row per source, per branch and
per slice of a source) and one pass over the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import saved

LEVELS = ("domain", "tongue", "origin")
#: Documents of a source are dealt into slices of about this many, and at least MIN_SLICES.
SLICE_DOCUMENTS = 10_000
MIN_SLICES = 64

#: The corpus's target weights by branch; siblings that aren't listed weigh 1.
WEIGHTS = {"web": 3.0, "books": 2.0, "reference": 1.0, "web/en": 4.0, "books/en": 3.0, "web/fr": 2.0}
#: Numbered sources by domain: the first twelve are web crawls, then books, then reference works.
DOMAINS = {f"src{n}": "web" if n < 12 else "books" if n < 16 else "reference" for n in range(20)}


def _look_up(table: dict, key: Column, default) -> Column:
    if not table:
        return F.lit(default)
    pairs = F.create_map(*(F.lit(x) for pair in table.items() for x in pair))
    return F.coalesce(F.try_element_at(pairs, key), F.lit(default))


def _tokens(text: str) -> Column:
    """Tokens of a text, estimated as a quarter of its bytes."""
    return F.ceil(F.octet_length(F.coalesce(F.col(text).cast("string"), F.lit(""))) / 4).cast("long")


def _share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Divide ``offer`` among the siblings under ``parent`` by weight, none above its capacity.

    Taken in order of capacity per weight, branches that fill up before their
    share come first; what they leave raises the shares of all that follow.
    """
    siblings = Window.partitionBy(*parent)
    order = siblings.orderBy("ratio", *LEVELS[: len(parent) + 1])
    filled = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.withColumn("ratio", F.col("capacity") / F.col("weight"))
    nodes = nodes.withColumn("full", filled + F.col("ratio") * weights <= F.col("offer"))
    rest = F.col("offer") - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(siblings), F.lit(0.0))
    level = rest / F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
    return nodes.withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(level * F.col("weight")))


def budgets(sources: DataFrame, weights: dict[str, float], share: float, epochs: int) -> DataFrame:
    """Token budget per source, from sources (domain, tongue, origin, docs, tokens).

    ``weights``: positive weight by path, such as "web/en".  ``share``: the whole
    budget as a share of all tokens.  No source is used more than ``epochs`` times.
    """
    parents = sources.groupBy().agg((F.sum("tokens") * share).alias("offer"))
    for depth in range(len(LEVELS)):
        path = list(LEVELS[: depth + 1])
        nodes = sources.groupBy(*path).agg((F.sum("tokens") * float(epochs)).alias("capacity"))
        nodes = nodes.withColumn("weight", _look_up(weights, F.concat_ws("/", *path), 1.0))
        if depth:
            nodes = nodes.join(parents, path[:-1])
        else:
            nodes = nodes.withColumn("offer", F.lit(parents.first()[0] or 0.0))
        parents = _share_out(nodes, path[:-1]).select(*path, F.col("budget").alias("offer"))
    return sources.join(parents.withColumnRenamed("offer", "budget"), list(LEVELS))


def mix(
    docs: DataFrame,
    domains: dict[str, str] = DOMAINS,
    weights: dict[str, float] = WEIGHTS,
    share: float = 0.5,
    epochs: int = 4,
    seed: int = 17,
) -> DataFrame:
    """Choose documents so that each source comes close to its token budget.

    Returns every column of ``docs``, and the chosen documents' ``mix_domain``,
    ``mix_tokens`` and ``mix_epoch``; a document used in several epochs has a row
    for each.  Columns of ``docs`` with these three names are replaced.  The total stays below the budget by less than one document per
    source.  Null languages and sources form branches of their own, sources
    without a domain belong to "other", and null and empty texts have no tokens.
    Equal rows are chosen one by one.  The same seed gives the same choice.
    """
    given = {c: f"given{i}" for i, c in enumerate(docs.columns)}  # names that clash with none used here
    name = lambda c: F.coalesce(F.col(given[c]).cast("string"), F.lit(""))
    place = lambda epoch: F.xxhash64(F.lit(seed), epoch, given["doc_id"], given["text"])
    domain = _look_up(domains, name("source"), "other")
    rows = docs.toDF(*given.values()).select("*", domain.alias("mix_domain"), _tokens(given["text"]).alias("mix_tokens"))
    keyed = rows.withColumns({"domain_": F.col("mix_domain"), "tongue_": name("lang"), "origin_": name("source")})
    leaf = [f"{level}_" for level in LEVELS]
    sources = keyed.groupBy(*leaf).agg(F.count("*").alias("docs"), F.sum("mix_tokens").alias("tokens")).toDF(*LEVELS, "docs", "tokens")
    plan = budgets(saved(sources, "sources"), weights, share, epochs)
    whole = F.coalesce(F.floor(F.col("budget") / F.nullif(F.col("tokens"), F.lit(0))), F.lit(0)).cast("int")
    plan = plan.select(
        *(F.col(level).alias(f"{level}_") for level in LEVELS),
        whole.alias("whole_"),
        (F.col("budget") - whole * F.col("tokens")).alias("rest_"),
        F.greatest(F.lit(MIN_SLICES), F.ceil(F.col("docs") / SLICE_DOCUMENTS)).alias("slices_"),
    )
    plan = saved(plan, "plan")
    dealt = keyed.join(plan, leaf).withColumn("place_", place(F.col("whole_") + 1))
    dealt = dealt.withColumn("slice_", F.pmod(F.shiftrightunsigned("place_", 16), F.col("slices_")))

    by_slice = Window.partitionBy(*leaf).orderBy("slice_").rowsBetween(Window.unboundedPreceding, 0)
    slices = dealt.where("rest_ > 0").groupBy(*leaf, "slice_").agg(F.sum("mix_tokens").alias("own_"))
    slices = slices.withColumn("end_", F.sum("own_").over(by_slice)).withColumn("start_", F.col("end_") - F.col("own_"))
    slices = saved(slices.select(*leaf, "slice_", "start_", "end_"), "slices")
    begun = dealt.where("rest_ > 0").join(slices, [*leaf, "slice_"]).where("start_ < rest_")
    inside = Window.partitionBy(*leaf, "slice_").orderBy("place_", "mix_tokens").rowsBetween(Window.unboundedPreceding, 0)
    cut = begun.where("end_ > rest_").withColumn("upto_", F.col("start_") + F.sum("mix_tokens").over(inside))
    cut = cut.where("upto_ <= rest_").drop("upto_")

    columns = [*map(F.col, given.values()), F.col("mix_domain"), F.col("mix_tokens")]
    last = begun.where("end_ <= rest_").union(cut).select(*columns, (F.col("whole_") + 1).alias("mix_epoch"))
    full = dealt.where("whole_ > 0").select(*columns, F.explode(F.sequence(F.lit(1), "whole_")).alias("mix_epoch"))
    added = ["mix_domain", "mix_tokens", "mix_epoch"]
    return full.union(last).select(*(F.col(n).alias(c) for c, n in given.items() if c not in added), *added)


def run_mixing(spark, sf_dir: str) -> DataFrame:
    """Choose half the documents table's tokens by the target weights."""
    chosen = mix(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return chosen.select("doc_id", F.col("mix_domain").alias("domain"), "lang", "source", F.col("mix_tokens").alias("tokens"), F.col("mix_epoch").alias("epoch"))
