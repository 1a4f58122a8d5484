"""From raw documents to token ids: filter, de-duplicate, mask, mix, encode.

Each stage takes (spark, docs, sf_dir) and returns the documents for the next
one; the last returns the packed token ids of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import byte_bpe, mixing, ngram_join, personal_data, quality_rules
from tidewater.llm.storage import saved


#: Part of the tokens that mixing keeps; the rest goes from branches that are over their weight.
KEPT_TOKENS = 0.9


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return quality_rules.keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share most of their five-word shingles keep the one with the smallest id."""
    return ngram_join.keep_one_per_group(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask_personal_data(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents by the corpus's target weights, ``KEPT_TOKENS`` of all tokens; none is used twice."""
    return mixing.mix(docs, share=KEPT_TOKENS, epochs=1).select(*docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: doc_id, n_tokens and the packed ids."""
    return byte_bpe.encode(docs, byte_bpe.load_vocabulary())


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("personal data", masked_documents),
    ("mixing", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to the written result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
