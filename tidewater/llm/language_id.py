"""Language identification with character n-grams.

Document frequencies of hashed n-grams come from all labelled documents.  A
sparse multinomial logistic regression is fitted to the TF-IDF values of a
bounded sample, and a temperature fitted to further rows of the sample turns
its scores into calibrated probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.linear import BUCKETS, counted, drawn, fit_ftrl, gram_buckets, softmax

#: Labelled documents that the model is fitted to, on average, and those of each language at least, if it has them.
SAMPLE_DOCUMENTS = 2_000
LEAST_OF_LANGUAGE = 200
#: Prediction for texts without letters.
UNDETERMINED = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")
# Signs such as fractions and raised digits count as word characters, but aren't letters.
_SIGNS = frozenset(c for c in map(chr, range(0x80, 0x110000)) if c.isalnum() and not c.isalpha())
_SCALE = 100.0


def letter_grams(text: str | None) -> np.ndarray:
    """Buckets of the one- to three-character n-grams of a text's letters and word gaps; none without letters."""
    text = (text or "").lower()
    for sign in () if text.isascii() else _SIGNS.intersection(text):
        text = text.replace(sign, " ")
    letters = _NO_LETTERS.sub(" ", text)
    if not letters.strip():
        return np.zeros(0, np.int32)
    return gram_buckets(np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32), 3)


def _document_counts(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each bucket occurs, and how many documents there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, np.int64)  # the last one counts documents
        for batch in batches:
            for text in batch.column("text"):
                seen = np.zeros(BUCKETS + 1, bool)
                seen[letter_grams(text.as_py())] = seen[-1] = True
                found += seen
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["bucket", "docs"])

    totals = np.zeros(BUCKETS + 1)
    for bucket, docs_in in docs.select("text").mapInArrow(count, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs")).collect():
        totals[bucket] = docs_in  # at most one row per bucket
    return totals[:-1], int(totals[-1])


class LanguageModel:
    """Languages, weights per bucket and language, and a temperature."""

    def __init__(self, languages: list[str], weights: np.ndarray, temperature: float):
        self.languages, self.weights, self.temperature = languages, weights, temperature

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability."""
        grams = letter_grams(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        at, share = counted(grams)
        chances = softmax(share @ self.weights[at] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit a model to labelled documents (doc_id, text, lang), all with a lang.

    Without any labelled text with letters the model knows no language.
    """
    docs_in, total = _document_counts(labelled)
    sizes = dict(labelled.groupBy("lang").count().collect())  # one row per language
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0)), 1.0)
    parts = {lang: max(SAMPLE_DOCUMENTS / total, LEAST_OF_LANGUAGE / size) for lang, size in sizes.items()}
    chosen = labelled.where(drawn(F.create_map(*(F.lit(x) for pair in parts.items() for x in pair))[F.col("lang")], "doc_id"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [counted(letter_grams(text.as_py())) for text in batch.column("text")]
            columns = [batch.column("doc_id"), batch.column("lang"), pa.array([r[0] for r in rows], pa.list_(pa.int64())), pa.array([r[1] for r in rows], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", "at", "share"])

    rows = chosen.select("doc_id", "text", "lang").mapInArrow(features, "doc_id long, lang string, at array<long>, share array<double>").collect()
    rows = sorted((r for r in rows if len(r["at"])), key=lambda r: (r["doc_id"], r["lang"]))
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), 1.0)
    rarity = _SCALE * np.log((1 + total) / (1 + docs_in))
    sparse = [(np.array(r["at"]), np.array(r["share"]) * rarity[r["at"]]) for r in rows]
    targets = np.array([[float(r["lang"] == language) for language in languages] for r in rows])
    held = np.arange(len(rows)) % 5 == 4
    weights = fit_ftrl([x for x, h in zip(sparse, held) if not h], targets[~held])
    scores = np.array([x @ weights[at] for (at, x), h in zip(sparse, held) if h]).reshape(-1, len(languages))
    loss = lambda t: -np.log(np.maximum((softmax(scores / t) * targets[held]).sum(axis=1), 1e-12)).sum()
    return LanguageModel(languages, weights * rarity[:, None], min(np.geomspace(0.05, 20, 121), key=loss) if held.any() else 1.0)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``; texts without letters get "und" and 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS weights per language

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    named = docs.withColumn("prediction_", predict(F.col("text").cast("string")))
    return named.withColumns({"lang_pred": F.col("prediction_.lang_pred"), "score": F.col("prediction_.score")}).drop("prediction_")


def run_language_id(spark, sf_dir: str) -> DataFrame:
    """Predict every document's language from a model fitted to four fifths of the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_language_model(docs.where(~held_out & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
