"""Quality rules for whole texts, with repeated lines judged across documents.

Every rule is a Spark SQL expression, so the work stays in the JVM.  A text
fails on its own when it is very short or mostly repeats itself.  Lines that a
host puts on many different documents (navigation, notices) are taken out, and
a document that has little else is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.ngram_join import likely_among
from tidewater.llm.storage import saved

#: Texts with fewer words fail.
MIN_WORDS = 20
#: Texts fail when more than this percentage of their words lies in repeated windows.
MAX_REPEAT_PERCENT = 30
#: Words in a window that counts as repeated when found again in the same text.
WINDOW = 8
#: A host's line is boilerplate beyond this many different documents, however many the host has.
MAX_LINE_DOCUMENTS = 20
#: Of the documents with a boilerplate line, at least this share differs from the others.
MIN_DIFFERENT = 0.25
#: Shorter lines count together with those that follow, up to this many words: a
#: menu recurs as a whole, while short speech stands between different lines.
MIN_LINE_WORDS = 5
#: Words at either end of a line by which an edited copy of it is recognised.
END_WORDS = 4
#: A shorter line that recurs alone, between lines that don't, is an ordinary sentence and stays.
MIN_SINGLE_WORDS = 20
#: A document is rejected when less than this share of its words is left.
MIN_WORDS_LEFT = 0.3

_SPACES = " \t\n\x0b\f\r"
_GAP = "[ \\t-\\r]+"


def split_words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.filter(F.split(text, _GAP), lambda w: w != "")


def _line_key(line: Column) -> Column:
    """A hash that ignores case and spacing, and the values of digits where they are few.

    So page numbers and years don't tell notices apart, but rows of figures differ.
    """
    plain = F.translate(F.lower(line), _SPACES, "")
    digits = F.char_length(plain) - F.char_length(F.translate(plain, "0123456789", ""))
    return F.xxhash64(F.when(4 * digits <= F.char_length(plain), F.translate(plain, "123456789", "0" * 9)).otherwise(plain))


def _ends(words: Column) -> list[Column]:
    """Hashes of the first and the last words of a line."""
    last = F.slice(words, F.greatest(F.size(words) - (END_WORDS - 1), F.lit(1)), END_WORDS)
    return [F.xxhash64(F.slice(words, 1, END_WORDS)).alias("head"), F.xxhash64(last).alias("tail")]


def _with_lines(df: DataFrame) -> DataFrame:
    """Add lines (key, words, head, tail), one per line of ``full_lines``."""
    split = F.transform("full_lines", lambda line: F.struct(_line_key(line).alias("key"), split_words(F.lower(line)).alias("words")))
    df = df.withColumn("split_lines", split)
    lines = F.transform("split_lines", lambda line: F.struct(line["key"].alias("key"), F.size(line["words"]).alias("words"), *_ends(line["words"])))
    return df.withColumn("lines", lines).drop("split_lines")


def _passages(lines: Column) -> Column:
    """The shortest passages of ``MIN_LINE_WORDS`` words that begin or end at a line: (key, first, size in lines).

    A long line is a passage of its own, with its own key.
    """

    def passage(step: int, line: Column, i: Column) -> Column:
        long = F.struct(line["key"].alias("key"), i.alias("first"), F.lit(1).alias("size"))
        found, keys, words = F.when(line["words"] >= MIN_LINE_WORDS, long if step > 0 else None), [line["key"]], line["words"]
        for size in range(2, MIN_LINE_WORDS + 1):  # every line has a word
            other = F.get(lines, i + step * (size - 1))
            keys, words = [*keys, other["key"]], words + other["words"]
            first = i if step > 0 else i - (size - 1)
            key = F.xxhash64(*keys[::step])
            found = found.when(words >= MIN_LINE_WORDS, F.struct(key.alias("key"), first.alias("first"), F.lit(size).alias("size")))
        return found

    onwards = F.transform(lines, lambda line, i: passage(1, line, i))
    backwards = F.transform(lines, lambda line, i: passage(-1, line, i))
    return F.filter(F.concat(onwards, backwards), lambda p: p.isNotNull())


def _places(passages: Column, keys: Column) -> Column:
    """The places of the lines that the passages with one of ``keys`` cover."""
    covering = F.filter(passages, lambda p: F.array_contains(keys, p["key"]))
    return F.array_distinct(F.flatten(F.transform(covering, lambda p: F.sequence(p["first"], p["first"] + p["size"] - 1))))


def _with_removed(df: DataFrame, keys: str) -> DataFrame:
    """Add removed, the places of the lines to take out, from lines, passages and the column ``keys``.

    A short line goes only with a neighbour, or at the edge of the text.
    """
    df = df.withColumn("covered", F.array_sort(_places(F.col("passages"), F.col(keys))))

    def goes(place: Column, i: Column) -> Column:
        beside = (F.get("covered", i - 1) == place - 1, F.get("covered", i + 1) == place + 1)
        at_edge = (place == 0) | (place == F.size("lines") - 1)
        long = F.get("lines", place)["words"] >= MIN_SINGLE_WORDS
        return at_edge | long | F.coalesce(beside[0], F.lit(False)) | F.coalesce(beside[1], F.lit(False))

    return df.withColumn("removed", F.filter("covered", goes)).drop("covered")


def _window_hashes(words: Column) -> Column:
    """A hash per window of ``WINDOW`` words, none for shorter texts."""
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) >= WINDOW, windows).otherwise(F.array().cast("array<bigint>"))


def _next(items: Column) -> Column:
    return F.slice(items, 2, F.greatest(F.size(items), F.lit(1)))


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words, the words inside windows found twice or more, from ``windows``.

    Windows are sorted by hash, so equal ones are neighbours; the starts of
    those are sorted by place, and each covers the words up to the next one.
    """
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))
    df = df.withColumn("sorted", F.when(repeats, F.array_sort(placed)))
    same = F.zip_with("sorted", _next(F.col("sorted")), lambda a, b: F.coalesce(a["w"] == b["w"], F.lit(False)))
    df = df.withColumn("as_next", same)
    as_last = F.concat(F.array(F.lit(False)), F.col("as_next"))
    either = F.zip_with("as_next", as_last, lambda a, b: F.coalesce(a, F.lit(False)) | b)
    starts = F.zip_with("sorted", either, lambda s, e: F.when(e, s["i"]))
    df = df.withColumn("starts", F.array_sort(F.filter(starts, lambda i: i.isNotNull())))
    covered = F.zip_with(
        "starts", _next(F.col("starts")), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))
    )
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda t, n: t + n)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("sorted", "as_next", "starts")


def _own_key() -> Column:
    """What tells rows without a doc_id apart: their text; null for all others."""
    return F.when(F.col("doc_id").cast("long").isNull(), F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def measure(docs: DataFrame) -> DataFrame:
    """Per document its own measures and its lines.

    Returns row (a number of its own), doc_id, own_key (a hash of the text where
    doc_id is null), host (a hash), n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, lines (key, words,
    head, tail) and passages (key, first, size).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.coalesce(F.col("source").cast("string"), F.lit(""))).alias("host"), text.alias("text")
    )
    rows = rows.withColumns(
        {
            "words": F.transform(split_words(F.col("text")), lambda w: F.xxhash64(w)),
            "full_lines": F.filter(F.split("text", "\n"), lambda line: F.translate(line, _SPACES, "") != ""),
        }
    ).withColumn("windows", _window_hashes(F.col("words")))
    without = lambda characters: F.char_length(F.translate("text", characters, ""))
    rows = _with_lines(_with_repeat_words(rows)).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        _own_key().alias("own_key"),
        "host",
        F.size("words").cast("long").alias("n_words"),
        without(_SPACES).cast("long").alias("word_chars"),
        (F.char_length("text") - without("#*$%&|<>")).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        "lines",
    )
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return rows.withColumns({"base_failed": (F.col("n_words") < MIN_WORDS) | repeats, "passages": _passages(F.col("lines"))})


def _families(measured: DataFrame, shared: DataFrame) -> DataFrame:
    """Per row of ``shared`` (host, row, key) a family that close copies have in common.

    It comes from the lines that are neither frequent nor an edited copy of a
    frequent line, so a notice can't decide it, however long it is.  Copies of
    a much copied text have no such lines: they get no row here.
    """
    frequent = shared.groupBy("row").agg(F.collect_set("key").alias("frequent"))
    lines = likely_among(measured.select("row", "host", "lines"), "row", frequent).join(frequent, "row")
    lines = lines.withColumn("passages", _passages(F.col("lines")))  # cheaper than shuffling them
    lines = lines.select("row", "host", _places(F.col("passages"), F.col("frequent")).alias("places"), F.posexplode("lines").alias("place", "line"))
    lines = lines.select("row", "host", "line.head", "line.tail", F.array_contains("places", F.col("place")).alias("known"))
    ends = lines.where("known").select("host", F.explode(F.array("head", "tail")).alias("end")).distinct()
    own = lines.where("not known")
    for end in ("head", "tail"):
        own = own.join(ends.withColumnRenamed("end", end), ["host", end], "left_anti")
    return own.groupBy("row").agg(F.min(F.least("head", "tail")).alias("family"))


def boilerplate(measured: DataFrame) -> DataFrame:
    """Passages found on too many different documents of a host: (row, removed_passages).

    Close copies of one document count once, so a much copied text isn't taken
    for boilerplate.
    """
    passages = measured.where("doc_id is not null").select("host", "row", F.explode(F.array_distinct("passages.key")).alias("key"))
    passages = passages.withColumn("spot", F.xxhash64("host", "key"))
    often = saved(passages.groupBy("spot").agg(F.count("*").alias("docs")).where(F.col("docs") > MAX_LINE_DOCUMENTS).select("spot"), "often")
    # Most passages are rare: leave them out before the join shuffles them.
    shared = saved(likely_among(passages, "spot", often).join(often, "spot").drop("spot"), "frequent")
    families = shared.join(_families(measured, shared), "row", "left").groupBy("host", "key", F.coalesce("family", F.lit(0)).alias("family"))
    families = families.agg(F.count("*").alias("docs")).groupBy("host", "key").agg(F.count("*").alias("families"), F.sum("docs").alias("docs"))
    found = families.where((F.col("families") > MAX_LINE_DOCUMENTS) & (F.col("families") >= MIN_DIFFERENT * F.col("docs")))
    return shared.join(found.select("host", "key"), ["host", "key"]).groupBy("row").agg(F.collect_set("key").alias("removed_passages"))


def judge(docs: DataFrame) -> DataFrame:
    """Measures and verdict per document of ``docs`` (doc_id, text, source).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, n_words_left and removed_passages (keys of the
    passages taken out).  Null and empty texts have no words and fail.  Documents without a
    source share one host.  Rows that share a doc_id are judged one by one; rows
    without one are judged on their own measures only.  An empty table gives an
    empty result.
    """
    return _judged(docs).drop("own_key")


def _judged(docs: DataFrame) -> DataFrame:
    measured = saved(measure(docs), "measures")
    # Only documents with boilerplate need their lines for this; those of the others stay where they are.
    removed = saved(boilerplate(measured), "boilerplate")
    short_lines = F.transform("lines", lambda line: F.struct(line["key"].alias("key"), line["words"].alias("words")))
    touched = likely_among(measured.select("row", short_lines.alias("lines")), "row", removed).join(removed, "row")
    touched = touched.withColumn("passages", _passages(F.col("lines")))
    removed_words = F.aggregate("removed", F.lit(0).cast("long"), lambda n, i: n + F.get("lines", i)["words"])
    touched = _with_removed(touched, "removed_passages").select("row", "removed_passages", removed_words.alias("removed_words"))
    judged = measured.drop("lines", "passages").join(touched, "row", "left")
    judged = judged.withColumn("n_words_left", F.col("n_words") - F.coalesce("removed_words", F.lit(0)))
    return judged.select(
        "doc_id",
        "own_key",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"),
        (~F.col("base_failed") & (F.col("n_words_left") >= MIN_WORDS_LEFT * F.col("n_words"))).alias("kept"),
        "n_words_left",
        "removed_passages",
    )


def _without_passages(docs: DataFrame) -> DataFrame:
    """Take the lines that the passages ``removed_now`` cover out of ``text``; blank lines stay."""
    docs = docs.withColumn("all_lines", F.when(F.col("removed_now").isNotNull(), F.split("text", "\n")))
    placed = F.transform("all_lines", lambda line, i: F.struct(line.alias("line"), i.alias("place")))
    docs = docs.withColumn("full", F.filter(placed, lambda p: F.translate(p["line"], _SPACES, "") != ""))
    docs = _with_lines(docs.withColumn("full_lines", F.col("full.line"))).withColumn("passages", _passages(F.col("lines")))
    docs = _with_removed(docs, "removed_now")
    docs = docs.withColumn("gone", F.transform("removed", lambda i: F.get("full", i)["place"]))
    left = F.filter("all_lines", lambda line, i: ~F.array_contains("gone", i))
    return docs.withColumn("text", F.when(F.size("gone") > 0, F.array_join(left, "\n")).otherwise(F.col("text")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with every column, less their boilerplate lines.

    ``n_chars``, where present, follows the new text.  Of rows that share a
    doc_id, all stay if one passes; rows without a doc_id go when they fail on
    their own.
    """
    verdicts = _judged(docs).where("kept").groupBy(F.col("doc_id").alias("judged_id"), F.col("own_key").alias("judged_key"))
    removed = F.flatten(F.collect_set("removed_passages"))
    verdicts = verdicts.agg(F.when(F.size(removed) > 0, removed).alias("removed_now"))
    # Packed into one column, so that no name clashes with those used here.
    packed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"), _own_key().alias("key"), "text")
    kept = packed.join(verdicts, F.col("id").eqNullSafe(F.col("judged_id")) & F.col("key").eqNullSafe(F.col("judged_key")))
    kept = _without_passages(kept.select("doc", "text", "removed_now"))
    kept = kept.select(*(F.col("text") if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def run_quality_rules(spark, sf_dir: str) -> DataFrame:
    """Judge every document of the documents table."""
    return judge(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("removed_passages")
