"""Quality rules with line frequencies across documents, in DataFrame functions only.

Lines that many documents of one host carry are menus, notices and other
boilerplate, whatever they say. Each line is hashed in a normalised form, the
documents that hold it are counted per host, lines above the limit are taken
out of the texts, and documents with too little left are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.session import materialize

LEAST_WORDS = 50
REPEAT_PERCENT = 50
# A line is boilerplate in more than this many documents of a host and this share of them.
LINE_DOCUMENTS = 10
LINE_SHARE = 0.01
# A document is depleted when less than this share of its words is left.
LEFT_SHARE = 0.5

_GAPS = r"[\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, which is computed once however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _GAPS), "")


def repeated_window_words(words: Column) -> Column:
    """Number of words inside three-word windows that are found twice or more in the text."""

    def covered(places: Column) -> Column:
        # Each repeated window adds three words, less those the next one covers too.
        return F.aggregate(places, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
                           lambda s, p: F.struct(p.alias("last"), (s["n"] + F.least(F.lit(3), p - s["last"])).alias("n")),
                           lambda s: s["n"])

    def repeats(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(ordered, lambda s: covered(F.sort_array(F.transform(
            F.filter(s, lambda x, i: F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False))
                     | ((i > 0) & (x["h"] == F.get(s, F.greatest(i - 1, F.lit(0)))["h"]))),
            lambda x: x["i"]))))

    windows = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))))
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(repeats(w)))


def _visible(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, _GAPS, " "))))


def common_lines(docs: DataFrame) -> DataFrame:
    """(line_host, common): the keys of each host's boilerplate lines; hosts without any are left out.

    A host has at most 1 / LINE_SHARE times as many as its documents have lines on average.
    """
    host = F.coalesce("source", F.lit("")).alias("line_host")
    # A document stored on several rows counts once.
    document = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("document")
    # Within a document a line counts once.
    keys = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), _visible), _line_key))
    sizes = docs.select(host, document).groupBy("line_host").agg(F.count_distinct("document").alias("documents"))
    return (docs.select(host, document, F.explode(keys).alias("line")).groupBy("line_host", "line")
            .agg(F.count_distinct("document").alias("n")).where(F.col("n") > LINE_DOCUMENTS)
            .join(sizes, "line_host").where(F.col("n") > LINE_SHARE * F.col("documents"))
            .groupBy("line_host").agg(F.collect_list("line").alias("common")))


def without_common_lines(docs: DataFrame) -> DataFrame:
    """`docs` with clean_text: each text without its host's boilerplate lines, all other lines as they were.

    Null texts stay null; rows without a source count as one host. A column of `docs` that is
    named clean_text already is replaced.
    """
    common = materialize(common_lines(docs), "lines")
    whole, boilerplate = docs["text"], common["common"]

    def cleaned(lines: Column) -> Column:
        keys = F.transform(lines, _line_key)
        return _let(keys, lambda k: _let(F.array_intersect(k, boilerplate), lambda found: F.when(
            F.size(found) == 0, whole).otherwise(F.array_join(
                F.filter(lines, lambda line, i: ~_visible(line) | ~F.array_contains(found, F.get(k, i))), "\n"))))

    text = F.when(boilerplate.isNull(), whole).otherwise(cleaned(F.split(whole, "\n")))
    return (docs.join(common, F.coalesce(docs.source, F.lit("")) == common.line_host, "left")
            .select(*[docs[c] for c in docs.columns if c != "clean_text"], text.alias("clean_text")))


def judge(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept) of every row.

    `docs` are those of `without_common_lines`. A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    words_left = F.when(F.col("clean_text") == F.col("text"), F.size("words")).otherwise(
        F.size(_words(F.coalesce("clean_text", F.lit("")))))
    counts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), "clean_text",
                          _words(text).alias("words"), F.filter(F.split(text, "\n"), _visible).alias("lines"))
              .select("doc_id", F.size("words").cast("long").alias("n_words"),
                      F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
                      F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                      (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                      repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
                      words_left.alias("left")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    return counts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"),
                         (~failed & (F.col("left") >= LEFT_SHARE * F.col("n_words"))).alias("kept"))
