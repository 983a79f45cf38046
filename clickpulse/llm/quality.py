"""Quality rules: simple text statistics, then a comparison of word use with trusted documents.

Words and word pairs are hashed to a fixed number of bins. Their frequencies in trusted documents and
in the whole corpus form two multinomials, and a document's score is its mean log-likelihood ratio
per n-gram between them: near zero or above for text written like the trusted documents, far below
for symbol runs, shouting and word tables. One fixed threshold decides on every document.

Everything is built-in Spark expressions. The only table that leaves the executors holds one number
per bin.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.storage import put_back, read_table, set_aside

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def words_of(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for null."""
    spaced = F.coalesce(text, F.lit(""))
    for space in WHITE_SPACE[1:]:
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def with_repeated_words(docs: DataFrame, out: str) -> DataFrame:
    """``docs`` with ``out``: how many words lie in three-word windows that occur twice or more.

    Reads the column ``_hashes``, one hash per word. Window hashes are sorted with their position in the
    low bits (as many as the text's length needs), so equal windows stand side by side; every covered
    word is then counted once from the gaps between repeated positions. Each step is a column of its
    own, because an expression used inside a lambda would be evaluated again for every element.
    """

    def window(h: Column, i: Column) -> Column:
        key = F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2))
        return F.call_function("shiftleft", key, F.col("_bits")).bitwiseOR(i.cast("long"))

    def equal(w: Column, i: Column) -> Column:
        before, after = w.bitwiseXOR(F.get("_windows", i - 1)), w.bitwiseXOR(F.get("_windows", i + 1))
        return F.coalesce(before.between(0, F.col("_mask")), F.lit(False)) | F.coalesce(
            after.between(0, F.col("_mask")), F.lit(False)
        )

    def covered(total: Column, spot: Column) -> Column:
        new = F.least(spot - total["last"], F.lit(3).cast("long"))
        return F.struct((total["n"] + new).alias("n"), spot.alias("last"))

    whole = F.greatest(F.size("_hashes") - 2, F.lit(0))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last"))
    return (
        docs.withColumn("_bits", F.length(F.bin(F.size("_hashes").cast("long"))))
        .withColumn("_mask", F.expr("shiftleft(1L, _bits) - 1"))
        .withColumn("_windows", F.sort_array(F.slice(F.transform("_hashes", window), F.lit(1), whole)))
        .withColumn("_equal", F.filter("_windows", equal))
        .withColumn("_spots", F.sort_array(F.transform("_equal", lambda w: w.bitwiseAND(F.col("_mask")))))
        .withColumn(out, F.aggregate("_spots", start, covered, lambda total: total["n"]))
        .drop("_bits", "_mask", "_windows", "_equal", "_spots")
    )


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``_words`` and ``_hashes`` (arrays) and the counts the basic rules read."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = text
    for symbol in SYMBOLS:
        bare = F.replace(bare, F.lit(symbol), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counted = (
        docs.withColumns({"_words": words_of(F.col(text_col)), "_lines": lines})
        .withColumns(
            {
                "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": (F.octet_length(text) - F.octet_length(bare)).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            }
        )
        .drop("_lines")
    )
    return with_repeated_words(counted, "n_repeat_words")


def gram_bins(bins: int) -> Column:
    """The bin of every word and of every pair of neighbouring words, from the column ``_hashes``."""
    single = F.transform("_hashes", lambda h: F.pmod(h, F.lit(bins)))
    pairs = F.transform("_hashes", lambda h, i: F.pmod(F.xxhash64(h, F.get("_hashes", i + 1)), F.lit(bins)))
    return F.concat(single, pairs)


def trusted_sample(labels: DataFrame, id_col: str = "doc_id", most: int = 20_000) -> DataFrame:
    """Ids of documents labelled good, at most ``most``, chosen by a hash of the id."""
    good = labels.where((F.col("quality") == 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("trusted_id"))
    return good.distinct().orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(most)


def bin_weights(
    docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str, bins: int, prior: float
) -> list[float]:
    """Per bin, the log ratio of its share in trusted documents to its share in all documents.

    Every document counts towards the corpus. Each bin starts with ``prior`` n-grams that are spread over
    trusted and other documents as all n-grams are, so that a word too rare to tell weighs little in a
    corpus of any size. Without trusted documents all weights are zero.
    """
    words = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("_words"))
    hashes = words.select("id", F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    marked = hashes.join(F.broadcast(trusted), F.col("id") == F.col("trusted_id"), "left")
    grams = marked.select(F.col("trusted_id").isNotNull().cast("long").alias("good"), F.explode(gram_bins(bins)).alias("bin"))
    target, corpus = [0] * bins, [0] * bins
    for row in grams.groupBy("bin").agg(F.sum("good").alias("good"), F.count("*").alias("n")).collect():
        target[row["bin"]], corpus[row["bin"]] = row["good"], row["n"]
    if not sum(target):
        return [0.0] * bins
    share = sum(target) / sum(corpus)
    return [math.log((t / share + prior) / (c + prior)) for t, c in zip(target, corpus)]


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bins: int = 65_536,
    threshold: float = -0.18,
    trusted_documents: int = 20_000,
    prior: float = 30.0,
) -> DataFrame:
    """``docs`` with its text statistics, ``base_failed``, ``score`` and ``kept``.

    A document fails the basic rules with fewer than 50 words or with over half its words in repeated
    three-word windows. Of the others, those are kept whose score, the mean log-likelihood ratio per
    word and word pair, is at least ``threshold``. Null texts count as empty. ``trusted_documents``
    bounds how many labelled documents stand for the target. The added columns replace columns of the
    same names. Repeated rows are judged alike.
    """
    weights = bin_weights(docs, trusted_sample(labels, id_col, trusted_documents), id_col, text_col, bins, prior)
    table = F.from_json(F.lit("[" + ",".join(f"{w:.6f}" for w in weights) + "]"), "array<double>")
    counted = text_statistics(set_aside(docs, text=F.col(text_col)))
    total = F.aggregate(gram_bins(bins), F.lit(0.0), lambda sum_, b: sum_ + F.get(table, b.cast("int")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    scored = counted.withColumn("_score", total / F.greatest(2 * F.size("_hashes"), F.lit(1)))
    numbers = F.struct(*STATISTICS, F.col("_score").alias("score"))
    # A generator yields the numbers, so a filter on them is not pushed below and evaluated inside lambdas.
    inlined = scored.select("row", F.inline(F.array(numbers)))
    judged = put_back(inlined, docs, **{c: F.col(c) for c in (*STATISTICS, "score")})
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = judge_quality(docs, read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", *STATISTICS, "base_failed", "kept", "score")
