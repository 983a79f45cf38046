"""Secrets in texts: known shapes by pattern, and other random-looking strings by entropy.

Beside assignments, access keys and long hex strings, every long run of key characters is a candidate.
A window of 24 characters slides over it; the counts of the characters entering and leaving the window
update its Shannon entropy, and a candidate whose entropy reaches its character class's limit anywhere
is reported. Words, numbers and dates between separators, as in links, file paths and slugs, count as one
repeated character, so only random parts reach the limit; values on the allow list do not count at all.
Everything is built-in Spark expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.storage import put_back, read_table, set_aside


@dataclass(frozen=True)
class Shape:
    """A pattern, the group whose length counts, and that length's minimum."""

    kind: str
    pattern: str
    group: int
    least: int


ASSIGNMENT = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
SHAPES = (
    Shape("assign", ASSIGNMENT, 2, 6),
    Shape("access", "AKIA[A-Z0-9]+", 0, 20),
    Shape("hex", "[0-9a-f]{24,}", 0, 24),
    Shape("entropy", "[A-Za-z0-9+/_=-]{24,}", 0, 24),
)
WINDOW = 24
# Entropy in bits per character that a window must reach, for hex strings and for all others.
HEX_BITS, OTHER_BITS = 3.0, 3.9
# Values that look random but are no secrets: identifiers and checksums, then alphabets and example values.
IDENTIFIERS = (
    "(?<![A-Za-z0-9])(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])|sha(?:256|384|512)-[A-Za-z0-9+/]+=*)"
)
ALLOWED = "(?i:abcdefghijkl|0123456789|example|sample|dummy|placeholder|changeme)"
# A whole part between separators that is a number, a time, or a word in any usual case, perhaps numbered.
# Letters without vowels are no word.
_WORD = (
    "(?=[A-Za-z0-9]{1,40}(?![A-Za-z0-9]))(?![A-Za-z0-9]*(?i:[bcdfghjklmnpqrstvwxz]{5}))"
    "(?:[0-9]+|[0-9]{8}T[0-9]{4,6}Z?|[0-9]{0,4}(?:[A-Za-z]|[A-Z]+|[A-Z]?[a-z]+|[a-z]*(?:[A-Z][a-z]{2,})+)[0-9]*)(?![A-Za-z0-9])"
)
_BETWEEN = "[+/_=-]{1,16}"
# Each character of a long word or of several words in a row. A short one among random parts may be random too.
_WORD_CHARACTER = (
    rf"(?<![A-Za-z0-9])(?=(?=[A-Za-z0-9]{{8}}){_WORD}|{_WORD}{_BETWEEN}{_WORD})[A-Za-z0-9]"
    rf"|(?!^)\G(?:[A-Za-z0-9]|[+/_=-](?=[+/_=-]{{0,15}}{_WORD}))"
)
_MARK = "!"  # stands for an allowed word; no run holds this character
# Characters of a run that are judged at a time.
_STRETCH = 250
# Matches whose positions are summed in one inner pass, so that long lists are not copied per match.
_BLOCK = 1000


def _random_parts(run: Column, is_hex: Column) -> Column:
    """A run with dots for its words and without allowed values, filled up to a window's length."""
    parts = F.when(is_hex, run).otherwise(F.regexp_replace(F.regexp_replace(run, IDENTIFIERS, "."), _WORD_CHARACTER, "."))
    # Allowed words are marked first and then widened, each from the start of its part, so that no text is read twice.
    parts = F.regexp_replace(parts, ALLOWED, _MARK)
    # An allowed word in a name or path says nothing about a value that is long enough to be judged alone.
    parts = F.regexp_replace(parts, f"(?<![^.=])[^.=]*{_MARK}[^.=/_{_MARK}-]*[/_-](?=[^.=]{{{WINDOW}}})", "")
    parts = F.regexp_replace(parts, f"(?<![^.=])[^.={_MARK}]*+{_MARK}[^.=]*+", "")
    return F.concat(parts, F.repeat(F.lit("."), F.lit(WINDOW) - F.length(parts)))


def _high_entropy(chars: Column, is_hex: Column) -> Column:
    """Whether any window of an array of characters reaches its class's entropy."""
    # Entropy is log2(n) - sum(c * log2(c)) / n over the counts c of a window of n characters.
    weights = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 1)))
    limit = F.when(is_hex, WINDOW * (math.log2(WINDOW) - HEX_BITS)).otherwise(WINDOW * (math.log2(WINDOW) - OTHER_BITS))

    def count(start: Column, length: int, char: Column) -> Column:
        return F.size(F.filter(F.slice(chars, start + 1, length), lambda c: c == char))

    def weight(n: Column) -> Column:
        return F.get(weights, n)

    first = F.aggregate(
        F.array_distinct(F.slice(chars, 1, WINDOW)), F.lit(0.0), lambda s, c: s + weight(count(F.lit(0), WINDOW, c))
    )

    def slide(state: Column, i: Column) -> Column:
        """The window starting at ``i``, from the one starting at ``i - 1``."""
        gone, new = F.get(chars, i - 1), F.get(chars, i + WINDOW - 1)
        had, has = count(i - 1, WINDOW, gone), count(i, WINDOW, new)
        total = state["sum"] + weight(had - 1) - weight(had)
        total = total + weight(has) - weight(has - 1)
        return F.struct(total.alias("sum"), F.least(state["least"], total).alias("least"))

    steps = F.slice(F.sequence(F.lit(0), F.size(chars) - WINDOW), 2, F.greatest(F.size(chars) - WINDOW, F.lit(0)))
    start = F.transform(F.array(first), lambda s: F.struct(s.alias("sum"), s.alias("least")))[0]
    return (F.size(chars) >= WINDOW) & (F.aggregate(steps, start, slide, lambda s: s["least"]) <= limit)


def _random_runs(runs: Column) -> Column:
    """Whether each of an array of runs has a window of high entropy.

    Runs are cut into short arrays of characters that overlap, so that every window lies in one of them.
    """

    def cut(run: Column) -> Column:
        is_hex = run.rlike("^[0-9a-fA-F]+$")
        mixed = run.rlike("[0-9]") & run.rlike("[A-Za-z]")
        parts = F.regexp_extract_all(_random_parts(run, is_hex), F.lit(f".{{1,{_STRETCH}}}"), F.lit(0))
        return F.struct(F.when(mixed, parts).otherwise(F.array().cast("array<string>")).alias("parts"), is_hex.alias("is_hex"))

    def judged(run: Column) -> Column:
        after = F.transform(run["parts"], lambda part, i: F.coalesce(F.left(F.get(run["parts"], i + 1), F.lit(WINDOW - 1)), F.lit("")))
        stretches = F.zip_with(run["parts"], after, lambda part, more: F.split(F.concat(part, more), ""))
        return F.exists(stretches, lambda chars: _high_entropy(chars, run["is_hex"]))

    return F.transform(F.transform(runs, cut), judged)


def _with_matches(docs: DataFrame, text: str, shape: Shape) -> DataFrame:
    """``docs`` with ``_rest``, the text between matches, ``_hits``, the matches, and ``_real`` per match."""
    none = F.array().cast("array<string>")
    found = F.col(text).rlike(shape.pattern)
    docs = docs.withColumn("_any", found).withColumns(
        {
            "_hits": F.when(F.col("_any"), F.regexp_extract_all(text, F.lit(shape.pattern), F.lit(0))).otherwise(none),
            "_rest": F.when(F.col("_any"), F.split(text, shape.pattern, -1)).otherwise(F.array(F.col(text))),
        }
    )
    if shape.kind == "entropy":
        return docs.withColumn("_real", _random_runs(F.col("_hits"))).drop("_any")
    value = F.regexp_extract_all(text, F.lit(shape.pattern), F.lit(shape.group)) if shape.group else F.col("_hits")
    values = F.when(F.col("_any"), value).otherwise(none)
    return docs.withColumn("_real", F.transform(values, lambda v: F.length(v) >= shape.least)).drop("_any")


def _positions(rank: int) -> Column:
    """Start, kind and end of every real match, in code points."""
    pairs = F.transform(
        "_hits", lambda hit, i: F.struct(F.length(F.get("_rest", i)).alias("gap"), F.length(hit).alias("size"), F.get("_real", i).alias("real"))
    )
    span = "struct<start:int,rank:int,stop:int>"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        new = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + pair["size"]).alias("stop"))
        spans = F.when(pair["real"], F.array_append(state["spans"], new)).otherwise(state["spans"])
        return F.struct((start + pair["size"]).alias("at"), spans.alias("spans"))

    def block(state: Column, pairs_: Column) -> Column:
        fresh = F.struct(state["at"].alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
        done = F.aggregate(pairs_, fresh, step)
        return F.transform(F.array(done), lambda d: F.struct(d["at"].alias("at"), F.concat(state["spans"], d["spans"]).alias("spans")))[0]

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor(F.size("_hits") / _BLOCK).cast("int")), lambda b: F.slice(pairs, b * _BLOCK + 1, _BLOCK)
    )
    return F.when(F.size("_hits") == 0, empty["spans"]).otherwise(F.aggregate(blocks, empty, block, lambda s: s["spans"]))


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of ``start``, ``kind`` and ``stop``, ordered by start, then kind.

    Positions count code points and ``stop`` is exclusive. Matches of one kind do not overlap; a string
    found in several ways is listed under each kind. Null and empty texts hold no secrets. A column named
    ``secrets`` is replaced.
    """
    found = set_aside(docs, _text=F.coalesce(F.col(text_col), F.lit("")))
    for rank, shape in enumerate(SHAPES):
        found = _with_matches(found, "_text", shape).withColumn(f"_spans{rank}", _positions(rank)).drop("_hits", "_rest", "_real")
    names = F.array(*(F.lit(shape.kind) for shape in SHAPES))
    spans = [f"_spans{rank}" for rank in range(len(SHAPES))]
    ordered = F.transform(
        F.sort_array(F.concat(*spans)),
        lambda s: F.struct(s["start"].alias("start"), F.get(names, s["rank"]).alias("kind"), s["stop"].alias("stop")),
    )
    return put_back(found, docs, secrets=ordered)


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mask``; null texts stay null."""
    left = set_aside(docs, _text=F.col(text_col))
    for shape in SHAPES:
        parts = F.transform(
            "_rest", lambda rest, i: F.concat(rest, F.when(F.get("_real", i), mask).otherwise(F.coalesce(F.get("_hits", i), F.lit(""))))
        )
        joined = F.when(F.size("_hits") > 0, F.array_join(parts, "")).otherwise(F.col("_text"))
        left = _with_matches(left, "_text", shape).withColumn("_text", joined).drop("_hits", "_rest", "_real")
    return put_back(left, docs, **{text_col: F.col("_text")}).select(*(F.col(f"`{c}`") for c in docs.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts per pattern, a digest of the pattern matches, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    patterns = F.filter("secrets", lambda s: s["kind"] != "entropy")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind in ("assign", "access", "hex")),
        F.sha2(_listed(patterns), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
