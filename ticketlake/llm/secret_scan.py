"""Secrets in texts: known forms, and strings that look random.

Assignments such as ``token = ...``, access keys and long hexadecimal strings
are found by pattern.  Other long strings are judged by two character Markov
models, one of random strings and one of ordinary identifiers: a string whose
characters follow each other more likely under the first is reported too.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)")
# The kinds in their order among spans with the same start: pattern, the group
# whose length counts, and the least length.
KNOWN = {"assign": (ASSIGNED, 2, 8), "access": ("AKIA[A-Z0-9]+", 0, 16), "hex": ("[0-9a-f]{32,}", 0, 32)}
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
# Matches of one text that are placed at a time.
PART = 256

# Characters '+' to 'z' hold all that a candidate has.
FIRST_CHAR, CHARS = ord("+"), ord("z") - ord("+") + 1


def random_strings(spark: SparkSession, count: int = 20_000) -> DataFrame:
    """``count`` random strings labelled 1: digests of numbers, half in base 64, half in hexadecimal."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    return spark.range(count).select(
        F.when(F.col("id") % 2 == 0, F.base64(F.unhex(digest))).otherwise(digest).alias("string"),
        F.lit(1).alias("label"))


def identifiers(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Ordinary names labelled 0: the words of all documents, alone and as paths and names join them.

    A word followed by itself shows every joint that two words can have:
    ``word/word_word-wordWord2word``.
    """
    words = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit("[A-Za-z]{2,}"), F.lit(0))).alias("word"))
    word, number = F.col("word"), (F.crc32("word") % 10).cast("string")
    joined = F.concat(word, F.lit("/"), word, F.lit("_"), word, F.lit("-"), word, F.initcap(word), number, word)
    return words.select(joined.alias("string"), F.lit(0).alias("label"))


def numbered_names(spark: SparkSession, days: int = 20_000) -> DataFrame:
    """Dates as names of files and folders hold them, labelled 0."""
    date = F.date_add(F.lit("1990-01-01").cast("date"), F.col("id").cast("int"))
    forms = F.array(*[F.date_format(date, form) for form in ("yyyy-MM-dd", "yyyyMMdd", "yyyy/MM/dd", "'v'd_M_yyyy")])
    return spark.range(days).select(F.explode(forms).alias("string"), F.lit(0).alias("label"))


def _pair_number(string: Column, at: Column) -> Column:
    first = F.ascii(F.substr(string, at, F.lit(1))) - FIRST_CHAR
    second = F.ascii(F.substr(string, at + 1, F.lit(1))) - FIRST_CHAR
    return first * CHARS + second


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, random against ordinary.

    ``samples`` has ``string`` and ``label`` (1 random, 0 ordinary).  Strings
    are made of the characters a candidate may have.  Every pair counts once
    more than it occurs, so that unseen pairs and missing labels stay defined.
    """
    string = F.col("string")
    # Frequent strings are split into pairs once, not at every place.
    distinct = samples.where(F.length(string) >= 2).groupBy("label", "string").agg(F.count(F.lit(1)).alias("times"))
    pairs = distinct.select("label", "times", F.explode(F.transform(F.sequence(F.lit(1), F.length(string) - 1),
                                                                    lambda at: _pair_number(string, at))).alias("pair"))
    counts = {(r["label"], r["pair"]): r["times"] for r in
              pairs.groupBy("label", "pair").agg(F.sum("times").alias("times")).collect()}
    weights = []
    for first in range(CHARS):
        row = range(first * CHARS, (first + 1) * CHARS)
        totals = [sum(counts.get((label, pair), 0) for pair in row) + CHARS for label in (0, 1)]
        weights += [log((counts.get((1, pair), 0) + 1) / totals[1]) - log((counts.get((0, pair), 0) + 1) / totals[0])
                    for pair in row]
    return weights


def looks_random(string: Column, weights: list[float], rarity: float = 1) -> Column:
    """Whether the random model explains the pairs of ``string`` over ``rarity`` times better."""
    table = F.split(F.lit(" ".join(f"{w:.6f}" for w in weights)), " ").cast("array<double>")
    return F.aggregate(F.sequence(F.lit(1), F.length(string) - 1), F.lit(0.0),
                       lambda total, at: total + F.element_at(table, _pair_number(string, at) + 1)) > log(rarity)


SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def _walk(items: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """The spans that ``step(reached, item) -> (reached, span or null)`` gives from left to right.

    ``reached`` is a place in the text, at first 0.  An array that grows is
    copied for every item, so the items are taken in parts of ``PART``, which
    keeps the time in proportion to their number.
    """
    none = F.array().cast(f"array<{SPAN}>")

    def one(state: Column, item: Column) -> Column:
        reached, span = step(state["reached"], item)
        return F.struct(reached.alias("reached"), F.when(span.isNull(), state["spans"])
                        .otherwise(F.array_append(state["spans"], span)).alias("spans"))

    def part(states: Column, number: Column) -> Column:
        before = F.element_at(states, -1)["reached"]
        return F.array_append(states, F.aggregate(F.slice(items, number * PART + 1, F.lit(PART)),
                                                  F.struct(before.alias("reached"), none.alias("spans")), one))

    start = F.array(F.struct(F.lit(0).alias("reached"), none.alias("spans")))
    parts = F.aggregate(F.sequence(F.lit(0), F.floor(F.size(items) / PART).cast("int")), start, part)
    return F.flatten(F.transform(parts, lambda state: state["spans"]))


def _spans(text: Column, kind: str, pattern: str, valid, value_group: int = 0) -> Column:
    """Character spans of the matches of ``pattern`` whose value is ``valid``."""
    found = F.arrays_zip(F.split(text, pattern).alias("before"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"))
    rank = [*KNOWN, "random"].index(kind)

    def step(reached: Column, part: Column) -> tuple[Column, Column]:
        start = reached + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return end, F.when(part["match"].isNotNull() & valid(part["value"]), span)

    return F.when(text.rlike(pattern), _walk(found, step)).otherwise(F.array().cast(f"array<{SPAN}>"))


def _apart(random: Column, known: Column) -> Column:
    """The ``random`` spans that overlap no ``known`` one.

    In order of their starts, one overlaps if an earlier known span reaches
    into it, or if it reaches the next span, which is then a known one.
    """
    ordered = F.array_sort(F.concat(known, random))
    pairs = F.arrays_zip(ordered.alias("span"), F.slice(ordered, F.lit(2), F.size(ordered)).alias("next"))

    def step(reached: Column, pair: Column) -> tuple[Column, Column]:
        span, is_random = pair["span"], pair["span"]["kind"] == "random"
        free = is_random & (reached <= span["start"]) & F.coalesce(pair["next"]["start"] >= span["end"], F.lit(True))
        return F.when(is_random, reached).otherwise(F.greatest(reached, span["end"])), F.when(free, span)

    return F.when(F.size(random) > 0, _walk(pairs, step))


def find_secrets(docs: DataFrame, weights: list[float], id_col: str = "doc_id", text_col: str = "text",
                 rarity: float = 1) -> DataFrame:
    """``(id_col, known, random)`` per row of ``docs``: arrays of spans by start.

    A span has ``start``, ``end`` (exclusive, in characters) and ``kind``.
    ``random`` leaves out strings that overlap a known secret, and those that
    the random model does not explain ``rarity`` times better: the more ordinary
    strings there are for each random one, the higher it should be.  Null and empty
    texts have no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.array_sort(F.concat(*[
        _spans(text, kind, pattern, lambda value, least=least: F.length(value) >= least, group)
        for kind, (pattern, group, least) in KNOWN.items()]))
    candidates = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    suspicious = F.exists(candidates, lambda s: looks_random(s, weights, rarity))
    random = F.when(suspicious, _spans(text, "random", CANDIDATE, lambda s: looks_random(s, weights, rarity)))
    return (docs.select(F.col(id_col).alias("id"), known.alias("known"), random.alias("random"))
            .select(F.col("id").alias(id_col), "known",
                    F.coalesce(_apart(F.col("random"), F.col("known")), F.array().cast(f"array<{SPAN}>")).alias("random")))


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
