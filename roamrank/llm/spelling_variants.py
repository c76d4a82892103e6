"""Spelling variants: words one edit apart, each led to the form that is written far more often.

Near words are found through pivotal grams.  The two-letter grams of all words
are ranked, rare ones first, and a word's prefix is its three rarest grams: of
any three, two have no letter in common.  Two such grams, the rarest together,
are its pivots.  One edit can't touch both, so for any two near words, one
pivot of the word whose prefix ends earlier in the ranking stays whole and is
in the prefix of the other word.

An edit that leaves a pivot whole also leaves one side of it whole, and of the
other side, either the half next to the pivot or the half away from it.  Words
are therefore joined on a pivot's place, its whole side and the whole half, and
an edit distance settles each pair that meets.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.llm import arrow
from roamrank.session import materialize

# a-z and U+00C0 to U+00FF in UTF-8.
_LETTER = rb"(?:[a-z]|\xc3[\x80-\xbf])"
# Distinct words that a task counts before it sends the counts on.
MAX_WORDS = 300_000
# Grams in a word's prefix.
PREFIX = 3


def word_counts(docs: DataFrame, min_length: int) -> DataFrame:
    """``(word, n)``: how often each word of at least ``min_length`` letters occurs in the column ``text``.

    Words are the longest runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case.
    """
    word = re.compile(_LETTER + rb"{%d,}+" % min_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in arrow.texts(batch, "text"):
                found.update(word.findall(text.lower()))
                if len(found) > MAX_WORDS:
                    yield counted()
                    found.clear()
        yield counted()

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def gram_counts(words: DataFrame) -> dict[str, int]:
    """In how many places of all words each gram stands, rarest first.

    The alphabet has 90 letters, so the driver gets 8,100 rows at most.
    """
    places = F.sequence(F.lit(1), F.char_length("word") - 1)
    grams = words.where(F.char_length("word") > 1).select(F.explode(F.transform(places, lambda i: F.substr("word", i, F.lit(2)))).alias("gram"))
    rows = grams.groupBy("gram").count().collect()
    return {r["gram"]: r["count"] for r in sorted(rows, key=lambda r: (r["count"], r["gram"]))}


def pivots(places: list[int], costs: list[int]) -> tuple[int, int]:
    """The two places at least two apart whose costs add up to least; ``places`` ascend."""
    best, first, behind = (math.inf, 0, 0), (math.inf, 0), 0
    for place, cost in zip(places, costs):
        # the cheapest place that shares no letter with this one
        while places[behind] <= place - 2:
            first = min(first, (costs[behind], places[behind]))
            behind += 1
        best = min(best, (first[0] + cost, first[1], place))
    return best[1], best[2]


def _keys(side: str, word: str, place: int, length: int) -> list[str]:
    """What stays whole of a word if an edit behind the gram at ``place`` makes it ``length`` letters long.

    The letters behind the gram are halved as in the word of that length; the
    edit is in one half, so either key is the same for both words.
    """
    behind = length - place - 2
    if behind < 0:
        return []
    middle = place + 2 + behind // 2
    return [f"{side}{length} {word[:middle]}", f"{side}{length} {word[: place + 2]} {word[len(word) - (length - middle) :]}"]


def signatures(word: str, counts: dict[str, int], ranks: dict[str, int]) -> tuple[int, list[str], list[str]]:
    """The rank at which a word's prefix ends, the keys of its pivots, and those of its prefix."""
    last, n = len(word) - 2, len(word)
    grams = [word[i : i + 2] for i in range(n - 1)]
    end = sorted(ranks[g] for g in grams)[PREFIX - 1]
    places = [i for i, g in enumerate(grams) if ranks[g] <= end]
    left, right = pivots(places, [counts[grams[i]] for i in places])
    turned = word[::-1]
    # an edit is behind the left pivot or before the right one; the latter is the former for the turned word
    asked = [k for length in (n - 1, n, n + 1) for k in _keys(">", word, left, length) + _keys("<", turned, last - right, length)]
    held = [k for i in places for k in _keys(">", word, i, n) + _keys("<", turned, last - i, n)]
    return end, asked, held


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: every two words that one inserted, deleted or replaced letter tells apart, both ways.

    ``words`` holds distinct words of at least four letters, with any number ``n``.
    """
    counts = gram_counts(words)
    ranks = {gram: i for i, gram in enumerate(counts)}

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [signatures(word, counts, ranks) for word in batch.column("word").to_pylist()]
            ends, asked, held = zip(*found) if found else ((), (), ())
            keys = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("n"), pa.array(ends, pa.int32()), pa.array(asked, keys), pa.array(held, keys)],
                ["word", "n", "end", "asked", "held"],
            )

    signed = materialize(words.select("word", "n").mapInArrow(sign, "word string, n long, end int, asked array<string>, held array<string>"))
    asked = signed.select("word", "n", "end", F.explode("asked").alias("key"))
    held = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("end").alias("near_end"), F.explode("held").alias("key"))
    met = asked.join(held, "key").where("end <= near_end and word <> near").where(F.levenshtein("word", "near", 1) == 1)
    there = met.select("word", "n", "near", "near_n")
    back = met.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return there.union(back).distinct()


def _follow(forms: DataFrame, steps: int) -> DataFrame:
    """``(word, root)`` of ``(word, form)``: the last word reached from form to form, at most ``steps`` away."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(0, math.ceil(math.log2(max(steps, 1))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return roots


def group_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word in the column ``text``.

    Words have at least ``min_length`` letters (four or more) and occur at least
    ``min_count`` times.  ``form`` is the most frequent near word, by ties the
    smallest, if it occurs at least ``ratio`` times (two or more) as often as
    the word, else null.  ``root`` is the word at which forms end, the word
    itself if it has none.  Null and empty texts have no words; other columns
    are ignored.
    """
    words = materialize(word_counts(docs, min_length).where(F.col("n") >= min_count))
    commonest = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.first("n").alias("n"), F.count("*").alias("n_near"), commonest)

    def form(value: Column) -> Column:
        return F.when(-F.col("best.less") >= ratio * F.col("n"), value)

    near = materialize(near.select("word", "n_near", form(F.col("best.near")).alias("form"), form(-F.col("best.less")).alias("form_n")))
    # a form is so much more frequent than its word that chains are short
    most = words.agg(F.max("n")).first()[0] or 1
    roots = _follow(near.where("form is not null"), int(math.log(most, ratio)) + 1)
    found = words.join(near, "word", "left").join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
