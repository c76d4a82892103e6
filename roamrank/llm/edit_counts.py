"""Token counts of texts before and after edits, without encoding them anew.

A text is cut into leaves at places where the tokenizer always parts, and a
segment tree holds the leaves' lengths and token counts.  An edit encodes the
leaves it touches, and the next one where it comes too close to a border, and
updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roamrank.llm import arrow

# A single space between two other characters always starts a token.
_BORDER = re.compile(r"(?<=\S) (?=\S)")
# Stretches between borders that one leaf holds.
LEAF_PARTS = 32
# Distinct stretches remembered before the memory is emptied.
MAX_PARTS = 600_000


class TokenCounter(dict):
    """Token counts of a byte-level BPE tokenizer, which remembers stretches between borders."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.encoded = 0

    def __missing__(self, part: str) -> int:
        if part.isascii() and part[1:].isalpha() and part[0] == " ":
            # letters stand for themselves in the vocabulary, and this letter for a space
            n = len(self.tokenizer.model.tokenize("\u0120" + part[1:]))
        else:
            n = len(self.tokenizer.encode(part, add_special_tokens=False).ids)
        self[part] = n
        return n

    def count(self, parts: list[str]) -> int:
        return sum(map(self.__getitem__, parts))

    def parts(self, text: str) -> list[str]:
        """The text cut at its borders; every part but the first starts with a space."""
        first, *others = _BORDER.split(text)
        return [first, *[" " + part for part in others]] if first else [" " + part for part in others]


@lru_cache(maxsize=1)
def counter(path: str) -> TokenCounter:
    """One counter for each worker process."""
    return TokenCounter(path)


class CountedText:
    """A text with its token count, kept right through edits."""

    def __init__(self, text: str, tokens: TokenCounter) -> None:
        self.tokens = tokens
        parts = tokens.parts(text)
        cut = [parts[i : i + LEAF_PARTS] for i in range(0, len(parts), LEAF_PARTS)] or [[]]
        self.leaves = ["".join(leaf) for leaf in cut]
        self.size = 1 << (len(cut) - 1).bit_length()
        # row i holds the sums of rows 2i and 2i + 1: characters and tokens
        self.sums = [(0, 0)] * (2 * self.size)
        self.sums[self.size : self.size + len(cut)] = [(len(t), tokens.count(leaf)) for t, leaf in zip(self.leaves, cut)]
        for i in range(self.size - 1, 0, -1):
            self._add_up(i)
        self.encoded_chars = 0

    def _add_up(self, i: int) -> None:
        (a, b), (c, d) = self.sums[2 * i], self.sums[2 * i + 1]
        self.sums[i] = (a + c, b + d)

    @property
    def n_tokens(self) -> int:
        return self.sums[1][1]

    def _leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, or the last one with text, and the place of its first character."""
        i, start = 1, 0
        char = min(char, self.sums[1][0] - 1)
        while i < self.size:
            i *= 2
            if char >= start + self.sums[i][0]:
                start += self.sums[i][0]
                i += 1
        return i - self.size, start

    def _put(self, leaf: int, text: str, n_tokens: int) -> None:
        self.leaves[leaf] = text
        i = leaf + self.size
        self.sums[i] = (len(text), n_tokens)
        while i > 1:
            i //= 2
            self._add_up(i)

    def edit(self, start: int, length: int, text: str) -> None:
        """Replace ``length`` characters from ``start`` by ``text``."""
        if not self.sums[1][0]:
            first, begin, last = 0, 0, 0
        else:
            # a border needs the character before it and the two after it
            first, begin = self._leaf_at(max(0, start - 2))
            last, _ = self._leaf_at(start + length + 1)
        old = "".join(self.leaves[first : last + 1])
        new = old[: start - begin] + text + old[start - begin + length :]
        self.encoded_chars += len(new)
        for leaf in range(first + 1, last + 1):
            self._put(leaf, "", 0)
        self._put(first, new, self.tokens.count(self.tokens.parts(new)) if new else 0)


def count_edited(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, n_edits, tokens_before, tokens_after, encoded_chars)`` of every row of ``(doc_id, text, edits)``.

    ``edits`` is an array of ``(start, length, text)`` in characters of the
    original text, in ascending order and without overlap; null means none.
    ``tokenizer`` is the path of a byte-level BPE tokenizer file.
    ``encoded_chars`` tells how much text the edits made encode again.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(tokenizer)
        for batch in batches:
            rows = []
            for text, edits in zip(arrow.texts(batch, "text"), batch.column("edits")):
                counted = CountedText(text.decode(), tokens)
                before = counted.n_tokens
                edits = edits.as_py() or []
                for edit in reversed(edits):
                    counted.edit(edit["start"], edit["length"], edit["text"])
                rows.append((len(edits), before, counted.n_tokens, counted.encoded_chars))
                if len(tokens) > MAX_PARTS:
                    tokens.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, np.array(rows, dtype=np.int64).reshape(-1, 4).T)],
                ["doc_id", "n_edits", "tokens_before", "tokens_after", "encoded_chars"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "edits").mapInArrow(
        of, "doc_id long, n_edits long, tokens_before long, tokens_after long, encoded_chars long"
    )


def replacements(docs: DataFrame, pattern: str, text: str) -> DataFrame:
    """``docs`` with ``edits`` that replace every match of a regular expression by ``text``.

    The expression must not match an empty text.
    """
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    # what stands before each match tells its place; the same text may occur earlier without being a match
    before = F.slice(F.split("text", pattern), F.lit(1), F.size(found))
    added = F.lit(text)
    none = F.array().cast("array<struct<start:int,length:int,text:string>>")

    def add(state: Column, pair: Column) -> Column:
        at, length = state["next"] + F.char_length(pair["before"]), F.char_length(pair["match"])
        edit = F.struct(at.alias("start"), length.alias("length"), added.alias("text"))
        return F.struct((at + length).alias("next"), F.array_append(state["edits"], edit).alias("edits"))

    pairs = F.arrays_zip(before.alias("before"), found.alias("match"))
    edits = F.aggregate(pairs, F.struct(F.lit(0).alias("next"), none.alias("edits")), add, lambda s: s["edits"])
    return docs.withColumn("edits", edits)
