"""Fill-in-the-middle transformation: texts rearranged so that a model learns to write a missing middle.

A text is cut twice, between units: a run of A-Z and a-z, or any other single
character.  To find the place of a unit in a text of any length, the text is
cut into blocks of fixed size, and a Fenwick tree holds how many units and
characters start in each.  Going down the tree leads to the block of a cut;
only that block is searched for the cut itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.llm import arrow

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Bytes of a text that one leaf of the tree counts.
BLOCK = 4096

# What each UTF-8 byte is: 0 inside a character, 1 start of a character, 2 an ASCII letter.
_KIND = np.ones(256, dtype=np.uint8)
_KIND[0x80:0xC0] = 0
_KIND[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = 2


class UnitIndex:
    """Finds where the units of a text start."""

    def __init__(self, text: bytes) -> None:
        kind = _KIND[np.frombuffer(text, dtype=np.uint8)]
        letter = kind == 2
        self.chars = kind > 0
        self.units = self.chars.copy()
        self.units[1:] &= ~(letter[1:] & letter[:-1])
        # tree[i] sums the blocks i - (i & -i) .. i - 1; its columns are units and characters
        cuts = np.arange(0, len(text), BLOCK)
        counts = np.stack([np.add.reduceat(x, cuts, dtype=np.int64) for x in (self.units, self.chars)], axis=1) if len(text) else np.zeros((0, 2), np.int64)
        sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(counts, axis=0)])
        at = np.arange(len(sums))
        self.tree = sums - sums[at - (at & -at)]
        self.n_units, self.n_chars = map(int, sums[-1])

    def chars_before(self, unit: int) -> int:
        """Characters before the unit of that number, counted from 0; all of them if there is no such unit."""
        if unit >= self.n_units:
            return self.n_chars
        block, units, chars = 0, 0, 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step := step >> 1:
            if block + step < len(self.tree) and units + self.tree[block + step, 0] <= unit:
                block += step
                units += int(self.tree[block, 0])
                chars += int(self.tree[block, 1])
        begin = block * BLOCK
        local = np.flatnonzero(self.units[begin : begin + BLOCK])[unit - units]
        return chars + int(np.count_nonzero(self.chars[begin : begin + local]))


def cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Number of units of each text, and the characters before and between its two cuts.

    The cuts come after ``first`` and ``second`` units, both taken modulo one
    more than the number of units.
    """
    found = np.zeros((3, len(text)), dtype=np.int64)
    for i, (t, a, b) in enumerate(zip(arrow.values(text), arrow.whole(first), arrow.whole(second))):
        index = UnitIndex(t)
        n = index.n_units
        begin, end = (index.chars_before(int(k)) for k in sorted((a % (n + 1), b % (n + 1))))
        found[:, i] = n, begin, end - begin
    return pa.StructArray.from_arrays([pa.array(row) for row in found], ["n", "prefix_chars", "middle_chars"])


def _draw(key: Column, group: int) -> Column:
    """A repeatable 32-bit draw: one of the groups of 8 hexadecimal digits of the key's SHA-256."""
    return F.conv(F.substring(F.sha2(key, 256), 8 * group + 1, 8), 16, 10).cast("long")


def rearrange(docs: DataFrame, seed: int = 1, rearranged: int = 90, suffix_first: int = 20) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` of every row of ``(doc_id, text)``.

    ``rearranged`` of 100 texts are cut; of these, ``suffix_first`` of 100 get
    the form ``spm`` (suffix, prefix, middle), the others ``psm``.  All other
    texts stay ``plain``, as do empty ones and those that hold a marker.  ``n``
    is the number of units.  Null texts count as empty.  Draws depend on
    ``seed`` and ``doc_id`` alone, so rows that share an id (a null id counts
    as an empty one) get the same draws.  Other columns are ignored.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), key.alias("key"))
    found = F.arrow_udf(cuts, "n long, prefix_chars long, middle_chars long")
    rows = rows.select("*", found("text", _draw(F.col("key"), 0), _draw(F.col("key"), 1)).alias("cut"))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (
        F.when((F.col("text") == "") | marked | (_draw(F.col("key"), 2) % 100 >= rearranged), "plain")
        .when(_draw(F.col("key"), 3) % 100 < suffix_first, "spm")
        .otherwise("psm")
    )
    cut = F.col("form") != "plain"
    rows = rows.select("doc_id", "text", "cut.n", form.alias("form"), "cut.prefix_chars", "cut.middle_chars")
    begin, length = F.col("prefix_chars").cast("int"), F.col("middle_chars").cast("int")
    prefix, middle = F.substr("text", F.lit(1), begin), F.substr("text", begin + 1, length)
    suffix = F.substr("text", begin + length + 1)
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text"))
    )
    return rows.select(
        "doc_id", "n", "form", F.when(cut, F.col("prefix_chars")).alias("prefix_chars"), F.when(cut, F.col("middle_chars")).alias("middle_chars"), output.alias("output")
    )


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.col(output))
    )
