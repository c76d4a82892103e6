"""Picking some documents by their ids without moving the texts of the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of one of Spark's bitmaps, and bits spent on each id: one other document in 16 passes the first test.
BITMAP_BITS = 1 << 15
BITS_PER_ID = 16


def possibly_with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` may be in ``ids``: all that are, and few others.

    The ids are hashed to places in bitmaps, two bytes for each id, which go
    to every task.
    """
    n_bitmaps = ids.count() * BITS_PER_ID // BITMAP_BITS + 1
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(n_bitmaps * BITMAP_BITS))
    number, bit = F.floor(place / BITMAP_BITS), place % BITMAP_BITS
    marks = ids.groupBy(number.alias("bitmap")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.join(F.broadcast(marks), number == F.col("bitmap")).where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return found.select(*docs.columns)


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``ids``, which has no other column."""
    # An inner join: the optimizer would move a semi-join ahead of the bitmaps.
    return possibly_with_ids(docs, ids).join(ids.distinct(), "doc_id").select(*docs.columns)
