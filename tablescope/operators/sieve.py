"""Tells most rows without a partner before a join, so that wide rows are not shuffled only to be dropped.

The known keys are hashed to the places of a long row of bits, and all tasks get the words that hold them.
A key whose bit is not set is certainly unknown; a few unknown keys share the bit of a known one, so a join
with the known keys must follow.  The row has a fixed length: however many keys there are, the words stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 25  # of the hash that gives a key's place; all words together take at most some 12 MB


def _place(key: Column) -> tuple[Column, Column]:
    """The number of the key's word, and its bit there."""
    place = F.shiftrightunsigned(F.xxhash64(key.cast("long")), 64 - BITS)
    return F.shiftright(place, 6), place.bitwiseAND(63).cast("int")


def mark_possible(rows: DataFrame, key: str, known: DataFrame, out: str) -> DataFrame:
    """Adds ``out``: false only if the integer ``key`` is not in the first column of ``known``."""
    word, bit = _place(known[known.columns[0]])
    words = known.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    words = words.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    word, bit = _place(rows[key])
    found = rows.join(F.broadcast(words), word == F.col("_word"), "left")
    return found.withColumn(out, F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_word", "_bits")
