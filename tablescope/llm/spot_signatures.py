"""Document fingerprints from spot signatures.

Very common words are spread evenly over running text, while menus and notices have few.  Each common
word, followed by the next two words that are not common, makes a signature, and all signatures of a
text make its fingerprint.  Two fingerprints are alike as far as their sets overlap.  A join finds all
that are alike in a table, without comparing each with each.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.storage import stored

# Common words of English, German, French and Spanish that start a signature.
ANCHORS = [
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to", "was", "with",
    "das", "dem", "den", "der", "die", "ein", "eine", "ist", "mit", "und", "von", "zu",
    "des", "du", "est", "et", "la", "le", "les", "par", "pour", "que", "qui", "un", "une",
    "como", "con", "de", "del", "el", "en", "los", "no", "por", "se", "su", "y",
]
_MARK = "\u0001"  # between a common word and the word after it


def fingerprint(text: Column, anchors: list[str] | None = None) -> Column:
    """The sorted signatures of a text as ``array<int>``.

    Of common words in a row the last one starts the signature.  A text with words but without any full
    signature has one signature, made of all its words.  An empty or null text has none.
    """
    # Alternatives by first letter, so that most words fail on that.
    by_letter = groupby(sorted(anchors or ANCHORS), lambda word: word[0])
    common = "|".join(f"{letter}(?:{'|'.join(word[1:] for word in words)})" for letter, words in by_letter)
    words = F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    words = F.concat(F.lit(" "), F.trim(words), F.lit(" "))
    # Only the last of common words in a row stays, joined to the word after it.
    last = F.regexp_replace(words, f"(?<= )(?:{common}) (?=(?:{common}) )", "")
    marked = F.regexp_replace(last, f"(?<= )({common}) (?=[^ ])", f"$1{_MARK}")
    chains = F.regexp_extract_all(marked, F.lit(f" (?=([^ {_MARK}]+{_MARK}[^ ]+ [^ ]+) )"), F.lit(1))
    # The second word may carry a common word of its own, which is no part of the signature.
    spot = lambda x: F.hash(F.regexp_replace(x, f" [^ {_MARK}]+{_MARK}", " "))
    whole = F.when(F.length(words) > 2, F.array(F.hash(words))).otherwise(F.array().cast("array<int>"))
    return _once(chains, lambda c: F.sort_array(F.array_distinct(F.when(F.size(c) > 0, F.transform(c, spot)).otherwise(whole))))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def length_class(size: Column, at_least: float) -> Column:
    """Number of the partition by set length; sets that are alike by ``at_least`` are in the same or the next one."""
    return F.floor(F.log(F.greatest(size, F.lit(1))) / -log(at_least) + 1e-9)


def likeness(a: Column, b: Column, at_least: float = 0.05) -> Column:
    """Shared signatures of two fingerprints, divided by all of theirs.

    Sets whose lengths alone keep them below ``at_least`` are not compared and have 0.  Two empty
    fingerprints are equal and have 1.
    """
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    near = (F.abs(length_class(F.size(a), at_least) - length_class(F.size(b), at_least)) <= 1) & (shorter >= at_least * longer - 1e-9)
    overlap = _once(F.size(F.array_intersect(a, b)), lambda shared: shared / (F.size(a) + F.size(b) - shared))
    return F.when(longer == 0, 1.0).when(near & (shorter > 0), overlap).otherwise(0.0)


def similar_fingerprints(rows: DataFrame, key: str, spots: str, at_least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """All fingerprints that are alike by ``at_least``: members (``<key>, class_id``) and pairs (``a, b, likeness``).

    Rows with equal fingerprints form a class, named by its smallest key, and only classes are paired
    (``a`` < ``b``), so copies never multiply.  Classes are dealt to partitions by set length, and meet
    those of their own partition and the one below on their rarest signatures.  The lengths, and the places
    of a shared signature, tell how alike two sets can be at best; only those that can reach ``at_least``
    are compared in full.  Rows without key are left out, and so are rows without signature.
    """
    rows = rows.select(F.col(key).alias("id"), F.col(spots).alias("spots")).where(F.col("id").isNotNull() & (F.size("spots") > 0))
    sets = stored(rows.groupBy("spots").agg(F.min("id").alias("class_id")), "spot_sets")
    again = lambda c: F.xxhash64(c).alias("again")  # a second key lets a class with very many rows be split
    members = rows.select("id", "spots", again("spots")).join(sets.select("spots", again("spots"), "class_id"), ["spots", "again"])
    each = sets.select("class_id", F.size("spots").alias("n"), F.explode("spots").alias("spot"))
    ranked = each.join(each.groupBy("spot").agg(F.count("*").alias("sets")), "spot")
    ranked = ranked.groupBy("class_id", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "spot"))).alias("ranked"))
    # Two sets that are alike share one of so many of their rarest signatures.
    first = F.col("n") - F.ceil(F.col("n") * at_least - 1e-9) + 1
    rare = ranked.select("class_id", "n", F.posexplode(F.slice("ranked", 1, first.cast("int"))).alias("at", "spot"))
    rare = stored(rare.select("class_id", "n", "at", "spot.spot", length_class(F.col("n"), at_least).alias("part")), "spot_index")
    longer = rare.select(
        F.col("class_id").alias("x"), F.col("n").alias("x_n"), F.col("at").alias("x_at"), "spot", F.explode(F.array("part", F.col("part") - 1)).alias("part"))
    met = longer.join(rare, ["spot", "part"]).where((F.col("n") < F.col("x_n")) | (F.col("n") == F.col("x_n")) & (F.col("class_id") < F.col("x")))
    best = F.least("at", "x_at") + F.least(F.col("n") - F.col("at"), F.col("x_n") - F.col("x_at"))
    met = met.where((F.col("n") >= at_least * F.col("x_n") - 1e-9) & (best >= at_least * (F.col("n") + F.col("x_n") - best) - 1e-9))
    met = met.select(F.least("x", "class_id").alias("a"), F.greatest("x", "class_id").alias("b")).distinct()
    of = lambda c: sets.select(F.col("class_id").alias(c), F.col("spots").alias(f"{c}_spots"))
    pairs = met.join(of("a"), "a").join(of("b"), "b").select("a", "b", likeness(F.col("a_spots"), F.col("b_spots"), at_least).alias("likeness"))
    return members.select(F.col("id").alias(key), "class_id"), pairs.where(F.col("likeness") >= at_least - 1e-9)
