"""One name for all spellings of an organisation.

A name's form keeps only its letters and numbers, lower-cased and without accents, so case, punctuation and
spacing don't matter.  A rare form that one typing error turns into a far more frequent one takes that one's name.

Forms one error apart give the same string when the right character is left out of one or both.  They are found
by a join on these strings, so no form is compared with all others.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.text import split_terms
from tablescope.sources.tables import read_table, trial_exports
from tablescope.storage import stored

# Forms with fewer characters are never taken for misspelt.
MISSPELT_LENGTH = 10
# A form is corrected only to one that occurs at least this many times as often.
TIMES_AS_FREQUENT = 10


def name_forms(names: pa.Array) -> pa.Array:
    """The letters and numbers of each name, lower-cased and with accents split off and dropped."""
    forms = (unicodedata.normalize("NFD", name.lower()) for name in names.to_pylist())
    return pa.array(["".join(c for c in form if unicodedata.category(c)[0] in "LN") for form in forms], pa.string())


def organisation_names(exports: DataFrame, parties: DataFrame) -> DataFrame:
    """``organisation, occurrences`` of every sponsor, collaborator and registered organisation."""
    exported = exports.select(F.explode(F.concat(F.array(F.trim("sponsor")), F.coalesce(split_terms("collaborators"), F.array()))).alias("organisation"))
    names = exported.unionByName(parties.select(F.trim("organisation").alias("organisation"))).where("organisation <> ''")
    return names.groupBy("organisation").agg(F.count(F.lit(1)).alias("occurrences"))


def _with_one_left_out(forms: DataFrame) -> DataFrame:
    """Each form as it is (``place`` 0) and without each of its characters in turn."""
    left_out = F.transform(F.sequence(F.lit(1), F.length("form")), lambda i: F.struct(
        F.concat(F.substring("form", F.lit(1), i - 1), F.substring("form", i + 1, F.length("form"))).alias("rest"),
        i.alias("place"), F.substring("form", i, F.lit(1)).alias("character")))
    whole = F.array(F.struct(F.col("form").alias("rest"), F.lit(0).alias("place"), F.lit("").alias("character")))
    return forms.select("form", "n", F.inline(F.concat(whole, left_out)))


def corrections(forms: DataFrame) -> DataFrame:
    """``form, corrected``: the frequent form that each misspelt one stands for, from ``form, n``.

    One error is a character too many, missing or wrong, or two neighbours swapped.  Of several frequent forms
    the most frequent counts, then the smallest.  If it is misspelt itself, its own correction counts.
    """
    long = forms.where(F.length("form") >= MISSPELT_LENGTH)
    a = _with_one_left_out(long).alias("a")
    b = _with_one_left_out(long.where(F.col("n") >= TIMES_AS_FREQUENT)).alias("b")
    one_longer = (F.col("a.place") == 0) != (F.col("b.place") == 0)
    replaced = F.col("a.place") == F.col("b.place")
    swapped = (F.abs(F.col("a.place") - F.col("b.place")) == 1) & (F.col("a.character") == F.col("b.character"))
    near = a.join(b, (F.col("a.rest") == F.col("b.rest")) & (F.col("b.n") >= TIMES_AS_FREQUENT * F.col("a.n")) & (one_longer | replaced | swapped))
    best = F.min(F.struct(-F.col("b.n"), F.col("b.form").alias("form"))).alias("best")
    found = stored(near.groupBy(F.col("a.form").alias("form")).agg(best).select("form", F.col("best.form").alias("corrected")), "corrections")
    # Each correction is at least ten times as frequent, so a chain of them is short.
    while True:
        onward = found.select(F.col("form").alias("corrected"), F.col("corrected").alias("onward"))
        if not found.join(onward, "corrected", "left_semi").limit(1).count():
            return found
        found = stored(found.join(onward, "corrected", "left").select("form", F.coalesce("onward", "corrected").alias("corrected")), "corrections")


def standard_names(names: DataFrame) -> DataFrame:
    """``organisation, occurrences, standard_name`` from names with their occurrences.

    The standard name of a form is its most frequent spelling, then the smallest.  Names without any letter
    or number stay as they are.
    """
    named = stored(names.select("organisation", "occurrences", F.arrow_udf(name_forms, "string")("organisation").alias("form")), "name_forms")
    commonest = F.min(F.struct(-F.col("occurrences"), F.col("organisation").alias("name"))).alias("best")
    forms = named.where("form <> ''").groupBy("form").agg(F.sum("occurrences").alias("n"), commonest)
    forms = stored(forms.select("form", "n", F.col("best.name").alias("name")), "name_forms")
    standard = forms.join(corrections(forms.select("form", "n")), "form", "left").select("form", F.coalesce("corrected", "form").alias("meant"))
    standard = standard.join(forms.select(F.col("form").alias("meant"), "name"), "meant").select("form", "name")
    return named.join(standard, "form", "left").select("organisation", "occurrences", F.coalesce("name", "organisation").alias("standard_name"))


def sponsor_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Every name among sponsors, collaborators and registration forms with the standard name it stands for."""
    return standard_names(organisation_names(trial_exports(spark, base), read_table(spark, base, "registration_parties")))
