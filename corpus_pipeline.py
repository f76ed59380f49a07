"""From raw documents to token ids: a corpus pipeline made of the ``tablescope.llm`` operators.

``run(spark, base)`` applies the ``STAGES`` to the table ``documents`` in the folder ``base``.  Each
stage takes the documents that the one before it kept and returns those it keeps, with all columns; the
last one returns token ids.  Between stages the documents are written as Parquet to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.byte_bpe import Tokenizer, standard_ranks
from tablescope.llm.language_id import identify, train
from tablescope.llm.near_duplicates import near_duplicates
from tablescope.llm.source_mixing import plan_mix, take, word_count
from tablescope.operators.sieve import mark_possible
from tablescope.sources.tables import table_path
from tablescope.storage import stored

LONGEST_CODE = 6.5  # bits a byte; beyond that a text is like none of the languages
WEIGHTS = [5.0, 2.0, 1.0]


def keep_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops texts without letters and those unlike all languages that the labelled documents show.

    If no document has a language label, all texts with letters stay.
    """
    found = identify(F.col("text"), train(docs, "text", "lang", "doc_id")).bits_per_byte
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.where(F.coalesce(found <= LONGEST_CODE, has_letter))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each class of near-duplicates: the one with the smallest id, then the first.

    Rows are numbered, so repeated and missing ids make no difference.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    members = stored(near_duplicates(rows, "_row", "text").join(rows.select("_row", "doc_id"), "_row"), "near_classes")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")
    shared = members.groupBy("class_id").agg(first, F.count("*").alias("n")).where("n > 1")
    others = members.join(shared, "class_id").where(F.col("_row") != F.col("first._row"))
    others = stored(others.select("_row"), "near_others")
    # Most rows are certainly none of the others, and stay without being shuffled.
    marked = mark_possible(rows, "_row", others, "_possible")
    unsure = marked.where("_possible").join(others, "_row", "left_anti")
    return marked.where("NOT _possible").select(docs.columns).unionByName(unsure.select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Brings the sources to their weights: documents appear as often as the mix takes them, or not at all."""
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix_sizes")
    taken = take(docs, plan_mix(sizes, "doc_id", "source", "size", WEIGHTS), "doc_id", "source", "_copies")
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The token ids of each document in place of its text."""
    ids = Tokenizer(spark, standard_ranks()).encode(F.col("text"))
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids"))


STAGES = [
    ("language", keep_languages),
    ("near duplicates", keep_one_of_each_class),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(base, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base), "corpus")
    return docs
