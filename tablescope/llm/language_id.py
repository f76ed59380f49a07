"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long.  A byte costs what its longest
known context says; where that context never saw the byte, the cost of an escape is added and the
context one byte shorter is asked, down to the flat order that knows all bytes.  Counts are frozen
after training, so the cost of a byte depends on it and the three bytes before it alone, and a text
costs the sum.  The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.byte_arrays import ContextCosts, byte_grams, low_bytes, sums_by_text, text_chunks
from tablescope.sources.tables import table_path

UNKNOWN = "und"
ORDER = 3  # bytes of the longest context
CHUNK = 1 << 18  # bytes of text that a task scores at a time; each takes some numbers for every language


def _readable(text: Column) -> Column:
    """Lower case, with a single space for whatever is not a letter: marks and digits tell no language."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}]+", " "))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column(0).to_numpy(zero_copy_only=False)
        for first, last, data, offsets in text_chunks(batch.column(1)):
            grams = byte_grams(data, offsets, ORDER)
            owner = np.repeat(np.arange(first, last), np.diff(offsets))
            for name in set(names[first:last]):
                keys, n = np.unique(grams[(names == name)[owner]], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(n.astype(np.int64))],
                    ["language", "gram", "n"],
                )


class LanguageModel:
    """Frozen code lengths of bytes in their contexts, in bits, for each language."""

    def __init__(self, languages: list[str], language: np.ndarray, gram: np.ndarray, n: np.ndarray):
        self.languages = languages
        levels, shorter_keys, shorter_cost = [], np.zeros(1, np.uint64), np.full((1, len(languages)), 8.0)
        for order in range(ORDER + 1):
            keys, at = np.unique(low_bytes(gram.astype(np.uint64), order + 1), return_inverse=True)
            seen = np.zeros((len(keys), len(languages)))
            np.add.at(seen, (at, language), n)
            contexts, parent = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
            np.add.at(total, parent, seen)
            np.add.at(kinds, parent, seen > 0)
            escape = np.where(total > 0, np.log2(np.maximum(total + kinds, 1)) - np.log2(np.maximum(kinds, 1)), 0.0)
            shorter = shorter_cost[np.searchsorted(shorter_keys, low_bytes(keys, order))]
            with np.errstate(divide="ignore"):
                own = np.log2(np.maximum((total + kinds)[parent], 1)) - np.log2(seen)
            cost = np.where(seen > 0, own, escape[parent] + shorter)
            levels.append((keys, cost, contexts, escape))
            shorter_keys, shorter_cost = keys, cost
        self.costs = ContextCosts(levels, 8.0)

    def text_bits(self, texts: pa.Array) -> np.ndarray:
        """Code length of each whole text, a column for each language."""
        out = np.zeros((len(texts), len(self.languages)))
        for first, last, data, offsets in text_chunks(texts, CHUNK):
            out[first:last] = sums_by_text(self.costs.of(byte_grams(data, offsets, ORDER)), offsets)
        return out


@lru_cache(maxsize=1)
def _model(languages: tuple[str, ...], parts: tuple[bytes, bytes, bytes]) -> LanguageModel:
    return LanguageModel(list(languages), *(np.frombuffer(x, np.int64) for x in parts))


def train(labelled: DataFrame, text: str, language: str, key: str, rows_per_language: int = 1500,
          longest: int = 50_000) -> Broadcast:
    """Learns from a sample of labelled rows; ``identify`` takes what it returns.

    The sample holds about ``rows_per_language`` rows of each language, those with the smallest hashes
    of ``key``, each with its whole text; texts above ``longest`` characters are not learned from.
    These two bound the model, which is sent to all executors.  Rows without language, text or letters
    teach nothing.  Without any usable row the model knows no language.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col(language).cast("string").alias("language"), F.col(text).cast("string").alias("text"),
                           F.xxhash64(F.col(key)).alias("hash"))
    rows = rows.where(F.col("language").isNotNull() & F.col("text").isNotNull())
    total = rows.groupBy("language").count().select("language", (F.lit(rows_per_language) / F.col("count")).alias("share"))
    near = (F.col("hash").cast("double") / 2.0**64) + 0.5 < F.col("share")
    sample = rows.join(F.broadcast(total), "language").where(near & (F.length("text") <= longest))
    grams = sample.select("language", _readable(F.col("text")).alias("text")).mapInArrow(
        _count_grams, "language string, gram long, n long")
    counts = grams.groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts.column("language").to_pylist()))
    number = {name: i for i, name in enumerate(names)}
    columns = (np.array([number[x] for x in counts.column("language").to_pylist()], np.int64),
               counts.column("gram").to_numpy(), counts.column("n").to_numpy())
    return spark.sparkContext.broadcast((tuple(names), tuple(x.astype(np.int64).tobytes() for x in columns)))


def identify(text: Column, model: Broadcast) -> Column:
    """Language of a text as ``struct<language string, score double, bits_per_byte double>``.

    ``score`` is the language's probability among the learned ones, each as likely beforehand.
    ``bits_per_byte`` is the length of the shortest code; text unlike all learned languages has a long
    one.  A text that is null or has no letter, and every text if nothing was learned, gives ``und``
    with score 0 and no code length.
    """

    @F.arrow_udf("struct<language: string, score: double, bits_per_byte: double>")
    def predict(texts: pa.Array) -> pa.Array:
        known = _model(*model.value)
        if not known.languages:
            n = len(texts)
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * n), pa.array([0.0] * n), pa.nulls(n, pa.float64())],
                                              ["language", "score", "bits_per_byte"])
        bits = known.text_bits(texts)
        best = bits.argmin(1)
        least = bits[np.arange(len(bits)), best]
        score = 1 / np.exp2(-np.minimum(bits - least[:, None], 1000)).sum(1)
        size = np.array([len(x.as_buffer()) for x in texts.cast(pa.binary())], np.float64)
        none = size <= 1  # the leading space alone
        return pa.StructArray.from_arrays(
            [pa.array(np.where(none, UNKNOWN, np.array(known.languages, object)[best]), pa.string()),
             pa.array(np.where(none, 0.0, score)), pa.array(least / np.maximum(size, 1), mask=none)],
            ["language", "score", "bits_per_byte"])

    has_letter = F.coalesce(text.cast("string").rlike(r"\p{L}"), F.lit(False))
    return predict(F.when(has_letter, _readable(text)).otherwise(F.lit("")))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicts the language of all documents; a quarter of them, by a checksum of the id, is never learned from."""
    docs = spark.read.parquet(table_path(base, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs.where(~held_out), "text", "lang", "doc_id")
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.bits_per_byte")
