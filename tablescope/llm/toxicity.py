"""Toxicity of texts by two Kneser-Ney models of how words are spelled, one of toxic and one of ordinary texts.

A byte of a word is predicted from the bytes before it in that word, up to ``ORDER`` with the space the word
starts after.  Each class discounts its own counts and gives what this frees to a distribution that both
share.  The shared one backs off to shorter contexts, in which a byte counts as often as different longer
contexts precede it.  So a rare expression is about as likely in both classes, and only what one class
really uses more tells them apart.

The score compares both log-likelihoods, normalised by length.  A word counts only by how far its ratio
exceeds ``MARGIN``: smaller differences come from the topics and languages of the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.byte_arrays import KeyIndex, byte_grams, low_bytes, text_chunks
from tablescope.sources.tables import read_table

ORDER = 6  # bytes of the longest context
SAMPLE = 20_000  # labelled texts of each class to learn from, at most
RARE = 3  # spellings seen less often are left to the shared distribution
DISCOUNT = 0.75
MARGIN = 2.5  # nats by which a word must be likelier in toxic texts to count
HALF = 0.0075  # nats a word beyond the margin at which a text has the score 0.5
PRIOR_WORDS = 10  # added to each text's length, so that one word of a very short text does not decide alone
TOXIC = 0.7  # score from which a text is called toxic

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_READ = np.where((_LOWER >= 97) & (_LOWER <= 122) | (_LOWER >= 128), _LOWER, 32).astype(np.uint8)
_KEPT = np.array([(1 << 8 * (min(k, ORDER) + 1)) - 1 for k in range(ORDER + 1)], np.uint64)


def spellings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte of a word with those before it in the word, its text number, and whether it starts a word."""
    data = _READ[data]
    inside = data != 32
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    at = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[at] = inside[at]
    place = np.arange(len(data))
    before = place - np.maximum.accumulate(np.where(first, place, 0)) + 1
    grams = byte_grams(data, offsets, ORDER) & _KEPT[np.minimum(before, ORDER)]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return grams[inside], owner[inside], first[inside]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of spellings in toxic and in ordinary texts."""
    for batch in batches:
        toxic = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
        for first, last, data, offsets in text_chunks(batch.column(1)):
            grams, owner, _ = spellings(data, offsets)
            keys, at = np.unique(grams, return_inverse=True)
            in_toxic = toxic[first:last][owner]
            yield pa.RecordBatch.from_pydict({
                "gram": keys.view(np.int64),
                "toxic": np.bincount(at, in_toxic, len(keys)).astype(np.int64),
                "ordinary": np.bincount(at, ~in_toxic, len(keys)).astype(np.int64)})


def _discounted(n: np.ndarray, context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities from counts; what the discount frees follows ``shorter``, as does a context without counts."""
    total, kinds = np.bincount(context, n), np.bincount(context, n > 0)
    own = np.maximum(n - DISCOUNT, 0) + DISCOUNT * kinds[context] * shorter
    return np.where(total[context] > 0, own / np.maximum(total[context], 1), shorter)


def spelling_ratios(grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """How much likelier the last byte of each gram is in toxic texts than in ordinary ones, in nats."""
    levels = [(grams, (toxic + ordinary).astype(np.float64))]
    for order in range(ORDER - 1, -1, -1):
        longer, n = levels[-1]
        keys, at = np.unique(low_bytes(longer, order + 1), return_inverse=True)
        # A context that begins with the word has none before it, so its bytes keep their counts.
        whole = longer < np.uint64(1 << 8 * (order + 1))
        levels.append((keys, np.bincount(at, np.where(whole, n, 1.0), len(keys))))
    below, p = np.arange(256, dtype=np.uint64), np.full(256, 1 / 256)
    for order, (keys, n) in enumerate(reversed(levels)):
        context = np.unique(keys >> np.uint64(8), return_inverse=True)[1]
        shorter = p[np.searchsorted(below, low_bytes(keys, max(order, 1)))]
        known = keys < np.uint64(1 << 8 * order) if order else np.zeros(len(keys), bool)
        below, p = keys, np.where(known, shorter, _discounted(n, context, shorter))
    context = np.unique(grams >> np.uint64(8), return_inverse=True)[1]
    return np.log(_discounted(toxic, context, p) / _discounted(ordinary, context, p))


@lru_cache(maxsize=2)
def _index(grams: bytes, ratios: bytes) -> tuple[KeyIndex, np.ndarray]:
    return KeyIndex(np.frombuffer(grams, np.uint64)), np.append(np.frombuffer(ratios, np.float32), np.float32(0))


def surplus(texts: pa.Array, model: tuple[bytes, bytes]) -> np.ndarray:
    """Nats a word by which the words of each text exceed the margin."""
    index, ratios = _index(*model)
    out = [np.zeros(0)]
    for first, last, data, offsets in text_chunks(texts):
        grams, owner, starts = spellings(data, offsets)
        words, owner = np.bincount(np.cumsum(starts) - 1, ratios[index.find(grams)], starts.sum()), owner[starts]
        beyond = np.bincount(owner, np.maximum(words - MARGIN, 0), last - first)
        out.append(beyond / (np.bincount(owner, minlength=last - first) + PRIOR_WORDS))
    return np.concatenate(out)


def learn(labelled: DataFrame, text: str, toxic: str) -> tuple[bytes, bytes]:
    """The two models' ratios from texts with a label; those without text or label teach nothing."""
    rows = labelled.select(F.col(toxic).cast("boolean").alias("toxic"), F.col(text).alias("text")).dropna()
    n = [F.sum(c).alias(c) for c in ("toxic", "ordinary")]
    counts = rows.mapInArrow(_count, "gram long, toxic long, ordinary long").groupBy("gram").agg(*n)
    counts = counts.where(F.col("toxic") + F.col("ordinary") >= RARE).orderBy("gram").toArrow()
    grams, toxic_n, ordinary_n = (counts.column(c).to_numpy() for c in ("gram", "toxic", "ordinary"))
    grams = grams.view(np.uint64)
    if not len(grams) or not toxic_n.any() or not ordinary_n.any():
        return b"", b""
    return grams.tobytes(), spelling_ratios(grams, toxic_n, ordinary_n).astype(np.float32).tobytes()


def toxicity(spark: SparkSession, text: Column, model: tuple[bytes, bytes]) -> Column:
    """The score of each text, from 0 to 1.  Null and empty texts, and all texts if nothing was learned, have 0."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        beyond = surplus(texts, sent.value)
        return pa.array(beyond / (beyond + HALF))

    return score(F.coalesce(text.cast("string"), F.lit("")))


def labelled_sample(labels: DataFrame, key: str, label: str, size: int = SAMPLE) -> DataFrame:
    """At most ``size`` rows of each label, chosen by a hash of the key, so reruns choose the same."""
    known = labels.select(key, F.col(label).cast("boolean").alias(label)).dropna()
    parts = [known.where(c).orderBy(F.xxhash64(key), key).limit(size) for c in (F.col(label), ~F.col(label))]
    return parts[0].unionByName(parts[1])


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Scores all documents; a third of them, by a checksum of the id, is held out of what is learned."""
    docs = read_table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    sample = labelled_sample(read_table(spark, base, "labels").where(~held_out), "doc_id", "toxic")
    model = learn(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "text", "toxic")
    score = toxicity(spark, F.col("text"), model).alias("score")
    return docs.select("doc_id", held_out.alias("held_out"), score).withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
