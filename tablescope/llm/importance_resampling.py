"""Documents drawn so that they resemble target texts, by the importance of their word runs.

A feature is a run of one to three words, and a checksum puts it into one of ``BUCKETS`` buckets.  The more
frequent a bucket is in the target texts than in the documents, the larger its gain, a whole number.  A
document's weight is the sum of its features' gains, and random noise added to the weights turns the best
scores into a draw without replacement.

The sums are made of bits.  A document's counts in all buckets are written as planes: plane i holds bit i of
every count.  The gains are written the same way, with a last plane that counts negatively.  The bits that a
plane of counts has in common with one of gains, times two to the power of both places, add up to the weight.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.llm.byte_arrays import text_chunks
from tablescope.sources.tables import read_table
from tablescope.storage import stored

BUCKETS = 10_000
LONGEST_RUN = 3  # words
LEAST_WORDS = 20  # documents with fewer are not drawn
PERCENT = 5
_WIDTH = -(-BUCKETS // 64) * 64  # bits of a plane, in whole 64-bit numbers
_TOGETHER = 32  # texts whose planes are in memory at the same time

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_WORD = (_BYTES >= 48) & (_BYTES <= 57) | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)

_ONES = np.uint32(0xFFFFFFFF)
_STEP = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)
_FAR = 256  # zero bytes that one table lookup can append, less one


def _append(register: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    """The checksum register after one more byte."""
    return _STEP[(register ^ byte) & 255] ^ (register >> np.uint32(8))


def _zeros_appended() -> np.ndarray:
    """Registers after 0 to 255 zero bytes, for each value of each of their four bytes."""
    tables = np.empty((_FAR, 4, 256), np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for n in range(1, _FAR):
        tables[n] = _append(tables[n - 1], 0)
    return tables


_ZEROS = _zeros_appended().ravel()
_ONES_AFTER = np.bitwise_xor.reduce(_ZEROS.reshape(_FAR, 4, 256)[:, :, 255], axis=1)


def _shift(register: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The registers after ``n`` zero bytes each.  Checksums are linear, so this joins those of two parts."""
    at = (np.minimum(n, _FAR - 1) * 1024).astype(np.int32)
    parts = register.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4)
    out = _ZEROS.take(at + parts[:, 0])
    for k in range(1, 4):
        out ^= _ZEROS.take(at + np.int32(256 * k) + parts[:, k])
    far = np.flatnonzero(n >= _FAR)
    if len(far):
        out[far] = _shift(out[far], n[far] - (_FAR - 1))
    return out


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The checksum register from 0, the length and the text number of each word."""
    data = _LOWER[data]
    inside = _WORD[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before, after = np.append(False, inside[:-1]), np.append(inside[1:], False)
    start, end = np.flatnonzero(inside & (~before | cut[:-1])), np.flatnonzero(inside & (~after | cut[1:])) + 1
    size, register = end - start, np.zeros(len(start), np.uint32)
    left, k = np.flatnonzero(size < _FAR), 0
    while len(left):
        register[left] = _append(register[left], data[start[left] + k])
        k += 1
        left = left[size[left] > k]
    for i in np.flatnonzero(size >= _FAR):
        register[i] = zlib.crc32(data[start[i] : end[i]].tobytes(), 0xFFFFFFFF) ^ 0xFFFFFFFF
    return register, size, np.searchsorted(offsets, start, "right") - 1


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For runs of each length the bucket and the text number of every run, and the number of words of each text."""
    word, word_size, owner = _words(data, offsets)
    run, size, runs = word, word_size, []
    for n in range(LONGEST_RUN):
        last = slice(n, None)  # words that end a run of this length
        if n:
            left = max(len(owner) - n, 0)
            run, size = _shift(_append(run[:left], 32), word_size[last]) ^ word[last], size[:left] + 1 + word_size[last]
        checksum = run ^ _ONES_AFTER.take(np.minimum(size, _FAR - 1)) ^ _ONES
        far = np.flatnonzero(size >= _FAR)
        checksum[far] = run[far] ^ _shift(np.full(len(far), _ONES), size[far]) ^ _ONES
        whole = owner[last] == owner[: len(run)]
        runs.append(((checksum % np.uint32(BUCKETS))[whole], owner[last][whole]))
    return runs, np.bincount(owner, minlength=len(offsets) - 1)


def _planes(values: np.ndarray, bits: int) -> np.ndarray:
    """``bits`` planes of each row of ``_WIDTH`` whole numbers: row, plane, 64 of their bits."""
    planes = [np.packbits(values & values.dtype.type(1 << i), axis=-1) for i in range(bits)]
    return np.stack(planes, -2).view(np.uint64)


def gain_planes(gains: np.ndarray) -> np.ndarray:
    """The planes of signed gains; the last one counts negatively."""
    bits = int(np.abs(gains).max()).bit_length() + 1
    return _planes(np.pad(gains, (0, _WIDTH - BUCKETS)), bits)


def weigh(data: np.ndarray, offsets: np.ndarray, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text and the sum of its features' gains."""
    runs, words = features(data, offsets)
    worth = 1 << np.arange(len(gains), dtype=np.int64)
    worth[-1] *= -1
    weights = np.zeros(len(words), np.int64)
    for first in range(0, len(words), _TOGETHER):
        texts = min(_TOGETHER, len(words) - first)
        cells = []
        for bucket, owner in runs:
            a, b = np.searchsorted(owner, [first, first + texts])
            cells.append((owner[a:b] - first) * _WIDTH + bucket[a:b])
        counts = np.bincount(np.concatenate(cells), minlength=texts * _WIDTH)
        highest = int(counts.max())
        counts = counts.astype(np.uint8 if highest < 256 else np.int64).reshape(texts, _WIDTH)
        planes = _planes(counts, highest.bit_length()) if highest else np.zeros((texts, 0, 1), np.uint64)
        for i in range(planes.shape[1]):
            used = np.flatnonzero(planes[:, i].any(1))
            for gain, value in zip(gains, worth):
                weights[first + used] += (value << i) * np.bitwise_count(planes[used, i] & gain).sum(1, dtype=np.int64)
    return words, weights


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features of all texts of a task in each bucket."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column(0)):
            for bucket, _ in features(data, offsets)[0]:
                total += np.bincount(bucket, minlength=BUCKETS)
    yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "n": total})


def bucket_counts(rows: DataFrame, text: str) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    texts = rows.select(F.coalesce(F.col(text).cast("string"), F.lit("")))
    counts = texts.mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[counts.column("bucket").to_numpy()] = counts.column("n").to_numpy()
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The logarithm in thousandths of how much more frequent each bucket is in the target than in the source."""
    s_all, t_all = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist())])


def resample(rows: DataFrame, key: str, text: str, target: DataFrame, target_text: str, seed: int = 42) -> DataFrame:
    """Every row's ``<key>, n_features, weight, score, rank``; ranks are given to the rows drawn, best first.

    ``PERCENT`` of the rows with at least ``LEAST_WORDS`` words are drawn by their scores, equal ones by the
    smaller key.  Null texts have no features and weigh 0.  Rows without key share one noise and come last
    among equal scores; rows with equal keys are ranked one after the other.
    """
    spark = rows.sparkSession
    model = spark.sparkContext.broadcast(gain_planes(bucket_gains(bucket_counts(rows, text), bucket_counts(target, target_text))))

    @F.arrow_udf("struct<words: long, weight: long>")
    def weights(texts: pa.Array) -> pa.Array:
        parts = [weigh(data, offsets, model.value) for _, _, data, offsets in text_chunks(texts)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], ["words", "weight"])

    seeded = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    noise = F.conv(F.substring(F.sha2(seeded, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    weighed = rows.select(key, weights(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("w"), noise.alias("noise"))
    runs = sum(F.greatest(F.col("w.words") - n, F.lit(0)) for n in range(LONGEST_RUN))
    scored = weighed.select(key, runs.alias("n_features"), "w.weight", (F.col("w.weight") + F.col("noise")).alias("score"),
                            (F.col("w.words") >= LEAST_WORDS).alias("eligible"))
    # Sorted in parts; each part's first rank follows from the sizes of the parts before it.
    order = [F.col("eligible").desc(), F.col("score").desc(), F.col(key).asc_nulls_last()]
    scored = stored(scored, "importance_scores")
    sorted_parts = stored(scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "importance_order")
    sizes = sorted_parts.groupBy("part").agg(F.count("*").alias("n"), F.count_if("eligible").alias("eligible_n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    drawn = F.floor(PERCENT * F.sum("eligible_n").over(Window.partitionBy(F.lit(1))) / 100)
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"), drawn.alias("drawn"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    ranked = sorted_parts.join(starts, "part").withColumn("place", place)
    return ranked.select(key, "n_features", "weight", "score", F.when(F.col("place") <= F.col("drawn"), F.col("place")).alias("rank"))


def document_draw(spark: SparkSession, base: str) -> DataFrame:
    """The twentieth of the documents most like the benchmark texts, drawn by importance."""
    return resample(read_table(spark, base, "documents"), "doc_id", "text", read_table(spark, base, "benchmark"), "text")
