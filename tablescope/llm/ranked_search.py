"""Ranked lexical search: the documents with the highest scores for each of many queries.

A word adds to a document's score by its weight, which is higher for rarer words, and by its frequency in the
document, damped for long ones.  Each task indexes a block of documents: for each word the documents that
hold it, highest impact first.  A query reads the lists of its words from the top, a stretch of all lists at
a time.  What was read is the least that a document scores; the next impact of each list still open to it
bounds the rest.  Reading ends as soon as the best documents, their order and their scores can't change.

Each task reports its best documents, and the best of these are the answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.llm.byte_arrays import KeyIndex, text_chunks, word_hashes
from tablescope.sources.tables import read_table
from tablescope.storage import stored

TOP = 10
BATCH = 1 << 19  # words of queries that are searched at the same time, about
BLOCK = 1 << 22  # postings indexed together in a task, about
FIRST_READ = 64  # postings read from each list at first; each time four times as many

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_WORD = (_BYTES >= 48) & (_BYTES <= 57) | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each query, as hashes."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for first, last, data, offsets in text_chunks(batch.column(1)):
            words, _, owner = word_hashes(_LOWER[data], offsets, _WORD)
            yield pa.RecordBatch.from_pydict({"query": ids[first:last][owner], "word": words.view(np.int64)})


def _postings(texts: pa.Array, words: KeyIndex) -> pa.StructArray:
    """The number of words of each text, and which of the queries' words it holds how often."""
    parts = []
    for first, last, data, offsets in text_chunks(texts):
        found, _, owner = word_hashes(_LOWER[data], offsets, _WORD)
        at = words.find(found)
        hit = at >= 0
        pairs, n = np.unique(owner[hit] * len(words.keys) + at[hit], return_counts=True)
        ends = np.searchsorted(pairs, np.arange(last - first + 1) * len(words.keys)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in ((pairs % max(len(words.keys), 1)).astype(np.int32), n.astype(np.int32))]
        parts.append(pa.StructArray.from_arrays([pa.array(np.bincount(owner, minlength=last - first)), *lists], ["n_words", "word", "n"]))
    return pa.concat_arrays(parts)


class Impacts:
    """A block of documents as one list for each word: the documents that hold it, highest impact first."""

    def __init__(self, ids: np.ndarray, n_words: np.ndarray, doc: np.ndarray, word: np.ndarray, n: np.ndarray,
                 weights: np.ndarray, documents: int, all_words: int):
        damping = 25 + 75 * n_words * documents // max(all_words, 1)
        impact = weights[word] * (1_000_000_000 * n // (1000 * n + 8 * damping[doc]))
        order = np.lexsort((-impact, word))
        self.ids, self.doc, self.impact = ids, doc[order], impact[order].astype(np.float64)
        self.ends = np.searchsorted(word[order], np.arange(len(weights) + 1))

    def best(self, words: np.ndarray, times: np.ndarray, known: np.ndarray, known_ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``top`` best among this block and the documents already known.

        Scores are whole numbers, exact as long as they are below 2^53.
        """
        begin, end = self.ends[words], self.ends[words + 1]
        times, begin, end = times[end > begin], begin[end > begin], end[end > begin]
        least, docs, lists = np.zeros(len(self.ids)), np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, depth = begin.copy(), FIRST_READ
        while True:
            upto = np.minimum(begin + depth, end)
            size = upto - at
            read = np.repeat(at - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())
            of = np.repeat(np.arange(len(at)), size)
            least += np.bincount(self.doc[read], self.impact[read] * times[of], len(least))
            docs, lists = np.concatenate([docs, self.doc[read]]), np.concatenate([lists, of])
            at, depth = upto, depth * 4
            following = np.where(at < end, self.impact[np.minimum(at, end - 1)] * times, 0)
            most = least + following.sum() - np.bincount(docs, following[lists], len(least))
            scores = np.concatenate([least, known])
            bar = np.partition(scores, -top)[-top] if len(scores) > top else 0
            open_to = np.flatnonzero((most >= bar) & (most > 0))
            if not following.any() or (most[open_to] == least[open_to]).all():
                break
        scores, ids = np.concatenate([least[open_to], known]), np.concatenate([self.ids[open_to], known_ids])
        order = np.lexsort((ids, -scores))[:top]
        return scores[order], ids[order]


def _search(queries: list[tuple[int, np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, all_words: int, top: int,
            batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best documents of this task for each query."""
    best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in queries]
    held: list[pa.RecordBatch] = []

    def search_held() -> None:
        rows = pa.Table.from_batches(held).combine_chunks()
        word, n = (rows.column(c).combine_chunks() for c in ("word", "n"))
        doc = np.repeat(np.arange(len(rows)), word.value_lengths().to_numpy())
        block = Impacts(rows.column("id").to_numpy(), rows.column("n_words").to_numpy(), doc, word.flatten().to_numpy(),
                        n.flatten().to_numpy().astype(np.int64), weights, documents, all_words)
        for i, (_, words, times) in enumerate(queries):
            best[i] = block.best(words, times, *best[i], top)
        held.clear()

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(len(x.column("word").flatten()) for x in held) >= BLOCK:
            search_held()
    if held:
        search_held()
    for (query, _, _), (scores, ids) in zip(queries, best):
        yield pa.RecordBatch.from_pydict({"query": np.full(len(ids), query), "id": ids, "score": scores.astype(np.int64)})


def _search_together(rows: DataFrame, asked: pa.Table, top: int) -> DataFrame:
    """The best rows of each task for the queries whose words are given, sorted by query: ``query, id, score``."""
    spark = rows.sparkSession
    keys, word = np.unique(asked.column("word").to_numpy(), return_inverse=True)
    sent = spark.sparkContext.broadcast(KeyIndex(keys.view(np.uint64)))

    @F.arrow_udf("struct<n_words: long, word: array<int>, n: array<int>>")
    def postings(texts: pa.Array) -> pa.Array:
        return _postings(texts, sent.value)

    index = stored(rows.select("id", postings("text").alias("p")).select("id", "p.*"), "search_index")
    documents, all_words = index.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    holders = index.select(F.explode("word").alias("word")).groupBy("word").agg(F.count("*").alias("n")).toArrow()
    found = np.zeros(len(keys), np.int64)
    found[holders.column("word").to_numpy()] = holders.column("n").to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in found.tolist()], np.int64)
    query, times = asked.column("query").to_numpy(), asked.column("times").to_numpy()
    each, cuts = np.unique(query, return_index=True)
    queries = [(int(q), word[a:b], times[a:b]) for q, a, b in zip(each, cuts, np.append(cuts[1:], len(query)))]
    lists = spark.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search(*lists.value, documents, all_words, top, batches)

    return index.mapInArrow(search, "query long, id long, score long")


def search(rows: DataFrame, key: str, text: str, queries: DataFrame, query_key: str, query_text: str, top: int = TOP) -> DataFrame:
    """The ``top`` best rows for each query: ``<query_key>, rank, <key>, score``, whole-number keys and scores.

    Only rows with a score above 0 are found, equal scores go to the smaller key.  Rows and queries without key
    take no part; rows that share a key are found one by one, queries that share one are one query, in which
    repeated texts count once.  Null texts have no words.  Queries are searched in batches, so that the words
    sent to the executors stay bounded however many queries there are.
    """
    rows = rows.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).where("id IS NOT NULL")
    asked = queries.select(F.col(query_key).cast("long").alias("query"), F.col(query_text).cast("string").alias("text")).dropna().distinct()
    asked = asked.mapInArrow(_query_words, "query long, word long").groupBy("query", "word").agg(F.count("*").alias("times"))
    asked = stored(asked, "search_words")
    batches = asked.count() // BATCH + 1
    found = None
    for batch in range(batches):
        part = asked.where(F.pmod(F.xxhash64("query"), F.lit(batches)) == batch).orderBy("query", "word").toArrow()
        best = _search_together(rows, part, top)
        found = best if found is None else found.unionByName(best)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select(F.col("query").alias(query_key), "rank", F.col("id").alias(key), "score")


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, base, "documents"), "doc_id", "text", read_table(spark, base, "benchmark"), "item_id", "text")
