"""Language-model scores of texts by a probabilistic suffix tree.

The tree's states are byte contexts of up to five bytes.  A context becomes a state only if what
follows it differs enough from what follows its own suffix.  Each state's next-byte distribution is
smoothed with that of its suffix, and a byte is scored by the longest state that its past ends with.
A gram is a byte with the context before it.  All grams of the texts get their cost in a table, which is
dealt to tasks by the last bytes of the context, so a state and the states below it meet in one task.

A text is read as tokens, maximal runs without white space, each followed by one space, and an end
sign after the last.  A second score of the same tokens takes them one by one, by their frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.byte_arrays import (
    KeyIndex, byte_grams, low_bytes, mix, sums_by_text, text_chunks, word_hashes,
)
from tablescope.sources.tables import table_path
from tablescope.storage import stored

ORDER = 5  # bytes of the longest context
SHORT = 2  # bytes of the longest context whose grams fit into one task, whatever the texts
GROUP = 1 << 11  # grams that are given their costs together, about
#: Tokens and grams this frequent are sent to all executors: at most as many as the inverse.
FREQUENT = 2.0**-23
DIVERGENCE = 0.5  # what a state must save against its suffix over the corpus, in nats
#: The suffix's distribution counts in a state's own as so many bytes for each different byte that followed
#: the state.  So a state with few or ever new followers, as in small corpora, relies on its suffix more.
SMOOTHING = 4.0
_END = 10
_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_LETTERS = ~((_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13))
_MERGE_AT = 1 << 21  # counts a task holds before it passes them on
_COUNTS = ["kind", "key", "n", "n_all"]


def _framed(text: Column) -> Column:
    """The text between a space, its first context, and a place for the end sign."""
    return F.concat(F.lit(" "), F.coalesce(text.cast("string"), F.lit("")), F.lit(" ."))


def _read(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes with their text numbers, and the bytes to score with their offsets."""
    data = _LOWER[data]
    data[offsets[1:] - 1] = _END
    tokens, _, owner = word_hashes(data, offsets, _LETTERS)
    space = ~_LETTERS[data]
    keep = np.ones(len(data), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    keep[offsets[1:] - 1] = True
    keep[offsets[:-1]] = True
    data = np.where(space & (data != _END), np.uint8(32), data)[keep] if len(data) else data
    ends = np.append(0, np.cumsum(keep))[offsets]
    data[(data == _END)] = 32
    data[ends[1:] - 1] = _END
    return tokens, owner, data, ends


def _grouped(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], kind: int) -> pa.RecordBatch:
    key, n, n_all = (np.concatenate(x) for x in zip(*parts))
    keys, at = np.unique(key, return_inverse=True)
    sums = [np.bincount(at, x, len(keys)).astype(np.int64) for x in (n, n_all)]
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int8)), pa.array(keys.view(np.int64)), *map(pa.array, sums)], _COUNTS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of tokens (kind 0) and grams (kind 1), in rows to learn from and in all rows."""
    held: dict[int, list] = {0: [], 1: []}
    for batch in batches:
        learn = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
        for first, last, data, offsets in text_chunks(batch.column(1)):
            tokens, owner, data, ends = _read(data, offsets)
            grams = byte_grams(data, ends, ORDER)
            keys, at, n_all = np.unique(tokens, return_inverse=True, return_counts=True)
            held[0].append((keys, np.bincount(at, learn[first:last][owner], len(keys)), n_all))
            learned = np.repeat(learn[first:last], np.diff(ends))
            for part, share in ((grams[learned], 1), (grams[~learned], 0)):
                keys, n_all = np.unique(part, return_counts=True)
                held[1].append((keys, n_all * share, n_all))
            for kind in held:
                if sum(len(x[0]) for x in held[kind]) > _MERGE_AT:
                    yield _grouped(held[kind], kind)
                    held[kind] = []
    for kind, parts in held.items():
        if parts:
            yield _grouped(parts, kind)


def gram_costs(grams: np.ndarray, n: np.ndarray, orders: range, below: tuple[np.ndarray, np.ndarray],
               needed: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """The cost in nats of each gram by its longest state with a length in ``orders``, or NaN without one.

    ``below`` has the sorted grams one byte shorter than the first order's and their probabilities; the same
    is returned for the last order.  ``needed`` are contexts of the last order that longer states end with.
    """
    levels = []
    for order in orders:
        keys, at = np.unique(low_bytes(grams, order + 1), return_inverse=True)
        count = np.bincount(at, n, len(keys))
        contexts, parent = np.unique(keys >> np.uint64(8), return_inverse=True)
        shorter = below[1][np.searchsorted(below[0], low_bytes(keys, order))]
        lent = np.maximum(SMOOTHING * np.bincount(parent, count > 0, len(contexts)), 1)
        p = (count + lent[parent] * shorter) / (np.bincount(parent, count, len(contexts)) + lent)[parent]
        own = np.bincount(parent, count * np.log(p / shorter), len(contexts)) >= DIVERGENCE
        levels.append((order, at, p, contexts, parent, own))
        below = keys, p
    costs = np.full(len(grams), np.nan)
    for order, at, p, contexts, parent, own in reversed(levels):
        state = own | np.isin(contexts, needed) | (order == 0)
        put = np.isnan(costs) & state[parent][at]
        costs[put] = -np.log(p[at[put]])
        needed = low_bytes(contexts[state], max(order - 1, 0))
    return costs, below


def _tree_costs(grams: DataFrame) -> DataFrame:
    """Costs of all counted grams (``key, n, n_all``): ``key``, its hash ``token``, ``n_all`` and ``cost``."""
    spark = grams.sparkSession
    last = F.col("key").bitwiseAND((1 << 8 * (SHORT + 1)) - 1)
    short = grams.groupBy(last.alias("key")).agg(F.sum("n").alias("n"), F.count("*").alias("grams")).toArrow()
    keys, n = short.column("key").to_numpy().astype(np.uint64), short.column("n").to_numpy()
    root, none = (np.zeros(1, np.uint64), np.full(1, 1 / 256)), np.zeros(0, np.uint64)
    below = spark.sparkContext.broadcast(gram_costs(keys, n, range(SHORT + 1), root, none)[1])

    def longer(group: pa.Table) -> pa.Table:
        key = group.column("key").to_numpy().astype(np.uint64)
        costs, _ = gram_costs(key, group.column("n").to_numpy(), range(SHORT + 1, ORDER + 1), below.value, none)
        return pa.table({"key": group.column("key"), "token": mix(key).view(np.int64), "n_all": group.column("n_all"),
                         "cost": pa.array(costs, mask=np.isnan(costs))})

    groups = int(short.column("grams").to_numpy().sum()) // GROUP + 1
    context = F.shiftright("key", 8).bitwiseAND((1 << 8 * (SHORT + 1)) - 1)
    costs = stored(grams.groupBy(F.pmod(F.xxhash64(context), F.lit(groups)).alias("group")).applyInArrow(
        longer, "key long, token long, n_all long, cost double"), "gram_costs")
    ends = F.shiftright("key", 8).bitwiseAND((1 << 8 * SHORT) - 1)
    needed = costs.where("cost IS NOT NULL").select(ends.alias("key")).distinct().toArrow().column("key").to_numpy()
    rest = pa.table({"last": keys.view(np.int64), "short_cost": gram_costs(keys, n, range(SHORT + 1), root, needed.astype(np.uint64))[0]})
    rest = spark.createDataFrame(rest, "last long, short_cost double")
    return costs.join(F.broadcast(rest), last == F.col("last")).select("key", "token", "n_all", F.coalesce("cost", "short_cost").alias("cost"))


class _Scorer:
    def __init__(self, gram: np.ndarray, cost: np.ndarray, token: np.ndarray, n: np.ndarray):
        self.grams, self.costs = KeyIndex(gram), np.append(cost, 0)
        self.tokens, self.n = KeyIndex(token), np.append(n, 0)

    def score(self, texts: pa.Array) -> pa.StructArray:
        names = ["n_tokens", "n_known", "frequency", "tree", "rest"]
        parts = []
        for first, last, data, offsets in text_chunks(texts):
            texts_here = last - first
            tokens, owner, data, ends = _read(data, offsets)
            at = self.tokens.find(tokens)
            hit = at >= 0
            n = self.n[at]
            grams = byte_grams(data, ends, ORDER)
            at = self.grams.find(grams)
            at[ends[:-1]] = len(self.costs) - 1  # the space before the text costs nothing
            costs, rare = self.costs[at], np.flatnonzero(at < 0)
            rest_owner = np.concatenate([owner[~hit], np.searchsorted(ends, rare, "right") - 1])
            rest_keys = np.concatenate([tokens[~hit], mix(grams[rare])])[np.argsort(rest_owner, kind="stable")]
            rest = np.append(0, np.cumsum(np.bincount(rest_owner, minlength=texts_here))).astype(np.int32)
            parts.append(pa.StructArray.from_arrays([
                pa.array(np.bincount(owner, minlength=texts_here).astype(np.int64)),
                pa.array(np.bincount(owner[hit], n[hit] > 0, texts_here).astype(np.int64)),
                pa.array(np.bincount(owner[hit], np.log10(n[hit] + 1), texts_here)),
                pa.array(sums_by_text(costs, ends) / -np.log(10)),
                pa.ListArray.from_arrays(pa.array(rest), pa.array(rest_keys.view(np.int64))),
            ], names))
        return pa.concat_arrays(parts)


@lru_cache(maxsize=2)
def _scorer(gram: bytes, cost: bytes, token: bytes, n: bytes) -> _Scorer:
    return _Scorer(np.frombuffer(gram, np.uint64), np.frombuffer(cost), np.frombuffer(token, np.uint64), np.frombuffer(n, np.int64))


def score_texts(rows: DataFrame, key: str, text: str, learn: Column) -> DataFrame:
    """Scores all rows' whole texts by what the rows with ``learn`` hold.

    Returns ``key``, the number of tokens and of known ones (both with the end sign), ``train_tokens``,
    and two log10 probabilities: ``base_score`` from token frequencies with one added to each count,
    ``score`` from the suffix tree.  A null text is read as empty.  Each row has its own result, also where
    ``key`` is null or repeated.  With nothing to learn from, all bytes are alike.

    Tokens and grams rarer than ``FREQUENT`` meet their counts and costs in a join, in which none of them has
    many rows.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(key), F.coalesce(learn, F.lit(False)).alias("learn"), _framed(F.col(text)).alias("text"))
    counts = rows.select("learn", "text").mapInArrow(_count, "kind byte, key long, n long, n_all long")
    counts = stored(counts.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all")), "token_counts")
    tokens, grams = counts.where("kind = 0"), counts.where("kind = 1")
    ends = rows.agg(F.count_if("learn")).first()[0]
    total, known, total_all = tokens.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.sum("n_all")).first()
    total, known = (total or 0) + ends, known + (ends > 0)
    costs = stored(_tree_costs(grams), "tree_costs")
    total_bytes = costs.agg(F.sum("n_all")).first()[0] or 0
    frequent = tokens.where(F.col("n_all") >= FREQUENT * (total_all or 0)).select("key", "n").toArrow()
    frequent_grams = costs.where(F.col("n_all") >= FREQUENT * total_bytes).select("key", "cost").toArrow()
    model = spark.sparkContext.broadcast(tuple(
        x.column(c).to_numpy().tobytes() for x, c in ((frequent_grams, "key"), (frequent_grams, "cost"), (frequent, "key"), (frequent, "n"))))

    @F.arrow_udf("struct<n_tokens: long, n_known: long, frequency: double, tree: double, rest: array<long>>")
    def score(texts: pa.Array) -> pa.Array:
        return _scorer(*model.value).score(texts)

    scored = stored(rows.select(F.monotonically_increasing_id().alias("_row"), key, score("text").alias("s")), "text_scores")
    each = scored.select("_row", key, "s.n_tokens", "s.n_known", "s.frequency", "s.tree", F.posexplode_outer("s.rest").alias("at", "token"))
    once = F.coalesce(F.col("at"), F.lit(0)) == 0
    each = each.select("_row", key, "token", *(F.when(once, F.col(c)).alias(c) for c in ("n_tokens", "n_known", "frequency", "tree")))
    rare = tokens.where((F.col("n_all") < FREQUENT * (total_all or 0)) & (F.col("n") > 0))
    rare = rare.select(F.col("key").alias("token"), "n", F.lit(None).cast("double").alias("cost")).unionByName(
        costs.where(F.col("n_all") < FREQUENT * total_bytes).select("token", F.lit(None).cast("long").alias("n"), "cost"))
    each = each.join(rare, "token", "left")
    sums = each.groupBy("_row").agg(
        F.first(key).alias(key),
        (F.sum("n_tokens") + 1).alias("n_tokens"),
        (F.sum("n_known") + F.count("n") + int(ends > 0)).alias("n_known"),
        (F.sum("frequency") + F.coalesce(F.sum(F.log10(F.col("n") + 1)), F.lit(0.0))).alias("logs"),
        (F.sum("tree") - F.coalesce(F.sum("cost"), F.lit(0.0)) / float(np.log(10))).alias("score"))
    per_token = float(np.log10(total + known + 1))
    return sums.select(
        key, "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(ends + 1)) - F.col("n_tokens") * per_token).alias("base_score"), "score")


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores all documents; a seventh of them, by a checksum of the id, is held out of what is learned."""
    docs = spark.read.parquet(table_path(base, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_texts(docs, "doc_id", "text", ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
