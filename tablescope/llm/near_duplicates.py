"""Near-duplicate documents: texts whose sets of five-word shingles overlap by a given Jaccard similarity.

Texts with equal sets count as one.  Bands of MinHash values bring possible partners together; texts
connected through common bands form a cluster, and each pair of a cluster with a common band is judged.
Their MinHash values are compared a few at a time, and a pair is dropped as soon as the probability that
it reaches the threshold, given the matches so far, falls below a tolerance.  The others are compared
exactly.

Differences add up at most: if two texts each differ from a third by no more than half of what the threshold
allows, they are similar.  So the texts of a cluster that are that close to its first one form a core, in which
all link without being compared.  Only the others are compared with the whole cluster, in blocks that spread
over many tasks.  A block reports how many partners each text has and which texts hang together, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.byte_arrays import mix, text_chunks, word_hashes
from tablescope.operators.components import connected_components
from tablescope.operators.sieve import mark_possible
from tablescope.sources.tables import table_path
from tablescope.storage import stored

WORDS = 5
SIMILARITY = 0.8
ROWS, BANDS = 6, 28  # a pair at the threshold shares no band with a probability of 0.0002
STEP = 24  # MinHash values compared before a pair is judged again
TOLERANCE = 1e-6  # probability of reaching the threshold below which a pair is dropped
BLOCK = 256  # texts outside a core that meet as many texts of their cluster in one task
CHUNK = 1 << 18  # bytes of text that a task hashes at a time; its arrays take some 50 times as much

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_WORD = (_BYTES >= 48) & (_BYTES <= 57) | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
_ODD = mix(np.arange(1, ROWS * BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, text after text, and where each text's begin (one more at the end).

    A text of fewer words than a shingle has one shingle of all of them; one without words has none.
    """
    word, _, owner = word_hashes(_LOWER[data], offsets, _WORD)
    texts = len(offsets) - 1
    left = np.searchsorted(owner, np.arange(texts), "right")[owner] - np.arange(len(owner)) if len(owner) else owner
    whole = np.bincount(owner, minlength=texts)[owner] if len(owner) else owner
    shingle = np.zeros(len(word), np.uint64)
    for k in range(WORDS):
        inside = np.flatnonzero(left > k)
        shingle[inside] = mix(shingle[inside] * np.uint64(31) + word[inside + k])
    keep = (left >= WORDS) | (whole < WORDS) & (left == whole)
    shingle, owner = shingle[keep], owner[keep]
    order = np.lexsort((shingle, owner))
    shingle, owner = shingle[order], owner[order]
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
    return shingle[new], np.searchsorted(owner[new], np.arange(texts + 1))


def min_hashes(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of MinHash values for each text; texts without shingles have the largest value throughout."""
    out = np.full((len(starts) - 1, len(_ODD)), np.iinfo(np.uint32).max, np.uint32)
    some = np.flatnonzero(np.diff(starts))
    if len(some):
        for i, odd in enumerate(_ODD):
            out[some, i] = np.minimum.reduceat(((shingles * odd) >> np.uint64(32)).astype(np.uint32), starts[:-1][some])
    return out


def band_keys(mins: np.ndarray) -> np.ndarray:
    """One key for each band of MinHash values."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(mins), 1))
    for i in range(ROWS):
        keys = mix(keys * np.uint64(31) + mins[:, i::ROWS])
    return keys


@lru_cache(maxsize=4)
def fewest_matches(similarity: float) -> dict[int, int]:
    """After so many compared values, the fewest matches with which a pair may still reach the threshold.

    Similarities are equally likely beforehand.  After m matches of n values the probability of at least
    s is then a sum of binomial terms.
    """
    def reaches(m: int, n: int) -> float:
        return sum(comb(n + 1, j) * similarity**j * (1 - similarity) ** (n + 1 - j) for j in range(m + 1))

    return {n: next(m for m in range(n + 1) if reaches(m, n) >= TOLERANCE) for n in range(STEP, len(_ODD) + 1, STEP)}


def similar_pairs(shingles: np.ndarray, starts: np.ndarray, a: np.ndarray, b: np.ndarray, mins: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of texts reach the similarity: pruned by MinHash values, then compared exactly."""
    kept = [np.zeros(0, np.int64)]
    for low in range(0, len(a), 1 << 16):
        alive = np.arange(low, min(low + (1 << 16), len(a)))
        matches = np.zeros(len(alive), np.int64)
        for n, fewest in fewest_matches(similarity).items():
            part = slice(n - STEP, n)
            matches = matches + (mins[a[alive], part] == mins[b[alive], part]).sum(1)
            alive, matches = alive[matches >= fewest], matches[matches >= fewest]
        kept.append(alive)
    alive = np.concatenate(kept)
    texts = len(starts) - 1
    owner = np.repeat(np.arange(texts), np.diff(starts))
    used = np.isin(owner, np.concatenate([a[alive], b[alive]]))
    _, column, n = np.unique(shingles[used], return_inverse=True, return_counts=True)
    common = n[column] > 1
    column, owner = np.unique(column[common], return_inverse=True)[1], owner[used][common]
    shared = np.zeros((texts, texts), np.float32)
    by_column = np.argsort(column, kind="stable")
    column, owner = column[by_column], owner[by_column]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        x, y = np.searchsorted(column, [low, low + 4096])
        table = np.zeros((texts, 4096), np.float32)
        table[owner[x:y], column[x:y] - low] = 1
        shared += table @ table.T
    size = np.diff(starts)
    both = shared[a[alive], b[alive]]
    out = np.zeros(len(a), bool)
    # The small allowance keeps pairs that reach the threshold exactly.
    out[alive] = both >= similarity * (size[a[alive]] + size[b[alive]] - both) - 1e-6
    return out


def _mark_cores(similarity: float):
    """Says whether each text is close enough to the first one of its cluster for the core.

    Rows come sorted by block, and each block begins with a row that ``leads``: that first text, which is not
    returned.  So a batch holds each text once, not beside a copy of the first one.  If the first text's id
    repeats, so does each row, as in a join with it.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, block, times = np.zeros(0, np.uint64), None, 0
        for batch in batches:
            blocks = list(zip(*(batch.column(c).to_pylist() for c in ("cluster", "block"))))
            leads = batch.column("leads").to_numpy(zero_copy_only=False)
            core, repeat = np.zeros(len(leads), bool), np.zeros(len(leads), np.int64)
            for low, high, data, offsets in text_chunks(batch.column("text"), CHUNK):
                shingles, starts = shingle_sets(data, offsets)
                for i in range(low, high):
                    own = shingles[starts[i - low] : starts[i - low + 1]]
                    if leads[i]:
                        first, block, times = own.copy(), blocks[i], times + 1 if blocks[i] == block else 1
                    else:
                        repeat[i] = times
                    both = len(np.intersect1d(own, first, assume_unique=True))
                    core[i] = both / max(len(own) + len(first) - both, 1) >= (1 + similarity) / 2
            kept = batch.select(["id", "copies", "cluster", "blocks"]).append_column("core", pa.array(core))
            yield kept.take(pa.array(np.repeat(np.arange(len(leads)), repeat)))

    return mark


def _judge(rows: pa.Table, similarity: float) -> pa.RecordBatch:
    """Partners and a common representative of each text: ``asking`` ones from outside a core, and what they meet."""
    rows = rows.combine_chunks()
    ids, copies = (rows.column(c).to_numpy() for c in ("id", "copies"))
    asking, core = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("asking", "core"))
    parts = [shingle_sets(data, offsets) for _, _, data, offsets in text_chunks(rows.column("text"), CHUNK)]
    shingles = np.concatenate([x for x, _ in parts])
    starts = np.append(0, np.cumsum(np.concatenate([np.diff(x) for _, x in parts])))
    mins = min_hashes(shingles, starts)
    keys = band_keys(mins)
    a, b = (x.ravel() for x in np.meshgrid(np.flatnonzero(asking), np.flatnonzero(~asking), indexing="ij"))
    # Two texts from outside the core meet in both roles, and count once.
    once = core[b] | (ids[a] < ids[b])
    a, b = a[once], b[once]
    common = np.zeros(len(a), bool)
    for band in range(BANDS):
        common |= keys[a, band] == keys[b, band]
    a, b = a[common], b[common]
    linked = similar_pairs(shingles, starts, a, b, mins, similarity)
    a, b = a[linked], b[linked]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    root = ids.copy()
    while True:  # the smallest id among all that hang together
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        if (root == before).all():
            break
    return pa.RecordBatch.from_pydict({"id": ids, "root": root, "links": links.astype(np.int64)})


def _judge_groups(similarity: float):
    """Judges rows that come sorted by ``task``, one task's rows at a time."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            task = batch.column("task").to_numpy()
            cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1), len(task)]
            for x, y in zip(cuts, cuts[1:]):
                if held and held[0].column("task")[0].as_py() != task[x]:
                    yield _judge(pa.Table.from_batches(held), similarity)
                    held = []
                held.append(batch.slice(x, y - x))
        if held:
            yield _judge(pa.Table.from_batches(held), similarity)

    return judge


def _signature(texts: pa.Array) -> pa.Array:
    """A key for each text's set of shingles, null if it is empty, and its band keys."""
    sets, bands = [], []
    for _, _, data, offsets in text_chunks(texts, CHUNK):
        shingles, starts = shingle_sets(data, offsets)
        sums = np.append(np.uint64(0), np.cumsum(shingles))
        some = np.diff(starts) > 0
        sets.append(pa.array(mix(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64)).view(np.int64), mask=~some))
        keys = band_keys(min_hashes(shingles, starts)).view(np.int64)
        bands.append(pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel())))
    return pa.StructArray.from_arrays([pa.concat_arrays(sets), pa.concat_arrays(bands)], ["set", "bands"])


def near_duplicates(rows: DataFrame, key: str, text: str, similarity: float = SIMILARITY) -> DataFrame:
    """The class and the number of links of each row: ``<key>, class_id, links``.

    Rows link if their shingle sets are as similar as ``similarity``; a class holds all that links
    connect, and its id is the smallest key in it.  Rows without words link to none, not even to each
    other.  ``key`` must be an integer that is unique; rows without it are left out.
    """
    texts = rows.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).where("id IS NOT NULL")
    signature = F.arrow_udf(_signature, "struct<set: long, bands: array<long>>")
    signed = stored(texts.select("id", signature("text").alias("s")).select("id", "s.*"), "near_signatures")
    sets = signed.where("set IS NOT NULL").groupBy("set").agg(F.min("id").alias("id"), F.count("id").alias("copies"))
    sets = stored(sets, "near_sets")
    bands = signed.join(sets.select("id"), "id", "left_semi").select("id", F.explode("bands").alias("band"))
    met = bands.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    # A second key makes both sides of these joins be dealt anew, so a key with very many rows can be split.
    met = met.select(F.col("band").alias("met"), F.xxhash64("band").alias("again"), "first")
    # Each text is tied to the first of its bands' leaders, and that one to the others: one link a text, or few more.
    led = bands.join(met, (F.col("band") == F.col("met")) & (F.xxhash64("band") == F.col("again"))).where("id > first")
    led = led.groupBy("id").agg(F.min("first").alias("least"), F.collect_set("first").alias("leaders"))
    edges = led.select("least", F.explode(F.array_append("leaders", F.col("id"))).alias("other")).where("least <> other").distinct()
    clusters = connected_components(edges, src="other", dst="least").withColumnRenamed("component", "cluster")
    sizes = clusters.groupBy(F.col("cluster").alias("sized")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    sizes = sizes.withColumn("again", F.xxhash64("sized"))
    clusters = clusters.join(sizes, (F.col("cluster") == F.col("sized")) & (F.xxhash64("cluster") == F.col("again"))).drop("sized", "again")
    # Only texts of a cluster are shuffled, not all texts.
    members = mark_possible(texts, "id", clusters.select("node"), "possible").where("possible")
    members = members.join(clusters, F.col("id") == F.col("node")).join(sets.select(F.col("id").alias("node"), "copies"), "node")
    members = stored(members.select("id", "text", "copies", "cluster", "blocks"), "near_members")
    numbers = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    leading = members.where("id = cluster").select("*", F.explode(numbers("blocks")).alias("block"), F.lit(True).alias("leads"))
    led = members.select("*", own("blocks").alias("block"), F.lit(False).alias("leads")).unionByName(leading)
    led = led.repartition("cluster", "block").sortWithinPartitions("cluster", "block", F.desc("leads"))
    placed = led.mapInArrow(_mark_cores(similarity), "id long, copies long, cluster long, blocks int, core boolean")
    placed = stored(placed, "near_cores")
    sizes = placed.groupBy("cluster").agg(
        F.ceil(F.count_if(~F.col("core")) / BLOCK).cast("int").alias("asking_blocks"),
        F.sum(F.when(F.col("core"), F.col("copies")).otherwise(0)).alias("core_copies"))
    sizes = sizes.select(F.col("cluster").alias("sized"), F.xxhash64("cluster").alias("again"), "asking_blocks", "core_copies")
    placed = placed.join(sizes, (F.col("cluster") == F.col("sized")) & (F.xxhash64("cluster") == F.col("again"))).drop("sized", "again")
    # The core's links: all its texts with each other.
    core = placed.where("core").select("id", F.col("cluster").alias("root"), (F.col("core_copies") - F.col("copies")).alias("links"))
    met_by = F.transform(numbers("asking_blocks"), lambda i: F.struct(i.alias("i"), own("blocks").alias("j"), F.lit(False).alias("asking")))
    asks = F.transform(numbers("blocks"), lambda j: F.struct(own("asking_blocks").alias("i"), j.alias("j"), F.lit(True).alias("asking")))
    dealt = placed.where("asking_blocks > 0").select("id", "cluster", "core", "copies", F.inline(F.when(F.col("core"), met_by).otherwise(F.concat(met_by, asks))))
    dealt = dealt.select(F.xxhash64("cluster", "i", "j").alias("task"), F.col("id").alias("member"), "copies", "core", "asking")
    tasks = members.select("id", "text").join(dealt, F.col("id") == F.col("member")).select("task", "id", "copies", "core", "asking", "text")
    tasks = tasks.repartition("task").sortWithinPartitions("task")
    judged = stored(core.unionByName(tasks.mapInArrow(_judge_groups(similarity), "id long, root long, links long")), "near_links")
    classes = connected_components(judged.where("id <> root"), src="id", dst="root")
    links = judged.groupBy("id").agg(F.sum("links").alias("links"))
    known = sets.join(links, "id", "left").join(classes, F.col("id") == F.col("node"), "left").select(
        F.col("set").alias("known"), F.xxhash64("set").alias("again"), F.coalesce("component", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    out = signed.select("id", "set").join(known, (F.col("set") == F.col("known")) & (F.xxhash64("set") == F.col("again")), "left")
    return out.select(F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))


def document_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Classes of near-duplicates among all documents."""
    return near_duplicates(spark.read.parquet(table_path(base, "documents")), "doc_id", "text")
