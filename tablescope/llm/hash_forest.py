"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree gives a vector one bit for each of its planes: the side on which the vector lies.  A tree is
the sorted array of these strings.  A query starts at the longest prefix that it shares with others and
goes up in all trees at the same time, a bit at a time, until their matches are enough; these are
compared with the query exactly.

How many matches are enough is measured for each table: a few pilot queries are compared with all vectors,
and the others go up as far as these had to go to meet their true neighbours.  So clustered vectors take few
comparisons, and vectors without any clusters as many as their recall needs.

A tree is dealt to tasks by its first bits, and where many strings share these, by parts of a stretch, so no
task holds more than its own piece of one array.  A query that goes up beyond these bits is sent to all
stretches that share the bits it has left.
Rows with equal vectors count as one in the trees, with as many of their ids as an answer can need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.sources.tables import table_path
from tablescope.storage import stored

TREES = 32
BITS = 40  # of a hash string
STRETCH = 1 << 16  # vectors of a tree that one task holds, about
SAMPLE = 4096  # vectors that place the planes
PILOTS = 128  # queries whose true neighbours show how far to go up
RECALL = 0.96  # share of these neighbours that must be met


def _matrix(vectors: pa.Array) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def usable(vector: Column) -> Column:
    """Whether a vector can take part: it has components, all finite, and not all 0."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(wide, lambda x: x != 0), F.lit(False))


def _hash_strings(vector: Column, planes: np.ndarray, middles: np.ndarray) -> Column:
    weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)

    @F.arrow_udf("array<long>")
    def strings(vectors: pa.Array) -> pa.Array:
        sides = (_matrix(vectors) @ planes > middles).reshape(len(vectors), TREES, BITS)
        codes = (sides * weights).sum(2)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1, dtype=np.int32) * TREES), pa.array(codes.ravel()))

    return strings(vector)


def _stretch_of(codes: np.ndarray, asked: np.ndarray, depth: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Where the strings that share ``depth`` bits with each asked one begin and end in the sorted codes."""
    free = BITS - depth
    low = (asked >> free) << free
    return np.searchsorted(codes, low), np.searchsorted(codes, low + (np.int64(1) << free))


def _matches(first: int):
    """For each query and number of bits, how many vectors of this piece of a tree share them."""

    def count(group: pa.Table) -> pa.Table:
        code, asks, rep = (group.column(c).to_numpy(zero_copy_only=False) for c in ("code", "asks", "rep"))
        codes, asked = np.sort(code[~asks]), code[asks]
        depths = np.arange(first, BITS + 1)
        n = np.stack([np.subtract(*_stretch_of(codes, asked, d)[::-1]) for d in depths], 1)
        return pa.table({"rep": np.repeat(rep[asks], len(depths)), "depth": np.tile(depths, len(asked)).astype(np.int32), "n": n.ravel().astype(np.int64)})

    return count


def _matches_beyond(asked: DataFrame, stretches: DataFrame, first: int) -> DataFrame:
    """The same for fewer bits than ``first``, from the sizes of the stretches."""
    bits = F.explode(F.sequence(F.lit(0), F.lit(first - 1))).alias("depth")
    prefix = F.expr(f"shiftright(stretch, {first} - depth)").alias("prefix")
    sizes = stretches.select("tree", "stretch", "n", bits).groupBy("tree", "depth", prefix).agg(F.sum("n").alias("n"))
    return asked.select("rep", "tree", "stretch", bits).select("rep", "tree", "depth", prefix).join(sizes, ["tree", "depth", "prefix"]).select("rep", "depth", "n")


def _true_neighbours(coded: DataFrame, pilots: pa.Table, k: int) -> pa.Table:
    """The ``k`` vectors nearest to each pilot among all, and the most bits that each shares with it in any tree."""
    asked, strings, reps = _matrix(pilots.column("vector")), _matrix(pilots.column("codes")).astype(np.int64), pilots.column("rep").to_numpy()

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rep, vectors, codes = batch.column("rep").to_numpy(), _matrix(batch.column("vector")), _matrix(batch.column("codes")).astype(np.int64)
            for i, pilot in enumerate(reps):
                distance = np.where(rep == pilot, np.inf, ((vectors - asked[i]) ** 2).sum(1))
                best = np.argsort(distance, kind="stable")[:k]
                best = best[distance[best] < np.inf]
                apart = np.frexp((codes[best] ^ strings[i]).min(1).astype(np.float64))[1]
                yield pa.RecordBatch.from_pydict({"pilot": np.full(len(best), pilot), "distance": distance[best], "shared": (BITS - apart).astype(np.int32)})

    found = coded.select("rep", "vector", "codes").mapInArrow(nearest, "pilot long, distance double, shared int")
    place = F.row_number().over(Window.partitionBy("pilot").orderBy("distance", F.desc("shared")))
    return found.withColumn("place", place).where(F.col("place") <= k).select("pilot", "shared").toArrow()


def _enough(true: pa.Table, counts: pa.Table, least: int) -> int:
    """The fewest matches, at least ``least``, at which the pilots meet ``RECALL`` of their true neighbours."""
    pilots, at = np.unique(counts.column("rep").to_numpy(), return_inverse=True)
    n = np.zeros((len(pilots), BITS + 1), np.int64)
    n[at, counts.column("depth").to_numpy()] = counts.column("n").to_numpy()
    of, shared = np.searchsorted(pilots, true.column("pilot").to_numpy()), true.column("shared").to_numpy()
    enough, most = least, n.max(initial=0)
    while enough < most:
        depth = np.maximum((n >= enough).sum(1) - 1, 0)  # matches only grow on the way up
        if (shared >= depth[of]).mean() >= RECALL:
            break
        enough = enough * 9 // 8 + 1
    return int(enough)


def _nearest(k: int):
    """The ``k`` vectors of this piece of a tree nearest to each query, of those that share enough bits with it.

    Rows with a ``depth`` of 0 or more are queries, all others the vectors of the piece.
    """

    def search(group: pa.Table) -> pa.Table:
        is_query = group.column("depth").to_numpy() >= 0
        queries, group = group.filter(pa.array(is_query)), group.filter(pa.array(~is_query))
        order = np.argsort(group.column("code").to_numpy(), kind="stable")
        code, rep = (group.column(c).to_numpy()[order] for c in ("code", "rep"))
        vectors = _matrix(group.column("vector"))[order] if len(order) else np.zeros((0, 1))
        begin, end = _stretch_of(code, queries.column("code").to_numpy(), queries.column("depth").to_numpy().astype(np.int64))
        out: list[tuple[np.ndarray, ...]] = []
        for query, q, a, b in zip(queries.column("rep").to_numpy(), _matrix(queries.column("vector")) if len(queries) else [], begin, end):
            distance = np.sqrt(((vectors[a:b] - q) ** 2).sum(1))
            best = np.lexsort((rep[a:b], distance))[:k]
            out.append((np.full(len(best), query), rep[a:b][best], distance[best]))
        rows = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("rep", "found", "score"), rows)))

    return search


def nearest_neighbours(rows: DataFrame, key: str, vector: str, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows found for each query row, by Euclidean distance: ``query_id, rank, <key>, score``.

    All other rows are candidates, whatever their vectors; equal distances go to the smaller key.  Rows
    without key, and vectors that are null, zero or not finite throughout, take no part; all others must
    have the same length.  Without usable rows, or without queries, the result is empty.
    """
    spark = rows.sparkSession
    kind = "array<float>" if rows.select(vector).schema[0].dataType.simpleString() == "array<float>" else "array<double>"
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast(kind).alias("vector"), is_query.alias("query"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    # Of equal vectors, the k + 1 smallest ids: one of them may be the query itself.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    few = rows.select("vector", "id").withColumn("place", place).where(F.col("place") <= k + 1)
    distinct = few.groupBy("vector").agg(F.min("id").alias("rep"), F.sort_array(F.collect_list("id")).alias("ids"))
    queries = rows.where("query").select(F.col("vector").alias("q_vector"), F.col("id").alias("query_id"))
    asked = queries.select("q_vector").distinct().withColumn("query", F.lit(True))
    distinct = stored(distinct.join(asked, F.col("vector") == F.col("q_vector"), "left").select(
        "rep", "vector", "ids", F.coalesce("query", F.lit(False)).alias("query")), "forest_vectors")
    sample = distinct.select("vector").orderBy(F.xxhash64("rep"), "rep").limit(SAMPLE).toArrow()
    none = spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    if not len(sample):
        return none
    points = _matrix(sample.column("vector"))
    planes = np.random.default_rng(7).standard_normal((points.shape[1], TREES * BITS))
    vectors = distinct.count()
    first = max(0, int(np.ceil(np.log2(vectors / STRETCH))))
    coded = stored(distinct.withColumn("codes", _hash_strings(F.col("vector"), planes, np.median(points @ planes, 0))), "forest")
    pilots = coded.where("query").select("rep", "vector", "codes").orderBy(F.xxhash64("rep", F.lit(1)), "rep").limit(PILOTS).toArrow()
    if not len(pilots):
        return none
    stretch = F.shiftright("code", BITS - first).alias("stretch")
    strings = lambda df, *more: df.select("rep", *more, F.posexplode("codes").alias("tree", "code")).withColumn("stretch", stretch)
    stretches = stored(strings(coded).groupBy("tree", "stretch").agg(F.count("*").alias("n")), "forest_stretches")
    parts = stretches.select("tree", "stretch", F.ceil(F.col("n") / STRETCH).cast("int").alias("parts"))
    one_part = lambda df: df.join(parts, ["tree", "stretch"]).withColumn("part", F.pmod(F.xxhash64("rep"), "parts").cast("int")).drop("parts")
    all_parts = lambda df: df.join(parts, ["tree", "stretch"]).withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).drop("parts")
    asking = strings(coded.where("query"))
    pieces = one_part(strings(coded)).withColumn("asks", F.lit(False)).unionByName(all_parts(asking).withColumn("asks", F.lit(True)))
    counts = pieces.groupBy("tree", "stretch", "part").applyInArrow(_matches(first), "rep long, depth int, n long")
    if first:
        counts = counts.unionByName(_matches_beyond(asking, stretches, first))
    # A query also meets itself, in every tree.
    counts = stored(counts.groupBy("rep", "depth").agg((F.sum("n") - TREES).alias("n")), "forest_matches")
    theirs = counts.where(F.col("rep").isin(pilots.column("rep").to_pylist())).toArrow()
    enough = _enough(_true_neighbours(coded, pilots, k), theirs, TREES * k)
    depths = counts.groupBy("rep").agg(F.coalesce(F.max(F.when(F.col("n") >= enough, F.col("depth"))), F.lit(0)).alias("depth"))
    members = one_part(strings(coded, "vector", F.lit(-1).alias("depth")))
    asking = coded.join(depths, "rep").select("rep", "vector", "depth", F.posexplode("codes").alias("tree", "code"))
    free = f"greatest({first} - depth, 0)"
    low = f"shiftleft(shiftright(code, {BITS - first} + {free}), {free})"
    asking = all_parts(asking.withColumn("stretch", F.explode(F.expr(f"sequence({low}, {low} + shiftleft(1L, {free}) - 1)"))))
    near = members.unionByName(asking).groupBy("tree", "stretch", "part").applyInArrow(_nearest(k + 1), "rep long, found long, score double").distinct()
    best = near.withColumn("place", F.row_number().over(Window.partitionBy("rep").orderBy("score", "found"))).where(F.col("place") <= k + 1)
    ids = coded.select(F.col("rep").alias("found"), "ids")
    answers = best.join(ids, "found").select("rep", "score", F.explode("ids").alias("id"))
    named = queries.join(coded.where("query").select("rep", F.col("vector").alias("q_vector")), "q_vector").select("query_id", "rep")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    ranked = named.join(answers, "rep").where("id <> query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched among all."""
    rows = spark.read.parquet(table_path(base, "embeddings"))
    return nearest_neighbours(rows, "vec_id", "embedding", F.col("vec_id") % 100 == 0)
