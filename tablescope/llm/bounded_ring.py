"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points of a ring, and a key belongs to the next point clockwise.  No shard takes
more than its bound; keys that find their shard full go on clockwise to the next one with room.  With
bounds that add up to the number of keys, shard sizes differ by one row at most, and a further shard
moves little more than what it takes.

The ring has a fixed number of cells.  Only the number of keys in each cell passes the driver, which
decides how many of them go where; the keys themselves are ranked inside their cell.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.sources.tables import table_path

CELL_BITS = 16
POINTS_PER_SHARD = 100


def _points(shards: int) -> list[tuple[int, int]]:
    """The ring's points in order: cell and shard.  A shard's points don't depend on the other shards."""
    cells: dict[int, tuple[bytes, int]] = {}
    for shard in range(shards):
        for point in range(POINTS_PER_SHARD):
            digest = sha256(f"{shard}/{point}".encode()).digest()
            cell = int.from_bytes(digest[:8], "big") >> (64 - CELL_BITS)
            cells[cell] = min(cells.get(cell, (digest, shard)), (digest, shard))
    return [(cell, shard) for cell, (_, shard) in sorted(cells.items())]


def place_cells(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the keys of each cell go: cell, first rank, rank after the last, shard, and the first one's slot there."""
    total = sum(counts.values())
    bound = [total // shards + (i < total % shards) for i in range(shards)]
    used = [0] * shards
    out = []
    ring = _points(shards)
    cells = [cell for cell, _ in ring]

    def put(cell: int, first: int, last: int, shard: int) -> int:
        n = min(last - first, bound[shard] - used[shard])
        if n:
            out.append((cell, first, first + n, shard, used[shard]))
            used[shard] += n
        return first + n

    over = []
    for cell, n in sorted(counts.items()):
        first = put(cell, 0, n, ring[bisect_left(cells, cell) % len(ring)][1])
        if first < n:
            over.append((cell, first, n))
    for cell, first, n in over:
        while first < n:
            if any(used[shard] == bound[shard] for _, shard in ring):
                ring = [(c, shard) for c, shard in ring if used[shard] < bound[shard]]
                cells = [c for c, _ in ring]
            first = put(cell, first, n, ring[bisect_left(cells, cell) % len(ring)][1])
    return out


def assign_shards(rows: DataFrame, key: str, shards: int, tie: str | None = None) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard), replacing columns of these names.

    ``key`` places a row on the ring; it should be nearly unique, for rows equal in it share a cell.
    Such rows, and null keys, are dealt like others; ``tie`` may name a column that orders them.
    """
    spark = rows.sparkSession
    place = F.xxhash64(F.col(key))
    cell = F.shiftrightunsigned(place, 64 - CELL_BITS)
    counts = {r.cell: r["count"] for r in rows.groupBy(cell.alias("cell")).count().collect()}
    parts = spark.createDataFrame(place_cells(counts, shards), "_cell long, _first long, _end long, _shard int, _slot long")
    order = Window.partitionBy("_cell_of").orderBy(place, key, *([tie] if tie else []))
    ranked = rows.drop("shard", "slot").withColumn("_cell_of", cell).withColumn("_rank", F.row_number().over(order) - 1)
    mine = (F.col("_cell_of") == F.col("_cell")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    found = ranked.join(parts, mine)
    return found.withColumns({"shard": F.col("_shard"), "slot": F.col("_slot") + F.col("_rank") - F.col("_first")}).drop(
        "_cell_of", "_rank", *parts.columns)


def document_shards(spark: SparkSession, base: str, shards: int = 40) -> DataFrame:
    """Deals all documents to shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(table_path(base, "documents")).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(docs, "doc_id", shards, tie="text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
