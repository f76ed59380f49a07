"""Byte-level BPE: texts to token ids and back, by a given file of ranks.

A split pattern cuts the text into pieces.  In each piece the neighbouring tokens whose joined
bytes have the lowest rank merge first, the leftmost of equals before the others.  A segment tree
over the piece's byte positions holds these ranks, so its root names the next merge and a merge
changes three leaves.  Short pieces of a batch merge side by side, one tree per row of an array.
"""

from __future__ import annotations

import base64
import os
import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.byte_arrays import text_chunks
from tablescope.sources.tables import table_path

# The published split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ROWS_SIDE_BY_SIDE = 1 << 13  # pieces that merge at once
_WIDEST = 64  # bytes of a piece that merges side by side with others
_KNOWN_PIECES = 1 << 17  # pieces a worker remembers before it starts anew
_CHUNK = 1 << 18  # bytes of text whose pieces are in memory at a time
_NEVER = np.int64(1) << 60


class Codec:
    """Encodes and decodes with one table of ranks, whose ranks are the token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.none = max(ranks.values()) + 1  # the id of no token
        self.letters = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)
        self.sizes, self.starts = np.zeros(self.none, np.int64), np.zeros(self.none, np.int64)
        known = np.array(sorted(ranks.values()))
        self.sizes[known] = [len(b) for b in sorted(ranks, key=ranks.get)]
        self.starts[known] = np.append(0, np.cumsum(self.sizes[known])[:-1])
        self.longest = max(map(len, ranks))
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {}
        for joined, rank in ranks.items():
            for cut in range(1, len(joined)):
                left, right = ranks.get(joined[:cut]), ranks.get(joined[cut:])
                if left is not None and right is not None:
                    pairs[left * (self.none + 1) + right] = rank
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()] + [0], np.int64)
        self.pair_keys = np.append(self.pair_keys, _NEVER)
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}  # ids as 32-bit integers

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Token ids of pieces of at most ``width`` bytes.  Place ``p`` of piece ``r`` is at ``r * (width + 1) + p``."""
        n, wide = len(pieces), width + 1
        data = np.frombuffer(b"".join(p.ljust(wide, b"\0") for p in pieces), np.uint8)
        length = np.fromiter(map(len, pieces), np.int64, n)
        places = np.arange(n * wide)
        column = places % wide
        tokens = np.where(column < np.repeat(length, wide), self.single[data], self.none)
        after = places + (column < width)
        before = places - (column > 0)

        def ranks(at: np.ndarray) -> np.ndarray:
            """Rank of the merge of the token at ``at`` with the next one, then its place."""
            key = tokens.take(at) * (self.none + 1) + tokens.take(after.take(at))
            found = self.pair_keys.searchsorted(key)
            return np.where(self.pair_keys.take(found) == key, self.pair_ranks.take(found) * width + at % wide, _NEVER)

        # The trees lie side by side: node k of all pieces, then node k + 1 of all pieces.
        tree = np.full((2 * width, n), _NEVER)
        tree[width:] = ranks(places).reshape(n, wide)[:, :width].T
        for node in range(width - 1, 0, -1):
            np.minimum(tree[2 * node], tree[2 * node + 1], out=tree[node])
        root, flat = tree[1], tree.reshape(-1)
        row = np.flatnonzero(root < _NEVER)
        while len(row):
            rank, at = np.divmod(root.take(row), width)
            at += row * wide
            gone = after.take(at)
            follows = after.take(gone)
            tokens[at], tokens[gone] = rank, self.none
            after[at], before[follows] = follows, at
            for place in (gone, before.take(at), at):
                node = place % wide + width
                flat[node * n + row] = ranks(place)
                while node[0] > 1:
                    node >>= 1
                    left = 2 * node * n + row
                    flat[node * n + row] = np.minimum(flat.take(left), flat.take(left + n))
            row = row[root.take(row) < _NEVER]
        live = tokens != self.none
        ids = tokens[live].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(live.reshape(n, wide).sum(1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends[:-1]], ends)]

    def _merge_one(self, piece: bytes) -> bytes:
        """The same for a single long piece, with plain lists."""
        n = len(piece)
        width = 1 << (n - 1).bit_length()
        after, before, live = list(range(1, n + 2)), list(range(-1, n)), [True] * n
        never = (1 << 60, 0)

        def leaf(at: int) -> tuple[int, int]:
            if not live[at] or after[at] >= n or after[after[at]] - at > self.longest:
                return never
            rank = self.ranks.get(piece[at : after[after[at]]])
            return never if rank is None else (rank, at)

        tree = [never] * width + [leaf(i) for i in range(n)] + [never] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] is not never:
            at = tree[1][1]
            gone = after[at]
            live[gone], after[at] = False, after[gone]
            before[after[at]] = at
            for place in (at, gone, before[at]):
                if place < 0:
                    continue
                node = place + width
                tree[node] = leaf(place)
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array([self.ranks[piece[i : after[i]]] for i in range(n) if live[i]], np.int32).tobytes()

    def _learn(self, pieces: set[str]) -> None:
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            whole = self.ranks.get(raw)
            if whole is not None:
                self.known[piece] = whole.to_bytes(4, sys.byteorder)
            elif len(raw) > _WIDEST:
                self.known[piece] = self._merge_one(raw)
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append((piece, raw))
        for width, some in by_width.items():
            for k in range(0, len(some), _ROWS_SIDE_BY_SIDE):
                part = some[k : k + _ROWS_SIDE_BY_SIDE]
                self.known.update(zip((p for p, _ in part), self._merge_rows([raw for _, raw in part], width)))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text."""
        parts = []
        for first, last, _, _ in text_chunks(texts, _CHUNK):
            pieces = [self.split.findall(text) for text in texts.slice(first, last - first).to_pylist()]
            if len(self.known) > _KNOWN_PIECES:
                self.known.clear()
            self._learn(set().union(*pieces) - self.known.keys())
            ids = [b"".join(map(self.known.__getitem__, some)) for some in pieces]
            ends = np.append(0, np.cumsum([len(x) // 4 for x in ids])).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Bytes of each list of token ids."""
        out = []
        for one in ids:
            tokens = one.values.to_numpy()
            size = self.sizes[tokens]
            ends = np.cumsum(size)
            out.append(self.letters[np.arange(size.sum()) + np.repeat(self.starts[tokens] - ends + size, size)].tobytes())
        return pa.array(out, pa.binary())


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks of a file whose lines hold base64 of a token's bytes, a space and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


@lru_cache(maxsize=1)
def _codec(data: bytes) -> Codec:
    return Codec(parse_ranks(data))


def standard_ranks() -> str:
    """Path of the rank file for many languages in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class Tokenizer:
    """Spark columns for one rank file, which the driver reads and sends to the executors once."""

    def __init__(self, spark: SparkSession, rank_file: str):
        with open(rank_file, "rb") as f:
            self._data = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column) -> Column:
        """Token ids of a text as ``array<int>``; a null text counts as empty and has none."""
        data = self._data

        @F.arrow_udf("array<int>")
        def token_ids(texts: pa.Array) -> pa.Array:
            return _codec(data.value).encode(texts)

        return token_ids(F.coalesce(text.cast("string"), F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for; null ids give no bytes."""
        data = self._data

        @F.arrow_udf("binary")
        def token_bytes(lists: pa.Array) -> pa.Array:
            return _codec(data.value).decode(lists)

        return token_bytes(F.coalesce(ids, F.array().cast("array<int>")))


def token_digests(spark: SparkSession, base: str, rank_file: str | None = None) -> DataFrame:
    """Encodes and decodes all documents: number of tokens, digest of the ids, digest of the decoded bytes."""
    tokenizer = Tokenizer(spark, rank_file or standard_ranks())
    docs = spark.read.parquet(table_path(base, "documents"))
    coded = docs.select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )
