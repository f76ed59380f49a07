"""Licence notices in texts: exact phrases, and text blocks that contain the words of a template.

Finding the blocks is a set-similarity join.  All template words are ordered by how rare they are in
the corpus.  A block that holds a given share of a template's words must have one of the template's
rarest words among its own rarest, so blocks and templates meet in an equi-join on those alone.  Length
and position rule out most of what meets there, and the others are compared word by word.

Blocks are lines, sentences, and runs of about as many words as a template has.  Such runs go on over line
breaks and stops, as notices are wrapped and hold abbreviations.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.byte_arrays import KeyIndex, hash_of, text_chunks, word_hashes
from tablescope.sources.tables import table_path
from tablescope.storage import stored

# Phrases that name a licence, and its label.
PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]
# Notices as authors write them, and their labels.
TEMPLATES = [
    ("all rights reserved", "all-rights-reserved"),
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("licensed under cc by nc 4 0", "cc-by-nc-4.0"),
    ("licensed under cc by sa 4 0", "cc-by-sa-4.0"),
    ("licensed under the gnu general public license version 3", "gpl-3.0"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit-notice"),
    ("released under the mit license", "mit-notice"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2.0"),
]
CONTAINMENT = 0.9
#: Distinct words from which a notice may run over line breaks and stops; fewer can meet there by chance.
WRAPPED = 5

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_WORDS = (_BYTES >= 48) & (_BYTES <= 57) | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
_SPACE = (_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13)
_STOP = np.isin(_BYTES, list(b".!?"))


def _count_words(vocabulary: list[str]):
    """How often each word of a small vocabulary stands in the texts of a task."""

    def count(batches):
        index = KeyIndex(np.array([hash_of(w) for w in vocabulary], np.uint64))
        n = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                at = index.find(word_hashes(_LOWER[data], offsets, _WORDS)[0])
                n += np.bincount(at[at >= 0], minlength=len(n))
        yield pa.RecordBatch.from_pydict({"word": vocabulary, "n": n})

    return count


def _distinct(words: np.ndarray) -> np.ndarray:
    """How many different values from 0 up each row has."""
    words = np.sort(words, 1)
    return (words[:, 0] >= 0) + ((words[:, 1:] != words[:, :-1]) & (words[:, 1:] >= 0)).sum(1)


class _Scanner:
    def __init__(self, phrases: list[tuple[str, str]], ordered: list[str], first: list[int], fewest: int,
                 wrapped: list[tuple[list[int], int, int]]):
        self.labels = [label for _, label in phrases]
        self.phrases = [np.array([hash_of(w) for w in phrase.split()], np.uint64) for phrase, _ in phrases]
        self.index = KeyIndex(np.array([hash_of(w) for w in ordered], np.uint64))
        self.starts = np.isin(np.arange(len(ordered)), first)
        self.fewest = fewest
        self.wrapped = wrapped

    def _runs(self, at: np.ndarray, owner: np.ndarray) -> list[np.ndarray]:
        """For each text and template the run of words that holds most of the template, if enough: text, run, word."""
        out = []
        for number, (own, need, width) in enumerate(self.wrapped):
            inside, rare = np.zeros(len(self.starts) + 1, bool), np.zeros(len(self.starts) + 1, bool)
            inside[own], rare[own[: len(own) - need + 1]] = True, True
            centre = np.flatnonzero(rare[at])
            near = centre[:, None] + np.arange(1 - width, width)
            clipped = np.clip(near, 0, len(at) - 1)
            words = np.where((near == clipped) & (owner[clipped] == owner[centre][:, None]) & inside[at[clipped]], at[clipped], -1)
            enough = _distinct(words) >= need
            centre, words = centre[enough], words[enough]
            if not len(centre):
                continue
            held = np.stack([_distinct(words[:, i : i + width]) for i in range(width)], 1)
            best, most = held.argmax(1), held.max(1)
            order = np.lexsort((-most, owner[centre]))
            order = order[np.unique(owner[centre][order], return_index=True)[1]]
            order = order[most[order] >= need]
            run = words[order[:, None], best[order][:, None] + np.arange(width)]
            texts = np.repeat(owner[centre[order]], width)
            out.append(np.stack([texts, np.full(len(texts), -1 - number), run.ravel()], 1)[run.ravel() >= 0])
        return out

    def _blocks(self, data: np.ndarray, word: np.ndarray, start: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
        """For each text its blocks that can match: their template words by rarity."""
        after = np.append(_SPACE[data[1:]], True)
        ends = (data == 10) | (data == 13) | _STOP[data] & after
        at = self.index.find(word)
        known = np.flatnonzero(at >= 0)
        block = np.cumsum(ends)[start[known]] + owner[known] * np.int64(1)  # a text's end also ends its block
        pairs = np.unique(np.concatenate([np.stack([owner[known], block, at[known]], 1), *self._runs(at, owner)]), axis=0) if len(known) else np.zeros((0, 3), np.int64)
        new = np.append(True, (pairs[1:, :2] != pairs[:-1, :2]).any(1)) if len(pairs) else np.zeros(0, bool)
        number = np.cumsum(new) - 1
        size = np.bincount(number)
        keep = (size >= self.fewest) & (np.bincount(number, self.starts[pairs[:, 2]]) > 0)
        rows = keep[number] if len(pairs) else np.zeros(0, bool)
        words = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size[keep])).astype(np.int32)), pa.array(pairs[rows, 2].astype(np.int32)))
        per_text = np.bincount(pairs[new][keep, 0] if len(pairs) else [], minlength=texts)
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_text)).astype(np.int32)), words)

    def scan(self, texts: pa.Array) -> pa.Array:
        parts = []
        for first, last, data, offsets in text_chunks(texts):
            n, data = last - first, _LOWER[data]
            word, start, owner = word_hashes(data, offsets, _WORDS)
            words = np.bincount(owner, minlength=n)
            place = np.arange(len(word)) - (np.cumsum(words) - words)[owner]
            found = []
            for phrase in self.phrases:
                k, room = len(phrase), max(0, len(word) - len(phrase) + 1)
                hit = np.flatnonzero(owner[:room] == owner[k - 1 : k - 1 + room])
                for i, w in enumerate(phrase):
                    hit = hit[word[hit + i] == w]
                found.append(hit)
            every = np.concatenate(found)
            n_base = np.bincount(owner[every], minlength=n)
            low, high = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
            np.minimum.at(low, owner[every], place[every])
            np.maximum.at(high, owner[every], place[every])
            labels: list[list[str]] = [[] for _ in range(n)]
            for label, hit in zip(self.labels, found):
                for i in np.unique(owner[hit]):
                    labels[i].append(label)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(words.astype(np.int64)), pa.array(n_base.astype(np.int64)), pa.array(low, mask=n_base == 0),
                 pa.array(high.astype(np.int64), mask=n_base == 0), pa.array(labels, pa.list_(pa.string())),
                 self._blocks(data, word, start, owner, n)],
                ["n_words", "n_base", "first_word", "last_word", "base_labels", "blocks"]))
        return pa.concat_arrays(parts)


def scan_licenses(rows: DataFrame, key: str, text: str, phrases: list[tuple[str, str]] = PHRASES,
                  templates: list[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """Licence phrases and notices of each row.

    Returns ``key``, the number of words, the number of places of ``phrases`` with their smallest and
    largest first word (from 0, null without any), their labels, the labels of ``templates`` of which a
    line, sentence or run of about their length holds the share ``containment`` of the words, and the largest
    such share.  Templates of fewer than ``WRAPPED`` words must stand in one line or sentence.  Both label
    columns are sorted arrays.  Null and empty texts have none.  Rows equal in ``key`` share the labels of
    templates found in any of them.
    """
    spark = rows.sparkSession
    texts = rows.select(F.col(key), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    vocabulary = sorted({w for words, _ in templates for w in words.split()})
    n = texts.select("text").mapInArrow(_count_words(vocabulary), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rarity = {r.word: r.n for r in n.collect()}
    ordered = sorted(vocabulary, key=lambda w: (rarity.get(w, 0), w))
    starts, needs, wrapped = [], [], []
    for number, (words, label) in enumerate(templates):
        own = sorted({ordered.index(w) for w in words.split()})
        need = ceil(containment * len(own))
        needs.append(need)
        if len(own) >= WRAPPED:
            wrapped.append((own, need, ceil(len(words.split()) / containment)))
        starts += [(own[i], i, number, label, need, own) for i in range(len(own) - need + 1)]
    args = (phrases, ordered, sorted({s[0] for s in starts}), min(needs, default=1), wrapped)

    @F.arrow_udf("struct<n_words: long, n_base: long, first_word: long, last_word: long, base_labels: array<string>, blocks: array<array<int>>>")
    def scan(column: pa.Array) -> pa.Array:
        return _Scanner(*args).scan(column)

    scanned = stored(texts.select(key, scan("text").alias("s")).select(key, "s.*"), "license_blocks")
    blocks = scanned.select(F.col(key).alias("_key"), F.explode("blocks").alias("block"))
    met = blocks.select("_key", "block", F.posexplode("block").alias("block_at", "word")).join(
        spark.createDataFrame(starts, "word int, at int, template int, label string, need int, words array<int>"), "word")
    possible = met.where((F.size("block") >= F.col("need")) & (F.least(F.size("words") - F.col("at"), F.size("block") - F.col("block_at")) >= F.col("need")))
    shared = F.size(F.array_intersect("block", "words"))
    matches = possible.withColumn("shared", shared).where(F.col("shared") >= F.col("need"))
    notices = matches.groupBy("_key").agg(F.sort_array(F.collect_set("label")).alias("notices"), F.max(F.col("shared") / F.size("words")).alias("share"))
    return scanned.drop("blocks").join(notices, F.col(key) == F.col("_key"), "left").drop("_key").withColumns({
        "base_labels": F.sort_array("base_labels"), "notices": F.coalesce("notices", F.array().cast("array<string>")),
        "share": F.coalesce("share", F.lit(0.0))})


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence labels of all documents; ``score`` is 1 where a phrase stands, else the best notice's share of words."""
    found = scan_licenses(spark.read.parquet(table_path(base, "documents")), "doc_id", "text")
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union("base_labels", "notices")), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.col("share")).alias("score"))
