"""Ranked search, importance draws and toxicity on small rows made up for these tests, against brute force."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.llm import importance_resampling, ranked_search, toxicity
from tablescope.llm.importance_resampling import resample
from tablescope.llm.ranked_search import search

SCHEMA = "doc_id long, text string, id long, word string, part int, score double"


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def searched(docs: list, queries: list, top: int = 10) -> list:
    """Scores every document for every query, word by word."""
    words = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(key, Counter(words.findall(lowered(text)))) for key, text in docs if key is not None]
    sizes = [sum(c.values()) for _, c in counts]
    documents, all_words = sum(n > 0 for n in sizes), sum(sizes)
    holders = Counter(w for _, c in counts for w in c)
    out = []
    for query, text in queries:
        scores = []
        for (key, c), n in zip(counts, sizes):
            score = 0
            for w in words.findall(lowered(text)):
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[w] + 1)))
                damping = 100 - 75 + (75 * n * documents) // all_words
                score += weight * ((1000000000 * c[w]) // (1000 * c[w] + 8 * damping)) if c[w] else 0
            if score > 0:
                scores.append((-score, key))
        out += [(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def drawn(docs: list, target: list) -> list:
    """Weights by adding up the gain of every run of words."""
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def buckets(text):
        found = words.findall(lowered(text))
        runs = [" ".join(found[i : i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]
        return len(found), Counter(zlib.crc32(r.encode()) % 10000 for r in runs)

    each = [(key, *buckets(text)) for key, text in docs]
    s, t = Counter(), Counter()
    for _, _, c in each:
        s.update(c)
    for text in target:
        t.update(buckets(text)[1])
    s_all, t_all = s.total() + 10000, t.total() + 10000
    gain = [math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in range(10000)]
    rows = []
    for key, n, c in each:
        weight = sum(gain[b] * k for b, k in c.items())
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        rows.append([n >= 20, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), key, c.total(), weight])
    rows.sort(key=lambda r: (not r[0], -r[1], r[2]))
    most = 5 * sum(r[0] for r in rows) // 100
    return sorted((key, n, weight, score, place if place <= most else None) for place, (_, score, key, n, weight) in enumerate(rows, 1))


@pytest.fixture(scope="module")
def texts() -> list:
    """Common and rare words, equal texts, no text, one very long word, one very long text."""
    pick = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "日本", "a_b", "É"]
    share = 1 / np.arange(1, len(vocabulary) + 1)
    some = [" ".join(pick.choice(vocabulary, pick.integers(1, 60), p=share / share.sum())) for _ in range(300)]
    return [*enumerate(some), (300, some[0]), (301, some[0]), (302, None), (303, ""), (304, " .,\n"), (305, "é" * 3000 + " w1"), (306, "w1 w2 w3. " * 20000)]


def rows_of(spark, texts: list):
    return spark.createDataFrame([(key, text, 1, "x", 2, 0.5) for key, text in texts], SCHEMA)


def test_search_finds_what_scoring_every_document_finds(spark, texts):
    queries = [(1, "w0 w1 w0 w50"), (2, "unknown"), (3, ""), (4, "日本 Été W3!"), (5, texts[0][1]), (6, " ".join(f"w{i}" for i in range(60)))]
    asked = spark.createDataFrame([*queries, queries[0], (7, None), (None, "w1")], "id long, text string")
    got = search(rows_of(spark, [*texts, (None, "w0")]), "doc_id", "text", asked, "id", "text")
    assert got.columns == ["id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == searched(texts, queries)
    assert search(rows_of(spark, []), "doc_id", "text", asked, "id", "text").count() == 0
    assert search(rows_of(spark, texts), "doc_id", "text", asked.where("false"), "id", "text").count() == 0


def test_search_in_small_blocks_and_batches_finds_the_same(spark, texts, monkeypatch):
    queries = [(i, f"w{i} w{i + 1} w0") for i in range(8)]
    monkeypatch.setattr(ranked_search, "BATCH", 6)
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    got = search(rows_of(spark, texts).repartition(7), "doc_id", "text", spark.createDataFrame(queries, "id long, text string"), "id", "text")
    assert sorted(map(tuple, got.collect())) == searched(texts, queries)


def test_search_stops_reading_once_the_best_are_certain():
    """One document holds both rare words; the long list of the common word need not be read to its end."""
    n = 5000
    doc = np.concatenate([np.arange(n), [7, 7]])
    word = np.concatenate([np.zeros(n, np.int64), [1, 2]])
    block = ranked_search.Impacts(np.arange(n), np.full(n, 10), doc, word, np.ones(n + 2, np.int64), np.array([5, 9000, 9000]), n, 10 * n)

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, at):
            if isinstance(at, np.ndarray):
                Counted.read += len(at)
            return np.asarray(super().__getitem__(at))

    block.doc = block.doc.view(Counted)
    scores, ids = block.best(np.array([0, 1, 2]), np.ones(3, np.int64), np.zeros(0), np.zeros(0, np.int64), 1)
    assert ids.tolist() == [7] and Counted.read < 4 * ranked_search.FIRST_READ


def test_draw_equals_adding_up_the_gains(spark, texts):
    target = spark.createDataFrame([("w40 w41 w42",), (None,), ("日本 w1",)], "text string")
    got = resample(rows_of(spark, texts), "doc_id", "text", target, "text")
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == drawn(texts, ["w40 w41 w42", None, "日本 w1"])
    assert resample(rows_of(spark, []), "doc_id", "text", target, "text").count() == 0
    odd = resample(rows_of(spark, [(None, texts[0][1]), (None, None), *texts[:5], *texts[:5]]), "doc_id", "text", target, "text")
    assert odd.count() == 12


def test_gain_planes_hold_signed_numbers():
    gains = np.zeros(importance_resampling.BUCKETS, np.int64)
    gains[[0, 1, 2]] = [5, -8, -1]
    bits = np.unpackbits(importance_resampling.gain_planes(gains).view(np.uint8), axis=-1)[:, :3].astype(int)
    assert (bits.T @ [*(1 << np.arange(len(bits) - 1)), -(1 << len(bits) - 1)]).tolist() == [5, -8, -1]


@pytest.fixture(scope="module")
def insults(spark):
    """Made-up labelled texts; the toxic ones hold invented insults among ordinary words of two languages."""
    pick = np.random.default_rng(3)
    ordinary = ["the house stands by a river and trees".split(), "das Haus steht am Fluss und Bäume dort".split()]
    rows = []
    for i in range(400):
        words = list(pick.choice(ordinary[i % 2], 50))
        if i % 5 == 0:
            words[10:13] = pick.choice(["grobnik", "grobnar", "Grobnu"], 3)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxic_texts_score_high_and_others_low(spark, insults):
    model = toxicity.learn(insults.where("doc_id < 300"), "text", "toxic")
    got = insults.where("doc_id >= 300").select("toxic", toxicity.toxicity(spark, F.col("text"), model).alias("score")).collect()
    assert all((r.score >= toxicity.TOXIC) == bool(r.toxic) for r in got)
    new = spark.createDataFrame([(None,), ("",), ("... 123",), ("a grobnox",), ("the river " * 50000,)], "text string")
    scores = [r.score for r in new.select(toxicity.toxicity(spark, F.col("text"), model).alias("score")).collect()]
    assert scores[:3] == [0, 0, 0] and scores[3] > 0.5 and scores[4] < 0.5


def test_without_both_labels_nothing_is_toxic(spark, insults):
    for known in (insults.where("false"), insults.where("toxic = 0"), insults.withColumn("toxic", F.lit(None).cast("int"))):
        model = toxicity.learn(known, "text", "toxic")
        assert insults.limit(3).select(toxicity.toxicity(spark, F.col("text"), model).alias("s")).agg(F.max("s")).first()[0] == 0


def test_spelling_probabilities_add_up():
    grams, n = np.unique(toxicity.spellings(np.frombuffer(b"banana band bananas ban", np.uint8), np.array([0, 23]))[0], return_counts=True)
    context = np.unique(grams >> np.uint64(8), return_inverse=True)[1]
    p = toxicity._discounted(n, context, np.full(len(grams), 1.0))
    assert (np.bincount(context, p) >= 1 - 1e-9).all()
    assert np.allclose(toxicity.spelling_ratios(grams, n, n), 0)


def test_held_out_documents_are_told_apart(spark, sf01):
    """Held-out documents with labels: most toxic ones are found, few others are called toxic."""
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet")).where("toxic IS NOT NULL").select("doc_id", "toxic")
    got = toxicity.document_toxicity(spark, sf01).where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("p")).collect()
    share = {r.toxic: r.p for r in got}
    assert share[1] >= 0.6 and share[0] <= 0.1
