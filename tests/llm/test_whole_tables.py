"""Jobs over whole tables of pages and documents, compared with plain Python readings of their rules."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from itertools import combinations
from zlib import crc32

from pyspark.sql import functions as F

from tablescope.llm.bounded_ring import document_shards
from tablescope.llm.language_id import document_languages
from tablescope.llm.license_scan import document_licenses
from tablescope.llm.source_mixing import document_mix
from tablescope.llm.spot_signatures import fingerprint, similar_fingerprints
from tablescope.llm.url_filter import page_verdicts

RULES = ["com/", "example.com/en/", "www.example.com/en/", "net/es/", "net/fr/"]
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def judged(url: str | None) -> tuple[str, str, str | None]:
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = lower(host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    return host, path, max(fits, key=len, default=None)


def test_every_page_gets_its_longest_rule(spark, odd):
    pages = spark.read.parquet(os.path.join(odd, "pages.parquet")).select("page_id", "url").collect()
    got = Counter((r.page_id, r.host, r.path, r.rule) for r in page_verdicts(spark, odd).collect())
    assert got == Counter((r.page_id, *judged(r.url)) for r in pages)


def test_every_licence_phrase_is_counted_at_its_place(spark, odd):
    want = Counter()
    for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(r.text or ""))
        found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in found]
        want[r.doc_id, len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))] += 1
    got = document_licenses(spark, odd).collect()
    assert Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels or "") for r in got) == want


def test_similar_fingerprints_are_those_that_comparing_all_finds(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", fingerprint(F.col("text")).alias("spots"))
    classes = defaultdict(list)
    for r in docs.collect():
        if r.doc_id is not None and r.spots:
            classes[frozenset(r.spots)].append(r.doc_id)
    for at_least in (0.5, 0.8):
        want = set()
        for a, b in combinations(classes, 2):
            if len(a & b) >= at_least * len(a | b) - 1e-9:
                want.add(tuple(sorted((min(classes[a]), min(classes[b])))))
        members, pairs = similar_fingerprints(docs, "doc_id", "spots", at_least)
        assert sorted(map(tuple, members.collect())) == sorted((i, min(ids)) for ids in classes.values() for i in ids)
        assert sorted((r.a, r.b) for r in pairs.collect()) == sorted(want)
        assert want


def test_sets_that_are_just_alike_enough_are_found_across_length_partitions(spark):
    sets = [(1, [1, 2, 3, 4]), (2, [1, 2, 3, 4, 5]), (3, [5, 6]), (4, []), (None, [1, 2, 3, 4]), (5, [1, 2, 3, 4]), (6, [1, 2, 3, 4, 6, 7])]
    members, pairs = similar_fingerprints(spark.createDataFrame(sets, "id long, spots array<int>"), "id", "spots", 0.8)
    assert sorted(map(tuple, members.collect())) == [(1, 1), (2, 2), (3, 3), (5, 1), (6, 6)]
    assert [tuple(r) for r in pairs.collect()] == [(1, 2, 0.8)]


def test_the_mix_of_all_sources_follows_the_weights(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "source", "text").collect()
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs]
    sizes, largest = Counter(), Counter()
    for r, n in zip(docs, words):
        sizes[r.source] += n
        largest[r.source] = max(largest[r.source], n)
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    target, open_, left = {}, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, float(sum(words))
    while open_:
        unit = left / sum(open_.values())
        full = [s for s, w in open_.items() if unit * w > 3 * sizes[s]]
        for s in full or list(open_):
            target[s] = 3.0 * sizes[s] if full else unit * open_[s]
            left -= target[s] if full else 0
            del open_[s]
    got = document_mix(spark, odd).collect()
    assert Counter((r.doc_id, r.size, r.source) for r in got) == Counter((d.doc_id, n, d.source) for d, n in zip(docs, words))
    taken = Counter()
    for r in got:
        assert (r.source_size, round(r.target, 3)) == (sizes[r.source], round(target[r.source], 3))
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    repeats = max(Counter(d.doc_id for d in docs).values())
    assert all(abs(taken[s] - target[s]) <= largest[s] * repeats for s in names)


def test_all_documents_fill_the_shards_evenly(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text").collect()
    got = document_shards(spark, odd).collect()
    data = [(d.doc_id, (d.text or "").encode()) for d in docs]
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter((i, len(t) + 16, crc32(t)) for i, t in data)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    counts = [len(slots[shard]) for shard in range(40)]
    assert max(counts) - min(counts) <= 1 and sum(counts) == len(got)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_languages_of_held_out_documents(spark, odd):
    docs = {r.doc_id: r for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect() if r.doc_id is not None}
    got = document_languages(spark, odd).collect()
    assert len(got) == spark.read.parquet(os.path.join(odd, "documents.parquet")).count()
    right = []
    for r in got:
        if r.doc_id is None:
            continue
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        doc = docs[r.doc_id]
        if r.held_out and doc.lang and re.search(r"[^\W\d_]", doc.text or ""):
            right.append(r.lang_pred == doc.lang)
    assert sum(right) >= 0.95 * len(right) > 0
