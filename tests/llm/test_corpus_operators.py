"""The corpus operators on small rows made up for these tests, against brute force, round trips or stated results."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tablescope.llm import byte_bpe, hash_forest, language_id, suffix_tree
from tablescope.llm import near_duplicates as near_duplicates_module
from tablescope.llm.bounded_ring import assign_shards, place_cells
from tablescope.llm.byte_bpe import Codec, Tokenizer, parse_ranks, standard_ranks
from tablescope.llm.hash_forest import nearest_neighbours
from tablescope.llm.license_scan import scan_licenses
from tablescope.llm.near_duplicates import near_duplicates
from tablescope.llm.source_mixing import plan_mix, share_out, take, word_count
from tablescope.llm.spot_signatures import fingerprint, likeness
from tablescope.llm.suffix_tree import score_texts
from tablescope.llm.url_filter import judge_urls
from tablescope.operators.sieve import mark_possible
from tablescope.storage import stored

SCHEMA = "doc_id long, text string, lang string, source string, shard string, host string"
ENGLISH = "the cat and the dog sat on a mat in the house with an old friend of the family and it was late".split()
GERMAN = "der Hund und die Katze saßen auf der Matte in dem Haus mit einem alten Freund und es war spät".split()


def sentence(words: list[str], n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary texts, copies, near copies, nulls, empty and long texts, with extra columns of clashing names."""
    rows = [(i, sentence(ENGLISH, 60, i), "en", f"s{i % 3}", "x", "y") for i in range(20)]
    rows += [(i, sentence(GERMAN, 60, i), "de", None, None, None) for i in range(20, 40)]
    changed = rows[0][1].split()
    changed[30] = "changed"
    long = " ".join(f"w{i}" for i in range(400))
    rows += [(40, rows[0][1], "en", "s0", "x", "y"), (41, " ".join(changed), None, "s0", "x", "y"), (42, None, "en", "s1", "x", "y"),
             (43, "", None, None, "x", "y"), (44, " \n\t", "en", "s2", "x", "y"), (45, "12 34 !!", "en", "s2", "x", "y"),
             (46, "é" * 3000, "en", "s2", "x", "y"), (47, long, "en", "s2", "x", "y"), (48, long.replace("w200", "v"), "en", "s2", "x", "y")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def jaccard_links(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    return {a: sum(1 for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])) for a in sets}


def test_near_duplicates_match_brute_force(docs, none):
    got = {r.doc_id: r for r in near_duplicates(docs, "doc_id", "text").collect()}
    want = jaccard_links([(r.doc_id, r.text) for r in docs.collect()])
    assert {k: r.links for k, r in got.items()} == want
    assert got[40].class_id == 0 and got[47].class_id == got[48].class_id == 47 and got[43].class_id == 43
    assert near_duplicates(none, "doc_id", "text").count() == 0


def test_near_duplicates_count_all_links_of_a_group_in_several_blocks(spark):
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(words[:i] + ["x"] + words[i + 1 :])) for i in range(300)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert {r.class_id for r in got} == {0} and {r.links for r in got} == {299}


def test_a_group_with_close_and_distant_copies_keeps_all_links(spark, monkeypatch):
    """Made-up copies with up to six changed words, judged in many small blocks, against all pairs."""
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 16)
    pick = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(150):
        text = list(words)
        for k in pick.sample(range(300), pick.choice([1, 2, 4, 6])):
            text[k] = f"x{pick.randrange(50)}"
        rows.append((i, " ".join(text)))
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()}
    want = jaccard_links(rows)
    assert {k: r.links for k, r in got.items()} == want and len(set(want.values())) > 3


@pytest.mark.parametrize("size", [1000, 4000])
def test_close_copies_are_not_compared_with_each_other(spark, monkeypatch, size):
    judged = []
    monkeypatch.setattr(near_duplicates_module, "stored", lambda df, job: judged.append((job, out := stored(df, job))) or out)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(words[: i % 200] + [f"x{i}"] + words[i % 200 + 1 :])) for i in range(1, size)] + [(0, " ".join(words))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    assert got.agg(F.min("links"), F.max("links"), F.max("class_id")).first() == (size - 1, size - 1, 0)
    # One line for each text from its core, and none from a comparison.
    assert dict(judged)["near_links"].count() == size


def test_texts_are_not_joined_to_the_first_text_of_their_cluster(spark, monkeypatch):
    """A batch with a copy of the first text beside each text takes twice the memory."""
    plans = {}
    monkeypatch.setattr(near_duplicates_module, "stored", lambda df, job: plans.update({job: df._jdf.queryExecution().optimizedPlan().toString()}) or stored(df, job))
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(words[:i] + ["x"] + words[i + 1 :])) for i in range(3)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert {(r.class_id, r.links) for r in got} == {(0, 2)}
    assert "Join" not in plans["near_cores"]


def test_only_texts_with_possible_partners_are_joined_to_the_clusters(spark, monkeypatch):
    """Made-up texts: 300 that share no words, and two that differ from the first in one word."""
    marked = []
    monkeypatch.setattr(near_duplicates_module, "mark_possible", lambda *args: marked.append(mark_possible(*args)) or marked[-1])
    texts = [[f"w{i}x{k}" for k in range(60)] for i in range(300)]
    texts += [[*texts[0][:-1], "a"], [*texts[0][:-1], "b"]]
    rows = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.links) for r in near_duplicates(rows, "doc_id", "text").collect()}
    assert got == {i: (i, 0) for i in range(1, 300)} | {i: (0, 2) for i in (0, 300, 301)}
    possible = {r.id for r in marked[0].where("possible").collect()}
    assert {0, 300, 301} <= possible and len(possible) < 10


def test_a_mark_misses_no_known_key(spark):
    rows = spark.range(-5000, 5000).withColumn("id", F.when(F.col("id") != 7, F.col("id")))
    got = mark_possible(rows, "id", spark.range(-5000, 5000, 10), "found").collect()
    assert len(got) == 10_000 and all(r.found for r in got if r.id is not None and r.id % 10 == 0)
    assert sum(r.found for r in got) < 1050
    assert not any(r.found for r in mark_possible(rows, "id", spark.range(0), "found").collect())


def test_tokens_equal_the_public_tokenizer_and_decode_to_the_text(spark, docs, none):
    with open(standard_ranks(), "rb") as f:
        ranks = parse_ranks(f.read())
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokenizer = Tokenizer(spark, standard_ranks())
    coded = docs.select("text", tokenizer.encode(F.col("text")).alias("ids")).withColumn("back", tokenizer.decode(F.col("ids")))
    for r in coded.collect():
        assert r.ids == known.encode_ordinary(r.text or "") and bytes(r.back).decode() == (r.text or "")
    assert none.select(tokenizer.encode(F.col("text"))).count() == 0


def test_long_and_short_pieces_merge_alike():
    with open(standard_ranks(), "rb") as f:
        codec = Codec(parse_ranks(f.read()))
    for piece in (b"banana", b"aaaaaaaaaaaaaaaa", "überraschung".encode(), b"\x00\xff\xfe"):
        width = 1 << (len(piece) - 1).bit_length()
        assert codec._merge_rows([piece], width) == [codec._merge_one(piece)]


def test_languages_are_told_apart_on_texts_not_learned_from(docs, none, spark):
    model = language_id.train(docs, "text", "lang", "doc_id")
    new = [(sentence(ENGLISH, 12, 900 + i), "en") for i in range(10)] + [(sentence(GERMAN, 12, 900 + i), "de") for i in range(10)]
    rows = spark.createDataFrame([*new, (None, "und"), ("", "und"), ("12 !", "und")], "text string, want string")
    for r in rows.select("want", language_id.identify(F.col("text"), model).alias("found")).collect():
        assert r.found.language == r.want and 0 <= r.found.score <= 1
    nothing = language_id.train(none, "text", "lang", "doc_id")
    assert {r[0].language for r in docs.select(language_id.identify(F.col("text"), nothing)).collect()} == {"und"}


def test_frequency_scores_match_brute_force_and_tree_scores_add_up(docs, none):
    learn = F.col("doc_id") % 4 != 1
    got = {r.doc_id: r for r in score_texts(docs, "doc_id", "text", learn).collect()}
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    tokens = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", lower(r.text)), "\n"] for r in docs.collect()}
    seen = Counter(w for key, words in tokens.items() if key % 4 != 1 for w in words)
    total = seen.total()
    for key, words in tokens.items():
        want = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        assert (got[key].n_tokens, got[key].n_known, got[key].train_tokens) == (len(words), sum(seen[w] > 0 for w in words), total)
        assert got[key].base_score == pytest.approx(want) and got[key].score < 0
    assert got[0].score == pytest.approx(got[40].score) and got[42].score == pytest.approx(got[43].score)
    assert score_texts(none, "doc_id", "text", learn).count() == 0


def test_rows_with_equal_or_no_key_keep_their_own_scores(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b c d"), (None, "a"), (None, "a b c")], "doc_id long, text string")
    got = score_texts(rows, "doc_id", "text", F.lit(True)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 2), (0, 4), (1, 3), (1, 5)]


def test_scores_do_not_depend_on_how_many_grams_all_tasks_hold(docs, monkeypatch):
    learn = F.col("doc_id") % 4 != 1
    want = {r.doc_id: r for r in score_texts(docs, "doc_id", "text", learn).collect()}
    monkeypatch.setattr(suffix_tree, "FREQUENT", 2.0**-7)
    for r in score_texts(docs, "doc_id", "text", learn).collect():
        assert r.score == pytest.approx(want[r.doc_id].score) and r.base_score == pytest.approx(want[r.doc_id].base_score)


def test_the_plan_of_a_mix_needs_no_python_workers(spark):
    rows = spark.createDataFrame([(1, "a", 10), (2, None, 20)], "doc_id long, source string, size long")
    plan = plan_mix(rows, "doc_id", "source", "size", [5, 2, 1])
    assert {r.source for r in plan.collect()} == {"a", None}
    assert "PythonRDD" not in plan._jdf.queryExecution().toRdd().toDebugString()


def test_mix_meets_its_targets(spark, none):
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 4000, "big").when(F.col("id") < 4100, "small").alias("source"), (F.col("id") % 50).alias("size"))
    plan = plan_mix(rows, "doc_id", "source", "size", [5, 2, 1])
    taken = take(rows, plan, "doc_id", "source").groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("n"), F.max("copies").alias("most"))
    targets = {r.source: r for r in plan.collect()}
    assert sum(r.target for r in targets.values()) == pytest.approx(sum(r.source_size for r in targets.values()))
    for r in taken.collect():
        assert abs(r.n - targets[r.source].target) <= 50 and r.most <= 3
    assert targets["small"].target == 3 * targets["small"].source_size
    assert share_out(10, [1, 1], [2, 20]) == [2, 8]
    empty = none.withColumn("size", word_count(F.col("text")))
    assert take(empty, plan_mix(empty, "doc_id", "source", "size", [1]), "doc_id", "source").count() == 0


def test_ring_is_balanced_and_moves_little(docs, none, spark):
    rows = spark.range(10_000).withColumnRenamed("id", "doc_id")
    a = {r.doc_id: r for r in assign_shards(rows, "doc_id", 10).collect()}
    b = {r.doc_id: r.shard for r in assign_shards(rows, "doc_id", 11).collect()}
    for shard in range(10):
        assert sorted(r.slot for r in a.values() if r.shard == shard) == list(range(1000))
    assert sum(r.shard != b[k] for k, r in a.items()) < 3500  # dealing anew would move nine in ten
    assert assign_shards(docs, "doc_id", 4).columns.count("shard") == 1
    assert assign_shards(none, "doc_id", 4).count() == 0
    assert sum(last - first for _, first, last, _, _ in place_cells({5: 7, 9: 1}, 3)) == 8


def test_the_longest_url_rule_wins(spark, none):
    rules = [("block", "a.com", "/x"), ("allow", "www.a.com", "/x"), ("block", "b.org", ""), ("allow", "com", "/x/y/")]
    urls = {"http://A.com/x1?q": "a.com/x", "https://www.a.com/xy": "www.a.com/x", "http://ba.com/x": None, "http://c.b.org": "b.org",
            "http://a.com/x/y/z": "com/x/y/", None: None, "a.com/x": None, "://": None}
    rows = spark.createDataFrame([(u, "h") for u in [*urls, *urls]], "url string, host string")
    rules = spark.createDataFrame(rules, "verdict string, host string, path string")
    got = judge_urls(rows.withColumn("u", F.col("url")), "url", rules).collect()
    assert len(got) == 2 * len(urls) and all(r.rule == urls[r.u] for r in got)
    assert {r.verdict for r in got if r.rule is None} == {"allow"}
    assert judge_urls(none, "text", rules).count() == 0


def test_nearest_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hash_forest, "RECALL", 2.0)  # never reached, so queries go up to the root
    points = np.random.default_rng(1).standard_normal((300, 8)).round(3)
    points[5] = points[7] = points[9]
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] * 8), (None, [1.0] * 8)]
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id long, v array<double>")
    found = nearest_neighbours(rows, "vec_id", "v", F.col("vec_id") % 5 == 0, k=4).collect()
    for q in range(0, 300, 5):
        distance = np.sqrt(((points - points[q]) ** 2).sum(1))
        distance[q] = np.inf
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)] == np.lexsort((np.arange(300), distance))[:4].tolist()
    assert nearest_neighbours(rows.where("vec_id >= 300"), "vec_id", "v", F.lit(True)).count() == 0
    assert nearest_neighbours(rows, "vec_id", "v", F.lit(False)).count() == 0


def test_queries_in_clusters_compare_few_vectors(spark, monkeypatch):
    random_numbers = np.random.default_rng(3)
    points = random_numbers.standard_normal((50, 16))[np.arange(4000) % 50] + 0.05 * random_numbers.standard_normal((4000, 16))
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, v array<double>")
    measured, enough = [], hash_forest._enough
    monkeypatch.setattr(hash_forest, "_enough", lambda *given: measured.append(enough(*given)) or measured[-1])
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(rows, "vec_id", "v", F.col("vec_id") % 40 == 0).collect()}
    near = {(q, int(i)) for q in range(0, 4000, 40) for i in np.argsort(((points - points[q]) ** 2).sum(1))[1:11]}
    assert len(found & near) >= 0.9 * len(near)
    assert measured[0] < 0.05 * 4000 * hash_forest.TREES


def test_neighbours_are_found_beyond_the_stretch_of_a_task(spark, monkeypatch):
    points = np.random.default_rng(2).standard_normal((2000, 16))
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, v array<double>")
    monkeypatch.setattr(hash_forest, "STRETCH", 16)
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(rows, "vec_id", "v", F.col("vec_id") % 50 == 0).collect()}
    near = {(q, int(i)) for q in range(0, 2000, 50) for i in np.argsort(((points - points[q]) ** 2).sum(1))[1:11]}
    recall = len(found & near) / len(near)
    print("recall", recall)
    assert recall >= 0.9
    monkeypatch.setattr(hash_forest, "STRETCH", 1 << 16)
    assert found == {(r.query_id, r.vec_id) for r in nearest_neighbours(rows, "vec_id", "v", F.col("vec_id") % 50 == 0).collect()}


def test_licenses_are_found_in_their_own_block_only(spark, none):
    texts = {1: "Some text.\nLicensed under the Apache License, Version 2.0.\nMIT License", 2: "All rights\nreserved", 3: None, 4: "ALL RIGHTS RESERVED",
             5: "cc by cc by", 6: ""}
    rows = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    got = {r.doc_id: r for r in scan_licenses(rows, "doc_id", "text").collect()}
    assert (got[1].base_labels, got[1].notices, got[1].n_base, got[1].first_word, got[1].last_word) == (["apache", "mit"], ["apache-2.0"], 2, 5, 10)
    assert got[2].notices == [] and got[4].notices == ["all-rights-reserved"] and got[3].n_words == got[6].n_words == 0
    assert (got[5].n_base, got[5].first_word, got[5].last_word) == (2, 0, 2) and got[6].first_word is None
    assert scan_licenses(none, "doc_id", "text").count() == 0


def test_wrapped_notices_are_found(spark):
    texts = {
        1: "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:",
        2: "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files",
        3: "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file",
        4: "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        5: "Permission is hereby granted, free of charge." + " word" * 30 + " to any person obtaining a copy of this software"}
    rows = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.notices for r in scan_licenses(rows, "doc_id", "text").collect()}
    assert got == {1: ["bsd"], 2: ["mit-notice"], 3: ["mpl-2.0"], 4: ["mpl-2.0"], 5: []}


def test_fingerprints_follow_the_text(docs):
    spots = {r.doc_id: r.f for r in docs.select("doc_id", fingerprint(F.col("text")).alias("f")).collect()}
    assert spots[0] == spots[40] and spots[42] == spots[43] == [] and len(spots[46]) == 1
    pair = docs.where("doc_id = 0").select(fingerprint(F.col("text")).alias("a")).crossJoin(
        docs.where("doc_id IN (20, 40, 41, 43)").select("doc_id", fingerprint(F.col("text")).alias("b")))
    near = {r.doc_id: r.n for r in pair.select("doc_id", likeness(F.col("a"), F.col("b")).alias("n")).collect()}
    assert near[40] == 1 and 0.7 < near[41] < 1 and near[20] < 0.1 and near[43] == 0


def test_pipeline_runs_on_odd_documents(spark, docs, none, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs.select("doc_id", "text", "lang", "source").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    out = pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "lang", "source", "token_ids"]
    assert not {r.doc_id for r in out.collect()} & {40, 41, 42, 43, 44, 45, 48}
    kept = docs.select("doc_id", "text", "lang", "source").where("false")
    for _, stage in pipeline.STAGES:
        kept = stage(spark, kept, "")
    assert kept.count() == 0


def test_pipeline_keeps_one_of_repeated_and_nameless_copies(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    text = sentence(ENGLISH, 80, 1)
    rows = spark.createDataFrame([(7, text), (7, text), (None, text), (None, text + " end"), (3, "other words here"), (None, None)], "doc_id long, text string")
    rows = rows.selectExpr("doc_id", "text", "'en' AS lang", "'s' AS source")
    kept = pipeline.keep_one_of_each_class(spark, rows, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (3, "other words here"), (7, text)]
