"""Each operation against a plain version on made-up rows, and on an empty table."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinemetric.llm import compression_quality, license_scan, mixing, near_dedup, phrase_index, quality_rules, suffix_dedup, token_files, toxicity, word_graph_dedup
from cinemetric.llm.jobs import tokenizer_file
from cinemetric.session import run_dir

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
sha = lambda b: hashlib.sha256(b).hexdigest()
by_id = lambda table: {r.doc_id: r for r in table.collect()}


def cover(flags: list[bool], length: int, n: int) -> list[bool]:
    out = [False] * n
    for p in (p for p, f in enumerate(flags) if f):
        out[p : p + length] = [True] * length
    return out


def test_repeated_bytes(docs, texts, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 20_000)
    data = {i: t.encode() for i, t in texts.items()}
    seen = collections.Counter(b[p : p + 200] for b in data.values() for p in range(len(b) - 199))
    got = by_id(suffix_dedup.repeated_bytes_report(docs))
    assert len(got) == len(texts)
    for i, b in data.items():
        gone = cover([seen[b[p : p + 200]] > 1 for p in range(len(b) - 199)], 200, len(b))
        assert (got[i].n_bytes, got[i].n_removed, got[i].kept_sha256) == (len(b), sum(gone), sha(bytes(x for x, g in zip(b, gone, strict=True) if not g)))


@pytest.mark.parametrize("twice", [False, True])
def test_earlier_passages(docs, texts, twice):
    words = {i: SPACED.findall(t) for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][p : p + 50]), i)
    rows = word_graph_dedup.earlier_passages_report(docs.union(docs) if twice else docs).collect()
    assert len(rows) == len(texts) * (1 + twice)
    for r in rows:
        w = words[r.doc_id]
        gone = cover([first[tuple(w[p : p + 50])] < r.doc_id for p in range(len(w) - 49)], 50, len(w))
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(w), sum(gone), sha(" ".join(x for x, g in zip(w, gone, strict=True) if not g).encode()))


def test_passages_stand_where_their_source_has_them(docs, texts):
    words = {i: SPACED.findall(t) for i, t in texts.items()}
    spans = [(r.doc_id, s) for r in word_graph_dedup.earlier_passages(docs.select("doc_id", "text")).collect() for s in r.spans or []]
    assert spans
    for key, s in spans:
        n = s.upto - s.start + 50
        assert s.source < key and words[key][s.start : s.start + n] == words[s.source][s.source_start : s.source_start + n]


def test_benchmark_overlap(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(phrase_index, "PART_WINDOWS", 15)
    long = SPACED.findall(texts[20])
    swapped = long[40:44] + ["added"] + long[44:49]
    items = spark.createDataFrame([(1, " ".join(long[10:30])), (2, "ONE"), (3, None), (4, "?!"), (5, " ".join(swapped))], "item_id long, text string")
    got = by_id(phrase_index.benchmark_overlap(docs, items))
    assert (got[20].n_hit, got[20].n_items, got[20].items_sha256, got[20].contaminated) == (20, 1, sha(b"1"), True)
    assert got[28].items_sha256 == sha(b"2") and got[28].n_hit == 1 and not got[25].contaminated
    assert all(r.n_words == len(ALNUM.findall(texts[i].lower())) for i, r in got.items())


def test_all_parts_of_a_benchmark_are_searched_in_one_step(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "PART_WINDOWS", 2)
    one = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(i, word) for i, word in enumerate("abcdxf")], "item_id long, text string")
    found = phrase_index.search(phrase_index.build_index(one), items)
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 2
    assert found.first()["items"] == ["0", "1", "2", "3", "5"]


def test_proximity_finds_a_phrase_with_a_word_left_out(spark):
    one = spark.createDataFrame([(1, "a b c d e x f g h i j k")], "doc_id long, text string")
    item = spark.createDataFrame([(7, "a b c d e f g h i j")], "item_id long, text string")
    found = phrase_index.search(phrase_index.build_index(one), item).first()
    assert (found.n_hit, found.items, found.near_items) == (0, [], ["7"])


def test_licenses(spark, docs, texts):
    got = by_id(license_scan.license_labels(docs))
    assert len(got) == len(texts) and (got[32].labels, got[32].n_base, got[32].first_word) == ("mit", 1, 1)
    assert got[25].labels == "" and got[25].first_word is None
    notice = next(n for n, label in license_scan.NOTICES.items() if label == "bsd").split()
    changed = spark.createDataFrame([(1, " ".join(["so", *notice[:12], "really", *notice[12:]]))], "doc_id long, text string")
    found = license_scan.license_labels(changed).first()
    assert (found.base_labels, found.labels) == ("", "bsd") and 0.8 <= found.score < 1


def test_licenses_are_told_apart_by_single_words(spark):
    """Notices as authors write them; the texts around them are made up."""
    work = "So it goes. This work is licensed under {} Creative Commons Attribution{} 4.0 International License. It is not long."
    program = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License"
    cases = [(work.format("a", kind), label) for kind, label in {"": "cc-by", "-ShareAlike": "cc-by-sa", "-NonCommercial": "", "-NoDerivatives": "", "-NonCommercial-ShareAlike": ""}.items()]
    cases += [(work.format("the", ""), "cc-by"), (work.format("a", "").replace("is licensed", "is not licensed"), ""), (program.format(""), "gpl"), (program.format("Affero "), "")]
    got = by_id(license_scan.license_labels(spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")))
    assert [(text, got[i].labels) for i, (text, _) in enumerate(cases)] == cases


def test_mix(docs, texts):
    mixed = mixing.mix(docs.drop("size"))
    assert {"name", "row", "lang"} <= {*mixed.columns} and mixed.count() == len(texts)
    rows = mixing.mixed_sizes(docs).collect()
    assert {*rows} == {*mixing.mixed_sizes(docs).collect()}
    sources = collections.defaultdict(list)
    for r in rows:
        assert r["size"] == len(SPACED.findall(texts[r.doc_id])) and r.taken <= 3 * r["size"]
        sources[r.source_size, r.target].append(r)
    assert sum(target for _, target in sources) == pytest.approx(sum(r["size"] for r in rows))
    for (_, target), own in sources.items():  # whole documents can't come closer in general
        assert abs(sum(r.taken for r in own) - target) <= max(r["size"] for r in own) / 2


def test_mix_passes_over_documents_that_do_not_fit(spark):
    """Sources of 200 short texts and one that is longer than what the target lacks."""
    sizes = [(s, 20_000 if i == 0 else 50 + i % 90) for s in range(12) for i in range(201)]
    docs = spark.createDataFrame([(i, "w " * n, f"s{s:02}") for i, (s, n) in enumerate(sizes)], "doc_id long, text string, source string")
    sources = mixing.mixed_sizes(docs).join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert len(sources) == 12 and all(abs(r.taken - r.target) <= 70 for r in sources), sources


def test_mix_draws_documents_by_their_own_odds(spark):
    """One source gives half its words; by equal odds, long and short texts would be taken about as often."""
    size = lambda i: 160 if i % 2 else 10
    docs = spark.createDataFrame([(i, "w " * size(i), "a") for i in range(4000)] + [(9000 + i, "w " * 170, "b") for i in range(2000)], "doc_id long, text string, source string")
    taken = {r.doc_id: r.copies for r in mixing.mix(docs, weights=(1, 3)).where("source = 'a'").collect()}
    share = lambda odd: sum(n for i, n in taken.items() if i % 2 == odd) / 2000
    assert {*taken.values()} == {0, 1}
    # Pulls are sqrt(160/85) and 1/3 or so: the odds of long texts are four times those of short ones.
    odds = [share(odd) / (1 - share(odd)) for odd in (0, 1)]
    assert odds[1] / odds[0] == pytest.approx(4, rel=0.25), odds


def test_near_copies_of_many_variants(spark):
    """Made-up variants of three texts, many of them just above or below the limit."""
    dice = random.Random(11)
    texts = []
    for _ in range(3):
        base = [f"v{dice.randrange(9000)}" for _ in range(150)]
        for _ in range(80):
            variant = [*base]
            for at in dice.sample(range(150), dice.randrange(9)):
                variant[at] = f"z{dice.randrange(9000)}"
            texts.append(" ".join(variant))
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in map(str.split, texts)]
    group = [*range(len(texts))]
    for a, b in itertools.combinations(range(len(texts)), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = near_dedup.near_copies(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.component_id, group[r.doc_id]) for r in found if r.component_id != group[r.doc_id]} == {}


def test_near_copies(docs, texts):
    got = by_id(near_dedup.near_copies(docs))
    assert len(got) == len(texts)
    assert {i: r.component_id for i, r in got.items() if not r.kept} == {21: 20, 22: 20}
    assert got[25].n_shingles == got[26].n_shingles == got[27].n_shingles == 0 and got[28].n_shingles == 1


def test_pairs_at_the_limit_are_found(spark):
    """3,000 lone pairs that share exactly 80 % of their five-word runs."""
    words = lambda i, kind, n: [f"{kind}{i}x{k}" for k in range(n)]
    pairs = [(2 * i + k, " ".join(words(i, "a", 84) + words(i, end, 10))) for i in range(3000) for k, end in enumerate("bc")]
    found = near_dedup.near_duplicates(spark.createDataFrame(pairs, "doc_id long, text string"), 5, 80)
    assert found.where("doc_id % 2 = 1 and doc_id = component_id").count() <= 4
    for percent in range(1, 101):
        keys, hashes = near_dedup.key_shape(percent)
        assert 1 - (1 - (1 - (percent / 100) ** hashes) ** keys) ** 2 <= 1 / 3000 + 1e-12


def test_long_chains_become_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(12)] + [(20, 21)], "a long, b long")
    assert {r.node: r.group for r in near_dedup.components(links).collect()} == {i: 0 for i in range(13)} | {20: 20, 21: 20}


def test_near_copies_need_few_links(spark):
    """Entry i holds the nodes from i on, so node n has n centres."""
    tables = spark.createDataFrame([(i, node) for i in range(40) for node in range(i, 41)], "entry long, node long")
    links = near_dedup._stars(tables)
    assert links.count() == 40
    assert {r.group for r in near_dedup.components(links).collect()} == {0}


def test_groups_stay_out_of_the_driver(spark, monkeypatch):
    plans = []
    saved = near_dedup.saved
    monkeypatch.setattr(near_dedup, "saved", lambda t: (plans.append(t._jdf.queryExecution().executedPlan().toString()), saved(t))[1])
    near_dedup.components(spark.createDataFrame([(i, i + 1) for i in range(12)], "a long, b long")).collect()
    assert any("SortMergeJoin" in p for p in plans) and not any("BroadcastExchange" in p for p in plans)


def test_tokens_make_a_round_trip(spark, docs, texts):
    got = by_id(token_files.token_digest(docs, run_dir(spark, "test-tokens"), tokenizer_file()))
    plain, start = Tokenizer.from_file(tokenizer_file()), 0
    for i, t in sorted(texts.items()):
        ids = np.array(plain.encode(t, add_special_tokens=False).ids + [2], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_rules(docs, labels, texts):
    got = by_id(quality_rules.rule_verdicts(docs, labels))
    assert len(got) == len(texts) and not got[25].kept and got[29].base_failed and got[0].word_chars == sum(map(len, SPACED.findall(texts[0])))
    assert got[30].n_dup_lines == sum(line in texts[30].split("\n")[:i] for i, line in enumerate(texts[30].split("\n")) if line.strip())


def test_trees_never_rise_with_a_falling_statistic():
    dice = np.random.default_rng(3)
    x = dice.random((3000, 2))
    trees = quality_rules.fit_trees(x, (x[:, 1] + np.sin(9 * x[:, 0]) > 0.5).astype(float), np.array([True, False]))
    for other in (0.2, 0.7):
        line = quality_rules.predict(trees, np.column_stack([np.linspace(0, 1, 200), np.full(200, other)]))
        assert (np.diff(line) <= 1e-12).all()


def test_classifiers_on_held_out_rows(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
    documents, known = read("documents").select("doc_id", "text"), read("labels")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    good = compression_quality.quality_scores(documents, known).where("held_out").join(known, "doc_id")
    assert good.where("predicted = quality").count() > 0.93 * good.count()
    chain = toxicity.fit(documents, known.where(~held), ["toxic"])
    scored = toxicity.score(documents, chain).withColumnRenamed("toxic", "p").join(known.where(held), "doc_id")
    assert scored.where((F.col("p") >= chain.threshold).cast("int") == F.col("toxic")).count() > 0.97 * scored.count()


def test_empty_tables(spark, docs, labels):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    results = [suffix_dedup.repeated_bytes_report(none), word_graph_dedup.earlier_passages_report(none), phrase_index.benchmark_overlap(none, benchmark), phrase_index.benchmark_overlap(none, benchmark.limit(0)), license_scan.license_labels(none), mixing.mixed_sizes(none), near_dedup.near_copies(none), token_files.token_digest(none, run_dir(spark, "no-tokens"), tokenizer_file()), quality_rules.rule_verdicts(none, labels), compression_quality.quality_scores(none, labels), toxicity.toxic_documents(none, labels)]
    assert [r.count() for r in results] == [0] * len(results)
