"""Periodic runs, vector clusters, packing and the batch encoder against plain versions, on made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cinemetric.llm import encoding, lexical_packing, periodic_runs, vector_clusters
from cinemetric.llm.jobs import tokenizer_file

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def plain_runs(words: list, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Start, length and period of each run, by trying all periods in turn."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at - start + period >= max(min_length, min_repeats * period):
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted(((*where, period) for where, period in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("min_length", "min_repeats"), [(24, 3), (6, 2), (1, 2), (10, 4)])
def test_runs_in_repetitive_sequences(min_length, min_repeats):
    dice = random.Random(min_length)
    documents = [[], [1], [1] * 300]
    for _ in range(150):
        words = []
        for _ in range(dice.randrange(12)):
            block = [dice.randrange(dice.choice([1, 2, 3, 50])) + 1 for _ in range(dice.randrange(1, 40))]
            words += (block * dice.randrange(1, 9))[: -dice.randrange(1, len(block) + 1)]
        documents += [words, words] if dice.random() < 0.1 else [words]
    first = np.cumsum([0, *map(len, documents)])
    found = periodic_runs.find_runs(np.array(sum(documents, [])), first, min_length, min_repeats)
    want = [(i, *run) for i, words in enumerate(documents) for run in plain_runs(words, min_length, min_repeats)]
    assert [*zip(*(x.tolist() for x in found), strict=True)] == want and len(want) > 100


def test_runs_report(spark, docs, texts):
    looped = {100: "start " + "a b c " * 20 + "end", 101: "x " * 24 + "y " * 24, 102: "x " * 23}
    rows = docs.select("doc_id", "text", "lang", "size").union(spark.createDataFrame([(i, t, "x", "y") for i, t in looped.items()], "doc_id long, text string, lang string, size string"))
    found = periodic_runs.runs_report(rows.union(rows)).collect()
    assert len(found) == 2 * len(texts | looped)
    for r in found:
        words = SPACED.findall((texts | looped)[r.doc_id])
        runs = plain_runs(words, 24, 3)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        top = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2])) if runs else (None, None, None)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *top)
        assert r.exponent_milli == (1000 * top[1] // top[2] if runs else None)
        assert r.runs_sha256 == sha("".join(f"{s},{n},{p}\n" for s, n, p in runs))
        assert r.collapsed_sha256 == sha(" ".join(w for at, w in enumerate(words) if at not in gone))
    assert {r.doc_id: r.n_runs for r in found if r.doc_id > 99} == {100: 1, 101: 2, 102: 0}


def plain_clusters(vectors: dict[int, list[int]], clusters: int, rounds: int) -> list[tuple]:
    keys = sorted(vectors, key=lambda k: sha(f"3:{k}"))
    centres = [vectors[k] for k in keys[:clusters]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    nearest = lambda v: min((far(v, c), i) for i, c in enumerate(centres))[::-1]
    for _ in range(rounds):
        own = collections.defaultdict(list)
        for v in vectors.values():
            own[nearest(v)[0]].append(v)
        centres = [[sum(x) // len(own[i]) for x in zip(*own[i], strict=True)] if own[i] else c for i, c in enumerate(centres)]
    return sorted((k, *nearest(v), centres[nearest(v)[0]]) for k, v in vectors.items())


def test_vector_clusters(spark):
    dice = random.Random(2)
    made = {i: [dice.gauss(i % 5, 0.7) for _ in range(64)] for i in range(90)}
    made |= {i: made[i % 7] for i in range(90, 110)} | {110: [-3000.5] * 64, 111: [0.0] * 64}
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [math.nan] + [1.0] * 63, [math.inf] + [1.0] * 63]
    rows = [(k, v, "x", 1) for k, v in [*made.items(), *enumerate(odd, 200)]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string, norm int")
    found = vector_clusters.centroid_clusters(table).collect()
    want = plain_clusters({k: [math.floor(1024 * x) for x in v] for k, v in made.items()}, 8, 10)
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in found) == want
    assert {r.inertia for r in found} == {sum(w[2] for w in want)}
    assert all(r.cluster_inertia == sum(w[2] for w in want if w[1] == r.cluster) for r in found)
    assert vector_clusters.cluster_report(table.limit(0)).count() == 0
    few = vector_clusters.centroid_clusters(table.where("vec_id < 3")).collect()
    assert sorted((r.cluster, r.distance) for r in few) == [(0, 0), (1, 0), (2, 0)]
    with pytest.raises(ValueError, match="under 2"):
        vector_clusters.centroid_clusters(spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>"))


def test_bit_planes_keep_dot_products():
    values = np.random.default_rng(1).integers(-5000, 5000, (300, 64))
    planes = vector_clusters.pack(values, 14)
    assert (vector_clusters.unpack(planes) == values).all()
    assert (vector_clusters.dot(planes, planes[7]) == values @ values[7]).all()


def test_packed_windows_hold_each_token_once(spark, docs, texts):
    file = tokenizer_file("word_bpe_49k.json")
    rows = lexical_packing.pack_documents(docs, file, 2, 256).collect()
    plain, whole, filled = Tokenizer.from_file(file), collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        whole[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        filled[r.sequence_id].append((r.offset, len(r.ids)))
    assert {*whole} == {*texts}
    for i, parts in whole.items():
        ids = plain.encode(texts[i], add_special_tokens=False).ids + [2]
        assert sum((part for _, part, _ in sorted(parts)), []) == ids and {n for *_, n in parts} == {len(ids)}
    for parts in filled.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
    lengths = [sum(n for _, n in parts) for parts in filled.values()]
    assert all(n <= 256 and n & (n - 1) == 0 for n in lengths)
    assert sorted(rows, key=str) == sorted(lexical_packing.pack_documents(docs, file, 2, 256).collect(), key=str)
    assert lexical_packing.packing_report(docs.limit(0), file).count() == 0


def test_windows_join_documents_with_the_same_rare_words(spark):
    """Documents of 40 topics; most neighbours in a window should have the seed's topic."""
    dice = random.Random(8)
    known = sorted(t[:-4] for t in Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")).get_vocab() if re.fullmatch("[a-z]{6,}</w>", t))
    topics = [dice.sample(known, 30) for _ in range(40)]
    made = [(i, " ".join(dice.choice(topics[i % 40] if dice.random() < 0.3 else ["the", "of", "and", "to", "in"]) for _ in range(60))) for i in range(800)]
    rows = lexical_packing.pack_documents(spark.createDataFrame(made, "doc_id long, text string"), tokenizer_file("word_bpe_49k.json"), 2, 1024).collect()
    windows = collections.defaultdict(list)
    for r in rows:
        windows[r.sequence_id].append(r.doc_id % 40)
    common = [collections.Counter(w).most_common(1)[0][1] / len(w) for w in windows.values() if len(w) > 2]
    assert np.mean(common) > 0.6


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoder_agrees_with_the_tokenizer(name, texts, monkeypatch):
    monkeypatch.setattr(encoding, "MOST_IDS", 3000)
    dice = random.Random(4)
    parts = ["'s", "'", "'re", "'ll", "'lx", " ", "  ", "\n", "\t", "a", "é", "É", "²", "1", "22", "!", "'S", "st", "×", "ª", "İ", "—", "<|endoftext|>", "<|", "s", "ŉ", "½", "ve", "\r", "l", "e", "́", "字"]
    made = ["".join(dice.choice(parts) for _ in range(dice.randrange(12))) for _ in range(20_000)]
    encoder, plain = encoding.Encoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    for texts in ([*texts.values()], [None, "", *made], made[:50], []):
        ids, first = encoder(pa.array(texts, pa.string()))
        want = [x.ids for x in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)] == want
