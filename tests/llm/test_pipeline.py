"""The corpus pipeline's stages on made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

KIND = "text string, verdict string, doc_id long, source string, size int, copies string, whole string, n_hit int"


def sentence(dice: random.Random, n: int) -> str:
    return " ".join("".join(dice.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory) -> str:
    """A folder with labels and a benchmark item."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, int(i < 40), 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, sentence(random.Random(99), 12)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def made(spark):
    """Sound texts 0-39, with a copy (40), benchmark text (41), junk (42), null and empty texts, and a repeated row."""
    dice = random.Random(3)
    texts = {i: sentence(dice, 80) for i in range(40)}
    texts |= {40: texts[7] + " end", 41: sentence(dice, 30) + " " + sentence(random.Random(99), 12) + " " + sentence(dice, 30), 42: "# " * 50, 43: None, 44: ""}
    rows = [(t, f"v{i}", i, None if i % 5 == 0 else f"s{i % 2}", i, "c", None, 3) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3]], KIND)


def ids(table) -> list[int]:
    return sorted(r.doc_id for r in table.collect())


@pytest.mark.parametrize(("stage", "gone"), [("quality rules", {42, 43, 44}), ("near duplicates", {40}), ("benchmark text", {41})])
def test_filtering_stages_drop_only_what_they_should(spark, made, base, stage, gone):
    kept = dict(corpus_pipeline.STAGES)[stage](spark, made, base)
    assert kept.schema == made.schema
    assert ids(kept) == [i for i in ids(made) if i not in gone]
    assert {*kept.collect()} <= {*made.collect()}


def test_rows_without_an_id_stay(spark, made, base):
    nameless = made.limit(2).selectExpr(*(f"cast(null as long) as {c}" if c == "doc_id" else c for c in made.columns))
    for name in ("near duplicates", "benchmark text"):
        assert dict(corpus_pipeline.STAGES)[name](spark, nameless, base).count() == 2


def test_mix_repeats_whole_rows(spark, made, base):
    mixed = corpus_pipeline.mix_sources(spark, made, base)
    assert mixed.schema == made.schema and {*mixed.collect()} <= {*made.collect()}


def test_stages_pass_an_empty_table_on(spark, made, base):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, made.limit(0), base).count() == 0, name


def test_run_writes_what_the_stages_kept(spark, made, base):
    made.select("doc_id", "text", "source", "verdict").write.parquet(f"{base}/documents.parquet")
    written = corpus_pipeline.run(spark, base).collect()
    assert {r.doc_id for r in written} <= {*range(40)} and len(written) > 25
    assert sorted(r.start for r in written) == [sum(r.n_tokens for r in sorted(written, key=lambda r: r.start)[:i]) for i in range(len(written))]
