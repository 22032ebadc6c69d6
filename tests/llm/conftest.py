"""Small documents with odd rows, all made up for the tests."""

from __future__ import annotations

import random

import pytest

KIND = "doc_id long, text string, lang string, source string, name string, row string, size string"


def made_texts() -> list[tuple[int, str | None]]:
    """Unique, copied, slightly changed, shared, empty, null, blank, repetitive and very long texts."""
    dice = random.Random(5)
    words = lambda n: [f"w{dice.randrange(4000)}é" for _ in range(n)]
    base, shared = words(300), words(70)
    near = [*base]
    near[150] = "changed"
    texts = [" ".join(words(dice.randrange(1, 200))) for _ in range(20)]
    texts += [" ".join(base), " ".join(base), " ".join(near), " ".join(words(40) + shared + words(30)), " ".join(shared + words(60))]
    texts += [None, "", " \n\t ", "one", "the " * 500, "Line one\nLine one\n\nx " * 30, " ".join(words(20_000)), "Released under the MIT License."]
    return [*enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark):
    """The made texts, with null sources and extra columns whose names the library uses itself."""
    return spark.createDataFrame([(i, t, None, None if i % 5 == 0 else f"s{i % 3}", "x", None, "y") for i, t in made_texts()], KIND)


@pytest.fixture(scope="session")
def texts() -> dict[int, str]:
    return {i: t or "" for i, t in made_texts()}


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(i, None if i == 3 else int(i < 27), int(i % 7 == 0)) for i in range(33)], "doc_id long, quality int, toxic int")
