"""Scores toxicity with a chain of linear classifiers.

Categories are predicted in order. Each model sees which words and word
beginnings a text holds, the latter also by whether they recur, and the
probabilities of the categories before it. While fitting, those come from
models that did not see the text (out-of-fold), so a later model learns how far
to trust them. Only terms that clearly go with a category get a weight in it.
Weights are a sorted array, looked up for whole batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.samples import labelled_texts, logistic
from cinemetric.llm.text import ALNUM, LOWER, Fingerprints, byte_column, cuts, find_words, pieces

FOLDS = 3
#: Sampled texts that must hold a term, and standard deviations from chance, for it to get a weight.
TERM_TEXTS = 5
CLEAR = 4.0
#: Bytes of a word's beginning, and how often it may have to recur.
STEM_BYTES = 5
RECURS = 3


class Link(NamedTuple):
    """One category's model: weights of the words, of earlier categories, and the constant."""

    words: np.ndarray
    earlier: np.ndarray
    constant: float


class Chain(NamedTuple):
    categories: list[str]
    terms: np.ndarray
    links: list[Link]
    #: The probability of the last category that parts sampled texts best.
    threshold: float


def _present(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words of each text, and its word beginnings by how often they recur: row and fingerprint."""
    data, offsets = byte_column(texts)
    data = LOWER[data]
    words = find_words(data, offsets, ALNUM)
    prints = Fingerprints(data)
    row = np.repeat(np.arange(len(offsets) - 1), words.counts)
    stem = words.end - words.start >= STEM_BYTES
    terms = np.concatenate([prints(words.start, words.end), ~prints(words.start[stem], words.start[stem] + STEM_BYTES)])
    row, stem = np.concatenate([row, row[stem]]), np.repeat([False, True], [len(row), stem.sum()])
    order = np.lexsort((terms, row))
    row, terms, stem = row[order], terms[order], stem[order]
    first = np.flatnonzero(np.append(True, (np.diff(row) > 0) | (terms[1:] != terms[:-1]))[: len(row)])
    number = np.where(stem[first], np.minimum(np.diff(np.append(first, len(row))), RECURS), 1)
    level = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    return np.repeat(row[first], number), np.repeat(terms[first], number) + level.astype(np.uint64)


def _apply(link: Link, row: np.ndarray, column: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    return logistic(np.bincount(row, link.words[column], minlength=len(earlier)) + earlier @ link.earlier + link.constant)


def _fit(row: np.ndarray, column: np.ndarray, n_terms: int, earlier: np.ndarray, y: np.ndarray, rounds: int = 120, penalty: float = 1e-4) -> Link:
    """Logistic regression by gradient steps that adapt to each weight."""
    n, share = len(y), y.mean() if len(y) else 0.0
    number = np.bincount(column, minlength=n_terms)
    chance = np.sqrt(number * share * (1 - share)) + 1e-9
    clear = np.abs(np.bincount(column, y[row], minlength=n_terms) - number * share) > CLEAR * chance
    row, column = row[clear[column]], column[clear[column]]
    weights, squares = np.zeros(n_terms + earlier.shape[1] + 1), np.full(n_terms + earlier.shape[1] + 1, 1e-8)
    for _ in range(rounds):
        link = Link(weights[:n_terms], weights[n_terms:-1], weights[-1])
        error = (_apply(link, row, column, earlier) - y) / max(n, 1)
        slope = np.concatenate([np.bincount(column, error[row], minlength=n_terms), earlier.T @ error, [error.sum()]])
        slope[:-1] += penalty * weights[:-1]
        squares += slope**2
        weights = weights - 0.3 * slope / np.sqrt(squares)
    return Link(weights[:n_terms], weights[n_terms:-1], weights[-1])


def fit(docs: DataFrame, labels: DataFrame, categories: list[str]) -> Chain:
    """Fits the chain, in the order of `categories`, on a bounded sample of labelled texts."""
    sample = labelled_texts(docs, labels, categories)
    texts = pa.array(sample.pop("text"), pa.string())
    parts = [(rows.start, *_present(texts[rows])) for rows in cuts(texts, 1 << 19)]
    row = np.concatenate([np.zeros(0, np.int64), *(low + own for low, own, _ in parts)])
    found = np.concatenate([np.zeros(0, np.uint64), *(terms for *_, terms in parts)])
    del texts, parts
    terms, number = np.unique(found, return_counts=True)
    terms = terms[number >= TERM_TEXTS]
    at = np.minimum(np.searchsorted(terms, found), max(0, len(terms) - 1))
    known = terms[at] == found if len(terms) else np.zeros(len(found), bool)
    row, column = row[known], at[known]
    n, earlier, links = len(sample), np.zeros((len(sample), 0)), []
    fold = np.arange(n) % FOLDS
    for category in categories:
        y = sample[category].to_numpy(float)
        links.append(_fit(row, column, len(terms), earlier, y))
        guess = np.zeros(n)
        for k in range(FOLDS):
            others = np.flatnonzero(fold != k)
            place = np.full(n, -1)
            place[others] = np.arange(len(others))
            use = place[row] >= 0
            guess[fold == k] = _apply(_fit(place[row[use]], column[use], len(terms), earlier[others], y[others]), row, column, earlier)[fold == k]
        earlier = np.column_stack([earlier, guess])
    levels = np.arange(0.05, 0.96, 0.05)
    right = np.array([((guess >= c) == y).sum() for c in levels])
    return Chain(categories, terms, links, float(np.median(levels[right == right.max()])))


def score(docs: DataFrame, chain: Chain, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of docs: key and a probability per category, from whole texts; null counts as empty."""
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            row, found = _present(batch["text"])
            at = np.minimum(np.searchsorted(chain.terms, found), max(0, len(chain.terms) - 1))
            known = chain.terms[at] == found if len(chain.terms) else np.zeros(len(found), bool)
            earlier = np.zeros((batch.num_rows, 0))
            for link in chain.links:
                earlier = np.column_stack([earlier, _apply(link, row[known], at[known], earlier)])
            yield pa.RecordBatch.from_pydict({"key": batch["key"]} | {f"c{i}": earlier[:, i] for i in range(len(chain.links))})

    kind = docs.schema["key"].dataType.simpleString()
    scored = docs.mapInArrow(run, ", ".join([f"key {kind}", *(f"c{i} double" for i in range(len(chain.links)))]))
    return scored.select(F.col("key").alias(key), *(F.col(f"c{i}").alias(c) for i, c in enumerate(chain.categories)))


def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each document is junk and, given that, toxic, and the verdict."""
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), F.col("toxic").alias("toxicity"))
    chain = fit(docs, labels, ["junk", "toxicity"])
    return score(docs, chain).select("doc_id", "junk", "toxicity", (F.col("toxicity") >= chain.threshold).alias("toxic"))
