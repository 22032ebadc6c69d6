"""Finds license notices by matching word triples to templates and voting on diagonals.

Every three consecutive words of every text are joined to the places where
templates hold them. A match votes for its diagonal, the place in the text
where the template would start. All votes on one diagonal are a word-for-word
copy. Neighbouring diagonals are merged, which bridges words added to or left
out of a notice, and a merged span is a candidate if its triples cover enough of
the template's words. Candidates are then verified: words that tell licenses
apart must be the same in the span and in the template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.llm.text import ALNUM, LOWER, Fingerprints, byte_column, find_words, lists, pieces

GRAM = 3
#: Diagonals this far apart belong to one copy, and the share of a notice's words that a copy must hold.
DRIFT = 3
COVERAGE = 0.8
#: Short phrases that name a license and count only word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening sentences of standard notices, found with small changes too.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
}
#: Words that turn a notice into that of another license, or into none.
TELLING = ("noncommercial", "commercial", "sharealike", "alike", "noderivatives", "noderivs", "derivatives", "derivative", "derivs", "affero", "lesser", "not")


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words, and where each text's begin."""
    data, offsets = byte_column(texts)
    data = LOWER[data]
    words = find_words(data, offsets, ALNUM)
    return Fingerprints(data)(words.start, words.end), words.first


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all word triples, and where each text's begin."""
    words, begin = _words(texts)
    prints = Fingerprints(words).windows(GRAM)
    number = np.maximum(np.diff(begin) - GRAM + 1, 0)
    first = np.concatenate([[0], np.cumsum(number)])
    at = np.arange(first[-1]) + np.repeat(begin[:-1] - first[:-1], number)
    return prints[at], first


def _telling(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words per text, and its telling words as place * len(TELLING) + number of the word."""
    words, begin = _words(texts)
    known, _ = _words(pa.array(TELLING))
    order = np.argsort(known)
    at = np.flatnonzero(np.isin(words, known))
    first = np.searchsorted(at, begin)
    place = at - np.repeat(begin[:-1], np.diff(first))
    return np.diff(begin).astype(np.int64), lists(place * len(TELLING) + order[np.searchsorted(known[order], words[at])], first, pa.int64())


def _map(docs: DataFrame, grams: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            if grams:
                prints, first = _grams(batch["text"])
                more = {"grams": lists(prints.view(np.int64), first, pa.int64())}
            else:
                more = dict(zip(("n_words", "telling"), _telling(batch["text"]), strict=True))
            yield pa.RecordBatch.from_pydict({"key": batch["key"], "version": batch["version"]} | more)

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"key {kind}, version bigint, {'grams array<bigint>' if grams else 'n_words bigint, telling array<bigint>'}")


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of docs: key, n_words and `found`, the matches with label, exact, start and share.

    Templates need three words at least. Null and empty texts have no words
    and no matches; rows with equal keys are scanned separately.
    """
    docs = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    templates = [*((t, x, True) for t, x in phrases.items()), *((t, x, False) for t, x in notices.items())]
    wordings = pa.array([t for t, _, _ in templates], pa.string())
    prints, first = _grams(wordings)
    number = np.diff(first).tolist()
    places = [(int(prints.view(np.int64)[first[i] + k]), i, k, number[i], label, exact) for i, (_, label, exact) in enumerate(templates) for k in range(number[i])]
    places = docs.sparkSession.createDataFrame(places, "gram bigint, template int, offset int, size int, label string, exact boolean")

    on = ["key", "version"]
    votes = _map(docs, True).select(*on, F.posexplode("grams").alias("at", "gram")).join(F.broadcast(places), "gram")
    copy = [*on, "template", "label", "exact", "size"]
    diagonals = votes.groupBy(*copy, (F.col("at") - F.col("offset")).alias("diagonal")).agg(F.collect_set("offset").alias("offsets"))
    along = Window.partitionBy(*on, "template").orderBy("diagonal")
    apart = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT, F.lit(True))
    # The copy reaches from where its first triple to where its last triple would have the template begin and end.
    start, end = F.min_by("diagonal", F.array_min("offsets")), F.max_by("diagonal", F.array_max("offsets")) + F.col("size") + GRAM - 1
    held = F.array_distinct(F.flatten(F.collect_list("offsets")))
    merged = diagonals.withColumn("copy", F.sum(apart.cast("int")).over(along)).groupBy(*copy, "copy").agg(start.alias("start"), end.alias("end"), held.alias("held"))
    share = F.size("held") / F.col("size")
    covered = F.size(F.array_distinct(F.flatten(F.transform("held", lambda x: F.sequence(x, x + GRAM - 1)))))
    likely = merged.where(F.when(F.col("exact"), share == 1).otherwise(covered / (F.col("size") + GRAM - 1) >= COVERAGE))
    spans = likely.groupBy(*on).agg(F.collect_list(F.struct("label", "exact", F.greatest("start", F.lit(0)).cast("long").alias("start"), share.alias("share"), "end", "template")).alias("spans"))

    n = len(TELLING)
    kinds = lambda places: F.array_sort(F.array_distinct(F.transform(places, lambda x: x % n)))
    own = F.array(*(F.array(*map(F.lit, sorted({x % n for x in places}))).cast("array<bigint>") for places in _telling(wordings)[1].to_pylist()))
    inside = lambda span: F.filter("telling", lambda x: (x >= span["start"] * n) & (x < span["end"] * n))
    sound = F.filter("spans", lambda x: x["exact"] | (kinds(inside(x)) == F.get(own, x["template"])))
    found = F.transform(sound, lambda x: F.struct(*(x[c].alias(c) for c in ("label", "exact", "start", "share"))))
    none = F.array().cast("array<struct<label:string,exact:boolean,start:bigint,share:double>>")
    return _map(docs, False).join(spans, on, "left").select(F.col("key").alias(key), "n_words", F.coalesce(found, none).alias("found"))


def license_labels(docs: DataFrame) -> DataFrame:
    """Licenses named in each document: exact phrases, their places, and labels with those of whole notices."""
    exact = F.filter("found", lambda x: x["exact"])
    starts = F.transform(exact, lambda x: x["start"])
    join = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")
    best = F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0))
    return scan(docs).select("doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), join(exact).alias("base_labels"), join(F.col("found")).alias("labels"), best.alias("score"))
