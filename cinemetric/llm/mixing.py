"""Mixes sources to target weights by Pareto order sampling.

A source's target over its size is the number of copies its documents should get
on average. The whole part is certain: every document is taken that often. The
rest p gives the source's inclusion odds p/(1-p). A document's own odds are these
times its pull, the root of its length over the source's average: a long text
holds more connected matter than short ones of as many words, so it is likelier
to get a further copy. Documents are ranked by random odds u/(1-u) over their
inclusion odds, where u comes from the document's key, so reruns agree. From the
lowest rank on, documents are taken as long as their words
fit in what the target still lacks. One that doesn't fit is passed over, and
shorter ones after it go on filling the gap. If the gap stays, the shortest
document left over is taken too, and taken ones go, from the highest rank on, as
long as they fit in what is then too much. This holds if it comes closer.

The points where documents stop fitting are found without sorting a source in
one task: ranks are cut into slices, slice totals are summed up, and only rows
of one slice are ordered.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cinemetric.llm.saving import saved
from cinemetric.llm.text import SPACED, byte_column, cuts, find_words
from cinemetric.operators.joins import join_dimension

#: Documents in one slice of ranks, on average.
SLICE_ROWS = 2_000
#: Bounds of a document's pull on its inclusion odds, so that no length makes it certain or hopeless.
LEAST_PULL, MOST_PULL = 0.25, 4.0


@F.arrow_udf(LongType())
def word_count(text: pa.Array) -> pa.Array:
    """Words between white space; 0 for null."""
    counts = [find_words(*byte_column(text[rows]), SPACED).counts for rows in cuts(text)]
    return pa.array(np.concatenate([*counts, np.zeros(0)]).astype(np.int64))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """Words to take from each source (columns source and size): source, source_size, target.

    Sources in code point order, null last, take the weights in turn. They
    share the total by weight; none gets over `most_copies` times its size, and
    what it can't take is shared by the others in the same way.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    capped = sources.withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * most_copies)
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    full = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(everything) - full) / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    levels = capped.withColumn("level", level).withColumn("room", F.col("most") / F.col("weight"))
    # The first source that isn't filled sets the words per unit of weight for itself and all after it.
    shared = F.min_by(F.when(F.col("level") <= F.col("room") * (1 + 1e-12), F.col("level")), F.when(F.col("level") <= F.col("room") * (1 + 1e-12), F.col("room"))).over(everything)
    return levels.withColumn("shared", shared).select("source", "source_size", F.least(F.col("most").cast("double"), F.coalesce(F.col("shared") * F.col("weight"), F.col("most").cast("double"))).alias("target"))


def _fitting(rows: DataFrame) -> DataFrame:
    """Adds taken: whether a row and all before it in its source fit in the gap together.

    rows: name, row, words, slice, rank and gap, which is the same for all rows of a source.
    """
    before = Window.partitionBy("name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("name", "slice").agg(F.sum("words").alias("sum"))
    passed = sums.select("name", "slice", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("passed"))
    upto = Window.partitionBy("name", "slice").orderBy("rank", "row").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(passed, ["name", "slice"]).withColumn("taken", F.col("passed") + F.sum("words").over(upto) <= F.col("gap")).drop("passed")


def _sample(ranked: DataFrame) -> DataFrame:
    """Rows (name, row and words) that fill each source's gap, taken by rank; ranked is as for _fitting."""
    parts, left = [], ranked.where("words <= gap")
    while True:
        step = saved(_fitting(left))
        parts.append(step.where("taken").select("name", "row", "words"))
        gaps = saved(step.groupBy("name").agg((F.first("gap") - F.sum(F.when(F.col("taken"), F.col("words")).otherwise(0))).alias("gap")))
        # Rows before the first that didn't fit are taken or too long, so the next step goes on after it.
        left = join_dimension(step.where("not taken and words > 0").drop("gap", "taken"), gaps, "name").where("words <= gap")
        if left.isEmpty():
            return reduce(DataFrame.union, parts)


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3, seed: int = 1) -> DataFrame:
    """Adds size, source_size, target and copies (how often the mix takes the row) to docs.

    docs: doc_id, text and source, and any other columns but these four. Rows
    without words take part with size 0, and equal rows share their fate. An
    empty table gives an empty table.
    """
    key = F.struct(F.col("doc_id").cast("string").alias("id"), F.xxhash64("text", "source").alias("version"))
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = saved(docs.select("source", name.alias("name"), key.alias("row"), word_count("text").alias("size")))
    averages = rows.groupBy("name").agg(F.avg("size").alias("average"))
    targets = source_targets(rows, weights, most_copies).select(name.alias("name"), "source_size", "target").join(averages, "name")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    whole = F.floor(copies + 1e-12)
    rest = F.greatest(copies - whole, F.lit(0.0))
    targets = saved(targets.withColumns({"whole": whole, "p": rest, "lacking": rest * F.col("source_size")}))

    slices = max(1, -(-rows.count() // SLICE_ROWS))
    place = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("row")), 11) + 0.5) / 2.0**53
    placed = rows.groupBy("name", "row").agg(F.first("size").alias("size"), F.count("*").alias("rows")).withColumn("u", place)
    odds = lambda x: x / (1 - x)
    pull = F.least(F.greatest(F.sqrt(F.col("size") / F.greatest("average", F.lit(1.0))), F.lit(LEAST_PULL)), F.lit(MOST_PULL))
    drawn = odds(F.col("u")) / pull
    # Within a source, ranks rise with `drawn`, which slices cut by the probability it stands for.
    ranks = {"rank": drawn / F.greatest(odds(F.col("p")), F.lit(1e-300)), "slice": F.floor(drawn / (1 + drawn) * slices), "words": F.col("size") * F.col("rows")}
    ranked = saved(join_dimension(placed, targets, "name").withColumns(ranks))
    sample = _sample(ranked.select("name", "row", "words", "slice", "rank", F.col("lacking").alias("gap")))
    ranked = saved(ranked.join(sample.select("name", "row", F.lit(True).alias("taken")), ["name", "row"], "left").withColumn("taken", F.coalesce("taken", F.lit(False))))

    # Sizes are whole words, so a gap of half a word can't shrink.
    gaps = ranked.groupBy("name").agg((F.first("lacking") - F.sum(F.when(F.col("taken"), F.col("words")).otherwise(0))).alias("gap")).where("gap > 0.5")
    gaps = saved(gaps)
    longer = join_dimension(ranked.where("not taken"), gaps, "name").where("words > gap").groupBy("name", "gap").agg(F.min(F.struct("words", "rank", "row")).alias("next"))
    over = saved(longer.select("name", "gap", F.col("next.row").alias("last"), (F.col("next.words") - F.col("gap")).alias("over")))
    surplus = join_dimension(ranked.where("taken"), over, "name").select("name", "row", "words", (-F.col("slice")).alias("slice"), (-F.col("rank")).alias("rank"), F.col("over").alias("gap"))
    dropped = _sample(surplus)
    closer = saved(over.join(dropped.groupBy("name").agg(F.sum("words").alias("less")), "name", "left").where(F.col("over") - F.coalesce("less", F.lit(0)) < F.col("gap")).select("name", "last"))
    changed = join_dimension(ranked, closer, "name", "left").join(dropped.select("name", "row", F.lit(True).alias("dropped")), ["name", "row"], "left")
    taken = F.when(F.col("last").isNull(), F.col("taken")).otherwise((F.col("row") == F.col("last")) | (F.col("taken") & F.col("dropped").isNull()))
    chosen = changed.select("name", "row", "size", "source_size", "target", (F.col("whole") + taken.cast("long")).alias("copies"))
    return docs.withColumns({"_mix_name": name, "_mix_row": key}).join(chosen.withColumnsRenamed({"name": "_mix_name", "row": "_mix_row"}), ["_mix_name", "_mix_row"]).drop("_mix_name", "_mix_row")


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """Size of each document, and how many of its words the mix takes."""
    mixed = mix(docs.select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
