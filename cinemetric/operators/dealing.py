"""Deals rows to tasks by key, in parts whose number grows with the rows.

An aggregation whose groups are nearly as many as its rows gains nothing from
summing up before its shuffle: each task would hold the groups of all the rows it
reads, and a well compressed file has very many. Dealt by key first, a task meets
a bounded number of rows, and one that holds all of a key needs no further shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

#: Rows in a part, on average.
PART_ROWS = 100_000


def deal(rows: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    """The rows with all that share the keys in one part; ``n_rows`` is about their number.

    There are two parts at least, because a union may put inputs of a single
    part into one task.
    """
    return rows.repartition(max(2, math.ceil(n_rows / PART_ROWS)), *keys)
