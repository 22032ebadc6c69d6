"""Joins of the large fact against the movie dimension.

The catalog is small and of fixed size, while the fact grows with every
prompt and one title may hold a large share of it. A shuffle join on
``sk_movie`` would send all rows of that title to one task, so the dimension
side is broadcast once its row count has been checked against a bound. Past
the bound, the join falls back to a salted shuffle join that spreads every
key over ``salt_buckets`` tasks and replicates the dimension rows to match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is sent whole to every executor.
BROADCAST_ROW_LIMIT = 2_000_000
# Buckets a hot key is spread over when the dimension is too big to broadcast.
SALT_BUCKETS = 64
SALT_COL = "_salt"


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str],
    how: str = "inner",
    *,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``fact`` to a dimension-sized ``dim`` without skewing on hot keys.

    ``how`` is ``'inner'`` or ``'left'`` (fact rows kept). Both ways keep the
    exact multiplicity of an equi-join: every fact row meets every dimension
    row of its key once.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if dim.count() <= max_broadcast_rows:
        return fact.join(F.broadcast(dim), keys, how)
    # The salt is a hash of the whole row, not a random number, so a task
    # re-run after a lost executor sends every row to the same bucket again.
    salted_fact = fact.withColumn(SALT_COL, F.pmod(F.xxhash64(*fact.columns), F.lit(salt_buckets)).cast("int"))
    salted_dim = dim.withColumn(SALT_COL, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_fact.join(salted_dim, keys + [SALT_COL], how).drop(SALT_COL)
