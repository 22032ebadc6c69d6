"""Groups movies into communities by the links between similar movies.

Modularity compares the links inside communities with those that chance alone
would put there. Movies start as communities of their own and move, round by
round, to the neighbouring community that raises modularity most. Only a part
of them moves in a round, so that neighbours don't swap places for ever. Labels
travel along links, so movies without a chain of links between them never meet.

A round joins and counts links, so a movie with very many links is counted in
parts, and the work of a round grows with the links alone.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.session import saved

#: One in so many movies may move in a round.
TURNS = 2
#: Rounds without a gain of at least LEAST_GAIN after which the best grouping so far stands.
PATIENCE, LEAST_GAIN = 4, 1e-4
#: Movies up to which every task gets the whole grouping; a larger one is joined by a shuffle.
SENT_WHOLE = 500_000


def undirected(similar: DataFrame, a: str, b: str) -> DataFrame:
    """Both directions of every link, once each, as columns node and other."""
    one = similar.select(F.col(a).alias("node"), F.col(b).alias("other")).where("node != other")
    return one.union(one.select("other", "node")).distinct()


def modularity(ends: DataFrame, labels: DataFrame) -> float:
    """Modularity of the grouping (node, community); ends has both directions of every link."""
    named = ends.join(labels, "node").join(labels.toDF("other", "near"), "other")
    by = named.groupBy("community").agg(F.count(F.lit(1)).alias("ends"), F.count_if(F.col("community") == F.col("near")).alias("inside"))
    row = by.agg(F.sum("ends").cast("double").alias("n"), F.sum("inside").alias("inside"), F.sum(F.col("ends").cast("double") ** 2).alias("squares")).first()
    return row.inside / row.n - row.squares / row.n**2 if row.n else 0.0


def communities(ends: DataFrame) -> DataFrame:
    """The grouping (node, community) that moves found best; the same links always give the same one.

    ends has both directions of every link as node and other. A community's
    label is one of its first members' numbers, which are hashes of node.

    A round also counts what modularity needs of the grouping that it starts
    from, so each round reads the links once.
    """
    ends = saved(ends, "links")
    placed = best = saved(ends.groupBy("node").agg(F.count(F.lit(1)).alias("degree")).withColumn("community", F.xxhash64("node")), "communities")
    n_ends, top, idle, turn = ends.count(), -math.inf, 0, 0
    sent = F.broadcast if placed.count() <= SENT_WHOLE else lambda rows: rows
    while idle < PATIENCE and n_ends:
        weight = placed.groupBy(F.col("community").alias("near")).agg(F.sum("degree").alias("weight"))
        others = placed.select(F.col("node").alias("other"), F.col("community").alias("near"))
        near = ends.join(sent(others), "other").groupBy("node", "near").agg(F.count(F.lit(1)).alias("links"))
        own = placed.select("node", F.col("community").alias("near"), F.lit(0).cast("long").alias("links"))
        options = (near.unionByName(own).groupBy("node", "near").agg(F.sum("links").alias("links"))
                   .join(sent(placed), "node").join(sent(weight), "near"))
        stays = F.col("near") == F.col("community")
        gain = F.col("links") - F.col("degree") * (F.col("weight") - F.when(stays, F.col("degree")).otherwise(0)) / float(n_ends)
        # Of equal gains, staying comes first, then the smaller label.
        order = F.struct(gain.alias("gain"), stays.alias("stays"), (-F.col("near")).alias("label"))
        chosen = options.groupBy("node", "community", "degree").agg(
            F.max_by("near", order).alias("chosen"), F.max(F.when(stays, F.col("links"))).alias("inside"), F.max(F.when(stays, F.col("weight"))).alias("weight"))
        moves = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(TURNS)) == 0
        moved = saved(chosen.withColumn("next", F.when(moves, F.col("chosen")).otherwise(F.col("community"))), "communities")
        # A community's weight, summed over its link ends, is its weight squared.
        inside, squares = moved.agg(F.sum("inside"), F.sum(F.col("degree") * F.col("weight"))).first()
        found = inside / n_ends - squares / n_ends**2
        idle = 0 if found > top + LEAST_GAIN else idle + 1
        if found > top:
            best, top = placed, found
        placed = moved.select("node", "degree", F.col("next").alias("community"))
        turn += 1
    return best.select("node", "community")


def taste_communities(similar: DataFrame) -> DataFrame:
    """Each movie of the network with its community and the number of movies in it.

    similar has sk_movie and neighbor_sk_movie, as `item_item_similarity` returns them.
    """
    # Both directions of a link are read from one result of the search.
    links = saved(similar.select("sk_movie", "neighbor_sk_movie"), "similar_movies")
    labels = communities(undirected(links, "sk_movie", "neighbor_sk_movie"))
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("movies"))
    return labels.join(sizes, "community").select(F.col("node").alias("sk_movie"), "community", "movies")
