"""Communities of similar movies: found where they are plain, the same each time, and never across gaps."""

from __future__ import annotations

from itertools import combinations

import pytest

from frames import counted

from cinemetric.operators import communities
from cinemetric.plans import jobs


def _modularity(pairs: set[frozenset], label: dict) -> float:
    inside = sum(label[a] == label[b] for a, b in map(tuple, pairs))
    ends = {}
    for pair in pairs:
        for node in pair:
            ends[label[node]] = ends.get(label[node], 0) + 1
    return inside / len(pairs) - sum((n / (2 * len(pairs))) ** 2 for n in ends.values())


def test_cliques_joined_by_single_links(spark):
    """Made-up links: five groups of six movies in a ring, and two movies apart from them."""
    groups = [[f"{g}{i}" for i in range(6)] for g in "abcde"]
    links = [pair for g in groups for pair in combinations(g, 2)] + [(groups[i - 1][0], groups[i][1]) for i in range(5)] + [("x", "y"), ("y", "x"), ("x", "y")]
    found = communities.taste_communities(spark.createDataFrame(links, "sk_movie string, neighbor_sk_movie string")).collect()
    label = {r.sk_movie: r.community for r in found}
    assert len(found) == 32 and all(len({label[m] for m in g}) == 1 for g in groups) and label["x"] == label["y"]
    assert len(set(label.values())) == 6 and {r.movies for r in found} == {2, 6}


def test_links_are_searched_once(spark):
    """Made-up links: both directions come from one search, however costly it is."""
    links, seen = counted(spark.createDataFrame([("a", "b"), ("b", "c")], "sk_movie string, neighbor_sk_movie string"))
    assert communities.taste_communities(links).count() == 3
    assert seen.value == 2


def test_no_links(spark):
    assert communities.taste_communities(spark.createDataFrame([], "sk_movie string, neighbor_sk_movie string")).count() == 0


def test_network_of_the_tables(spark, sf_dir):
    similar = jobs.item_item_similarity(spark, sf_dir).select("sk_movie", "neighbor_sk_movie").collect()
    pairs = {frozenset(r) for r in similar}
    once, again = ({r.sk_movie: (r.community, r.movies) for r in jobs.taste_communities(spark, sf_dir).collect()} for _ in range(2))
    assert once == again and set(once) == {m for pair in pairs for m in pair}
    label = {m: c for m, (c, _) in once.items()}
    found = _modularity(pairs, label)
    assert found >= 0.1
    ends = communities.undirected(spark.createDataFrame(similar), "sk_movie", "neighbor_sk_movie")
    labels = spark.createDataFrame(list(label.items()), "node string, community long")
    assert communities.modularity(ends, labels) == pytest.approx(found)
