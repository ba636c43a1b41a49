"""Graph jobs against plain Python versions of the same algorithms on collected credits."""

from collections import defaultdict, deque

import numpy as np
import pytest

from marquee.plans import graph


@pytest.fixture(scope="module")
def cast(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/film_actor.parquet").select("actor_id", "film_id").distinct().collect()
    by_film = defaultdict(set)
    for r in rows:
        by_film[r.film_id].add(r.actor_id)
    nodes = sorted({r.actor_id for r in rows})
    nbrs = {a: set() for a in nodes}
    for members in by_film.values():
        for a in members:
            nbrs[a] |= members - {a}
    return nodes, nbrs


def test_components_match_union_find(spark, sf001, cast):
    nodes, nbrs = cast
    comp = {}
    for start in nodes:
        if start in comp:
            continue
        seen, todo = {start}, [start]
        while todo:
            for b in nbrs[todo.pop()]:
                if b not in seen:
                    seen.add(b)
                    todo.append(b)
        low = min(seen)
        for a in seen:
            comp[a] = low
    got = {r.actor_id: (r.component_id, r.component_size) for r in graph.costar_components(spark, sf001).collect()}
    sizes = defaultdict(int)
    for a in nodes:
        sizes[comp[a]] += 1
    assert got == {a: (comp[a], sizes[comp[a]]) for a in nodes}


def test_separation_matches_breadth_first_search(spark, sf001, cast):
    nodes, nbrs = cast
    source = nodes[len(nodes) // 2]
    hops = {source: 0}
    q = deque([source])
    while q:
        a = q.popleft()
        for b in nbrs[a]:
            if b not in hops:
                hops[b] = hops[a] + 1
                q.append(b)
    got = {r.actor_id: r.hops for r in graph.actor_separation(spark, sf001, source_actor_id=source).collect()}
    assert got == hops


def test_unknown_source_gives_no_rows(spark, sf001):
    assert graph.actor_separation(spark, sf001, source_actor_id=-42).count() == 0


def test_pagerank_matches_power_iteration(spark, sf001, cast):
    nodes, nbrs = cast
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n)
        dangling = sum(r[idx[a]] for a in nodes if not nbrs[a])
        new += 0.85 * dangling / n
        for a in nodes:
            if nbrs[a]:
                share = 0.85 * r[idx[a]] / len(nbrs[a])
                for b in nbrs[a]:
                    new[idx[b]] += share
        if np.max(np.abs(new - r)) < 1e-15:
            r = new
            break
        r = new
    got = {row.actor_id: row.rank for row in graph.actor_costar_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a in nodes:
        assert got[a] == pytest.approx(r[idx[a]], rel=1e-6)
