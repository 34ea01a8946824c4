"""Friend-graph algorithms against plain Python on the same edges."""

from __future__ import annotations

import os
from collections import defaultdict, deque

import numpy as np
import pytest

from starmart.operators import graph as graphs
from starmart.plans import friends
from starmart.session import materialize
from starmart.sources.feeds import read_feed


@pytest.fixture(scope="module")
def graph(spark):
    users = read_feed(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "users")
    nodes, edges = friends.friend_graph(users)
    ids = sorted(r.id for r in nodes.collect())
    adj = defaultdict(set)
    for r in edges.collect():
        adj[r.src].add(r.dst)
    return users, ids, adj


def test_pagerank_matches_power_iteration(spark, graph):
    users, ids, adj = graph
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        nxt = np.full(n, 0.15 / n)
        dangling = sum(r[index[v]] for v in ids if not adj[v])
        nxt += 0.85 * dangling / n
        for v in ids:
            if adj[v]:
                share = 0.85 * r[index[v]] / len(adj[v])
                for w in adj[v]:
                    nxt[index[w]] += share
        r = nxt
    got = {row.user_id: row.score for row in friends.friend_pagerank(users).collect()}
    assert set(got) == set(ids)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - r[index[v]]) for v in ids) < 1e-9


def test_hops_match_breadth_first_search(spark, graph):
    users, ids, adj = graph
    rows = users.where("user_id is not null and fans is not null").collect()
    most = max(r.fans for r in rows)
    source = min(r.user_id for r in rows if r.fans == most)
    want = {source: 0}
    queue = deque([source])
    while queue:
        v = queue.popleft()
        for w in adj[v]:
            if w not in want:
                want[w] = want[v] + 1
                queue.append(w)
    got = {r.user_id: r.hops for r in friends.friend_distance_from_top_fan(users).collect()}
    assert got == want


def _chain(spark, n):
    """Made-up nodes in a row."""
    ids = [f"node{i:03}" for i in range(n)]
    pairs = [*zip(ids, ids[1:]), *zip(ids[1:], ids)]
    return spark.createDataFrame([(i,) for i in ids], "id string"), spark.createDataFrame(pairs, "src string, dst string")


def test_pagerank_needs_few_rounds(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(graphs, "materialize", lambda df: stored.append(df) or materialize(df))
    scores = [r.score for r in graphs.pagerank(*_chain(spark, 40)).orderBy("id").collect()]
    assert len(stored) < 50 and sum(scores) == pytest.approx(1, abs=1e-9)
    # Both ends get what half of a neighbour's score gives them.
    assert scores[0] == pytest.approx(0.15 / 40 + 0.85 * scores[1] / 2, abs=1e-8)


@pytest.mark.parametrize("loop", ["components", "triangles", "hops"])
def test_loops_store_numbers_instead_of_ids(spark, monkeypatch, loop):
    stored = []
    monkeypatch.setattr(graphs, "materialize", lambda df: stored.append(df.dtypes) or materialize(df))
    nodes, edges = _chain(spark, 5)
    if loop == "components":
        got = {r.component for r in graphs.connected_components(nodes, edges).collect()}
        assert got == {"node000"}
    elif loop == "triangles":
        assert [r.degree for r in graphs.triangle_counts(nodes, edges).orderBy("id").collect()] == [1, 2, 2, 2, 1]
    else:
        got = graphs.hop_distances(nodes, nodes.where("id = 'node001'"), edges).orderBy("id").collect()
        assert [r.hops for r in got] == [1, 0, 1, 2, 3]
    assert [dtypes for dtypes in stored if "string" in dict(dtypes).values()] == [[("id", "string"), ("node", "bigint")]]
