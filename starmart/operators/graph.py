"""Graph algorithms on edge DataFrames: components, PageRank, triangles, hop distance.

Graphs are two DataFrames: ``nodes(id)`` and ``edges(src, dst)`` holding
both directions of every undirected edge.  Each algorithm is a loop of joins
and aggregations; every iteration's result is cut from its lineage with a
reliable checkpoint, so plans stay small and a lost executor recomputes one
iteration, not the whole history.  Per-node work is done by partial
aggregation, so a user with thousands of friends never gathers in one task.
Loops move numbers, not ids, which are often several times as long.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize


def undirected_edges(pairs: DataFrame, nodes: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every distinct edge between two different known nodes."""
    known = nodes.select(F.col("id").alias("_k"))
    p = (pairs.select(F.col(src).alias("a"), F.col(dst).alias("b"))
         .where(F.col("a") != F.col("b"))
         .join(known, F.col("a") == F.col("_k"), "left_semi")
         .join(known, F.col("b") == F.col("_k"), "left_semi"))
    one_way = p.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct()
    return one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def numbered(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``names(id, node)``, with a number for every id, and ``links(src, dst)``: each edge once, by numbers."""
    names = materialize(nodes.select("id", F.monotonically_increasing_id().alias("node")))
    links = edges.where(F.col("src") < F.col("dst"))
    for side in ("src", "dst"):
        links = links.join(names.select(F.col("id").alias(side), F.col("node").alias(f"_{side}")), side)
    return names, materialize(links.select(F.col("_src").alias("src"), F.col("_dst").alias("dst")))


def both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def partitioned_by_source(edges: DataFrame) -> DataFrame:
    """``edges`` dealt by ``src`` and stored once, so that no round of a loop shuffles them again."""
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(edges.repartition(parts, "src"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """id, component (the smallest id in the node's component), by min-label propagation.

    Each round a node takes the smallest label among itself and its
    neighbours, then jumps to its label's label (pointer jumping), which
    shortens long chains quickly.  Stops when no label changes.  Each round
    deals the edges anew: a node may have most of them, and only a join's own
    shuffle can be split where it is skewed.
    """
    names, links = numbered(nodes, edges)
    edges = both_ways(links)
    labels = names.select(F.col("node").alias("id"), F.col("node").alias("label"))
    while True:
        offered = edges.join(labels, edges["src"] == labels["id"]).select(
            F.col("dst").alias("id"), "label", F.lit(None).cast("long").alias("old"))
        own = labels.select("id", "label", F.col("label").alias("old"))
        step = own.unionByName(offered).groupBy("id").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        parent = step.select(F.col("id").alias("_p"), F.col("label").alias("_pl"))
        labels = materialize(step.join(parent, step["label"] == parent["_p"], "left").select(
            "id", F.least("label", F.coalesce("_pl", "label")).alias("label"), "old"))
        if labels.where("label <> old").isEmpty():
            break
    named = names.join(labels.select(F.col("id").alias("node"), "label"), "node").select("id", "label")
    return named.join(named.groupBy("label").agg(F.min("id").alias("component")), "label").select("id", "component")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """id, score: the PageRank vector (scores sum to 1), dangling mass spread evenly.

    r(v) = (1-d)/N + d * (sum over neighbours u of r(u)/deg(u) + sum of r(w)/N over
    nodes w without edges).  Iterates until applying this once more moves the scores by
    less than ``tol`` in all.

    Nodes without edges all get the same score, which follows from their number.  For
    the others each round goes further than the formula says, by Chebyshev's weights:
    with edges in both directions the errors shrink by real factors of at most d, for
    which these weights need about a quarter of the rounds.
    """
    names, links = numbered(nodes, edges)
    edges = partitioned_by_source(both_ways(links))
    deg = materialize(edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("deg")))
    n, linked = names.count(), deg.count()
    base = (1.0 - damping) / max(n - damping * (n - linked), 1.0 - damping)
    # At first every component has its final sum, which no round changes.
    ranks = deg.select("id", "deg", F.lit(base / (1.0 - damping)).alias("score"), F.lit(0.0).alias("before"))
    weight, last = 1.0, 2.0
    while True:
        received = edges.join(ranks, edges["src"] == ranks["id"]).groupBy(
            F.col("dst").alias("id")).agg(F.sum(F.col("score") / F.col("deg")).alias("_in"))
        plain = F.lit(base) + F.lit(damping) * F.col("_in")
        ranks = materialize(ranks.select("id", "deg", "score", "before").join(received, "id").select(
            "id", "deg", (F.col("before") + F.lit(weight) * (plain - F.col("before"))).alias("score"),
            F.col("score").alias("before"), F.abs(plain - F.col("score")).alias("moved")))
        if (ranks.agg(F.sum("moved")).first()[0] or 0.0) < tol:
            scores = ranks.select(F.col("id").alias("node"), "score")
            return names.join(scores, "node", "left").select("id", F.coalesce("score", F.lit(base)).alias("score"))
        weight = last = 1.0 / (1.0 - damping ** 2 * last / 4)


def triangle_counts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """id, degree, triangles: neighbour pairs of each node that are themselves connected.

    Edges are oriented from the lower to the higher (degree, number) end, so a
    node's out-list holds at most about sqrt(2m) numbers even for a hub.  Each
    triangle is found once, at its lowest edge, as the intersection of the two
    endpoints' out-lists; no neighbour pairs are ever enumerated.
    """
    names, links = numbered(nodes, edges)
    deg = materialize(both_ways(links).groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree")))
    ends = links
    for side in ("src", "dst"):
        ends = ends.join(deg.select(F.col("node").alias(side), F.struct("degree", "node").alias(f"_{side}")), side)
    low, high = F.least("_src", "_dst"), F.greatest("_src", "_dst")
    out = materialize(ends.select(low["node"].alias("src"), high["node"].alias("dst")).groupBy("src").agg(
        F.collect_set("dst").alias("out")))
    common = out.select("src", "out", F.explode("out").alias("dst")).join(
        out.select(F.col("src").alias("dst"), F.col("out").alias("_od")), "dst").select(
        "src", "dst", F.array_intersect("out", "_od").alias("w")).where(F.size("w") > 0)

    def credit(node: Column, t: Column) -> Column:
        return F.struct(node.alias("node"), t.alias("t"))

    found = F.size("w")
    credits = common.select(F.explode(F.concat(
        F.array(credit(F.col("src"), found), credit(F.col("dst"), found)),
        F.transform("w", lambda node: credit(node, F.lit(1))))).alias("c"))
    tri = credits.groupBy("c.node").agg(F.sum("c.t").alias("triangles"))
    return (names.join(deg, "node", "left").join(tri, "node", "left")
            .fillna(0, subset=["degree", "triangles"])
            .select("id", F.col("degree").cast("bigint"), F.col("triangles").cast("bigint")))


def hop_distances(nodes: DataFrame, source: DataFrame, edges: DataFrame) -> DataFrame:
    """id, hops: breadth-first distances from the source node(s) to every reachable node."""
    names, links = numbered(nodes, edges)
    edges = partitioned_by_source(both_ways(links))
    seen = materialize(names.join(source.select("id"), "id", "left_semi").select("node", F.lit(0).alias("hops")))
    frontier = seen.select("node")
    for hop in count(1):
        nxt = (frontier.join(edges, frontier["node"] == edges["src"]).select(F.col("dst").alias("node"))
               .distinct().join(seen, "node", "left_anti"))
        nxt = materialize(nxt)
        if nxt.isEmpty():
            return names.join(seen, "node").select("id", "hops")
        seen = materialize(seen.unionByName(nxt.withColumn("hops", F.lit(hop))))
        frontier = nxt
