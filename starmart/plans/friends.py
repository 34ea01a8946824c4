"""The friend graph of users: components, influence, triangles and distance from the top fan.

Nodes are the distinct user ids; an undirected edge joins two different
users when either lists the other as a friend on any of their profile rows.
Friend ids of users absent from the users table are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.graph import (
    connected_components,
    hop_distances,
    pagerank,
    triangle_counts,
    undirected_edges,
)
from starmart.plans.activity import listed_friends
from starmart.session import materialize
from starmart.sources.feeds import read_feed


def friend_graph(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes(id), edges(src, dst)) of the friend graph."""
    nodes = materialize(users.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("id")).distinct())
    return nodes, undirected_edges(listed_friends(users), nodes, "user_id", "friend_id")


def friend_components(users: DataFrame) -> DataFrame:
    nodes, edges = friend_graph(users)
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("user_id"), F.col("component").alias("component_id"), "component_size")


def friend_pagerank(users: DataFrame) -> DataFrame:
    nodes, edges = friend_graph(users)
    return pagerank(nodes, edges).select(F.col("id").alias("user_id"), "score")


def friend_triangles(users: DataFrame) -> DataFrame:
    nodes, edges = friend_graph(users)
    return triangle_counts(nodes, edges).withColumnRenamed("id", "user_id")


def top_fan(users: DataFrame) -> DataFrame:
    """The user with the greatest fans value over all rows; ties go to the smallest id.

    Two global aggregates (the greatest fans value, then the smallest id holding
    it), both combined partially in every task.
    """
    rated = users.where(F.col("user_id").isNotNull() & F.col("fans").isNotNull())
    most = rated.agg(F.max("fans").alias("_most"))
    return rated.join(F.broadcast(most), F.col("fans") == F.col("_most")).agg(
        F.min("user_id").alias("id"))


def friend_distance_from_top_fan(users: DataFrame) -> DataFrame:
    nodes, edges = friend_graph(users)
    dist = hop_distances(nodes, top_fan(users), edges)
    return dist.select(F.col("id").alias("user_id"), F.col("hops").cast("int"))


# ---------------------------------------------------------------- from a feed root


def friend_components_query(spark: SparkSession, root: str) -> DataFrame:
    return friend_components(read_feed(spark, root, "users"))


def friend_pagerank_query(spark: SparkSession, root: str) -> DataFrame:
    return friend_pagerank(read_feed(spark, root, "users"))


def friend_triangles_query(spark: SparkSession, root: str) -> DataFrame:
    return friend_triangles(read_feed(spark, root, "users"))


def friend_distance_from_top_fan_query(spark: SparkSession, root: str) -> DataFrame:
    return friend_distance_from_top_fan(read_feed(spark, root, "users"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_GRAPH_CTES = """
nodes AS (SELECT DISTINCT user_id AS id FROM users WHERE user_id IS NOT NULL),
pairs AS (
  SELECT DISTINCT user_id AS a, f AS b FROM (
    SELECT user_id, unnest(list_filter(list_transform(string_split(coalesce(friends, ''), ','),
                                                      lambda x: trim(x)), lambda x: x <> '')) AS f
    FROM users)
  WHERE f <> 'None' AND f <> user_id AND user_id IS NOT NULL
),
und AS (
  SELECT DISTINCT least(a, b) AS src, greatest(a, b) AS dst FROM pairs
  WHERE a IN (SELECT id FROM nodes) AND b IN (SELECT id FROM nodes)
),
edges AS (SELECT src, dst FROM und UNION ALL SELECT dst, src FROM und)
"""

FRIEND_TRIANGLES_SQL = f"""
WITH {_GRAPH_CTES},
deg AS (SELECT src AS id, count(*) AS degree FROM edges GROUP BY src),
tri AS (
  SELECT e1.src AS id, count(*) AS t
  FROM edges e1 JOIN edges e2 ON e1.src = e2.src AND e1.dst < e2.dst
  JOIN und e3 ON e3.src = least(e1.dst, e2.dst) AND e3.dst = greatest(e1.dst, e2.dst)
  GROUP BY e1.src
)
SELECT n.id AS user_id, CAST(coalesce(deg.degree, 0) AS BIGINT) AS degree,
       CAST(coalesce(tri.t, 0) AS BIGINT) AS triangles
FROM nodes n LEFT JOIN deg ON n.id = deg.id LEFT JOIN tri ON n.id = tri.id
"""

FRIEND_COMPONENTS_SQL = f"""
WITH RECURSIVE {_GRAPH_CTES},
reach(node, label) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT e.dst, r.label FROM reach r JOIN edges e ON r.node = e.src
),
comp AS (SELECT node AS user_id, min(label) AS component_id FROM reach GROUP BY node)
SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
"""
