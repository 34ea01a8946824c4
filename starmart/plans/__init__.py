"""Queries and jobs of the warehouse, each a function of DataFrames plus a (spark, feed_root) form."""
