"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node
    of ``links``, whose two columns ``a`` and ``b`` hold 64-bit node ids.

    Alternates two steps until nothing changes: link every node's larger
    neighbours to its smallest neighbour, then every node and its smaller
    neighbours to the smallest of them. Both keep components connected, and the
    number of rounds grows with the logarithm of the longest chain. A node's
    neighbours are only ever aggregated and joined, never gathered in a row, so
    a component may hold any share of the nodes. Loops and repeated links
    are allowed; no links give no rows."""
    def both_ways(rows: DataFrame) -> DataFrame:
        return rows.union(rows.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def signature(rows: DataFrame):
        return tuple(rows.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())

    rows = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := signature(rows)) != before:
        before = now
        around = both_ways(rows)
        smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        rows = around.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = rows.groupBy("a").agg(F.min("b").alias("least"))
        moved = rows.join(smallest, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        rows = materialize(moved.union(smallest.select("a", F.col("least").alias("b"))).where("a != b").distinct())
    return rows.select(F.col("a").alias("node"), F.col("b").alias("component")).union(rows.select("b", "b").distinct())
