"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from roadlens.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has a link.

    ``edges`` has integer columns ``a`` and ``b``; direction, repeated links and
    links of a node to itself do not matter.  Returns ``node`` and ``component``,
    with one row per node, and none for an empty graph.

    Each round points all larger neighbours of a node at its smallest neighbour,
    then does the same for the smaller ones.  The graph shrinks towards one star
    per component, in a number of rounds that grows with the logarithm of the
    longest path.  Every step is a join or an aggregation with one output row per
    link, so no component is ever gathered in one place.  What is joined is stored first:
    Spark then splits the links of a node that has very many.
    """
    links, state = _write(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                          .distinct())
    while state["links"]:
        both = links.union(links.select("v", "u"))
        smallest = materialize(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "smallest")
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = materialize(large, "large")
        smallest = materialize(large.groupBy("u").agg(F.min("v").alias("m")), "smallest")
        small = large.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        before = state
        links, state = _write(small.union(smallest).distinct())
        if state == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct())


def _write(links: DataFrame) -> tuple[DataFrame, dict]:
    """Store the links, with their number and a checksum by which two rounds are compared."""
    seen = Observation()
    checksum = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    written = materialize(links.observe(seen, F.count("*").alias("links"), checksum.alias("checksum")), "links")
    return written, seen.get
