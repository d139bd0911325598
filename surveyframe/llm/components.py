"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe.sources.shared import state_root


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Tie nodes to the lowest node of their neighbourhood.

    The large step moves each node's higher neighbours, the small step the
    node itself with its lower neighbours.  Both keep the components.
    """
    if large:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    tied = links.join(lowest, "a")
    if large:
        tied = tied.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b"))
        )
    return tied.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node with a link: columns node and component (its lowest node).

    links: columns a and b, of one ordered type; repeated links, loops and
    either direction are fine, and links with a null are left out.  Rounds
    grow with the logarithm of the longest path; each is checkpointed.
    """
    state_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.filter("a > b").distinct().checkpoint()
    state = None
    while True:
        links = _stars(_stars(links, True), False).checkpoint()
        new = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if new == state or not new[0]:
            break
        state = new
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
