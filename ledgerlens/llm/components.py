"""Connected components of a large graph of links, as repeated joins.

Each round first tells every node's larger neighbours the smallest node near
it (large star), then joins the smaller ones to that node (small star).  The
links of a component shrink towards one star around its smallest node, in a
number of rounds that grows with the logarithm of its length.  Each round is
written to the shared folder, so plans stay short and a lost executor costs at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def _towards_smallest(neighbours: DataFrame, larger_only: bool) -> DataFrame:
    """For (node, near) rows: link what is near a node to the smallest of the node and all near it."""
    smallest = materialize(
        neighbours.groupBy("node").agg(F.min("near").alias("smallest")).select(
            "node", F.least("node", "smallest").alias("smallest")
        ),
        "smallest-neighbours",
    )
    # Both sides are scans, so a node with very many neighbours can be split between tasks.
    joined = neighbours.join(smallest, "node")
    if larger_only:
        return joined.filter("near > node").select(F.col("near").alias("node"), F.col("smallest").alias("near"))
    moved = joined.select(F.col("near").alias("node"), F.col("smallest").alias("near"))
    return moved.unionAll(smallest.select("node", F.col("smallest").alias("near")))


def components(links: DataFrame) -> DataFrame:
    """``links`` (node, near) of bigint nodes in either direction -> (node, root), root the smallest node reachable.

    Roots themselves, and nodes without links, have no row.
    """
    ordered = links.select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near"))
    current = materialize(ordered.filter("node <> near").distinct(), "links")
    state = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            return current.select("node", F.col("near").alias("root"))
        state = found
        both_ways = current.unionAll(current.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = materialize(_towards_smallest(both_ways, True).filter("node <> near").distinct(), "large-star")
        small = _towards_smallest(large, False).filter("node <> near").distinct()
        current = materialize(small, "small-star")
