"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: columns node and root.

    ``links`` has two columns of the same ordered type; direction and repeats don't matter. A
    node is its own root at the end of its component. Nodes move their links to the smallest
    neighbour, first from larger neighbours and then from smaller ones, until nothing changes.
    That takes a number of rounds that grows with the logarithm of the component size. A hub is
    only ever reduced to its minimum, never gathered.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node <> to").distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = smaller.unionByName(least.select("node", F.col("least").alias("to"))).distinct().checkpoint()
        digest = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if digest == state:
            break
        state = digest
    return edges.select("node", F.col("to").alias("root")).unionByName(edges.select(F.col("to").alias("node"), F.col("to").alias("root")).distinct())
