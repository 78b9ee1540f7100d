"""Connected components of a graph given as links, by alternating star contraction.

Each step links the neighbours of every node to the smallest of them, first the larger
neighbours, then the smaller ones, until all links point straight at the smallest node
of their component. Minima are pre-aggregated before the shuffle and the rest are
joins, so a node with very many links is split over tasks like any skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.sources.snapshot import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that ``links`` (two integer columns) connect to
    another one; a component is named by its smallest node. Repeated links and links of
    a node to itself do no harm."""
    a, b = links.columns
    stars = materialize(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                        .where("node <> low").distinct(), "links")
    while True:
        both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low"))).withColumnRenamed("low", "next")
        smallest = both.groupBy("node").agg(F.min("next").alias("near")).select("node", F.least("node", "near").alias("low"))
        larger = both.where("next > node").join(smallest, "node").select(F.col("next").alias("node"), "low").distinct()
        lowest = larger.groupBy("node").agg(F.min("low").alias("lowest"))
        stars = materialize(larger.join(lowest, "node").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
                            .unionByName(lowest.withColumnRenamed("lowest", "low")).where("node <> low").distinct(), "links")
        # Done when every node has one link and none leads to a node with a link of its own.
        several = stars.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        chained = stars.join(stars.select(F.col("node").alias("low")), "low", "left_semi")
        if several.isEmpty() and chained.isEmpty():
            centres = stars.select(F.col("low").alias("node"), "low").distinct()
            return stars.unionByName(centres).withColumnRenamed("low", "component")
