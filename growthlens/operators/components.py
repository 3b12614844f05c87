"""Connected components by alternating large-star and small-star steps.

Every step links nodes directly to the smallest neighbour they know: first their
larger neighbours, then their smaller ones. The edges turn into one star per
component within a logarithmic number of rounds on long chains too, and the
loop ends when a round changes nothing. Minima are aggregated and joined back,
so the neighbours of a hub are never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.sources.tables import storage_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of every node of the undirected edges ``(src, dst)``; a component is named by its smallest node.

    Edges with a null end and loops join nothing and name no node.
    """
    storage_root(edges.sparkSession)
    down = edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    state = None
    while True:
        both = down.unionByName(down.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
        large = both.join(least, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
        low = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = large.join(low, "src").where("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        down = small.unionByName(low.select("src", F.col("low").alias("dst"))).distinct().checkpoint()
        now = tuple(down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())
        if now == state:
            roots = down.select(F.col("dst").alias("node")).distinct()
            return down.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots.withColumn("component", F.col("node")))
        state = now
