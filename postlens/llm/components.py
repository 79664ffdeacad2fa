"""Connected components of a graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the smallest
    node that links lead to.

    Each round connects all larger neighbours of a node to its smallest one, then
    all smaller neighbours; links never multiply, and a few rounds turn every
    component into a star around its root.  Minima combine before the shuffle and
    joins split hot nodes, so one huge component is no bottleneck."""
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        star = (small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
                .union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        if star.count() == edges.count() and star.exceptAll(edges).isEmpty():
            break
        edges = star
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
