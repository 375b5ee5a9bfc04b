"""Connected components of a link table, by alternating star contractions on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slatewise.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two columns of longs); the root is the smallest node it is joined to.

    Each round hangs the neighbours of a node under its smallest neighbour, first the larger ones, then the smaller
    ones, until nothing moves. No step holds more than one node's links together, and each round is written to the
    shared folder. Null ends and links of a node with itself are ignored.
    """
    a, b = links.columns
    edges = stored(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), "links"
    )
    near, state = Window.partitionBy("u"), None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.withColumn("m", F.least("u", F.min("v").over(near))).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = large.where("u <> v").distinct().withColumn("m", F.min("v").over(near))
        hung = small.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = stored(hung.select("e.u", "e.v").where("u <> v").distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())
