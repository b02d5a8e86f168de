"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import new_work_location


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node (``component``) that each linked ``node`` reaches.

    ``links`` has two columns of one type that can be ordered; direction, repeats, loops
    and nulls do not matter. Nodes without a link to another node are not in the result.

    Links are rewired towards the smallest neighbour, first from the larger ends of each
    node's links and then from the smaller ones, until every component is a star. The
    number of passes grows with the logarithm of the longest path. A node's links are
    reduced to their minimum before the shuffle, so a node with very many links is no
    burden on one task, and each pass is a stored table, so a lost executor costs one pass.
    """
    spark = links.sparkSession
    a, b = links.columns
    now = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
           .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    before = None
    while True:
        path = new_work_location(spark, "components")
        now.write.parquet(path)
        now = spark.read.schema(now.schema).parquet(path)
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if mark == before:
            return now.select("node", F.col("to").alias("component")).unionByName(
                now.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
        before = mark
        now = _smaller_ends(_larger_ends(now))


def _larger_ends(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
    return (both.where("to > node").join(least, "node")
            .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())


def _smaller_ends(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    return (links.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
            .unionByName(least.select("node", F.col("least").alias("to")))
            .where("node != to").distinct())
