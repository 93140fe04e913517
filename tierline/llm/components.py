"""Connected components of a distributed edge table, by alternating star operations.

Each round replaces a node's links by links to its smallest neighbour. Every step is a
grouped minimum and a join on the node, so a node with very many links is pre-aggregated
and may be split by adaptive execution; no component is ever gathered in one place. The
links are written to the shared work folder after each round, which keeps the lineage short
and lets a job go on after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.sources.storage import new_run_dir


def stored(spark: SparkSession, table: DataFrame, label: str) -> DataFrame:
    """Write a table to a fresh shared folder and read it back."""
    path = new_run_dir(spark, label)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def _star(links: DataFrame, both: bool) -> DataFrame:
    """Link each neighbour of ``a`` to the smallest node of a's neighbourhood.

    With ``both``, neighbours above ``a`` are relinked; else those below it, and ``a`` itself.
    """
    around = links.select("a", "b")
    if both:
        around = around.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    near = around.join(least, "a")
    if both:
        new = near.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        new = near.select("b", F.col("m")).toDF("a", "b").unionByName(least.toDF("a", "b"))
    return new.filter("a != b").distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Component of each linked node: ``node``, ``root`` (the smallest node reachable).

    ``links`` has two columns of one orderable type; direction, repeats, self-links and rows
    with NULL do not matter. Nodes without a link to another node are absent.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = stored(spark, links.filter("a is not null and b is not null and a != b").distinct(), "links")
    mark = None
    while True:
        links = stored(spark, _star(_star(links, both=True), both=False), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark or not now[0]:
            break
        mark = now
    tops = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.toDF("node", "root").unionByName(tops)
