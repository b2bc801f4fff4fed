"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root


def free_disk(spark: SparkSession) -> None:
    """Let Spark delete the files behind frames that no name refers to any more.

    It does so when its driver collects such a frame as garbage, which may take
    hours.  Collecting now keeps the disks from filling with the files of steps
    that are over.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back from there."""
    spark = frame.sparkSession
    checkpoint_root(spark)
    written = frame.checkpoint()
    del frame
    free_disk(spark)
    return written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of (a, b) links; a component is its smallest node.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Both are
    a grouped minimum joined back, so a node with very many links is combined
    before the shuffle and its join can be split.  Links with a null end and
    links of a node with itself say nothing and are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("real"))
    links = links.where("real").select("a", "b").distinct()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = cut_lineage(smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
