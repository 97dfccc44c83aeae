"""Connected components of links that need not fit anywhere but in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.tables import scratch_path, write_snapshot


def _to_smallest(links: DataFrame, others: DataFrame) -> DataFrame:
    """Link each node's ``others`` to the smallest of the node and its neighbours in ``links``."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return others.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")


def components(links: DataFrame) -> DataFrame:
    """For every linked node but a component's smallest: node and component (its smallest node).

    ``links`` has columns a and b (whole numbers, a <> b), in either direction and with
    repeats.  Every round first links larger neighbours to the smallest node seen, then
    smaller ones, until each component is a star; the number of rounds grows with the
    logarithm of the longest chain.  Each round is one stored table, so a lost executor
    costs one round at most.
    """
    spark = links.sparkSession
    both = lambda df: df.union(df.select(F.col("b").alias("a"), F.col("a").alias("b")))
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    links, before = write_snapshot(links.select("a", "b").distinct(), scratch_path(spark, "components")), None
    while True:
        near = both(links)
        larger = _to_smallest(near, near.where("b > a"))
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        smaller = _to_smallest(down, down).union(down.groupBy("a").agg(F.min("b").alias("b")))
        links = write_snapshot(smaller.distinct(), scratch_path(spark, "components"))
        now = links.agg(state).first()[0]
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
