"""Catalogue change feed: resolving versions to the current state of every live product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import read_table

STATE_COLUMNS = [
    "uniqid",
    "version",
    "changed_at",
    "product_title",
    "product_description",
    "price",
    "stock_availability",
    "embedding",
]


def read_catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalogue_changes")


def latest_versions(changes: DataFrame, key: str = "uniqid", version: str = "version") -> DataFrame:
    """The highest-version change per key (deletes included), in one map-side-combined aggregate.

    Replayed deliveries are identical rows, so which copy wins does not matter;
    arrival order plays no part.
    """
    others = [c for c in changes.columns if c not in (key, version)]
    best = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_b")
    return changes.groupBy(key).agg(best).select(key, *[F.col(f"_b.{c}").alias(c) for c in [version, *others]])


def live_state(changes: DataFrame) -> DataFrame:
    """Current row of every product whose latest change is not a delete."""
    latest = latest_versions(changes)
    return latest.where(F.col("change_type") != "delete").select(*STATE_COLUMNS)


def latest_catalogue_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_state(read_catalogue_changes(spark, data_dir))
