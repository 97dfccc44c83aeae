"""Keeping product_final and its search index up to date, product by product.

A refresh compares the newest product data with ``product_final`` and replaces the rows of
products that differ.  Descriptions that a product had before keep their stored vectors;
only new ones are sent to the embedder.  Every refresh leaves a version with the products it
changed.  A sync applies the versions that the index has not seen and notes how far it came in the
same step, so nothing is lost or applied twice, wherever it stops.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from shelfwise.operators.embedding import DEFAULT_EMBEDDER, embed
from shelfwise.operators.ivf import fit_cells, nearest_cell
from shelfwise.plans.products import current_products, export_date, read_product_feed
from shelfwise.plans.retrieval import EMBEDDED_COLUMNS, FINAL_COLUMNS, RENAMES, VECTOR, attach_warranties, final_table, search_items
from shelfwise.plans.vectors import default_cells
from shelfwise.plans.warranties import read_warranty_files, warranty_rows
from shelfwise.sources.keyed import KeyedTable
from shelfwise.sources.tables import scratch_path, write_snapshot

VALUE_COLUMNS = [c for c in FINAL_COLUMNS if c != VECTOR]


def final_without_vectors(products: DataFrame, warranties: DataFrame) -> DataFrame:
    base = products.withColumnsRenamed(RENAMES).select(*EMBEDDED_COLUMNS, F.lit(None).cast("array<float>").alias(VECTOR))
    return attach_warranties(base, warranties).drop(VECTOR)


def reuse_or_embed(rows: DataFrame, previous: DataFrame, embedder=DEFAULT_EMBEDDER) -> DataFrame:
    """Attach the vector that a product's description had in ``previous``; embed descriptions new to it."""
    same = ["Uniq_Id", "Product_Description"]
    known = previous.where(F.col(VECTOR).isNotNull()).select(*same, VECTOR).dropDuplicates(same)
    matched = rows.join(known, same, "left")
    missing = F.col(VECTOR).isNull() & F.col("Product_Description").isNotNull()
    fresh = matched.where(missing).drop(VECTOR).withColumn(VECTOR, embed("Product_Description", embedder))
    return matched.where(~missing).unionByName(fresh).select(*FINAL_COLUMNS)


def refresh_product_final(final: KeyedTable, products: DataFrame, warranties: DataFrame, embedder=DEFAULT_EMBEDDER) -> int:
    """Bring ``final`` to these products and warranties; returns its version, a new one if anything changed."""
    spark = final.spark
    rows = write_snapshot(final_without_vectors(products, warranties), scratch_path(spark, "product-values"))
    changes = write_snapshot(final.changes_to(rows, VALUE_COLUMNS), scratch_path(spark, "product-changes"))
    if changes.isEmpty():
        return final.version()["version"]
    changed = rows.join(changes.select("Uniq_Id"), "Uniq_Id", "left_semi")
    return final.merge(changes, reuse_or_embed(changed, final.read(changes), embedder))


def index_table(spark: SparkSession, path: str, final: KeyedTable) -> KeyedTable:
    """The search index of ``final`` at ``path``: a row and its cell for each product that can be found."""
    schema = StructType([*final.schema.fields]).add("cell", IntegerType())
    return KeyedTable(spark, path, final.key, schema, final.keys_per_bucket)


def sync_index(final: KeyedTable, index: KeyedTable, centroids: np.ndarray) -> int:
    """Apply what changed in ``final`` since the last sync; returns how many versions that were.

    The index holds each product that has exactly one distinct row, with a vector, and the number of
    its nearest centroid.  Products with several rows are set aside.  Without changes nothing is written.
    """
    newest, applied = final.version(), index.version()["position"]
    if newest["version"] == applied:
        return 0
    keys = write_snapshot(final.changed_keys(applied, newest["version"]), scratch_path(final.spark, "keys-to-sync"))
    rows = final.read(keys, newest).distinct()
    single = rows.groupBy(final.key).agg(F.count("*").alias("n"), F.first(F.struct(*final.schema.names)).alias("row")).where("n = 1")
    found = single.select("row.*").where(F.col(VECTOR).isNotNull()).withColumn("cell", nearest_cell(VECTOR, centroids))
    index.merge(keys, found, newest["version"])
    return newest["version"] - applied


# ---------------------------------------------------------------- jobs


def _exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list]:
    """The product feed with each record's export date, and all dates in order (one per export)."""
    feed = read_product_feed(spark, data_dir).withColumn("_date", export_date("source_file"))
    return feed, [r[0] for r in feed.select("_date").where("_date is not null").distinct().orderBy("_date").collect()]


def _products_until(feed: DataFrame, date) -> DataFrame:
    return current_products(feed.where(F.col("_date") <= F.lit(date)).drop("_date"))


def incremental_product_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build product_final from all exports but the newest, then refresh it in place with the newest."""
    feed, dates = _exports(spark, data_dir)
    warranties = warranty_rows(read_warranty_files(spark, data_dir))
    final = final_table(spark, scratch_path(spark, "refreshed-product-final"))
    for date in dates[-2:]:
        refresh_product_final(final, _products_until(feed, date), warranties)
    return final.read()


def sync_product_final_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh product_final export by export, and keep its search index in step with two syncs.

    Centroids are fitted to the first export and stay fixed.  The second sync covers all later exports at once.
    """
    feed, dates = _exports(spark, data_dir)
    warranties = write_snapshot(warranty_rows(read_warranty_files(spark, data_dir)), scratch_path(spark, "warranty-texts"))
    run = scratch_path(spark, "synced-index")
    final = final_table(spark, f"{run}/product_final")
    index, centroids = index_table(spark, f"{run}/index", final), None
    for date in dates:
        refresh_product_final(final, _products_until(feed, date), warranties)
        if centroids is None and not (items := search_items(final.read())).isEmpty():
            centroids = fit_cells(items, VECTOR, default_cells(items.count()))
            sync_index(final, index, centroids)
    if centroids is not None:
        sync_index(final, index, centroids)
    return index.read()
