"""Streaming jobs over the raw tables' folder: intake, upsert, index sync, answers.

Each job takes ``state``, the folder of its table and checkpoint.  Called again with the same
one, it continues where it stopped and reads only files that have landed since.  Without it, a
run starts anew and processes everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.ivf import centroid_frame, fit_cells, index_centroids
from shelfwise.plans.retrieval import stored_items
from shelfwise.plans.vectors import default_cells, latest_vectors, read_product_vectors
from shelfwise.sources.tables import path_exists, scratch_path
from shelfwise.streaming.jobs import answer_stream, land_questions, sync_index, upsert_catalogue

QUESTION_FILES = "assistant_questions.parquet"
CHANGE_FILES = "catalogue_changes.parquet"


def question_intake_stream(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    run = state or scratch_path(spark, "streams/question_intake")
    return land_questions(spark, data_dir, QUESTION_FILES, f"{run}/table", f"{run}/checkpoint")


def catalogue_upsert_stream(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    run = state or scratch_path(spark, "streams/catalogue_upsert")
    return upsert_catalogue(spark, data_dir, CHANGE_FILES, f"{run}/table", f"{run}/checkpoint")


def sync_vector_index(spark: SparkSession, data_dir: str, cells: int | None = None, state: str | None = None) -> DataFrame:
    """Fix centroids on the stored product vectors, then sync the change feed into the index."""
    run = state or scratch_path(spark, "streams/index_sync")
    if not path_exists(spark, f"{run}/centroids/_SUCCESS"):
        latest = latest_vectors(read_product_vectors(spark, data_dir))
        fitted = fit_cells(latest, "vector", cells or default_cells(latest.count()))
        centroid_frame(spark, fitted).coalesce(1).write.mode("overwrite").parquet(f"{run}/centroids")
    centroids = index_centroids(spark, run)
    return sync_index(spark, data_dir, CHANGE_FILES, centroids, f"{run}/index", f"{run}/checkpoint")


def answer_questions_stream(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    items = stored_items(spark, data_dir)
    run = state or scratch_path(spark, "streams/answers")
    return answer_stream(spark, data_dir, QUESTION_FILES, items, f"{run}/answers", f"{run}/checkpoint")
