"""Streaming jobs: question intake, catalogue upsert, index sync and streaming answers.

* **Question intake** deduplicates on ``question_id`` with Spark's streaming
  deduplication and writes through the file sink, whose commit log makes the
  output exactly-once across stops and restarts.  A late record (asked long
  before it arrived) is new data and is kept.
* **Catalogue upsert** keeps, per product, the change with the highest
  version in a streaming aggregation (the state store is checkpointed), and
  merges each batch's updated keys into the published table.  An older
  version arriving late cannot win the maximum; a replay changes nothing.
* **Index sync** is the upsert with a nearest-centroid cell for every live
  embedding, a quarantine for states whose embedding cannot be indexed and an
  append-only log of the changes applied.
* **Streaming answers** run the bulk answering plan on each batch of newly
  arrived, deduplicated questions and append the answers; a replayed batch
  overwrites its own partition, so no question is answered twice.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfwise.operators.ivf import nearest_cell
from shelfwise.plans.catalogue import STATE_COLUMNS, latest_versions
from shelfwise.sources.keyed import KeyedTable
from shelfwise.sources.tables import scratch_path, write_snapshot
from shelfwise.streaming.common import file_stream, log_path, run_available

DIMENSION = 1024


# ---------------------------------------------------------------- question intake


def dedup_questions(stream: DataFrame, watermark_delay: str | None = None) -> DataFrame:
    """Drop repeated deliveries of a question (copies are identical rows).

    Without ``watermark_delay`` every seen id stays in the state store, which
    is exact whatever the arrival order.  With it (for example ``"7 days"``),
    ids are forgotten once the arrival-time watermark passes them; that bounds
    the state, but a copy delivered more than the delay after its original is
    then treated as late and dropped, as is any record arriving that far out
    of arrival order.
    """
    if watermark_delay:
        return stream.withWatermark("received_at", watermark_delay).dropDuplicatesWithinWatermark(["question_id"])
    return stream.dropDuplicates(["question_id"])


def land_questions(
    spark: SparkSession,
    folder: str,
    glob: str,
    target: str,
    checkpoint: str,
    watermark_delay: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the intake stream over what has landed and return the clean table."""
    schema = _schema_of(spark, folder, glob)
    stream = file_stream(spark, folder, glob, schema, max_files_per_trigger)
    query = (
        dedup_questions(stream, watermark_delay)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.schema(schema).parquet(target)


def _schema_of(spark: SparkSession, folder: str, glob: str) -> StructType:
    return spark.read.parquet(log_path(folder, glob)).schema


# ---------------------------------------------------------------- catalogue upsert


def latest_changes_stream(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: the highest-version change row of every key seen so far."""
    return latest_versions(stream)


def _state_schema(changes_schema: StructType) -> StructType:
    return StructType([changes_schema[c] for c in STATE_COLUMNS])


def upsert_catalogue(
    spark: SparkSession,
    folder: str,
    glob: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge the change feed into the keyed product table at ``target``; return the table."""
    changes_schema = _schema_of(spark, folder, glob)
    table = KeyedTable(spark, target, "uniqid", _state_schema(changes_schema))

    def merge(batch: DataFrame, batch_id: int) -> None:
        states = write_snapshot(batch, scratch_path(spark, "upsert-batch"))
        table.merge(states.select("uniqid", "version", "change_type"), states.where("change_type <> 'delete'"), batch_id)

    stream = file_stream(spark, folder, glob, changes_schema, max_files_per_trigger)
    query = (
        latest_changes_stream(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return table.read()


# ---------------------------------------------------------------- index sync


def indexable(df: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    return df.where(F.col("embedding").isNotNull() & (F.size("embedding") == dimension))


def sync_index(
    spark: SparkSession,
    folder: str,
    glob: str,
    centroids: np.ndarray,
    target: str,
    checkpoint: str,
    dimension: int = DIMENSION,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply the change feed to a cell-assigned index with fixed ``centroids``.

    Beside the published index (``target/index``) the job appends every
    applied change to ``target/log`` and every live state whose embedding is
    NULL or of the wrong length to ``target/quarantine``, both partitioned by
    batch so a replayed batch replaces its own rows.
    """
    changes_schema = _schema_of(spark, folder, glob)
    index_schema = StructType(
        [
            changes_schema["uniqid"],
            changes_schema["version"],
            StructField("cell", IntegerType()),
            changes_schema["embedding"],
        ]
    )
    C = np.asarray(centroids, dtype=np.float64)
    index = KeyedTable(spark, f"{target}/index", "uniqid", index_schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # The batch's states are written once as this batch's log partition and
        # read back, so the three uses below never recompute the stream.
        (batch.withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{target}/log"))
        states = session.read.parquet(f"{target}/log").where(F.col("batch") == batch_id).drop("batch")
        live = states.where(F.col("change_type") != "delete")
        bad = live.where(~(F.col("embedding").isNotNull() & (F.size("embedding") == dimension)))
        (bad.select("uniqid", "version", "changed_at", F.size("embedding").alias("length"))
         .withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{target}/quarantine"))
        good = indexable(live, dimension).select(
            "uniqid", "version", nearest_cell("embedding", C).alias("cell"), "embedding"
        )
        index.merge(states.select("uniqid", "version", "change_type"), good, batch_id)

    stream = file_stream(spark, folder, glob, changes_schema, max_files_per_trigger)
    query = (
        latest_changes_stream(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return index.read()


# ---------------------------------------------------------------- streaming answers


def answer_stream(
    spark: SparkSession,
    folder: str,
    glob: str,
    items: DataFrame,
    target: str,
    checkpoint: str,
    watermark_delay: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Answer each newly arrived question once; answers are appended per batch."""
    from shelfwise.plans.answers import answer, retrieve, with_prompts
    from shelfwise.plans.retrieval import askable

    schema = _schema_of(spark, folder, glob)

    def answer_batch(batch: DataFrame, batch_id: int) -> None:
        questions = askable(batch).select("question_id", "input")
        answered = answer(with_prompts(retrieve(questions, items))).select(
            "question_id", "input", "context", "answer"
        )
        (answered.withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(target))

    stream = file_stream(spark, folder, glob, schema, max_files_per_trigger)
    query = (
        dedup_questions(stream, watermark_delay)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(answer_batch)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.parquet(target).drop("batch")
