"""From raw documents to packed training sequences.

Stages run in order; each is written as Parquet and read again as the next one's input,
so a failed run costs one stage at most.  A stage takes (spark, docs, folder of tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import with_leaks
from shelfwise.llm.jobs import TOXIC, document_toxicity, tokenizer_file
from shelfwise.llm.near_duplicates import without_near_duplicates
from shelfwise.llm.packing import pack_documents
from shelfwise.sources.tables import read_table, scratch_path, write_snapshot


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model does not reject."""
    toxic = document_toxicity(spark, sf_dir, docs)["toxic"]
    return docs.where(toxic < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that contain no benchmark item."""
    found = with_leaks(docs, read_table(spark, sf_dir, "benchmark"), "_leaked")
    return found.where(F.size("_leaked") == 0).drop("_leaked")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every token of the remaining documents in training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_snapshot(stage(spark, docs, sf_dir), scratch_path(spark, f"corpus-{name}"))
    return docs
