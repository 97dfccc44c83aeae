"""Weighted rendezvous hashing: a record's key alone decides its shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.numbering import number_rows
from shelfwise.sources.tables import read_table, scratch_path, write_snapshot

SHARDS = 40


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard, from 0, that ``key`` falls into.

    Every shard draws an exponential waiting time from a hash of the key and its own
    number, at a rate equal to its weight; the shortest wins.  A shard therefore gets
    rows in proportion to its weight, and a shard added at the end takes rows only
    into itself.  A null key is a key like any other.  Weights must be positive.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive and at least one shard is needed")

    def waiting(weight: Column, shard: Column) -> Column:
        # 52 bits of the hash, moved off zero so that the logarithm exists
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 12) + F.lit(0.5)) / F.lit(2.0**52)
        return F.struct((-F.log(uniform) / weight).alias("wait"), shard.alias("shard"))

    return F.array_min(F.transform(F.array(*[F.lit(float(w)) for w in weights]), waiting))["shard"]


def shard_records(df: DataFrame, key: str, weights: list[float], order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's gapless place in its shard.

    ``order`` names the columns that tell records of one shard apart.  Repeated rows
    share their shard and get slots of their own.  ``df`` must not hold the two names.
    """
    placed = df.withColumn("shard", rendezvous_shard(F.col(key), weights))
    return number_rows(placed, "shard", order, "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 40 equal shards by its id, ready for shard files.

    ``grown_shard`` is where the document would lie with one shard more.  ``size`` is
    the UTF-8 length of the text plus 16 bytes of framing; a null text counts as empty.
    """
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    digests = write_snapshot(digests, scratch_path(spark, "document-shards"))
    placed = shard_records(digests, "doc_id", [1.0] * SHARDS, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
