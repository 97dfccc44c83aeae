"""Token counts through a cache keyed by content and tokenizer digests."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tokens import drops_white_space, encoder, slices
from shelfwise.runtime import ship_package
from shelfwise.sources.tables import path_exists

CACHE = "content string, tokenizer string, n_tokens long"


def tokenizer_digest(path: str) -> str:
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def normalised(text: Column, path: str) -> Column:
    """Text with the differences taken out that cannot change its ids; null is empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    if not path.endswith(".json"):
        return text
    with open(path, encoding="utf-8") as f:
        folds = drops_white_space(json.load(f))
    return F.trim(F.regexp_replace(text, "[ \\t\\n\\r]+", " ")) if folds else text


def _counts(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path.endswith(".model"):
            import sentencepiece

            pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            count_all = lambda texts: [len(x) for x in pieces.encode(texts.to_pylist(), num_threads=1)]
        else:
            count_all = encoder(path).count
        for batch in batches:
            for part in slices(batch, "text"):
                numbers = pa.array(count_all(part["text"]), pa.int64())
                yield pa.RecordBatch.from_arrays([part["content"], numbers], names=["content", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """Add ``n_tokens`` to ``docs`` (with column text), encoding each distinct new text once.

    ``cache`` is a Parquet folder of counts (content, tokenizer, n_tokens), started when
    missing.  Texts are looked up by the SHA-256 of their normalised form and of the
    tokenizer file; only misses are encoded, by the library the file belongs to, and
    appended.  Counts of another tokenizer version are never used.  Special strings in a
    text follow the library's default; nothing is added or cut off.  A null text counts
    as empty.  An ``n_tokens`` that ``docs`` already has is replaced.  Two jobs may append the
    same text at once, so counts are read distinct.
    """
    spark = docs.sparkSession
    ship_package(spark)
    version = tokenizer_digest(tokenizer)
    text = normalised(F.col("text"), tokenizer)
    keyed = docs.drop("n_tokens").withColumn("_content", F.sha2(text, 256))
    new = docs.select(F.sha2(text, 256).alias("content"), text.alias("text"))
    if path_exists(spark, cache):
        known = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
        new = new.join(known.select("content"), "content", "left_anti")
    counts = new.dropDuplicates(["content"]).mapInArrow(_counts(tokenizer), "content string, n_tokens long")
    counts.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    known = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
    known = known.groupBy(F.col("content").alias("_known")).agg(F.first("n_tokens").alias("n_tokens"))
    return keyed.join(known, F.col("_content") == F.col("_known")).drop("_content", "_known")
