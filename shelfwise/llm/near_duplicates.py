"""Near-duplicate documents: MinHash bands, Bayesian pruning, exact verification.

Documents are sets of word shingles.  Equal sets are joined by a digest first.  The
others get a MinHash signature; sets that agree in a band of it share a bucket.  A pair
from a bucket is compared batch by batch along the signature and given up as soon as the
posterior probability that its similarity reaches the threshold is too low; all batches
together lose a link with a probability of at most ``MISS``.  Survivors are compared on
their full sets.

Buckets are never expanded into pairs: ``groups`` deals their members to bounded blocks, where
both checks run, and only links that join something leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.groups import Joined, linked_components
from shelfwise.llm.words import hashed_words, shingle_hashes, text_slices
from shelfwise.runtime import ship_package
from shelfwise.sources.tables import scratch_path, write_snapshot

BANDS, ROWS = 42, 6
BATCH = 21
MISS = 1e-4
_RANDOM = np.random.Generator(np.random.PCG64(7))
_FACTORS = _RANDOM.integers(0, 1 << 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    words, _, row = hashed_words(texts)
    edges = np.searchsorted(row, np.arange(len(texts) + 1))
    for start, stop in zip(edges, edges[1:]):
        yield np.unique(shingle_hashes(words[start:stop], size))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set, cut to 16 bits for storage."""
    low = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    mixed = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(mixed), 1024):
        values = mixed[start : start + 1024, None] * _FACTORS + _SHIFTS
        np.minimum(low, values.min(axis=0), out=low)
    return (low >> np.uint32(16) ^ low).astype("<u2")


@cache
def fewest_matches(similarity: float, miss: float) -> np.ndarray:
    """After each batch of compared values, the fewest matches with which a pair is kept.

    With a prior density proportional to 1 / (1 - similarity), m matches among n values leave a
    Beta(m + 1, n - m) posterior.  Its P(similarity >= threshold) is also the probability that
    a pair right at the threshold has no more than m matches.  A pair is given up when that is
    below the batch's equal part of ``miss``, so all batches together lose at most ``miss``.
    """
    kept, sizes = [], range(BATCH, BANDS * ROWS + 1, BATCH)
    for n in sizes:
        tail, m = 0.0, 0
        while True:
            tail += comb(n, m) * similarity**m * (1 - similarity) ** (n - m)
            if tail >= miss / len(sizes):
                break
            m += 1
        kept.append(m)
    return np.array(kept)


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                sets = list(shingle_sets(texts, size))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(texts)),
                        pa.array(map(len, sets), pa.int64()),
                        pa.array((xxh3_128_digest(s.tobytes()) for s in sets), pa.binary()),
                        pa.array((signature(s).tobytes() if len(s) else b"" for s in sets), pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "content", "signature"],
                )

    return sketch


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """A number for each band of each signature; equal numbers stand for equal bands."""
    values = signatures.reshape(-1, BANDS, ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2]).copy()
    for k in range(ROWS):
        key = (key ^ values[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(31)
    return key.view(np.int64)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            part = batch.slice(start, 2000)
            signed = np.frombuffer(b"".join(part["signature"].to_pylist()), "<u2")
            nodes = np.repeat(part["node"].to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(band_keys(signed).ravel()), pa.array(nodes)], names=["key", "node"])


def survivors(one: np.ndarray, others: np.ndarray, fewest: np.ndarray) -> np.ndarray:
    """Which of the ``others`` survive the sequential comparison of signatures with ``one``."""
    alive, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
    for step, least in enumerate(fewest):
        part = slice(step * BATCH, (step + 1) * BATCH)
        matches = matches + (others[alive, part] == one[part]).sum(axis=1)
        alive, matches = alive[matches >= least], matches[matches >= least]
    return alive


def _compare(size: int, percent: int):
    """Sequential comparison of the signatures in a block, and of the full sets of survivors."""
    fewest = fewest_matches(percent / 100, MISS)

    def compare(texts: pa.Array, labels: np.ndarray) -> list[tuple[int, int]]:
        sets = list(shingle_sets(texts, size))
        signed, joined = np.stack([signature(s) for s in sets]), Joined(labels)
        for row, own in enumerate(sets):
            later = row + 1 + np.flatnonzero(joined.of[row + 1 :] != joined.of[row])
            for other in later[survivors(signed[row], signed[later], fewest)]:
                if joined.of[other] != joined.of[row]:
                    shared = len(np.intersect1d(own, sets[other], assume_unique=True))
                    if 100 * shared >= percent * (len(own) + len(sets[other]) - shared):
                        joined.link(row, np.array([other]))
        return joined.links

    return compare


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Two documents are linked when their sets of ``shingle``-word shingles (lower-cased
    A-Z, split on ASCII white space) share at least ``percent`` per cent of their union.
    ``component_id`` is the smallest doc_id reachable over links, and the document that
    carries it is kept.  A text of fewer words is one shingle.  Null and blank texts have no
    shingles and no links.  Rows with a null doc_id are left out of the links and kept,
    with a null component_id.  Ids should be distinct; rows that share one share its component.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = texts.mapInArrow(_sketch(shingle), "doc_id long, n_shingles long, content binary, signature binary")
    sets = write_snapshot(sets, scratch_path(spark, "shingle-sets"))
    full = sets.where("n_shingles > 0 and doc_id is not null")
    first = full.groupBy("content").agg(F.min("doc_id").alias("node"))
    nodes = full.join(first.withColumnRenamed("content", "_content"), (F.col("doc_id") == F.col("node")) & (F.col("content") == F.col("_content")))
    nodes = write_snapshot(nodes.select("node", "n_shingles", "signature"), scratch_path(spark, "nodes"))
    keys = nodes.mapInArrow(_bands, "key long, node long")
    joined = linked_components(keys, nodes.groupBy("node").agg(F.max("n_shingles").alias("size")), texts, _compare(shingle, percent))

    named = first.join(joined, "node", "left").select("content", F.coalesce("component", "node").alias("component_id"))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    out = sets.select("doc_id", "n_shingles", "content").join(named, "content", "left")
    out = out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the one with the smallest doc_id.

    Equal rows count once.  Different rows that share an id, or have none, are judged each
    by its own text; all but one of an id give way to rows of other ids.
    """
    reused = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("_reused"))
    same = F.col("doc_id").eqNullSafe(F.col("_reused"))
    large = F.shiftrightunsigned(F.xxhash64(*docs.columns), 2).bitwiseOR(F.lit(1 << 62))
    rows = docs.join(reused, same, "left_anti").withColumn("_row", F.col("doc_id").cast("long"))
    several = docs.join(reused, same, "left_semi").distinct().withColumn("_row", large)
    first = several.where("doc_id is not null").groupBy("doc_id").agg(F.min("_row").alias("_first"))
    several = several.join(first.withColumnRenamed("doc_id", "_id"), F.col("_row") == F.col("_first"), "left")
    rows = rows.union(several.withColumn("_row", F.coalesce(F.col("_id").cast("long"), "_row")).drop("_id", "_first"))
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle, percent)
    copies = found.where(~F.col("kept")).select(F.col("doc_id").alias("_copy"))
    return rows.join(copies, F.col("_row") == F.col("_copy"), "left_anti").drop("_row")
