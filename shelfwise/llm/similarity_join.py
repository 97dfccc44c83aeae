"""Exact Jaccard join of n-gram sets by vertical partitioning.

The global order of all n-grams (by hash) is cut into fragments.  Two sets whose similarity reaches the
threshold differ in few n-grams, so with more fragments than that they agree in a whole
fragment: the contents of its fragments are the keys under which a set looks for partners, and
common passages alone do not bring documents together.  Candidates are then verified
fragment by fragment: partial overlaps are counted separately, as products of 0/1
matrices, and summed for each pair.  Sets that can no longer reach the threshold with anything
are dropped from later fragments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.groups import Joined, linked_components
from shelfwise.llm.near_duplicates import shingle_sets
from shelfwise.llm.words import text_slices
from shelfwise.runtime import ship_package
from shelfwise.sources.tables import scratch_path, write_snapshot

FRAGMENT_GRAMS = 4096
_STEP = 1.5
_MIX = np.uint64(0x9E3779B97F4A7C15)


def largest_difference(total: int, percent: int) -> int:
    """How many n-grams two linked sets of ``total`` n-grams together may not share."""
    return (100 - percent) * total // (100 + percent)


def size_classes(size: int, largest: int) -> list[tuple[int, int]]:
    """Number and largest size of each class of sets that holds a size from ``size`` to ``largest``."""
    number, top, found = 0, 1, []
    while not found or found[-1][1] < largest:
        if top >= size:
            found.append((number, top))
        number, top = number + 1, int(top * _STEP) + 1
    return found


def fragment_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted set of n-gram hashes; any two linked, different sets have one in common.

    The larger set's class fixes the fragments, so a set also has the keys of classes its
    larger partners may be in.  Of a class only the fullest fragments give keys, one more than may
    differ: the fullest of those that two sets agree in is then among them, and few n-grams
    of a common passage are no key.  When so many fragments are empty that all that agree may
    be, the set also has its smallest n-grams as keys, enough for one in common.
    """
    n, keys = len(grams), []
    for number, top in size_classes(n, n * 100 // percent):
        differ = largest_difference(2 * top, percent)
        if not differ:
            continue  # only equal sets are linked
        cuts = differ + differ // 3 + 2
        fragment = ((grams >> np.uint64(32)) * np.uint64(cuts)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], fragment[1:] != fragment[:-1]]))
        own = np.add.reduceat((grams ^ grams >> np.uint64(29)) * _MIX, first)
        if len(first) <= differ:
            own = np.concatenate([own, grams[: n - -(-n * percent // 100) + 1]])
        else:
            own = own[np.lexsort((own, -np.diff(first, append=n)))[: differ + 1]]
        own = (own ^ np.uint64(number)) * _MIX
        keys.append(own ^ own >> np.uint64(31))
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def _sets(size: int, percent: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                found = list(shingle_sets(texts, size))
                keys = [fragment_keys(s, percent) if len(s) else np.zeros(0, np.int64) for s in found]
                edges = np.cumsum([0, *map(len, keys)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(texts)),
                        pa.array(map(len, found), pa.int64()),
                        pa.array((xxh3_128_digest(s.tobytes()) for s in found), pa.binary()),
                        pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate(keys))),
                    ],
                    names=["doc_id", "n_shingles", "content", "keys"],
                )

    return sets


def overlaps(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets are linked, as a matrix."""
    size = np.array([len(s) for s in sets])
    needed = -(-percent * (size[:, None] + size[None]) // (100 + percent))  # 100 * shared >= percent * union
    grams, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    order = np.argsort(grams, kind="stable")
    grams, rows = grams[order], rows[order]
    number = np.cumsum(np.concatenate([[True], grams[1:] != grams[:-1]])) - 1
    common = np.bincount(number)[number] > 1
    number, rows = np.unique(number[common], return_inverse=True)[1], rows[common]
    shared, alive = np.zeros((len(sets), len(sets)), np.float32), np.ones(len(sets), bool)
    left = np.bincount(rows, minlength=len(sets))
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, FRAGMENT_GRAMS):
        part = slice(*np.searchsorted(number, [start, start + FRAGMENT_GRAMS]))
        possible = shared + np.minimum(left[:, None], left[None]) >= needed
        np.fill_diagonal(possible, False)
        alive &= possible.any(axis=1)
        here = np.flatnonzero(alive)
        if len(here) < 2:
            break
        place = np.cumsum(alive) - 1
        of_alive = alive[rows[part]]
        fragment = np.zeros((len(here), min(FRAGMENT_GRAMS, int(number[-1]) + 1 - start)), np.float32)
        fragment[place[rows[part][of_alive]], number[part][of_alive] - start] = 1
        shared[np.ix_(here, here)] += fragment @ fragment.T
        left = left - np.bincount(rows[part], minlength=len(sets))
    linked = (shared >= needed) & alive[:, None] & alive[None]
    np.fill_diagonal(linked, False)
    return linked


def _compare(size: int, percent: int):
    def compare(texts: pa.Array, labels: np.ndarray) -> list[tuple[int, int]]:
        sets = list(shingle_sets(texts, size))
        linked, joined = overlaps(sets, percent), Joined(labels)
        for row in np.flatnonzero(linked.any(axis=1)):
            joined.link(row, np.flatnonzero(linked[row]))
        return joined.links

    return compare


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Two documents are linked when their sets of ``shingle``-word shingles (lower-cased A-Z, split on
    ASCII white space) share at least ``percent`` per cent of their union.  No link is missed.
    ``component_id`` is the smallest doc_id reachable over links.  A text of fewer words is
    one shingle.  Null and blank texts have no shingles and no links.  Texts may be of any
    length.  Rows with a null doc_id get a null component_id.  Rows that share an id share
    its component.  Other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = texts.mapInArrow(_sets(shingle, percent), "doc_id long, n_shingles long, content binary, keys array<long>")
    sets = write_snapshot(sets, scratch_path(spark, "gram-sets"))
    full = sets.where("n_shingles > 0 and doc_id is not null")
    node, size = F.min("doc_id").alias("node"), F.first("n_shingles").alias("size")
    first = full.groupBy("content").agg(node, size)
    keys = full.groupBy("content").agg(node, F.first("keys").alias("keys")).select(F.explode("keys").alias("key"), "node")
    sizes = first.groupBy("node").agg(F.max("size").alias("size"))
    joined = linked_components(keys, sizes, texts, _compare(shingle, percent))
    named = first.drop("size").join(joined, "node", "left").select("content", F.coalesce("component", "node").alias("component_id"))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    out = sets.select("doc_id", "n_shingles", "content").join(named, "content", "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
