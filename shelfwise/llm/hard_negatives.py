"""Hard negatives: near misses of other labels for pairs of an anchor and a positive.

Every vector is stored with its norm and its angles to a few reference directions.  The
angle between two vectors lies between the difference and the sum of their angles to any
reference, which bounds their inner product.  Only vectors whose bounds overlap the scores
still wanted are scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.runtime import ship_package
from shelfwise.sources.tables import scratch_path, write_snapshot

REFERENCES = 16
BLOCK_ROWS = 4096
ANCHOR_ROWS = 4096
SLACK = 1e-5  # wider than all rounding of the stored angles
_EXACT = 2.0**53
_POINT = "vec_id long, label long, vector array<long>, size int, norm double, angles array<float>"


def scaled(vector: Column, factor: int) -> Column:
    """Whole numbers floor(factor * x); null for vectors with null or non-finite components."""
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def _rows(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def angles_to(references: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norm of each vector, and its angle to each unit reference (a right one for a zero vector)."""
    norm = np.linalg.norm(vectors, axis=1)
    return norm, np.arccos(np.clip(vectors @ references.T / np.where(norm > 0, norm, 1)[:, None], -1, 1))


def _placed(references: dict[int, np.ndarray]):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                norm, angles = angles_to(references[int(size)], _rows(part["vector"], np.float64))
                angles = pa.FixedSizeListArray.from_arrays(pa.array(angles.astype(np.float32).ravel()), angles.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in ("vec_id", "label", "vector", "size")), pa.array(norm), angles.cast(pa.list_(pa.float32()))],
                    names=["vec_id", "label", "vector", "size", "norm", "angles"],
                )

    return place


class Block:
    """Candidates of one task."""

    def __init__(self, table: pa.Table, largest: float):
        self.ids, self.labels, self.norm = (table[c].to_numpy() for c in ("vec_id", "label", "norm"))
        self.angles, vectors = _rows(table["angles"], np.float64), _rows(table["vector"], np.int64)
        exact = float(np.abs(vectors.astype(float)).max(initial=0)) * largest * vectors.shape[1] < _EXACT
        self.kind = np.float64 if exact else object  # floats hold these sums exactly, or Python's integers do
        self.vectors = vectors.astype(self.kind)

    def bounds(self, norm: float, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest inner product that each candidate may have with an anchor."""
        near = np.abs(self.angles - angles).max(axis=1) - SLACK
        total = self.angles + angles
        far = np.minimum(total, 2 * np.pi - total).min(axis=1) + SLACK
        scale = norm * self.norm
        return scale * np.cos(np.minimum(far, np.pi)) - 1e-9 * scale, scale * np.cos(np.maximum(near, 0)) + 1e-9 * scale

    def best(self, anchor: np.ndarray, rows: np.ndarray, high: np.ndarray, k: int, least: float, most: float) -> list[tuple[int, int]]:
        """(score, id) of the k highest scores from ``least`` to ``most`` among ``rows``, which come by falling ``high``."""
        scores, ids = np.zeros(0, self.kind), np.zeros(0, np.int64)
        for start in range(0, len(rows), 512):
            part = rows[start : start + 512]
            if high[part[0]] < least:
                break
            found = self.vectors[part] @ anchor
            good = (found >= least) & (found <= most)
            scores, ids = np.concatenate([scores, found[good]]), np.concatenate([ids, self.ids[part][good]])
            if len(ids) >= k:
                top = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[top], ids[top]
                least = scores[-1]
        return [(min(max(int(s), -(2**63)), 2**63 - 1), int(i)) for s, i in zip(scores, ids)]


def _searched(points: pa.Table, anchors: pa.Table, search) -> list[tuple]:
    """Run ``search(block, row of anchors, vector, low, high)`` for every anchor that meets candidates."""
    if not points.num_rows or not anchors.num_rows:
        return []
    asked = _rows(anchors["vector"], np.int64)
    block, out = Block(points, float(np.abs(asked.astype(float)).max(initial=0))), []
    norms, angles = anchors["norm"].to_numpy(), _rows(anchors["angles"], np.float64)
    for row, vector in enumerate(asked.astype(block.kind)):
        out += search(block, row, vector, *block.bounds(norms[row], angles[row]))
    return out


def _table(rows: list[tuple], *names: str) -> pa.Table:
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(names))], names=list(names))


def _positives(k: int):
    def find(points: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels = anchors["vec_id"].to_pylist(), anchors["label"].to_pylist()

        def search(block: Block, row: int, vector: np.ndarray, low: np.ndarray, high: np.ndarray):
            same = np.flatnonzero((block.labels == labels[row]) & (block.ids != ids[row]))
            same = same[np.argsort(-high[same])]
            return [(ids[row], i, s) for s, i in block.best(vector, same, high, k, -np.inf, np.inf)]

        return _table(_searched(points, anchors, search), "anchor_id", "positive_id", "positive_score")

    return find


def _negatives(k: int, least: int, most: int):
    def find(points: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels, positives = (anchors[c].to_pylist() for c in ("vec_id", "label", "positives"))

        def search(block: Block, row: int, vector: np.ndarray, low: np.ndarray, high: np.ndarray):
            other = np.flatnonzero((block.labels != labels[row]) & (block.ids != ids[row]))
            other, found = other[np.argsort(-high[other])], []
            for p in positives[row]:
                positive, score = p["positive_id"], p["positive_score"]
                window = -(-least * score // 100), most * score // 100  # the whole numbers that qualify
                overlap = other[(low[other] <= window[1]) & (high[other] >= window[0])]
                found += [(ids[row], positive, score, i, s) for s, i in block.best(vector, overlap, high, k, *window)]
            return found

        return _table(_searched(points, anchors, search), "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")

    return find


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and vector (array of whole numbers); rows for which ``anchors`` is true are
    anchors.  Scores are inner products; higher ones come first, ties by smaller vec_id.  Each
    anchor's best ``positives`` other rows of its label are its positives.  For each, the best ``negatives``
    rows of other labels that score ``least`` to ``most`` per cent of the positive are returned, or all if
    there are fewer.

    Rows with a null id, label, vector or component take no part.  Equal rows count once.  Where an
    id comes with several labels or vectors, all are candidates and the smallest is the
    anchor.  Vectors only meet others of their length.  Scores beyond 64 bits are cut to the nearest 64-bit number.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = vectors.withColumn("_anchor", F.coalesce(anchors, F.lit(False))).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)
    )
    whole = whole.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"), F.size("vector").alias("size"), "_anchor"
    ).distinct()
    whole = write_snapshot(whole.where("size > 0"), scratch_path(spark, "labelled-vectors"))
    first = Window.partitionBy("size").orderBy(F.xxhash64("vec_id"), "vec_id", "label", "vector")
    chosen = whole.select("size", "vector", F.row_number().over(first).alias("n")).where(F.col("n") <= REFERENCES)
    references: dict[int, list] = {}
    for r in chosen.collect():  # REFERENCES vectors of each length
        norm = float(np.linalg.norm(np.array(r["vector"], float)))
        references.setdefault(r["size"], []).append(np.array(r["vector"], float) / norm if norm else np.zeros(r["size"]))
    directions = {size: np.array(rows) for size, rows in references.items()}
    points = write_snapshot(whole.drop("_anchor").mapInArrow(_placed(directions), _POINT), scratch_path(spark, "angles"))

    own = whole.where("_anchor").groupBy(F.col("vec_id").alias("_id")).agg(F.min(F.struct("label", "vector")).alias("_own"))
    asked = points.join(own, (F.col("vec_id") == F.col("_id")) & (F.struct("label", "vector") == F.col("_own"))).drop("_id", "_own")
    asked = write_snapshot(asked, scratch_path(spark, "anchors"))
    blocks, groups = points.count() // BLOCK_ROWS + 1, asked.count() // ANCHOR_ROWS + 1
    dealt = lambda df, own, n, other, m: df.withColumn(own, F.pmod(F.xxhash64("vec_id", "label"), F.lit(n)).cast("int")).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
    )
    keys = ["size", "block", "part"]
    candidates = dealt(points, "block", blocks, "part", groups).groupBy(*keys)

    found = candidates.cogroup(dealt(asked, "part", groups, "block", blocks).groupBy(*keys))
    found = found.applyInArrow(_positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives)
    pairs = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = write_snapshot(asked.join(pairs, "vec_id"), scratch_path(spark, "anchor-positives"))

    found = candidates.cogroup(dealt(paired, "part", groups, "block", blocks).groupBy(*keys)).applyInArrow(
        _negatives(negatives, least, most), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
