"""Hard negatives against brute force, with ties, repeated and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import hard_negatives as module
from shelfwise.llm.hard_negatives import Block, angles_to, hard_negatives, scaled


def brute_force(rows, anchors):
    rows, out = sorted(rows), []
    for a, label, v in rows:
        if a not in anchors:
            continue
        scored = sorted((-int(np.dot(v, w)), i, other) for i, other, w in rows if i != a and len(v) == len(w))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(-n, i) for n, i, other in scored if other != label and -30 * p <= -100 * n <= -90 * p][:10]
            out += [(a, positive, rank, i, -p, n) for rank, (n, i) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 60])
def test_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_ROWS", block)
    monkeypatch.setattr(module, "ANCHOR_ROWS", 5)
    rng = np.random.default_rng(block)
    centres = rng.integers(-20, 20, (4, 6))
    values = centres[rng.integers(0, 4, 500)] + rng.integers(-8, 9, (500, 6))
    values[100:160] = values[100]  # many ties
    rows = [(i, int(rng.integers(0, 3)), v) for i, v in enumerate(values.tolist())]
    rows += [(600, 1, [0] * 6), (601, 1, [1, 2]), (602, 1, [3, 4]), (603, 2, [1, 2]), (700, 9, [1] * 6), (800, 2, [10**12] * 6)]
    odd = [(900, 1, None), (1000, None, [1] * 6), (None, 1, [1] * 6), (1100, 1, [1, None, 1, 1, 1, 1]), (1200, 0, []), rows[7], rows[100]]
    table = spark.createDataFrame([(*r, 1.5) for r in rows + odd], "vec_id long, label int, vector array<long>, norm double")
    anchors = [*range(0, 500, 25), 600, 601, 700, 800]
    found = hard_negatives(table, F.col("vec_id").isin(anchors)).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, anchors) and len(found) > 500
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(table, F.lit(False)).count() == 0


def test_bounds_hold_for_every_pair():
    import pyarrow as pa

    rng = np.random.default_rng(1)
    vectors = rng.integers(-300, 300, (400, 12))
    vectors[1], vectors[2], vectors[3] = vectors[0], -vectors[0], 0
    references = vectors[[0, 5, 6]] / np.linalg.norm(vectors[[0, 5, 6]], axis=1)[:, None]
    norm, angles = angles_to(references, vectors.astype(float))
    angles = angles.astype(np.float32)
    table = pa.table({"vec_id": range(400), "label": [0] * 400, "norm": norm, "angles": angles.tolist(), "vector": vectors.tolist()})
    block, pruned = Block(table, 300.0), 0
    for k in range(40):
        low, high = block.bounds(norm[k], angles[k].astype(float))
        scores = vectors @ vectors[k]
        assert (low <= scores).all() and (scores <= high).all()
        pruned += (high < scores.max() / 2).sum()
    assert pruned


def test_scaled_vectors(spark):
    rows = [([0.5, -0.001],), ([float("nan"), 1.0],), ([None, 1.0],), (None,), ([float("inf")],), ([],)]
    table = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in table.select(scaled(F.col("v"), 256)).collect()] == [[128, -1], None, None, None, None, []]
