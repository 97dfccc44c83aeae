import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfwise.operators.knn import _blocks, few_directions, near_pairs, nearest_neighbours, ordering
from shelfwise.sources.tables import scratch_path


def brute_force(queries, items, k, exclude_self=False):
    out = []
    for qk, qv in queries:
        cands = []
        for ik, iv in items:
            if iv is None or qv is None or (exclude_self and ik == qk):
                continue
            d = float(np.sqrt(np.sum((np.asarray(qv, np.float64) - np.asarray(iv, np.float64)) ** 2)))
            cands.append((round(d, 6), ik, d))
        cands.sort()
        out += [(qk, r + 1, ik, d) for r, (_, ik, d) in enumerate(cands[:k])]
    return out


def _frame(spark, rows, key="k"):
    return spark.createDataFrame(rows, f"{key} string, v array<float>")


@pytest.fixture(scope="module")
def vectors_small():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 8)).astype(np.float32)
    base[10] = base[11]  # an exact tie
    items = [(f"i{j:03d}", base[j].tolist()) for j in range(60)] + [("inull", None)]
    queries = [(f"q{j}", rng.normal(size=8).astype(np.float32).tolist()) for j in range(12)]
    queries.append(("qtie", base[10].tolist()))
    return queries, items


@pytest.mark.parametrize("block", [4096, 7])
def test_blocked_knn_equals_brute_force(spark, vectors_small, block):
    queries, items = vectors_small
    got = nearest_neighbours(
        _frame(spark, queries, "q"), _frame(spark, items, "i"), 5,
        query_key="q", query_vector="v", item_key="i", item_vector="v", query_block=block, item_block=block + 2,
    ).orderBy("q", "rank").collect()
    want = brute_force(queries, items, 5)
    assert [(r.q, r.rank, r.i) for r in got] == [(q, r, i) for q, r, i, _ in sorted(want)]
    assert np.allclose([r.distance for r in got], [d for *_, d in sorted(want)])


def test_exact_search_copies_no_vector_for_the_blocks_it_meets(spark, vectors_small):
    queries, items = vectors_small
    found = nearest_neighbours(
        _frame(spark, queries, "q"), _frame(spark, items, "i"), 5,
        query_key="q", query_vector="v", item_key="i", item_vector="v", query_block=5, item_block=7,
    )
    plan = found._jdf.queryExecution().toString()
    assert "CartesianProduct" in plan and "_qv" not in plan and "_iv" not in plan
    assert found.count() == 5 * len(queries)


def test_search_among_no_items_finds_nothing(spark, vectors_small):
    queries, items = vectors_small
    keys = {"query_key": "q", "query_vector": "v", "item_key": "i", "item_vector": "v"}
    assert nearest_neighbours(_frame(spark, queries, "q"), _frame(spark, items[-1:], "i"), 5, **keys).isEmpty()
    assert nearest_neighbours(_frame(spark, [("none", None)], "q"), _frame(spark, items, "i"), 5, **keys).isEmpty()


def test_k_above_item_count_and_self_exclusion(spark, vectors_small):
    _, items = vectors_small
    few = items[:3]
    got = nearest_neighbours(
        _frame(spark, few, "k"), _frame(spark, few, "k"), 10,
        query_key="k", query_vector="v", item_key="k", item_vector="v", exclude_self=True,
    ).collect()
    assert len(got) == 6 and all(r.rank <= 2 for r in got)


def test_cells_restrict_pairs_and_differ_excludes(spark):
    rows = [("a", "c1", "x", [0.0, 0.0]), ("b", "c1", "y", [1.0, 0.0]), ("c", "c1", "x", [0.1, 0.0]),
            ("d", "c2", "y", [0.0, 0.1])]
    df = spark.createDataFrame(rows, "k string, cell string, brand string, v array<float>")
    items = df.select(F.col("k").alias("o"), "cell", F.col("brand").alias("ob"), "v")
    got = nearest_neighbours(
        df, items, 5, query_key="k", query_vector="v", item_key="o", item_vector="v",
        query_cell="cell", item_cell="cell", differ=("brand", "ob"), item_columns=["ob"],
    ).collect()
    assert sorted((r.k, r.o) for r in got) == [("a", "b"), ("b", "a"), ("b", "c"), ("c", "b")]


def test_thousands_of_tied_items_are_ranked_by_key(spark):
    items = spark.range(6000).select(
        F.format_string("i%05d", F.lit(5999) - F.col("id")).alias("i"), F.array(F.lit(1.0), F.lit(0.0)).cast("array<float>").alias("v")
    )
    queries = _frame(spark, [(f"q{j}", [0.0, 0.0]) for j in range(300)], "q")
    got = nearest_neighbours(queries, items, 2, query_key="q", query_vector="v", item_key="i", item_vector="v").collect()
    assert len(got) == 600
    assert {(r.rank, r.i, r.distance) for r in got} == {(1, "i00000", 1.0), (2, "i00001", 1.0)}


def test_queries_in_few_directions_and_outside_them_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    directions = rng.normal(size=(6, 128))
    # 700 queries vary in six directions; the last, which a sample of the first misses, do not.
    within = (rng.normal(size=(700, 6)) @ directions).tolist()
    queries = [(f"q{j:03d}", v) for j, v in enumerate(within + rng.normal(size=(9, 128)).tolist())]
    items = [(f"i{j:03d}", v) for j, v in enumerate(within[:40] + rng.normal(size=(200, 128)).tolist())]
    frame = lambda rows, key: spark.createDataFrame(rows, f"{key} string, v array<double>").coalesce(1)
    assert few_directions(frame(queries, "q"), "v").shape == (128, 6)
    got = nearest_neighbours(frame(queries, "q"), frame(items, "i"), 3, query_key="q", query_vector="v", item_key="i", item_vector="v")
    Q, X = (np.array([v for _, v in rows]) for rows in (queries, items))
    true = np.sqrt(((Q[:, None, :] - X[None]) ** 2).sum(-1))
    found = {(r.q, r.rank): (r.i, r.distance) for r in got.collect()}
    assert len(found) == 3 * len(queries)
    for row, (q, _) in enumerate(queries):
        for rank, item in enumerate(np.argsort(true[row])[:3], 1):
            assert found[q, rank][0] == items[item][0] and abs(found[q, rank][1] - true[row, item]) < 1e-6


@pytest.mark.parametrize("count", [3, 700, 4096, 60_001])
def test_near_pairs_hold_few_scores_and_miss_none(count):
    rng = np.random.default_rng(5)
    Q, X, k = rng.normal(size=(64, 8)), rng.normal(size=(count, 8)), 5
    barred = rng.random((64, count)) < 0.3
    tracemalloc.start()
    row, col, distance = near_pairs(Q, X, k, barred)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12_000_000  # all scores at once would take 15 MB for the largest table
    found = set(zip(row.tolist(), col.tolist()))
    for q in range(len(Q)):
        exact = np.linalg.norm(X - Q[q], axis=1)
        exact[barred[q]] = np.inf
        nearest = [i for i in np.argsort(exact)[:k].tolist() if np.isfinite(exact[i])]
        assert all((q, i) in found for i in nearest)
    assert not barred[row, col].any()
    assert np.allclose(distance, np.linalg.norm(Q[row] - X[col], axis=1))


def test_scores_of_a_tile_fit_a_processor_cache():
    rng = np.random.default_rng(6)
    Q, X = rng.normal(size=(128, 32)), rng.normal(size=(32_768, 32))
    ordered = ordering(X)
    tracemalloc.start()
    near_pairs(Q, X, 2, None, ordered)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1_600_000


def test_items_are_not_copied_for_every_block_whose_queries_probe_them(spark):
    probes = "array(id % 20, (id * 7 + 3) % 20, (id * 7 + 3) % 20)"
    q = spark.range(400).selectExpr("id as _qk", "array(float(id), 1f) as _qv", f"transform({probes}, c -> int(c)) as _probes")
    it = spark.range(1000).selectExpr("id as _ik", "array(float(id), 0f) as _iv", "int(id % 20) as _cell", "id as _tie")
    asked, among = _blocks(q, it, scratch_path(spark, "blocks"), 8192, 8192)
    copies = [side.count().agg(F.sum("count")).first()[0] for side in (asked, among)]
    assert sum(copies) <= 2 * 400 + 1000
    found = nearest_neighbours(
        q, it, 3, query_key="_qk", query_vector="_qv", item_key="_ik", item_vector="_iv", query_probes="_probes", item_cell="_cell"
    )
    ranked = {}
    for r in found.orderBy("_qk", "rank").collect():
        ranked.setdefault(r[0], []).append(r["_ik"])
    for i in range(400):
        cells = {i % 20, (i * 7 + 3) % 20}
        assert ranked[i] == sorted((x for x in range(1000) if x % 20 in cells), key=lambda x: (abs(x - i), x))[:3]
