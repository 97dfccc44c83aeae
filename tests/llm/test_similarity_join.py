"""Groups of similar documents against brute force, also where groups take several blocks."""

import random

import numpy as np
import pytest

from shelfwise.llm import groups
from shelfwise.llm.jobs import duplicate_groups, similarity_groups
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.similarity_join import fragment_keys, overlaps, similar_documents

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefgh", k=5)) for _ in range(3000)]
text = lambda n: " ".join(RANDOM.choices(WORDS, k=n))


def edited(words, changes):
    out = words.split()
    for _ in range(changes):
        out[RANDOM.randrange(len(out))] = RANDOM.choice(WORDS)
    return " ".join(out)


def brute_force(rows, size, percent):
    """(number of shingles, component) of each id."""
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        sets.setdefault(i, set()).update({tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, 1))} if w else ())
    group, changed = {i: i for i in sets}, True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return {i: (len(s), group[i]) for i, s in sets.items()}


def rows_with_near_copies():
    passage, big = text(60), text(200)
    rows = [(1000 + k, edited(big, RANDOM.randrange(12))) for k in range(150)]
    rows += [(2000 + k, f"{text(40)} {passage} {text(RANDOM.randrange(60))}") for k in range(60)]
    for k in range(40):
        base = text(RANDOM.choice([3, 5, 8, 11, 15, 24, 40, 90]))
        rows += [(100 * k + j + 10000, edited(base, j % 3)) for j in range(4)]
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "One  two"), (6, "two one"), (7, text(20000))]
    return rows


@pytest.mark.parametrize("percent", [60, 85, 95])
def test_linked_sets_have_a_key_in_common(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 40), 100, 333, 1000] * 4:
        grams = np.unique(rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
        allowed = rng.integers(0, size + 1)
        other = np.unique(np.concatenate([grams[allowed // 2 :], rng.integers(0, 1 << 63, allowed - allowed // 2, np.uint64)]))
        shared = len(np.intersect1d(grams, other))
        linked = 100 * shared >= percent * (len(grams) + len(other) - shared)
        if linked and shared < max(len(grams), len(other)):
            assert np.isin(fragment_keys(grams, percent), fragment_keys(other, percent)).any()
        assert overlaps([grams, other], percent)[0, 1] == linked


@pytest.mark.parametrize("block", [1000, 20])
def test_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(groups, "BLOCK_NODES", block)
    rows = rows_with_near_copies()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, 4, 85).collect()}
    assert found == brute_force(rows, 4, 85)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, 4, 80).collect()}
    assert found == brute_force(rows, 4, 80)


def test_repeated_rows_cost_no_pairs(spark):
    base = text(100)
    rows = [(1, base), (2, edited(base, 1)), (None, base)] * 300 + [(3, text(50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for operator in (similar_documents, near_duplicates):
        found = operator(docs).groupBy("doc_id", "component_id").count().collect()
        assert sorted(map(tuple, found), key=str) == [(1, 1, 300), (2, 1, 300), (3, 3, 1), (None, None, 300)]
        assert operator(docs.limit(0)).count() == 0


def test_the_jobs_join_groups_at_their_thresholds(spark, tmp_path):
    rows = rows_with_near_copies()[150:]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_groups(spark, str(tmp_path)).collect()}
    assert found == brute_force(rows, 4, 85)
    near = brute_force(rows, 4, 80)
    assert {tuple(r) for r in duplicate_groups(spark, str(tmp_path)).collect()} == {(i, n, c, i == c) for i, (n, c) in near.items()}
