"""Near-duplicates, benchmark leaks and toxicity on small made-up texts."""

import random
import tracemalloc
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.components import components
from shelfwise.llm.decontamination import with_leaks
from shelfwise.llm.near_duplicates import BATCH, MISS, fewest_matches, near_duplicates
from shelfwise.llm.toxicity import ToxicityChain, fit_toxicity, toxicity

RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=6)) for _ in range(900)]


def text(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


def edited(words, *places):
    out = words.split()
    for p in places:
        out[p] = "changed"
    return " ".join(out)


def groups_by_brute_force(rows, size):
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group, sets


def test_near_duplicates_match_brute_force(spark):
    base, chain = text(120), text(100)
    rows = [(70, base), (7, base.upper()), (8, edited(base, 3)), (9, edited(base, 3, 60)), (1, edited(base, 10, 40, 80))]
    rows += [(20 + k, edited(chain, *range(k))) for k in range(0, 40, 5)]  # neighbours are alike, the ends are not
    rows += [(60, None), (61, ""), (62, " \t\n"), (63, "one two"), (64, "One  two"), (65, "two one"), (66, text(20000))]
    rows += [(100 + k, text(40)) for k in range(30)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    group, sets = groups_by_brute_force(rows, 4)
    found = near_duplicates(docs, shingle=4).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in found} == {i: (g, len(sets[i]), i == g) for i, g in group.items()}
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("similarity", [0.5, 0.7, 0.8, 0.9, 0.95])
def test_all_checks_together_keep_links_at_the_threshold(similarity):
    step = np.array([comb(BATCH, m) * similarity**m * (1 - similarity) ** (BATCH - m) for m in range(BATCH + 1)])
    matches = np.ones(1)  # probability of each number of matches among pairs still compared
    for fewest in fewest_matches(similarity, MISS):
        matches = np.convolve(matches, step)
        matches[:fewest] = 0
    assert 1 - matches.sum() <= MISS <= 1e-4


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, 90), (90, 95), (95, 90)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 61)} | {100: 90, 95: 90}


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    items = [(k, text(n)) for k, n in enumerate((3, 9, 14, 23, 37, 60, 130))]
    rows = [(k, f"{text(200)} {t.upper().replace(' ', ', ')}! {text(50)}") for k, t in items]
    rows += [(10, text(300)), (11, None), (12, ""), (13, items[5][1]), (14, text(90) + " " + edited(items[6][1], 70) + " " + text(9))]
    rows += [(15, edited(items[3][1], *range(0, 23, 4)))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")
    found = {r.doc_id: r.leaked_items for r in with_leaks(docs, bench).collect()}
    assert found == {**{k: [k] for k, _ in items}, 10: [], 11: [], 12: [], 13: [5], 14: [6], 15: []}
    assert with_leaks(docs, bench.limit(0)).where(F.size("leaked_items") > 0).count() == 0


def test_toxicity_on_unseen_documents(spark):
    # "badword" and "worseword" stand for abuse in these made-up texts.
    rows = [(k, text(60) + (" badword" if k % 5 == 0 else "") + (" worseword" if k % 10 == 0 else "") + " " + text(20)) for k in range(900)]
    docs = spark.createDataFrame([*rows, (2000, None), (2001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0), int(k % 10 == 0)) for k in range(600)] + [(None, 1, 1), (700, None, 1)], "doc_id long, bad int, worse int")
    chain = fit_toxicity(docs, labels, {"bad": F.col("bad") == 1, "worse": F.col("worse") == 1})
    found = {r.doc_id: r for r in docs.select("doc_id", toxicity(F.col("text"), chain).alias("p")).select("doc_id", "p.*").collect()}
    unseen = range(600, 900)
    assert np.mean([(found[k].bad > 0.5) == (k % 5 == 0) for k in unseen]) > 0.98
    assert np.mean([(found[k].worse > 0.5) == (k % 10 == 0) for k in unseen]) > 0.98
    assert found[2000].bad < 0.5 and found[2001].bad < 0.5
    empty = fit_toxicity(docs, labels.limit(0), {"bad": F.col("bad") == 1})
    assert docs.select(toxicity(F.col("text"), empty)["bad"].alias("p")).where("p > 0.5").count() == 0


def test_fitting_holds_little_besides_the_words():
    rng = np.random.default_rng(2)
    row, word = np.repeat(np.arange(4000), 300), rng.integers(0, 50_000, 1_200_000).astype(np.uint64)
    truth = (rng.random((4000, 2)) < 0.2).astype(float)
    tracemalloc.start()
    ToxicityChain(["bad", "worse"]).fit(row, word, truth)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4.5 * word.nbytes
