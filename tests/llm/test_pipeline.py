"""The corpus pipeline on small made-up documents."""

import random

import corpus_pipeline
from shelfwise.llm.near_duplicates import without_near_duplicates

RANDOM = random.Random(9)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=6)) for _ in range(2000)]
text = lambda n: " ".join(RANDOM.choices(WORDS, k=n))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def rows_of(pairs):
    return [(i, t, "en", "made up", len(t or "")) for i, t in pairs]


def test_copies_are_decided_row_by_row(spark):
    one, two, three = text(80), text(80), text(80)
    pairs = [(5, one), (5, one), (5, two), (6, two + " end"), (None, three), (None, three), (None, one), (7, text(50)), (8, None), (9, None), (8, None)]
    found = without_near_duplicates(spark.createDataFrame(rows_of(pairs), SCHEMA)).collect()
    kept = sorted(((r.doc_id, r.text) for r in found), key=str)
    # Text one has no row with an id of its own, so one of its rows stays, whichever it is.
    assert len(kept) == 6 and sum(t == one for _, t in kept) == 1
    assert {(6, two + " end"), (None, three), (7, pairs[7][1]), (8, None), (9, None)} <= set(kept)


def test_clean_documents_pass_every_stage_and_others_go(spark, tmp_path):
    # "badword" stands for abuse in these made-up texts.
    clean = [(k, text(120)) for k in range(400)]
    toxic = [(k, f"{text(60)} badword {text(20)} badword") for k in range(1000, 1100)]
    copies = [(2000 + k, t + " tail") for k, t in clean[:30]] + [clean[7]] * 3
    passage = text(40)
    leaks = [(3000 + k, f"{text(50)} {passage} {text(50)}") for k in range(5)]
    odd = [(4000, None), (4001, ""), (4002, "word " * 30000)]
    spark.createDataFrame(rows_of(clean + toxic + copies + leaks + odd), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, 1, 0) for i, _ in clean[:300]] + [(i, 1, 1) for i, _ in toxic[:80]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    starts = sorted(r.doc_id for r in pieces if r.start == 0)
    assert starts == sorted([i for i, _ in clean] + [i for i, _ in odd])
    assert all(r.offset + r.length <= 2048 for r in pieces)
