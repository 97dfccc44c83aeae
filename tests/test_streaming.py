import os
import random

import numpy as np
import pyarrow.parquet as pq
from shelfwise.plans import catalogue, streams
from shelfwise.sources.tables import local_path, scratch_path
from shelfwise.streaming.jobs import land_questions, upsert_catalogue


def split_into_files(src: str, folder: str, name: str, parts: int, seed: int, start: int = 0, replay: bool = True):
    """Write the rows of ``src`` in shuffled order as several files, replaying some rows."""
    table = pq.read_table(src)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    if replay:
        order += order[: len(order) // 10]
    chunks = np.array_split(np.array(order), parts)
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks):
        pq.write_table(table.take(chunk), os.path.join(folder, f"{name}-{start + i:03d}.parquet"))


def test_upsert_is_independent_of_batches_and_restarts(spark, sf001, tmp_path):
    landing = str(tmp_path / "changes")
    src = os.path.join(sf001, "catalogue_changes.parquet")
    split_into_files(src, landing, "changes", parts=3, seed=1)
    run = scratch_path(spark, "test-upsert")
    first = upsert_catalogue(spark, landing, "changes-*.parquet", f"{run}/t", f"{run}/c", max_files_per_trigger=1)
    assert first.count() > 0
    # More files land (a full replay in another order); the restarted job must not change the result.
    split_into_files(src, landing, "changes", parts=2, seed=2, start=10)
    final = upsert_catalogue(spark, landing, "changes-*.parquet", f"{run}/t", f"{run}/c", max_files_per_trigger=1)
    expected = catalogue.latest_catalogue_state(spark, sf001)
    cols = expected.columns
    assert final.select(*cols).exceptAll(expected).count() == 0
    assert expected.exceptAll(final.select(*cols)).count() == 0


def test_question_intake_collapses_copies_across_batches(spark, sf001, tmp_path):
    landing = str(tmp_path / "questions")
    split_into_files(os.path.join(sf001, "assistant_questions.parquet"), landing, "log", parts=3, seed=9)
    run = scratch_path(spark, "test-intake")
    table = land_questions(spark, landing, "log-*.parquet", f"{run}/t", f"{run}/c", max_files_per_trigger=1)
    src = spark.read.parquet(os.path.join(sf001, "assistant_questions.parquet"))
    assert table.count() == src.select("question_id").distinct().count()
    assert table.exceptAll(src.dropDuplicates()).count() == 0
    # A second run over the same files adds nothing.
    again = land_questions(spark, landing, "log-*.parquet", f"{run}/t", f"{run}/c")
    assert again.count() == table.count()
    assert local_path("file:/x") == "/x"


def test_upsert_reads_a_change_feed_that_is_a_folder(spark, sf001, tmp_path):
    changes = spark.read.parquet(os.path.join(sf001, "catalogue_changes.parquet")).limit(200)
    changes.repartition(3).write.parquet(str(tmp_path / "catalogue_changes.parquet"))
    expected = catalogue.latest_catalogue_state(spark, str(tmp_path))
    found = streams.catalogue_upsert_stream(spark, str(tmp_path)).select(*expected.columns)
    assert 0 < found.count() == expected.count() and found.exceptAll(expected).count() == 0


def test_intake_reads_a_question_log_that_is_a_folder(spark, tmp_path):
    # Made-up questions; the second is delivered twice.
    log = spark.createDataFrame([(1, "Any soap?"), (2, "Any tea?"), (2, "Any tea?"), (3, None)], "question_id long, input string")
    log.repartition(2).write.parquet(str(tmp_path / "assistant_questions.parquet"))
    landed = streams.question_intake_stream(spark, str(tmp_path))
    assert sorted(map(tuple, landed.collect())) == [(1, "Any soap?"), (2, "Any tea?"), (3, None)]


def test_index_sync_reads_a_change_feed_that_is_a_folder(spark, sf001, tmp_path):
    for table in ("catalogue_changes", "product_vectors"):
        spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).limit(60).repartition(2).write.parquet(str(tmp_path / f"{table}.parquet"))
    state = catalogue.latest_catalogue_state(spark, str(tmp_path)).where("size(embedding) = 1024").select("uniqid", "version")
    synced = streams.sync_vector_index(spark, str(tmp_path), cells=2).select("uniqid", "version")
    assert 0 < synced.count() == state.count() and synced.exceptAll(state).count() == 0


def test_answers_stream_reads_a_question_log_that_is_a_folder(spark, sf001, tmp_path):
    for table in ("assistant_questions", "product_feed", "warranty_files"):
        spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).limit(50).write.parquet(str(tmp_path / f"{table}.parquet"))
    log = spark.read.parquet(str(tmp_path / "assistant_questions.parquet"))
    answered = streams.answer_questions_stream(spark, str(tmp_path)).select("question_id")
    asked = log.where("trim(input) <> ''").select("question_id").distinct()
    assert 0 < answered.count() == asked.count() and answered.exceptAll(asked).count() == 0
