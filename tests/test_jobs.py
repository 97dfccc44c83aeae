"""Jobs and sinks on small tables.  All rows are made up."""

import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators.embedding import DEFAULT_EMBEDDER, embed_texts
from shelfwise.plans import streams
from shelfwise.plans.language import refine, with_language
from shelfwise.plans.warranties import ingest_warranty_folder
from shelfwise.sources.tables import ensure_table, insert_into, replace_table
from tests.test_documents import make_docx

WARRANTIES = "product_id string, warranty_info string"


def vectors_of(texts):
    return dict(zip(texts, embed_texts(texts, DEFAULT_EMBEDDER)))


def test_warranty_folder_fills_both_tables(spark, tmp_path):
    folder = tmp_path / "warranty docs"
    (folder / "old").mkdir(parents=True)
    text = make_docx("<w:p><w:r><w:t>Two years</w:t></w:r></w:p>")
    for name, content in {
        "Warranty_a b%20.docx": text, "Warranty_bad.docx": b"no zip", "Warranty_.docx": text, "warranty_c.docx": text, "old/Warranty_d.docx": text,
    }.items():
        (folder / name).write_bytes(content)
    rows = ingest_warranty_folder(spark, str(folder), "folder_warranties", "folder_quarantine")
    assert [tuple(r) for r in rows.collect()] == [("a b%20", "Two years")]
    assert [tuple(r) for r in spark.table("folder_warranties").collect()] == [("a b%20", "Two years")]
    assert [(r.product_id, r.length) for r in spark.table("folder_quarantine").collect()] == [("bad", 6)]


def test_insert_goes_by_position_and_adds_up(spark):
    frame = spark.createDataFrame([("a", 1)], "name string, n long")
    ensure_table(spark, "inserted_rows", frame.schema)
    assert insert_into(frame, "inserted_rows") == 1
    assert insert_into(spark.createDataFrame([("b", 2), ("c", 3)], "other string, m long"), "inserted_rows") == 2
    assert sorted(map(tuple, spark.table("inserted_rows").collect())) == [("a", 1), ("b", 2), ("c", 3)]


def test_replaced_table_never_goes_missing(spark, monkeypatch):
    replace_table(spark.range(3).toDF("n"), "replaced_rows")
    ran, run = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, query, *args, **kw: ran.append(query) or run(self, query, *args, **kw))
    # The table may be an input of what replaces it.
    assert replace_table(spark.table("replaced_rows").select((F.col("n") + 10).alias("n")), "replaced_rows").count() == 3
    assert sorted(r.n for r in spark.table("replaced_rows").collect()) == [10, 11, 12]
    assert not any("DROP" in query for query in ran)
    other = replace_table(spark.createDataFrame([("x",)], "text string"), "replaced_rows")
    assert [tuple(r) for r in other.collect()] == [("x",)] and spark.table("replaced_rows").columns == ["text"]


def test_refined_and_split_products(spark):
    english = "This soap cleans your skin and it is good for the whole family"
    german = "Diese Seife reinigt die Haut und ist gut für die ganze Familie"
    flags = "product_title_needs_translation boolean, product_description_needs_translation boolean"
    rows = [("en", english, english, True, True), ("de", english, german, True, True), ("plain", english, english, False, False)]
    products = spark.createDataFrame(rows, f"uniqid string, product_title string, productdescription string, {flags}")
    assert [r.uniqid for r in refine(products).collect()] == ["en"]
    assert {r.uniqid for r in refine(products, keep_unflagged=True).collect()} == {"en", "plain"}
    assert {r.uniqid: r.language for r in with_language(products).collect()} == {"en": "en", "de": "de", "plain": "en"}


def test_stream_called_with_its_state_continues(spark, tmp_path):
    data, state = tmp_path / "data", str(tmp_path / "state")
    schema = "question_id long, input string"
    log = str(data / streams.QUESTION_FILES)
    spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], schema).toPandas().pipe(lambda t: data.mkdir() or t.to_parquet(log))
    assert streams.question_intake_stream(spark, str(data), state).count() == 2
    assert streams.question_intake_stream(spark, str(data), state).count() == 2
    commits = list((tmp_path / "state" / "checkpoint" / "commits").glob("[0-9]*"))
    assert len(commits) == 1  # the second call found nothing new
