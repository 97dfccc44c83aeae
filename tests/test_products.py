import os
import uuid

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import language, products
from shelfwise.sources.csv import read_csv
from shelfwise.sources.tables import append_table, ensure_table, replace_table


def test_malformed_and_loaded_rows_cover_the_feed(spark, odd):
    feed = products.read_product_feed(spark, odd)
    assert products.typed_products(feed).count() + products.malformed_products(feed).count() == feed.count()


def test_current_products_shuffle_once(spark, sf001):
    plan = products.current_catalogue(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # The window and the distinct share one hash partitioning on uniqid.
    assert plan.count("Exchange hashpartitioning") <= 1, plan


def test_csv_reading_quotes_newlines_and_malformed(spark, tmp_path):
    path = tmp_path / "export.csv"
    # Made-up export rows for the test: a quoted newline, doubled quotes, a short and a long record.
    path.write_text(
        'a,b,c\n'
        '1,"q ""z""","line one\nline two"\n'
        '2,only-two\n'
        '3,x,y,extra\n'
        '4,,"  "\n',
        encoding="utf-8",
    )
    kept = read_csv(spark, str(path), ["a", "b", "c"], mode="DROPMALFORMED").orderBy("a").collect()
    assert [(r.a, r.b, r.c) for r in kept] == [("1", 'q "z"', "line one\nline two"), ("4", None, "  ")]
    permissive = read_csv(spark, str(path), ["a", "b", "c"]).orderBy("a").collect()
    assert [r.corrupt_record is not None for r in permissive] == [False, True, True, False]
    assert permissive[0].source_file.endswith("export.csv")


def test_csv_columns_are_matched_by_header_name(spark, tmp_path):
    (tmp_path / "export.csv").write_text("B Name,A\nb1,a1\n", encoding="utf-8")
    row = read_csv(spark, str(tmp_path), ["a", "b_name"], keep_source_file=False).first()
    assert (row.a, row.b_name) == ("a1", "b1")
    with pytest.raises(ValueError):
        read_csv(spark, str(tmp_path), ["a", "c"])


def test_export_without_a_date_folder_has_no_date(spark):
    df = spark.createDataFrame([("exports/2026-02-01/p.csv",), ("exports/p.csv",), ("x/2026-13-45/p.csv",)], "source_file string")
    assert [str(r[0]) for r in df.select(products.export_date("source_file")).collect()] == ["2026-02-01", "None", "None"]


def test_loads_are_logged(spark, odd):
    rows = products.ingest_product_feed(products.read_product_feed(spark, odd), "logged_products")
    logged = spark.table("load_log").where("table_name = 'logged_products'").collect()
    assert [r.rows for r in logged][-1] == rows


def test_table_sinks_append_and_replace(spark):
    name = f"sink_probe_{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    ensure_table(spark, name, df.schema)
    ensure_table(spark, name, df.schema)
    assert append_table(df, name) == 2
    assert append_table(df, name) == 2
    assert spark.table(name).count() == 4
    replaced = replace_table(spark.table(name).where(F.col("id") == 1), name)
    assert replaced.count() == 2
    assert spark.table(name).count() == 2


def test_ingest_appends_on_rerun(spark, sf001):
    feed = products.read_product_feed(spark, sf001)
    before = spark.table("product_data").count() if spark.catalog.tableExists("product_data") else 0
    n1 = products.ingest_product_feed(feed)
    n2 = products.ingest_product_feed(feed)
    assert n1 == n2 == products.typed_products(feed).count()
    assert spark.table("product_data").count() == before + n1 + n2


def test_export_changes_rebuild_the_newer_snapshot(spark, sf001):
    feed = products.read_product_feed(spark, sf001)
    rows = products.typed_products(feed, with_export_date=True).where(F.col("uniqid") != "")
    dates = sorted(r[0] for r in rows.select("export_date").distinct().collect())
    changes = products.export_changes(feed)
    old_ids = {r[0] for r in rows.where(F.col("export_date") == dates[0]).select("uniqid").distinct().collect()}
    new_ids = {r[0] for r in rows.where(F.col("export_date") == dates[1]).select("uniqid").distinct().collect()}
    kinds = {(r.uniqid, r.change_type) for r in changes.collect()}
    inserted = {u for u, k in kinds if k == "insert"}
    deleted = {u for u, k in kinds if k == "delete"}
    assert (old_ids - deleted) | inserted == new_ids
