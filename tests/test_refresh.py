"""Keyed tables, the refresh of product_final and the index that follows it.  All rows are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.operators.embedding import DEFAULT_EMBEDDER, embed_texts
from shelfwise.plans.products import current_catalogue
from shelfwise.plans.refresh import (
    VALUE_COLUMNS, incremental_product_final, index_table, refresh_product_final, sync_index, sync_product_final_index,
)
from shelfwise.plans.retrieval import FINAL_COLUMNS, VECTOR, build_product_final, final_table
from shelfwise.plans.warranties import read_warranty_files, warranty_rows
from shelfwise.sources.keyed import ConcurrentChange, KeyedTable

PAIRS = StructType().add("id", "string").add("value", "long")
PRODUCT = "uniqid string, product_title string, productdescription string, combo_offers string, stock_availibility string"


def pairs(spark, rows):
    return spark.createDataFrame(rows, PAIRS)


def test_merges_equal_a_dictionary_and_touch_few_buckets(spark, tmp_path):
    table, expected, rng = KeyedTable(spark, str(tmp_path / "t"), "id", PAIRS, keys_per_bucket=10), {}, random.Random(3)
    assert table.read().count() == 0
    for number in range(1, 5):
        batch = {f"k{rng.randrange(80)}": [rng.randrange(9)] * rng.randrange(3) for _ in range(60 if number == 1 else 2)}
        before = table.version()
        keys = spark.createDataFrame([(k,) for k in batch], "id string")
        # A row of a key that is not named and one without a key change nothing.
        rows = [(k, v) for k, values in batch.items() for v in values] + [("other", 1), (None, 2)]
        assert table.merge(keys, pairs(spark, rows), position=number * 7) == number
        expected.update(batch)
        now = table.version()
        assert sorted(map(tuple, table.read().collect())) == sorted((k, v) for k, values in expected.items() for v in values)
        assert now["position"] == number * 7
        if number > 1:
            assert sum(before["folders"].get(b) != f for b, f in now["folders"].items()) <= 2
            assert {r.id for r in table.changed_keys(number - 1, number).collect()} == set(batch)
    some = spark.createDataFrame([("k1",), ("k2",), ("none",)], "id string")
    assert sorted(r.value for r in table.read(some).collect()) == sorted(expected.get("k1", []) + expected.get("k2", []))


def test_changes_count_repeated_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "id", PAIRS)
    first = pairs(spark, [("same", 1), ("same", 2), ("twice", 3), ("gone", 4), ("changed", None), (None, 1)])
    assert table.merge(table.changes_to(first), first) == 1
    second = pairs(spark, [("same", 2), ("same", 1), ("twice", 3), ("twice", 3), ("changed", 5), ("new", None)])
    found = {tuple(r) for r in table.changes_to(second).collect()}
    assert found == {("twice", "update"), ("gone", "delete"), ("changed", "update"), ("new", "insert")}


def test_only_one_of_two_writers_publishes_a_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "id", PAIRS)
    rows = pairs(spark, [("a", 1)])
    table.merge(rows.select("id"), rows)
    with pytest.raises(ConcurrentChange):
        table._publish(table.version())
    assert table.read().count() == 1


def exports():
    """Three states of a small catalogue: products come, go, change, and share an id for a while."""
    row = lambda i, text: (i, f"title {text}", text, None, "YES")
    first = [row(f"p{i}", f"cream number {i} with oil") for i in range(30)] + [row("blank", None), row("two", "a"), row("back", "soap")]
    second = [r for r in first if r[0] != "p3"] + [row("back", "other soap"), row("new", "fresh gel")]
    second = [row("p4", "now a shampoo") if r[0] == "p4" else r for r in second] + [row("two", "b")]
    third = [r for r in second if r != row("back", "soap")] + [row("p3", "returned balm")]
    return first, second, third


@pytest.mark.parametrize("syncs", [(0, 1, 2), (0, 2), (2,)])
def test_synced_index_equals_a_rebuild(spark, tmp_path, syncs):
    final = final_table(spark, str(tmp_path / "final"))
    final.keys_per_bucket = 8
    centroids = np.stack(embed_texts(["cream oil", "soap", "fresh shampoo"], DEFAULT_EMBEDDER)).astype(float)
    warranties = spark.createDataFrame([("p1", "one year"), ("p2", "a"), ("p2", "b")], "product_id string, warranty_info string")
    for step, rows in enumerate(exports()):
        refresh_product_final(final, spark.createDataFrame(rows, PRODUCT), warranties)
        if step in syncs:
            # Opened anew each time, as after a stop.
            sync_index(final, index_table(spark, str(tmp_path / "index"), final), centroids)
    index = index_table(spark, str(tmp_path / "index"), final)
    version = index.version()
    assert sync_index(final, index, centroids) == 0 and index.version() == version
    assert refresh_product_final(final, spark.createDataFrame(exports()[-1], PRODUCT), warranties) == 3

    anew = spark.createDataFrame(exports()[-1], PRODUCT)
    texts = {r.uniqid: r.productdescription for r in anew.collect()}
    found = {r.Uniq_Id: r for r in index.read().collect()}
    assert set(found) == set(texts) - {"blank", "two", "p2"} and index.read().count() == len(found)
    vectors = dict(zip(texts, embed_texts(list(texts.values()), DEFAULT_EMBEDDER)))
    for i, r in found.items():
        assert r.Product_Description == texts[i] and np.allclose(r[VECTOR], vectors[i])
        assert r.cell == int(np.argmin(((centroids - np.array(r[VECTOR])) ** 2).sum(axis=1)))
    assert found["p1"].warranty_info == "one year"


def test_only_new_descriptions_are_embedded(spark, tmp_path):
    final = final_table(spark, str(tmp_path / "final"))
    first, second, _ = exports()
    no_warranty = spark.createDataFrame([], "product_id string, warranty_info string")
    refresh_product_final(final, spark.createDataFrame(first, PRODUCT), no_warranty)
    stored = final.read().withColumn(VECTOR, F.when(F.col(VECTOR).isNotNull(), F.array(F.lit(7.0).cast("float"))))
    final.merge(stored.select("Uniq_Id").distinct(), stored)  # marks every stored vector
    retitled = [(i, "new title", *rest) if i == "p5" else (i, t, *rest) for i, t, *rest in second]
    refresh_product_final(final, spark.createDataFrame(retitled, PRODUCT), no_warranty)
    embedded = {r.Product_Description for r in final.read().where(F.size(VECTOR) > 1).collect()}
    assert embedded == {"now a shampoo", "other soap", "fresh gel", "b"}


def test_jobs_agree_on_whole_exports(spark, sf001):
    built = build_product_final(spark, sf001)
    products = current_catalogue(spark, sf001)
    warranties = warranty_rows(read_warranty_files(spark, sf001))
    matches = products.join(warranties, F.col("uniqid") == F.col("product_id"), "left")
    assert built.count() == matches.count() == spark.table("product_final").count()
    again = final_table(spark).version()["version"]
    assert refresh_product_final(final_table(spark), products, warranties) == again

    refreshed = incremental_product_final(spark, sf001)
    assert refreshed.columns == FINAL_COLUMNS
    assert built.select(VALUE_COLUMNS).exceptAll(refreshed.select(VALUE_COLUMNS)).isEmpty() and refreshed.count() == built.count()

    index = sync_product_final_index(spark, sf001)
    single = built.distinct().groupBy("Uniq_Id").count().where("count = 1").select("Uniq_Id")
    expected = built.distinct().where(F.col(VECTOR).isNotNull()).join(single, "Uniq_Id", "left_semi")
    assert index.select(VALUE_COLUMNS).exceptAll(expected.select(VALUE_COLUMNS)).isEmpty() and index.count() == expected.count()
