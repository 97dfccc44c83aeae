"""Embedding, product_final and question retrieval jobs.

``product_final`` is the searchable product table: current products with a
description embedding and their warranty text.  Embedding is the costly step
(a model call per text), so the embedded table is stored once per input
version in the workspace and every retrieval job reads it from there instead
of embedding again.

Questions are the distinct question-log rows with a non-blank input.  They
are embedded with the same embedder as the products (checked against the
index metadata) and searched either exactly (blocked kNN) or through the
inverted-file index.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StringType, StructField, StructType

from shelfwise.functions.language import WHITESPACE
from shelfwise.operators.embedding import DEFAULT_BATCH_SIZE, DEFAULT_EMBEDDER, embed, spread
from shelfwise.operators.ivf import SAMPLE_SIZE, build_index, choose_probes, index_metadata, search_index
from shelfwise.operators.knn import nearest_neighbours
from shelfwise.plans.products import current_products, read_product_feed
from shelfwise.plans.vectors import default_cells
from shelfwise.plans.warranties import read_warranty_files, warranty_rows
from shelfwise.sources.keyed import KeyedTable
from shelfwise.sources.tables import (
    path_exists,
    read_table,
    read_text,
    replace_table,
    scratch_path,
    table_location,
    workspace,
    write_snapshot,
    write_text,
)

# Renaming of product_data columns for the embedded product table.
RENAMES = {
    "uniqid": "Uniq_Id",
    "product_title": "Product_Title",
    "productdescription": "Product_Description",
    "combo_offers": "Combo_Offers",
    "stock_availibility": "Stock_Availability",
}
EMBEDDED_COLUMNS = ["Uniq_Id", "Product_Title", "Product_Description", "Combo_Offers", "Stock_Availability"]
VECTOR = "product_description_embedding"
FINAL_COLUMNS = [*EMBEDDED_COLUMNS, VECTOR, "warranty_info"]

FINAL_SCHEMA = StructType([StructField(c, ArrayType(FloatType()) if c == VECTOR else StringType()) for c in FINAL_COLUMNS])

SAMPLE_QUESTIONS = [
    "organic skin care products",
    "a moisturiser that is cruelty-free",
    "anti-aging products",
    "sunscreen with SPF above 50",
    "oil for hair",
]
SPF_QUESTION = "sunscreen with SPF above 50"
# The integer right after the first "SPF" (any case, optional spaces).
SPF_PATTERN = r"(?is)^.*?SPF *([0-9]*)"


# ---------------------------------------------------------------- inputs


def read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assistant_questions")


def distinct_questions(log: DataFrame) -> DataFrame:
    """One row per question id (repeated deliveries are identical rows)."""
    return log.dropDuplicates(["question_id"])


def askable(questions: DataFrame) -> DataFrame:
    """Questions whose input is present and not only white space."""
    blank = F.col("input").rlike(f"^[{WHITESPACE}]*$")
    return questions.where(F.col("input").isNotNull() & ~blank)


def questions_to_answer(log: DataFrame) -> DataFrame:
    return askable(distinct_questions(log))


def _rename(products: DataFrame) -> DataFrame:
    return products.withColumnsRenamed(RENAMES)


def embed_descriptions(products: DataFrame, embedder=DEFAULT_EMBEDDER, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Renamed product columns plus the description embedding, one row per product row."""
    renamed = spread(_rename(products))
    return renamed.select(
        *EMBEDDED_COLUMNS, embed("Product_Description", embedder, batch_size).alias(VECTOR)
    )


def attach_warranties(embedded: DataFrame, warranties: DataFrame) -> DataFrame:
    """Left join on ``Uniq_Id = product_id``: one row per match, or one with NULL text."""
    w = warranties.select(F.col("product_id").alias("_wid"), "warranty_info")
    return embedded.join(w, embedded["Uniq_Id"] == w["_wid"], "left").select(*FINAL_COLUMNS)


def input_signature(spark: SparkSession, data_dir: str, tables: list[str], extra: str) -> str:
    """Fingerprint of input files (path, length, modification time) plus settings."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [extra]
    for t in tables:
        p = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{t}.parquet")
        fs = p.getFileSystem(conf)
        for st in fs.listStatus(p):
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def stored_product_final(
    spark: SparkSession, data_dir: str, embedder=DEFAULT_EMBEDDER, part: str = "final"
) -> DataFrame:
    """product_final for these inputs and this embedder, built once per workspace.

    The embedded table is written before the warranty join, so embeddings
    are computed once per input version, never per downstream query.
    """
    sig = input_signature(spark, data_dir, ["product_feed", "warranty_files"], embedder.name)
    base = f"{workspace(spark)}/product_final/{sig}"
    if not path_exists(spark, f"{base}/_DONE"):
        products = current_products(read_product_feed(spark, data_dir))
        embedded_path = f"{base}/embedded"
        embed_descriptions(products, embedder).write.mode("overwrite").parquet(embedded_path)
        embedded = spark.read.parquet(embedded_path)
        final = attach_warranties(embedded, warranty_rows(read_warranty_files(spark, data_dir)))
        final.write.mode("overwrite").parquet(f"{base}/final")
        search_items(spark.read.parquet(f"{base}/final")).write.mode("overwrite").parquet(f"{base}/items")
        write_text(spark, f"{base}/_DONE", json.dumps({"model": embedder.name}))
    return spark.read.parquet(f"{base}/{part}")


def search_items(product_final: DataFrame) -> DataFrame:
    """Distinct product_final rows with an embedding: the items every search ranks."""
    return product_final.where(F.col(VECTOR).isNotNull()).distinct()


def stored_items(spark: SparkSession, data_dir: str, embedder=DEFAULT_EMBEDDER) -> DataFrame:
    """The search items of these inputs, stored beside product_final and read in place."""
    return stored_product_final(spark, data_dir, embedder, "items")


def distinct_texts(questions: DataFrame, embedder=DEFAULT_EMBEDDER) -> DataFrame:
    """Each distinct question text once, with its embedding.

    Shoppers ask the same few questions over and over; equal texts have equal
    vectors and equal neighbours, so each text is embedded and searched once.
    The distinct is an aggregate combined map-side, so hot texts cost nothing
    extra in the shuffle.
    """
    texts = spread(questions.select("input").distinct())
    return texts.select("input", embed("input", embedder).alias("embedding"))


def to_questions(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Every question with the ``hits`` of its text: an array ordered by rank, maybe empty.

    ``hits`` holds rows (input, rank, ...).  They become one row per text first, so that
    each question is joined once; adaptive execution splits the questions of a hot text.
    """
    columns = [c for c in hits.columns if c != "input"]
    per_text = hits.groupBy("input").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("hits"))
    joined = questions.select("question_id", "input").join(per_text, "input", "left")
    return joined.withColumn("hits", F.coalesce("hits", F.array().cast(per_text.schema["hits"].dataType)))


def hit_rows(found: DataFrame) -> DataFrame:
    """One row per question and hit."""
    return found.select("question_id", F.inline("hits"))


def embedded_questions(questions: DataFrame, embedder=DEFAULT_EMBEDDER) -> DataFrame:
    """Every question with the embedding of its text (each distinct text embedded once).

    Adaptive execution splits a hot text's partition of the question side.
    """
    vectors = distinct_texts(questions, embedder)
    return questions.select("question_id", "input").join(vectors, "input").select("question_id", "input", "embedding")


def knn_by_text(questions: DataFrame, items: DataFrame, k: int, columns: list[str] | None = None) -> DataFrame:
    """Every question with its top ``k`` items as ``hits``, searched once per distinct text."""
    hits = nearest_neighbours(
        distinct_texts(questions), items, k,
        query_key="input", query_vector="embedding",
        item_key="Uniq_Id", item_vector=VECTOR,
        item_columns=columns,
    )
    return to_questions(questions, hits)


def product_index(spark: SparkSession, data_dir: str, embedder=DEFAULT_EMBEDDER, cells: int | None = None) -> str:
    """Inverted-file index over the search items, built once per input version; returns its path."""
    items = stored_items(spark, data_dir, embedder)
    sig = input_signature(spark, data_dir, ["product_feed", "warranty_files"], f"{embedder.name}|{cells}")
    path = f"{workspace(spark)}/product_index/{sig}"
    if not path_exists(spark, f"{path}/metadata.json"):
        n = items.count()
        # Distinct rows may share a Uniq_Id; the row's content hash makes the index key unique.
        row_hash = F.sha2(F.to_json(F.struct(*[F.col(c) for c in items.columns])), 256)
        keyed = items.select(
            F.concat_ws("#", F.col("Uniq_Id"), row_hash).alias("_item"),
            "Uniq_Id", "Product_Title", VECTOR,
        )
        build_index(
            keyed,
            path,
            key="_item",
            vector=VECTOR,
            cells=cells or default_cells(n),
            model=embedder.name,
            dimension=embedder.dimension,
            extra_columns=["Uniq_Id", "Product_Title"],
        )
    return path


def check_model(spark: SparkSession, index_path: str, embedder) -> None:
    meta = index_metadata(spark, index_path)
    if meta["model"] != embedder.name or int(meta["dimension"]) != embedder.dimension:
        raise ValueError(
            f"questions embedded with {embedder.name} cannot search an index built with {meta['model']}"
        )


def knn_products(questions: DataFrame, items: DataFrame, k: int, columns: list[str] | None = None) -> DataFrame:
    return nearest_neighbours(
        questions, items, k,
        query_key="question_id", query_vector="embedding",
        item_key="Uniq_Id", item_vector=VECTOR,
        item_columns=columns,
    )


def passages(found: DataFrame) -> DataFrame:
    """Hits as an ordered list of ``{page_content}`` per question; no hits gives ``[]``."""
    pages = F.transform("hits", lambda h: F.struct(h["Product_Title"].alias("page_content")))
    return found.select("question_id", "input", pages.alias("passages"))


def spf_value(title, description):
    """SPF number of an item: after the first ``SPF`` of the title, else of the description."""
    def after_spf(c):
        digits = F.regexp_extract(F.coalesce(c, F.lit("")), SPF_PATTERN, 1)
        return F.when(digits != "", digits.try_cast("int"))

    return F.coalesce(after_spf(F.col(title)), after_spf(F.col(description)))


def fixed_questions(spark: SparkSession, texts: list[str]) -> DataFrame:
    rows = [(i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "question_no int, input string")


# ---------------------------------------------------------------- jobs


def embed_product_descriptions(spark: SparkSession, data_dir: str, table: str = "product_info_embedd") -> DataFrame:
    """Embed current product descriptions and replace ``product_info_embedd``."""
    products = current_products(read_product_feed(spark, data_dir))
    return replace_table(embed_descriptions(products), table)


def embed_product_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    products = current_products(read_product_feed(spark, data_dir))
    return products.select("uniqid", "product_title", embed("product_title").alias("title_embedding"))


def final_table(spark: SparkSession, path: str | None = None) -> KeyedTable:
    """product_final as a table that records which products each change touched."""
    return KeyedTable(spark, path or table_location(spark, "product_final"), "Uniq_Id", FINAL_SCHEMA)


def build_product_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ``product_info_embedd`` and ``product_final``, and record which products changed.

    ``final_table(spark)`` opens the table later; the view ``product_final`` shows it to SQL.
    """
    products = current_products(read_product_feed(spark, data_dir))
    embedded = replace_table(embed_descriptions(products), "product_info_embedd")
    warranties = warranty_rows(read_warranty_files(spark, data_dir))
    rows = write_snapshot(attach_warranties(embedded, warranties), scratch_path(spark, "product-final-rows"))
    final = final_table(spark)
    final.merge(final.changes_to(rows), rows)
    out = final.read()
    out.createOrReplaceTempView("product_final")
    return out


def embed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every question with the model that product_final is embedded with."""
    return embedded_questions(questions_to_answer(read_questions(spark, data_dir)))


def question_product_knn(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    items = stored_items(spark, data_dir)
    questions = questions_to_answer(read_questions(spark, data_dir))
    return hit_rows(knn_by_text(questions, items, k)).select("question_id", "rank", "Uniq_Id", "distance")


def sample_question_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    items = stored_items(spark, data_dir)
    questions = fixed_questions(spark, SAMPLE_QUESTIONS).select(
        F.col("question_no").alias("question_id"), "input", embed("input").alias("embedding")
    )
    hits = knn_products(questions, items, k, ["Product_Title", "Product_Description"])
    return hits.select(
        F.col("question_id").alias("question_no"), "rank", "Uniq_Id", "Product_Title", "Product_Description", "distance"
    )


def spf_filtered_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Rank only items whose SPF exceeds 50; the filter runs before ranking."""
    items = stored_items(spark, data_dir).withColumn(
        "spf", spf_value("Product_Title", "Product_Description")
    ).where(F.col("spf") > 50)
    question = fixed_questions(spark, [SPF_QUESTION]).select(
        F.col("question_no").alias("question_id"), embed("input").alias("embedding")
    )
    hits = knn_products(question, items, k, ["spf"])
    return hits.select("rank", "Uniq_Id", "spf", "distance")


def retrieve_product_passages(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    items = stored_items(spark, data_dir)
    questions = questions_to_answer(read_questions(spark, data_dir))
    return passages(knn_by_text(questions, items, k, ["Product_Title"]))


def question_probes(spark: SparkSession, path: str, questions: DataFrame, k: int) -> int:
    """How many cells of the index at ``path`` questions need; measured on the first call and stored beside the index."""
    stored = f"{path}/question_probes_{k}"
    if not path_exists(spark, stored):
        some = questions.orderBy(F.xxhash64("question_id"), "question_id").limit(SAMPLE_SIZE)
        texts = some.groupBy("input").agg(F.count("*").alias("questions")).withColumn("embedding", embed("input"))
        sample = write_snapshot(texts, scratch_path(spark, "sampled-questions"))
        probes = choose_probes(spark, path, sample, k, query_key="input", query_vector="embedding", weight="questions")
        write_text(spark, stored, str(probes))
    return int(read_text(spark, stored))


def indexed_question_search(
    spark: SparkSession, data_dir: str, k: int = 5, nprobe: int | None = None, cells: int | None = None
) -> DataFrame:
    """The nearest products of every question, from ``nprobe`` index cells or as many as questions need."""
    path = product_index(spark, data_dir, cells=cells)
    check_model(spark, path, DEFAULT_EMBEDDER)
    questions = questions_to_answer(read_questions(spark, data_dir))
    hits = search_index(
        spark, path, distinct_texts(questions), k,
        query_key="input", query_vector="embedding", nprobe=nprobe or question_probes(spark, path, questions, k),
        item_columns=["Uniq_Id"], tie_key="Uniq_Id",
    )
    per_text = hits.select("input", "rank", "Uniq_Id", "distance")
    return hit_rows(to_questions(questions, per_text)).select("question_id", "rank", "Uniq_Id", "distance")

