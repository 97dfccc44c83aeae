"""Warranty document jobs: name rules, Word extraction, quarantine, coverage, join.

Files are decided on by name first (cheap, native expressions); only accepted
files reach the Word parser, which runs as a vectorised UDF on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfwise.functions.filenames import is_accepted_name, product_id_from_name, relative_name
from shelfwise.operators.docx import docx_text, join_paragraphs
from shelfwise.plans.products import current_products, read_product_feed
from shelfwise.sources.documents import folder_uri, read_documents
from shelfwise.sources.tables import append_table, ensure_table, read_table, scratch_path, write_snapshot

# Landing folder the warranty listing was taken from.
WARRANTY_FOLDER = "file:/landing/warranty-docs/"

WARRANTY_INFO_SCHEMA = StructType(
    [StructField("product_id", StringType()), StructField("warranty_info", StringType())]
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("product_id", StringType()),
        StructField("length", LongType()),
    ]
)


def read_warranty_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warranty_files")


def document_ids(files: DataFrame, folder: str = WARRANTY_FOLDER) -> DataFrame:
    """For every listed file: decoded name, whether it is a warranty document, its product id."""
    named = files.select("path", relative_name("path", folder).alias("file_name"))
    return named.select(
        "path",
        "file_name",
        is_accepted_name("file_name").alias("accepted"),
        product_id_from_name("file_name").alias("product_id"),
    )


def accepted_files(files: DataFrame, folder: str = WARRANTY_FOLDER) -> DataFrame:
    """Accepted warranty files with product id, length and bytes (name test before any parsing)."""
    name = relative_name("path", folder)
    return files.where(is_accepted_name(name)).select(
        "path", product_id_from_name(name).alias("product_id"), "length", "content"
    )


def parsed_documents(files: DataFrame) -> DataFrame:
    """Each file with ``readable`` and its paragraphs (NULL when unreadable)."""
    parsed = files.withColumn("_doc", docx_text("content")).drop("content")
    return parsed.select(
        *[c for c in parsed.columns if c != "_doc"],
        F.col("_doc.readable").alias("readable"),
        F.col("_doc.paragraphs").alias("paragraphs"),
    )


def docx_texts(files: DataFrame) -> DataFrame:
    """Paragraphs and text of every ``.docx`` file, whatever its name."""
    docs = parsed_documents(files.where(F.col("path").endswith(".docx")).select("path", "content"))
    return docs.select("path", "readable", "paragraphs", join_paragraphs("paragraphs").alias("text"))


def extract_warranties(files: DataFrame, folder: str = WARRANTY_FOLDER) -> DataFrame:
    """Both outcomes of extraction: readable documents and the files to quarantine."""
    return parsed_documents(accepted_files(files, folder))


def readable_warranties(docs: DataFrame) -> DataFrame:
    return docs.where("readable").select("product_id", join_paragraphs("paragraphs").alias("warranty_info"))


def unreadable_files(docs: DataFrame) -> DataFrame:
    return docs.where(~F.col("readable")).select("path", "product_id", "length")


def warranty_rows(files: DataFrame, folder: str = WARRANTY_FOLDER) -> DataFrame:
    """``(product_id, warranty_info)`` for every accepted, readable warranty document."""
    return readable_warranties(extract_warranties(files, folder))


def bad_warranty_files(files: DataFrame, folder: str = WARRANTY_FOLDER) -> DataFrame:
    return unreadable_files(extract_warranties(files, folder))


def ingest_warranty_files(
    files: DataFrame,
    table: str = "warranty_info",
    quarantine: str = "warranty_quarantine",
    folder: str = WARRANTY_FOLDER,
) -> DataFrame:
    """Append readable warranties to ``table`` and bad files to ``quarantine``; returns this load's warranties.

    Every file is parsed once and the outcome stored, from which both tables are filled.  They
    are created (typed and empty) when absent, so a load with no accepted file still leaves
    a usable table.
    """
    spark = files.sparkSession
    ensure_table(spark, table, WARRANTY_INFO_SCHEMA)
    ensure_table(spark, quarantine, QUARANTINE_SCHEMA)
    docs = write_snapshot(extract_warranties(files, folder), scratch_path(spark, "parsed-warranties"))
    rows = readable_warranties(docs)
    append_table(unreadable_files(docs), quarantine)
    append_table(rows, table)
    return rows


def ingest_warranty_folder(spark: SparkSession, uri: str, table: str = "warranty_info", quarantine: str = "warranty_quarantine") -> DataFrame:
    """Ingest the warranty documents that lie in the folder ``uri``; files of other names are never opened."""
    files = read_documents(spark, uri, "Warranty_*.docx")
    return ingest_warranty_files(files, table, quarantine, folder_uri(spark, uri))


def coverage(products: DataFrame, warranty_ids: DataFrame) -> DataFrame:
    """Which ids are current products and which have an accepted warranty file.

    One aggregate over the union of both id sets, combined map-side.
    """
    ids = products.select(F.col("uniqid").alias("product_id"), F.lit(True).alias("c"), F.lit(False).alias("w"))
    docs = warranty_ids.select("product_id", F.lit(False).alias("c"), F.lit(True).alias("w"))
    return ids.unionByName(docs).groupBy("product_id").agg(
        F.max("c").alias("in_catalogue"), F.max("w").alias("has_warranty")
    )


def attach_warranty(products: DataFrame, warranties: DataFrame, key: str = "uniqid") -> DataFrame:
    """Left outer join: every product row once per matching warranty, or once with NULL.

    No broadcast hint: warranty text grows with the catalogue, so the join
    strategy is left to adaptive execution.
    """
    w = warranties.select(F.col("product_id").alias("_wid"), "warranty_info")
    return products.join(w, products[key] == w["_wid"], "left").drop("_wid")


# ---------------------------------------------------------------- jobs


def ingest_warranty_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_warranty_files(read_warranty_files(spark, data_dir))


def warranty_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_ids(read_warranty_files(spark, data_dir))


def warranty_docx_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return docx_texts(read_warranty_files(spark, data_dir))


def quarantine_bad_warranty_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return bad_warranty_files(read_warranty_files(spark, data_dir))


def warranty_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    products = current_products(read_product_feed(spark, data_dir))
    accepted = accepted_files(read_warranty_files(spark, data_dir)).select("product_id")
    return coverage(products, accepted)


def products_with_warranty(spark: SparkSession, data_dir: str) -> DataFrame:
    products = current_products(read_product_feed(spark, data_dir))
    return attach_warranty(products, warranty_rows(read_warranty_files(spark, data_dir)))
