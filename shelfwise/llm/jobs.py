"""Named corpus jobs: each takes (spark, folder of Parquet tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import with_leaks
from shelfwise.llm.fill_in_middle import fill_in_middle, restored
from shelfwise.llm.host_reputation import judge_urls
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.similarity_join import similar_documents
from shelfwise.llm.token_counts import count_tokens
from shelfwise.llm.token_files import read_token_files, with_start, write_token_files
from shelfwise.llm.toxicity import fit_toxicity, toxicity
from shelfwise.llm.vector_search import top_products
from shelfwise.sources.tables import read_table, scratch_path

TOXIC = 0.5
TOKEN_LIMIT = 2048
NEIGHBOURS = 10
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Second labels under which each country's registry hands out names, so that a.shop.co.uk belongs to shop.co.uk.
REGISTRY_LABELS = {
    "ar": "com edu gob gov int mil net org tur", "at": "ac co gv or", "au": "asn com edu gov id net org",
    "br": "com edu gov mil net org", "cn": "ac com edu gov mil net org", "es": "com edu gob nom org",
    "gr": "com edu gov net org", "hk": "com edu gov idv net org", "id": "ac biz co go mil my net or sch web",
    "il": "ac co gov muni net org", "in": "ac co edu firm gen gov ind mil net nic org res", "jp": "ac ad co ed go gr lg ne or",
    "kr": "ac co go mil ne or pe re", "mx": "com edu gob net org", "my": "com edu gov mil name net org",
    "nz": "ac co geek gen govt health iwi kiwi maori mil net org school", "ph": "com edu gov mil net ngo org",
    "pl": "com edu gov net org", "pt": "com edu gov int net nome org publ", "sg": "com edu gov net org per",
    "th": "ac co go in mi net or", "tr": "com edu gov net org", "tw": "com edu gov idv mil net org", "ua": "com edu gov in net org",
    "uk": "ac co gov ltd me net nhs org plc police sch", "vn": "com edu gov net org", "za": "ac co gov law mil net nom org school web",
}
LONG_SUFFIXES = [f"{label}.{country}" for country, labels in REGISTRY_LABELS.items() for label in labels.split()]


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_toxicity(spark: SparkSession, data_dir: str, docs: DataFrame) -> Column:
    """Probabilities of the labelled categories for the text column of ``docs``.

    In chain order: the toxicity model also sees how likely a document is unfit for use.
    """
    categories = {"unfit": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
    return toxicity(F.col("text"), fit_toxicity(docs, read_table(spark, data_dir, "labels"), categories))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=4)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category probabilities and verdict for every document."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", document_toxicity(spark, data_dir, docs).alias("p"))
    return scored.select("doc_id", "p.*").withColumnRenamed("toxic", "toxic_share").withColumn("toxic", F.col("toxic_share") >= TOXIC)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list what reading them back gives."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file(), path)
    found = with_start(read_token_files(spark, path).select("place", "doc_id", "in_file", "n_tokens", F.crc32("ids").alias("ids_crc32")))
    return found.select("doc_id", "start", "n_tokens", "ids_crc32")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds the model's window."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, tokenizer_file(), scratch_path(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in packed training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page.

    A page's path ends in the id of the document extracted from it, so that document's
    labels are the page's outcome: bad when toxic or of low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("_doc"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad")
    )
    document = F.regexp_extract("url", r"/(\d{1,18})(?:\.html|/)?(?:[?#].*)?$", 1).try_cast("long")
    outcomes = labels.groupBy("_doc").agg(F.max("bad").alias("bad"))
    judged = judge_urls(pages.join(outcomes, document == F.col("_doc"), "left").drop("_doc"), URL_RULES, long_suffixes=LONG_SUFFIXES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_share", "bound")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items contained in each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", "leaked_items")
    return found.withColumn("contaminated", F.size("leaked_items") > 0)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest integer inner products for every hundredth vector, against all vectors."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").where(finite).select("vec_id", scaled.alias("vector"))
    return top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0), NEIGHBOURS)


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document as written for infilling, and of the text restored from that."""
    written = fill_in_middle(read_table(spark, data_dir, "documents"))
    return written.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents joined by at least 85 per cent of their four-word shingles, as groups."""
    return similar_documents(read_table(spark, data_dir, "documents"), shingle=4, percent=85)
