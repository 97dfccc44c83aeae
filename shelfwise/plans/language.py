"""Catalogue refinement by language.

Refinement keeps products flagged for translation whose title and description
are both English after cleaning.  The cheap flag filter runs first and Spark
keeps it below the text expressions; all text work is native expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.language import (
    clean_text,
    detect_language,
    has_min_words,
    is_english,
    word_count,
)
from shelfwise.functions.text import trim_spaces
from shelfwise.plans.products import (
    PRODUCT_DATA_SCHEMA,
    read_product_feed,
    translation_flagged,
    typed_products,
    well_formed,
)
from shelfwise.sources.tables import append_table, ensure_table, scratch_path


def cleaned_product_text(feed: DataFrame) -> DataFrame:
    rows = well_formed(feed).select(
        trim_spaces("uniqid").alias("uniqid"),
        trim_spaces("product_title").alias("t"),
        trim_spaces("product_description").alias("d"),
    )
    return rows.select(
        "uniqid",
        clean_text("t").alias("title_clean"),
        word_count("t").alias("title_words"),
        has_min_words("t").alias("title_guard"),
        clean_text("d").alias("description_clean"),
        word_count("d").alias("description_words"),
        has_min_words("d").alias("description_guard"),
    )


def english_check(products: DataFrame) -> DataFrame:
    """Each product with its title and description English tests."""
    return products.select(
        "uniqid",
        "product_title",
        "productdescription",
        detect_language(clean_text("product_title")).alias("title_language"),
        detect_language(clean_text("productdescription")).alias("description_language"),
        is_english("product_title").alias("title_is_english"),
        is_english("productdescription").alias("description_is_english"),
    )


def refine(products: DataFrame, keep_unflagged: bool = False) -> DataFrame:
    """Flagged products (or all, with ``keep_unflagged``) whose title and description are English."""
    base = products if keep_unflagged else translation_flagged(products)
    return base.where(is_english("product_title") & is_english("productdescription"))


def with_language(products: DataFrame) -> DataFrame:
    """Tag each product with the language of its description, else of its title."""
    desc = detect_language(clean_text("productdescription"))
    title = detect_language(clean_text("product_title"))
    lang = F.when(has_min_words("productdescription"), desc).otherwise(title)
    return products.withColumn("language", lang)


# ---------------------------------------------------------------- jobs


def clean_product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_product_text(read_product_feed(spark, data_dir))


def english_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return english_check(typed_products(read_product_feed(spark, data_dir)))


def refine_products(spark: SparkSession, data_dir: str, table: str = "product_data_refined") -> DataFrame:
    """Append refined products to ``product_data_refined`` and return them."""
    refined = refine(typed_products(read_product_feed(spark, data_dir)))
    ensure_table(spark, table, PRODUCT_DATA_SCHEMA)
    append_table(refined, table)
    return refined


def split_products_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loaded catalogue partitioned by language and return the written rows."""
    tagged = with_language(typed_products(read_product_feed(spark, data_dir)))
    path = scratch_path(spark, "products_by_language")
    tagged.write.partitionBy("language").parquet(path)
    return spark.read.parquet(path)
