"""Shop searches with filters beside the text: a property in the title, a limit on the pack size.

Filters hold before ranking, so a search gives as many results as products qualify.  The
searchable table puts a product in one cell for each property asked for that its title
names, and for each way its pack can be measured; a search looks in the one cell that fits
its filters.  Only the numeric limit is left to compare within a cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.language import WHITESPACE
from shelfwise.operators.embedding import embed, spread
from shelfwise.operators.knn import nearest_neighbours
from shelfwise.plans.retrieval import VECTOR, askable, stored_items
from shelfwise.sources.tables import read_table, scratch_path, write_snapshot

LETTER = r"[\p{L}\p{N}]"
PACK = rf"(?i)([0-9]+(?:\.[0-9]+)?) *(ml|l|g|kg)(?!{LETTER})"
ANY = ""


def pack_size(text: Column) -> Column:
    """(kind, size) of the last pack size in a text: ``volume`` in ml or ``weight`` in g; NULL without one."""
    last = lambda group: F.try_element_at(F.regexp_extract_all(text, F.lit(PACK), F.lit(group)), F.lit(-1))
    unit = F.lower(last(2))
    size = last(1).try_cast("decimal(30,6)") * F.when(unit.isin("l", "kg"), 1000).otherwise(1)
    kind = F.when(unit.isin("ml", "l"), "volume").otherwise("weight")
    return F.when(size.isNotNull(), F.named_struct(F.lit("kind"), kind, F.lit("size"), size.cast("double")))


def clean_tag(tag: Column) -> Column:
    """A wanted property without outer white space and case; empty when there is none."""
    return F.lower(F.regexp_replace(F.coalesce(tag, F.lit("")), rf"^[{WHITESPACE}]+|[{WHITESPACE}]+\z", ""))


def titles_with_tags(titles: DataFrame, tags: DataFrame) -> DataFrame:
    """(Product_Title, tag) where the title names the tag as whole words, in any case.

    A title can only name a tag whose first word it has, so only those pairs are compared.
    """
    words = lambda text: F.split(text, rf"(?!{LETTER})(?s:.)")
    first = F.coalesce(F.try_element_at(F.filter(words(F.col("tag")), lambda w: w != ""), F.lit(1)), F.lit(""))
    title = F.lower("Product_Title")
    titled = titles.select("Product_Title", F.explode(F.array_distinct(F.array_append(words(title), F.lit("")))).alias("word"))
    quoted = F.regexp_replace("tag", rf"((?!{LETTER})[!-~])", r"\\$1")
    whole = F.concat(F.lit(f"(?<!{LETTER})"), quoted, F.lit(f"(?!{LETTER})"))
    pairs = titled.join(tags.select("tag", first.alias("word")), "word")
    return pairs.where(F.regexp_like(title, whole)).select("Product_Title", "tag")


def filtered_products(searches: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest qualifying items of every search that has a text and a filter."""
    spark = searches.sparkSession
    wanted = askable(searches.dropDuplicates(["search_id"])).select(
        "search_id", "input", clean_tag(F.col("tag")).alias("tag"), pack_size(F.col("pack_under")).alias("pack")
    )
    wanted = wanted.where((F.col("tag") != ANY) | F.col("pack").isNotNull())
    queries = spread(wanted).select(
        "search_id",
        embed("input").alias("embedding"),
        F.concat_ws("|", F.coalesce("pack.kind", F.lit(ANY)), "tag").alias("cell"),
        F.coalesce("pack.size", F.lit(float("inf"))).alias("limit"),
    )
    tags = wanted.where(F.col("tag") != ANY).select("tag").distinct()
    named = titles_with_tags(items.select("Product_Title").distinct(), tags)
    named = named.groupBy("Product_Title").agg(F.collect_set("tag").alias("tags"))
    own = pack_size(F.col("Product_Title"))
    sized = items.join(named, "Product_Title", "left").select(
        "Uniq_Id", "Product_Title", VECTOR, own.alias("pack"),
        F.explode(F.array_append(F.coalesce("tags", F.array().cast("array<string>")), F.lit(ANY))).alias("tag"),
    )
    kinds = F.when(F.col("pack").isNull(), F.array(F.lit(ANY))).otherwise(F.array(F.lit(ANY), F.col("pack")["kind"]))
    placed = sized.withColumn("kind", F.explode(kinds)).where((F.col("tag") != ANY) | (F.col("kind") != ANY)).select(
        "Uniq_Id", "Product_Title", VECTOR, F.concat_ws("|", "kind", "tag").alias("cell"),
        F.when(F.col("kind") == ANY, 0.0).otherwise(F.col("pack.size")).alias("size"),
    )
    return nearest_neighbours(
        queries, write_snapshot(placed, scratch_path(spark, "filtered_items")), k,
        query_key="search_id", query_vector="embedding", item_key="Uniq_Id", item_vector=VECTOR,
        item_columns=["Product_Title"], query_cell="cell", item_cell="cell", below=("limit", "size"),
    )


def tagged_product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest products of every filtered shop search."""
    found = filtered_products(read_table(spark, data_dir, "filtered_searches"), stored_items(spark, data_dir))
    return found.select("search_id", "rank", "Uniq_Id", "Product_Title", "distance")
