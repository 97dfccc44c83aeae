from pyspark.sql import functions as F

from shelfwise.operators.embedding import embed
from shelfwise.plans.filtered_search import clean_tag, filtered_products, pack_size, titles_with_tags
from shelfwise.plans.retrieval import VECTOR


def test_pack_size_is_the_last_size_in_the_text(spark):
    texts = ["Oil, 2.5 L", "Soap 3 g or 250ML", "Rice 1 kg (New)", "SPF 50 lotion", "5 mlx", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(pack_size(F.col("t")).alias("p")).collect()
    assert [tuple(r.p) if r.p else None for r in rows] == [
        ("volume", 2500.0), ("volume", 250.0), ("weight", 1000.0), None, None, None, None,
    ]


def test_tags_match_whole_words_only(spark):
    titles = spark.createDataFrame([("Non-Organic Tea",), ("Organics Tea",), ("Vitamin C+ Serum",), ("vitamin cream",)], "Product_Title string")
    tags = spark.createDataFrame([(" ORGANIC\t",), ("vitamin c+",), ("vitamin c",), ("+",)], "tag string").select(clean_tag(F.col("tag")).alias("tag"))
    found = {tuple(r) for r in titles_with_tags(titles, tags).collect()}
    assert found == {("Non-Organic Tea", "organic"), ("Vitamin C+ Serum", "vitamin c+"), ("Vitamin C+ Serum", "vitamin c")}


def test_filters_hold_before_ranking(spark):
    titles = ["Organic Face Wash, 100 ml", "Organic Hair Oil, 300 ml", "Organic Rice, 50 g", "Face Wash, 90 ml", "Organic Soap", None]
    items = spark.createDataFrame([(f"p{i}", t) for i, t in enumerate(titles)], "Uniq_Id string, Product_Title string")
    items = items.withColumn(VECTOR, embed(F.coalesce("Product_Title", F.lit("none"))))
    searches = [
        (1, "face wash", "organic", None), (1, "face wash", "organic", None), (2, "face wash", " Organic ", "0.2 l"),
        (3, "face wash", None, "95 ml"), (4, "face wash", "", "any size"), (5, " ", "organic", None), (6, "rice", "vegan", None),
    ]
    searches = spark.createDataFrame(searches, "search_id long, input string, tag string, pack_under string")
    found = filtered_products(searches, items).groupBy("search_id").agg(F.collect_set("Uniq_Id").alias("ids")).collect()
    assert {r.search_id: set(r.ids) for r in found} == {1: {"p0", "p1", "p2", "p4"}, 2: {"p0"}, 3: {"p3"}}
