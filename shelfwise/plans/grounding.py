"""How far generated answers keep to the context that was retrieved for them.

An answer that names a product which its context does not name has made it up, or has it from
the question.  Product titles are found by their words: each run of as many words as some title has
is looked up among all titles in one join, so the catalogue may be of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.language import WHITESPACE
from shelfwise.plans.answers import answer_questions, classify_question_intent
from shelfwise.plans.customer_queries import INTENTS
from shelfwise.plans.retrieval import stored_product_final
from shelfwise.sources.tables import replace_table

LETTER_OR_DIGIT = r"[\p{L}\p{N}]"


def mentions(text: Column, title: Column) -> Column:
    """Whether ``text`` holds the whole title, in any case, with no letter or digit directly beside it."""
    # Lower-cased titles cannot hold the \E that ends a quotation.
    quoted = F.concat(F.lit(rf"(?<!{LETTER_OR_DIGIT})\Q"), F.lower(title), F.lit(rf"\E(?!{LETTER_OR_DIGIT})"))
    return F.rlike(F.lower(text), quoted)


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"{LETTER_OR_DIGIT}+"), F.lit(0))


def mentioned_titles(texts: DataFrame, titles: DataFrame) -> DataFrame:
    """(text, titles): each distinct ``text`` that mentions any ``title``, with all those it mentions, sorted."""
    named = titles.select(F.regexp_replace("title", f"^[{WHITESPACE}]+|[{WHITESPACE}]+$", "").alias("title"))
    named = named.where("title <> ''").distinct().withColumn("words", _words("title"))
    lengths = named.agg(F.collect_set(F.size("words")).alias("lengths"))  # one row: no longer than the longest title
    parts = texts.select("text").distinct().withColumn("words", _words("text")).crossJoin(F.broadcast(lengths))

    def runs(n: Column) -> Column:
        starts = F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, n)))

    runs_of_text = F.array_distinct(F.flatten(F.transform("lengths", runs)))
    found = parts.select("text", F.explode(runs_of_text).alias("run")).join(named.select("title", F.xxhash64("words").alias("run")), "run")
    found = found.where(mentions(F.col("text"), F.col("title")))
    return found.groupBy("text").agg(F.array_sort(F.collect_set("title")).alias("titles"))


def answer_mentions(answered: DataFrame, titles: DataFrame) -> DataFrame:
    """``answered`` (with context and answer), the titles each answer mentions and those its context lacks."""
    found = mentioned_titles(answered.select(F.col("answer").alias("text")), titles)
    found = found.select(F.col("text").alias("answer"), F.col("titles").alias("mentioned"))
    joined = answered.join(found, "answer", "left")
    joined = joined.withColumn("mentioned", F.coalesce("mentioned", F.array().cast("array<string>")))
    context = F.coalesce("context", F.lit(""))
    return joined.withColumn("missing", F.filter("mentioned", lambda title: ~mentions(context, title)))


def grounding(checked: DataFrame) -> DataFrame:
    """Per intent: answers, those that mention a title, and those whose context has all that they mention."""
    none = checked.sparkSession.createDataFrame([(i,) for i in INTENTS], "intent string")
    named = F.size("mentioned") > 0
    counted = checked.groupBy("intent").agg(
        F.count("*").alias("answers"), F.count_if(named).alias("with_mentions"), F.count_if(named & (F.size("missing") == 0)).alias("grounded")
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("answers", "with_mentions", "grounded")]
    return none.join(counted, "intent", "left").select("intent", *counts, F.try_divide("grounded", "with_mentions").alias("grounded_share"))


# ---------------------------------------------------------------- jobs


def answer_grounding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of answers per intent whose products all appear in their context; details go to ``answer_mentions``."""
    answered = answer_questions(spark, data_dir).join(classify_question_intent(spark, data_dir), "question_id")
    titles = stored_product_final(spark, data_dir).select(F.col("Product_Title").alias("title"))
    checked = answer_mentions(answered, titles).select("question_id", "intent", "context", "answer", "mentioned", "missing")
    return grounding(replace_table(checked, "answer_mentions"))
