"""How often shoppers ask the same question: the input for caching answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import trim_spaces
from shelfwise.sources.tables import read_table


def repeated_questions(questions: DataFrame) -> DataFrame:
    """Times each question text was asked per channel and UTC day, and in total.

    Repeated deliveries of a ``question_id`` count once and blank questions are left
    out.  Texts are compared character by character after trimming U+0020.
    """
    asked = questions.where(F.col("input").rlike(r"(?U)\S")).select(
        "question_id", "channel", F.to_date("asked_at").alias("day"), trim_spaces("input").alias("question")
    )
    counts = asked.distinct().groupBy("question", "channel", "day").agg(F.count("*").alias("times_asked"))
    totals = counts.groupBy("question").agg(F.sum("times_asked").alias("total_asked"))
    return counts.join(totals, "question")


def repeated_question_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_questions(read_table(spark, data_dir, "assistant_questions"))
