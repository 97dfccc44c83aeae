from pyspark.sql import functions as F

from shelfwise.functions.language import clean_text, detect_language, has_min_words, is_english, word_count


def test_cleaning_deletes_symbols_and_short_words(spark):
    df = spark.createDataFrame(
        [("Anti-Aging Cream® 50ml, SPF 30",), ("crème für a_b",), ("x",), (None,), ("ab cd ef",)], "t string"
    )
    rows = df.select(clean_text("t").alias("c"), word_count("t").alias("n"), has_min_words("t").alias("g")).collect()
    assert [(r.c, r.n, r.g) for r in rows] == [
        ("AntiAging Cream SPF", 3, True),
        ("crème für a_b", 3, True),
        ("", 0, False),
        (None, 0, False),
        ("", 0, False),
    ]


def test_english_check_is_never_null(spark):
    df = spark.createDataFrame([(None,), ("",), ("12345",), ("Face Wash 100 ml",)], "t string")
    assert [r[0] for r in df.select(is_english("t")).collect()] == [False, False, False, False]


def test_detects_languages_of_sentences(spark):
    rows = [
        ("This gentle cream keeps your skin soft and fresh all day",),
        ("Une crème douce pour la peau avec des huiles naturelles",),
        ("Eine sanfte Pflege für die Haut und das Haar ohne Duft",),
        ("Una crema suave para la piel con aceite natural sin perfume",),
        ("प्राकृतिक साबुन हर दिन के लिए",),
    ]
    df = spark.createDataFrame(rows, "t string")
    assert [r[0] for r in df.select(detect_language(clean_text("t"))).collect()] == ["en", "fr", "de", "es", "hi"]


def test_detector_agrees_with_labelled_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    acc = docs.select((detect_language(clean_text("text")) == F.col("lang")).cast("double").alias("a")).agg(
        F.avg("a")
    ).first()[0]
    assert acc > 0.95


def test_language_check_runs_without_python(spark):
    df = spark.createDataFrame([("a b c",)], "t string").select(is_english("t"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEval" not in plan and "BatchEvalPython" not in plan


def test_language_is_detected_from_one_reading_of_the_text(spark):
    assert str(detect_language("description")).count("description") == 1
