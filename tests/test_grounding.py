"""Products that answers mention.  All titles, answers and contexts are made up."""

import re

from pyspark.sql import functions as F

from shelfwise.plans.grounding import answer_grounding_check, answer_mentions, grounding, mentioned_titles

TITLES = [
    " Aloe Gel, 50 ml ", "aloe gel", "Gel", "(New) Soap", "Soap\\E 5", "™", "Crème d'Été", "साबुन नीम", "  ", "", None, "Gel",
    "Aloe  Gel", "a.b",
]
TEXTS = [
    "Try ALOE GEL, 50 ml; or gels", "aloe gel,50 ml", "xGel Gel2 gel_", "The (new) soap(new) soap", "y(New) Soap", "soap\\e 5%", "a ™ b", "b™b",
    "crème D'ÉTÉ", "साबुन नीम है", "a.b aXb", "aloe  gel", "", None, "Aloe\ngel",
]


def brute_force(text, title):
    title, text = title.strip().lower(), text.lower()
    places = [m.start() for m in re.finditer(f"(?={re.escape(title)})", text)]
    return any(not text[p - 1 : p].isalnum() and not text[p + len(title) : p + len(title) + 1].isalnum() for p in places if p) or (
        0 in places and not text[len(title) : len(title) + 1].isalnum()
    )


def test_titles_are_found_whole_and_in_any_case(spark):
    frame = lambda rows, name: spark.createDataFrame([(r,) for r in rows], f"{name} string")
    found = {r.text: r.titles for r in mentioned_titles(frame(TEXTS * 2, "text"), frame(TITLES, "title")).collect()}
    known = {t.strip() for t in TITLES if t and t.strip()}
    expected = {x: sorted(t for t in known if brute_force(x, t)) for x in TEXTS if x}
    assert found == {x: titles for x, titles in expected.items() if titles}


def test_answers_are_grounded_when_the_context_has_all_they_mention(spark):
    rows = [
        (1, "warranty", "Gel\n\nSoap", "Buy gel or soap."),
        (2, "warranty", "Gel", "Buy gel or soap."),
        (3, "warranty", "Gel", "No idea."),
        (4, "comparison", None, "Soap!"),
        (5, "off_topic", "Gel", None),
    ]
    answered = spark.createDataFrame(rows, "question_id long, intent string, context string, answer string")
    checked = answer_mentions(answered, spark.createDataFrame([("Gel",), ("Soap",)], "title string"))
    assert {r.question_id: (r.mentioned, r.missing) for r in checked.collect()} == {
        1: (["Gel", "Soap"], []), 2: (["Gel", "Soap"], ["Soap"]), 3: ([], []), 4: (["Soap"], ["Soap"]), 5: ([], []),
    }
    counts = {r.intent: tuple(r)[1:] for r in grounding(checked).collect()}
    none = (0, 0, 0, None)
    assert counts == {
        "warranty": (3, 2, 1, 0.5), "comparison": (1, 1, 0, 0.0), "off_topic": (1, 0, 0, None), "product_search": none, "product_details": none,
    }


def test_grounding_adds_up_to_all_answers(spark, sf001):
    report = answer_grounding_check(spark, sf001).agg(F.sum("answers").alias("n"), F.sum("with_mentions").alias("m")).first()
    assert report.n == spark.table("answers").count() == spark.table("answer_mentions").count()
    assert 0 < report.m <= report.n
