"""Product text cleaning and a native-expression language detector.

Cleaning follows the catalogue's English check: delete ASCII digits and the
symbols ``®``, ``™`` and ``°``; delete every character that is not a Unicode
letter or number, underscore or white space (so ``anti-aging`` becomes
``antiaging`` and combining marks go); split on white space; keep words of at
least three code points.  White space means what Python's ``\\s`` matches,
spelled out for Java's regex engine.

The detector scores the cleaned words against short lists of frequent words
per language, adds evidence from letters that only some languages use, and
recognises Devanagari script.  It runs as ordinary Spark expressions
(``array_intersect`` against literal arrays), so it stays on the JVM and
needs no Python worker.  Text in Latin script with no evidence for another
language counts as English, the catalogue's base language.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's \s, written for Java regex.
WHITESPACE = r"\p{Z}\t-\r\x{1c}-\x{1f}\x{85}"
# Characters removed first: ASCII digits and three symbols.
SYMBOLS = "[0-9®™°]"
# Everything that is not a letter, number, underscore or white space.
NOT_WORD_OR_SPACE = rf"[^\p{{L}}\p{{N}}_{WHITESPACE}]"
MIN_WORD_LENGTH = 3
MIN_WORDS = 3

# Frequent words of at least three letters, per language: function words plus
# common words of grocery and beauty product copy.
FREQUENT_WORDS = {
    "en": [
        "the", "and", "for", "with", "this", "that", "your", "from", "are", "you", "our",
        "all", "has", "have", "not", "can", "will", "its", "into", "more", "most", "other",
        "some", "such", "than", "then", "these", "they", "was", "were", "which", "while",
        "who", "how", "what", "when", "where", "very", "each", "only", "both", "any",
        "over", "under", "again", "once", "here", "there", "about", "after", "before",
        "between", "through", "during", "without", "within", "free", "gives", "helps",
        "keeps", "made", "well", "best", "fresh", "skin", "hair", "care", "daily",
        "gentle", "soft", "rich", "light", "clean", "cleaning", "quality", "home",
        "family", "suitable", "apply", "use", "rinse", "ideal", "months", "natural",
    ],
    "fr": [
        "les", "des", "une", "est", "pour", "dans", "avec", "sur", "par", "pas", "qui",
        "que", "son", "ses", "aux", "sont", "mais", "comme", "tout", "tous", "toutes",
        "plus", "leur", "cette", "ces", "nous", "vous", "elle", "ils", "être", "sans",
        "très", "peau", "cheveux", "huile", "crème", "doux", "douce", "jours", "jour",
        "naturel", "naturelle", "soin", "parfum",
    ],
    "de": [
        "der", "die", "das", "und", "ist", "mit", "für", "von", "den", "dem", "des", "ein",
        "eine", "einer", "einen", "nicht", "auf", "sich", "auch", "sie", "wir", "ihr",
        "bei", "aus", "nach", "wie", "oder", "aber", "zum", "zur", "ohne", "über", "sehr",
        "jeden", "jede", "jeder", "alle", "haut", "haare", "pflege", "sanft", "tag",
        "natürlich", "täglich", "öl",
    ],
    "es": [
        "los", "las", "del", "una", "con", "por", "para", "que", "sin", "muy", "más",
        "sus", "como", "pero", "esta", "este", "todo", "todos", "todas", "cada", "piel",
        "cabello", "aceite", "crema", "suave", "días", "día", "natural", "cuidado",
    ],
}
# Letters that point to one language when no word does.
MARK_LETTERS = {
    "fr": "èêëàâçùûôîïœ",
    "de": "äöüß",
    "es": "ñáíóú¿¡",
}
LANGUAGES = ["en", "fr", "de", "es", "hi"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_symbols(text) -> Column:
    """Delete ASCII digits, ®, ™ and °, then anything not a letter, number, _ or space."""
    return F.regexp_replace(F.regexp_replace(_col(text), SYMBOLS, ""), NOT_WORD_OR_SPACE, "")


def clean_words(text) -> Column:
    """Words of at least three code points of the stripped text (NULL for NULL text)."""
    parts = F.split(strip_symbols(text), f"[{WHITESPACE}]+")
    return F.filter(parts, lambda w: F.length(w) >= MIN_WORD_LENGTH)


def clean_text(text) -> Column:
    """Cleaned words joined by one space; empty when none is left."""
    return F.array_join(clean_words(text), " ")


def word_count(text) -> Column:
    return F.coalesce(F.size(clean_words(text)), F.lit(0))


def has_min_words(text, n: int = MIN_WORDS) -> Column:
    """True when the text is present and keeps at least ``n`` cleaned words; never NULL."""
    return F.coalesce(F.size(clean_words(text)) >= n, F.lit(False))


def _given(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of ``value``, which is computed once however often the result uses it."""
    return F.transform(F.array(value), result)[0]


def _scores(words: Column, raw: Column) -> Column:
    """Struct: how many different frequent words and marks of each language the text has."""
    scores = []
    for lang, vocab in FREQUENT_WORDS.items():
        hits = F.size(F.array_intersect(words, F.array(*[F.lit(w) for w in vocab])))
        marks = MARK_LETTERS.get(lang)
        if marks:
            has_mark = F.lower(raw).rlike(f"[{marks}]").cast("int")
            hits = hits + has_mark
        scores.append(hits.alias(lang))
    return F.struct(*scores)


def detect_language(text) -> Column:
    """Language code (en, fr, de, es, hi) of a text, or ``und`` when it has no letters.

    The cleaned words are scored per language; ties go to the language listed
    first.  Devanagari text is Hindi.
    """

    def by_words(raw: Column) -> Column:
        words = F.coalesce(clean_words(raw), F.array().cast("array<string>"))
        lower = F.transform(words, lambda w: F.lower(w))
        return _given(lower, lambda known: _given(_scores(known, raw), highest))

    def highest(scores: Column) -> Column:
        best = F.greatest(*[scores[lang] for lang in FREQUENT_WORDS])
        decided = F.when(F.greatest(scores["fr"], scores["de"], scores["es"]) == 0, F.lit("en"))
        for lang in ["en", "fr", "de", "es"]:
            decided = decided.when(scores[lang] == best, F.lit(lang))
        return decided

    def by_letters(raw: Column) -> Column:
        deva = F.length(F.regexp_replace(raw, r"[^\p{IsDevanagari}]+", ""))
        latin = F.length(F.regexp_replace(raw, r"[^\p{IsLatin}]+", ""))
        letters = F.struct(deva.alias("deva"), latin.alias("latin"))
        return _given(
            letters,
            lambda n: F.when((n["deva"] > 0) & (n["deva"] >= n["latin"]), F.lit("hi"))
            .when(n["latin"] == 0, F.lit("und"))
            .otherwise(by_words(raw)),
        )

    return _given(F.coalesce(_col(text), F.lit("")), by_letters)


def is_english(text) -> Column:
    """The catalogue's English check: guard of three cleaned words, then detection.

    Never NULL: missing or too-short text is not English.
    """
    return has_min_words(text) & F.coalesce(detect_language(clean_text(text)) == "en", F.lit(False))
