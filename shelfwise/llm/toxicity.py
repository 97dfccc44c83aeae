"""Toxicity categories by a chain of linear models.

The models are logistic regressions on the presence of words.  They are fitted in a
fixed order, and each also sees the probabilities of the categories before it.  For
training these are out-of-fold predictions, so a later model learns how far earlier
ones can be trusted on documents they have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import hashed_words, letters_and_digits, text_slices
from shelfwise.runtime import ship_package

LABELLED_ROWS = 10_000
FOLDS = 5
WORDS = 256
STEM = 4
FEWEST = 5
SURENESS = 3.0
PENALTY = 2e-4
STEPS = 500


def word_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every distinct word of each text, and of the first letters of longer ones."""
    whole, length, row = hashed_words(texts, letters_and_digits)
    stems, _, stem_row = hashed_words(texts, lambda w: letters_and_digits(w)[:STEM])
    long = length > STEM  # both lists hold the same words in the same order
    words, row = np.concatenate([whole, ~stems[long]]), np.concatenate([row, stem_row[long]])
    order = np.lexsort((words, row))
    words, row = words[order], row[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (row[1:] != row[:-1])
    return row[new], words[new]


def _surprise(hits: np.ndarray, seen: np.ndarray, share: float) -> np.ndarray:
    """Minus the log of the chance, to first order, that words unrelated to a category meet it this often."""
    share = min(max(share, 1e-9), 1 - 1e-9)
    rate = hits / np.maximum(seen, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        yes, no = rate * np.log(rate / share), (1 - rate) * np.log((1 - rate) / (1 - share))
    return seen * (np.nan_to_num(yes) + np.nan_to_num(no))


def _among(names: np.ndarray, row: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the words that are in the sorted ``names``, and their places there, in few bytes."""
    rows, codes = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    for start in range(0, len(word) if len(names) else 0, 1 << 18):
        some = word[start : start + (1 << 18)]
        at = np.minimum(np.searchsorted(names, some), len(names) - 1)
        known = names[at] == some
        rows.append(row[start : start + (1 << 18)][known].astype(np.int32))
        codes.append(at[known].astype(np.int32))
    return np.concatenate(rows), np.concatenate(codes)


class WordModel:
    """Logistic regression on the words tied to a category beyond chance, and on earlier categories."""

    def fit(self, names: np.ndarray, row: np.ndarray, code: np.ndarray, truth: np.ndarray, earlier: np.ndarray) -> WordModel:
        """``names`` are sorted word hashes; document ``row`` has word ``names[code]``."""
        seen = np.bincount(code, minlength=len(names))
        hits = np.bincount(code, weights=truth[row], minlength=len(names))
        evidence = _surprise(hits, seen, truth.mean() if len(truth) else 0.0)
        picked = np.sort(np.argsort(-evidence, kind="stable")[:WORDS])
        picked = picked[evidence[picked] > np.log(max(len(names), 1)) + SURENESS]
        self.words = names[picked]
        chosen = np.zeros(len(names), bool)
        chosen[picked] = True
        mine = chosen[code]
        x = self._presence(row[mine], names[code[mine]], len(truth))
        x = np.concatenate([x, earlier], axis=1).astype(np.float32)
        self.weights, self.bias = self._solve(x, truth.astype(np.float32))
        return self

    def _presence(self, row: np.ndarray, word: np.ndarray, rows: int) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, word), max(len(self.words) - 1, 0))
        known = self.words[at] == word if len(self.words) else np.zeros(len(word), bool)
        x = np.zeros((rows, len(self.words)), np.float32)
        x[row[known], at[known]] = 1
        return x

    @staticmethod
    def _solve(x: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, float]:
        """Accelerated proximal gradient with an L1 penalty, which drops words that say nothing."""
        rows = max(len(x), 1)
        share = np.clip(truth.mean() if len(truth) else 0.0, 1e-3, 1 - 1e-3)
        w = v = np.zeros(x.shape[1], np.float32)
        bias = ahead = float(np.log(share / (1 - share)))
        full = np.concatenate([x, np.ones((len(x), 1), np.float32)], axis=1)
        step, t = 4 / max(float(np.linalg.eigvalsh(full.T @ full / rows)[-1]), 1e-6), 1.0
        for _ in range(STEPS):
            error = 1 / (1 + np.exp(-(x @ v + ahead))) - truth
            moved = v - step * (x.T @ error) / rows
            new = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
            new_bias = ahead - step * float(error.mean() if len(error) else 0)
            after = (1 + float(np.sqrt(1 + 4 * t * t))) / 2  # a NumPy scalar would turn the arrays into doubles
            v, ahead = new + (t - 1) / after * (new - w), new_bias + (t - 1) / after * (new_bias - bias)
            w, bias, t = new, new_bias, after
        return w, bias

    def predict(self, row: np.ndarray, word: np.ndarray, rows: int, earlier: np.ndarray) -> np.ndarray:
        x = np.concatenate([self._presence(row, word, rows), earlier], axis=1)
        return 1 / (1 + np.exp(-(x @ self.weights + self.bias)))


class ToxicityChain:
    """Models of ``categories`` in order; each sees the probabilities of those before it."""

    def __init__(self, categories: list[str]):
        self.categories, self.models = categories, []

    def fit(self, row: np.ndarray, word: np.ndarray, truth: np.ndarray) -> ToxicityChain:
        """Fit on documents given as ``word_sets`` and a 0/1 column of ``truth`` for each category."""
        names, seen = np.unique(word, return_counts=True)
        names = names[seen >= FEWEST]
        row, code = _among(names, row, word)
        fold = np.arange(len(truth)) % FOLDS
        earlier = np.zeros((len(truth), 0))
        for k in range(len(self.categories)):
            unseen = np.zeros(len(truth))
            for f in range(FOLDS):
                inside, number = fold != f, np.cumsum(fold != f, dtype=np.int32) - 1
                outside, other = fold == f, np.cumsum(fold == f, dtype=np.int32) - 1
                mine = inside[row]
                model = WordModel().fit(names, number[row[mine]], code[mine], truth[inside, k], earlier[inside])
                unseen[outside] = model.predict(other[row[~mine]], names[code[~mine]], int(outside.sum()), earlier[outside])
            self.models.append(WordModel().fit(names, row, code, truth[:, k], earlier))
            earlier = np.concatenate([earlier, unseen[:, None]], axis=1)
        return self

    def predict(self, texts: pa.Array) -> np.ndarray:
        """A probability for each text and category.  Null and empty texts have no words."""
        out = np.zeros((len(texts), 0))
        parts = []
        for _, part in text_slices(texts):
            row, word = word_sets(part)
            out = np.zeros((len(part), 0))
            for model in self.models:
                out = np.concatenate([out, model.predict(row, word, len(part), out)[:, None]], axis=1)
            parts.append(out)
        return np.concatenate(parts) if parts else np.zeros((0, len(self.models)))


def without_copies(rows: list[tuple[np.ndarray, list[float]]]) -> list[tuple[np.ndarray, list[float]]]:
    """Leave one of each family of near copies, whose shared words would otherwise look like evidence.

    Two sets are copies when the eight words that a random order puts first agree; a few
    different orders find nearly all.
    """
    for order in range(6):
        factor = np.uint64(0x9E3779B97F4A7C15 + 2 * order)
        rows = list({np.sort((words >> np.uint64(order)) * factor)[:8].tobytes(): (words, t) for words, t in rows}.values())
    return rows


def _numbered_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, part in text_slices(batch["text"]):
            row, word = word_sets(part)
            edges = np.searchsorted(row, np.arange(len(part) + 1))
            sets = pa.array([word[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
            rest = [batch[c].slice(first, len(part)) for c in ("doc_id", "truth")]
            yield pa.RecordBatch.from_arrays([*rest, sets], names=["doc_id", "truth", "words"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, Column], rows: int = LABELLED_ROWS) -> ToxicityChain:
    """Fit a chain on labelled documents.

    ``categories`` gives each category's condition on the columns of ``labels``, in chain
    order.  At most ``rows`` labels are used, picked by a hash of doc_id, so the sample is
    the same on every run.  Unlabelled ids, null labels and null texts are left out; without any
    labelled document every probability is near zero.
    """
    ship_package(docs.sparkSession)
    truth = F.array(*[c.cast("double") for c in categories.values()])
    known = labels.select(F.col("doc_id").alias("_id"), truth.alias("truth"))
    known = known.where(~F.exists("truth", F.isnull) & F.col("_id").isNotNull())
    sample = known.orderBy(F.xxhash64("_id"), "_id").limit(rows)
    sample = docs.select("doc_id", "text").dropna().join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
    found = sample.select("doc_id", "truth", "text").mapInArrow(_numbered_words, "doc_id long, truth array<double>, words binary")
    found = without_copies([(np.frombuffer(r["words"], np.uint64), r["truth"]) for r in sorted(found.collect())])
    sets = [words for words, _ in found]
    row = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
    word = np.concatenate([np.zeros(0, np.uint64), *sets])
    truth = np.array([t for _, t in found]).reshape(len(found), len(categories))
    del found, sets  # the words are held once while the models are fitted
    return ToxicityChain(list(categories)).fit(row, word, truth)


def toxicity(text: Column, chain: ToxicityChain) -> Column:
    """A struct with the probability of each of the chain's categories."""
    kind = ", ".join(f"`{c}`: double" for c in chain.categories)

    @F.arrow_udf(f"struct<{kind}>")
    def probabilities(texts: pa.Array) -> pa.Array:
        columns = [pa.array(c, pa.float64()) for c in chain.predict(texts).T]
        return pa.StructArray.from_arrays(columns, names=chain.categories)

    return probabilities(text.cast("string"))
