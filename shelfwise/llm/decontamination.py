"""Benchmark passages in documents: SimHash windows, then exact weighted shingles.

Windows the size of the benchmark items slide over every document.  The 64-bit SimHash of
a window is the majority vote of its words' hashes, each word counting as many votes as
it has letters, so short function words decide little.  An item's fingerprints are looked
up in three blocks of bits, each with all values at most ``BLOCK_RADIUS`` bits away: by
the pigeonhole rule that finds every fingerprint within ``RADIUS`` bits.  What is found is
checked exactly on weighted five-word shingles.

Items of about the same length share a window size, which leaves about a quarter of an
item out at most, and windows start at every ``stride``-th word only.  An item is
fingerprinted at its first ``stride`` offsets, so one of them lines up with a window
wherever the passage starts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import hashed_words, letters_and_digits, shingle_hashes, text_slices
from shelfwise.runtime import ship_package

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS = ((0, 21), (21, 21), (42, 22))  # first bit and width
BLOCK_RADIUS = 3
RADIUS = len(BLOCKS) * (BLOCK_RADIUS + 1) - 1
STEPS = (5, 6, 8)
MAX_VOTES = 12
ITEM_ROWS = 20_000
_WORDS_AT_ONCE = 16_384


def window_size(length: int) -> tuple[int, int]:
    """(steps, stride) of the windows for items of ``length`` words.

    A window is ``steps`` times ``stride`` words long and, moved by up to ``stride - 1``
    words, still lies within the item.  Strides are powers of two.
    """
    stride = 1
    while (length - 2 * stride + 1) // (2 * stride) >= STEPS[0]:
        stride *= 2
    steps = (length - stride + 1) // stride
    return max((s for s in STEPS if s <= steps), default=steps), stride


def weighted_shingles(words: np.ndarray, letters: np.ndarray) -> dict[int, int]:
    """Distinct shingles with their weight, the number of letters they hold."""
    hashes = shingle_hashes(words, SHINGLE)
    total = np.concatenate([[0], np.cumsum(letters)])
    size = min(SHINGLE, len(words))
    return dict(zip(hashes.tolist(), (total[size:] - total[: len(total) - size]).tolist()))


def similarity(a: dict[int, int], b: dict[int, int]) -> float:
    """Weighted Jaccard similarity; equal shingles have equal weights."""
    shared = sum(w for s, w in a.items() if s in b)
    return shared / (sum(a.values()) + sum(b.values()) - shared)


def votes(words: np.ndarray, letters: np.ndarray, kind: type) -> np.ndarray:
    """Each word's votes for (positive) or against each of the 64 bits."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).view(np.int8)
    return (2 * bits - 1) * np.minimum(letters, MAX_VOTES).astype(kind)[:, None]


def fingerprints(cast: np.ndarray, steps: int) -> np.ndarray:
    """SimHash of every run of ``steps`` rows of votes."""
    runs = len(cast) - steps + 1
    won = cast[:runs].copy()
    for k in range(1, steps):
        won += cast[k : k + runs]
    return np.packbits(won > 0, axis=1).view(np.uint64).ravel()


class WindowClass:
    """Items whose windows have the same size and stride, with the index of their fingerprints."""

    def __init__(self) -> None:
        self.codes: list[int] = []
        self.items: list[tuple[int, int]] = []  # item and the offset within it

    def index(self) -> None:
        self.found = np.array(self.codes, np.uint64)
        self.blocks = []
        for first, width in BLOCKS:
            near = [sum(1 << b for b in bits) for n in range(BLOCK_RADIUS + 1) for bits in combinations(range(width), n)]
            block = np.zeros(1 << width, bool)
            for value in np.unique(self._part(self.found, first, width)):
                block[value ^ np.array(near, np.uint64)] = True
            self.blocks.append(block)

    @staticmethod
    def _part(codes: np.ndarray, first: int, width: int) -> np.ndarray:
        return codes >> np.uint64(first) & np.uint64((1 << width) - 1)

    def near(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a window and an item's fingerprint at most ``RADIUS`` bits apart."""
        maybe = np.zeros(len(codes), bool)
        for block, (first, width) in zip(self.blocks, BLOCKS):
            maybe |= block[self._part(codes, first, width)]
        windows = np.flatnonzero(maybe)
        apart = np.bitwise_count(codes[windows][:, None] ^ self.found[None, :])
        hit, code = np.divmod(np.flatnonzero(apart.ravel() <= RADIUS), len(self.found))
        return windows[hit], code


class LeakFinder:
    """Finds the benchmark items that texts contain.  Items without words are never found."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.ids = [i for i, _ in items]
        words, letters, row = hashed_words(pa.array([t for _, t in items], pa.string()), letters_and_digits)
        edges = np.searchsorted(row, np.arange(len(items) + 1))
        self.classes: dict[tuple[int, int], WindowClass] = defaultdict(WindowClass)
        self.lengths, self.shingles = np.diff(edges), []
        self.longest = int(self.lengths.max(initial=0))
        self.kind = np.int16 if self.longest * MAX_VOTES < 1 << 15 else np.int32
        for item, (start, stop) in enumerate(zip(edges, edges[1:])):
            own = slice(start, stop)
            self.shingles.append(weighted_shingles(words[own], letters[own]) if stop > start else {})
            if stop > start:
                steps, stride = window_size(int(stop - start))
                cast = votes(words[own], letters[own], self.kind)
                at = self.classes[steps, stride]
                at.codes += fingerprints(cast, steps * stride)[:stride].tolist()
                at.items += [(item, offset) for offset in range(stride)]
        self.indexed = False

    def leaks(self, texts: pa.Array) -> list[list[int]]:
        """For each text the ids of the items in it, ascending.  A null text has none."""
        if not self.indexed:  # the index is larger than what it is made from, so each task makes its own
            for at in self.classes.values():
                at.index()
            self.indexed = True
        found: list[set[int]] = [set() for _ in range(len(texts))]
        for first, part in text_slices(texts):
            words, letters, row = hashed_words(part, letters_and_digits)
            edges = np.searchsorted(row, np.arange(len(part) + 1))
            for item, offset, start in self._candidates(words, letters, row):
                text = row[start]
                if self.ids[item] in found[first + text]:
                    continue
                left = max(start - offset, edges[text])
                own = slice(left, min(left + self.lengths[item], edges[text + 1]))
                if similarity(weighted_shingles(words[own], letters[own]), self.shingles[item]) >= SIMILARITY:
                    found[first + text].add(self.ids[item])
        return [sorted(f) for f in found]

    def _candidates(self, words: np.ndarray, letters: np.ndarray, row: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item, offset in it and first word of the windows near one of its fingerprints."""
        for begin in range(0, len(words), _WORDS_AT_ONCE):
            own = slice(begin, begin + _WORDS_AT_ONCE + self.longest)
            cast, scale = votes(words[own], letters[own], self.kind), 1
            for (steps, stride), at in sorted(self.classes.items(), key=lambda c: c[0][1]):
                while scale < stride:
                    pairs = len(cast) // 2
                    cast, scale = cast[: 2 * pairs : 2] + cast[1 : 2 * pairs : 2], scale * 2
                if len(cast) < steps:
                    continue
                windows, code = at.near(fingerprints(cast, steps))
                start = begin + windows * stride
                inside = row[start] == row[start + steps * stride - 1]
                for c, at_word in zip(code[inside], start[inside]):
                    yield *at.items[c], at_word


def _leaks(finder: LeakFinder):
    def leaks(texts: pa.Array) -> pa.Array:
        return pa.array(finder.leaks(texts), pa.list_(pa.int64()))

    return F.arrow_udf(leaks, "array<long>")


def with_leaks(docs: DataFrame, benchmark: DataFrame, name: str = "leaked_items") -> DataFrame:
    """Add ``name`` to ``docs``: ids of the ``benchmark`` items (item_id, text) that its text contains.

    A contained item has a window of its own length in the text with a weighted five-word
    shingle similarity of at least 0.8; case and punctuation do not count.  Null and
    empty texts contain nothing, and an empty benchmark is contained nowhere.  The
    benchmark is taken in blocks of about ``ITEM_ROWS`` items, each of which reads the
    texts once, so its size is not limited.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna().distinct()
    blocks = max(1, -(-items.count() // ITEM_ROWS))
    out = docs
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = _leaks(LeakFinder([(r["item_id"], r["text"]) for r in sorted(rows)]))(F.col("text").cast("string"))
        out = out.withColumn(name, F.array_union(name, found) if block else found)
    return out
