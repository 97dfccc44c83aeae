"""Words of whole Arrow text columns as 64-bit hashes."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8_000_000
_SPACES = "\t\n\v\f\r"
_MARKS = re.compile(r"[\W_]+")


def hashed_words(texts: pa.Array, clean: Callable[[str], str] = str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, length in characters and row of every word, in text order.

    Words are separated by ASCII white space; A-Z are lower-cased.  ``clean`` is applied
    once to each distinct word, and words it leaves empty are dropped.  Null has no words.
    """
    from xxhash import xxh3_64_intdigest

    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    for space in _SPACES:
        texts = pc.replace_substring(texts, space, " ")  # also a fresh copy: ascii_lower misreads array slices
    rows = pc.split_pattern(pc.ascii_lower(texts), " ")
    coded = rows.flatten().dictionary_encode()
    distinct = [clean(w) for w in coded.dictionary.to_numpy(zero_copy_only=False).tolist()]
    length = np.fromiter(map(len, distinct), np.int64, len(distinct))
    hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    word = coded.indices.to_numpy()
    row = np.repeat(np.arange(len(rows)), pc.list_value_length(rows).to_numpy())
    real = length[word] > 0
    word = word[real]
    return hashes[word], length[word], row[real]


def letters_and_digits(word: str) -> str:
    """Drop punctuation and fold case beyond ASCII."""
    word = word if word.isascii() else word.lower()
    return word if word.isalnum() else _MARKS.sub("", word)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; fewer words are one run.  No words, none."""
    if not len(words):
        return words
    runs = max(len(words) - size + 1, 1)
    out = np.full(runs, min(len(words), size), np.uint64)
    for k in range(min(len(words), size)):
        out = (out ^ words[k : k + runs]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column so that each piece takes few bytes; gives each piece's first row too."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, stop in zip(edges, edges[1:]):
        if stop > start:
            yield start, texts.slice(start, stop - start)
