"""Token ids of whole texts, encoded once per distinct word.

A tokenizer that drops white space never merges across it, so the ids of a
text are the ids of its space-separated words in order.  ``TextEncoder`` splits
Arrow columns into words, keeps the ids of words it has seen and hands only new
words to the tokenizers library, which makes large corpora several times
cheaper to encode.  Any other tokenizer is given whole texts.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.words import text_slices

MEMO_WORDS = 600_000
SLICE_BYTES = 2_000_000
_LETTERS_DIGITS_SYMBOLS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
_PRINTABLE = re.compile(r"[!-@\[-~]+")
_MARKS = frozenset(".,")
# Byte-level models write the bytes 33-126, 161-172 and 174-255 as themselves and the others as
# the characters from 256 on, in order.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_BYTE_LETTERS = {b: 256 + n for n, b in enumerate(_HIDDEN)}
_ENCODERS: dict[str, "TextEncoder"] = {}


def drops_white_space(spec: dict) -> bool:
    """Whether a tokenizer definition folds case and white space and splits on white space."""
    steps = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
    splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (
        steps == ["NFC", "Replace", "Lowercase"]
        and [s["type"] for s in splits] == ["Split", "ByteLevel"]
        and (splits[0]["behavior"], splits[0]["invert"]) == ("Removed", True)
        and splits[0]["pattern"].get("Regex") == _LETTERS_DIGITS_SYMBOLS
        and not splits[1]["add_prefix_space"]
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
    )


class TextEncoder:
    """Ids of texts, exactly as the library gives them without added special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.by_word = drops_white_space(spec)
        self.markers = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)", re.IGNORECASE)
        self._forget()

    def _forget(self) -> None:
        self.memo: dict[str, int] = {}
        self.pieces: dict[str, bytes] = {}
        self.ids = np.zeros(0, "<u4")
        self.start = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string column in one array, and each row's number of ids (null: none)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
            rows = [np.array(e.ids, "<u4") for e in found]
            return np.concatenate([np.zeros(0, "<u4"), *rows]), np.array([len(r) for r in rows], np.int64)
        word, words_in_row = self._words(texts)
        size = self.size[word]
        before = np.concatenate([[0], np.cumsum(size)])
        at = np.repeat(self.start[word] - before[:-1], size) + np.arange(before[-1])
        return self.ids[at], self._per_row(before, words_in_row)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Each row's number of ids."""
        if not self.by_word:
            return self.encode(texts)[1]
        word, words_in_row = self._words(pc.fill_null(texts.cast(pa.large_string()), ""))
        return self._per_row(np.concatenate([[0], np.cumsum(self.size[word])]), words_in_row)

    @staticmethod
    def _per_row(before: np.ndarray, words_in_row: np.ndarray) -> np.ndarray:
        return np.diff(before[np.concatenate([[0], np.cumsum(words_in_row)])])

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The memo's number of every word in order, and how many words each row has."""
        rows = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = rows.flatten().dictionary_encode()
        distinct = list(map(self._folded, coded.dictionary.to_numpy(zero_copy_only=False).tolist()))
        if len(self.memo) > MEMO_WORDS:
            self._forget()
        known = np.array(list(map(self.memo.get, distinct, repeat(-1))), np.int64)
        new = np.flatnonzero(known < 0)
        if len(new):
            words = [distinct[i] for i in new]
            self._learn(list(dict.fromkeys(words)))
            known[new] = [self.memo[w] for w in words]
        return known[coded.indices.to_numpy()], pc.list_value_length(rows).to_numpy()

    def _folded(self, word: str) -> str:
        """The word in lower case where that cannot change its ids.

        Beyond ASCII the library first joins letters with their accents, which may leave a
        capital's accent apart; a marker in capitals is ordinary text and must stay so.
        """
        if not word.isascii() or not word.isalpha() and self.markers.search(word):
            return word
        return word.lower()

    def _learn(self, words: list[str]) -> None:
        """Add new words.  Ids are kept as bytes: millions of lists would keep Python's collector busy."""
        found, rest = {}, []
        for w in words:
            if w.isalpha():
                ids = self._letters(w)
            elif w[-1:] in _MARKS and w[:-1].isalpha():
                ids = self._letters(w[:-1])
                ids = ids and ids + self._symbols(w[-1])
            elif _PRINTABLE.fullmatch(w) and "<|" not in w:
                ids = b"".join(self._letters(p) if p.isalpha() else self._symbols(p) for p in _ASCII_PIECES.findall(w))
            else:
                ids = None
            if ids:
                found[w] = ids
            else:
                rest.append(w)
        for start in range(0, len(rest), 1000):
            part = rest[start : start + 1000]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            found.update((w, array("I", e.ids).tobytes()) for w, e in zip(part, encoded))
        size = np.fromiter(map(len, found.values()), np.int64, len(found)) // 4
        first = len(self.memo)
        self.memo.update(zip(found, range(first, first + len(found))))
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found.values()), "<u4")])

    def _letters(self, word: str) -> bytes | None:
        """Ids of a run of letters by the merge model alone; None where normalizing would change the word."""
        if not word.isascii():
            if word != word.lower() or not unicodedata.is_normalized("NFC", word):
                return None
            word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def _symbols(self, piece: str) -> bytes:
        """Ids of a digit or a run of printable ASCII symbols, which recur and are kept."""
        if piece not in self.pieces:
            self.pieces[piece] = self._letters(piece)
        return self.pieces[piece]


def encoder(path: str) -> TextEncoder:
    """The process's encoder of a tokenizer file, kept so that later batches reuse its words."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of one piece take few bytes, whatever the batch size."""
    for start, texts in text_slices(batch.column(column), SLICE_BYTES):
        yield batch.slice(start, len(texts))
