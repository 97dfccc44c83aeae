"""Fill-in-the-middle documents: prefix, suffix and middle in the order a model is trained on.

Texts are cut between units: a word with the white space before it, or white space at the
very end.  All texts of a slice form one wavelet matrix over the classes of their UTF-8
bytes.  Ranks of single classes give the number of units, the units finished before any
place and the code points before it, and bisection on ranks finds where a unit ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import text_slices
from shelfwise.runtime import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SLICE_BYTES = 4_000_000
# Classes of bytes.  CONTINUED is any byte of a character but its first.
CONTINUED, IN_WORD, WORD_START, IN_SPACE, WORD_END = range(5)


class WaveletMatrix:
    """Ranks of small whole numbers in a long sequence, one bit vector per binary digit."""

    def __init__(self, values: np.ndarray, digits: int):
        self.size, self.levels = len(values), []
        for digit in reversed(range(digits)):
            bits = (values >> digit & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((digit, words, before, self.size - int(before[-1])))
            values = np.concatenate([values[~bits], values[bits]])

    def rank(self, value: int, places: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before each place."""
        low, high = np.zeros(1, np.int64), places
        for digit, words, before, zeros in self.levels:
            ones = [before[p >> 6] + np.bitwise_count(words[p >> 6] & ((np.uint64(1) << (p & 63).astype(np.uint64)) - np.uint64(1))) for p in (low, high)]
            low, high = [zeros + n for n in ones] if value >> digit & 1 else [low - ones[0], high - ones[1]]
        return high - low

    def first_place(self, value: int, count: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The smallest place in low..high before which ``value`` occurs ``count`` times; else high."""
        while (open_ := low < high).any():
            middle = (low + high) // 2
            enough = self.rank(value, middle) >= count
            low, high = np.where(open_ & ~enough, middle + 1, low), np.where(open_ & enough, middle, high)
        return low


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte; ``starts`` are the places where a text begins."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    after_space = np.concatenate([[True], space[:-1]])
    after_space[starts] = True
    classes = np.where(space, np.where(after_space, IN_SPACE, WORD_END), np.where(after_space, WORD_START, IN_WORD)).astype(np.uint8)
    classes[data >> 6 == 2] = CONTINUED
    return classes


def unit_cuts(texts: pa.Array, *draws: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each text's number of units n, and for each draw the code points before unit ``draw % (n + 1)``."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    start, stop = edges[:-1] - edges[0], edges[1:] - edges[0]
    if not len(data):
        return np.zeros(len(texts), np.int64), [np.zeros(len(texts), np.int64) for _ in draws]
    classes = byte_classes(data, start[start < stop])
    matrix = WaveletMatrix(classes, 3)
    words = matrix.rank(WORD_START, stop) - matrix.rank(WORD_START, start)
    ends = matrix.rank(WORD_END, stop) - matrix.rank(WORD_END, start)
    last_is_space = (start < stop) & np.isin(classes[np.maximum(stop, 1) - 1], (IN_SPACE, WORD_END))
    units, cuts = words + last_is_space, []
    for draw in draws:
        wanted = draw % (units + 1)
        found = matrix.first_place(WORD_END, matrix.rank(WORD_END, start) + wanted, start, stop)
        at = np.where(wanted == 0, start, np.where(wanted > ends, stop, found - 1))
        cuts.append(at - start - matrix.rank(CONTINUED, at) + matrix.rank(CONTINUED, start))
    return units, cuts


def _cuts(text: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    parts = [np.zeros((3, 0), np.int64)]
    one, two = one.to_numpy(zero_copy_only=False), two.to_numpy(zero_copy_only=False)
    for start, texts in text_slices(text, SLICE_BYTES):
        rows = slice(start, start + len(texts))
        units, (a, b) = unit_cuts(texts, one[rows], two[rows])
        parts.append(np.stack([units, np.minimum(a, b), np.maximum(a, b)]))
    return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(parts, axis=1)], names=["n", "first", "second"])


def fill_in_middle(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n, form, output, prefix_chars and middle_chars.

    ``share`` per cent of the documents are cut at two random places between their n units;
    of these, ``suffix_first`` per cent are written suffix first (form ``spm``), the others
    prefix first (``psm``).  The rest, empty texts and texts that hold a marker stay as they are
    (``plain``), with null lengths.  Draws depend on ``seed`` and doc_id alone, so repeated ids
    are cut alike and a null id counts as an empty one.  A null text is empty; texts may be of any length.
    Other columns are left out.
    """
    ship_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"_h{k}") for k in range(4)]
    whole = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *draws)
    cuts = F.arrow_udf(_cuts, "struct<n: long, first: long, second: long>")
    cut = whole.withColumn("_cut", cuts("text", "_h0", "_h1"))
    text, first, second = F.col("text"), F.col("_cut.first"), F.col("_cut.second")
    plain = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (F.col("_h2") % 100 >= share)
    form = F.when(plain, "plain").when(F.col("_h3") % 100 < suffix_first, "spm").otherwise("psm")
    prefix, middle, suffix = F.substring(text, F.lit(1), first), F.substring(text, first + 1, second - first), F.substring(text, second + 1, F.length(text))
    output = (
        F.when(F.col("form") == "plain", text)
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    cut_up = lambda length: F.when(F.col("form") != "plain", length)
    return cut.withColumn("form", form).select(
        "doc_id", F.col("_cut.n").alias("n"), "form", output.alias("output"),
        cut_up(first).alias("prefix_chars"), cut_up(second - first).alias("middle_chars"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix, suffix = F.when(form == "psm", 1).otherwise(2), F.when(form == "psm", 2).otherwise(1)
    return F.when(form == "plain", output).otherwise(F.concat(F.get(parts, prefix), F.get(parts, F.lit(3)), F.get(parts, suffix)))
