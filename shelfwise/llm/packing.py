"""Packing token sequences into fixed windows by minimum bin slack.

Documents are cut at full windows; only what remains of each, shorter than a
window, has to be combined.  The plan depends on how many remainders there are of
each length, never on the documents themselves, so it is made from at most
``capacity`` numbers and then applied to all pieces by a join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.numbering import number_rows
from shelfwise.llm.tokens import encoder, slices
from shelfwise.runtime import ship_package
from shelfwise.sources.tables import scratch_path, write_snapshot

CAPACITY = 2048
END_ID = 1


def fullest_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, holding the longest one, whose sum comes closest to ``capacity``.

    A bit set records every sum within reach after each length; copies are added in
    doubling bundles.  The copies taken are found by walking back from the best sum.
    """
    longest = max(counts)
    room = capacity - longest
    reach, steps, full = 1, [], (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, bundle = min(counts[length] - (length == longest), room // length), 1
        while left > 0:
            copies = min(bundle, left)
            steps.append((length, copies, reach))
            reach = (reach | reach << (length * copies)) & full
            left, bundle = left - copies, bundle * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {longest: 1}
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            total -= length * copies
            chosen[length] = chosen.get(length, 0) + copies
    return chosen


def window_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the n-th piece of each length goes.

    Rows are (length, first, last, copies, sequence, offset): pieces ``first`` to
    ``last - 1`` of that length lie ``copies`` to a window, in windows from
    ``sequence`` on, at ``offset``.  Each chosen multiset is repeated as often as the
    counts allow, so the plan has few rows however many pieces there are.
    """
    left = {length: n for length, n in counts.items() if n}
    taken, sequence, plan = dict.fromkeys(left, 0), 0, []
    while left:
        window = fullest_window(left, capacity)
        times = min(left[length] // copies for length, copies in window.items())
        offset = 0
        for length, copies in sorted(window.items(), reverse=True):
            first, used = taken[length], copies * times
            plan.append((length, first, first + used, copies, sequence, offset))
            taken[length] += used
            left[length] -= used
            if not left[length]:
                del left[length]
            offset += length * copies
        sequence += times
    return plan


def _pieces(tokenizer: str, capacity: int, with_ids: bool):
    """Tokenize documents, end each with ``END_ID`` and cut it at full windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for part in slices(batch, "text"):
                ids, sizes = encode(part["text"])
                rows, begin = [], 0
                for doc, size in zip(part["doc_id"].to_pylist(), sizes.tolist()):
                    own = np.append(ids[begin : begin + size], np.uint32(END_ID)).astype("<u4")
                    begin += size
                    for start in range(0, len(own), capacity):
                        piece = own[start : start + capacity]
                        rows.append((doc, start, len(piece), zlib.crc32(piece), len(own), *[piece.tolist()] * with_ids))
                columns = [list(c) for c in zip(*rows)]
                types = [pa.int64()] * 5 + [pa.list_(pa.int64())] * with_ids
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return cut


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Place every token of ``docs`` (doc_id, text) in windows of ``capacity`` ids with little padding.

    One row per piece: doc_id, start and length (in its document's ids), ids_crc32,
    doc_tokens, sequence_id and offset, and with ``with_ids`` the ids themselves.  A
    null or empty text is the end id alone.  Repeated rows are packed each; rows with a
    null doc_id too.  An empty table gives no pieces.
    """
    spark = docs.sparkSession
    ship_package(spark)
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<long>" * with_ids
    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = pieces.mapInArrow(_pieces(tokenizer, capacity, with_ids), schema)
    pieces = write_snapshot(pieces, scratch_path(spark, "token-pieces"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    plan = spark.createDataFrame(
        window_plan(counts, capacity),
        "_length long, _first long, _last long, _copies long, _sequence long, _offset long",
    )
    numbered = number_rows(pieces, "length", ["doc_id", "start", "ids_crc32"], "_n")
    place = F.col("_n") - F.col("_first")
    return (
        numbered.join(
            F.broadcast(plan),  # its size depends on the capacity alone
            (F.col("length") == F.col("_length")) & (F.col("_n") >= F.col("_first")) & (F.col("_n") < F.col("_last")),
        )
        .withColumn("sequence_id", F.expr("_sequence + (_n - _first) div _copies"))
        .withColumn("offset", F.col("_offset") + place % F.col("_copies") * F.col("length"))
        .drop("_n", "_length", "_first", "_last", "_copies", "_sequence", "_offset")
    )


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The windows themselves, from pieces packed ``with_ids``: sequence_id and its ids, without padding."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # a window has at most capacity pieces
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
