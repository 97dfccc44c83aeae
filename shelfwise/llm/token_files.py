"""Token ids in seekable zstandard files.

A file holds one zstandard frame per document and ends in a seek table, which lies
in a skippable frame, so any zstandard tool can read the file and a reader can
decompress single documents.  The files are written by Spark's own file writer, whose
commit protocol leaves out the output of lost or repeated tasks: each row is a run of
frames, and the row separator is itself an empty skippable frame.

Seek table: entries (``ENTRY``), the file's place in the data set, the number of
entries and ``MAGIC``; the last separator closes the file.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tokens import encoder, slices
from shelfwise.runtime import ship_package

END_ID = 1
FILE_TEXT_BYTES = 32_000_000
SKIPPABLE = b"P*M\x18"
SEPARATOR = SKIPPABLE + b"\0\0\0\0"
MAGIC = b"tokseek1"
TAIL = "<QQ8s"
TAIL_BYTES = struct.calcsize(TAIL)
ENTRY = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("at", "<u8"), ("stored", "<u4"), ("ids", "<u4"), ("crc32", "<u4")])


def _frames(tokenizer: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        encode, compress = encoder(tokenizer).encode, zstandard.ZstdCompressor(level=3, write_checksum=True).compress
        entries, at = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids, sizes = encode(part["text"])
                run, begin = [], 0
                for doc, size in zip(part["doc_id"].to_pylist(), sizes.tolist()):
                    own = ids[begin : begin + size].tobytes() + struct.pack("<I", END_ID)
                    begin += size
                    frame = compress(own)
                    entries.append((doc or 0, doc is not None, at, len(frame), size + 1, zlib.crc32(own)))
                    run.append(frame)
                    at += len(frame)
                at += len(SEPARATOR)
                yield _row(b"".join(run))
        if entries:
            table = np.array(entries, ENTRY).tobytes() + struct.pack(TAIL, TaskContext.get().partitionId(), len(entries), MAGIC)
            yield _row(SKIPPABLE + struct.pack("<I", len(table) + len(SEPARATOR)) + table)

    return write


def _row(content: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], names=["content"])


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Write the ids of all ``docs`` (doc_id, text) to a new folder ``path``, in ascending doc_id order.

    Every document ends in ``END_ID``; a null or empty text is that id alone.  Null ids
    come first.  Repeated rows are all written.  A file holds about 32 MB of text.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = docs.repartitionByRange(size // FILE_TEXT_BYTES + 1, "doc_id").sortWithinPartitions("doc_id", "text")
    frames = ordered.mapInArrow(_frames(tokenizer), "content binary")
    frames.select(F.col("content").cast("string")).write.option("lineSep", SEPARATOR.decode("latin-1")).text(path)


def seek_table(content: memoryview) -> tuple[int, np.ndarray]:
    """The file's place in the data set and its entries.  Raises ValueError for anything but a whole file."""
    end = len(content) - len(SEPARATOR)
    if end < TAIL_BYTES or content[end:] != SEPARATOR:
        raise ValueError("not a token file, or cut short")
    place, count, magic = struct.unpack(TAIL, content[end - TAIL_BYTES : end])
    if magic != MAGIC:
        raise ValueError("no seek table")
    begin = end - TAIL_BYTES - count * ENTRY.itemsize
    return place, np.frombuffer(content[begin : end - TAIL_BYTES], ENTRY)


def _documents(wanted: frozenset[int] | None):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for content in batch["content"]:
                content = memoryview(content.as_buffer())
                if not len(content):
                    continue
                place, table = seek_table(content)
                starts = np.cumsum(table["ids"], dtype=np.int64) - table["ids"]
                picked = range(len(table)) if wanted is None else np.flatnonzero(np.isin(table["doc_id"], list(wanted)) & (table["known"] == 1))
                for group in np.array_split(np.array(picked, np.int64), len(picked) // 500 + 1):
                    docs, ids = [], []
                    for i in group:
                        e = table[i]
                        own = decompress(content[int(e["at"]) : int(e["at"]) + int(e["stored"])], max_output_size=int(e["ids"]) * 4)
                        if zlib.crc32(own) != e["crc32"]:
                            raise ValueError(f"damaged frame of document {e['doc_id']}")
                        docs.append((place, int(e["doc_id"]) if e["known"] else None, int(starts[i]), int(e["ids"])))
                        ids.append(own)
                    if docs:
                        columns = [pa.array(c, pa.int64()) for c in zip(*docs)]
                        yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], names=["place", "doc_id", "in_file", "n_tokens", "ids"])

    return read


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a folder: place (of the file), doc_id, in_file (ids before it there), n_tokens and ids.

    ``ids`` is binary, four little-endian bytes each.  With ``doc_ids`` only those
    documents are decompressed.  A frame that fails its checksum is an error.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("content")
    wanted = None if doc_ids is None else frozenset(doc_ids)
    return files.mapInArrow(_documents(wanted), "place long, doc_id long, in_file long, n_tokens long, ids binary")


def with_start(documents: DataFrame) -> DataFrame:
    """Add ``start``: how many ids all earlier documents of the data set have."""
    files = documents.groupBy(F.col("place").alias("_file")).agg(F.sum("n_tokens").alias("_ids"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("_file", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_before"))
    joined = documents.join(files, F.col("place") == F.col("_file"))
    return joined.withColumn("start", F.col("_before") + F.col("in_file")).drop("_file", "_before")
