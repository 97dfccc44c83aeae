"""Encoding, token files, counts and packing, against the tokenizers library itself."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.packing import fullest_window, pack_documents, packed_sequences, window_plan
from shelfwise.llm.token_counts import count_tokens
from shelfwise.llm.token_files import read_token_files, with_start, write_token_files
from shelfwise.llm.tokens import TextEncoder

# Made up for the test: odd spaces, capitals, markers, accents, symbols and a long text.
TEXTS = ["Don't stop. 12ab a.b", "", None, "  a  b\n\n c\t\td\x1ce\xa0f ", "x<|endoftext|>y <|ENDOFTEXT|>", "ΑΣ Σ. İ ǅ, ² l’a á é Größe,", "word " * 5000, "a", "a"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return {n: os.path.join(folder, n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")}


def own_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def docs(spark):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)] + [(None, "no id", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens_before int")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_the_library_s(files, name):
    ids, sizes = TextEncoder(files[name]).encode(pa.array(TEXTS).slice(1))
    expected = [own_ids(files[name], t) for t in TEXTS[1:]]
    assert sizes.tolist() == [len(e) for e in expected]
    assert ids.tolist() == sum(expected, [])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_random_texts(files, name):
    # Made up for the test: capitals with combining marks, and letters of many scripts in any order.
    draw = random.Random(8)
    marks, letters = [chr(c) for c in range(0x300, 0x370)], [chr(c) for c in [*range(33, 0x250), *range(0x370, 0x500), 0x3000, 0xAC00, 0x1100, 0x1161]]
    texts = [f"{c}{m} x{c}{m}y" for c in "ABCHJKTWYZ" for m in marks]
    texts += ["".join(draw.choices([*letters, *marks, *" \n\t" * 40, *"aEiSt'" * 40], k=30)) for _ in range(6000)]
    ids, sizes = (encoder := TextEncoder(files[name])).encode(pa.array(texts))
    expected = [e.ids for e in Tokenizer.from_file(files[name]).encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == expected
    assert encoder.count(pa.array(texts)).tolist() == list(map(len, expected))


def test_token_files_round_trip(spark, docs, files, tmp_path):
    path = str(tmp_path / "files")
    write_token_files(docs, files["word_bpe_49k.json"], path)
    rows = {r.doc_id: r for r in with_start(read_token_files(spark, path)).collect()}
    start = rows[None].n_tokens
    for i, text in enumerate(TEXTS):
        ids = own_ids(files["word_bpe_49k.json"], text) + [1]
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        assert (rows[i].start, rows[i].n_tokens) == (start, len(ids))
        start += len(ids)
    assert sorted(r.doc_id for r in read_token_files(spark, path, [3, 5, 99]).collect()) == [3, 5]
    write_token_files(docs.limit(0), files["word_bpe_49k.json"], str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_counts_use_and_extend_the_cache(spark, docs, files, tmp_path):
    for name in ("word_bpe_49k.json", "piece_bpe_32k.model"):
        cache = str(tmp_path / name)
        counted = {r.doc_id: r.n_tokens for r in count_tokens(docs.where("doc_id < 5"), files[name], cache).collect()}
        assert counted[1] == counted[2] == 0 and len(counted) == 5
        first = spark.read.parquet(cache).count()
        again = {r.doc_id: r.n_tokens for r in count_tokens(docs.withColumn("n_tokens", F.lit(-1)), files[name], cache).collect()}
        assert {i: again[i] for i in range(5)} == counted and again[7] == again[8]
        assert spark.read.parquet(cache).count() == spark.read.parquet(cache).select("content").distinct().count() > first
    assert again != counted


def test_fullest_window_matches_brute_force():
    rng = np.random.default_rng(5)
    for _ in range(60):
        counts = {int(x): int(rng.integers(1, 4)) for x in rng.integers(1, 30, 5)}
        best = max(counts)
        sums = {best}
        for length, n in counts.items():
            n -= length == best
            sums = {s + length * k for s in sums for k in range(n + 1) if s + length * k <= 40}
        chosen = fullest_window(counts, 40)
        assert sum(a * b for a, b in chosen.items()) == max(sums)
        assert all(k <= counts[length] for length, k in chosen.items()) and best in chosen


def test_plan_places_every_piece_once():
    counts = {1: 5000, 7: 31, 900: 12, 2047: 3, 2048: 9}
    plan = window_plan(counts, 2048)
    for length, n in counts.items():
        parts = sorted((a, b) for size, a, b, *_ in plan if size == length)
        assert parts[0][0] == 0 and parts[-1][1] == n and all(x[1] == y[0] for x, y in zip(parts, parts[1:]))


def test_packed_ids_come_back(spark, docs, files):
    pieces = pack_documents(docs, files["word_bpe_49k.json"], with_ids=True)
    rows = sorted(pieces.collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0, r.start))
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and r.length == len(r.ids) for r in rows)
    for i, text in enumerate(TEXTS):
        assert sum((r.ids for r in rows if r.doc_id == i), []) == own_ids(files["word_bpe_49k.json"], text) + [1]
    packed = {r.sequence_id: r.ids for r in packed_sequences(pieces).collect()}
    assert max(map(len, packed.values())) <= 2048
    assert all(packed[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in rows)
    assert pack_documents(docs.limit(0), files["word_bpe_49k.json"]).count() == 0
