import numpy as np
import pyarrow as pa

from shelfwise.operators.embedding import ROWS_AT_ONCE, HashingEmbedder, embed, embed_texts, vector_batches


class RecordingEmbedder(HashingEmbedder):
    """Hashing embedder that remembers the size of every request."""

    def __init__(self):
        super().__init__(dimension=16, name="recording")
        self.calls = []

    def embed(self, texts):
        self.calls.append(list(texts))
        return super().embed(texts)


def test_requests_of_at_most_150_in_order():
    model = RecordingEmbedder()
    texts = [f"text number {i}" for i in range(301)] + [None, "   "]
    out = embed_texts(texts, model)
    assert [len(c) for c in model.calls] == [150, 150, 1]
    assert [t for c in model.calls for t in c] == texts[:301]
    assert out[-1] is None and out[-2] is None
    assert np.allclose(out[5], model.embed(["text number 5"])[0])


def test_equal_texts_equal_vectors_and_unit_length(spark):
    df = spark.createDataFrame([("Hair oil for dry hair",), ("Hair oil for dry hair",), (None,), ("",)], "t string")
    rows = df.select(embed("t").alias("e")).collect()
    assert rows[0].e == rows[1].e
    assert rows[2].e is None and rows[3].e is None
    assert len(rows[0].e) == 1024
    assert abs(float(np.linalg.norm(rows[0].e)) - 1.0) < 1e-5


def test_similar_texts_are_closer():
    m = HashingEmbedder()
    a, b, c = m.embed(["organic aloe face wash", "aloe face wash organic", "steel garden hose"])
    assert np.linalg.norm(a - b) < np.linalg.norm(a - c)


def test_large_batches_come_back_in_pieces():
    model = HashingEmbedder(dimension=16)
    texts = [None if i % 7 == 0 else f"text {i}" for i in range(2 * ROWS_AT_ONCE + 5)]
    pieces = list(vector_batches(iter([pa.array(texts), pa.array([], pa.string())]), model))
    assert max(map(len, pieces)) <= ROWS_AT_ONCE
    found = pa.concat_arrays(pieces).to_pylist()
    assert [v is None for v in found] == [t is None for t in texts]
    assert np.array_equal(np.float32(found[-1]), model.embed(texts[-1:])[0])
