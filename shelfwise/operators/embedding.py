"""Text embedding as an iterator Arrow UDF with bounded model requests.

An *embedder* is any picklable object with ``name``, ``dimension`` and
``embed(texts: list[str]) -> array of shape (len(texts), dimension)``.  The
UDF builds it once per task, sends it at most ``batch_size`` texts per call
(150 by default, a typical hosted-model request limit) in row order, and
checks every reply's shape.  NULL or blank texts get a NULL vector and are
never sent.  Repeated texts within a task are answered from a small cache,
so a handful of very frequent questions cost one model call each.

The default embedder, :class:`HashingEmbedder`, is a lexical stand-in that
needs no network: every word has a pseudo-random direction of its own, and a
text is the weighted sum of its words' directions.  It is deterministic, so
equal texts always give equal vectors, and texts sharing words lie close
together.  It does not reproduce a neural model's semantic neighbours; a real
model plugs in through the same interface.
"""

from __future__ import annotations

import hashlib
import re
from collections import OrderedDict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from shelfwise.runtime import ship_package

DEFAULT_BATCH_SIZE = 150
ROWS_AT_ONCE = 1000  # vectors a task holds besides its cache, however many texts Spark hands it at once
_TOKEN = re.compile(r"[^\W_]+")


@lru_cache(maxsize=100_000)
def _direction(word: str, size: int) -> np.ndarray:
    """A direction of +1 and -1 drawn from the word, scaled by how telling its length makes it."""
    bits = np.frombuffer(hashlib.shake_128(word.encode("utf-8")).digest(size), np.uint8) & 1
    return (2.0 * bits - 1.0) * max(min(len(word), 9) - 3, 0.05) ** 2


class HashingEmbedder:
    """Random projection of a text's distinct words, L2-normalised.

    Like the vectors of trained models, these vary in far fewer ways than they have values:
    ``topics`` values are repeated up to ``dimension``.  So they gather in cells that an
    index can skip.  Short words, which are mostly function words, weigh little.
    """

    def __init__(self, dimension: int = 1024, name: str | None = None, topics: int = 32):
        self.dimension = int(dimension)
        self.topics = min(int(topics), self.dimension)
        self.name = name or f"shelfwise-hashing-{self.dimension}-v2"

    def _topics(self, text: str) -> np.ndarray:
        words = sorted(set(_TOKEN.findall(text.lower())))
        return np.add.reduce([_direction(w, self.topics) for w in words]) if words else np.zeros(self.topics)

    def embed(self, texts: list[str]) -> np.ndarray:
        short = np.array([self._topics(text) for text in texts]).reshape(len(texts), self.topics)
        repeated = np.arange(self.dimension) % self.topics
        norms = np.array([np.sqrt(np.dot(v, v)) for v in short[:, repeated]])
        short /= np.where(norms > 0, norms, 1)[:, None]
        return short.astype(np.float32)[:, repeated]


DEFAULT_EMBEDDER = HashingEmbedder()


def is_blank(text) -> bool:
    return text is None or not str(text).strip()


def embed_texts(
    texts: list,
    embedder,
    batch_size: int = DEFAULT_BATCH_SIZE,
    cache: OrderedDict | None = None,
    cache_size: int = 10_000,
) -> list:
    """Vectors for ``texts`` in order; None for NULL or blank text.

    Texts are sent in requests of at most ``batch_size``; replies of the wrong
    count or dimension raise an error rather than misalign rows.
    """
    cache = cache if cache is not None else OrderedDict()
    out: list = [None] * len(texts)
    todo: dict[str, list[int]] = {}
    for i, t in enumerate(texts):
        if is_blank(t):
            continue
        hit = cache.get(t)
        if hit is not None:
            out[i] = hit
        else:
            todo.setdefault(t, []).append(i)
    pending = list(todo)
    for start in range(0, len(pending), batch_size):
        chunk = pending[start : start + batch_size]
        vectors = np.asarray(embedder.embed(chunk), dtype=np.float32)
        if vectors.shape != (len(chunk), embedder.dimension):
            raise ValueError(
                f"embedder {embedder.name} returned shape {vectors.shape} for {len(chunk)} texts"
            )
        for text, vec in zip(chunk, vectors):
            for i in todo[text]:
                out[i] = vec
            cache[text] = vec
            if len(cache) > cache_size:
                cache.popitem(last=False)
    return out


def vector_array(vectors: list) -> pa.Array:
    """Vectors, some of them None, as an Arrow array of lists."""
    known = [v for v in vectors if v is not None]
    ends = np.cumsum([0 if v is None else len(v) for v in vectors], dtype=np.int32)
    values = np.concatenate(known) if known else np.zeros(0, np.float32)
    missing = pa.array([v is None for v in vectors], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), ends)), pa.array(values), mask=missing)


def vector_batches(batches: Iterator[pa.Array], embedder, batch_size: int = DEFAULT_BATCH_SIZE) -> Iterator[pa.Array]:
    """Vectors of all texts in order, in pieces of about ``ROWS_AT_ONCE`` however large the batches are."""
    cache: OrderedDict = OrderedDict()
    step = batch_size * max(1, ROWS_AT_ONCE // batch_size)
    for texts in batches:
        for start in range(0, len(texts), step):
            yield vector_array(embed_texts(texts.slice(start, step).to_pylist(), embedder, batch_size, cache))


def embed(text, embedder=DEFAULT_EMBEDDER, batch_size: int = DEFAULT_BATCH_SIZE) -> Column:
    """Column of ``array<float>`` vectors of ``text`` computed by ``embedder`` on executors."""
    ship_package()
    model = embedder

    @F.arrow_udf(ArrayType(FloatType()))
    def _embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from vector_batches(batches, model, batch_size)

    c = F.col(text) if isinstance(text, str) else text
    # Marked nondeterministic so the optimizer never duplicates the model call
    # or pushes a filter on its output below a shuffle (which would call the
    # model on every row before deduplication).
    return _embed.asNondeterministic()(c)


def embedding_model_name(embedder=DEFAULT_EMBEDDER) -> str:
    return embedder.name


def model_partitions(spark) -> int:
    """Partitions for model calls: at least one per core, and at least the shuffle width."""
    width = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism, width)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread rows over the cluster before a costly per-row model call.

    Inputs that arrive as a few large files, or shuffles that adaptive
    execution coalesces, would otherwise be embedded by a few tasks.  An
    explicit partition count is kept by adaptive execution; with ``keys`` the
    rows are hash-partitioned, so a following aggregate on them needs no
    further shuffle.
    """
    n = model_partitions(df.sparkSession)
    return df.repartition(n, *keys) if keys else df.repartition(n)
