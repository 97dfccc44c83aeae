"""Cut documents against a plain version with regular expressions, and exact restoring."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from shelfwise.llm.fill_in_middle import WaveletMatrix, fill_in_middle, restored, unit_cuts
from shelfwise.llm.jobs import infilling_documents

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made up for the test: odd spaces, wide characters, markers, repeats and a long text.
TEXTS = [None, "", " ", "a", " a", "a ", "\n\ta  b\r\n", "Größe ist 大きい 😀 x y\x1cz", "has <P> in it", "<", "<S", "é" * 9000 + " é" * 5000]


def expected(doc_id, text):
    text = text or ""
    units = [m.end() for m in UNIT.finditer(text)]
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    one, two = sorted(([0] + units)[x % (len(units) + 1)] for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", text, None, None
    prefix, middle, suffix = text[:one], text[one:two], text[two:]
    if h[3] % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", one, two - one
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", one, two - one


def test_ranks_match_counts():
    rng = np.random.default_rng(3)
    for size in (1, 63, 64, 65, 700):
        values = rng.integers(0, 5, size).astype(np.uint8)
        matrix, places = WaveletMatrix(values, 3), np.arange(size + 1)
        for v in range(5):
            counts = np.concatenate([[0], np.cumsum(values == v)])
            assert matrix.rank(v, places).tolist() == counts.tolist()


def test_cuts_of_array_slices():
    texts = pa.array(["x y", *TEXTS]).slice(1)
    units, _ = unit_cuts(texts, np.zeros(len(texts), np.int64))
    assert units.tolist() == [len(UNIT.findall(t or "")) for t in TEXTS]
    assert unit_cuts(texts.slice(0, 0), np.zeros(0, np.int64))[0].tolist() == []


def test_documents_match_the_plain_version_and_come_back(spark):
    draw = random.Random(4)
    made = ["".join(draw.choices("ab é\n\t<大", k=draw.randrange(40))) for _ in range(300)]
    rows = [*enumerate(TEXTS + made), (7, TEXTS[7]), (None, "no id here")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, form string")
    found = fill_in_middle(docs)
    found = found.withColumn("back", restored(found["output"], found["form"])).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for (doc_id, text), r in zip(rows, found):
        assert (r.doc_id, *r[1:6]) == (doc_id, *expected(doc_id, text))
        assert r.back == (text or "")
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_the_job_returns_digests(spark, tmp_path):
    rows = [*enumerate(TEXTS * 4)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in infilling_documents(spark, str(tmp_path)).collect():
        n, form, output, prefix, middle = expected(r.doc_id, rows[r.doc_id][1])
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, digest(output), digest(rows[r.doc_id][1] or ""))
