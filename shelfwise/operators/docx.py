"""Paragraph text of Word (.docx) files, extracted on executors.

A .docx file is a ZIP package whose main document part (found through the
package relationships, normally ``word/document.xml``) holds the body.  Only
the body's direct paragraphs are read, in order: tables, headers and footers
are left out.  A paragraph's text joins its runs; a tab element gives
``\\t`` and a line or carriage break gives ``\\n``.  Empty paragraphs are
kept as empty strings.

The work runs in a vectorised pandas UDF over a binary column, using only
the standard library, so each executor parses its own files in parallel and
the bytes never pass through the driver.  Bytes that are not a readable
Word package give ``readable = false`` instead of failing the job.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from shelfwise.runtime import ship_package

W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
RELS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
OFFICE_DOCUMENT = "/officeDocument"

DOCX_TEXT_TYPE = StructType(
    [
        StructField("readable", BooleanType(), False),
        StructField("paragraphs", ArrayType(StringType(), False)),
    ]
)


def _main_part(pkg: zipfile.ZipFile) -> str | None:
    names = set(pkg.namelist())
    if "_rels/.rels" in names:
        root = ET.fromstring(pkg.read("_rels/.rels"))
        for rel in root.iter(f"{RELS}Relationship"):
            if rel.get("Type", "").endswith(OFFICE_DOCUMENT):
                target = rel.get("Target", "").lstrip("/")
                target = posixpath.normpath(target)
                return target if target in names else None
        return None
    return "word/document.xml" if "word/document.xml" in names else None


def _runs(p: ET.Element) -> Iterator[ET.Element]:
    """The paragraph's own runs and those of its links; text boxes within runs are not its text."""
    for child in p:
        if child.tag == f"{W}r":
            yield child
        elif child.tag == f"{W}hyperlink":
            yield from child.iterfind(f"{W}r")


def _paragraph_text(p: ET.Element) -> str:
    out = []
    for run in _runs(p):
        for child in run:
            tag = child.tag
            if tag == f"{W}t":
                out.append(child.text or "")
            elif tag == f"{W}tab":
                out.append("\t")
            elif tag in (f"{W}br", f"{W}cr"):
                out.append("\n")
    return "".join(out)


def docx_paragraphs(content: bytes | None) -> list[str] | None:
    """Body paragraph texts of a .docx package, or None when it cannot be read."""
    if content is None:
        return None
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as pkg:
            part = _main_part(pkg)
            if part is None:
                return None
            root = ET.fromstring(pkg.read(part))
    except Exception:  # damaged, encrypted or odd packages fail in many ways, and each concerns this file alone
        return None
    if root.tag != f"{W}document":
        return None
    body = root.find(f"{W}body")
    if body is None:
        return []
    return [_paragraph_text(p) for p in body if p.tag == f"{W}p"]


@F.pandas_udf(DOCX_TEXT_TYPE)
def _docx_udf(content: pd.Series) -> pd.DataFrame:
    parsed = [docx_paragraphs(c) for c in content]
    return pd.DataFrame(
        {"readable": [p is not None for p in parsed], "paragraphs": parsed}
    )


def docx_text(content) -> Column:
    """Struct ``(readable, paragraphs)`` for a binary column of .docx bytes."""
    ship_package()
    c = F.col(content) if isinstance(content, str) else content
    return _docx_udf(c)


def join_paragraphs(paragraphs) -> Column:
    """Paragraphs joined by newlines, empty ones kept."""
    c = F.col(paragraphs) if isinstance(paragraphs, str) else paragraphs
    return F.array_join(c, "\n")
