"""File-name rules for warranty documents.

A warranty document is a top-level file named ``Warranty_<product id>.docx``
(case-sensitive).  Names in listings are percent-encoded URIs, so the name is
decoded as UTF-8 first; ``+`` is kept as a plus sign, not read as a space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX = "Warranty_"
SUFFIX = ".docx"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def relative_name(path, folder: str) -> Column:
    """Percent-decoded path relative to ``folder``; NULL for paths outside it."""
    p = _col(path)
    base = folder if folder.endswith("/") else folder + "/"
    rest = F.when(p.startswith(base), F.substring(p, len(base) + 1, 1 << 30))
    return F.try_url_decode(F.replace(rest, F.lit("+"), F.lit("%2B")))


def is_accepted_name(name) -> Column:
    """Top-level, ``Warranty_`` prefix, ``.docx`` suffix and a non-empty id; never NULL."""
    n = _col(name)
    ok = (
        ~n.contains("/")
        & n.startswith(PREFIX)
        & n.endswith(SUFFIX)
        & (F.length(n) > len(PREFIX) + len(SUFFIX))
    )
    return F.coalesce(ok, F.lit(False))


def product_id_from_name(name) -> Column:
    """Text between ``Warranty_`` and the final ``.docx`` of an accepted name, else NULL."""
    n = _col(name)
    length = F.length(n) - len(PREFIX) - len(SUFFIX)
    return F.when(is_accepted_name(n), F.substring(n, len(PREFIX) + 1, 1 << 30).substr(F.lit(1), length))
