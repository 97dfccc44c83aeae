"""Making this package importable by Python workers on executors.

Operators that run Python on executors (Word parsing, embedding, distance
kernels, generation) pickle functions of this package, so workers must be
able to import it.  When it is not installed on the cluster, the package is
zipped once per session and shipped with ``SparkContext.addPyFile``, Spark's
standard mechanism for distributing Python code.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_SHIPPED: set[int] = set()
_CONF_KEY = "spark.shelfwise.pyfile"


def _package_root() -> str:
    return os.path.dirname(os.path.abspath(__file__))


def _build_zip() -> str:
    root = _package_root()
    parent = os.path.dirname(root)
    folder = tempfile.mkdtemp(prefix="shelfwise-pyfiles-")
    target = os.path.join(folder, "shelfwise.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, dirnames, filenames in os.walk(root):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for name in filenames:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, parent))
    return target


def ship_package(spark: SparkSession | None = None) -> None:
    """Ship this package to executors once per SparkContext (no-op when done)."""
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    with _LOCK:
        ident = id(sc._jsc)
        if ident in _SHIPPED or spark.conf.get(_CONF_KEY, None):
            _SHIPPED.add(ident)
            return
        path = _build_zip()
        sc.addPyFile(path)
        spark.conf.set(_CONF_KEY, path)
        _SHIPPED.add(ident)
