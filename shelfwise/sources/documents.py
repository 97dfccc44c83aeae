"""Listing document folders as tables of (path, modification_time, length, content)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, uri: str, glob: str | None = None, recursive: bool = False) -> DataFrame:
    """Read the files of a folder with their bytes, distributed over executors.

    ``glob`` (for example ``Warranty_*.docx``) prunes files before any byte is
    read.  The result has the columns of a warranty folder listing:
    ``path`` (with ``%`` written as ``%25``), ``modification_time``, ``length`` and ``content``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(uri)
    return df.select(
        F.replace("path", F.lit("%"), F.lit("%25")).alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def folder_uri(spark: SparkSession, uri: str) -> str:
    """The folder as it begins the ``path`` of every file that ``read_documents`` lists."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(place).toString().rstrip("/").replace("%", "%25") + "/"
