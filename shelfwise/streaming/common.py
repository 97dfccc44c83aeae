"""Shared pieces of the streaming jobs: sources, triggers and keyed targets.

Streams read Parquet files landing in a folder (a name pattern selects those of one log, which
may also lie in folders of such names) and run with ``trigger(availableNow=True)``: every run
processes what has landed since the last checkpoint and stops, which suits
on-demand refreshes.  The same code runs continuously with a processing-time
trigger.

Keyed targets are ``sources.keyed`` tables: a micro-batch rewrites only the buckets that hold
its keys, and one replayed after a failure gives the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def log_path(folder: str, glob: str) -> str:
    """The files or folders of ``folder`` with names like ``glob``.

    Braces make a pattern of a plain name too, as a stream takes a single file only from a pattern.
    """
    return f"{folder.rstrip('/')}/{{{glob}}}"


def file_stream(
    spark: SparkSession,
    folder: str,
    glob: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names, or whose folders' names, match ``glob``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(log_path(folder, glob))


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
