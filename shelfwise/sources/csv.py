"""Reading headered CSV exports as string columns.

Exports quote fields that hold commas, newlines or doubled quotes, so records
are parsed in multi-line mode with ``"`` as both quote and escape.  Type
inference is off: every field is a string and typing is done by explicit,
pattern-guarded casts (see ``shelfwise.functions.text``).

A multi-line CSV file cannot be split, so a large load should arrive as many
files; ``read_csv`` accepts any Hadoop URI or glob.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_COLUMN = "corrupt_record"


def snake_case(header: str) -> str:
    """``Product Title_Needs_Translation`` -> ``product_title_needs_translation``."""
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")


def read_csv(
    spark: SparkSession,
    uri: str,
    columns: list[str],
    mode: str = "PERMISSIVE",
    keep_source_file: bool = True,
) -> DataFrame:
    """Read ``columns`` of headered CSV files, matched by header name in any order.

    Headers are compared in snake case.  All files of one read must share their header;
    a missing column, or a file with another header, is an error.

    ``mode="DROPMALFORMED"`` discards records with too few or too many
    fields.  ``mode="PERMISSIVE"`` keeps them, with the raw line in
    ``corrupt_record`` so they can be quarantined.  Empty fields become NULL;
    a field of spaces stays a string.
    """
    header = spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"').csv(uri).columns
    named = {snake_case(h): h for h in header}
    if missing := [c for c in columns if c not in named]:
        raise ValueError(f"columns missing from the header: {missing}")
    fields = [StructField(h, StringType()) for h in header]
    if mode == "PERMISSIVE":
        fields.append(StructField(CORRUPT_COLUMN, StringType()))
    reader = (
        spark.read.schema(StructType(fields))
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", mode)
        .option("enforceSchema", False)
    )
    if mode == "PERMISSIVE":
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    df = reader.csv(uri)
    wanted = [F.col(f"`{named[c]}`").alias(c) for c in columns]
    if mode == "PERMISSIVE":
        wanted.append(F.col(CORRUPT_COLUMN))
    if keep_source_file:
        wanted.insert(0, F.col("_metadata.file_path").alias("source_file"))
    return df.select(*wanted)
