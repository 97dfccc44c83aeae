"""Gapless numbers within groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add column ``name``: each row's number within its ``group``, from 0 without gaps.

    A group is cut into as many cells as the session has shuffle partitions, by a
    hash of the ``order`` columns.  Rows are numbered within their cell and the sizes
    of the group's earlier cells are added, so a group that holds most rows is still
    shared by all tasks.  Rows that agree in all ``order`` columns are numbered in any
    order.  ``df`` is read twice and should be a stored table.  A null group is a group.
    """
    cells = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int"))
    sizes = keyed.groupBy(F.col(group).alias("_group"), F.col("_cell").alias("_c")).count()
    earlier = Window.partitionBy("_group").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_group", "_c", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_cell").orderBy(*order)
    numbered = keyed.withColumn("_row", F.row_number().over(within) - 1)
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_c"))
    return (
        numbered.join(sizes, same)
        .withColumn(name, F.col("_before") + F.col("_row"))
        .drop("_cell", "_group", "_c", "_before", "_row")
    )
