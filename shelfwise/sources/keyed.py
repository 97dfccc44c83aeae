"""Tables that are changed key by key and remember what changed.

Rows are dealt to buckets by the hash of their key, and each bucket lies in a folder of its
own.  A merge writes the buckets it touches to new folders and then publishes a version: a
small file that names the folder of every bucket and the changes applied.  Its appearance is
the whole commit, so a reader always finds one complete version, and a merge that fails
leaves nothing but unused folders.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.sources.tables import read_text, write_snapshot, write_text

KEYS_PER_BUCKET = 20_000
_EMPTY = {"version": 0, "position": 0, "buckets": 0, "folders": {}, "changes": None}


class ConcurrentChange(RuntimeError):
    """Raised when another writer published the same version first."""


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _names(spark: SparkSession, folder: str) -> list[str]:
    files, place = _file_system(spark, folder)
    return [status.getPath().getName() for status in files.listStatus(place)] if files.exists(place) else []


class KeyedTable:
    """A table at ``path`` with columns ``schema``, changed by ``key``; rows with a null key are left out.

    A key may have several rows.  The number of buckets is fixed by the first merge, at
    about ``keys_per_bucket`` keys in each.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType, keys_per_bucket: int = KEYS_PER_BUCKET):
        self.spark, self.path, self.key, self.schema, self.keys_per_bucket = spark, path, key, schema, keys_per_bucket

    def version(self, number: int | None = None) -> dict:
        """The newest version, or the one of that number.

        ``position`` is what the last merge was told: how far its own source has been applied.
        """
        if number is None:
            number = max((int(n) for n in _names(self.spark, f"{self.path}/versions") if n.isdigit()), default=0)
        return json.loads(read_text(self.spark, f"{self.path}/versions/{number:012d}")) if number else _EMPTY

    def _publish(self, version: dict) -> None:
        unfinished = f"{self.path}/unfinished/{uuid.uuid4().hex}"
        write_text(self.spark, unfinished, json.dumps(version))
        files, place = _file_system(self.spark, f"{self.path}/versions/{version['version']:012d}")
        files.mkdirs(place.getParent())
        source = _file_system(self.spark, unfinished)[1]
        if files.exists(place) or not files.rename(source, place):
            raise ConcurrentChange(f"{place} was published by another writer")

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/rows/{f}" for f in folders))

    def _buckets(self, keys: DataFrame, buckets: int) -> list[str]:
        return [str(r[0]) for r in keys.select(self._bucket(buckets)).distinct().collect()]

    def _bucket(self, buckets: int):
        return F.pmod(F.xxhash64(self.key), F.lit(max(buckets, 1)))

    def read(self, keys: DataFrame | None = None, version: dict | None = None) -> DataFrame:
        """All rows of a version (the newest), or those of ``keys``, from their buckets alone."""
        version = version or self.version()
        folders = version["folders"]
        if keys is None:
            return self._rows(list(folders.values()))
        touched = self._buckets(keys, version["buckets"])
        return self._rows([folders[b] for b in touched if b in folders]).join(keys.select(self.key), self.key, "left_semi")

    def changes_to(self, rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
        """Keys whose rows here and in ``rows`` differ in ``columns`` (all), with change_type.

        Rows are counted, so repeated rows matter and their order does not.
        """
        columns = columns or self.schema.names
        side = lambda df, old, new: df.where(F.col(self.key).isNotNull()).select(*columns, F.lit(old).alias("_old"), F.lit(new).alias("_new"))
        both = side(self.read(), 1, 0).union(side(rows, 0, 1)).groupBy(*columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
        differ = F.max(F.col("_old") != F.col("_new")).alias("_differ")
        keys = both.groupBy(self.key).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"), differ).where("_differ")
        kind = F.when(F.col("_old") == 0, "insert").when(F.col("_new") == 0, "delete").otherwise("update")
        return keys.select(self.key, kind.alias("change_type"))

    def merge(self, changes: DataFrame, rows: DataFrame, position: int = 0) -> int:
        """Replace the rows of the keys in ``changes`` by theirs in ``rows``; returns the version.

        ``changes`` has the key once for each change, and columns that say what happened; it is kept
        with the version.  Keys without rows in ``rows`` go; other keys stay as they are.
        """
        now, run = self.version(), uuid.uuid4().hex
        changes = write_snapshot(changes.where(F.col(self.key).isNotNull()), f"{self.path}/changes/{run}")
        buckets = now["buckets"] or changes.count() // self.keys_per_bucket + 1
        touched, folders = self._buckets(changes, buckets), dict(now["folders"])
        if touched:
            kept = self._rows([folders[b] for b in touched if b in folders]).join(changes, self.key, "left_anti")
            new = rows.select(*self.schema.names).join(changes.select(self.key), self.key, "left_semi")
            # Rebalancing brings a bucket's rows together but splits those of a very large one.
            merged = kept.unionByName(new).withColumn("_bucket", self._bucket(buckets)).hint("rebalance", "_bucket")
            merged.write.partitionBy("_bucket").parquet(f"{self.path}/rows/{run}")
            written = set(_names(self.spark, f"{self.path}/rows/{run}"))
            for b in touched:
                folders.pop(b, None)
                if f"_bucket={b}" in written:
                    folders[b] = f"{run}/_bucket={b}"
        number = now["version"] + 1
        self._publish({"version": number, "position": position, "buckets": buckets, "folders": folders, "changes": run})
        return number

    def changed_keys(self, after: int, until: int) -> DataFrame:
        """Each key that versions ``after`` + 1 to ``until`` changed, once."""
        runs = [self.version(n)["changes"] for n in range(after + 1, until + 1)]
        only_key = StructType([self.schema[self.key]])
        if not runs:
            return self.spark.createDataFrame([], only_key)
        return self.spark.read.schema(only_key).parquet(*(f"{self.path}/changes/{r}" for r in runs)).distinct()
