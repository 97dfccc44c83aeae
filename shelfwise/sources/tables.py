"""Reading raw input tables and writing catalog tables.

Raw inputs are Parquet datasets named after the table (``<dir>/<name>.parquet``).
Catalog sinks follow the load semantics of a data team's ingest notebooks:
create a typed table once, append loads (a rerun appends again), insert by
position, or replace.  Tables live in the session catalog with an explicit
location under a workspace folder so that they survive across jobs of one
session and sit on shared storage on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw input table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def workspace(spark: SparkSession) -> str:
    """Shared folder for written tables, checkpoints and stream state.

    It is the folder named by ``spark.checkpoint.dir``.  When the setting is
    absent (a local session, as in tests) a fresh private folder is created
    and recorded in the session, so later jobs of the same session reuse it.
    On a cluster the setting must name shared storage.
    """
    conf = spark.conf
    current = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="shelfwise-")
    conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique path under the workspace for one run's output."""
    return f"{workspace(spark)}/{label}/{uuid.uuid4().hex}"


def table_location(spark: SparkSession, name: str) -> str:
    return f"{workspace(spark)}/tables/{name.replace('.', '/')}"


def ensure_table(spark: SparkSession, name: str, schema: StructType) -> None:
    """Create the database and an empty typed Parquet table unless they exist."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    if spark.catalog.tableExists(name):
        return
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"LOCATION '{table_location(spark, name)}'"
    )


def append_table(df: DataFrame, name: str) -> int:
    """Append ``df`` to table ``name`` matching columns by name; return rows appended.

    The count is taken by an ``Observation`` on the write itself, so the
    input is read once and the count is of this load, not of the table.
    """
    spark = df.sparkSession
    target_cols = spark.table(name).columns
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    observed = df.select(*target_cols).observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("append").insertInto(name)
    return int(obs.get["rows"])


def insert_into(df: DataFrame, name: str) -> int:
    """Append ``df`` to ``name`` matching columns by position; return rows inserted."""
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").insertInto(name)
    return int(obs.get["rows"])


def log_load(spark: SparkSession, name: str, rows: int, log: str = "load_log") -> int:
    """Append one line (table_name, rows, loaded_at) to the load log and return ``rows``."""
    entry = spark.createDataFrame([(name, rows)], "table_name string, rows long")
    entry = entry.withColumn("loaded_at", F.current_timestamp())
    ensure_table(spark, log, entry.schema)
    append_table(entry, log)
    return rows


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Replace the rows and schema of ``name`` and return a reader of the new table.

    Each replacement is written to a fresh folder, so the replaced data may itself be an input
    of ``df``.  When the columns stay the same, the catalog entry is pointed to that folder in one
    step, and readers find the old table or the new one at any time.  With other columns the
    entry is dropped and made anew.
    """
    spark = df.sparkSession
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    path = f"{table_location(spark, name)}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    columns = [(f.name, f.dataType) for f in spark.read.parquet(path).schema]
    if spark.catalog.tableExists(name) and [(f.name, f.dataType) for f in spark.table(name).schema] == columns:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return a reader of it.

    Used to cut lineage between expensive stages (embeddings, model output)
    so that later actions and task retries never recompute them.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (index metadata, pointers) through Hadoop FS."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by ``write_text`` (no Spark job, no listing cache)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for code that needs an OS path (tests only)."""
    return path[5:] if path.startswith("file:") else path


__all__ = [
    "append_table",
    "ensure_table",
    "insert_into",
    "log_load",
    "path_exists",
    "read_table",
    "read_text",
    "replace_table",
    "scratch_path",
    "workspace",
    "write_snapshot",
    "write_text",
    "local_path",
]
