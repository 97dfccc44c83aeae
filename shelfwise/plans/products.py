"""Product export jobs: typed load, quarantine, counts, profiles, current catalogue.

The raw feed holds one row per CSV record with every field still a string, the
export file in ``source_file`` and, for records with too few or too many
fields, the raw line in ``corrupt_record``.  Every export re-lists most of
the catalogue, so the *current* catalogue is each product's rows from the
latest export that lists it.

None of these jobs needs more than one shuffle per grouping key, and all
groupings are on product id or (file, row) keys, so one huge export file does
not concentrate work in one task: aggregates per file are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from shelfwise.functions.text import (
    is_bad_flag,
    is_bad_number,
    parse_flag,
    parse_float,
    trim_spaces,
)
from shelfwise.sources.tables import append_table, ensure_table, log_load, read_table

# Raw feed column -> product_data column, in product_data order, with its type.
PRODUCT_COLUMNS = [
    ("uniqid", "uniqid", "string"),
    ("category", "Category", "string"),
    ("product_title", "product_title", "string"),
    ("product_description", "productdescription", "string"),
    ("brand", "brand", "string"),
    ("pack_size_quantity", "pack_size_quantity", "string"),
    ("mrp", "mrp", "float"),
    ("price", "price", "float"),
    ("offers", "offers", "string"),
    ("combo_offers", "combo_offers", "string"),
    ("stock_availibility", "stock_availibility", "string"),
    ("product_title_needs_translation", "product_title_needs_translation", "boolean"),
    ("product_description_needs_translation", "product_description_needs_translation", "boolean"),
]
FEED_TEXT_COLUMNS = [raw for raw, _, _ in PRODUCT_COLUMNS]
FLAG_COLUMNS = ["product_title_needs_translation", "product_description_needs_translation"]

_TYPES = {"string": StringType(), "float": FloatType(), "boolean": BooleanType()}
PRODUCT_DATA_SCHEMA = StructType([StructField(name, _TYPES[t]) for _, name, t in PRODUCT_COLUMNS])
QUARANTINE_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("corrupt_record", StringType())]
)

# The date folder of an export path such as exports/2026-02-01/products-0000.csv.
EXPORT_DATE_PATTERN = r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def read_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_feed")


def export_date(source_file) -> F.Column:
    """The date folder of an export's path, or NULL when it has none."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, EXPORT_DATE_PATTERN, 1).try_cast("date")


def well_formed(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("corrupt_record").isNull())


def typed_products(feed: DataFrame, with_export_date: bool = False) -> DataFrame:
    """The rows a product load writes: well-formed, trimmed and typed.

    Prices parse only when they are plain decimal numbers; flags read the
    usual true/false spellings.  Both give NULL otherwise, whatever the
    session's ANSI setting.
    """
    cols = []
    for raw, name, kind in PRODUCT_COLUMNS:
        if kind == "float":
            cols.append(parse_float(raw).alias(name))
        elif kind == "boolean":
            cols.append(parse_flag(raw).alias(name))
        else:
            cols.append(trim_spaces(raw).alias(name))
    if with_export_date:
        cols.append(export_date("source_file").alias("export_date"))
    return well_formed(feed).select(*cols)


def malformed_products(feed: DataFrame) -> DataFrame:
    """Records with too few or too many fields, raw text kept for inspection."""
    return feed.where(F.col("corrupt_record").isNotNull()).select("source_file", "corrupt_record")


def load_counts(feed: DataFrame) -> DataFrame:
    """Records read, malformed and loaded per export file (of this input only)."""
    malformed = F.col("corrupt_record").isNotNull().cast("long")
    return (
        feed.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows_read"), F.sum(malformed).alias("rows_malformed"))
        .select(
            "source_file",
            "rows_read",
            "rows_malformed",
            (F.col("rows_read") - F.col("rows_malformed")).alias("rows_loaded"),
        )
    )


def ingest_product_feed(feed: DataFrame, table: str = "product_data") -> int:
    """Append this load's typed rows to ``table`` (created if absent); return rows appended."""
    spark = feed.sparkSession
    ensure_table(spark, table, PRODUCT_DATA_SCHEMA)
    return log_load(spark, table, append_table(typed_products(feed), table))


def quarantine_product_feed(feed: DataFrame, table: str = "product_data_quarantine") -> int:
    spark = feed.sparkSession
    ensure_table(spark, table, QUARANTINE_SCHEMA)
    return log_load(spark, table, append_table(malformed_products(feed), table))


def price_readings(feed: DataFrame) -> DataFrame:
    return well_formed(feed).select(
        trim_spaces("uniqid").alias("uniqid"),
        trim_spaces("mrp").alias("mrp_text"),
        trim_spaces("price").alias("price_text"),
        parse_float("mrp").alias("mrp"),
        parse_float("price").alias("price"),
    )


def flag_readings(feed: DataFrame) -> DataFrame:
    """Every distinct raw flag text (both flag columns pooled) with its reading and count."""
    pooled = well_formed(feed).select(
        F.explode(F.array(*[F.col(c) for c in FLAG_COLUMNS])).alias("flag_text")
    )
    return pooled.groupBy("flag_text").agg(F.count(F.lit(1)).alias("occurrences")).select(
        "flag_text", parse_flag("flag_text").alias("flag"), "occurrences"
    )


def translation_flagged(products: DataFrame) -> DataFrame:
    """Keep products where either translation flag is true (NULL is not true)."""
    return products.where(
        F.coalesce(F.col(FLAG_COLUMNS[0]), F.lit(False)) | F.coalesce(F.col(FLAG_COLUMNS[1]), F.lit(False))
    )


def _with_id(df: DataFrame) -> DataFrame:
    return df.where(F.col("uniqid").isNotNull() & (F.col("uniqid") != ""))


def current_products(feed: DataFrame) -> DataFrame:
    """Each product's rows from the latest export that lists it, identical rows collapsed.

    One shuffle on ``uniqid``: the window and the following distinct share
    that partitioning.
    """
    rows = _with_id(typed_products(feed, with_export_date=True))
    latest = F.max("export_date").over(Window.partitionBy("uniqid"))
    return rows.withColumn("_latest", latest).where(F.col("export_date") == F.col("_latest")).drop(
        "_latest"
    ).distinct()


PAYLOAD_COLUMNS = [name for _, name, _ in PRODUCT_COLUMNS if name != "uniqid"]


def export_changes(feed: DataFrame) -> DataFrame:
    """Inserted, updated and deleted products between consecutive exports.

    A snapshot is the set of distinct rows of one export date.  Each
    (product, date) is reduced to a sorted array of its distinct payload rows;
    then every snapshot is matched with the next one by a full outer join on
    (product, pair number).  The table of export dates is tiny (one row per
    export) and is broadcast.
    """
    spark = feed.sparkSession
    rows = _with_id(typed_products(feed, with_export_date=True))
    sets = rows.groupBy("uniqid", "export_date").agg(
        F.array_sort(F.collect_set(F.struct(*PAYLOAD_COLUMNS))).alias("rows")
    )
    dates = rows.select("export_date").distinct()
    numbered = dates.withColumn("i", F.row_number().over(Window.orderBy("export_date")))
    pairs = (
        numbered.alias("a")
        .join(numbered.alias("b"), F.col("b.i") == F.col("a.i") + 1)
        .select(
            F.col("a.i").alias("pair"),
            F.col("a.export_date").alias("from_date"),
            F.col("b.export_date").alias("to_date"),
        )
    )
    tagged = sets.join(F.broadcast(numbered), "export_date")
    older = tagged.select("uniqid", F.col("i").alias("pair"), F.col("rows").alias("old_rows"))
    newer = tagged.select("uniqid", (F.col("i") - 1).alias("pair"), F.col("rows").alias("new_rows"))
    change = (
        F.when(F.col("old_rows").isNull(), "insert")
        .when(F.col("new_rows").isNull(), "delete")
        .when(~F.col("old_rows").eqNullSafe(F.col("new_rows")), "update")
    )
    del spark
    return (
        older.join(newer, ["uniqid", "pair"], "full")
        .join(F.broadcast(pairs), "pair")
        .select("from_date", "to_date", "uniqid", change.alias("change_type"))
        .where(F.col("change_type").isNotNull())
    )


def quality_report(feed: DataFrame) -> DataFrame:
    """Per export file: malformed records, missing ids, bad prices and flags, repeats.

    Identical rows are first counted together (a grouping on all columns, NULLs
    equal), then the per-file figures are summed with map-side combining.
    """
    all_cols = feed.columns
    grouped = feed.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_n"))
    ok = F.col("corrupt_record").isNull()
    n = F.col("_n")

    def count_if(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("long")

    uid = trim_spaces("uniqid")
    bad_flags = sum(is_bad_flag(c).cast("long") for c in FLAG_COLUMNS)
    return grouped.groupBy("source_file").agg(
        F.sum(n).cast("long").alias("rows"),
        count_if(~ok).alias("malformed"),
        count_if(ok & (uid.isNull() | (uid == ""))).alias("missing_uniqid"),
        count_if(ok & is_bad_number("mrp")).alias("bad_mrp"),
        count_if(ok & is_bad_number("price")).alias("bad_price"),
        F.sum(F.when(ok, n * bad_flags).otherwise(F.lit(0))).cast("long").alias("bad_flags"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
    )


def conflicting_ids(feed: DataFrame) -> DataFrame:
    """(file, product id) pairs listed with differing content within one export."""
    trimmed = well_formed(feed).select(
        "source_file", *[trim_spaces(c).alias(c) for c in FEED_TEXT_COLUMNS]
    )
    rows = trimmed.where(F.col("uniqid").isNotNull() & (F.col("uniqid") != ""))
    per_row = rows.groupBy("source_file", *FEED_TEXT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("source_file", "uniqid")
        .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("distinct_rows") >= 2)
    )


# ---------------------------------------------------------------- jobs


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product exports into ``product_data`` and return this load's rows."""
    feed = read_product_feed(spark, data_dir)
    ingest_product_feed(feed)
    return typed_products(feed)


def quarantine_malformed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_product_feed(spark, data_dir)
    quarantine_product_feed(feed)
    return malformed_products(feed)


def product_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_counts(read_product_feed(spark, data_dir))


def parse_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_readings(read_product_feed(spark, data_dir))


def parse_translation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_readings(read_product_feed(spark, data_dir))


def translation_flagged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return translation_flagged(typed_products(read_product_feed(spark, data_dir)))


def current_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_products(read_product_feed(spark, data_dir))


def product_feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_report(read_product_feed(spark, data_dir))


def conflicting_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicting_ids(read_product_feed(spark, data_dir))


def export_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_changes(read_product_feed(spark, data_dir))
