"""Tool calls of conversations: linked to results, ordered, validated and written as JSON.

All steps are DataFrame expressions; no Python runs on executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.tables import scratch_path, write_snapshot

KEYS = ["conv_id", "call_id"]
OBJECT = "map<string,variant>"
LONGEST = 2**61  # only lengths around a circle get there


def call_levels(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and level of every call (conv_id, call_id, depends_on).

    The level is the length of the longest chain of calls before it.  Calls on or behind a
    circle get level null.  Needs that name no call of the conversation, or the call itself,
    do not count.

    In every round a need for a call that has a single need itself is replaced by that one,
    and the lengths are added.  So chains halve each round, and there are never more
    rounds than levels.  A null need stands for the start of a chain.
    """
    spark = calls.sparkSession
    known = calls.select(*KEYS).distinct()
    needs = calls.select(*KEYS, F.explode("depends_on").alias("need")).where("need <> call_id").distinct()
    needs = needs.join(known.withColumnRenamed("call_id", "need"), ["conv_id", "need"], "left_semi")
    needs = known.join(needs, KEYS, "left").withColumn("length", F.col("need").isNotNull().cast("long"))
    needs, before = write_snapshot(needs, scratch_path(spark, "call-needs")), None
    while (left := needs.where("need is not null").count()) not in (0, before):
        single = needs.groupBy(F.col("conv_id").alias("_conv"), F.col("call_id").alias("_call")).agg(
            F.count("*").alias("_n"), F.max("need").alias("_next"), F.max("length").alias("_more")
        )
        jumps = needs.join(single.where("_n = 1"), (F.col("conv_id") == F.col("_conv")) & (F.col("need") == F.col("_call")), "left")
        length = F.least(F.col("length") + F.coalesce("_more", F.lit(0)), F.lit(LONGEST))
        jumps = jumps.select(*KEYS, F.when(F.col("_call").isNull(), F.col("need")).otherwise(F.col("_next")).alias("need"), length.alias("length"))
        jumps = jumps.groupBy(*KEYS, "need").agg(F.max("length").alias("length"))
        needs, before = write_snapshot(jumps, scratch_path(spark, "call-needs")), left
    return needs.groupBy(*KEYS).agg(F.when(F.count("need") == 0, F.max("length")).alias("level"))


def _kind(value: Column) -> Column:
    """The JSON type of a variant."""
    name = F.schema_of_variant(value)
    kinds = {"BIGINT": "integer", "DECIMAL": "number", "DOUBLE": "number", "STRING": "string", "BOOLEAN": "boolean"}
    kinds |= {"ARRAY": "array", "OBJECT": "object", "VOID": "null"}
    return reduce(lambda found, k: F.when(F.startswith(name, F.lit(k)), F.lit(kinds[k])).otherwise(found), kinds, F.lit("other"))


def argument_errors(arguments: Column, schema: Column) -> Column:
    """What is wrong with ``arguments`` (an object of variants) under ``schema``, in order of names.

    ``schema`` maps each parameter to its type and whether it is required.  A whole number
    is a number.  Without arguments or without a schema there is one error.
    """
    message = lambda name, text: F.concat(name, F.lit(text))
    required = F.map_keys(F.map_filter(schema, lambda _, rule: rule["required"]))
    missing = F.transform(F.array_except(required, F.map_keys(arguments)), lambda n: message(n, " is missing"))
    unknown = F.transform(F.array_except(F.map_keys(arguments), F.map_keys(schema)), lambda n: message(n, " is not a parameter"))

    def fits(name: Column) -> Column:
        wanted, kind = F.element_at(schema, name)["type"], _kind(F.element_at(arguments, name))
        return (wanted == kind) | ((wanted == "number") & (kind == "integer"))

    wrong = F.filter(F.array_intersect(F.map_keys(arguments), F.map_keys(schema)), lambda n: ~fits(n))
    wrong = F.transform(wrong, lambda n: F.concat(n, F.lit(" is not of type "), F.element_at(schema, n)["type"]))
    return (
        F.when(schema.isNull(), F.array(F.lit("unknown tool")))
        .when(arguments.isNull(), F.array(F.lit("arguments are not an object")))
        .otherwise(F.array_sort(F.concat(missing, unknown, wrong)))
    )


def _first_of_ids(rows: DataFrame, content: list[str], count: str) -> DataFrame:
    """Different rows with their ``count``; ``first`` marks the smallest of each id, and no row without an id."""
    spark = rows.sparkSession
    rows = write_snapshot(rows.groupBy(*KEYS, *content).agg(F.count("*").alias(count)), scratch_path(spark, "tool-calls"))
    known = rows.where(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())
    first = known.groupBy(*KEYS).agg(F.min(F.struct(*content)).alias("_c")).select(*[F.col(k).alias(f"_{k}") for k in KEYS], "_c")
    first = first.select(*[f"_{k}" for k in KEYS], *[F.col(f"_c.{c}").alias(f"_{c}") for c in content], F.lit(True).alias("first"))
    # Joined on the content too, so that the rows of a much repeated id lie in many tasks.
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEYS + content])
    marked = rows.join(first, same, "left").select(*KEYS, *content, count, F.coalesce("first", F.lit(False)).alias("first"))
    return write_snapshot(marked, scratch_path(spark, "tool-calls"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Every call with its result, and every call and result left without the other.

    ``calls``: conv_id, call_id, tool, arguments (JSON text) and depends_on (call ids).
    ``results``: conv_id, call_id, content.  ``schemas``: tool, parameter, type, required.

    Returned: conv_id, call_id, level (reading a conversation by level, then call_id, puts
    every call behind those it needs), status, errors (of the arguments) and message, the call with
    its result as canonical JSON: sorted names, no spaces, numbers in shortest form.  Arguments that
    are no JSON object are null there.  Texts are kept whole, however long.

    Status is ``linked``, ``no result`` or ``no call``.  Equal rows are merged; n_calls and n_results
    tell how many there were, and add up to all rows.  Where different calls or results share
    an id, the smallest is linked and the others follow alone as ``repeated id``.  Rows with a null conv_id
    or call_id are ``no id``.  Neither has a level.
    """
    calls = _first_of_ids(calls, ["tool", "arguments", "depends_on"], "n_calls")
    answers = _first_of_ids(results, ["content"], "n_results").withColumnRenamed("content", "result")
    rules = schemas.groupBy("tool", "parameter").agg(F.min(F.struct("type", "required")).alias("rule"))
    rules = rules.where("tool is not null and parameter is not null").groupBy("tool")
    rules = rules.agg(F.map_from_entries(F.collect_list(F.struct("parameter", "rule"))).alias("schema"))

    linkable = calls.where("first")
    levelled = linkable.join(call_levels(linkable), KEYS).unionByName(calls.where("not first"), allowMissingColumns=True)
    parsed = F.try_parse_json("arguments")
    given = F.try_variant_get(parsed, "$", OBJECT)
    checked = levelled.join(rules, "tool", "left").select(
        *KEYS, "n_calls", "tool", "level", "first",
        F.when(given.isNotNull(), F.to_json(parsed)).alias("arguments"),
        argument_errors(given, F.col("schema")).alias("errors"),
    )
    rows = checked.where("first").join(answers.where("first").drop("first").hint("shuffle_hash"), KEYS, "full")
    for alone in (checked, answers):
        rows = rows.unionByName(alone.where("not first"), allowMissingColumns=True)
    rest = F.to_json(F.struct(F.col("call_id").alias("id"), F.col("tool").alias("name"), "result"), {"ignoreNullFields": "false"})
    message = F.concat(F.lit('{"arguments":'), F.coalesce("arguments", F.lit("null")), F.lit(","), F.substring(rest, 2, 2**31 - 1))
    status = (
        F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(), "no id")
        .when(~F.col("first"), "repeated id")
        .when(F.col("n_calls").isNull(), "no call")
        .when(F.col("n_results").isNull(), "no result")
        .otherwise("linked")
    )
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return rows.select(*KEYS, "level", status.alias("status"), "errors", count("n_calls"), count("n_results"), message.alias("message"))
