"""Links within groups of candidates, proven in bounded blocks and never listed pair by pair.

Candidates come as keys of nodes; nodes that share a key may be linked.  Nodes connected
over keys form a group.  A group is dealt to blocks, and its smallest node goes to each of them.
A task compares the texts of a block and returns links that connect what belongs
together, so at most one row per node.  Where a group of several blocks still has several
components, all blocks meet once more, except that the largest component, which is
already one, is not compared with itself.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import components
from shelfwise.sources.tables import scratch_path, write_snapshot

BLOCK_NODES = 1000
BLOCK_SIZE = 500_000
TASK_SIZE = 1_000_000
SENT_MEMBERS = 1_000_000  # up to so many members are sent to the texts; more are shuffled with them

Compare = Callable[[pa.Array, np.ndarray], list[tuple[int, int]]]


class Joined:
    """Which rows of a block are known to be in one component."""

    def __init__(self, labels: np.ndarray):
        self.of, self.links = np.unique(labels, return_inverse=True)[1], []

    def link(self, row: int, others: np.ndarray) -> None:
        """Record that ``row`` is linked to ``others``; keeps one link per component that joins."""
        fresh = others[self.of[others] != self.of[row]]
        labels, first = np.unique(self.of[fresh], return_index=True)
        self.links += [(row, int(o)) for o in fresh[first]]
        self.of[np.isin(self.of, labels)] = self.of[row]


def _proven(compare: Compare):
    def prove(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        found, part = [np.zeros((2, 0), np.int64)], table["part"].to_numpy()
        order = np.argsort(part, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            some = table.take(pa.array(rows))
            nodes, texts = some["node"].to_numpy(), pc.fill_null(some["text"].combine_chunks(), "")
            keep = np.unique(np.stack([nodes, pc.dictionary_encode(texts).indices.to_numpy()]), axis=1, return_index=True)[1]
            if len(keep) < 2:
                continue
            nodes, texts, labels = nodes[keep], texts.take(pa.array(keep)), some["component"].to_numpy()[keep]
            links = np.array(compare(texts, labels), np.int64).reshape(-1, 2)
            found.append(nodes[links].T)
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)}).filter(pa.array(a != b))

    return prove


def _compared(members: DataFrame, texts: DataFrame, compare: Compare) -> DataFrame:
    """Links among members (part, node, component, size) that share a part, stored."""
    spark = members.sparkSession
    members = write_snapshot(members, scratch_path(spark, "block-members"))
    size, n = members.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    tasks = size // TASK_SIZE + 1
    dealt = (F.broadcast(members) if n <= SENT_MEMBERS else members).join(texts, members["node"] == texts["doc_id"]).withColumn("task", F.pmod("part", F.lit(tasks)))
    links = dealt.select("task", "part", "node", "component", "text").groupBy("task").applyInArrow(_proven(compare), "a long, b long")
    return write_snapshot(links, scratch_path(spark, "links"))


def linked_components(keys: DataFrame, sizes: DataFrame, texts: DataFrame, compare: Compare) -> DataFrame:
    """node and component (its smallest node) of every node that is linked to a smaller one.

    ``keys`` has key and node, ``sizes`` node and size (what its text weighs in a task),
    ``texts`` doc_id (the node) and text.  ``compare(texts, labels)`` returns pairs of rows that are linked
    and whose labels differ, enough to connect every component.
    """
    spark = keys.sparkSession
    pivot = F.min("node").over(Window.partitionBy("key"))
    pairs = keys.select(F.col("node").alias("b"), pivot.alias("a")).where("a < b").distinct()
    groups = components(pairs).withColumnRenamed("component", "group")
    members = groups.union(groups.select("group", "group").distinct()).join(sizes, "node")
    members = write_snapshot(members, scratch_path(spark, "group-members"))

    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_NODES, F.sum("size") / BLOCK_SIZE))
    large = members.groupBy("group").agg(blocks.cast("int").alias("blocks")).where("blocks > 1")
    large = write_snapshot(large, scratch_path(spark, "large-groups"))
    dealt = members.join(large, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = F.when(F.col("node") == F.col("group"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    )
    dealt = dealt.withColumn("block", F.explode(block))
    links = _compared(dealt.select(F.xxhash64("group", "block").alias("part"), "node", F.col("node").alias("component"), "size"), texts, compare)
    found = components(links)
    if large.isEmpty():
        return found
    across = _compared(_across(members.join(large.select("group"), "group"), found), texts, compare)
    return components(links.union(across))


def _across(members: DataFrame, found: DataFrame) -> DataFrame:
    """Deal groups that still have several components so that all of these meet."""
    spark = members.sparkSession
    members = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    members = write_snapshot(members, scratch_path(spark, "large-members"))
    parts = members.groupBy("group", "component").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    parts = parts.groupBy("group").agg(
        F.max(F.struct("n", "size", "component")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"), F.count("*").alias("parts")
    )
    blocks = lambda n, size: F.ceil(F.greatest(n / BLOCK_NODES, size / BLOCK_SIZE)).cast("int")
    parts = parts.where("parts > 1").select(
        "group", F.col("main.component").alias("main"),
        blocks(F.col("main.n"), F.col("main.size")).alias("inner"),
        blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("outer"),
    )
    # Blocks of the largest component are numbered after the others.
    met = members.join(parts, "group")
    own = F.pmod(F.xxhash64("node", F.lit(1)), F.when(F.col("component") == F.col("main"), F.col("inner")).otherwise(F.col("outer"))).cast("int")
    met = met.withColumn("own", F.when(F.col("component") == F.col("main"), F.col("outer") + own).otherwise(own))
    last = F.when(F.col("component") == F.col("main"), F.col("outer")).otherwise(F.col("outer") + F.col("inner"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), last - 1)))
    part = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    return met.select(part.alias("part"), "node", "component", "size")
