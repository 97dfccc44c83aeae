"""Exact k-nearest-neighbour joins between two tables of vectors, in bounded blocks.

Every item lies in one *cell*, and every query names the cells it *probes*: a
query is compared only with items of its probed cells.  Exact search puts
everything in cell 0; the inverted-file index probes the ``nprobe`` nearest
centroid cells; competitor search uses the product category as the cell.

Queries are grouped into *query blocks* by their first (nearest) probed cell,
so the queries of a block probe similar cells.  Each block then receives the
items of the cells its queries probe, cut into bounded item sub-blocks, and a
cogroup on ``(query block, item sub-block)`` hands every Python task one
bounded pair of Arrow tables.  A query vector travels once per item sub-block
of its block (usually once), and a huge cell (one
category or centroid cell may hold a third of the catalogue) is split like any
other.  Only the local top-k per query leaves a task, so no query-item pair is
ever materialised as a row.  A final window keeps the top k per query across
sub-blocks (Spark applies a group limit before its shuffle).

Where the blocks' queries probe many cells between them, items would travel to most blocks.  Then each
query travels to its own cells instead, whichever takes fewer copies by the counts of both.

When queries are compared with all items, or with most of them, every pair of blocks meets.
Then each block is stored once, as a single row that holds its table, and a cross join reads the
blocks in place: no vector is copied for each block it meets, however large the tables are.

Distances are Euclidean, computed in double from the stored floats.  Ranking
orders by distance rounded to 6 decimals, then by the tie key ascending.  One
matrix product in single precision preselects candidates (with a margin for its errors), and
every kept candidate's distance is recomputed exactly from the element differences, a
bounded number of pairs at a time however many items tie.

Queries are often few, or vary in far fewer directions than they have values.  A query that lies
within such directions is as far from an item as their coordinates there and the rest of the item
say, so both travel and are compared by these few numbers.  This holds for any item; queries
outside the directions, which a sample may miss, are compared by their whole vectors.

Queries are written once, as they usually come out of a model call.  Items are
read in place, several times: callers store items that are costly to compute.
The count tables (a row per cell or block) are written too, so Spark knows
their true size when it chooses how to join them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from shelfwise.runtime import ship_package
from shelfwise.sources.tables import scratch_path, write_snapshot

# Items travel once per query block and queries once per item block: for a given size of both, equal blocks travel least.
QUERY_BLOCK = 8192
ITEM_BLOCK = 8192
_SMALLER = 4  # so many times smaller query blocks, as long as there are fewer blocks than cores
_LARGER = 4  # so many times larger blocks of queries that were cut to a few coordinates
_LARGER_ITEMS = 8  # the same for items: the fewer blocks they form, the fewer candidates are left to rank
_SAMPLED = 600  # queries that tell in which directions queries vary
_OUTSIDE = 1e-9  # share of a vector's length that rounding may leave outside its directions
_MARGIN = 2e-6
_QUERY_CHUNK = 128
_TILE = 2048  # items compared at once
_WIDTH = 128  # least scores, or more for many neighbours, that tell a query's limit
_PAIRS_AT_ONCE = 4096


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix of the type they are stored in."""
    values = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def _squares(X: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", X, X, dtype=np.float64)


def ordering(X: np.ndarray) -> tuple[np.ndarray, float]:
    """Rows (-x, |x|²/2), whose product with (q, 1) orders the rows x by distance from q, and the greatest |x|."""
    half = _squares(X) / 2
    usable = np.isfinite(half)
    largest = half[usable].max(initial=0.0)
    # Squares of larger numbers do not fit single precision.
    rows = np.empty((len(X), X.shape[1] + 1), np.float32 if largest < 1e30 else np.float64)
    np.negative(X, out=rows[:, :-1], casting="same_kind")
    rows[:, -1] = half
    rows[~usable] = [0.0] * X.shape[1] + [np.inf]
    return rows, float(np.sqrt(2 * largest))


def _at_most(scores: np.ndarray, least: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(item, query) of the ``scores``, a row for each item, that do not exceed their query's limit; few do.

    ``least`` holds each query's least score among every so many items, so that most scores need no look.
    """
    below = (least <= limit).ravel()
    if below.size % 8:
        near = np.flatnonzero(below)
    else:
        eights = np.flatnonzero(below.view(np.uint64))
        near = (eights[:, None] * 8 + np.arange(8)).ravel()
        near = near[below[near]]
    first, query = np.divmod(near, len(limit))
    items = first[:, None] + np.arange(0, len(scores), len(least))
    hit, part = np.nonzero(scores[items, query[:, None]] <= limit[query, None])
    return items[hit, part], query[hit]


def near_pairs(
    Q: np.ndarray, X: np.ndarray, k: int, barred: np.ndarray | None = None, ordered: tuple[np.ndarray, float] | None = None
) -> tuple[np.ndarray, ...]:
    """(row of Q, row of X, exact distance) of all pairs that may be among a row's ``k`` nearest.

    ``barred`` marks pairs that do not count; ``ordered`` is ``ordering(X)``, for callers that compare X repeatedly.
    """
    rows, longest = ordered or ordering(X)
    length = np.sqrt(_squares(Q))
    usable = np.isfinite(length)
    if length[usable].max(initial=0.0) > 1e15:
        rows = rows.astype(np.float64)
    asked = np.ones((len(Q), Q.shape[1] + 1), rows.dtype)
    asked[:, :-1] = np.where(usable[:, None], Q, 0)
    reach = np.where(usable, length, 0) + longest
    slack = ((Q.shape[1] + 8) * np.finfo(np.float32).eps * reach + _MARGIN) * reach + _MARGIN**2
    # Items come in tiles whose scores stay in the processor's cache.  The limit can only fall from tile to tile.
    width, lowest, found = max(_WIDTH, 8 * k), None, []
    size = width * max(1, _TILE // width)
    room = np.empty(len(Q) * min(len(X), size), rows.dtype)
    for number, start in enumerate(range(0, len(X), size)):
        tile = slice(start, start + size)
        part = rows[tile]
        scores = np.matmul(part, asked.T, out=room[: len(Q) * len(part)].reshape(-1, len(Q)))
        if barred is not None:
            np.copyto(scores, np.inf, where=barred[:, tile].T)
        least = scores if len(part) % width else scores.reshape(-1, width, len(Q)).min(axis=0)
        if lowest is None:
            lowest = least.copy()
        elif len(least) == width:
            np.minimum(lowest, least, out=lowest)
        if number & (number - 1) == 0 or tile.stop >= len(X):
            kth = min(k, len(lowest)) - 1
            limit = np.partition(lowest.T, kth, axis=1)[:, kth] + slack
            limit = np.where(usable, np.minimum(limit, np.finfo(rows.dtype).max), -np.inf).astype(rows.dtype)
        col, row = _at_most(scores, least, limit)
        found.append((row, col + start, scores[col, row]))
    row, col, score = (np.concatenate(part) for part in zip(*found))
    kept = score <= limit[row]
    row, col = row[kept], col[kept]
    exact = np.empty(len(row))
    for start in range(0, len(row), _PAIRS_AT_ONCE):
        some = slice(start, start + _PAIRS_AT_ONCE)
        exact[some] = np.sqrt(_squares(Q[row[some]].astype(np.float64) - X[col[some]]))
    return row, col, exact


def first_of_each(rows: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among the first ``k`` of their run of equal ``rows``."""
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    return np.arange(len(rows)) - np.repeat(starts, np.diff(starts, append=len(rows))) < k


def _numbered(left: pa.Array, right: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two columns as numbers that are equal where the values are."""
    codes = pa.concat_arrays([left, right]).dictionary_encode(null_encoding="encode").indices.to_numpy()
    return codes[: len(left)], codes[len(left) :]


def _block_topk(k: int, exclude_self: bool, differ: bool, below: bool, schema: pa.Schema):
    """Local top-k of every query of one block among the items of its probed cells."""

    def run(queries: pa.Table, items: pa.Table) -> pa.Table:
        if not len(queries) or not len(items):
            return schema.empty_table()
        queries, items = queries.combine_chunks(), items.combine_chunks()
        column = lambda table, name: table[name].combine_chunks()
        Q, X = matrix(queries["_qv"]), matrix(items["_iv"])
        tie = pc.rank(items["_tie"], sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy()
        probes = column(queries, "_probes")
        cell, probed = _numbered(column(items, "_cell"), probes.flatten())
        open_cells = np.zeros((len(Q), max(cell.max(), probed.max()) + 1), bool)
        open_cells[np.repeat(np.arange(len(Q)), pc.list_value_length(probes).to_numpy()), probed] = True
        all_open = open_cells[:, np.unique(cell)].all()
        unequal = []
        if exclude_self:
            unequal.append(_numbered(column(queries, "_qk"), column(items, "_ik")))
        if differ:
            unequal.append(_numbered(column(queries, "_qd"), column(items, "_id")))
        if below:
            limits, sizes = (table[c].to_numpy() for table, c in ((queries, "_limit"), (items, "_below")))
        found, ordered = [], ordering(X)
        for start in range(0, len(Q), _QUERY_CHUNK):
            some = slice(start, start + _QUERY_CHUNK)
            barred = np.zeros((len(X), len(Q[some])), bool).T if all_open else ~open_cells[some].T[cell].T
            for mine, theirs in unequal:
                barred |= mine[some, None] == theirs[None, :]
            if below:
                barred |= ~(sizes[None, :] < limits[some, None])
            row, item, distance = near_pairs(Q[some], X, k, barred if barred.any() else None, ordered)
            order = np.lexsort((tie[item], np.round(distance, 6), row))
            order = order[first_of_each(row[order], k)]
            found.append((row[order] + start, item[order], distance[order]))
        row, item, distance = (np.concatenate(part) for part in zip(*found))
        best = items.take(pa.array(item))
        known = {"_qk": queries["_qk"].take(pa.array(row)), "distance": pa.array(distance)}
        return pa.table([known[f.name] if f.name in known else best[f.name] for f in schema], names=schema.names)

    return run


def few_directions(vectors: DataFrame, column: str) -> np.ndarray | None:
    """Orthonormal columns that span a sample of the vectors, if a quarter of their length or fewer suffice."""
    rows = vectors.where(F.col(column).isNotNull()).select(column).take(_SAMPLED)
    if not rows or len(rows[0][0]) < 64:
        return None
    X = np.array([r[0] for r in rows], np.float64)
    _, sizes, directions = np.linalg.svd(X[np.isfinite(X).all(axis=1)], full_matrices=False)
    count = int((sizes > _OUTSIDE * sizes.max(initial=0.0)).sum())
    return directions[:count].T.copy() if 0 < count <= X.shape[1] // 4 else None


def coordinates(vector: str, directions: np.ndarray):
    """Column: each vector's coordinates in ``directions``, then the length of what lies outside them."""

    @F.arrow_udf(ArrayType(DoubleType()))
    def _coordinates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for v in batches:
            for start in range(0, len(v), 1024):
                X = matrix(v.slice(start, 1024)).astype(np.float64)
                short = X @ directions
                outside = np.sqrt(_squares(X - short @ directions.T))
                outside[outside <= _OUTSIDE * np.sqrt(_squares(X))] = 0.0
                yield lists(np.column_stack([short, outside]))

    return _coordinates(F.col(vector))


def _blocks(q: DataFrame, it: DataFrame, path: str, query_block: int, item_block: int):
    """Queries and items, each grouped by the pair of blocks in which they meet."""
    spark = q.sparkSession
    q = q.withColumn("_primary", F.col("_probes")[0])

    def blocks(rows, size: int):
        return F.greatest(F.lit(1), F.ceil(rows / size)).cast("int")

    cores = spark.sparkContext.defaultParallelism
    asked = F.count(F.lit(1))
    nq = F.greatest(blocks(asked, query_block), F.least(blocks(asked * _SMALLER, query_block), F.lit(cores)))
    query_blocks = write_snapshot(q.groupBy("_primary").agg(nq.alias("_nq"), asked.alias("_rows")), f"{path}/query_blocks")
    plain = q
    q = q.join(query_blocks.drop("_rows"), "_primary")
    q = q.withColumn("_qb", F.pmod(F.xxhash64("_qk"), F.col("_nq")).cast("int")).drop("_nq")

    # The cells each query block needs, and into how many sub-blocks their items are cut.
    sizes = it.groupBy("_cell").agg(F.count(F.lit(1)).alias("_size"))
    needed = q.select("_primary", "_qb", F.explode("_probes").alias("_cell")).distinct().join(sizes, "_cell")
    needed = needed.groupBy("_primary", "_qb").agg(
        blocks(F.sum("_size"), item_block).alias("_ni"), F.collect_list("_cell").alias("_cells"), F.sum("_size").alias("_sent")
    )
    needed = write_snapshot(needed, f"{path}/needed")
    # Vectors shrink well when shuffled, so adaptive execution would take the blocks for small
    # and hand many to one task; an explicit partition count keeps them apart.
    width = max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = ["_primary", "_qb", "_ib"]

    # Where the queries of a block probe many cells between them, sending each query to its own cells takes fewer copies.
    probing = plain.withColumn("_primary", F.explode(F.array_distinct("_probes"))).withColumn("_probes", F.array("_primary"))
    cells = probing.groupBy("_primary").agg(nq.alias("_nq"), asked.alias("_rows")).join(sizes.withColumnRenamed("_cell", "_primary"), "_primary")
    cells = write_snapshot(cells.withColumn("_ni", blocks(F.col("_size"), item_block)), f"{path}/cells")
    total = lambda counts, rows: counts.agg(F.sum(rows)).first()[0] or 0
    if total(cells, F.expr("_rows * _ni + _size * _nq")) < total(query_blocks, "_rows") + total(needed, "_sent"):
        cells = cells.drop("_rows", "_size")
        part = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
        qb = probing.join(cells, "_primary").select("*", F.pmod(F.xxhash64("_qk"), F.col("_nq")).cast("int").alias("_qb"), part("_ni").alias("_ib"))
        ib = it.withColumn("_primary", F.col("_cell")).join(cells, "_primary").select(
            "*", part("_nq").alias("_qb"), F.pmod(F.xxhash64("_ik", "_tie"), F.col("_ni")).cast("int").alias("_ib")
        )
        return tuple(side.drop("_nq", "_ni").repartition(width, *keys).groupBy(*keys) for side in (qb, ib))
    needed = needed.drop("_sent")

    qb = q.join(needed.drop("_cells"), ["_primary", "_qb"]).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("_ni") - 1)).alias("_ib")
    ).drop("_ni")
    ib = it.join(needed.withColumn("_cell", F.explode("_cells")).drop("_cells"), "_cell").select(
        "*", F.pmod(F.xxhash64("_ik", "_tie"), F.col("_ni")).cast("int").alias("_ib")
    ).drop("_ni")
    return tuple(side.repartition(width, *keys).groupBy(*keys) for side in (qb, ib))


def _packed(rows: DataFrame, name: str, path: str, size: int, smaller: int = 1) -> DataFrame:
    """The rows in blocks of at most ``size``, each stored as one row that holds an Arrow table.

    As long as there are fewer blocks than cores, blocks are up to ``smaller`` times smaller.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0

        def block() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, waiting[0].schema) as stream:
                stream.write_table(pa.Table.from_batches(waiting).combine_chunks())
            return pa.record_batch([pa.array([sink.getvalue().to_pybytes()], pa.binary())], [name])

        for batch in batches:
            while len(batch):
                part = batch.slice(0, size - count)
                waiting.append(part)
                count += len(part)
                batch = batch.slice(len(part))
                if count == size:
                    yield block()
                    waiting, count = [], 0
        if waiting:
            yield block()

    count, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-count // size), min(-(-count * smaller // size), cores))
    return write_snapshot(rows.repartition(blocks).mapInArrow(pack, f"{name} binary"), f"{path}/{name}")


def _every_pair(q: DataFrame, it: DataFrame, path: str, query_block: int, item_block: int, run, schema: StructType) -> DataFrame:
    """``run`` on every block of queries with every block of items."""
    queries = _packed(q, "queries", path, query_block, _SMALLER)
    items = _packed(it, "items", path, item_block)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["queries"], batch["items"]):
                yield from run(*(pa.ipc.open_stream(block.as_buffer()).read_all() for block in pair)).to_batches()

    return queries.hint("shuffle_replicate_nl").crossJoin(items).mapInArrow(compare, schema)


def nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    query_key: str,
    query_vector: str,
    item_key: str,
    item_vector: str,
    item_columns: list[str] | None = None,
    query_cell: str | None = None,
    query_probes: str | None = None,
    item_cell: str | None = None,
    exclude_self: bool = False,
    differ: tuple[str, str] | None = None,
    below: tuple[str, str] | None = None,
    tie_key: str | None = None,
    query_block: int = QUERY_BLOCK,
    item_block: int = ITEM_BLOCK,
    by_cell: bool = True,
) -> DataFrame:
    """Top ``k`` items per query: ``(query_key, rank, item_key, distance, *item_columns)``.

    * ``item_cell`` with ``query_cell`` (one cell per query) or
      ``query_probes`` (an array of cells, nearest first): only items of a
      probed cell are compared.  Without them there is a single cell.
    * ``exclude_self``: never pair a query with an item of the same key.
    * ``differ=(q_col, i_col)``: only pairs whose values differ (NULL-free).
    * ``below=(q_col, i_col)``: only items whose number is below the query's (NULL-free).
    * ``tie_key``: item column ordering equal rounded distances (default the key).
    * ``by_cell=False``: block queries without regard to cells, for queries that probe most of them.

    Rows with a NULL vector are left out on both sides.  Vector lengths must
    agree; that is checked where vectors are validated, not here.
    """
    ship_package()
    spark = queries.sparkSession
    item_columns = [c for c in (item_columns or []) if c != item_key]
    tie_key = tie_key or item_key
    q_types = {f.name: f.dataType for f in queries.schema.fields}
    i_types = {f.name: f.dataType for f in items.schema.fields}
    cell_type = i_types[item_cell] if item_cell else IntegerType()

    if query_probes:
        probes = F.col(query_probes)
    elif query_cell:
        probes = F.array(F.col(query_cell))
    else:
        probes = F.array(F.lit(0).cast(cell_type))
    q = queries.select(
        F.col(query_key).alias("_qk"),
        F.col(query_vector).alias("_qv"),
        probes.alias("_probes"),
        *([F.col(differ[0]).alias("_qd")] if differ else []),
        *([F.col(below[0]).cast("double").alias("_limit")] if below else []),
    )
    extra = [c for c in item_columns if c != tie_key]
    it = items.select(
        F.col(item_key).alias("_ik"),
        F.col(item_vector).alias("_iv"),
        (F.col(item_cell) if item_cell else F.lit(0).cast(cell_type)).alias("_cell"),
        F.col(tie_key).alias("_tie"),
        *([F.col(differ[1]).alias("_id")] if differ else []),
        *([F.col(below[1]).cast("double").alias("_below")] if below else []),
        *[F.col(c).alias(f"_p_{c}") for c in extra],
    )

    # Filtering only after the snapshot keeps the optimizer from evaluating model calls early.
    path = scratch_path(spark, "knn")
    q = write_snapshot(q, f"{path}/queries").where(F.col("_qv").isNotNull() & (F.size("_probes") > 0))
    it = it.where(F.col("_iv").isNotNull())

    out_fields = [
        StructField("_qk", q_types[query_key]),
        StructField("_ik", i_types[item_key]),
        StructField("distance", DoubleType()),
        StructField("_tie", i_types[tie_key]),
        *[StructField(f"_p_{c}", i_types[c]) for c in extra],
    ]
    out_schema = StructType(out_fields)
    run = _block_topk(k, exclude_self, differ is not None, below is not None, to_arrow_schema(out_schema))

    def compared(asked: DataFrame, among: DataFrame, label: str, larger: tuple[int, int] = (1, 1)) -> DataFrame:
        sizes = query_block * larger[0], item_block * larger[1]
        if not (item_cell and by_cell):
            return _every_pair(asked, among, f"{path}/{label}", *sizes, run, out_schema)
        pair = _blocks(asked, among, f"{path}/{label}", *sizes)
        return pair[0].cogroup(pair[1]).applyInArrow(run, schema=out_schema)

    directions = few_directions(q, "_qv")
    if directions is None:
        local = compared(q, it, "whole")
    else:
        short = q.withColumn("_short", coordinates("_qv", directions))
        short = short.withColumn("_qv", F.when(F.element_at("_short", -1) != 0, F.col("_qv")))
        short = write_snapshot(short, f"{path}/short_queries")
        few = write_snapshot(it.withColumn("_iv", coordinates("_iv", directions)), f"{path}/short_items")
        local = compared(short.where("_qv is null").withColumn("_qv", F.col("_short")).drop("_short"), few, "short", (_LARGER, _LARGER_ITEMS))
        outside = short.where("_qv is not null").drop("_short")
        if not outside.isEmpty():
            local = local.unionByName(compared(outside, it, "whole"))

    order = Window.partitionBy("_qk").orderBy(F.round("distance", 6), F.col("_tie"))
    ranked = local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        F.col("_qk").alias(query_key),
        F.col("rank").cast(IntegerType()).alias("rank"),
        F.col("_ik").alias(item_key),
        "distance",
        *([F.col("_tie").alias(tie_key)] if tie_key != item_key else []),
        *[F.col(f"_p_{c}").alias(c) for c in extra],
    )


def euclidean_distance(a, b):
    """Euclidean distance of two numeric array columns in double (native expression)."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    sq = F.aggregate(
        F.zip_with(ca, cb, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )
    return F.sqrt(sq)
