"""Exact nearest neighbours of many queries without comparing all pairs.

Every base vector belongs to the cell of its nearest pivot, a base vector drawn by a
seeded hash. A query first meets the nearest cells that together hold k vectors; its
k-th best there bounds the true one. It then meets only those other cells that can
hold anything as good: by the triangle inequality no vector of a cell is nearer than
the pivot's distance less the cell's radius, and no inner product exceeds the pivot's
by more than the query's length times that radius. Nothing else is skipped, so the
result is exact. On clustered vectors most cells are; on vectors without any structure
every query meets every cell, as in a plain block join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecloom.operators.ivf import _by_collection, check_model_size, nearest, pick_seeds
from vecloom.operators.knn import CANDIDATE_SCHEMA, DEFAULT_BASE_BLOCK, DEFAULT_QUERY_BLOCK, _cogroup_kernel, as_matrix
from vecloom.session import ship_package

#: Pivots of a collection at most; larger cells are cut into blocks.
MAX_PIVOTS = 16384
CELLS_PER_BLOCK = 4
PLACED_SCHEMA = "collection string, vector_id long, vector array<float>, cell int, distance double"
PROBE_SCHEMA = "collection string, query_id long, k int, metric string, vector array<float>, cell int"


def place(base: DataFrame, pivots: dict) -> DataFrame:
    """``base`` (collection, vector_id, vector) with each vector's cell and its distance from the pivot."""
    ship_package(base.sparkSession)
    check_model_size({c: (p.shape[1], [p]) for c, p in pivots.items()})
    shared = base.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for collection, rows in _by_collection(batch, 0):
                cell, squared = nearest(as_matrix(rows.column(2), rows.num_rows), shared.value[collection])
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(cell.astype(np.int32)), pa.array(np.sqrt(squared))], ["collection", "vector_id", "vector", "cell", "distance"])

    return base.select("collection", "vector_id", "vector").mapInArrow(run, PLACED_SCHEMA)


def _first_cells(key: np.ndarray, rows: np.ndarray, k: np.ndarray) -> np.ndarray:
    """For each query the best cells by pivot that together hold ``k`` vectors, as a mask."""
    order = np.argsort(key, axis=1, kind="stable")
    before = np.cumsum(rows[order], axis=1) - rows[order]
    mask = np.zeros(key.shape, dtype=bool)
    np.put_along_axis(mask, order, before < k[:, None], axis=1)
    return mask


def probes(queries: DataFrame, cells: dict, own: int = 0) -> DataFrame:
    """One row for each cell that a query has to meet.

    ``queries``: collection, query_id, k, metric, vector and ``bound``, the sort key of the
    query's k-th best so far. Without a bound (null), the cells are the first ones to meet; with
    one, all others that can hold a vector as good. ``cells``: collection -> (pivots, radii,
    rows per cell). ``own`` is 1 where a query is itself among the vectors and doesn't count.
    """
    ship_package(queries.sparkSession)
    shared = queries.sparkSession.sparkContext.broadcast(cells)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for collection, part in _by_collection(batch, 0):
                if collection not in shared.value:
                    continue
                pivots, radii, rows = shared.value[collection]
                for low in range(0, part.num_rows, 256):
                    some = part.slice(low, 256)
                    q = as_matrix(some.column(4), some.num_rows).astype(np.float64)
                    inner = some.column(3)[0].as_py() == "innerproduct"
                    product = q @ pivots.T
                    length, pivot_length = (q * q).sum(1)[:, None], (pivots * pivots).sum(1)[None, :]
                    rounding = 1e-9 * (1 + length + pivot_length)
                    squared = np.maximum(length + pivot_length - 2 * product, 0)
                    first = _first_cells(-product if inner else squared, rows, some.column(2).to_numpy() + own)
                    if some.column(5).null_count:
                        meet = first
                    else:
                        if inner:
                            least = -product - np.sqrt(length) * radii - rounding
                        else:
                            gap = np.maximum(np.sqrt(np.maximum(squared - rounding, 0)) - radii, 0)
                            least = gap * gap - rounding
                        meet = ~first & (least <= some.column(5).to_numpy()[:, None]) & (rows > 0)
                    query, cell = np.nonzero(meet)
                    met = some.take(pa.array(query))
                    yield pa.RecordBatch.from_arrays([*met.columns[:5], pa.array(cell.astype(np.int32))], ["collection", "query_id", "k", "metric", "vector", "cell"])

    return queries.select("collection", "query_id", "k", "metric", "vector", "bound").mapInArrow(run, PROBE_SCHEMA)


def _score(met: DataFrame, placed: DataFrame, exclude_self: bool, query_block: int, base_block: int) -> DataFrame:
    """The best candidates of every query in each cell it meets; large cells and crowds of queries are cut into blocks."""
    key = ["collection", "cell"]
    sizes = met.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / query_block).cast("int").alias("qblocks")).join(
        placed.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / base_block).cast("int").alias("bblocks")), key)
    q = met.join(sizes, key).withColumn("qb", F.pmod(F.xxhash64("query_id"), "qblocks")).withColumn(
        "bb", F.explode(F.sequence(F.lit(0), F.col("bblocks") - 1))).select(*key, "qb", "bb", "query_id", "k", "metric", "vector")
    b = placed.join(sizes, key).withColumn("bb", F.pmod(F.xxhash64("vector_id"), "bblocks")).withColumn(
        "qb", F.explode(F.sequence(F.lit(0), F.col("qblocks") - 1))).select(*key, "qb", "bb", "vector_id", "vector")
    blocks = [*key, *(F.col(c).cast("long").alias(c) for c in ("qb", "bb"))]
    return q.groupBy(*blocks).cogroup(b.groupBy(*blocks)).applyInArrow(_cogroup_kernel(exclude_self), CANDIDATE_SCHEMA)


def cells_of(placed: DataFrame, pivots: dict) -> dict:
    """collection -> (pivots, radius of each cell, rows of each cell); as small as the pivots themselves."""
    cells = {c: (p.astype(np.float64), np.zeros(len(p)), np.zeros(len(p), np.int64)) for c, p in pivots.items()}
    for r in placed.groupBy("collection", "cell").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("rows")).collect():
        _pivots, radii, rows = cells[r["collection"]]
        radii[r["cell"]], rows[r["cell"]] = r["radius"] * (1 + 1e-9), r["rows"]
    return cells


def cell_candidates(queries: DataFrame, base: DataFrame, *, exclude_self: bool = False, query_block: int = DEFAULT_QUERY_BLOCK,
                    base_block: int = DEFAULT_BASE_BLOCK) -> DataFrame:
    """Candidates that include each query's k best base vectors of its collection, by ``l2`` or ``innerproduct``.

    Takes the columns that :func:`vecloom.operators.knn.knn_candidates` takes. Collections
    without base vectors give no candidates.
    """
    sizes = {r["collection"]: r["count"] for r in base.groupBy("collection").count().collect()}
    wanted = {c: min(MAX_PIVOTS, -(-n * CELLS_PER_BLOCK // base_block)) for c, n in sizes.items()}
    pivots = pick_seeds(base, wanted) if wanted else {}
    placed = place(base, pivots).checkpoint()
    cells = cells_of(placed, pivots)
    own = int(exclude_self)
    start = queries.withColumn("bound", F.lit(None).cast("double"))
    near = _score(probes(start, cells, own), placed, exclude_self, query_block, base_block).checkpoint()
    order = Window.partitionBy("query_id").orderBy("sort_key", "vector_id")
    # a query with fewer than k candidates has met every cell already
    bounds = near.withColumn("rank", F.row_number().over(order)).join(queries.select("query_id", "k"), "query_id").where(
        F.col("rank") == F.col("k")).select("query_id", F.col("sort_key").alias("bound"))
    rest = probes(queries.join(bounds, "query_id"), cells, own)
    return near.unionByName(_score(rest, placed, exclude_self, query_block, base_block))
