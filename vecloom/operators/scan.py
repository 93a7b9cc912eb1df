"""Exact nearest neighbours of very many queries, each block of which meets its whole collection once.

A task holds one block of queries with their best vectors so far and reads the vectors of
the collection as a stream. Single-precision products tell which vectors may be among a
query's best; only those are scored exactly. A query's candidates are therefore final when
its task ends: nothing grows with the number of pairs but the time, and memory follows the
block of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecloom.operators.knn import CANDIDATE_SCHEMA, _candidate_batch, as_matrix
from vecloom.session import ship_package

#: Queries of one task at most; all vectors of a collection are sent once for each such block.
QUERY_ROWS = 65_536
#: Fewer queries than ``QUERY_ROWS`` go to a task where that many blocks in all are not reached.
BLOCKS = 64
#: Vectors compared at once, and scores held at once.
STREAM_ROWS = 32_768
SCORES = 1 << 22
SURVIVORS = 1 << 18


class Best:
    """The best vectors met so far by each query of a block, ties by the smaller id."""

    def __init__(self, ids: np.ndarray, k: np.ndarray, vectors: np.ndarray, metric: str, exclude_self: bool):
        self.ids, self.k, self.most = ids, k, int(k.max())
        self.metric, self.inner, self.exclude_self = metric, metric != "l2", exclude_self
        self.vectors = self._scaled(vectors)
        self.length = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.single = self.vectors.astype(np.float32)
        self.keys = np.full((len(ids), self.most), np.inf)
        self.found = np.full((len(ids), self.most), np.iinfo(np.int64).max)

    def _scaled(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(np.float64)
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) if self.metric == "cosine" else vectors

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in the vectors that are among the best of a query."""
        vectors = self._scaled(vectors)
        length = np.einsum("ij,ij->i", vectors, vectors)
        # |b|^2 - 2 q.b sorts like the distance, -q.b like the inner product.
        with np.errstate(over="ignore", invalid="ignore"):
            weights = (-vectors if self.inner else np.column_stack([-2 * vectors, length])).astype(np.float32).T
            # a bound of what rounding to single precision can change in a sum of so many products
            rounding = 2.0**-22 * (vectors.shape[1] + 4) * (self.length + float(length.max()))
            step = max(1, SCORES // len(ids))
            for low in range(0, len(self.ids), step):
                part = slice(low, low + step)
                rows = self.single[part]
                key = (rows if self.inner else np.column_stack([rows, np.ones(len(rows), np.float32)])) @ weights
                limit = self.keys[part, -1] - (0 if self.inner else self.length[part]) + rounding[part]
                open_ended = np.flatnonzero(np.isinf(limit))
                last = self.most - 1 + self.exclude_self
                if len(open_ended) and last < len(ids):
                    limit[open_ended] = np.partition(key[open_ended], last, axis=1)[:, last] + 2 * rounding[part][open_ended]
                # scores that are no numbers stay in, for the exact comparison
                hit = np.flatnonzero(~(key > np.nextafter(limit.astype(np.float32), np.float32(np.inf))[:, None]))
                for at in range(0, len(hit), SURVIVORS):
                    self._merge(low, min(step, len(self.ids) - low), *np.divmod(hit[at: at + SURVIVORS], len(ids)), ids, vectors)

    def _merge(self, low: int, count: int, row: np.ndarray, of: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        if self.exclude_self:
            other = ids[of] != self.ids[low + row]
            row, of = row[other], of[other]
        near, query = vectors[of][:, None], self.vectors[low + row]
        if self.inner:
            key = -np.einsum("qtd,qd->qt", near, query)[:, 0]
        else:
            near = near - query[:, None]
            key = np.einsum("qtd,qtd->qt", near, near)[:, 0]
        better = np.isfinite(key) & (key <= self.keys[low + row, -1])
        row, of, key = row[better], of[better], key[better]
        touched = np.unique(row)
        rows = np.concatenate([np.repeat(touched, self.most), row])
        keys = np.concatenate([self.keys[low + touched].ravel(), key])
        found = np.concatenate([self.found[low + touched].ravel(), ids[of]])
        order = np.lexsort((found, keys, rows))
        # every touched query has at least ``most`` entries
        first = np.searchsorted(rows[order], touched)
        kept = order[first[:, None] + np.arange(self.most)]
        self.keys[low + touched], self.found[low + touched] = keys[kept], found[kept]

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Every query's best k as rows."""
        step = max(1, SURVIVORS // self.most)
        for low in range(0, len(self.ids), step):
            part = slice(low, low + step)
            keep = np.isfinite(self.keys[part]) & (np.arange(self.most) < self.k[part, None])
            key = self.keys[part][keep]
            yield _candidate_batch((np.broadcast_to(self.ids[part, None], keep.shape)[keep], self.found[part][keep], -key if self.inner else key, key))


def _scan(exclude_self: bool):
    """Blocks one after the other, the queries of each before its vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, queries, best, waiting = None, [], None, []

        def meet() -> None:
            nonlocal best
            if best is None:
                asked = pa.Table.from_batches(queries)
                best = Best(asked["id"].to_numpy(), asked["k"].to_numpy().astype(np.int64), as_matrix(asked["vector"], asked.num_rows), asked["metric"][0].as_py(), exclude_self)
                queries.clear()
            table = pa.Table.from_batches(waiting)
            waiting.clear()
            best.meet(table["id"].to_numpy(), as_matrix(table["vector"], table.num_rows))

        for batch in batches:
            of, kind = batch.column("block").to_numpy(), batch.column("is_base").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (kind[1:] != kind[:-1]), True]) if len(of) else []
            for low, high in zip(edges[:-1], edges[1:]):
                if of[low] != block:
                    if waiting:
                        meet()
                    if best:
                        yield from best.batches()
                    block, best = of[low], None
                    queries.clear()
                (waiting if kind[low] else queries).append(batch.slice(low, high - low))
                if sum(b.num_rows for b in waiting) >= STREAM_ROWS:
                    meet()
        if waiting:
            meet()
        if best:
            yield from best.batches()

    return run


def scan_candidates(queries: DataFrame, base: DataFrame, *, exclude_self: bool = False, query_rows: int = QUERY_ROWS) -> DataFrame:
    """Each query's k best base vectors of its collection, all from one task.

    Takes the columns that :func:`vecloom.operators.knn.knn_candidates` takes. Collections
    without base vectors give no candidates.
    """
    spark = queries.sparkSession
    ship_package(spark)
    sizes = base.groupBy("collection").agg(F.count(F.lit(1)).alias("vectors")).join(queries.groupBy("collection").agg(F.count(F.lit(1)).alias("asked")), "collection").persist()
    asked = sizes.agg(F.sum("asked")).first()[0]
    if not asked:
        return spark.createDataFrame([], CANDIDATE_SCHEMA)
    rows = min(query_rows, max(1024, -(-asked // BLOCKS)))
    # one row for each collection: its blocks are numbered after those of the collections before it, the costliest first
    blocks = sizes.withColumn("blocks", F.ceil(F.col("asked") / rows)).withColumn("last", F.sum("blocks").over(
        Window.orderBy(F.desc(F.col("vectors") * F.col("asked") / F.col("blocks")), "collection").rowsBetween(Window.unboundedPreceding, 0))).select(
        "collection", "blocks", (F.col("last") - F.col("blocks")).alias("first")).persist()
    count = blocks.agg(F.sum("blocks")).first()[0]
    parts = min(count, max(BLOCKS * 4, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    q = queries.join(F.broadcast(blocks), "collection").select(
        (F.col("first") + F.pmod(F.xxhash64("query_id"), "blocks")).alias("block"), F.lit(False).alias("is_base"), F.col("query_id").alias("id"), "k", "metric", "vector")
    b = base.join(F.broadcast(blocks), "collection").select(
        F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1)).alias("block"), F.lit(True).alias("is_base"), F.col("vector_id").alias("id"),
        F.lit(None).cast("int").alias("k"), F.lit(None).cast("string").alias("metric"), "vector")
    dealt = q.unionByName(b).repartitionById(parts, (F.col("block") % parts).cast("int")).sortWithinPartitions("block", "is_base")
    return dealt.mapInArrow(_scan(exclude_self), CANDIDATE_SCHEMA)
