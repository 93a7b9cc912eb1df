"""Exact k-nearest-neighbour joins of queries to base vectors.

A kNN join is a theta join followed by a top-k per query. Emitting every
(query, vector) pair as a row would be quadratic in rows, so the pairs are
scored inside tasks with numpy over Arrow batches, and each task emits only its
local best candidates. Three physical strategies give the same rows:

- **broadcast**: when the valid queries and their k best measure under ``broadcast_bytes``, they
  are shipped once to every executor and each base partition is scored where it
  lies; the base vectors are never shuffled.
- **scan**: otherwise each task holds a block of queries and reads the vectors of their
  collection as a stream (see :mod:`vecloom.operators.scan`).
- **cells**: on request, for vectors known to form far clusters, base vectors are grouped
  around pivots, and a query meets only the cells that can hold one of its k best
  (see :mod:`vecloom.operators.cells`).

Local candidates are merged with ``row_number() <= K`` over ``query_id`` (a
literal bound, so Spark inserts its partial group limit before the shuffle).
Candidate order inside the kernel comes from a float64 matrix product; the kept
candidates are then rescored exactly (difference of float64 values), so scores
equal those of :func:`vecloom.functions.vectors.l2_squared`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecloom.session import ship_package

CANDIDATE_SCHEMA = "query_id long, vector_id long, score double, sort_key double"
HITS_COLUMNS = ["query_id", "rank", "vector_id", "score"]

QUERY_CHUNK = 256
RESCORE_VALUES = 1 << 24
CANDIDATE_BYTES = 32
DEFAULT_BROADCAST_BYTES = 256 << 20
DEFAULT_QUERY_BLOCK = 2048
DEFAULT_BASE_BLOCK = 16384


def as_matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    """A list<float> column whose rows share one length, as an (rows, d) float32 matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if rows == 0:
        return np.zeros((0, 0), dtype=np.float32)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float32, copy=False)
    return values.reshape(rows, -1)


def block_topk(
    q: np.ndarray,
    qids: np.ndarray,
    kk: np.ndarray,
    b: np.ndarray,
    bids: np.ndarray,
    metric: str,
    exclude_self: bool = False,
):
    """Best candidates of base block ``b`` for every query in ``q``.

    Returns flat arrays (query_id, vector_id, score, sort_key) holding, for each
    query, its best ``min(k, candidates)`` vectors of the block; ``sort_key`` is
    ascending for both metrics and ties are broken by the smaller id later.
    """
    out_q, out_b, out_s, out_k = [], [], [], []
    nb = b.shape[0]
    if nb == 0 or q.shape[0] == 0:
        return _empty_candidates()
    inner = metric in ("innerproduct", "cosine")
    bd = b.astype(np.float64)
    if metric == "cosine":
        bd = bd / np.linalg.norm(bd, axis=1, keepdims=True)
    bsq = np.einsum("ij,ij->i", bd, bd)
    for start in range(0, q.shape[0], QUERY_CHUNK):
        qd = q[start:start + QUERY_CHUNK].astype(np.float64)
        if metric == "cosine":
            qd = qd / np.linalg.norm(qd, axis=1, keepdims=True)
        qid = qids[start:start + QUERY_CHUNK]
        kq = kk[start:start + QUERY_CHUNK]
        prod = qd @ bd.T
        if inner:
            approx = -prod
        else:
            approx = np.einsum("ij,ij->i", qd, qd)[:, None] + bsq[None, :] - 2.0 * prod
        if exclude_self:
            approx = np.where(qid[:, None] == bids[None, :], np.inf, approx)
        kmax = int(kq.max())
        # All candidates level with the k-th best are rescored, so that ties go by id.
        kth = np.partition(approx, min(kmax, nb) - 1, axis=1)[:, min(kmax, nb) - 1]
        slack = 1e-9 * (1.0 + np.einsum("ij,ij->i", qd, qd) + float(bsq.max()))
        level = int((approx <= (kth + slack)[:, None]).sum(axis=1).max())
        take = min(max(kmax, level), nb)
        step = max(1, RESCORE_VALUES // (take * bd.shape[1]))
        for low in range(0, len(qid), step):
            part = slice(low, low + step)
            out = _rescore(qd[part], qid[part], kq[part], approx[part], bd, bids, take, inner, exclude_self)
            for column, values in zip((out_q, out_b, out_s, out_k), out):
                column.append(values)
    return (
        np.concatenate(out_q).astype(np.int64),
        np.concatenate(out_b).astype(np.int64),
        np.concatenate(out_s).astype(np.float64),
        np.concatenate(out_k).astype(np.float64),
    )


def _rescore(qd, qid, kq, approx, bd, bids, take, inner, exclude_self):
    """The best of each query among its ``take`` nearest by approximate key, by exact key and then id."""
    nb = len(bids)
    if take < nb:
        idx = np.argpartition(approx, take - 1, axis=1)[:, :take]
    else:
        idx = np.broadcast_to(np.arange(nb), (qd.shape[0], nb))
    cand = bd[idx]
    if inner:
        exact = np.einsum("qtd,qd->qt", cand, qd)
        key = -exact
    else:
        diff = cand - qd[:, None, :]
        exact = np.einsum("qtd,qtd->qt", diff, diff)
        key = exact.copy()
    cid = bids[idx]
    if exclude_self:
        key = np.where(cid == qid[:, None], np.inf, key)
    order = np.lexsort((cid, key), axis=1)
    cid = np.take_along_axis(cid, order, axis=1)
    key = np.take_along_axis(key, order, axis=1)
    exact = np.take_along_axis(exact, order, axis=1)
    limit = np.minimum(kq, take)
    keep = np.arange(take)[None, :] < limit[:, None]
    keep &= np.isfinite(key)
    rows = np.broadcast_to(qid[:, None], cid.shape)
    return rows[keep], cid[keep], exact[keep], key[keep]


def _empty_candidates():
    e = np.zeros(0, dtype=np.int64)
    return e, e, np.zeros(0), np.zeros(0)


def _candidate_batch(parts) -> pa.RecordBatch:
    q, b, s, k = parts
    return pa.RecordBatch.from_arrays(
        [pa.array(q, pa.int64()), pa.array(b, pa.int64()), pa.array(s, pa.float64()), pa.array(k, pa.float64())],
        names=["query_id", "vector_id", "score", "sort_key"],
    )


def _merge_running(best, new, kmax):
    """Keep the best ``kmax`` candidates per query of two candidate sets."""
    if best is None:
        return new
    q = np.concatenate([best[0], new[0]])
    b = np.concatenate([best[1], new[1]])
    s = np.concatenate([best[2], new[2]])
    k = np.concatenate([best[3], new[3]])
    order = np.lexsort((b, k, q))
    q, b, s, k = q[order], b[order], s[order], k[order]
    first = np.r_[0, np.flatnonzero(q[1:] != q[:-1]) + 1]
    pos = np.arange(q.size) - np.repeat(first, np.diff(np.r_[first, q.size]))
    keep = pos < kmax
    return q[keep], b[keep], s[keep], k[keep]


def _broadcast_kernel(batches, payload, exclude_self):
    """mapInArrow body: score each base batch against the broadcast queries."""
    queries = payload.value
    running: dict[str, tuple] = {}
    for batch in batches:
        if batch.num_rows == 0:
            continue
        colls = batch.column(0).to_numpy(zero_copy_only=False)
        for coll in np.unique(colls):
            if coll not in queries:
                continue
            qids, kk, qmat, metric = queries[coll]
            sub = batch.filter(pa.array(colls == coll))
            bids = sub.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            bmat = as_matrix(sub.column(2), sub.num_rows)
            if bmat.shape[1] != qmat.shape[1]:
                continue
            cand = block_topk(qmat, qids, kk, bmat, bids, metric, exclude_self)
            running[coll] = _merge_running(running.get(coll), cand, int(kk.max()))
    for parts in running.values():
        if parts[0].size:
            yield _candidate_batch(parts)


def _cogroup_kernel(exclude_self):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            return pa.Table.from_batches([_candidate_batch(_empty_candidates())])
        qids = left.column("query_id").to_numpy().astype(np.int64)
        kk = left.column("k").to_numpy().astype(np.int64)
        metric = left.column("metric")[0].as_py()
        qmat = as_matrix(left.column("vector"), left.num_rows)
        bids = right.column("vector_id").to_numpy().astype(np.int64)
        bmat = as_matrix(right.column("vector"), right.num_rows)
        return pa.Table.from_batches([_candidate_batch(block_topk(qmat, qids, kk, bmat, bids, metric, exclude_self))])

    return run


def query_stats(queries: DataFrame) -> tuple[int, int, int]:
    """(rows, estimated bytes, largest k) of the query side, in one small job."""
    row = queries.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.size("vector").cast("long")), F.lit(0)).alias("elems"),
        F.coalesce(F.max("k"), F.lit(0)).alias("kmax"),
    ).collect()[0]
    return int(row["n"]), int(row["elems"]) * 4 + int(row["n"]) * 48, int(row["kmax"])


def knn_candidates(
    queries: DataFrame,
    base: DataFrame,
    *,
    exclude_self: bool = False,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    query_block: int = DEFAULT_QUERY_BLOCK,
    base_block: int = DEFAULT_BASE_BLOCK,
    stats: tuple[int, int, int] | None = None,
    clustered: bool = False,
) -> tuple[DataFrame, int]:
    """Local top-k candidates of every query, and the largest k.

    ``queries``: collection, query_id, k (int, not null), metric (``l2``,
    ``innerproduct`` or ``cosine``; one per collection), vector (valid; non-zero
    for cosine).
    ``base``: collection, vector_id, vector (valid).
    """
    spark = queries.sparkSession
    ship_package(spark)
    n, size_bytes, kmax = stats or query_stats(queries)
    if n == 0 or kmax == 0:
        return spark.createDataFrame([], CANDIDATE_SCHEMA), 0
    # every task keeps the best of all queries that it was sent
    if size_bytes + n * kmax * CANDIDATE_BYTES <= broadcast_bytes:
        table = queries.select("collection", "query_id", "k", "metric", "vector").toArrow()
        payload = {}
        colls = table.column("collection").to_numpy(zero_copy_only=False)
        for coll in np.unique(colls):
            sub = table.filter(pa.array(colls == coll))
            payload[coll] = (
                sub.column("query_id").to_numpy().astype(np.int64),
                sub.column("k").to_numpy().astype(np.int64),
                as_matrix(sub.column("vector"), sub.num_rows),
                sub.column("metric")[0].as_py(),
            )
        bc = spark.sparkContext.broadcast(payload)
        cand = base.select("collection", "vector_id", "vector").mapInArrow(
            lambda it: _broadcast_kernel(it, bc, exclude_self), CANDIDATE_SCHEMA
        )
        return cand, kmax
    if clustered and queries.where(F.col("metric") == "cosine").isEmpty():
        from vecloom.operators.cells import cell_candidates

        return cell_candidates(queries, base, exclude_self=exclude_self, query_block=query_block, base_block=base_block), kmax
    from vecloom.operators.scan import scan_candidates

    return scan_candidates(queries, base, exclude_self=exclude_self), kmax


def merge_topk(candidates: DataFrame, kmax: int, k_of_query: DataFrame | None = None) -> DataFrame:
    """Best candidates per query: rank 1.. by (sort_key, vector_id), at most k each.

    ``k_of_query`` (query_id, k) limits each query to its own k; otherwise ``kmax``.
    """
    w = Window.partitionBy("query_id").orderBy("sort_key", "vector_id")
    ranked = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(max(kmax, 1)))
    if k_of_query is not None:
        ranked = ranked.join(k_of_query, "query_id").where(F.col("rank") <= F.col("k"))
    return ranked.select("query_id", F.col("rank").cast("int"), "vector_id", "score")


def exact_knn(
    queries: DataFrame,
    base: DataFrame,
    *,
    exclude_self: bool = False,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    query_block: int = DEFAULT_QUERY_BLOCK,
    base_block: int = DEFAULT_BASE_BLOCK,
    clustered: bool = False,
) -> DataFrame:
    """Each query's k nearest base vectors of its collection.

    Rows (query_id, rank, vector_id, score); rank from 1, L2 ascending or inner
    product descending, ties by the smaller vector_id. Copies of a vector under
    several ids are separate candidates. ``clustered``, ``query_block`` and ``base_block``
    concern large searches of vectors that form far clusters.
    """
    cand, kmax = knn_candidates(
        queries,
        base,
        exclude_self=exclude_self,
        broadcast_bytes=broadcast_bytes,
        query_block=query_block,
        base_block=base_block,
        clustered=clustered,
    )
    return merge_topk(cand, kmax, queries.select("query_id", "k"))


def neighbor_lists(hits: DataFrame, queries: DataFrame) -> DataFrame:
    """Dense truth rows: ids in rank order padded with -1 to k, scores padded with NaN.

    ``queries``: query_id, k (every query, valid or not); ``hits``: query_id, rank,
    vector_id, score.
    """
    grouped = hits.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "vector_id", "score"))).alias("h")
    )
    joined = queries.select("query_id", "k").join(grouped, "query_id", "left")
    ids = F.coalesce(F.transform("h", lambda x: x["vector_id"]), F.array().cast("array<long>"))
    scores = F.coalesce(F.transform("h", lambda x: x["score"]), F.array().cast("array<double>"))
    pad = F.greatest(F.col("k") - F.size(ids), F.lit(0))
    return joined.select(
        "query_id",
        F.concat(ids, F.array_repeat(F.lit(-1).cast("long"), pad)).alias("neighbors"),
        F.concat(scores, F.array_repeat(F.lit(float("nan")).cast("double"), pad)).alias("scores"),
    )
