"""Inverted-file (IVF) and product-quantisation (PQ) indexes as Spark jobs.

Training is distributed Lloyd k-means. The model (centroids: n_lists x d
floats, or pq_dim x 2^bits x d/pq_dim for a codebook) is broadcast, every task
assigns its vectors and emits one table of partial sums per subspace, and Spark's
vector ``Summarizer`` adds the partial sums with a partial aggregation. The
driver only ever holds the model, whose size is checked before it is shipped.

A coarse quantizer and a PQ codebook share one kernel: a coarse quantizer is a
single subspace spanning the whole vector; a codebook is one subspace per equal
slice of the zero-padded residual.

Search scores the codes of the probed lists with per-(query, list) lookup
tables. When the queries are small they are broadcast and the encoded table is
scanned where it lies; otherwise queries and list members meet in co-grouped
blocks of bounded size, so a list holding a third of a collection is split over
many tasks rather than landing in one.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark import StorageLevel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecloom.functions.vectors import unit_hash
from vecloom.operators.knn import CANDIDATE_SCHEMA, _candidate_batch, _empty_candidates, _merge_running, as_matrix
from vecloom.session import ship_package

DEFAULT_ITERATIONS = 20
DEFAULT_PROBES = 20
MAX_MODEL_BYTES = 512 << 20
#: Training rows of a collection up to this size are trained in one task.
TASK_BYTES = 8 << 20
TOLERANCE = 1e-7
#: Scores of vectors against centroids that are held at once.
PRODUCT_VALUES = 1 << 18
#: Candidates of a collection that a search task gathers before it merges them.
PENDING_ROWS = 1 << 18
PARTIAL_SCHEMA = "collection string, subspace int, sums array<double>"
ASSIGN_SCHEMA = "vector_id long, collection string, list_id int, distance double, residual array<float>"


# ---------------------------------------------------------------- kernels


def nearest(x: np.ndarray, c: np.ndarray, inner: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest row of ``c`` for every row of ``x``, and its exact score.

    L2: squared distance in double, ties to the smaller index. ``inner``: the
    largest inner product instead. One matrix product of bounded size gives the scores
    but for rounding; where that leaves several rows of ``c`` level, they are compared
    exactly, so the choice equals a pairwise scan.
    """
    m = x.shape[0]
    idx = np.zeros(m, dtype=np.int64)
    best = np.zeros(m, dtype=np.float64)
    if m == 0 or c.shape[0] == 0:
        return idx, best
    # a copy of an earlier row never wins
    own = np.sort(np.unique(c, axis=0, return_index=True)[1])
    cd = c[own].astype(np.float64)
    csq = np.einsum("ij,ij->i", cd, cd)
    weights = np.vstack([-cd.T, np.zeros(len(cd))] if inner else [-2.0 * cd.T, csq])

    def exact(rows: np.ndarray, of: np.ndarray) -> np.ndarray:
        if inner:
            return np.einsum("mtd,md->mt", cd[of][:, None], rows)[:, 0]
        diff = (cd[of] - rows)[:, None]
        return np.einsum("mtd,mtd->mt", diff, diff)[:, 0]

    step = max(1, PRODUCT_VALUES // len(cd))
    for s in range(0, m, step):
        xd = x[s:s + step].astype(np.float64)
        approx = np.column_stack([xd, np.ones(len(xd))]) @ weights
        first = approx.argmin(axis=1)
        score = exact(xd, first)
        slack = 1e-9 * (1.0 + np.einsum("ij,ij->i", xd, xd) + float(csq.max()))
        level = approx <= (approx[np.arange(len(xd)), first] + slack)[:, None]
        if np.count_nonzero(level) > len(xd):
            row, of = np.nonzero(level)
            several = np.bincount(row)[row] > 1
            row, of = row[several], of[several]
            found = exact(xd[row], of)
            order = np.lexsort((of, -found if inner else found, row))
            order = order[np.r_[True, np.diff(row[order]) > 0]]
            first[row[order]], score[row[order]] = of[order], found[order]
        idx[s:s + step], best[s:s + step] = own[first], score
    return idx, best


def pad_to(x: np.ndarray, width: int) -> np.ndarray:
    if x.shape[1] == width:
        return x
    out = np.zeros((x.shape[0], width), dtype=x.dtype)
    out[:, : x.shape[1]] = x
    return out


def _by_collection(batch: pa.RecordBatch, coll_col: int = 0):
    colls = batch.column(coll_col).to_numpy(zero_copy_only=False)
    for coll in np.unique(colls):
        yield coll, batch.filter(pa.array(colls == coll))


def nearest_code(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`nearest` gives for L2, faster for short vectors.

    Single precision settles all but those vectors for which it leaves several codes level.
    """
    if max(np.abs(x).max(initial=0), np.abs(c).max(initial=0)) > 1e15:  # squares could overflow
        return nearest(x, c)
    length = np.einsum("ij,ij->i", c, c, dtype=np.float64)
    weights = np.vstack([-2 * c.T, length]).astype(np.float32)
    slack = 2.0**-22 * (c.shape[1] + 5) * (np.einsum("ij,ij->i", x, x) + length.max())
    idx = np.zeros(len(x), np.int64)
    unsure = []
    step = max(1, PRODUCT_VALUES // len(c))
    for s in range(0, len(x), step):
        key = np.column_stack([x[s:s + step], np.ones(len(x[s:s + step]))]).astype(np.float32) @ weights
        idx[s:s + step] = first = key.argmin(axis=1)
        level = key <= (key[np.arange(len(key)), first] + slack[s:s + step]).astype(np.float32)[:, None]
        if np.count_nonzero(level) > len(key):
            unsure.append(s + np.flatnonzero(np.count_nonzero(level, axis=1) > 1))
    if unsure:
        rows = np.concatenate(unsure)
        idx[rows] = nearest(x[rows], c)[0]
    apart = x - c[idx]
    return idx, np.einsum("ij,ij->i", apart, apart)


def _step_sums(x: np.ndarray, width: int, cents: list[np.ndarray]) -> list[np.ndarray]:
    """For each subspace a row per code: number of vectors, their squared error, and their sum."""
    out = []
    for s, c in enumerate(cents):
        part = np.ascontiguousarray(x[:, s * width:(s + 1) * width])
        idx, dist = nearest(part, c) if len(cents) == 1 else nearest_code(part, c)
        out.append(np.column_stack([np.bincount(idx, weights=w, minlength=len(c)) for w in (None, dist, *part.T)]))
    return out


def _means(sums: np.ndarray, old: np.ndarray) -> np.ndarray:
    """The new codes; one without vectors keeps its place."""
    return np.where(sums[:, :1] > 0, sums[:, 2:] / np.maximum(sums[:, :1], 1), old).astype(np.float32)


def _train_kernel(batches, model_bc):
    """Partial sums of one Lloyd step, one row for each collection and subspace."""
    model = model_bc.value
    acc: dict = {}
    for batch in batches:
        for coll, sub in _by_collection(batch):
            if coll not in model:
                continue
            width, cents = model[coll]
            found = _step_sums(pad_to(as_matrix(sub.column(1), sub.num_rows).astype(np.float64), width * len(cents)), width, cents)
            acc[coll] = [a + b for a, b in zip(acc[coll], found)] if coll in acc else found
    for coll, found in acc.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([coll] * len(found), pa.string()), pa.array(range(len(found)), pa.int32()), pa.array([f.ravel() for f in found], pa.list_(pa.float64()))],
            names=["collection", "subspace", "sums"])


def _moved(old: list, new: list) -> bool:
    """Whether a centroid moved by more than rounding."""
    shift = max(float(np.abs(a.astype(np.float64) - b).max()) if a.size else 0.0 for a, b in zip(new, old))
    scale = max(float(np.abs(b).max()) if b.size else 0.0 for b in old) or 1.0
    return shift > TOLERANCE * scale


def _lloyd_in_task(model_bc, iterations: int):
    """All Lloyd steps of one collection, whose rows fit a task."""
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        width, cents = model_bc.value[key[0].as_py()]
        x = pad_to(as_matrix(table["vector"], table.num_rows).astype(np.float64), width * len(cents))
        rounds, moving, sse = 0, True, 0.0
        while moving and rounds < iterations:
            old, found = cents, _step_sums(x, width, cents)
            cents, sse = [_means(f, c) for f, c in zip(found, old)], float(sum(f[:, 1].sum() for f in found))
            rounds, moving = rounds + 1, _moved(old, cents)
        return pa.table({"collection": [key[0].as_py()], "rounds": pa.array([rounds], pa.int32()), "converged": [not moving], "sse": [sse],
                         "cents": pa.array([[c.astype(np.float32).tobytes() for c in cents]], pa.list_(pa.binary()))})

    return run


# ---------------------------------------------------------------- training


def model_bytes(model: dict) -> int:
    return sum(sum(c.nbytes for c in cents) for _ds, cents in model.values())


def check_model_size(model: dict, limit: int = MAX_MODEL_BYTES) -> None:
    size = model_bytes(model)
    if size > limit:
        raise ValueError(
            f"model of {size} bytes exceeds the broadcast bound of {limit} bytes; "
            "use fewer lists or codes, or train on a sample"
        )


def pick_seeds(vectors: DataFrame, wanted: dict, seed: int = 0) -> dict:
    """Up to ``wanted[collection]`` distinct vectors per collection, chosen by a seeded hash.

    A hash-threshold sample of about 4x the wanted count is taken first, so only
    that sample (the size of the model) is ranked and brought to the driver; a
    collection whose sample falls short is drawn again from all its rows. When a
    collection has fewer distinct vectors than wanted, seeds repeat.
    """
    spark = vectors.sparkSession
    h = unit_hash(F.lit(seed), F.col("vector_id"))

    def draw(fractions: dict) -> dict:
        frac = F.lit(0.0)
        for coll, f in fractions.items():
            frac = F.when(F.col("collection") == F.lit(coll), F.lit(float(f))).otherwise(frac)
        sample = vectors.where(F.col("collection").isin(*fractions.keys())).where(h < frac)
        distinct = sample.groupBy("collection", "vector").agg(F.min(h).alias("_h"))
        w = Window.partitionBy("collection").orderBy("_h", F.col("vector").cast("string"))
        limit = F.lit(0)
        for coll, k in wanted.items():
            limit = F.when(F.col("collection") == F.lit(coll), F.lit(int(k))).otherwise(limit)
        ranked = distinct.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= limit)
        out: dict = {}
        for row in ranked.orderBy("collection", "_r").toLocalIterator():
            out.setdefault(row["collection"], []).append(row["vector"])
        return out

    counts = {r["collection"]: r["count"] for r in vectors.groupBy("collection").count().collect()}
    fractions = {c: min(1.0, (4.0 * wanted[c] + 64.0) / max(counts.get(c, 1), 1)) for c in wanted}
    seeds = draw(fractions)
    short = {c: 1.0 for c in wanted if len(seeds.get(c, [])) < wanted[c] and fractions[c] < 1.0}
    if short:
        seeds.update(draw(short))
    result = {}
    for coll, k in wanted.items():
        rows = seeds.get(coll, [])
        if not rows:
            continue
        mat = np.asarray(rows, dtype=np.float32)
        if mat.shape[0] < k:
            mat = mat[np.arange(k) % mat.shape[0]]
        result[coll] = mat
    del spark
    return result


def lloyd(vectors: DataFrame, model: dict, iterations: int = DEFAULT_ITERATIONS) -> tuple[dict, dict]:
    """Run Lloyd steps from ``model`` until no centroid moves or ``iterations`` run out.

    ``vectors``: collection, vector (rows of one collection share a length).
    ``model``: collection -> (subspace width, [centroids per subspace, float32]).
    Returns the trained model and per-collection info (rounds, converged, sse).
    A centroid that receives no vector keeps its place. Collections of up to
    ``TASK_BYTES`` take all their steps in one task; larger ones take one job per step.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    check_model_size(model)
    # every round rescans the training rows: keep them (memory, spilling to disk) for the loop
    rows = vectors.select("collection", "vector").persist(StorageLevel.MEMORY_AND_DISK)
    info = {c: {"rounds": 0, "converged": False, "sse": float("nan")} for c in model}
    sizes = rows.groupBy("collection").agg(F.sum(4 * F.size("vector")).alias("bytes")).collect()
    small = {r["collection"]: model[r["collection"]] for r in sizes if r["collection"] in model and r["bytes"] <= TASK_BYTES}
    if small and iterations:
        bc = spark.sparkContext.broadcast(small)
        trained = rows.where(F.col("collection").isin(*small)).groupBy("collection").applyInArrow(
            _lloyd_in_task(bc, iterations), "collection string, rounds int, converged boolean, sse double, cents array<binary>")
        for r in trained.collect():
            width = small[r["collection"]][0]
            model[r["collection"]] = (width, [np.frombuffer(c, np.float32).reshape(-1, width) for c in r["cents"]])
            info[r["collection"]] = {"rounds": r["rounds"], "converged": r["converged"], "sse": r["sse"]}
    active = {c: m for c, m in model.items() if c not in small}
    for _round in range(iterations):
        if not active:
            break
        bc = spark.sparkContext.broadcast(active)
        parts = rows.where(F.col("collection").isin(*active.keys())).mapInArrow(
            lambda it, bc=bc: _train_kernel(it, bc), PARTIAL_SCHEMA
        )
        totals = parts.groupBy("collection", "subspace").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).toArrow()
        bc.unpersist()
        new = {c: (ds, list(cents)) for c, (ds, cents) in active.items()}
        sse: dict = {}
        for coll, s, sums in zip(totals["collection"].to_pylist(), totals["subspace"].to_pylist(), totals["sums"]):
            cents = new[coll][1]
            found = sums.values.to_numpy().reshape(len(cents[s]), -1)
            cents[s] = _means(found, cents[s])
            sse[coll] = sse.get(coll, 0.0) + float(found[:, 1].sum())
        still = {}
        for coll, (ds, cents) in new.items():
            old = active[coll][1]
            info[coll]["rounds"] += 1
            info[coll]["sse"] = sse.get(coll, 0.0)
            model[coll] = (ds, cents)
            if _moved(old, cents):
                still[coll] = (ds, cents)
            else:
                info[coll]["converged"] = True
        active = still
    rows.unpersist()
    return model, info


def train_coarse(vectors: DataFrame, n_lists=None, iterations: int = DEFAULT_ITERATIONS, seed: int = 0) -> dict:
    """Coarse k-means per collection: collection -> (n_lists, d) float32 centroids.

    ``vectors``: collection, vector_id, vector (valid). ``n_lists``: an int, a
    dict by collection, or None for floor(sqrt(n)); always capped at n.
    """
    counts = {r["collection"]: r["count"] for r in vectors.groupBy("collection").count().collect()}
    wanted = {}
    for coll, n in counts.items():
        want = n_lists.get(coll) if isinstance(n_lists, dict) else n_lists
        want = int(math.isqrt(n)) if want is None else int(want)
        wanted[coll] = max(1, min(want, n))
    seeds = pick_seeds(vectors, wanted, seed)
    model = {c: (m.shape[1], [m]) for c, m in seeds.items()}
    model, _info = lloyd(vectors, model, iterations)
    return {c: cents[0] for c, (_ds, cents) in model.items()}


def pq_layout(d: int, pq_dim: int | None) -> tuple[int, int]:
    """(pq_dim, subspace width) for dimension ``d``; the vector is zero-padded to pq_dim x width."""
    m = max(1, d // 2) if pq_dim is None else int(pq_dim)
    m = max(1, min(m, d))
    return m, -(-d // m)


def train_pq(residuals: DataFrame, dims: dict, pq_dim=None, pq_bits: int = 8,
             iterations: int = DEFAULT_ITERATIONS, seed: int = 0) -> dict:
    """PQ codebooks per collection: collection -> (width, [ (codes, width) float32 per subspace ]).

    ``residuals``: collection, vector_id, vector. Each subspace starts from the
    same min(2^bits, n) seeded rows and is trained by Lloyd's algorithm.
    """
    counts = {r["collection"]: r["count"] for r in residuals.groupBy("collection").count().collect()}
    layout = {c: pq_layout(dims[c], pq_dim.get(c) if isinstance(pq_dim, dict) else pq_dim) for c in counts}
    wanted = {c: min(1 << pq_bits, n) for c, n in counts.items()}
    seeds = pick_seeds(residuals, wanted, seed)
    model = {}
    for coll, mat in seeds.items():
        m, ds = layout[coll]
        padded = pad_to(mat, m * ds)
        model[coll] = (ds, [padded[:, s * ds:(s + 1) * ds].copy() for s in range(m)])
    model, _info = lloyd(residuals, model, iterations)
    return model


# ---------------------------------------------------------------- assignment and encoding


def _assign_kernel(batches, cents_bc):
    cents = cents_bc.value
    for batch in batches:
        for coll, sub in _by_collection(batch, 1):
            c = cents.get(coll)
            if c is None or sub.num_rows == 0:
                continue
            x = as_matrix(sub.column(2), sub.num_rows)
            idx, dist = nearest(x, c)
            resid = (x.astype(np.float64) - c[idx].astype(np.float64)).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [
                    sub.column(0),
                    sub.column(1),
                    pa.array(idx.astype(np.int32)),
                    pa.array(dist),
                    pa.FixedSizeListArray.from_arrays(pa.array(resid.ravel()), resid.shape[1]).cast(pa.list_(pa.float32())),
                ],
                names=["vector_id", "collection", "list_id", "distance", "residual"],
            )


def assign_lists(vectors: DataFrame, centroids: dict) -> DataFrame:
    """Every vector's nearest centroid (ties to the smaller list), distance and residual."""
    spark = vectors.sparkSession
    ship_package(spark)
    check_model_size({c: (m.shape[1], [m]) for c, m in centroids.items()})
    bc = spark.sparkContext.broadcast(centroids)
    return vectors.select("vector_id", "collection", "vector").mapInArrow(
        lambda it: _assign_kernel(it, bc), ASSIGN_SCHEMA
    )


def encode_codes(x: np.ndarray, ds: int, books: list[np.ndarray]) -> np.ndarray:
    """(rows, pq_dim) nearest code per subspace of the zero-padded rows of ``x``."""
    x = pad_to(x.astype(np.float64), ds * len(books))
    out = np.zeros((x.shape[0], len(books)), dtype=np.int64)
    for s, book in enumerate(books):
        out[:, s], _ = nearest(x[:, s * ds:(s + 1) * ds], book)
    return out


def code_bytes(codes: np.ndarray, pq_bits: int) -> list[bytes]:
    """One byte per subspace for up to 8 bits, two little-endian bytes above."""
    dtype = np.uint8 if pq_bits <= 8 else np.dtype("<u2")
    packed = codes.astype(dtype)
    return [row.tobytes() for row in packed]


def _encode_kernel(batches, books_bc, pq_bits):
    books = books_bc.value
    for batch in batches:
        for coll, sub in _by_collection(batch, 1):
            if coll not in books or sub.num_rows == 0:
                continue
            ds, cb = books[coll]
            codes = encode_codes(as_matrix(sub.column(3), sub.num_rows), ds, cb)
            yield pa.RecordBatch.from_arrays(
                [sub.column(0), sub.column(1), sub.column(2), pa.array(code_bytes(codes, pq_bits), pa.binary())],
                names=["vector_id", "collection", "list_id", "codes"],
            )


def encode(assigned: DataFrame, books: dict, pq_bits: int = 8) -> DataFrame:
    """vector_id, collection, list_id, codes: each residual's nearest code per subspace."""
    spark = assigned.sparkSession
    ship_package(spark)
    check_model_size(books)
    bc = spark.sparkContext.broadcast(books)
    return assigned.select("vector_id", "collection", "list_id", "residual").mapInArrow(
        lambda it: _encode_kernel(it, bc, pq_bits),
        "vector_id long, collection string, list_id int, codes binary",
    )


def by_list(encoded: DataFrame) -> DataFrame:
    """Codes in the order in which to store them: whole lists side by side, so that a search reads only those it probes."""
    parts = int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return encoded.repartitionByRange(parts, "collection", "list_id").sortWithinPartitions("collection", "list_id")


# ---------------------------------------------------------------- search


def probed_only(encoded: DataFrame, probed: dict, centroids: dict) -> DataFrame:
    """``encoded`` without the lists that no query probes, by a filter that Parquet scans take on.

    ``probed``: collection -> list numbers. Nothing is filtered when all lists are probed.
    """
    if all(len(probed.get(c, ())) == len(m) for c, m in centroids.items()):
        return encoded
    wanted = F.lit(False)
    for collection, lists in probed.items():
        wanted |= (F.col("collection") == collection) & F.col("list_id").isin([int(n) for n in lists])
    return encoded.where(wanted)


def decode_codes(blobs, n_sub: int, pq_bits: int) -> np.ndarray:
    dtype = np.uint8 if pq_bits <= 8 else np.dtype("<u2")
    raw = b"".join(blobs)
    return np.frombuffer(raw, dtype=dtype).reshape(-1, n_sub).astype(np.int64)


def score_list(q: np.ndarray, centroid: np.ndarray, ds: int, books: list[np.ndarray], codes: np.ndarray,
               metric: str) -> np.ndarray:
    """(queries, members) approximate scores of one list's codes by table lookup.

    L2: sum over subspaces of |(q - centroid)_s - book_s[code]|^2. Inner
    product: q . centroid + sum of q_s . book_s[code].
    """
    m = len(books)
    qd = pad_to(q.astype(np.float64), m * ds)
    cd = pad_to(centroid[None, :].astype(np.float64), m * ds)[0]
    out = np.zeros((qd.shape[0], codes.shape[0]), dtype=np.float64)
    for s, book in enumerate(books):
        b = book.astype(np.float64)
        qs = qd[:, s * ds:(s + 1) * ds]
        if metric == "innerproduct":
            lut = qs @ b.T
        else:
            r = qs - cd[s * ds:(s + 1) * ds][None, :]
            lut = (r * r).sum(1)[:, None] - 2.0 * (r @ b.T) + (b * b).sum(1)[None, :]
        out += lut[:, codes[:, s]]
    if metric == "innerproduct":
        out += (qd @ cd)[:, None]
    return out


def _topk_of_scores(scores, qids, kk, mids, metric):
    inner = metric == "innerproduct"
    key = -scores if inner else scores
    nb = mids.size
    take = min(int(kk.max()), nb)
    if take < nb:
        part = np.argpartition(key, take - 1, axis=1)[:, :take]
    else:
        part = np.broadcast_to(np.arange(nb), key.shape)
    k_sel = np.take_along_axis(key, part, axis=1)
    ids = mids[part]
    order = np.lexsort((ids, k_sel), axis=1)
    ids = np.take_along_axis(ids, order, axis=1)
    k_sel = np.take_along_axis(k_sel, order, axis=1)
    keep = np.arange(take)[None, :] < np.minimum(kk, take)[:, None]
    rows = np.broadcast_to(qids[:, None], ids.shape)
    s_sel = -k_sel if inner else k_sel
    return rows[keep], ids[keep], s_sel[keep], k_sel[keep]


def _merge_parts(parts: list, kmax: int) -> tuple:
    """The best ``kmax`` candidates of every query over all ``parts``."""
    if len(parts) == 1:
        return parts[0]
    return _merge_running(parts[0], tuple(np.concatenate(c) for c in zip(*parts[1:])), kmax)


def _search_broadcast_kernel(batches, payload_bc, model_bc, pq_bits):
    payload = payload_bc.value
    model = model_bc.value
    running: dict = {}
    for batch in batches:
        for coll, sub in _by_collection(batch, 1):
            if coll not in payload or sub.num_rows == 0:
                continue
            qids, kk, qmat, probes, metric = payload[coll]
            cents, ds, books = model[coll]
            lists = sub.column(2).to_numpy(zero_copy_only=False)
            mids_all = sub.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            blobs = sub.column(3).to_pylist()
            codes_all = decode_codes(blobs, len(books), pq_bits)
            for lst in np.unique(lists):
                sel = lists == lst
                qsel = (probes == lst).any(axis=1)
                if not qsel.any():
                    continue
                sc = score_list(qmat[qsel], cents[lst], ds, books, codes_all[sel], metric)
                parts = running.setdefault(coll, [])
                parts.append(_topk_of_scores(sc, qids[qsel], kk[qsel], mids_all[sel], metric))
                # merging sorts all rows, so it waits until they have grown by a multiple
                if sum(p[0].size for p in parts[1:]) > max(PENDING_ROWS, 4 * parts[0][0].size):
                    running[coll] = [_merge_parts(parts, int(kk.max()))]
    for coll, parts in running.items():
        best = _merge_parts(parts, int(payload[coll][1].max()))
        if best[0].size:
            yield _candidate_batch(best)


def _search_block_kernel(model_bc, pq_bits):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            return pa.Table.from_batches([_candidate_batch(_empty_candidates())])
        model = model_bc.value
        coll = left.column("collection")[0].as_py()
        lst = left.column("list_id")[0].as_py()
        metric = left.column("metric")[0].as_py()
        cents, ds, books = model[coll]
        qids = left.column("query_id").to_numpy().astype(np.int64)
        kk = left.column("k").to_numpy().astype(np.int64)
        qmat = as_matrix(left.column("vector"), left.num_rows)
        mids = right.column("vector_id").to_numpy().astype(np.int64)
        codes = decode_codes(right.column("codes").to_pylist(), len(books), pq_bits)
        sc = score_list(qmat, cents[lst], ds, books, codes, metric)
        return pa.Table.from_batches([_candidate_batch(_topk_of_scores(sc, qids, kk, mids, metric))])

    return run


def probe_lists(qmat: np.ndarray, cents: np.ndarray, n_probes: int, metric: str) -> np.ndarray:
    """(queries, n_probes) nearest lists of each query (inner product: largest products)."""
    qd = qmat.astype(np.float64)
    cd = cents.astype(np.float64)
    if metric == "innerproduct":
        key = -(qd @ cd.T)
    else:
        key = (cd * cd).sum(1)[None, :] - 2.0 * (qd @ cd.T)
    p = min(n_probes, cd.shape[0])
    order = np.lexsort((np.broadcast_to(np.arange(cd.shape[0]), key.shape), key), axis=1)
    return order[:, :p]


def search(queries: DataFrame, encoded: DataFrame, centroids: dict, books: dict, *, n_probes: int = DEFAULT_PROBES,
           pq_bits: int = 8, broadcast_bytes: int = 256 << 20, query_block: int = 2048,
           base_block: int = 16384) -> tuple[DataFrame, int]:
    """Local top-k candidates of IVF-PQ search, and the largest k.

    ``queries``: collection, query_id, k, metric, vector (valid).
    ``encoded``: vector_id, collection, list_id, codes.
    """
    from vecloom.operators.knn import query_stats

    spark = queries.sparkSession
    ship_package(spark)
    model = {c: (centroids[c], books[c][0], books[c][1]) for c in centroids if c in books}
    check_model_size({c: (1, [m[0]] + list(m[2])) for c, m in model.items()})
    model_bc = spark.sparkContext.broadcast(model)
    n, size_bytes, kmax = query_stats(queries)
    if n == 0 or kmax == 0:
        return spark.createDataFrame([], CANDIDATE_SCHEMA), 0
    if size_bytes <= broadcast_bytes:
        table = queries.select("collection", "query_id", "k", "metric", "vector").toArrow()
        payload = {}
        colls = table.column("collection").to_numpy(zero_copy_only=False)
        for coll in np.unique(colls):
            if coll not in model:
                continue
            sub = table.filter(pa.array(colls == coll))
            qmat = as_matrix(sub.column("vector"), sub.num_rows)
            metric = sub.column("metric")[0].as_py()
            payload[coll] = (
                sub.column("query_id").to_numpy().astype(np.int64),
                sub.column("k").to_numpy().astype(np.int64),
                qmat,
                probe_lists(qmat, model[coll][0], n_probes, metric),
                metric,
            )
        bc = spark.sparkContext.broadcast(payload)
        probed = {c: np.unique(p[3]) for c, p in payload.items()}
        cand = probed_only(encoded, probed, centroids).select("vector_id", "collection", "list_id", "codes").mapInArrow(
            lambda it: _search_broadcast_kernel(it, bc, model_bc, pq_bits), CANDIDATE_SCHEMA
        )
        return cand, kmax
    # Blocked: probes (query, list) meet list members in bounded blocks.
    probes = _probe_rows(queries, centroids, n_probes, model_bc)
    sizes = (
        probes.groupBy("collection", "list_id").agg(F.count(F.lit(1)).alias("nq"))
        .join(encoded.groupBy("collection", "list_id").agg(F.count(F.lit(1)).alias("nb")), ["collection", "list_id"])
        .select(
            "collection", "list_id",
            F.greatest(F.lit(1), F.ceil(F.col("nq") / query_block)).cast("int").alias("qblocks"),
            F.greatest(F.lit(1), F.ceil(F.col("nb") / base_block)).cast("int").alias("bblocks"),
        )
    )
    keys = ["collection", "list_id", "qb", "bb"]
    q = (
        probes.join(sizes, ["collection", "list_id"])
        .withColumn("qb", F.pmod(F.xxhash64("query_id"), F.col("qblocks")).cast("int"))
        .withColumn("bb", F.explode(F.sequence(F.lit(0), F.col("bblocks") - 1)))
        .select(*keys, "query_id", "k", "metric", "vector")
    )
    b = (
        encoded.join(sizes, ["collection", "list_id"])
        .withColumn("bb", F.pmod(F.xxhash64("vector_id"), F.col("bblocks")).cast("int"))
        .withColumn("qb", F.explode(F.sequence(F.lit(0), F.col("qblocks") - 1)))
        .select(*keys, "vector_id", "codes")
    )
    cand = q.groupBy(*keys).cogroup(b.groupBy(*keys)).applyInArrow(
        _search_block_kernel(model_bc, pq_bits), CANDIDATE_SCHEMA
    )
    return cand, kmax


def _probe_kernel(batches, model_bc, n_probes):
    model = model_bc.value
    for batch in batches:
        for coll, sub in _by_collection(batch, 0):
            if coll not in model or sub.num_rows == 0:
                continue
            metric = sub.column(3).to_numpy(zero_copy_only=False)
            qmat = as_matrix(sub.column(4), sub.num_rows)
            for met in np.unique(metric):
                sel = metric == met
                pr = probe_lists(qmat[sel], model[coll][0], n_probes, met)
                rows = np.repeat(np.flatnonzero(sel), pr.shape[1])
                part = sub.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(pr.ravel().astype(np.int32)), part.column(1), part.column(2),
                     part.column(3), part.column(4)],
                    names=["collection", "list_id", "query_id", "k", "metric", "vector"],
                )


def _probe_rows(queries: DataFrame, centroids: dict, n_probes: int, model_bc) -> DataFrame:
    return queries.select("collection", "query_id", "k", "metric", "vector").mapInArrow(
        lambda it: _probe_kernel(it, model_bc, n_probes),
        "collection string, list_id int, query_id long, k int, metric string, vector array<float>",
    )


# ---------------------------------------------------------------- rotation


def rotation_matrix(d: int, seed: int, collection: str) -> np.ndarray:
    """A random orthogonal d x d matrix determined by ``seed`` and the collection name."""
    tag = int.from_bytes(hashlib.sha256(collection.encode()).digest()[:8], "little")
    rng = np.random.default_rng([int(seed) & 0xFFFFFFFF, tag])
    g = rng.standard_normal((d, d))
    q, r = np.linalg.qr(g)
    return q * np.sign(np.diag(r))[None, :]


def _rotate_kernel(batches, mats_bc):
    mats = mats_bc.value
    for batch in batches:
        for coll, sub in _by_collection(batch, 1):
            if coll not in mats or sub.num_rows == 0:
                continue
            x = as_matrix(sub.column(2), sub.num_rows).astype(np.float64)
            y = (x @ mats[coll].T).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [sub.column(0), sub.column(1),
                 pa.FixedSizeListArray.from_arrays(pa.array(y.ravel()), y.shape[1]).cast(pa.list_(pa.float32()))],
                names=["vector_id", "collection", "vector"],
            )


def rotate(vectors: DataFrame, dims: dict, seed: int = 0) -> DataFrame:
    """Multiply each vector by its collection's seeded orthogonal matrix (d^2 floats broadcast)."""
    spark = vectors.sparkSession
    ship_package(spark)
    mats = {c: rotation_matrix(d, seed, c) for c, d in dims.items()}
    check_model_size({c: (1, [m]) for c, m in mats.items()})
    bc = spark.sparkContext.broadcast(mats)
    return vectors.select("vector_id", "collection", "vector").mapInArrow(
        lambda it: _rotate_kernel(it, bc), "vector_id long, collection string, vector array<float>"
    )
