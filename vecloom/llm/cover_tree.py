"""Exact near-duplicate pairs of vectors by a dual traversal of cover trees.

Vectors of one label are split into cells around centres until a cell holds at most
``CELL_ROWS``; each cell becomes a tree of nested levels. A node knows a centre and
the distance of its farthest member, its covering radius, and the target radius
halves from level to level. Two trees are walked together: a pair of nodes is
dropped when their centres lie farther apart than the threshold plus both radii,
accepted as a whole when all members must be near, and otherwise opened.

On the unit sphere a cosine of c is a distance of sqrt(2 - 2 c). Bounds are kept a
little wide, and every pair that they leave open is decided by its cosine in double
precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from vecloom.llm.components import components, smallest_reachable
from vecloom.llm.workers import map_arrow
from vecloom.session import ship_package, work_dir

CELL_ROWS = 2000
#: Bytes of neighbouring cells that go to a task together.
TILE_BYTES = 16 << 20
FAN_OUT = 8
_LEAF = 64
_BALLS = 64
_FEW = 4
_SLACK = 1e-6


class Node:
    """A centre, its covering radius, its members (a range of the tree's order) and its children."""

    __slots__ = ("centre", "radius", "low", "high", "children", "centres", "radii")

    def __init__(self, units: np.ndarray, order: np.ndarray, low: int, high: int, target: float, scattered: bool = False):
        members = order[low:high]
        self.low, self.high, self.children = low, high, []
        self.centre = units[members[0]]
        far = np.linalg.norm(units[members] - self.centre, axis=1)
        self.radius = float(far.max())
        if high - low <= _LEAF or self.radius == 0 or scattered:
            return
        while target >= self.radius:
            target /= 2
        left, groups, apart = np.arange(high - low), [], []
        while len(left) and len(groups) + len(apart) < _BALLS:  # cover the members with balls of the level's radius
            near = np.linalg.norm(units[members[left]] - units[members[left[0]]], axis=1) <= target
            (groups if near.sum() > _FEW else apart).append(members[left[near]])
            left = left[~near]
        # Members that hardly any ball gathers can't be told apart by radii: they stay one leaf.
        apart = np.concatenate([*apart, members[left]])
        order[low:high] = np.concatenate([*groups, apart])
        at = low
        for group in groups:
            if len(group) == high - low:
                return
            self.children.append(Node(units, order, at, at + len(group), target / 2))
            at += len(group)
        if at < high:
            if at == low:
                return
            self.children.append(Node(units, order, at, high, target / 2, scattered=True))
        self.centres = np.stack([c.centre for c in self.children])
        self.radii = np.array([c.radius for c in self.children])


def tree(units: np.ndarray) -> tuple[Node, np.ndarray]:
    order = np.arange(len(units))
    return Node(units, order, 0, len(order), 1.0), order


def near_pairs(a: np.ndarray, b: np.ndarray, least: float, norms_a: np.ndarray, norms_b: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` with a cosine of at least ``least``; with ``same``, each pair once and no row with itself."""
    reach = math.sqrt(2 - 2 * least)
    units_a, units_b = a / norms_a[:, None], b / norms_b[:, None]
    root_a, order_a = tree(units_a)
    root_b, order_b = (root_a, order_a) if same else tree(units_b)
    left, right = [], []

    def keep(i: np.ndarray, j: np.ndarray) -> None:
        if same:
            once = i < j
            i, j = i[once], j[once]
        left.append(i)
        right.append(j)

    stack = [(root_a, root_b)]
    while stack:
        x, y = stack.pop()
        if same and x.low > y.low:
            continue  # the mirrored pair is walked too
        if x.children and y.children:
            apart = np.sqrt(np.maximum(0, 2 - 2 * (x.centres @ y.centres.T)))
            spread = x.radii[:, None] + y.radii[None, :]
            for i, j in zip(*np.nonzero(apart <= reach + spread + _SLACK)):
                stack.append((x.children[i], y.children[j]))
            continue
        if x.children or y.children:
            wide, other = (x, y) if x.children else (y, x)
            apart = np.linalg.norm(wide.centres - other.centre, axis=1)
            for i in np.flatnonzero(apart <= reach + wide.radii + other.radius + _SLACK):
                stack.append((wide.children[i], other) if wide is x else (other, wide.children[i]))
            continue
        rows, columns = order_a[x.low:x.high], order_b[y.low:y.high]
        if np.linalg.norm(x.centre - y.centre) + x.radius + y.radius < reach - _SLACK:
            i, j = (m.ravel() for m in np.meshgrid(rows, columns, indexing="ij"))
        else:
            cosine = (a[rows] @ b[columns].T) / (norms_a[rows][:, None] * norms_b[columns][None, :])
            i, j = np.nonzero(cosine >= least)
            i, j = rows[i], columns[j]
        if same and x is not y:
            i, j = np.minimum(i, j), np.maximum(i, j)
        keep(i, j)
    return np.concatenate(left or [np.zeros(0, np.int64)]), np.concatenate(right or [np.zeros(0, np.int64)])


def _cells(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``cell``: cells above ``CELL_ROWS`` are split to the nearest of a few members, again and again.

    A cell holds vectors of one length, with which its name begins.
    """
    cells = vectors.withColumn("cell", F.concat(F.size("embedding").cast("string"), F.lit("/")))
    for _ in range(40):
        large = cells.groupBy("label", "cell").agg(F.count("*").alias("_rows"), *(F.min_by("embedding", F.xxhash64("vec_id", F.lit(i))).alias(f"c{i}") for i in range(FAN_OUT)))
        large = large.where(F.col("_rows") > CELL_ROWS).select("label", "cell", F.array(*(f"c{i}" for i in range(FAN_OUT))).alias("centres")).checkpoint()
        if large.isEmpty():
            break

        def nearest(batches):
            for batch in batches:
                paths = batch.column(4).to_pylist()
                for i, (v, centres) in enumerate(zip(batch.column(1).to_pylist(), batch.column(5).to_pylist())):
                    if centres:
                        c = np.array(centres)
                        paths[i] += str(int(((c @ np.array(v)) / np.linalg.norm(c, axis=1)).argmax()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(paths, pa.string())], batch.schema.names[:5])

        joined = cells.join(large, ["label", "cell"], "left").select("vec_id", "embedding", "copies", "label", "cell", "centres")
        cells = map_arrow(joined, nearest, "vec_id bigint, embedding array<double>, copies bigint, label int, cell string").checkpoint()
    return cells


def link_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id): vectors of one label linked by a cosine of at least ``least``.

    ``n_links`` counts the vectors linked directly, ``component_id`` is the smallest
    vec_id reachable by links. Null and zero vectors, those with null or non-finite
    components and those without a label link with nothing. Equal vectors are one
    member with a weight. Vectors of different lengths in a label do not link. A vector with
    a null id links like others and never names a group that has another id. Other columns
    are ignored, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    sound = F.expr("label IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)")
    every = vectors.select("vec_id", F.col("label").cast("int").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    own = every.where(sound).groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    own = own.withColumn("key", F.monotonically_increasing_id()).checkpoint()  # ids may be null or repeated, keys may not
    cells = _cells(own.select(F.col("key").alias("vec_id"), "embedding", "copies", "label"))

    def block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """A cell's members in one row, with a centre and its covering radius."""
        ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        members = np.array(table.column("embedding").to_pylist())
        units = members / np.linalg.norm(members, axis=1)[:, None]
        centre = units.mean(axis=0)
        radius = float(np.linalg.norm(units - centre, axis=1).max())
        single = members.astype(np.float32)
        members = single if (single == members).all() else members
        row = (key[0].as_py(), key[1].as_py(), members.shape[1], centre.tolist(), radius, ids.tobytes(), copies.tobytes(), members.tobytes())
        names = ["label", "cell", "size", "centre", "radius", "ids", "copies", "members"]
        kinds = [pa.int32(), pa.string(), pa.int32(), pa.list_(pa.float64()), pa.float64(), *[pa.binary()] * 3]
        return pa.table([pa.array([c], k) for c, k in zip(row, kinds)], names)

    folder = work_dir(spark, "cover-tree")
    cells.groupBy("label", "cell").applyInArrow(block, "label int, cell string, size int, centre array<double>, radius double, ids binary, copies binary, members binary").write.parquet(f"{folder}/cells")
    blocks = spark.read.parquet(f"{folder}/cells")

    # The upper level of the traversal: cells whose balls are too far apart are dropped.
    heads = blocks.select("label", "cell", "size", "centre", "radius")
    a, b = (heads.select("label", "size", *(F.col(c).alias(f"{c}_{n}") for c in ("cell", "centre", "radius"))) for n in "ab")
    apart = F.expr("sqrt(aggregate(zip_with(centre_a, centre_b, (x, y) -> (x - y) * (x - y)), 0D, (s, x) -> s + x))")
    pairs = a.join(b, ["label", "size"]).where("cell_a <= cell_b").where(apart <= F.col("radius_a") + F.col("radius_b") + math.sqrt(2 - 2 * least) + _SLACK)
    # Cells travel in tiles: a task gets each cell of two tiles once for all its pairs, not once for each.
    before = Window.partitionBy("label", "size").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    tiles = blocks.select("label", "cell", F.floor(F.coalesce(F.sum(F.length("members")).over(before), F.lit(0)) / TILE_BYTES).alias("tile"))
    for n in "ab":
        pairs = pairs.join(tiles.select("label", F.col("cell").alias(f"cell_{n}"), F.col("tile").alias(f"tile_{n}")), ["label", f"cell_{n}"])
    task = ["label", "size", "low", "high"]
    pairs = pairs.select("label", "size", F.least("tile_a", "tile_b").alias("low"), F.greatest("tile_a", "tile_b").alias("high"), "cell_a", "cell_b").checkpoint()
    needed = pairs.select(*task, F.explode(F.array("cell_a", "cell_b")).alias("cell")).distinct()
    sent = needed.join(blocks.select("label", "cell", "ids", "copies", "members"), ["label", "cell"])
    sent = sent.toDF(*sent.columns)  # new columns, told apart from those of the pairs

    def links(pairs: pa.Table, sent: pa.Table) -> pa.Table:
        row_of = {cell: i for i, cell in enumerate(sent.column("cell").to_pylist())}

        def read(cell: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            ids, copies, members = (sent.column(c)[row_of[cell]].as_buffer() for c in ("ids", "copies", "members"))
            ids, size = np.frombuffer(ids, np.int64), sent.column("size")[0].as_py()
            kind = np.float32 if members.size == 4 * size * len(ids) else np.float64
            return ids, np.frombuffer(copies, np.int64), np.frombuffer(members, kind).astype(np.float64).reshape(-1, size)

        out = [(np.zeros(0, np.int64),) * 3]
        for cell_a, cell_b in zip(pairs.column("cell_a").to_pylist(), pairs.column("cell_b").to_pylist()):
            same = cell_a == cell_b
            ids, copies, members = zip(read(cell_a), read(cell_b))
            i, j = near_pairs(*members, least, *(np.linalg.norm(m, axis=1) for m in members), same)
            j = j + (0 if same else len(ids[0]))
            all_ids, weight = (ids[0], copies[0]) if same else (np.concatenate(ids), np.concatenate(copies))
            count = np.bincount(i, weight[j], len(all_ids)) + np.bincount(j, weight[i], len(all_ids))
            group = smallest_reachable(len(all_ids), i, j)
            hit = np.flatnonzero(count)
            out.append((all_ids[hit], all_ids[group[hit]], count[hit].astype(np.int64)))
        return pa.table(dict(zip(("a", "b", "links"), map(np.concatenate, zip(*out)))))

    found = pairs.groupBy(*task).cogroup(sent.groupBy(*task)).applyInArrow(links, "a bigint, b bigint, links bigint").checkpoint()
    groups = components(found.select("a", "b"))
    direct = found.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    linked = own.join(direct, "key", "left").join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    named = (linked.join(linked.groupBy("component").agg(F.min("first").alias("component_id")), "component")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "component_id"))
    return (every.join(named, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")))
