"""Set-similarity join of texts on word shingles with PartEnum signatures.

Two sets with Jaccard similarity of at least t differ in few elements for their
size. Sets are put in size bands such that similar sets lie in one band or in two
neighbouring ones. For a pair of bands with at most k differing elements the
element domain is cut into k // 2 + 1 parts of three cells each, and some more. At
least one part, and one for each more, then has at most one differing element, so two
of its three cells agree, and the hash of those two cells is a signature that both
sets share. Candidates that share a signature are compared as whole sets.

A signature of two empty cells says nothing and would join many sets, so it is left
out. While a set has such cells in no more parts than were added, another part still
meets each partner. A set with more of them adds signatures under another cut of the
domain, and so does a partner that is like it in this.

Texts that share a common passage and little else also share signatures. Where candidates
stay apart after a first comparison, they must therefore share one of their rarest elements
as well: two similar sets do, whatever order of elements "rarest" goes by.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window, functions as F

from vecloom.llm import text as T
from vecloom.llm.components import components, smallest_reachable
from vecloom.llm.workers import map_arrow
from vecloom.session import ship_package, work_dir

PAIRED = 16
BLOCK = 500
COUNTERS, CHUNK = 1 << 18, 1 << 14
SKETCH_BITS = 2048
MARKS = 1 << 24
CUTS = 8  # under the last cut, signatures of empty cells are kept


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words, A-Z lowered; fewer words count as one run."""
    data = T.lower(data)
    starts, ends, first = T.words(data, offsets)
    hashes = T.mix(T.Hashes(data).of(starts, ends))
    total = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for i, odd in enumerate(T.powers(T.BASE, width + 1)[1:]):
        total += hashes[i: i + len(total)] * odd
    total = T.mix(total)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(total[a: b - width + 1]))
        else:
            out.append(T.mix((hashes[a:b] * T.powers(T.BASE, width + 2)[2: 2 + b - a]).sum(keepdims=True, dtype=np.uint64)) if b > a else hashes[:0])
    return out


def fingerprint(sets: list[np.ndarray]) -> np.ndarray:
    """One hash per set; 0 for an empty one."""
    return np.array([T.mix(T.mix(s).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(s)))[0] if len(s) else 0 for s in sets], np.uint64).view(np.int64)


def band_edges(percent: int, most: int) -> list[int]:
    """Smallest size of each band up to sets of ``most`` elements."""
    edges = [1]
    while edges[-1] <= most:
        edges.append(edges[-1] * 100 // percent + 1)
    return edges


def signatures(elements: np.ndarray, percent: int, edges: list[int]) -> np.ndarray:
    """The signatures of one set, for its own band with the next and for the band before with its own."""
    band = int(np.searchsorted(edges, len(elements), "right")) - 1
    out = []
    for low in (band - 1, band) if band else (band,):
        differing = (100 - percent) * (edges[low + 1] - 1) // percent
        if not differing:
            out.append(T.mix(T.mix(elements).sum(keepdims=True, dtype=np.uint64) + np.uint64(low + 1)))
            continue
        more = differing // 16 + 1
        cells = 3 * (differing // 2 + 1 + more)
        for cut in range(CUTS):
            values = np.sort(T.mix(elements + np.uint64(cut * 0x9E3779B9 + 1)))
            # The upper half of a hash picks the cell, so sorted values come cell by cell.
            ends = np.searchsorted((values >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32), np.arange(cells + 1))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(T.mix(values), dtype=np.uint64)))[ends]
            cell, count = (sums[1:] - sums[:-1]).reshape(-1, 3), np.diff(ends).reshape(-1, 3)
            rest, full = cell.sum(axis=1, keepdims=True, dtype=np.uint64) - cell, count.sum(axis=1, keepdims=True) > count
            place = np.arange(cells, dtype=np.uint64).reshape(-1, 3) + np.uint64((low * CUTS + cut) << 32)
            found = T.mix(rest + T.mix(place))
            out.append(found[full] if cut < CUTS - 1 else found.ravel())
            if (~full).any(axis=1).sum() <= more:
                break
    return np.concatenate(out)


def _fingerprints(docs: DataFrame, width: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            found = [shingles(data, offsets, width) for _, data, offsets in T.slices(batch.column(1))]
            sets = [s for part in found for s in part]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(fingerprint(sets), mask=np.array([not len(s) for s in sets], bool))],
                                             ["doc_id", "n_shingles", "node"])

    return map_arrow(docs.select("doc_id", "text"), run, "doc_id bigint, n_shingles bigint, node bigint")


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    def run(batches):
        seen: set[int] = set()
        edges = band_edges(percent, 1000)
        for batch in batches:
            for _, data, offsets in T.slices(batch.column(0)):
                sets = shingles(data, offsets, width)
                nodes, found = [], []
                for node, elements in zip(fingerprint(sets).tolist(), sets):
                    if node and node not in seen:  # copies within a task send their signatures once
                        seen.add(node)
                        if len(elements) >= edges[-1]:
                            edges = band_edges(percent, 2 * len(elements))
                        nodes.append(node)
                        found.append(signatures(elements, percent, edges))
                if len(seen) > 1_000_000:
                    seen.clear()
                if nodes:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(np.array(nodes), [len(f) for f in found]))], ["sig", "node"])

    return map_arrow(docs.select("text"), run, "sig bigint, node bigint")


def _marked(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``wanted`` (one column), and a few others, picked where they are read.

    Wanted keys are marked in a bitmap of fixed size. A join after this moves little but what it needs.
    """
    mark = F.pmod(F.xxhash64(key), F.lit(MARKS)).alias("mark")
    words = wanted.toDF(key).select(mark).groupBy(F.shiftright("mark", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(mark % 64 AS INT)))").alias("bits")).toArrow()
    marks = np.zeros(MARKS // 64, np.int64)
    marks[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    known = rows.sparkSession.sparkContext.broadcast(marks)

    def run(batches):
        for batch in batches:
            at = batch.column(0).to_numpy()
            yield batch.select(range(1, batch.num_columns)).filter(pa.array((known.value[at >> 6] >> (at & 63) & 1).astype(bool)))

    return map_arrow(rows.select(mark, *rows.columns), run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema))


def _sets(docs: DataFrame, width: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for _, data, offsets in T.slices(batch.column(0)):
                sets = shingles(data, offsets, width)
                yield pa.RecordBatch.from_arrays([pa.array(fingerprint(sets)), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([sketch(s) for s in sets], pa.binary())],
                                                 ["node", "elements", "sketch"])

    return map_arrow(docs.select("text"), run, "node bigint, elements binary, sketch binary")


def sketch(elements: np.ndarray) -> bytes:
    """The size of a set and a bit for each of its elements, some of which share one."""
    bits = np.zeros(SKETCH_BITS, bool)
    bits[(elements >> np.uint64(53)).astype(np.int64)] = True
    return len(elements).to_bytes(8, "little") + np.packbits(bits).tobytes()


def may_be_similar(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which rows of the sketches ``a`` and ``b`` may be similar: a bit that one set lacks is an element that it lacks."""
    size_a, size_b = (np.ascontiguousarray(s[:, :8]).view(np.int64)[:, 0] for s in (a, b))
    a, b = a[:, 8:], b[:, 8:]
    common = np.minimum(size_a - np.bitwise_count(a & ~b).sum(axis=1, dtype=np.int64), size_b - np.bitwise_count(b & ~a).sum(axis=1, dtype=np.int64))
    return 100 * common >= percent * (size_a + size_b - common)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) whose whole sets are similar; sketches of fixed size rule most others out before sets are shuffled."""
    def rule_out(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, 8 + SKETCH_BITS // 8) for i in (2, 3))
            yield batch.select([0, 1]).filter(pa.array(may_be_similar(a, b, percent)))

    first, second = (sets.select(F.col("node").alias(n), F.col("sketch").alias(f"{n}_sketch")) for n in "ab")
    pairs = map_arrow(pairs.join(first, "a").join(second, "b").select("a", "b", "a_sketch", "b_sketch"), rule_out, "a bigint, b bigint").checkpoint()
    sets = _marked(sets.select("node", "elements"), "node", pairs.select(F.explode(F.array("a", "b"))))

    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = np.concatenate((x, y))
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    first, second = (sets.select(F.col("node").alias(n), F.col("elements").alias(f"{n}_set")) for n in "ab")
    joined = pairs.join(first, "a").join(second, "b").select("a", "b", "a_set", "b_set")
    return map_arrow(joined, run, "a bigint, b bigint")


def _rare_elements(sets: DataFrame, percent: int) -> DataFrame:
    """(sig, node): elements of which two similar sets always have one in common.

    These are the rarest of a set, as many as may be missing in a similar one, and one more.
    Elements are counted in a table of fixed size, which some of them share. That changes
    their order, the same for all sets, but no result.
    """
    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for elements in batch.column(0):
                total += np.bincount(_counter(np.frombuffer(elements.as_buffer(), np.uint64)), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNTERS // CHUNK)), pa.array(list(total.reshape(-1, CHUNK).astype(np.float64)), pa.list_(pa.float64()))], ["chunk", "counts"])

    parts = (map_arrow(sets.select("elements"), count, "chunk bigint, counts array<double>").groupBy("chunk")
             .agg(vector_to_array(Summarizer.sum(array_to_vector("counts"))).alias("counts")).toArrow().sort_by("chunk"))
    times = parts.column("counts").combine_chunks().flatten().to_numpy() if len(parts) else np.zeros(COUNTERS)
    known = sets.sparkSession.sparkContext.broadcast(times)

    def pick(batches):
        for batch in batches:
            found = []
            for elements in batch.column(1):
                elements = np.frombuffer(elements.as_buffer(), np.uint64)
                often = known.value[_counter(elements)]
                rarest = np.lexsort((elements, often))[: len(elements) - -(-percent * len(elements) // 100) + 1]
                found.append(elements[rarest[often[rarest] > 1]])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(batch.column(0).to_numpy(), [len(f) for f in found]))], ["sig", "node"])

    return map_arrow(sets.select("node", "elements"), pick, "sig bigint, node bigint")


def _counter(elements: np.ndarray) -> np.ndarray:
    return (elements >> np.uint64(46)).astype(np.int64)


def _similar_in_blocks(member: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all similar sets of different groups among those of large signatures.

    Sets tied by large signatures form a family, which is cut into blocks. A task
    compares two blocks by one matrix product and returns a star for each group of
    linked sets, so pairs are never rows. The members of the family's largest group are
    linked already and meet the others only.
    """
    ship_package(member.sparkSession)
    stars = member.join(member.groupBy("sig").agg(F.min("node").alias("least")), "sig").select(F.col("node").alias("a"), F.col("least").alias("b"))
    tied = components(stars)
    family = tied.unionByName(tied.select(F.col("component").alias("node"), "component").distinct()).join(member.select("node", "group").distinct(), "node")
    sizes = family.groupBy("component", "group").count().groupBy("component").agg(F.max_by("group", "count").alias("largest"), F.max("count").alias("most"), F.sum("count").alias("all"))
    blocks = sizes.select("component", "largest", F.ceil(F.col("most") / BLOCK).cast("int").alias("linked"), F.ceil((F.col("all") - F.col("most")) / BLOCK).cast("int").alias("others"))
    in_largest = F.col("group") == F.col("largest")
    own = F.when(in_largest, F.col("others") + F.pmod(F.xxhash64("node"), F.col("linked"))).otherwise(F.pmod(F.xxhash64("node"), F.col("others"))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("others") - 1 + F.when(in_largest, 0).otherwise(F.col("linked"))))
    dealt = (family.join(blocks, "component").where("others > 0").select("node", "component", own.alias("own"), other.alias("other"))
             .select("node", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("task")))

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        found = [np.frombuffer(e.as_buffer(), np.uint64) for e in table.column("elements")]
        sizes = np.array([len(f) for f in found])
        common = common_elements(found)
        i, j = np.nonzero(np.triu(100 * common >= percent * (sizes[:, None] + sizes[None, :] - common), 1))
        group = smallest_reachable(len(nodes), i, j)
        hit = np.flatnonzero(group != np.arange(len(nodes)))
        return pa.table({"a": nodes[group[hit]], "b": nodes[hit]})

    return dealt.join(sets, "node").select("task", "node", "elements").groupBy("task").applyInArrow(compare, "a bigint, b bigint")


def common_elements(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many elements each two of the sets share."""
    elements, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[shared]
    column = (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.int32)
    for low in range(0, int((times > 1).sum()), columns):
        a, b = np.searchsorted(column, (low, low + columns))
        has = np.zeros((len(sets), columns), np.float32)
        has[row[a:b], column[a:b] - low] = 1
        total += (has @ has.T).astype(np.int32)
    return total


def _parted(member: DataFrame, groups: DataFrame) -> DataFrame:
    """(sig, node, group, size): the members of each signature that are not all in one group."""
    named = member.join(groups, "node", "left").select("sig", "node", F.coalesce("component", "node").alias("group"))
    parted = named.groupBy("sig").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("size")).where("low != high").select("sig", "size")
    return named.join(parted, "sig")


def link_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): texts linked by Jaccard similarity of at least ``percent`` / 100.

    ``component_id`` is the smallest doc_id reachable by links. Null texts and texts
    without words have no shingles and link with nothing; repeated rows and equal
    texts are one node of the search, told apart from others by a 64-bit hash of
    their set. Rows with a null id are grouped like others.

    Members of a signature are compared with the first of it. Where that leaves members in
    different groups, those are told apart by their rarest elements, and the members of each
    such element are compared with the first of it. Pairs that are then still in different groups
    are all compared: as rows for elements of up to ``PAIRED`` members, in blocks for others.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "partenum")
    prints = _fingerprints(docs, width)
    prints.write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")

    by_sig = Window.partitionBy("sig")
    in_order = by_sig.orderBy("node")
    shared = (_signatures(docs, width, percent)
              .select("sig", "node", F.lag("node").over(in_order).alias("before"), F.first("node").over(in_order).alias("least"),
                      F.max("node").over(by_sig).alias("most"))
              .where("least != most AND (before IS NULL OR before != node)"))
    shared.write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    near = shared.where("before IS NOT NULL").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct().persist()

    # Whole sets are built again for candidates only, each from one document.
    ids = near.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(prints.groupBy("node").agg(F.min("doc_id").alias("doc_id")), "node").select("doc_id")
    ids.write.parquet(f"{folder}/ids")
    ids = spark.read.parquet(f"{folder}/ids")
    _sets(_marked(docs.select("doc_id", "text"), "doc_id", ids).join(ids, "doc_id", "left_semi"), width).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    links = _similar(near, sets, percent).checkpoint()
    near.unpersist()
    groups = components(links)
    apart = _parted(shared.select("sig", "node"), groups).select("node").distinct()
    if not apart.isEmpty():
        rare = _rare_elements(sets, percent).join(apart, "node").select("sig", "node")
        rare.write.parquet(f"{folder}/rare")
        rare = spark.read.parquet(f"{folder}/rare")
        stars = _parted(rare, groups).withColumn("a", F.first("node").over(in_order)).withColumn("a_group", F.first("group").over(in_order))
        links = links.unionByName(_similar(stars.where("a_group != group").select("a", F.col("node").alias("b")).distinct(), sets, percent)).checkpoint()
        groups = components(links)

        folded = _parted(rare, groups).checkpoint()
        few = folded.where(F.col("size") <= PAIRED)
        left, right = (few.select("sig", F.col("node").alias(n), F.col("group").alias(f"{n}_group")) for n in "ab")
        across = left.join(right, "sig").where("a < b AND a_group != b_group").select("a", "b").distinct()
        more = _similar(across, sets, percent).unionByName(_similar_in_blocks(folded.where(F.col("size") > PAIRED), sets, percent)).checkpoint()
        if not more.isEmpty():
            groups = components(links.unionByName(more))

    # Groups are named by their smallest node; documents want the smallest doc_id.
    named = prints.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
