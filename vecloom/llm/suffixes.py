"""Removal of byte strings that occur earlier in the corpus, by a distributed suffix sort.

Every window of ``LENGTH`` bytes has one seed, its smallest hash of ``SEED`` bytes,
which depends on the window's bytes alone. Successive windows with one seed form a
region. Equal windows have equal seeds at equal places, so:

1. Regions are shuffled by their seed. A region that occurs earlier as a whole is
   repeated; a seed that occurs in one region only cannot repeat anything.
2. What is left are regions that share a seed but differ around it. Tasks sort their
   suffixes from the seed on and exchange the sorted runs front-coded, that is,
   without the prefix shared with the suffix before.
3. Runs are merged by a loser tree that knows each suffix's common prefix with the
   last one put out, so no byte of a known prefix is compared again. The merged
   order and its common prefixes are a suffix array of the seeds; windows are equal
   if they agree in it to the right of the seed and in the bytes to the left.
4. A seed with many regions would make one merge too large for a task. The windows of
   its regions are hashed instead, and an aggregate over all tasks keeps the earliest
   place of each hash; every other place is repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from vecloom.llm import text as T
from vecloom.llm.workers import map_arrow
from vecloom.session import work_dir

LENGTH = 100
SEED = 24
_RUN_ROWS = 100_000
#: Regions of one seed above which their windows are compared by hash instead of in one merge.
HOT_ROWS = 10_000


def regions(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of each region: text, seed hash, region hash, and the positions in the text of its seed, first and last window."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 6
    hashes = T.Hashes(data)
    at = np.arange(len(data) - SEED + 1)
    seeds = T.mix(hashes.of(at, at + SEED))
    place = T.window_minima(seeds, LENGTH - SEED + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(place)]
    whole = at[: len(place)] + LENGTH <= offsets[1:][text]
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new & whole)
    ends = np.append(np.flatnonzero(new)[1:], len(place)) - 1  # the last window before the next region
    last = np.minimum(ends[np.searchsorted(np.flatnonzero(new), first)], offsets[1:][text[first]] - LENGTH)
    text, place = text[first], place[first]
    body = T.mix(hashes.of(first, last + LENGTH) + (last - first).astype(np.uint64) * np.uint64(T.BASE) + (place - first).astype(np.uint64))
    base = offsets[:-1][text]
    return text, seeds[place], body, place - base, first - base, last - base


def _regions(docs: DataFrame) -> DataFrame:
    """One row per region; a text that its task has seen under a smaller id is one row without a region hash."""
    def run(batches):
        seen: dict[tuple[int, int], int] = {}
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, offsets in T.slices(batch.column(1)):
                found = regions(data, offsets)
                whole = T.mix(T.Hashes(data).of(offsets[:-1], offsets[1:])).tolist()
                copy = np.zeros(len(whole), bool)
                for i, (key, size) in enumerate(zip(whole, np.diff(offsets).tolist())):
                    doc = int(ids[row + i])
                    copy[i] = size >= LENGTH and seen.get((key, size), doc) < doc
                    if not copy[i]:
                        seen[key, size] = doc
                if len(seen) > 1_000_000:
                    seen.clear()
                fresh = ~copy[found[0]]
                text, seed, body, place, first, last = (f[fresh] for f in found)
                copies = np.flatnonzero(copy)
                docs_of = ids[row + np.concatenate((text, copies))]
                zero = np.zeros(len(copies), np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate((seed.view(np.int64), T.mix(ids[row + copies].view(np.uint64)).view(np.int64)))),
                    pa.array(np.concatenate((body.view(np.int64), zero)), mask=np.arange(len(docs_of)) >= len(text)),
                    pa.array(docs_of),
                    *(pa.array(np.concatenate(c).astype(np.int32)) for c in ((place, zero), (first, zero), (last, np.diff(offsets)[copies] - LENGTH)))],
                    ["seed", "region", "doc_id", "place", "first", "last"])

    return map_arrow(docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text"), run,
                     "seed bigint, region bigint, doc_id bigint, place int, first int, last int")


def front_code(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Common prefix of each sorted suffix with the one before, and its other bytes."""
    shared, rest, before = [], [], b""
    for s in suffixes:
        n = common_prefix(before, s, 0)
        shared.append(n)
        rest.append(s[n:])
        before = s
    return shared, rest


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are known to agree."""
    most = min(len(a), len(b))
    while known < most and a[known: known + 16] == b[known: known + 16]:
        known = min(known + 16, most)
    while known < most and a[known] == b[known]:
        known += 1
    return known


def merge_runs(runs: list[tuple[list[int], list[bytes]]]):
    """Merge front-coded sorted runs: yields (run, row, common prefix with the suffix put out before).

    Inner nodes of the loser tree hold the run that lost there and its common prefix
    with the winner. A longer common prefix with the last output means a smaller
    suffix; only equal ones need a comparison, from that byte on.
    """
    k = 1 << max(0, len(runs) - 1).bit_length()
    row = [-1] * k
    now: list[bytes | None] = [b""] * k

    def advance(run: int) -> int:
        row[run] += 1
        if run >= len(runs) or row[run] >= len(runs[run][0]):
            now[run] = None
            return -1
        shared = runs[run][0][row[run]]
        now[run] = now[run][:shared] + runs[run][1][row[run]]
        return shared

    def play(a: int, pa_: int, b: int, pb: int) -> tuple[int, int, int, int]:
        """Winner and its prefix, loser and its prefix."""
        if pa_ != pb:
            return (a, pa_, b, pb) if pa_ > pb else (b, pb, a, pa_)
        if pa_ < 0:
            return a, pa_, b, pb
        x, y = now[a], now[b]
        n = common_prefix(x, y, pa_)
        return (a, pa_, b, n) if n == len(x) or n < len(y) and x[n] < y[n] else (b, pb, a, n)

    lost = [(0, -1)] * k

    def build(node: int) -> tuple[int, int]:
        if node >= k:
            return node - k, advance(node - k)
        winner, prefix, *loser = play(*build(2 * node), *build(2 * node + 1))
        lost[node] = tuple(loser)
        return winner, prefix

    run, prefix = build(1)
    while prefix >= 0:
        yield run, row[run], prefix
        prefix = advance(run)
        node = (run + k) // 2
        while node:
            other, known = lost[node]
            if known > prefix:
                lost[node], run, prefix = (run, prefix), other, known
            elif known == prefix and known >= 0:
                run, prefix, *loser = play(run, prefix, other, known)
                lost[node] = tuple(loser)
            node //= 2


def repeated_windows(prefix: np.ndarray, left: list[bytes], doc: np.ndarray, place: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and window positions that occur earlier, for seeds in suffix order with common prefixes ``prefix``."""
    order = np.lexsort((place, doc))
    widest = LENGTH - SEED
    before = np.zeros((len(left), widest + 1), np.uint8)
    for i, l in enumerate(left):
        before[i, 1: len(l) + 1] = np.frombuffer(l, np.uint8)[::-1]
    hashed = np.zeros(len(left), np.uint64)
    rows, starts = [], []
    for reach in range(widest + 1):  # bytes of the window to the left of the seed
        if reach:
            hashed = hashed * np.uint64(T.BASE) + before[:, reach] + np.uint64(1)
        here = (place - reach >= first) & (place - reach <= last)
        same = np.cumsum(prefix < LENGTH - reach).astype(np.uint64)
        use = order[here[order]]
        if len(use) > 1:
            keys = T.mix(hashed[use] + T.mix(same[use]))
            earliest = np.zeros(len(use), bool)
            earliest[np.unique(keys, return_index=True)[1]] = True
            rows.append(use[~earliest])
            starts.append(place[use[~earliest]] - reach)
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(rows), np.concatenate(starts)


def _runs(texts: DataFrame, parts: int) -> DataFrame:
    """Front-coded sorted runs of the suffixes of all regions listed per text, dealt by seed."""
    names = ["part", "doc_id", "place", "first", "last", "left", "shared", "rest"]

    def pack(rows: list[tuple]):
        rows.sort()
        out, at = [], 0
        while at < len(rows):
            to = at
            while to < len(rows) and rows[to][0] == rows[at][0]:
                to += 1
            part, suffix, doc, place, first, last, left = zip(*rows[at:to])
            out.append((part[0], doc, place, first, last, left, *front_code(suffix)))
            at = to
        columns = list(zip(*out))
        kinds = [pa.int32(), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 3, pa.list_(pa.binary()), pa.list_(pa.int32()), pa.list_(pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def run(batches):
        rows: list[tuple] = []
        for batch in batches:
            for doc, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = text.as_buffer().to_pybytes()
                for r in found:
                    place, first, last = r["place"], r["first"], r["last"]
                    rows.append((r["seed"] % parts, data[place: last + LENGTH], doc, place, first, last, data[first:place]))
                if len(rows) >= _RUN_ROWS:
                    yield pack(rows)
                    rows = []
        if rows:
            yield pack(rows)

    return map_arrow(texts, run, "part int, doc_id array<bigint>, place array<int>, first array<int>, last array<int>, left array<binary>, shared array<int>, rest array<binary>")


def _merged(runs: DataFrame) -> DataFrame:
    """(doc_id, first, last): windows of the runs' regions that occur earlier."""
    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        row_of = np.cumsum([0, *(len(x) for x in table.column("doc_id"))])
        merged = list(merge_runs(list(zip(table.column("shared").to_pylist(), table.column("rest").to_pylist()))))
        order = np.array([row_of[run] + row for run, row, _ in merged], np.int64)
        flat = {c: table.column(c).combine_chunks().flatten() for c in ("doc_id", "place", "first", "last", "left")}
        left = flat.pop("left").take(pa.array(order)).to_pylist()
        doc, place, first, last = (v.to_numpy()[order].astype(np.int64) for v in flat.values())
        rows, starts = repeated_windows(np.array([p for *_, p in merged]), left, doc, place, first, last)
        by = np.lexsort((starts, doc[rows]))
        doc, starts = doc[rows][by], starts[by]
        new = np.ones(len(doc) + 1, bool)
        new[1:-1] = (doc[1:] != doc[:-1]) | (starts[1:] > starts[:-1] + 1)
        edge = np.flatnonzero(new)
        return pa.table({"doc_id": doc[edge[:-1]], "first": starts[edge[:-1]].astype(np.int32), "last": starts[edge[1:] - 1].astype(np.int32)})

    return runs.groupBy("part").applyInArrow(merge, "doc_id bigint, first int, last int")


def _later_windows(texts: DataFrame) -> DataFrame:
    """(doc_id, first, last): windows of the regions listed per text that occur earlier in such a region."""
    def hashed(batches):
        for batch in batches:
            for doc, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                # A text that repeats an id can be shorter than the one that the regions are from.
                at = np.unique(np.concatenate([np.arange(r["first"], min(r["last"], len(data) - LENGTH) + 1) for r in found]))
                for part in np.split(at, range(_RUN_ROWS, len(at), _RUN_ROWS)):
                    if len(part):
                        low = int(part[0])
                        keys = T.mix(T.Hashes(data[low: int(part[-1]) + LENGTH]).of(part - low, part - low + LENGTH))
                        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.full(len(part), doc)), pa.array(part.astype(np.int32))], ["window", "doc_id", "at"])

    earliest = map_arrow(texts, hashed, "window bigint, doc_id bigint, at int").groupBy("window").agg(F.min(F.struct("doc_id", "at")).alias("place"))
    fresh = earliest.groupBy("place.doc_id").agg(F.collect_list("place.at").alias("fresh"))

    def rest(batches):
        for batch in batches:
            docs, firsts, lasts = [], [], []
            for doc, found, fresh in zip(*(c.to_pylist() for c in batch.columns)):
                at = np.unique(np.concatenate([np.arange(r["first"], r["last"] + 1) for r in found]))
                at = np.setdiff1d(at, np.array(fresh or [], np.int64), assume_unique=True)
                edge = np.flatnonzero(np.diff(at, prepend=-2, append=at[-1:] + 2 if len(at) else []) > 1)
                docs += [doc] * (len(edge) - 1)
                firsts += at[edge[:-1]].tolist()
                lasts += at[edge[1:] - 1].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(firsts, pa.int32()), pa.array(lasts, pa.int32())], ["doc_id", "first", "last"])

    regions_of = texts.select("doc_id", "regions").dropDuplicates(["doc_id"])
    return map_arrow(regions_of.join(fresh, "doc_id", "left").select("doc_id", "regions", "fresh"), rest, "doc_id bigint, first int, last int")


def remove_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """``docs`` with ``kept``, ``n_removed`` and ``n_spans``: the text without bytes that occur earlier.

    ``kept`` is binary; with ``as_text`` it is a string, without characters that lost
    some of their bytes.

    A byte goes if a string of ``LENGTH`` bytes that covers it starts earlier too, in
    a document of smaller ``doc_id`` or before in the same text. Strings are judged on
    the input. Null texts count as empty and texts shorter than ``LENGTH`` stay. Rows
    without an id stay whole and repeat nothing; rows that repeat an id share the
    removals of that id, as far as their text reaches.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "suffixes")
    by_seed = Window.partitionBy("seed")
    ordered = by_seed.orderBy("region", "doc_id", "first")
    judged = _regions(docs).select("*", (F.isnull("region") | F.coalesce(F.lag("region").over(ordered) == F.col("region"), F.lit(False))).alias("again"),
                                   (F.min("region").over(by_seed) != F.max("region").over(by_seed)).alias("mixed"),
                                   (F.count("*").over(by_seed) > HOT_ROWS).alias("hot"))
    (judged.where("again OR mixed").select("doc_id", "first", "last", "hot", *(F.when(~F.col("again"), F.col(c)).alias(c) for c in ("seed", "place")))
     .write.parquet(f"{folder}/regions"))
    found = spark.read.parquet(f"{folder}/regions")

    is_open = found.where("seed IS NOT NULL")
    parts = max(1, is_open.where("NOT hot").count() // 30_000)

    def listed(regions: DataFrame) -> DataFrame:
        per_text = regions.groupBy("doc_id").agg(F.collect_list(F.struct("seed", "place", "first", "last")).alias("regions"))
        return docs.select("doc_id", "text").join(per_text, "doc_id")

    _merged(_runs(listed(is_open.where("NOT hot")), parts)).write.parquet(f"{folder}/merged")
    windows = found.where("seed IS NULL").select("doc_id", "first", "last").unionByName(spark.read.parquet(f"{folder}/merged"))
    if not is_open.where("hot").isEmpty():
        _later_windows(listed(is_open.where("hot"))).write.parquet(f"{folder}/hot")
        windows = windows.unionByName(spark.read.parquet(f"{folder}/hot"))
    spans = windows.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("_spans"))

    rest = [c for c in docs.columns if c not in ("kept", "n_removed", "n_spans", "_spans")]
    joined = docs.select(*rest).join(spans, "doc_id", "left").select(*rest, "_spans")
    text = rest.index("text")

    def cut(batches):
        for batch in batches:
            kept, removed, runs = [], [], []
            for value, found in zip(batch.column(text), batch.column(len(rest))):
                data = value.as_buffer().to_pybytes() if value.is_valid else b""
                gone = total = count = 0
                parts = []
                for first, last in sorted((s["first"], min(s["last"] + LENGTH, len(data))) for s in found.as_py() or ()):
                    if first > gone or not count:
                        parts.append(data[gone:first])
                        count += 1
                        gone = first
                    total += max(0, last - gone)
                    gone = max(gone, last)
                left = b"".join([*parts, data[gone:]])
                kept.append(left.decode(errors="ignore") if as_text else left)
                removed.append(total)
                runs.append(count)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                                             [*rest, "kept", "n_removed", "n_spans"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema.fields[:-1])
    return map_arrow(joined, cut, f"{schema}, kept {'string' if as_text else 'binary'}, n_removed bigint, n_spans bigint")
