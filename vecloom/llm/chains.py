"""Fuzzy passages that texts share, found by chaining common word seeds.

Seeds are runs of five words; of each ten successive ones the smallest hash is
taken. Every seed joins a text with the first text that has it, and with the first
ones that go on alike for more and more words, up to nearly a whole passage. So a
passage is found in its source even if each part of it stands in another text too,
and one in many texts gives a few pairs per text. The matches of a pair that run on without a
shift form segments. Segments are chained in the order of both texts by dynamic
programming with a cost for the words between them; a Fenwick tree over positions
of the earlier text finds the best predecessor. Chains are aligned word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from vecloom.llm import text as T
from vecloom.llm.workers import map_arrow
from vecloom.session import work_dir

SEED_WORDS = 5
SPACING = 10
GAP_COST = 0.1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, A-Z lowered, and each text's offsets in them."""
    data = T.lower(data)
    starts, ends, first = T.words(data, offsets)
    return T.mix(T.Hashes(data).of(starts, ends)), first


def _reaches(least_words: int) -> list[int]:
    """Rising numbers of words from a seed on that are compared as a whole.

    A copy of ``least_words`` words has a seed among its first ``SPACING`` places, so
    the last number of words from there on still lies in the copy.
    """
    last = max(SEED_WORDS, least_words - SPACING + 1)
    return [SEED_WORDS, *(n for n in (2 * SEED_WORDS, 4 * SEED_WORDS) if n < last), *([last] if last > SEED_WORDS else [])]


def _seeds(docs: DataFrame, reaches: list[int]) -> DataFrame:
    """Seeds with their places, the words left in the text from there on, and a hash of each longer reach."""
    names = [f"next{n}" for n in reaches[1:]]

    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, offsets in T.slices(batch.column(1)):
                words, first = word_hashes(data, offsets)
                if len(words) < SEED_WORDS:
                    continue
                seeds = np.zeros(len(words) - SEED_WORDS + 1, np.uint64)
                for i, odd in enumerate(T.powers(T.BASE, SEED_WORDS + 1)[1:]):
                    seeds += words[i: i + len(seeds)] * odd
                seeds = T.mix(seeds)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                # Short texts have fewer seeds than a window; their smallest comes from the window's whole part.
                seeds[text[: len(seeds)] != text[SEED_WORDS - 1:]] = np.uint64(0xFFFFFFFFFFFFFFFF)
                padded = np.concatenate((seeds, np.full(SPACING - 1, 0xFFFFFFFFFFFFFFFF, np.uint64)))
                at = np.unique(T.window_minima(padded, SPACING))
                at = at[at < len(seeds)]
                at = at[seeds[at] != np.uint64(0xFFFFFFFFFFFFFFFF)]
                left = first[text[at] + 1] - at
                reached, onward = np.zeros(len(at), np.uint64), []
                for i, odd in enumerate(T.powers(T.BASE, reaches[-1] + 1)[1:]):
                    # Places after the end of a text count as nothing.
                    reached += np.where(i < left, words[np.minimum(at + i, len(words) - 1)], np.uint64(0)) * odd
                    if i + 1 in reaches[1:]:
                        onward.append(pa.array((T.mix(reached) >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                yield pa.RecordBatch.from_arrays([pa.array(seeds[at].view(np.int64)), pa.array(ids[row + text[at]]), pa.array((at - first[text[at]]).astype(np.int32)),
                                                  pa.array(np.minimum(left, reaches[-1]).astype(np.int32)), *onward], ["seed", "doc_id", "at", "left", *names])

    return map_arrow(docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text"), run, ", ".join(["seed bigint, doc_id bigint, at int, left int", *(f"{n} int" for n in names)]))


def _matches(seeds: DataFrame, reaches: list[int]) -> DataFrame:
    """(doc_id, source_id, at, source_at, size): each seed with the first text that has it, and the first for each longer reach."""
    keys = ["seed", *(f"next{n}" for n in reaches[1:])]
    # One sort by all keys serves every window.
    met = seeds.repartition("seed")
    for i in range(len(keys), 0, -1):
        met = met.withColumn(f"first{i}", F.min(F.struct("doc_id", "at")).over(Window.partitionBy(*keys[:i])))
    found = []
    for i, n in enumerate(reaches, 1):
        here = F.col(f"first{i}")
        new = here["doc_id"] != F.col("doc_id")
        if i < len(reaches):
            new &= here != F.col(f"first{i + 1}")
        found.append(F.when(new, F.struct(here["doc_id"].alias("source_id"), F.col("at"), here["at"].alias("source_at"), F.least("left", F.lit(n)).alias("size"))))
    return met.select("doc_id", F.explode(F.array_compact(F.array(*found))).alias("m")).select("doc_id", "m.*")


def segments(x: np.ndarray, y: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts in both texts and length of runs of matches without a shift and at most a window apart."""
    order = np.lexsort((x, y - x))
    x, y, size = x[order], y[order], size[order]
    # Ends so far on the same diagonal: a long match can reach over later ones.
    shift = np.concatenate(([0], np.cumsum(np.diff(y - x) != 0)))
    far = int((x + size).max()) + 1
    ends = np.maximum.accumulate(x + size + shift * far) - shift * far
    new = np.ones(len(x) + 1, bool)
    new[1:-1] = (np.diff(shift) != 0) | (x[1:] - ends[:-1] > SPACING)
    edge = np.flatnonzero(new)
    return x[edge[:-1]], y[edge[:-1]], ends[edge[1:] - 1] - x[edge[:-1]]


def chain(x: np.ndarray, y: np.ndarray, size: np.ndarray) -> list[list[int]]:
    """Chains of segments that rise in both texts, best first; each segment is in one chain.

    A chain scores the words of its segments less ``GAP_COST`` for each word between
    them in either text. That cost splits into a part of each end, so the best
    predecessor of a segment is a maximum over all that end before it.
    """
    n = len(x)
    if n == 1:
        return [[0]]
    ends = np.unique(y + size)
    slot_of_end = (np.searchsorted(ends, y + size) + 1).tolist()
    slot_of_start = np.searchsorted(ends, y, "right").tolist()
    best: list[tuple[float, int]] = [(0.0, -1)] * (len(ends) + 1)
    score, before = [0.0] * n, [-1] * n
    xs, ys, sizes = x.tolist(), y.tolist(), size.tolist()
    # Starts and ends in order of the later text; a segment counts from its end on.
    events = sorted([(xs[i], 1, i) for i in range(n)] + [(xs[i] + sizes[i], 0, i) for i in range(n)])
    for _, starts, i in events:
        if starts:
            top, slot = (0.0, -1), slot_of_start[i]
            while slot:
                top = max(top, best[slot])
                slot &= slot - 1
            gain = top[0] - GAP_COST * (xs[i] + ys[i])
            score[i] = sizes[i] + max(0.0, gain if top[1] >= 0 else 0.0)
            before[i] = top[1] if top[1] >= 0 and gain > 0 else -1
        else:
            value, slot = (score[i] + GAP_COST * (xs[i] + ys[i] + 2 * sizes[i]), i), slot_of_end[i]
            while slot < len(best):
                best[slot] = max(best[slot], value)
                slot += slot & -slot
    used, chains = [False] * n, []
    for i in sorted(range(n), key=lambda i: -score[i]):
        path = []
        while i >= 0 and not used[i]:
            used[i] = True
            path.append(i)
            i = before[i]
        if path:
            chains.append(path[::-1])
    return chains


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Words in common order in two short stretches, at least those at equal places."""
    if len(a) == len(b):
        return int((a == b).sum())
    if len(a) * len(b) == 0:
        return 0
    row = np.zeros(len(b) + 1, np.int64)
    for word in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == word)))
    return int(row[-1])


def growth(same: np.ndarray, percent: int) -> tuple[int, int]:
    """Words by which an end grows, over changed ones while ``percent`` agree, and how many of them agree."""
    agree = np.cumsum(same)
    good = np.flatnonzero(same & (100 * agree >= percent * np.arange(1, len(same) + 1)))
    return (int(good[-1]) + 1, int(agree[good[-1]])) if len(good) else (0, 0)


def align(a: np.ndarray, b: np.ndarray, x: list[int], y: list[int], size: list[int], least_words: int = 50, percent: int = 80) -> tuple[int, int, int, int, int]:
    """Extent in both texts and number of agreeing words of a chain, after it has grown at both ends.

    A chain that is too short, but has enough agreeing words for a passage of
    ``least_words``, takes the words next to it.
    """
    start, source = x[0], y[0]
    back = min(start, source)
    grown, agree = growth(a[start - back: start][::-1] == b[source - back: source][::-1], percent)
    start, source = start - grown, source - grown
    at, source_at = x[0], y[0]
    for i, j, n in zip(x, y, size):
        agree += agreeing(a[at:i], b[source_at:j]) + int((a[i: i + n] == b[j: j + n]).sum())
        at, source_at = i + n, j + n
    rest = min(len(a) - at, len(b) - source_at)
    grown, more = growth(a[at: at + rest] == b[source_at: source_at + rest], percent)
    end, source_end, agree = at + grown, source_at + grown, agree + more
    missing = least_words - (end - start)
    if 0 < missing <= len(a) - (end - start) and 100 * agree >= percent * least_words:
        after = min(missing, len(a) - end)
        start, end = start - (missing - after), end + after
        source, source_end = max(0, source - (missing - after)), min(len(b), source_end + after)
    return start, end, source, source_end, agree


def passages(a: np.ndarray, b: np.ndarray, x: list[int], y: list[int], size: list[int], least_words: int, percent: int):
    """Aligned passages of a chain that are long and alike enough; one that is not is tried again in two parts, cut at its widest gap."""
    found = align(a, b, x, y, size, least_words, percent)
    start, end, source, source_end, agree = found
    if end - start >= least_words and 100 * agree >= percent * max(end - start, source_end - source):
        yield found
    elif len(x) > 1:
        cut = 1 + max(range(len(x) - 1), key=lambda i: max(x[i + 1] - x[i] - size[i], y[i + 1] - y[i] - size[i]))
        yield from passages(a, b, x[:cut], y[:cut], size[:cut], least_words, percent)
        yield from passages(a, b, x[cut:], y[cut:], size[cut:], least_words, percent)


def shared_passages(docs: DataFrame, least_words: int = 50, percent: int = 80) -> DataFrame:
    """Passages of at least ``least_words`` words that stand, much alike, in an earlier text.

    Returns (doc_id, start, end, source_id, source_start, source_end, similarity):
    word positions in both texts, of which ``source_id`` is the smaller id, and agreeing
    words over the longer extent, at least ``percent`` / 100. A text can share passages
    with several others, each the first that has some part of it. With the default
    settings, an exact copy of ``least_words`` words is always found in some earlier text. Null texts, texts
    without an id and texts under five words share nothing; rows that repeat an id
    are compared each.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "chains")
    reaches = _reaches(least_words)
    matches = _matches(_seeds(docs, reaches), reaches).groupBy("doc_id", "source_id").agg(F.collect_list(F.struct("at", "source_at", "size")).alias("matches"))
    matches = matches.where(f"size(matches) > 1 OR matches[0].size > {SEED_WORDS}")

    def link(batches):
        for batch in batches:
            kept, found = [], []
            for i, m in enumerate(batch.column(2)):
                x, y, size = segments(*(m.values.field(f).to_numpy().astype(np.int64) for f in ("at", "source_at", "size")))
                for path in chain(x, y, size):
                    # A passage of this length has matches over a good part of it.
                    if x[path[-1]] + size[path[-1]] - x[path[0]] + 4 * SPACING >= least_words:
                        kept.append(i)
                        found.append({"x": x[path].tolist(), "y": y[path].tolist(), "size": size[path].tolist()})
            rows = pa.array(kept, pa.int64())
            kind = pa.struct([(f, pa.list_(pa.int32())) for f in ("x", "y", "size")])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(found, kind)], ["doc_id", "source_id", "chain"])

    map_arrow(matches, link, "doc_id bigint, source_id bigint, chain struct<x:array<int>,y:array<int>,size:array<int>>").write.parquet(f"{folder}/chains")
    chains = spark.read.parquet(f"{folder}/chains")

    texts = docs.select("doc_id", "text")
    needed = chains.select(F.explode(F.array("doc_id", "source_id")).alias("doc_id")).distinct()

    def hashed(batches):
        for batch in batches:
            for row, data, offsets in T.slices(batch.column(1)):
                words, first = word_hashes(data, offsets)
                small = (words >> np.uint64(32)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(first) - 1), pa.array([small[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())], ["doc_id", "words"])

    words = map_arrow(texts.join(needed, "doc_id", "left_semi"), hashed, "doc_id bigint, words binary")
    per_pair = chains.groupBy("doc_id", "source_id").agg(F.collect_list("chain").alias("chains"))
    both = per_pair.join(words, "doc_id").join(words.select(F.col("doc_id").alias("source_id"), F.col("words").alias("source_words")), "source_id")

    def measure(batches):
        for batch in batches:
            out = []
            for doc, source, chains, a, b in zip(*(c.to_pylist() for c in batch.columns)):
                a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
                for c in chains:
                    for start, end, source_start, source_end, agree in passages(a, b, c["x"], c["y"], c["size"], least_words, percent):
                        out.append((doc, start, end, source, source_start, source_end, agree / max(end - start, source_end - source_start)))
            names = ["doc_id", "start", "end", "source_id", "source_start", "source_end", "similarity"]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 7, kinds)], names)

    return map_arrow(both.select("doc_id", "source_id", "chains", "words", "source_words"), measure,
                     "doc_id bigint, start int, end int, source_id bigint, source_start int, source_end int, similarity double")
