"""Ranked lexical search: the best documents for each query, by the Best Position Algorithm.

A document's score is the sum of its impacts over the query's terms. A first pass over the
corpus counts the documents of each query term and the lengths of all documents. In the
second, each task cuts its documents into blocks and lists every query term's postings of
a block by falling impact. A query reads its lists from the top. Each document met is looked
up in all of them, which also reveals its positions there. A list's best position is the end
of the run of seen positions from its top, so a document not met yet has at most the
impacts at these positions. The search stops once their sum lies strictly below the score of
the kth document: one with an equal score and a smaller id might still come.

Postings never leave their task. Only each task's best ``k`` documents a query are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from vecloom.llm import text as T
from vecloom.llm.workers import map_arrow

BLOCK_POSTINGS = 3_000_000
QUERIES_MB = 64
FIRST_DEPTH = 32
_NO_ID = np.iinfo(np.int64).max

_TERM = np.zeros(256, bool)
_TERM[128:] = True
for _a, _b in ((48, 58), (65, 91), (97, 123)):
    _TERM[_a:_b] = True


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, runs of letters, digits and non-ASCII characters with A-Z lowered, and each text's offsets among them."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = _TERM[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | edge[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | edge[1:])) + 1
    return T.mix(T.Hashes(T.lower(data)).of(starts, ends)), np.searchsorted(starts, offsets)


class Postings:
    """(term, document, occurrences) of the known terms in a run of texts, ordered by document and term."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, known: np.ndarray):
        hashes, first = terms(data, offsets)
        self.lengths = np.diff(first)
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1) if len(known) else np.zeros(len(hashes), np.int64)
        hit = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
        doc = np.repeat(np.arange(len(self.lengths)), self.lengths)[hit]
        pair, self.times = np.unique(doc * max(1, len(known)) + place[hit], return_counts=True)
        self.doc, self.term = np.divmod(pair, max(1, len(known)))


def _statistics(docs: DataFrame, known) -> DataFrame:
    """(term, n): how many documents hold each term; -1 counts documents with any term, -2 all terms' occurrences."""
    def run(batches):
        held, seen, length = np.zeros(len(known.value), np.int64), 0, 0
        for batch in batches:
            for _, data, offsets in T.slices(batch.column(0)):
                found = Postings(data, offsets, known.value)
                held += np.bincount(found.term, minlength=len(held))
                seen, length = seen + int((found.lengths > 0).sum()), length + int(found.lengths.sum())
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, [-1, -2])), pa.array(np.append(held[some], [seen, length]))], ["term", "n"])

    return map_arrow(docs.select("text"), run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


def impacts(times: np.ndarray, lengths: np.ndarray, weight: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What each posting adds to its document's score, in whole numbers."""
    m = 100 - 90 + 90 * lengths * documents // max(1, total)
    return weight * (1_000_000_000 * times // (1000 * times + 8 * m))


class Lists:
    """The postings of one block by term, each list by falling impact, with access by document."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, count: int):
        order = np.lexsort((doc, -impact, term))
        self.doc, self.impact = doc[order], impact[order]
        self.ends = np.searchsorted(term[order], np.arange(count + 1))
        by_doc = np.lexsort((self.doc, term[order]))
        self.sorted_doc, self.position = self.doc[by_doc], by_doc

    def best(self, query: np.ndarray, ids: np.ndarray, k: int, top: list[tuple[int, int]], depth: int) -> list[tuple[int, int]]:
        """The ``k`` best of ``top`` and this block as (-score, id), by the Best Position Algorithm; ``depth`` places are read first."""
        spans = [(self.ends[t], self.ends[t + 1]) for t in query if self.ends[t] < self.ends[t + 1]]
        seen = [np.zeros(b - a, bool) for a, b in spans]
        best = [0] * len(spans)  # the first unseen place of each list
        met = np.zeros(len(ids), bool)
        low = 0
        while spans:
            new = np.unique(np.concatenate([self.doc[a + low: min(b, a + depth)] for a, b in spans]))
            new = new[~met[new]]
            met[new] = True
            scores = np.zeros(len(new), np.int64)
            for (a, b), marks in zip(spans, seen):  # direct access to every list
                at = a + np.searchsorted(self.sorted_doc[a:b], new)
                at[at == b] = a
                hit = self.sorted_doc[at] == new
                place = self.position[at[hit]]
                scores[hit] += self.impact[place]
                marks[place - a] = True
            top = _merged(top, scores, ids[new], k)
            bound = 0
            for i, ((a, b), marks) in enumerate(zip(spans, seen)):
                rest = marks[best[i]:]
                best[i] += int(rest.argmin()) if not rest.all() else len(rest)
                # At the best position itself; nothing is left to come from a list read to its end.
                bound += int(self.impact[a + max(0, best[i] - 1)]) if best[i] < b - a else 0
            if bound == 0 or (len(top) == k and bound < -top[-1][0]) or all(depth >= b - a for a, b in spans):
                break
            low, depth = depth, 2 * depth
        return top


def _merged(top: list[tuple[int, int]], scores: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int]]:
    some = np.flatnonzero(scores >= max(1, -top[-1][0] if len(top) == k else 1))
    if len(some) > k:
        some = some[np.lexsort((ids[some], -scores[some]))[:k]]
    return sorted(top + list(zip((-scores[some]).tolist(), ids[some].tolist())))[:k]


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text).

    Only documents that share a term with the query are ranked; equal scores go by
    ascending doc_id. Null, empty and termless texts match nothing and do not count as
    documents. Repeated rows of ``docs`` are ranked one by one; a null doc_id comes after
    all others. Repeated or null ids of queries are separate queries with that id. Other
    columns are ignored, and empty tables give an empty result.

    The queries are held by every task, so their texts may take ``QUERIES_MB`` at most;
    larger sets are an error and can be searched in parts.
    """
    spark = docs.sparkSession
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > QUERIES_MB << 20:
        raise ValueError(f"the texts of all queries take {size >> 20} MB; search at most {QUERIES_MB} MB at once")
    asked = queries.select("item_id", "text").toArrow()
    hashes = [np.unique(h) for _, data, offsets in T.slices(asked.column("text")) for hs, first in [terms(data, offsets)] for h in np.split(hs, first[1:-1])]
    vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    known = spark.sparkContext.broadcast(vocabulary)
    wanted = spark.sparkContext.broadcast([np.searchsorted(vocabulary, h) for h in hashes])

    counts = {r.term: r.n for r in _statistics(docs, known).collect()}  # one row a term of the queries
    documents, total = counts.pop(-1, 0), counts.pop(-2, 0)
    held = np.zeros(len(vocabulary), np.int64)
    held[list(counts)] = list(counts.values())
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)

    block, depth = BLOCK_POSTINGS, FIRST_DEPTH

    def run(batches):
        tops: list[list[tuple[int, int]]] = [[] for _ in wanted.value]
        for ids, term, doc, impact in _blocks(batches, known.value, weight, documents, total, block):
            lists = Lists(term, doc, impact, len(known.value))
            for i, query in enumerate(wanted.value):
                tops[i] = lists.best(query, ids, k, tops[i], depth)
        rows = [(i, None if d == _NO_ID else d, -s) for i, top in enumerate(tops) for s, d in top]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["item", "doc_id", "score"])

    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = map_arrow(docs.select("doc_id", "text"), run, "item bigint, doc_id bigint, score bigint").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = spark.createDataFrame(pa.table({"item": pa.array(range(len(asked)), pa.int64()), "item_id": asked.column("item_id")}))
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def _blocks(batches: Iterator[pa.RecordBatch], known: np.ndarray, weight: np.ndarray, documents: int, total: int, block: int) -> Iterator[tuple]:
    """Blocks of whole documents with about ``block`` postings: (ids, term, document, impact)."""
    parts, postings, docs = [], 0, 0
    for batch in batches:
        ids = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        for at, data, offsets in T.slices(batch.column(1)):
            found = Postings(data, offsets, known)
            impact = impacts(found.times, found.lengths[found.doc], weight[found.term], documents, total)
            parts.append((ids[at: at + len(found.lengths)], found.term, found.doc + docs, impact))
            postings, docs = postings + len(impact), docs + len(found.lengths)
            if postings >= block:
                yield tuple(map(np.concatenate, zip(*parts)))
                parts, postings, docs = [], 0, 0
    if parts:
        yield tuple(map(np.concatenate, zip(*parts)))
