"""Ranked search against plain scoring of all documents, on small made-up texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from vecloom.llm import ranking

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
random = np.random.default_rng(8)


def split(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scored(docs, items, k):
    bags = [(d, Counter(split(t))) for d, t in docs]
    n = sum(1 for _, b in bags if b)
    total = sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = set()
    for item, text in items:
        found = []
        for d, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in set(split(text)) if t in bag)
            if score > 0:
                found.append((-score, d))
        out |= {(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(found)[:k])}
    return out


@pytest.mark.parametrize(("block", "depth"), [(ranking.BLOCK_POSTINGS, ranking.FIRST_DEPTH), (300, 1)])
def test_ranks_match_plain_scoring(spark, monkeypatch, block, depth):
    words = [f"w{i}" for i in range(60)] + ["Émile", "naïve", "ß", "A1"]
    weights = 1 / np.arange(1, 65)
    prose = lambda n: random.choice([" ", "-", "\n", "__"]).join(random.choice(words, n, p=weights / weights.sum()))
    docs = [(i, prose(int(random.integers(1, 60)))) for i in range(300)]
    docs += [(300 + i, docs[i][1]) for i in range(40)] + [(400, None), (401, ""), (402, "...")]  # copies tie
    items = [(i, prose(12)) for i in range(15)] + [(15, None), (16, "unheard of"), (17, "w0")]
    monkeypatch.setattr(ranking, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(ranking, "FIRST_DEPTH", depth)
    # Extra columns with names that the search uses itself.
    d = spark.createDataFrame([(*r, 7) for r in docs], "doc_id long, text string, score int").repartition(3)
    q = spark.createDataFrame([(*r, 7) for r in items], "item_id long, text string, rank int")
    got = ranking.search(d, q).collect()
    assert {tuple(r) for r in got} == scored(docs, items, 10) and len(got) == len(set(got))


def test_lists_stop_before_their_end():
    n = 50_000
    doc, impact = np.tile(np.arange(n), 2), np.concatenate([np.arange(n)[::-1], np.arange(n)[::-1]]) + 1
    lists = ranking.Lists(np.repeat([0, 1], n), doc, impact, 2)
    reads = []
    lists.position = type("Counted", (), {"__getitem__": lambda _, at: reads.append(len(at)) or positions[at]})()
    positions = np.lexsort((lists.doc, np.repeat([0, 1], n)))
    top = lists.best(np.array([0, 1]), np.arange(n), 10, [], 32)
    assert top == [(-2 * (n - i), i) for i in range(10)] and sum(reads) < 200


def test_empty_tables_and_null_ids(spark):
    docs, items = (spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "c " * 100_000)], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert ranking.search(docs.limit(0), items).count() == ranking.search(docs, items.limit(0)).count() == 0
    got = ranking.search(docs, items.where("item_id IS NULL")).orderBy("rank").collect()
    assert [(r.rank, r.doc_id) for r in got] == [(1, 1), (2, 1), (3, None)]
