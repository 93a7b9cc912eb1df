"""Linked vectors against all pairs, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from vecloom.llm import cover_tree

VECTORS = "vec_id long, label int, embedding array<double>, component long"


def expected(rows, least):
    ids, links = [r[0] for r in rows], [0] * len(rows)
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, (_, label, v, _) in enumerate(rows):
        for j in range(i):
            w = rows[j][2]
            if label is not None and label == rows[j][1] and v and w and len(v) == len(w) and np.dot(v, w) >= least * np.linalg.norm(v) * np.linalg.norm(w):
                links[i], links[j] = links[i] + 1, links[j] + 1
                group[root(i)] = root(j)
    smallest = {}
    for i, x in enumerate(ids):
        if x is not None:
            smallest[root(i)] = min(smallest.get(root(i), x), x)
    return sorted(((x, n, smallest.get(root(i))) for i, (x, n) in enumerate(zip(ids, links))), key=str)


@pytest.mark.parametrize("cell_rows, tile_bytes", [(cover_tree.CELL_ROWS, cover_tree.TILE_BYTES), (20, cover_tree.TILE_BYTES), (20, 2000)])
def test_links_and_groups_match_all_pairs(spark, monkeypatch, cell_rows, tile_bytes):
    monkeypatch.setattr(cover_tree, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(cover_tree, "TILE_BYTES", tile_bytes)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    rows = [(1000 - i, i % 2, (centres[i % 12] * rng.uniform(1, 3) + rng.normal(size=8) * rng.choice([0.02, 0.15, 1])).tolist(), 0) for i in range(240)]
    rows += [(2000 + i, *rows[i][1:]) for i in range(10)]  # copies
    rows += [(None, *rows[0][1:]), (None, *rows[1][1:]), (None, 5, [1.0] * 8, 0), (3000, None, rows[0][2], 0), (3001, 0, None, 0), (3002, 0, [1.0] * 3, 0)]
    got = cover_tree.link_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, 0.98)


def test_no_vectors(spark):
    assert cover_tree.link_vectors(spark.createDataFrame([], VECTORS)).count() == 0
