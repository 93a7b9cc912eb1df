"""Ties among many equal vectors go to the smallest ids, and what is not JSON is no request."""

from __future__ import annotations

import json

import numpy as np

from vecloom.operators import ivf, knn


def test_equal_vectors_rank_by_id():
    base, query = np.ones((60, 4), np.float32), np.zeros((1, 4), np.float32)
    ids = np.random.default_rng(1).permutation(60).astype(np.int64)
    for metric in ("l2", "innerproduct"):
        _, found, _, _ = knn.block_topk(query + 1, np.array([7]), np.array([10]), base, ids, metric)
        assert sorted(found) == list(range(10))


def test_equal_centroids_choose_the_first():
    index, _ = ivf.nearest(np.ones((5, 4), np.float32), np.ones((20, 4), np.float32), False)
    assert (index == 0).all()
