"""Segment compaction and dataset staging."""

from __future__ import annotations

import bz2
import os
import struct

import numpy as np
from vecloom.sources.staging import stage_datasets


def test_stage_datasets_once(spark, scratch_dir):
    mats = {"a": np.arange(12, dtype=np.float32).reshape(4, 3), "b": np.ones((2, 5), dtype=np.float32)}
    sources = []
    for name, m in mats.items():
        path = os.path.join(scratch_dir, f"{name}.fbin.bz2")
        with open(path, "wb") as fh:
            fh.write(bz2.compress(struct.pack("<II", *m.shape) + m.tobytes()))
        sources.append((name, path))
    out = os.path.join(scratch_dir, "staged")
    first = {r.collection: (r.rows, r.dimension) for r in stage_datasets(spark, sources, out).collect()}
    assert first == {"a": (4, 3), "b": (2, 5)}
    table = spark.read.parquet(f"{out}/tables/a").orderBy("id").collect()
    assert [r.vector for r in table] == mats["a"].tolist()
    # A staged dataset is skipped: a rerun reads no source of it.
    sources[0] = ("a", os.path.join(scratch_dir, "missing.fbin.bz2"))
    again = {r.collection: (r.rows, r.dimension) for r in stage_datasets(spark, sources, out).collect()}
    assert again == first
