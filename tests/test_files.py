"""Vector files: exact round trips in every layout, splits, and malformed files."""

from __future__ import annotations

import os
import struct

import numpy as np
import pytest

from conftest import data_dir
from vecloom.plans import files
from vecloom.sources import vector_files as V


def _rows(spark, mats):
    data = [(name, i, row.tolist()) for name, m in mats.items() for i, row in enumerate(m)]
    return spark.createDataFrame(data, "dataset string, id long, vector array<float>")


@pytest.mark.parametrize("layout", ["fbin", "u8bin", "npy", "raw"])
def test_write_then_scan_round_trip(spark, scratch_dir, layout):
    rng = np.random.default_rng(2)
    if layout == "u8bin":
        mats = {"a": rng.integers(0, 256, size=(37, 5)).astype(np.float32), "b": rng.integers(0, 256, size=(9, 3)).astype(np.float32)}
    else:
        mats = {"a": rng.standard_normal((37, 5)).astype(np.float32), "b": rng.standard_normal((9, 3)).astype(np.float32)}
    written = V.write_vectors(_rows(spark, mats), scratch_dir, layout, partitions=4).collect()
    assert sum(r.rows for r in written) == 46
    listed = sorted((r.dataset, r.path, r.rows, r.dim) for r in written)
    declared = {p: (n, d) for _ds, p, n, d in listed}
    # Tiny splits force several ranges per file.
    back = V.scan_vectors(spark, [(ds, p) for ds, p, _n, _d in listed], layout, declared, split_bytes=16).collect()
    got = {}
    for r in back:
        got.setdefault(r.dataset, {})[r.id] = r.vector
    for name, m in mats.items():
        assert sorted(got[name]) == list(range(len(m)))
        assert np.array_equal(np.array([got[name][i] for i in range(len(m))], dtype=np.float32), m)


def test_malformed_files_are_errors(spark, scratch_dir):
    short = os.path.join(scratch_dir, "short.fbin")
    with open(short, "wb") as fh:
        fh.write(struct.pack("<II", 3, 2) + b"\0" * 20)  # made-up file one value short
    with pytest.raises(V.VectorFileError):
        V.scan_vectors(spark, [("x", short)])
    tiny = os.path.join(scratch_dir, "tiny.fbin")
    with open(tiny, "wb") as fh:
        fh.write(b"\1\2\3")
    with pytest.raises(V.VectorFileError):
        V.scan_vectors(spark, [("x", tiny)])
    with pytest.raises(V.VectorFileError):
        V.scan_vectors(spark, [("x", os.path.join(scratch_dir, "v.txt"))])
    cube = os.path.join(scratch_dir, "cube.npy")
    np.save(cube, np.zeros((2, 2, 2), dtype=np.float32))
    with pytest.raises(V.VectorFileError):
        V.scan_vectors(spark, [("x", cube)])
    raw = os.path.join(scratch_dir, "r.f32")
    np.arange(10, dtype="<f4").tofile(raw)
    with pytest.raises(V.VectorFileError):
        V.scan_vectors(spark, [("x", raw)], "raw", {raw: (3, 4)})
    # Trailing bytes beyond the declared block are ignored; a smaller n reads the first rows.
    rows = V.scan_vectors(spark, [("x", raw)], "raw", {raw: (2, 4)}).orderBy("id").collect()
    assert [r.vector for r in rows] == [[0, 1, 2, 3], [4, 5, 6, 7]]


def test_truth_file_round_trip(spark, scratch_dir):
    ids = np.array([[3, 1, -1], [0, 2, 4]])
    dist = np.array([[0.5, 1.5, np.nan], [0.1, 0.2, 0.3]], dtype=np.float32)
    path = os.path.join(scratch_dir, "t.truth")
    with open(path, "wb") as fh:
        fh.write(V.encode_truth(ids, dist))
    rows = V.scan_truth(spark, [("c", path)], split_bytes=8).orderBy("query_id").collect()
    assert [r.neighbors for r in rows] == [[3, 1, -1], [0, 2, 4]]
    assert np.isnan(rows[0].distances[2]) and rows[1].distances[2] == pytest.approx(0.3)


def test_ground_truth_export_matches_truth(spark, scratch_dir):
    tables = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "truth")
    summary = files.ground_truth_export(spark, tables, out_dir=out).collect()
    assert all(r.k == 100 for r in summary)
    for r in summary:
        nq, k = V.truth_header(os.path.join(out, f"{r.collection}.truth"))
        assert (nq, k) == (r.nq, r.k)


def test_vector_file_export_counts(spark, scratch_dir):
    tables = data_dir("sf0.001")
    rows = files.vector_file_export(spark, tables, "npy", out_dir=scratch_dir).collect()
    listed = [(r.collection, p) for r in rows for p in V.list_files(scratch_dir, r.collection)]
    back = V.scan_vectors(spark, listed).groupBy("dataset").count().collect()
    assert {r.dataset: r["count"] for r in back} == {r.collection: r.vectors for r in rows}
