"""Binary vector files as splittable Spark sources and as sinks.

Layouts (little-endian):

- ``fbin`` / ``u8bin``: uint32 n, uint32 d, then n*d float32 / uint8 values.
- ``raw``: n*d float32 values with no header; n and d are declared by the caller.
- ``npy``: a 2-D float32 NumPy array file.
- truth files: uint32 nq, uint32 K, nq*K uint32 ids, nq*K float32 distances.

Reading: the driver opens only each file's header (a few bytes), checks the
size, and cuts every file into row ranges of bounded bytes; each range is read
by its own task with a seek, so a large file is read by many tasks and nothing
passes through the driver. Files go through ``pyarrow.fs``, so local paths and
any filesystem URI pyarrow supports work alike.

Writing: rows are range-partitioned on (dataset, order column) and sorted, so
each task holds a contiguous id range of a dataset and writes it as one
complete file named by its partition number; reading a dataset's files in name
order gives its rows in id order.
"""

from __future__ import annotations

import io
import struct

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecloom.session import ship_package

SPLIT_BYTES = 64 << 20
WIDTH = {"fbin": 4, "u8bin": 1, "raw": 4, "npy": 4}
DTYPE = {"fbin": "<f4", "u8bin": "u1", "raw": "<f4", "npy": "<f4"}
TRUTH_PAD = 0xFFFFFFFF
RANGE_SCHEMA = "dataset string, path string, first long, rows long, dim int, offset long, layout string, id_base long"
VECTOR_SCHEMA = "dataset string, id long, vector array<float>"


class VectorFileError(ValueError):
    """A vector file that is missing, malformed or of an unknown layout."""


def _fs(path: str):
    if "://" in path and not path.startswith("file://"):
        return pafs.FileSystem.from_uri(path)
    local = path[len("file://"):] if path.startswith("file://") else path
    return pafs.LocalFileSystem(), local


def file_size(path: str) -> int:
    fs, p = _fs(path)
    info = fs.get_file_info(p)
    if info.type != pafs.FileType.File:
        raise VectorFileError(f"{path}: no such file")
    return int(info.size)


def read_bytes(path: str, offset: int, length: int) -> bytes:
    fs, p = _fs(path)
    with fs.open_input_file(p) as f:
        f.seek(offset)
        data = f.read(length)
    if len(data) != length:
        raise VectorFileError(f"{path}: short read at {offset}")
    return data


def layout_of(path: str) -> str:
    for ext in ("fbin", "u8bin", "npy"):
        if path.endswith("." + ext):
            return ext
    raise VectorFileError(f"{path}: unknown vector file extension")


def header(path: str, layout: str | None = None, declared: tuple[int, int] | None = None) -> tuple[int, int, int]:
    """(rows, dimension, data offset) of a vector file, after checking its size."""
    layout = layout or layout_of(path)
    size = file_size(path)
    if layout in ("fbin", "u8bin"):
        if size < 8:
            raise VectorFileError(f"{path}: shorter than its 8-byte header")
        n, d = struct.unpack("<II", read_bytes(path, 0, 8))
        if size != 8 + n * d * WIDTH[layout]:
            raise VectorFileError(f"{path}: size {size} != 8 + {n}*{d}*{WIDTH[layout]}")
        return n, d, 8
    if layout == "raw":
        if declared is None:
            raise VectorFileError(f"{path}: a headerless file needs a declared count and dimension")
        n, d = declared
        if size < n * d * 4:
            raise VectorFileError(f"{path}: {size} bytes < {n}*{d}*4")
        return int(n), int(d), 0
    if layout == "npy":
        head = read_bytes(path, 0, min(size, 4096))
        buf = io.BytesIO(head)
        try:
            version = np.lib.format.read_magic(buf)
            read = np.lib.format.read_array_header_1_0 if version == (1, 0) else np.lib.format.read_array_header_2_0
            shape, fortran, dtype = read(buf)
        except Exception as exc:
            raise VectorFileError(f"{path}: not a .npy file ({exc})") from exc
        if len(shape) != 2:
            raise VectorFileError(f"{path}: array is {len(shape)}-D, not 2-D")
        if fortran or dtype != np.dtype("<f4"):
            raise VectorFileError(f"{path}: expected a C-ordered little-endian float32 array")
        n, d = shape
        offset = buf.tell()
        if size < offset + n * d * 4:
            raise VectorFileError(f"{path}: truncated data")
        return int(n), int(d), offset
    raise VectorFileError(f"unknown layout {layout}")


def _range_values(r: dict) -> np.ndarray:
    """The values of one row range, flat, as float32."""
    layout = r["layout"]
    if layout.startswith("h5py:"):  # chunked or filtered HDF5 arrays: h5py reads the rows
        import h5py

        from vecloom.session import local_path

        _kind, _dtype, name = layout.split(":", 2)
        with h5py.File(local_path(r["path"]), "r") as f:
            return np.asarray(f[name][r["first"]:r["first"] + r["rows"]], dtype=np.float32).reshape(-1)
    dtype = np.dtype(layout[len("hdf5:"):]) if layout.startswith("hdf5:") else np.dtype(DTYPE[layout])
    start = r["offset"] + r["first"] * r["dim"] * dtype.itemsize
    raw = read_bytes(r["path"], start, r["rows"] * r["dim"] * dtype.itemsize)
    return np.frombuffer(raw, dtype=dtype).astype(np.float32)


def _read_ranges(batches):
    for batch in batches:
        for r in batch.to_pylist():
            vals = _range_values(r)
            ids = np.arange(r["first"], r["first"] + r["rows"], dtype=np.int64) + r["id_base"]
            vec = pa.FixedSizeListArray.from_arrays(pa.array(vals), r["dim"]).cast(pa.list_(pa.float32())) if r["dim"] else \
                pa.array([[] for _ in range(r["rows"])], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["dataset"]] * r["rows"], pa.string()), pa.array(ids), vec],
                names=["dataset", "id", "vector"],
            )


def scan_vectors(spark: SparkSession, files, layout: str | None = None, declared: dict | None = None,
                 split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Rows (dataset, id, vector) of vector files.

    ``files``: (dataset, path) pairs; a dataset's files are read in the given
    order and ids number its rows from 0 across them. ``declared``: path ->
    (n, d) for headerless files. Malformed files raise :class:`VectorFileError`.
    """
    ship_package(spark)
    ranges = []
    base: dict = {}
    for dataset, path in files:
        lay = layout or layout_of(path)
        n, d, offset = header(path, lay, (declared or {}).get(path))
        per = max(1, split_bytes // max(1, d * WIDTH[lay]))
        id_base = base.get(dataset, 0)
        for first in range(0, n, per):
            ranges.append((dataset, path, first, min(per, n - first), d, offset, lay, id_base))
        base[dataset] = id_base + n
    return scan_ranges(spark, ranges)


def scan_ranges(spark: SparkSession, ranges: list[tuple]) -> DataFrame:
    """Rows (dataset, id, vector) of row ranges (``RANGE_SCHEMA`` tuples), one task per range."""
    ship_package(spark)
    frame = spark.createDataFrame(ranges, RANGE_SCHEMA)
    if ranges:
        frame = frame.repartition(len(ranges))
    return frame.mapInArrow(_read_ranges, VECTOR_SCHEMA)


# ---------------------------------------------------------------- writing


def _encode_file(layout: str, mat: np.ndarray) -> bytes:
    if layout in ("fbin", "u8bin"):
        body = mat.astype(DTYPE[layout]).tobytes()
        return struct.pack("<II", mat.shape[0], mat.shape[1]) + body
    if layout == "raw":
        return mat.astype("<f4").tobytes()
    if layout == "npy":
        buf = io.BytesIO()
        np.save(buf, np.ascontiguousarray(mat.astype("<f4")))
        return buf.getvalue()
    raise VectorFileError(f"unknown layout {layout}")


def _write_parts(batches, out_dir, layout, part_of):
    from pyspark import TaskContext

    pid = TaskContext.get().partitionId()
    groups: dict = {}
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        for key in np.unique(keys):
            sub = batch.filter(pa.array(keys == key))
            groups.setdefault(key, []).append(sub)
    for key, subs in groups.items():
        table = pa.Table.from_batches(subs)
        ids = table.column(1).to_numpy()
        vecs = table.column(2).combine_chunks()
        mat = vecs.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1) if table.num_rows else np.zeros((0, 0))
        ext = layout if layout != "raw" else "f32"
        path = f"{out_dir.rstrip('/')}/{key}/part-{pid:05d}.{ext}"
        fs, p = _fs(path)
        fs.create_dir(p.rsplit("/", 1)[0], recursive=True)
        with fs.open_output_stream(p, compression=None) as f:
            f.write(_encode_file(layout, mat))
        yield pa.RecordBatch.from_arrays(
            [pa.array([key]), pa.array([path]), pa.array([int(ids[0])]), pa.array([int(ids[-1])]),
             pa.array([table.num_rows], pa.int64()), pa.array([int(mat.shape[1]) if mat.size else 0], pa.int32())],
            names=["dataset", "path", "first_id", "last_id", "rows", "dim"],
        )


def write_vectors(rows: DataFrame, out_dir: str, layout: str, partitions: int | None = None) -> DataFrame:
    """Write (dataset, id, vector) rows as files in ``layout``, in id order; one row per file written.

    Returns dataset, path, first_id, last_id, rows, dim. The writing job runs
    when the result is evaluated; evaluate it once.
    """
    if layout not in WIDTH:
        raise VectorFileError(f"unknown layout {layout}")
    spark = rows.sparkSession
    ship_package(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.select("dataset", "id", "vector").repartitionByRange(n, "dataset", "id").sortWithinPartitions("dataset", "id")
    return ordered.mapInArrow(
        lambda it: _write_parts(it, out_dir, layout, None),
        "dataset string, path string, first_id long, last_id long, rows long, dim int",
    )


def list_files(out_dir: str, dataset: str) -> list[str]:
    """A dataset's part files in name order (that is, in id order)."""
    fs, p = _fs(f"{out_dir.rstrip('/')}/{dataset}")
    infos = fs.get_file_info(pafs.FileSelector(p, allow_not_found=True))
    prefix = out_dir.rstrip("/") + "/" + dataset + "/"
    return sorted(prefix + i.base_name for i in infos if i.type == pafs.FileType.File)


# ---------------------------------------------------------------- truth files


def encode_truth(ids: np.ndarray, dists: np.ndarray) -> bytes:
    """A truth file of (nq, K) ids (-1 as padding) and distances."""
    nq, k = ids.shape
    u = np.where(ids < 0, TRUTH_PAD, ids).astype("<u4")
    return struct.pack("<II", nq, k) + u.tobytes() + dists.astype("<f4").tobytes()


def truth_header(path: str) -> tuple[int, int]:
    size = file_size(path)
    if size < 8:
        raise VectorFileError(f"{path}: shorter than its 8-byte header")
    nq, k = struct.unpack("<II", read_bytes(path, 0, 8))
    if size != 8 + 8 * nq * k:
        raise VectorFileError(f"{path}: size {size} != 8 + 8*{nq}*{k}")
    return nq, k


def _read_truth(batches):
    for batch in batches:
        for r in batch.to_pylist():
            k, nq, a, m = r["k"], r["nq"], r["first"], r["rows"]
            ids = np.frombuffer(read_bytes(r["path"], 8 + a * k * 4, m * k * 4), dtype="<u4").astype(np.int64)
            ids = np.where(ids == TRUTH_PAD, -1, ids).reshape(m, k)
            dist = np.frombuffer(read_bytes(r["path"], 8 + nq * k * 4 + a * k * 4, m * k * 4), dtype="<f4").reshape(m, k)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r["dataset"]] * m, pa.string()),
                    pa.array(np.arange(a, a + m, dtype=np.int64)),
                    pa.array(list(ids), pa.list_(pa.int64())),
                    pa.array(list(dist), pa.list_(pa.float32())),
                ],
                names=["dataset", "query_id", "neighbors", "distances"],
            )


def scan_truth(spark: SparkSession, files, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Rows (dataset, query_id, neighbors, distances) of truth files; query_id is the position."""
    ship_package(spark)
    ranges = []
    for dataset, path in files:
        nq, k = truth_header(path)
        per = max(1, split_bytes // max(1, 8 * k))
        for first in range(0, nq, per):
            ranges.append((dataset, path, first, min(per, nq - first), nq, k))
    frame = spark.createDataFrame(ranges, "dataset string, path string, first long, rows long, nq long, k long")
    if ranges:
        frame = frame.repartition(len(ranges))
    return frame.mapInArrow(
        _read_truth, "dataset string, query_id long, neighbors array<bigint>, distances array<float>"
    )


def _write_truth(batches, out_dir, k):
    for batch in batches:
        for r in batch.to_pylist():
            rows = sorted(r["rows"], key=lambda x: x["pos"])
            nq = len(rows)
            ids = np.full((nq, k), -1, dtype=np.int64)
            dist = np.full((nq, k), np.nan, dtype=np.float32)
            for i, row in enumerate(rows):
                got = row["ids"][:k]
                ids[i, : len(got)] = got
                dist[i, : len(got)] = row["scores"][:k]
            path = f"{out_dir.rstrip('/')}/{r['dataset']}.truth"
            fs, p = _fs(path)
            fs.create_dir(p.rsplit("/", 1)[0], recursive=True)
            with fs.open_output_stream(p, compression=None) as f:
                f.write(encode_truth(ids, dist))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["dataset"]]), pa.array([path]), pa.array([nq], pa.int64()), pa.array([k], pa.int32())],
                names=["dataset", "path", "nq", "k"],
            )


def write_truth(lists: DataFrame, out_dir: str, k: int) -> DataFrame:
    """One truth file per dataset from rows (dataset, pos, ids, scores); one row per file.

    A truth file is one file by its format, so one task writes each dataset's
    file; it holds nq*K*8 bytes (queries, not base vectors).
    """
    spark = lists.sparkSession
    ship_package(spark)
    grouped = lists.groupBy("dataset").agg(F.collect_list(F.struct("pos", "ids", "scores")).alias("rows"))
    return grouped.mapInArrow(lambda it: _write_truth(it, out_dir, k), "dataset string, path string, nq long, k int")
