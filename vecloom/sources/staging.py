"""Staging compressed vector datasets into Parquet tables, once.

Each dataset is decompressed by its own Spark task (streamed, constant memory)
next to the staged tables, read with the splittable vector-file scan, and
written as a table. Only after the table is complete is the dataset's marker
(a one-row table with its rows and dimension) written, so a stopped run never
leaves a dataset marked staged with a partial table; a rerun skips marked
datasets and redoes the rest.
"""

from __future__ import annotations

import bz2

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecloom.session import ship_package
from vecloom.sources.vector_files import _fs, scan_vectors

CHUNK = 8 << 20


def _exists(path: str) -> bool:
    fs, p = _fs(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def _decompress(batches):
    for batch in batches:
        for r in batch.to_pylist():
            sfs, src = _fs(r["src"])
            dfs, dst = _fs(r["dst"])
            dfs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
            size = 0
            with sfs.open_input_stream(src, compression=None) as fin, dfs.open_output_stream(dst, compression=None) as fout:
                dec = bz2.BZ2Decompressor()
                while True:
                    chunk = fin.read(CHUNK)
                    if not chunk:
                        break
                    data = dec.decompress(chunk)
                    size += len(data)
                    fout.write(data)
                    while dec.eof and dec.unused_data:
                        rest = dec.unused_data
                        dec = bz2.BZ2Decompressor()
                        data = dec.decompress(rest)
                        size += len(data)
                        fout.write(data)
            yield pa.RecordBatch.from_arrays([pa.array([r["dst"]]), pa.array([size], pa.int64())], names=["dst", "bytes"])


def stage_datasets(spark: SparkSession, sources, out_dir: str) -> DataFrame:
    """Stage bz2-compressed vector files as tables; one row per dataset (rows, dimension).

    ``sources``: (dataset, path) pairs of ``.fbin.bz2`` / ``.u8bin.bz2`` files,
    in order within a dataset. Tables go to ``<out_dir>/tables/<dataset>``.
    """
    ship_package(spark)
    out = out_dir.rstrip("/")
    todo: dict = {}
    for dataset, path in sources:
        if not _exists(f"{out}/staged/{dataset}/_SUCCESS"):
            todo.setdefault(dataset, []).append(path)
    if todo:
        jobs = []
        for dataset, paths in todo.items():
            for i, path in enumerate(paths):
                inner = path[: -len(".bz2")] if path.endswith(".bz2") else path
                ext = inner.rsplit(".", 1)[-1]
                jobs.append((dataset, path, f"{out}/raw/{dataset}/part-{i:05d}.{ext}"))
        frame = spark.createDataFrame(jobs, "dataset string, src string, dst string").repartition(len(jobs))
        frame.mapInArrow(_decompress, "dst string, bytes long").collect()
        for dataset in todo:
            files = [(d, dst) for d, _src, dst in jobs if d == dataset]
            rows = scan_vectors(spark, files).select("id", "vector")
            rows.write.mode("overwrite").parquet(f"{out}/tables/{dataset}")
            staged = spark.read.parquet(f"{out}/tables/{dataset}")
            summary = staged.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("dimension"))
            summary.select(F.lit(dataset).alias("collection"), "rows", F.col("dimension").cast("int")).write.mode(
                "overwrite").parquet(f"{out}/staged/{dataset}")
    names = sorted({d for d, _p in sources})
    return spark.read.parquet(*[f"{out}/staged/{d}" for d in names]) if names else spark.createDataFrame(
        [], "collection string, rows long, dimension int")
