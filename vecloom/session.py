"""Session helpers: shared work folders and shipping this package to Python workers."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[int] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep stage outputs or stream checkpoints write below
    it, so the folder must be visible to every executor (HDFS, S3, a shared
    mount). It is read from the session and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder below the checkpoint root for one job's outputs.

    With ``fresh`` a unique leaf is added, so reruns never overwrite each other.
    """
    path = "/".join([checkpoint_root(spark), "vecloom", *parts])
    if fresh:
        path = f"{path}/{uuid.uuid4().hex[:12]}"
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ship_package(spark: SparkSession) -> None:
    """Make ``vecloom`` importable in Python workers (once per SparkContext).

    Kernels run inside ``mapInArrow`` and ``applyInArrow`` tasks; their functions
    are pickled by module name, so the workers need the package itself.
    """
    sc = spark.sparkContext
    key = id(sc._jsc) if sc._jsc is not None else id(sc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="vecloom-pkg-")
    zpath = os.path.join(out, "vecloom.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(zpath)
    _SHIPPED.add(key)
