"""Vector file jobs: export of valid vectors, truth files and generated datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecloom.operators import generate as G
from vecloom.operators import knn
from vecloom.operators.prepare import dense_positions
from vecloom.plans.inputs import vector_inputs
from vecloom.plans.prepare import collection_shape
from vecloom.session import work_dir
from vecloom.sources import vector_files as V

TRUTH_K = 100


def vector_file_export(spark: SparkSession, tables_dir: str, layout: str = "fbin", out_dir: str | None = None) -> DataFrame:
    """Write each collection's valid vectors as ``layout`` files in vector_id order.

    Files are ``<out_dir>/<collection>/part-NNNNN.<ext>``, each complete in its
    layout; one row per collection with the vectors written and the first and
    last vector_id.
    """
    out = out_dir or work_dir(spark, "vector_file_export")
    vi = vector_inputs(spark, tables_dir, need_queries=False)
    rows = vi.base.select(F.col("collection").alias("dataset"), F.col("vector_id").alias("id"), "vector")
    written = V.write_vectors(rows, out, layout).persist()
    summary = written.groupBy(F.col("dataset").alias("collection")).agg(
        F.sum("rows").alias("vectors"), F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id")
    )
    return spark.createDataFrame(summary.collect(), "collection string, vectors long, first_id long, last_id long")


def truth_positions(spark: SparkSession, tables_dir: str, k: int = TRUTH_K):
    """(truth lists by query position, base position map) with positions in id order per collection."""
    vi = vector_inputs(spark, tables_dir)
    truth = knn.exact_knn(vi.queries.withColumn("k", F.lit(int(k))), vi.base)
    base_pos = dense_positions(vi.base.select("collection", "vector_id"), "collection", ["vector_id"], "pos")
    q_pos = dense_positions(vi.queries.select("collection", "query_id"), "collection", ["query_id"], "qpos")
    hits = truth.join(base_pos.select("vector_id", "pos"), "vector_id")
    lists = hits.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "pos", "score"))).alias("h"))
    rows = q_pos.join(lists, "query_id", "left").select(
        F.col("collection").alias("dataset"), F.col("qpos").alias("pos"),
        F.coalesce(F.transform("h", lambda e: e["pos"]), F.array().cast("array<bigint>")).alias("ids"),
        F.coalesce(F.transform("h", lambda e: e["score"].cast("float")), F.array().cast("array<float>")).alias("scores"),
    )
    return rows, base_pos


def ground_truth_export(spark: SparkSession, tables_dir: str, k: int = TRUTH_K, out_dir: str | None = None) -> DataFrame:
    """One binary truth file per collection (positions, best first) and its position map beside it."""
    out = out_dir or work_dir(spark, "ground_truth_export")
    rows, base_pos = truth_positions(spark, tables_dir, k)
    base_pos.select("collection", "pos", "vector_id").write.mode("overwrite").partitionBy("collection").parquet(
        f"{out}/positions"
    )
    written = V.write_truth(rows, out, k).collect()
    return spark.createDataFrame(
        [(r["dataset"], r["nq"], r["k"]) for r in written], "collection string, nq long, k int"
    )


def random_dataset_export(spark: SparkSession, tables_dir: str, collection: str | None = None, seed: int = 0,
                          layout: str = "fbin", out_dir: str | None = None) -> DataFrame:
    """Uniform random vectors shaped like a collection, written as vector files; one row per file."""
    out = out_dir or work_dir(spark, "random_dataset_export")
    name, n, d = collection_shape(spark, tables_dir, collection)
    rows = G.random_vectors(spark, n, d, seed).select(F.lit("random").alias("dataset"), "id", "vector")
    written = V.write_vectors(rows, out, layout).collect()
    written.sort(key=lambda r: r["path"])
    return spark.createDataFrame(
        [(i, r["first_id"], r["rows"]) for i, r in enumerate(written)], "file_no int, first_id long, rows long"
    )
