"""Benchmark datasets made of a collection's own vectors: train vectors, held-out test queries and their exact neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecloom.functions.vectors import unit_hash
from vecloom.operators import knn
from vecloom.operators.prepare import dense_positions
from vecloom.plans.inputs import PAIR_SCORE_SQL, VALID_INPUTS_SQL, vector_inputs
from vecloom.session import work_dir

TRUTH_K = 100
#: One vector in so many is held out as a test query.
TEST_SHARE = 100


def hold_out(vectors: DataFrame, seed: int = 0) -> DataFrame:
    """``vectors`` (collection, vector_id, ...) with ``held_out``, true for ceil((n - 1) / 100) vectors of each collection.

    The choice follows a seeded hash of the ids, so it depends neither on the order of the
    table nor on its segments. A collection of one vector keeps it for training.
    """
    sizes = vectors.groupBy("collection").agg(F.ceil((F.count(F.lit(1)) - 1) / TEST_SHARE).alias("tests"))
    draw = vectors.select("collection", "vector_id", unit_hash(F.lit(seed), F.lit("test"), "vector_id").alias("draw"))
    drawn = dense_positions(draw, "collection", ["draw", "vector_id"], "place").join(sizes, "collection")
    return vectors.join(drawn.select("vector_id", (F.col("place") < F.col("tests")).alias("held_out")), "vector_id")


def benchmark_dataset_build(spark: SparkSession, tables_dir: str, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Turn every collection into a benchmark dataset and return each test query's exact nearest train vectors.

    Below ``out_dir``, ``train`` and ``test`` hold the vectors with their position in id order
    (files in that order, too), and ``neighbors`` each test query's nearest train positions
    with their scores, best first. Returns collection, query_id, rank, vector_id, train_row, score.
    """
    out = out_dir or work_dir(spark, "benchmark_dataset_build")
    vectors = vector_inputs(spark, tables_dir, need_queries=False).base.select("collection", "vector_id", "vector", "metric")
    split = hold_out(vectors, seed)
    for part, held in (("train", False), ("test", True)):
        own = split.where(F.col("held_out") == held).drop("held_out")
        dense_positions(own, "collection", ["vector_id"], f"{part}_row").write.mode("overwrite").parquet(f"{out}/{part}")
    train, test = spark.read.parquet(f"{out}/train"), spark.read.parquet(f"{out}/test")
    queries = test.select("collection", F.col("vector_id").alias("query_id"), F.lit(TRUTH_K).alias("k"), "metric", "vector")
    found = knn.exact_knn(queries, train).join(train.select("vector_id", "collection", "train_row"), "vector_id")
    nearest = F.array_sort(F.collect_list(F.struct("rank", "train_row", "score", "vector_id")))
    found.groupBy("collection", "query_id").agg(nearest.alias("hits")).select(
        "collection", "query_id", F.col("hits.train_row").alias("neighbors"), F.col("hits.score").alias("scores"), F.col("hits.vector_id").alias("vector_ids"),
    ).write.mode("overwrite").parquet(f"{out}/neighbors")
    written = spark.read.parquet(f"{out}/neighbors").select(
        "collection", "query_id", F.posexplode(F.arrays_zip("vector_ids", "neighbors", "scores")).alias("place", "hit"))
    return written.select("collection", "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.vector_ids").alias("vector_id"),
                          F.col("hit.neighbors").alias("train_row"), F.col("hit.scores").alias("score"))


# Reference SQL (DuckDB): the neighbours of given test queries, whose ids a table ``held`` (vector_id) lists.
DATASET_NEIGHBORS_SQL = VALID_INPUTS_SQL + f""",
train AS (
  SELECT *, row_number() OVER (PARTITION BY collection ORDER BY vector_id) - 1 AS train_row
  FROM vb WHERE vector_id NOT IN (SELECT vector_id FROM held)),
scored AS (
  SELECT q.collection, q.vector_id AS query_id, q.metric, b.vector_id, b.train_row, {PAIR_SCORE_SQL} AS score
  FROM (SELECT * FROM vb WHERE vector_id IN (SELECT vector_id FROM held)) q JOIN train b USING (collection)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id
      ORDER BY CASE WHEN metric = 'innerproduct' THEN -score ELSE score END, vector_id) AS rank
  FROM scored)
SELECT collection, query_id, rank::INT AS rank, vector_id, train_row, score FROM ranked WHERE rank <= {TRUTH_K}
"""
