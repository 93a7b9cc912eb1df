"""Search-quality jobs over the logged results: recall, merged lists, refinement, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecloom.operators import hits as H
from vecloom.operators import knn
from vecloom.plans.inputs import PAIR_SCORE_SQL, VALID_INPUTS_SQL, vector_inputs
from vecloom.tables import read_table

TRUTH_K = 100


def _truth_rows(spark: SparkSession, tables_dir: str):
    vi = vector_inputs(spark, tables_dir)
    truth = knn.exact_knn(vi.queries.withColumn("k", F.lit(TRUTH_K)), vi.base)
    lists = H.truth_lists(truth)
    rows = read_table(spark, tables_dir, "search_hits").distinct()
    q = vi.queries.select("query_id", "collection", F.col("k").alias("qk"))
    return rows.join(q, "query_id").join(lists, "query_id", "left").withColumn(
        "truth", F.coalesce(F.col("truth"), F.array().cast("array<long>"))
    )


def logged_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled recall of each logged run against exact truth at 1, 10 and the query's k."""
    rows = _truth_rows(spark, tables_dir)
    out = H.pooled_recall(rows, ["run_id"], {"recall_at_1": 1, "recall_at_10": 10, "recall_at_k": F.col("qk")})
    return out.select("run_id", F.col("_rows").alias("queries"), "recall_at_1", "recall_at_10", "recall_at_k")


def recall_by_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled recall at 10 of all logged runs, per collection of the query."""
    rows = _truth_rows(spark, tables_dir)
    out = H.pooled_recall(
        rows.withColumn("_run", F.col("run_id")), ["collection"], {"recall_at_10": 10}
    )
    runs = rows.groupBy("collection").agg(F.countDistinct("run_id").alias("runs"))
    return out.join(runs, "collection").select("collection", "runs", F.col("_rows").alias("rows"), "recall_at_10")


def hits_topk_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One best-k list per query from all runs' logged hits, as shard results are merged."""
    vi = vector_inputs(spark, tables_dir, need_queries=True)
    meta = vi.all_queries.join(vi.metrics, "collection", "left").select(
        "query_id", "k", F.coalesce("metric", F.lit("l2")).alias("metric")
    )
    exploded = H.explode_hits(read_table(spark, tables_dir, "search_hits"))
    return H.merge_logged_topk(exploded, meta)


def refine_hits(spark: SparkSession, tables_dir: str, refine_rate: float = 2.0) -> DataFrame:
    """Re-rank each logged result by exact scores of its first candidates; keep the best k."""
    vi = vector_inputs(spark, tables_dir)
    exploded = H.explode_hits(read_table(spark, tables_dir, "search_hits").distinct())
    return H.refine(exploded, vi.queries, vi.base, refine_rate)


def hit_score_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged hit with its exact score and whether the logged score agrees."""
    vi = vector_inputs(spark, tables_dir)
    exploded = H.explode_hits(read_table(spark, tables_dir, "search_hits").distinct())
    return H.audit_scores(exploded, vi.queries, vi.base)


def search_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search run: rows, timed rows, total search seconds and throughput."""
    return H.throughput(read_table(spark, tables_dir, "search_hits").distinct()).select(
        "run_id", "queries", "timed", "search_s", "throughput"
    )


_EXACT_TRUTH_100 = VALID_INPUTS_SQL + f""",
scored AS (
  SELECT q.query_id, q.metric, b.vector_id, {PAIR_SCORE_SQL} AS score
  FROM vq q JOIN vb b USING (collection)),
truth AS (
  SELECT query_id, list(vector_id ORDER BY CASE WHEN metric = 'innerproduct' THEN -score ELSE score END, vector_id)[1:100] AS g
  FROM scored GROUP BY query_id),
rows AS (
  SELECT DISTINCT * FROM search_hits),
scoring AS (
  SELECT r.run_id, r.query_id, q.collection, r.hits, coalesce(t.g, []) AS g, q.k AS qk
  FROM rows r JOIN vq q USING (query_id) LEFT JOIN truth t USING (query_id)),
terms AS (
  SELECT *,
    least(1, len(g[1:1])) AS m1, least(10, len(g[1:10])) AS m10, least(qk, len(g[1:qk])) AS mk
  FROM scoring)
"""


def _count(m: str, kk: str) -> str:
    return f"len(list_filter(hits[1:{m}], lambda x: list_contains(g[1:{kk}], x)))"


# Reference SQL (DuckDB): pooled recall of each logged run at 1, 10 and the query's k.
LOGGED_RECALL_SQL = _EXACT_TRUTH_100 + f"""
SELECT run_id, count(*) AS queries,
  sum({_count('m1', '1')})::DOUBLE / nullif(sum(m1), 0) AS recall_at_1,
  sum({_count('m10', '10')})::DOUBLE / nullif(sum(m10), 0) AS recall_at_10,
  sum({_count('mk', 'qk')})::DOUBLE / nullif(sum(mk), 0) AS recall_at_k
FROM terms GROUP BY run_id
"""

# Reference SQL (DuckDB): pooled recall at 10 per collection of the query.
RECALL_BY_COLLECTION_SQL = _EXACT_TRUTH_100 + f"""
SELECT collection, count(DISTINCT run_id) AS runs, count(*) AS rows,
  sum({_count('m10', '10')})::DOUBLE / nullif(sum(m10), 0) AS recall_at_10
FROM terms GROUP BY collection
"""

# Reference SQL (DuckDB): search run summary.
SEARCH_THROUGHPUT_SQL = """
WITH rows AS (SELECT DISTINCT * FROM search_hits)
SELECT run_id, count(*) AS queries, count(latency_us) AS timed,
  coalesce(sum(latency_us), 0)::DOUBLE / 1e6 AS search_s,
  CASE WHEN coalesce(sum(latency_us), 0) > 0 THEN count(latency_us) / (sum(latency_us)::DOUBLE / 1e6) END AS throughput
FROM rows GROUP BY run_id
"""

# Reference SQL (DuckDB): exact rescoring of every logged hit.
HIT_SCORE_AUDIT_SQL = VALID_INPUTS_SQL + f""",
rows AS (SELECT DISTINCT * FROM search_hits),
ex AS (
  SELECT run_id, query_id, u.pos::INT AS rank, u.h AS vector_id, u.s::DOUBLE AS logged_score
  FROM rows, LATERAL (SELECT unnest(hits) AS h, unnest(scores) AS s, unnest(range(1, len(hits) + 1)) AS pos) u)
SELECT ex.run_id, ex.query_id, ex.rank, ex.vector_id, ex.logged_score, {PAIR_SCORE_SQL} AS exact_score,
  coalesce(abs(ex.logged_score - ({PAIR_SCORE_SQL})) <= 1e-3 * greatest(1, abs({PAIR_SCORE_SQL})), false) AS agrees
FROM ex JOIN vq q USING (query_id) JOIN vb b ON b.vector_id = ex.vector_id
WHERE ex.vector_id <> -1 AND q.collection = b.collection AND len(q.vector) = len(b.vector)
"""

# Reference SQL (DuckDB): best k per query over all runs' logged hits.
HITS_TOPK_MERGE_SQL = VALID_INPUTS_SQL + """,
meta AS (
  SELECT q.query_id, coalesce(q.k, 100) AS k, coalesce(m.metric, 'l2') AS metric
  FROM query_vectors q LEFT JOIN metrics m USING (collection)),
ex AS (
  SELECT query_id, u.h AS vector_id, u.s::DOUBLE AS s
  FROM search_hits, LATERAL (SELECT unnest(hits) AS h, unnest(scores) AS s) u),
best AS (
  SELECT ex.query_id, ex.vector_id, meta.k, meta.metric,
    min(CASE WHEN meta.metric = 'innerproduct' THEN -ex.s ELSE ex.s END) AS key
  FROM ex JOIN meta USING (query_id)
  WHERE ex.vector_id <> -1 AND NOT isnan(ex.s) AND ex.s IS NOT NULL
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY key, vector_id) AS rank FROM best)
SELECT query_id, rank::INT AS rank, vector_id,
  CASE WHEN metric = 'innerproduct' THEN -key ELSE key END AS score
FROM ranked WHERE rank <= k
"""

# Reference SQL (DuckDB): exact re-ranking of each logged result's first candidates.
REFINE_HITS_SQL = VALID_INPUTS_SQL + f""",
rows AS (SELECT DISTINCT * FROM search_hits),
ex AS (
  SELECT run_id, query_id, u.h AS vector_id, u.pos AS pos
  FROM rows, LATERAL (SELECT unnest(hits) AS h, unnest(range(1, len(hits) + 1)) AS pos) u),
firsts AS (
  SELECT ex.run_id, ex.query_id, ex.vector_id, min(ex.pos) AS first_pos
  FROM ex JOIN vq q USING (query_id) JOIN vb b ON b.vector_id = ex.vector_id AND b.collection = q.collection
  GROUP BY ALL),
cand AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, query_id ORDER BY first_pos) AS cpos FROM firsts),
scored AS (
  SELECT c.run_id, c.query_id, c.vector_id, q.k, q.metric, {PAIR_SCORE_SQL} AS score
  FROM cand c JOIN vq q USING (query_id) JOIN vb b ON b.vector_id = c.vector_id
  WHERE c.cpos <= ceil(2.0 * q.k)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, query_id
      ORDER BY CASE WHEN metric = 'innerproduct' THEN -score ELSE score END, vector_id) AS rank
  FROM scored)
SELECT run_id, query_id, rank::INT AS rank, vector_id, score FROM ranked WHERE rank <= k
"""
