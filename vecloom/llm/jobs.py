"""Corpus jobs over the tables ``documents`` and ``embeddings`` of a folder.

Each job applies one operator of this package to a whole table with production
settings and returns compact digests of its result, which are easy to compare
between runs and versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vecloom.llm import chains, cover_tree, langid, packing, partenum, pieces, pii, quality, ranking, shards, suffixes, wrappers


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the rule cascade keeps it."""
    judged = quality.cascade(quality.measure(_documents(spark, tables_dir).select("doc_id", "text")))
    base = " OR ".join(f"({r.sql(measured=True)})" for r in quality.BASE_RULES)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         F.expr(base).alias("base_failed"), F.isnull("rejected_by").alias("kept"), "rejected_by")


def piece_encoding(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    encoded = pieces.encode(_documents(spark, tables_dir), model)
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                             F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("n_bytes"), "ids")
    return pieces.decode(digests, model).withColumn("decoded_sha256", F.sha2("text", 256)).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "n_bytes")


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the rest."""
    docs = _documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return langid.predict(docs, langid.prototypes(docs.where(~held_out)), "doc_id", held_out.alias("held_out"))


def document_shards(spark: SparkSession, tables_dir: str, count: int = 8) -> DataFrame:
    """A shard for every document, equal texts together where sizes allow it, and its slot there."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("link"), F.monotonically_increasing_id().alias("_row")).checkpoint()
    placed = shards.ranked(shards.assign(rows, count), "shard", "_row")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
                         F.col("rank").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = pii.find(_documents(spark, tables_dir).select("doc_id", "text"))
    plain = F.filter("pii", lambda s: s.plain)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    return found.select("doc_id", *(F.expr(f"CAST(size(filter(pii, s -> s.plain AND s.kind = '{k}')) AS BIGINT) AS n_{k}") for k in pii.KINDS),
                        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("pii")).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences of at most 2048 tokens."""
    return packing.pack(packing.cut(_documents(spark, tables_dir), tokenizer=tokenizer).checkpoint())


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of the vectors with a cosine of 0.98 or more within each label."""
    linked = cover_tree.link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), 0.98)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return partenum.link_groups(_documents(spark, tables_dir), width=4, percent=85)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without strings of 100 bytes that occur earlier."""
    cut = suffixes.remove_repeats(_documents(spark, tables_dir).select("doc_id", "text"))
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fuzzy_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand, at least four fifths alike, in an earlier document."""
    return chains.shared_passages(_documents(spark, tables_dir))


def benchmark_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item by weighted common terms."""
    return ranking.search(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = wrappers.main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
