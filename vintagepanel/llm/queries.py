"""Reports over a folder of Parquet tables, one for each operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagepanel.llm import (
    byte_bpe,
    golay_simhash,
    jaccard_join,
    mixing,
    neighbour_graph,
    page_text,
    pivot_clusters,
    quality_rules,
    source_divergence,
    toxicity,
)
from vintagepanel.llm.tables import held_out, read_table


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by the rule ensemble; accepted from 0.3 on."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_rules.fit(docs, read_table(spark, data_dir, "labels"))
    return quality_rules.score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; flagged from 0.5 on."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def token_digests(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document.

    ``ranks_file`` defaults to the multilingual table in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode_and_decode(docs, ranks_file).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document gives to the mix of sources, repeats counted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (F.size("mix.places") * F.col("mix.size")).alias("taken"),
        "source",
        F.col("mix.places").alias("shards"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest found for each vector whose id is divisible by 20."""
    return neighbour_graph.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 40 clusters of the vectors with 64 components, after five rounds."""
    return pivot_clusters.cluster(read_table(spark, data_dir, "embeddings"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits at most."""
    return golay_simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words lie from those of the other sources and of its language."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"))
