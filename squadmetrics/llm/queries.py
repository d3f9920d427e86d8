"""The operators of this package applied to the tables of a data folder.

Each function takes (spark, data_dir), where data_dir holds one Parquet table
per name, and returns one lazy DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadmetrics.llm import (
    bpe,
    centroids,
    embedding_dedup,
    license_scan,
    line_dedup,
    mixing,
    multi_index,
    ngram_join,
    passage_dedup,
    repetition,
    sharding,
    toxicity,
    wrappers,
)

SHARDS = 8
RANK_FILE = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, class_id, n_links, kept`` for every document: near-duplicate classes of texts."""
    return ngram_join.near_duplicates(table(spark, data_dir, "documents")).drop("text_key")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the 20 nearest embeddings of every twentieth one."""
    embeddings = table(spark, data_dir, "embeddings")
    return multi_index.nearest(embeddings, embeddings.vec_id % 20 == 0)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page_id, url, text, n_chars``: the article of every page."""
    return wrappers.article_texts(table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every embedding."""
    return embedding_dedup.near_duplicates(table(spark, data_dir, "embeddings"))


def encoded(spark: SparkSession, docs: DataFrame, *columns: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``columns`` of ``docs`` with ``token_ids``, and their ``decoded`` bytes, which cost nothing unless they are used.

    The rank file is looked for in ``tokenizer_dir``, by default the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    ranks = bpe.read_ranks(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    ids = docs.select(*columns, bpe.token_ids(F.col("text"), ranks).alias("token_ids"))
    return ids.select("*", bpe.decoded(F.col("token_ids"), ranks).alias("decoded"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: every text encoded and decoded again."""
    n_tokens = (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")
    both = encoded(spark, table(spark, data_dir, "documents"), "doc_id")
    return both.select("doc_id", n_tokens, F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it; sizes are near equal, so no shard is named for a larger number of them."""
    placed = sharding.sharded(table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken, copies``: how much of every document the mix of sources takes."""
    return mixing.mixed(table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, text, n_lines, n_removed``: every document without the lines that stay elsewhere in the corpus."""
    return line_dedup.without_repeated_lines(table(spark, data_dir, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def toxic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted, passages`` for every document.

    A quarter of the ids, chosen by checksum, is held out: labels of those
    documents are never learned from.
    """
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = toxicity.fit(docs, labels.where(~held_out))
    found = toxicity.scored(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted", "passages")


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, licenses`` for every document: the licence wordings it holds."""
    return license_scan.licenses(table(spark, data_dir, "documents"))


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256``: every document without windows of 20 words that start earlier too."""
    found = passage_dedup.without_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every embedding of 64 components."""
    found = centroids.clustered(table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document its number of periodic runs, the longest one, and digests of all runs and of the text without them."""
    found = repetition.without_repetition(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    found = found.select("*", longest.alias("longest"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"),
    )
