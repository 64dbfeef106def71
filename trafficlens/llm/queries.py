"""The text operators applied to the landed tables: each query is a function of the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm import bpe, centroids, fingerprints, language, mixing, passages, quality, sharding, similar, urls
from trafficlens.llm.frames import read, spread_key, stored, with_running_sum, word_count


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times all documents takes of each document, and where it begins it.

    Sources in order weigh 5, 2, 1, repeating; no document is taken more than twice. ``position`` is the first slot of
    the schedule that holds words of the document.
    """
    documents = stored(read(spark, data_dir, "documents", "doc_id", "source", "text").select("doc_id", "source", word_count(F.col("text")).alias("size")))
    pieces, sources = mixing.mix(documents, mixing.cycle(5, 2, 1), share=1.5, repeats=2.0)
    taken = pieces.groupBy("doc_id").agg(F.sum("words").alias("taken"), F.min("position").alias("position"))
    sources = sources.select(F.col("source").alias("name"), F.col("size").alias("source_size"), "target")
    rows = documents.join(sources, F.col("source").eqNullSafe(F.col("name"))).join(taken, "doc_id", "left")
    return rows.select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "position")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes for every document."""
    return bpe.token_digests(read(spark, data_dir, "documents", "doc_id", "text"), bpe.read_ranks())


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shard and place within the shard for every document, shards being near equal in bytes.

    The tree's dimensions are properties of the text, so equal texts share a shard.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        (F.log2(F.length(F.coalesce("text", F.lit(""))) + 1) * 1000).cast("long").alias("length"),
        (F.octet_length(text) * 1000 / (F.length(F.coalesce("text", F.lit(""))) + 1)).cast("long").alias("bytes_per_char"),
    )
    rows = stored(rows)
    placed = stored(sharding.kd_shards(rows, ["length", "bytes_per_char"], ["text_crc32", "doc_id"], shards))
    placed = placed.withColumn("key", spread_key(F.col("doc_id")))
    placed = with_running_sum(placed, "shard", F.floor(F.col("key") / (1 << 19)), [F.col("key"), F.col("doc_id")], F.lit(1), "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how much it resembles an edited copy and the next document."""
    return fingerprints.compare_with_edited(read(spark, data_dir, "documents", "doc_id", "text"))


#: Which pages to take or leave, by domain and start of the path.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page by the URL rules, else by its host's standing in the link graph."""
    rules = spark.range(1).select(F.inline(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in URL_RULES))))
    return urls.judge(read(spark, data_dir, "pages", "page_id", "url", "html"), rules)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, quality and verdict for every document."""
    return quality.judged_documents(read(spark, data_dir, "documents", "doc_id", "text"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = read(spark, data_dir, "documents", "doc_id", "text", "lang")
    network = language.train(language.training_windows(documents.where(~held_out)))
    return language.identify(documents, network, {"held_out": held_out})


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents joined into components by the Jaccard similarity of their word shingles."""
    return similar.similarity_classes(read(spark, data_dir, "documents", "doc_id", "text"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of an earlier one, and a digest of the rest."""
    return passages.removal_report(read(spark, data_dir, "documents", "doc_id", "text"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the embeddings, after ten rounds."""
    return centroids.cluster(read(spark, data_dir, "embeddings", "vec_id", "embedding"), clusters=8, rounds=10)
