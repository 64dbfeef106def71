"""Turn raw documents into a token corpus: drop bad documents, near copies and repeated passages, mix, tokenize.

Every stage takes (spark, docs, folder) and returns a table; all but the last return the columns of documents.
``run`` writes each stage's result to the shared checkpoint folder and goes on from there, so a lost executor
never costs an earlier stage. Extra columns are carried along. doc_id is unique, not null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm import bpe, mixing, passages, quality, similar
from trafficlens.llm.frames import read, stored, word_count


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality rules reject; documents without text, having no words, are among it."""
    kept = quality.judged_documents(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by similar word shingles keep the one with the smallest id."""
    first = similar.similarity_classes(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def fresh_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; all documents stay, and n_chars follows the text."""
    return passages.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources by weight, in the order of the mix; a document is there as often as the mix begins it.

    Sources in order weigh 5, 2, 1, repeating, and the mix has one and a half times as many words as the documents.
    A source whose part of that is smaller than the source itself loses documents, good ones too: they are taken in
    a shuffled order, fixed by their ids, until the part is full, and the rest is left out. Sources with a larger
    part come again from the start, up to twice. Documents without words are in no mix.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    pieces, _ = mixing.mix(sizes, mixing.cycle(5, 2, 1), share=1.5, repeats=2.0)
    begun = stored(pieces.where("first_word = 0").select("doc_id", F.col("position").alias("_position")))
    return docs.join(begun, "doc_id").orderBy("_position", "doc_id").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every text, in place of the text."""
    return bpe.tokenize(docs, bpe.read_ranks()).drop("text")


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", fresh_passages),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents", "*")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
