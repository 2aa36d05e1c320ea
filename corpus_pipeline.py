"""Clean a document corpus and turn it into token ids, one stage after the other.

Each stage takes the documents that the one before it has kept. Its result is
written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.llm.contamination import mark_contamination
from epilake.llm.languages import language, train_language_model
from epilake.llm.near_duplicates import near_duplicates
from epilake.llm.repeats import remove_repeats
from epilake.llm.sentence_pieces import SentencePieces
from epilake.session import checkpoint_root, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or too far from every language of the labelled ones.

    Without any labelled document, only those without letters are dropped.
    """
    found = language(docs, train_language_model(docs))
    return docs.withColumn("found", found).where("not found.rejected").drop("found")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the lowest id of each class of near copies.

    Of the documents without an id, one of each text is kept, unless a document with an id has the same text.
    """
    classes = near_duplicates(docs).where("doc_id = class_id").select("doc_id").distinct()
    kept = docs.join(classes, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    named = docs.where("doc_id is not null").select(F.md5("text").alias("copy")).distinct()
    nameless = docs.where("doc_id is null").withColumn("copy", F.md5("text")).join(named, "copy", "left_anti")
    return kept.union(nameless.dropDuplicates(["copy"]).select(*docs.columns))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand elsewhere too, and drop documents of which nothing is left."""
    cut = remove_repeats(docs).where("n_words > n_removed")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return mark_contamination(docs, read_table(spark, folder, "benchmark")).where("not contaminated").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the SentencePiece ids of each text; ids that don't decode to the text again are an error in its source."""
    coded = docs.withColumn("coded", SentencePieces(spark).round_trip("text")).withColumn("token_ids", F.col("coded.ids"))
    same = F.col("coded.decoded").eqNullSafe(F.replace("text", F.lit("▁"), F.lit(" ")))
    return coded.withColumn("n_tokens", F.size("token_ids")).withColumn("decodes", same).drop("coded")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder, with the benchmark from there."""
    docs = read_table(spark, folder, "documents")
    target = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{i}")
        docs = spark.read.parquet(f"{target}/{i}")
    return docs
