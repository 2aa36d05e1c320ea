"""Each corpus operator applied to the whole tables of an input folder.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.llm import languages, quality_model
from epilake.llm.byte_pairs import BytePairs
from epilake.llm.contamination import mark_contamination
from epilake.llm.hard_negatives import hard_negatives
from epilake.llm.html_text import main_text
from epilake.llm.line_quality import apply_quality_rules
from epilake.llm.near_duplicates import near_duplicates
from epilake.llm.repeats import remove_repeats
from epilake.llm.sentence_pieces import SentencePieces
from epilake.llm.source_divergence import source_divergence
from epilake.llm.token_counts import count_tokens
from epilake.session import read_table

#: Documents with more tokens than this don't fit into one training sequence.
TOKEN_LIMIT = 1024


def held_out() -> Column:
    """Documents that no model learns from, about a third of them, chosen by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in a benchmark passage, and a digest of the items concerned."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, read_table(spark, folder, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in a passage found elsewhere too, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D\x20]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for one training sequence."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return count_tokens(sized).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of each document and the text that they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", SentencePieces(spark).round_trip("text").alias("coded"))
    return docs.select(
        "doc_id", F.coalesce(F.size("coded.ids"), F.lit(0)).alias("n_tokens"), F.col("coded.ids").alias("token_ids"), "coded.decoded"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document from a model of the labelled documents that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    weights = quality_model.train_quality_model(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_model.quality_score(docs, weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules for each document, and whether it is kept."""
    judged = apply_quality_rules(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_line_words"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to, named by its lowest document id."""
    return near_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document from a model of the documents that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = languages.train_language_model(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), languages.language(docs, model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.rejected").alias("rejected")
    )


def training_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, with each seventh vector moved to the next of ten labels.

    The moved labels stand for wrongly labelled rows, which a miner has to cope with.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector")
    )
    return hard_negatives(rows, rows.where("id % 50 = 0"))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source are from those of the other sources in its language, and which ones stand out."""
    return source_divergence(read_table(spark, folder, "documents").select("lang", "source", "text"))


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text that they decode to, to compare tokenised copies."""
    pairs = BytePairs(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", pairs.encode(F.coalesce("text", F.lit(""))).alias("ids"))
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(pairs.decode("ids"), 256).alias("decoded_sha256"),
    )
