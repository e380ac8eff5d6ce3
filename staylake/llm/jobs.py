"""The operators applied to whole tables, one function of (spark, folder) per job."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm import (bpe, embedding_duplicates, language, line_dedup, near_duplicates, packing, quality, top_k,
                          toxicity, web_archive)
from staylake.llm.classifiers import crc_bucket
from staylake.sources.tables import new_run_dir, read_table


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Training windows of 2048 tokens, each filled with lexical neighbours."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary("word_bpe_49k"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = crc_bucket(F.col("doc_id"), 5) == 0
    model = toxicity.train(documents, read_table(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent or more."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, percent=85)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.round_trip_digests(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    return top_k.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the marked ones."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = crc_bucket(F.col("doc_id"), 3) == 1
    found = language.predict(documents, language.train(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages and reads every record back from the bundles."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = web_archive.write_archives(read_table(spark, folder, "pages"), new_run_dir(spark, "web_archives"), date)
    return web_archive.read_records(index)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document, and whether it is kept under its group's limits."""
    return quality.judge(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that match an earlier line of the corpus."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return embedding_duplicates.near_duplicate_vectors(read_table(spark, folder, "embeddings"))
