"""The corpus operations applied to the tables of a folder, one function for each."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm import (
    exact_copies,
    extraction,
    mixing,
    neighbours,
    packing,
    personal_data,
    phrases,
    repeated_passages,
    simhash,
    toxicity,
    url_rules,
    vector_codes,
    vector_copies,
)
from vitalake.llm.tables import read_table

# Host, start of the path and verdict.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every piece of every document in a training sequence of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones; the
    others, marked ``held_out``, are left to judge the scores by."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    machine = toxicity.train_toxicity(docs.select("doc_id", "text"), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those with equal texts."""
    return exact_copies.find_exact_copies(read_table(spark, folder, "documents"))


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most 3 bits."""
    return simhash.find_near_copies(read_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).drop("copies")


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that start earlier."""
    return repeated_passages.drop_repeated_passages(read_table(spark, folder, "documents"), digest_only=True).withColumnRenamed("kept", "kept_sha256")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_pages(read_table(spark, folder, "pages"))


def replace_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with stand-ins for personal data. The stand-ins' key comes from the
    environment variable PERSONAL_DATA_KEY; without it each call draws a new one, and its
    stand-ins match those of no other call."""
    secret = os.environ.get("PERSONAL_DATA_KEY") or secrets.token_hex(32)
    return personal_data.replace_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"), secret)


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the rules allow or block every web page."""
    return url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors of every 50th one."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def find_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most telling phrases of two or three words in each language."""
    return phrases.find_phrases(read_table(spark, folder, "documents"))


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as four bytes, with the error that this leaves."""
    return vector_codes.compress_vectors(read_table(spark, folder, "embeddings"))


def find_vector_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with one label and a cosine of 0.93 or more."""
    return vector_copies.find_vector_copies(read_table(spark, folder, "embeddings"))
