"""The operators applied to whole tables, each as a job of (spark, folder)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditwh.llm.main_text import main_text
from creditwh.llm.mixing import plan_mixture
from creditwh.llm.near_duplicates import near_duplicates
from creditwh.llm.packing import pack_documents
from creditwh.llm.projected_search import nearest_by_projection
from creditwh.llm.segment_search import exact_top_vectors as exact_top
from creditwh.llm.token_files import token_id_digests, write_token_ids
from creditwh.llm.toxicity import toxicity_score
from creditwh.llm.url_rules import judge_urls
from creditwh.sources.extracts import read_extract
from creditwh.sources.warehouse import checkpoint_root


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 85 % of their word triples."""
    return near_duplicates(read_extract(spark, folder, "documents"), width=3, percent=85)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token ids and report on them as read back."""
    files = f"{checkpoint_root(spark)}/token-ids-{uuid.uuid4().hex}"
    write_token_ids(read_extract(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), files)
    return token_id_digests(spark, files)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 1024 tokens."""
    return pack_documents(read_extract(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 150 % of all words takes of every document."""
    plan = plan_mixture(read_extract(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, repeats=2)
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest embeddings for every twentieth one."""
    vectors = read_extract(spark, folder, "embeddings")
    return nearest_by_projection(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def exact_top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly the 20 best quantised embeddings for every twentieth one."""
    vectors = read_extract(spark, folder, "embeddings")
    return exact_top(vectors, vectors.filter("vec_id % 20 = 0"), k=20, scale=64)


#: Documents kept for testing the toxicity scores.
HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 4 = 2"
#: Texts that score at least so much count as toxic.
TOXIC_FROM = 0.3


def learned_toxicity(spark: SparkSession, folder: str) -> Column:
    """The toxicity of a `text` column, learned from the documents not held out."""
    learning = [read_extract(spark, folder, name).filter(f"NOT {HELD_OUT}") for name in ("documents", "labels")]
    return toxicity_score(*learning)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    scored = read_extract(spark, folder, "documents").select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), learned_toxicity(spark, folder).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


#: Rules that decide URLs by host and path: (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, by their URL."""
    return judge_urls(read_extract(spark, folder, "pages"), URL_RULES)


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_extract(spark, folder, "pages")
    return pages.select("page_id", "url", main_text(pages).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
