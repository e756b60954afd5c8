"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; `run` writes it
as Parquet and gives it to the next stage.  All but the last keep the columns of
`documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditwh.llm.mixing import mixed_documents
from creditwh.llm.near_duplicates import without_near_duplicates
from creditwh.llm.packing import pack_documents
from creditwh.llm.queries import TOXIC_FROM, learned_toxicity, tokenizer_file
from creditwh.sources.extracts import read_extract
from creditwh.sources.warehouse import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the toxicity score does not reject."""
    return docs.filter(learned_toxicity(spark, folder) < F.lit(TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, up to twice."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `documents`."""
    docs = read_extract(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
