"""Prepares a table of documents for training a language model.

    python corpus_pipeline.py <folder with documents.parquet> <output folder>

Junk goes first, then near-duplicates, then passages that several documents share; what
is left is packed into sequences of 1024 tokens.  Every stage is written before the next
one reads it.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from bandwise.llm.bpe import tokenizer_json
from bandwise.llm.near_duplicates import keep_first_documents
from bandwise.llm.packing import pack_documents
from bandwise.llm.passages import remove_repeated_passages
from bandwise.llm.quality import keep_good_documents
from bandwise.llm.tables import read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_first_documents(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_repeated_passages(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    from bandwise.session import build_session

    run(build_session(app_name="corpus"), sys.argv[1]).write.parquet(sys.argv[2])
