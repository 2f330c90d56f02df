"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, data_dir) and returns a table. It is written as Parquet
and read again by the next one, so a lost executor or a stopped run costs one stage.
All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halyard.llm.line_dedup import clean_documents
from halyard.llm.mixing import mix_documents
from halyard.llm.pieces import encode_documents
from halyard.llm.quality_rules import keep_good
from halyard.llm.queries import piece_model
from halyard.llm.simhash import keep_one_each
from halyard.session import materialize
from halyard.sources import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that fail the quality rules."""
    return keep_good(docs)


def remove_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages that documents share out of all but the first."""
    return clean_documents(spark, docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_each(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out the documents so that sources have their target weights."""
    return mix_documents(spark, docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return encode_documents(spark, docs, piece_model())


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_passages),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
