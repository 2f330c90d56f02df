"""The corpus operators applied to whole tables: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.line_dedup import remove_repeated_chunks
from halyard.llm.main_text import extract_main_text
from halyard.llm.mixing import plan_mix
from halyard.llm.packing import pack_documents
from halyard.llm.passage_quality import fit_quality, score_quality
from halyard.llm.pieces import encoding_digests
from halyard.llm.quality_rules import judge_documents
from halyard.llm.secrets import secrets_report
from halyard.llm.simhash import near_duplicates
from halyard.llm.topk import top_products
from halyard.llm.toxicity import fit_toxicity, score_toxicity
from halyard.sources import read_table, table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_model(folder: str | None = None) -> str:
    return tokenizer_file(PIECE_MODEL, folder)


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema("doc_id long, quality int, toxic int").parquet(table_path(data_dir, "labels"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A third of all documents, by checksum of their doc_id, whose labels no model may learn."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(spark, docs, fit_toxicity(spark, docs, _labels(spark, data_dir)))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_main_text(spark, read_table(spark, data_dir, "pages"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return judge_documents(read_table(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(spark, docs, _labels(spark, data_dir).where(~held_out()))
    return score_quality(spark, docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products(spark, read_table(spark, data_dir, "embeddings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    return secrets_report(spark, read_table(spark, data_dir, "documents"))


def documents_without_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_repeated_chunks(spark, read_table(spark, data_dir, "documents"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates(spark, read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_mix(spark, read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding_digests(spark, read_table(spark, data_dir, "documents"), piece_model())


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(spark, docs, tokenizer_file(BYTE_RANKS)).drop("ids")
