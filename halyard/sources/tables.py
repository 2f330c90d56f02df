"""Declared schemas of the input tables and readers that enforce them.

Every reader takes the folder that holds the tables; a table named ``t`` is the
Parquet dataset ``<folder>/t.parquet``. Reading with a declared schema keeps the
plan stable when a file is missing a column or carries extra ones, and lets
Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "corpus_docs": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("feed", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]),
    "doc_spans": T.StructType([
        T.StructField("span_id", T.LongType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("sent_num", T.IntegerType()),
        T.StructField("span_start", T.IntegerType()),
        T.StructField("span_end", T.IntegerType()),
    ]),
    "tagged_tokens": T.StructType([
        T.StructField("sent_id", T.LongType()),
        T.StructField("tok_idx", T.IntegerType()),
        T.StructField("word", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("annotator", T.StringType()),
    ]),
    "parsed_texts": T.StructType([
        T.StructField("text_id", T.LongType()),
        T.StructField("sent_num", T.IntegerType()),
        T.StructField("tok_idx", T.IntegerType()),
        T.StructField("word", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("head_idx", T.IntegerType()),
        T.StructField("relation", T.StringType()),
        T.StructField("chain", T.IntegerType()),
        T.StructField("annotator", T.StringType()),
    ]),
    "point_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "knapsack_items": T.StructType([
        T.StructField("problem_id", T.LongType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
    ]),
    "run_configs": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("problem_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("properties", T.StringType()),
    ]),
    "population_snapshots": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("generation", T.IntegerType()),
        T.StructField("island", T.IntegerType()),
        T.StructField("ind_id", T.LongType()),
        T.StructField("genes", T.ArrayType(T.ByteType())),
        T.StructField("written_at", T.TimestampType()),
    ]),
    "lexicon_terms": T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("weight", T.IntegerType()),
    ]),
    "gazetteer": T.StructType([
        T.StructField("phrase", T.StringType()),
        T.StructField("entity", T.StringType()),
    ]),
    "word_forms": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("lemma", T.StringType()),
    ]),
    "documents": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]),
    "pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]),
    "lineitem": T.StructType([
        T.StructField("l_orderkey", T.LongType()),
        T.StructField("l_partkey", T.LongType()),
        T.StructField("l_suppkey", T.LongType()),
        T.StructField("l_linenumber", T.IntegerType()),
        T.StructField("l_quantity", T.DoubleType()),
        T.StructField("l_extendedprice", T.DoubleType()),
        T.StructField("l_discount", T.DoubleType()),
        T.StructField("l_tax", T.DoubleType()),
        T.StructField("l_returnflag", T.StringType()),
        T.StructField("l_linestatus", T.StringType()),
        T.StructField("l_shipdate", T.TimestampNTZType()),
    ]),
    "embeddings": T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]),
    "part": T.StructType([
        T.StructField("p_partkey", T.LongType()),
        T.StructField("p_name", T.StringType()),
        T.StructField("p_brand", T.StringType()),
        T.StructField("p_type", T.StringType()),
        T.StructField("p_size", T.IntegerType()),
        T.StructField("p_retailprice", T.DoubleType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
