"""Clean a table of documents for training, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and gives the documents it
keeps, with their columns; the last one gives their piece ids.  ``run`` writes
each stage's result as parquet, and the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.boilerplate import drop_shared_lines
from tarmac.llm.contamination import contamination
from tarmac.llm.near_duplicates import near_duplicates
from tarmac.llm.perplexity import judge_quality
from tarmac.llm.pieces import encode_pieces
from tarmac.llm.staging import staged


def keep_usual_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose perplexity is out of bounds for their language."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    rejected = staged(judge_quality(docs, labels).where("not accepted").select("doc_id"), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that many sources share."""
    return drop_shared_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    copies = staged(near_duplicates(docs).where("not kept").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return contamination(docs, benchmark).where("not contaminated").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode what is left into piece ids."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality by perplexity", keep_usual_text),
    ("shared lines", remove_boilerplate),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_text),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
