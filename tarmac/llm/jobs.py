"""Corpus jobs over a folder of tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.boilerplate import drop_shared_lines
from tarmac.llm.contamination import contamination
from tarmac.llm.context_tree import score_texts
from tarmac.llm.near_duplicates import near_duplicates
from tarmac.llm.perplexity import judge_quality
from tarmac.llm.pieces import decode_pieces, encode_pieces
from tarmac.llm.resharding import reshard, rewrite_shards
from tarmac.llm.secrets import find_secrets
from tarmac.llm.source_divergence import compare_sources
from tarmac.llm.token_files import read_token_files, write_token_files
from tarmac.llm.vector_search import top_k
from tarmac.session import fresh_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and read back each one's place and checksum."""
    docs = _table(spark, tables_dir, "documents")
    manifest = write_token_files(docs, fresh_path(spark, "token-ids"), _tokenizer("byte_bpe_50k.json"), end_id=2)
    return read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move documents that lie sharded by source into 16 shards of equal bytes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    dealt = reshard(docs, F.pmod(F.xxhash64("source"), F.lit(16)), [1] * 16)
    return rewrite_shards(dealt).select(
        "row.doc_id", "size", F.crc32(F.coalesce("row.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity, its language's limit, and whether it is accepted."""
    return judge_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece ids, and a checksum of the text that they decode to."""
    model = _tokenizer("piece_bpe_32k.model")
    encoded = encode_pieces(_table(spark, tables_dir, "documents"), model)
    return decode_pieces(encoded, model).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.crc32(F.col("text").cast("binary")).alias("text_crc32"))


def unshared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the boilerplate lines that several sources share."""
    return drop_shared_lines(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every 50th embedding among all others."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = _table(spark, tables_dir, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and where they are."""
    found = find_secrets(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", number("assign"), number("access"), number("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by 85 % overlap of their three-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), width=3, percent=85, band_rows=8)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the words and items that it shares with the benchmark."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination(docs, _table(spark, tables_dir, "benchmark"), width=13, percent=5)
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability under a byte model of six sevenths of them."""
    return score_texts(_table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each language's sources are apart in their words, and which words set one apart."""
    return compare_sources(_table(spark, tables_dir, "documents"), min_docs=10, top=10)
