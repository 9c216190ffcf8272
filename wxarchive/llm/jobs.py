"""Runnable jobs: each reads its tables below a folder and returns a DataFrame.

Tokenizer files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.llm import licenses, mixing, nearest, packing, pieces, quality_model, quality_rules, simhash, token_files, warc

#: Score from which a document counts as good.
GOOD = 0.7


def held_out() -> Column:
    """Documents that the quality classifier never learns from, to measure it on: a quarter, by id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """SentencePiece ids of every document: ``doc_id, ids, n_tokens, verified, restored``."""
    return pieces.encode_texts(spark.read.parquet(f"{root}/documents.parquet"), model or _tokenizer("piece_bpe_32k.model"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives that hold each payload once, and read the archives back.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """
    index = warc.write_archives(spark.read.parquet(f"{root}/pages.parquet"), "page_id", "url", "html")
    records = warc.read_archives(warc.write_deduplicated(warc.resolve_revisits(index)))
    return records.select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    judged = quality_rules.judge(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return judged.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept", "rejected_by")


def write_token_ids(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files and read them back: ``doc_id, start, n_tokens, ids_crc32``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return token_files.read_token_counts(token_files.write_token_files(docs, tokenizer or _tokenizer("byte_bpe_50k.json")))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of the sources takes from each document: ``doc_id, size, source_size, target, taken``."""
    mixed = mixing.mix_sources(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document: ``doc_id, fingerprint, component_id``."""
    return simhash.near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents: ``doc_id, license, coverage, start, end``."""
    return licenses.scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))


def most_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best inner products of every 50th vector with all others: ``query_id, rank, vec_id, score``."""
    vectors = nearest.quantized(spark.read.parquet(f"{root}/embeddings.parquet"))
    return nearest.top_inner_products(vectors, F.col("vec_id") % 50 == 0)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a model that never saw a quarter of the labels.

    Returns ``doc_id, held_out, score, predicted``.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = quality_model.train(docs, spark.read.parquet(f"{root}/labels.parquet"), ~held_out())
    scored = quality_model.score_documents(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def pack_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens, each document ending with id 1.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` per piece of a document.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    packed = packing.pack_texts(docs, tokenizer or _tokenizer("byte_bpe_50k.json"), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("example_tokens").alias("doc_tokens"),
                         "sequence_id", "offset")
