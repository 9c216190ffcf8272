"""From raw documents to token ids: five stages, each saved before the next reads it.

Rules and then a classifier drop poor documents, one document of each group of
near-duplicates stays, sources are mixed to their target weights, and the mix is
encoded.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.llm import jobs, mixing, pieces, quality_model, quality_rules, simhash
from wxarchive.plans.workspace import saved


#: Columns that the stages work with.
USED = ("doc_id", "text", "source")


def _on_own_columns(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` in what ``operator`` makes of them, whatever names it gives its own columns."""
    aside = {c: c if c in USED else f"_column_{i}" for i, c in enumerate(docs.columns)}
    return operator(docs.toDF(*aside.values())).select([F.col(f"`{held}`").alias(c) for c, held in aside.items()])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    NULL and empty texts don't. Repeated rows are judged alike, and columns other
    than ``text`` pass through under any name.
    """
    return _on_own_columns(docs, quality_rules.passing)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier finds good.

    It learns from the labels of documents that are still there. NULL texts count as
    empty, repeated rows are scored alike, and other columns pass through under any name.
    """
    def good(own: DataFrame) -> DataFrame:
        model = quality_model.train(own, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~jobs.held_out())
        return quality_model.score_documents(own, model, keep=tuple(own.columns)).where(F.col("score") >= jobs.GOOD)

    return _on_own_columns(docs, good)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id.

    Documents without an id come last in their group. NULL, empty and blank texts
    form one group with others of the same fingerprint, repeated rows leave one, and
    rows that differ in any column are told apart.
    """
    return _on_own_columns(docs, simhash.one_of_each_group)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources repeats them.

    NULL is a source of its own. NULL and empty texts have no words to fill a target
    with, and repeated rows stay or go together. Other columns pass through under any name.
    """
    def repeated(own: DataFrame) -> DataFrame:
        mixed = mixing.mix_sources(own).where("repeats > 0")
        return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("repeats"))))

    return _on_own_columns(docs, repeated)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document of the mix, with its ``doc_id``.

    NULL and empty texts have no ids, repeated rows one row each; other columns are left out.
    """
    return pieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
