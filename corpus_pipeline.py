"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the labels and the benchmark.
Every stage except the last is a filter that returns the retained documents unchanged. The cheap quality filters run
first, so that deduplication does not keep a low-quality copy instead of a good one.

All stages process text of any length without truncation, return an empty result for empty input, and accept nulls in
any column. Extra columns pass through the filters unchanged, whatever their names, and are ignored by packing.
"""

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from marginloom.llm.decontamination import find_contamination
from marginloom.llm.quality_rules import apply_quality_rules
from marginloom.llm.queries import (
    MIN_QUALITY_SCORE,
    load_table,
    pack_and_list_pieces,
    train_classifier,
)
from marginloom.llm.simhash import drop_near_duplicates
from marginloom.operators.frames import use_all_cores
from marginloom.workspace import new_scratch_path


def _filter_documents(
    docs: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    condition: Column,
    *input_cols: str,
) -> DataFrame:
    """Filter documents on the output of ``transform``. A struct protects the original columns from being overwritten."""
    nested_df = use_all_cores(docs).select(struct("*").alias("row"))
    return (
        transform(nested_df.select("row", *(f"row.{name}" for name in input_cols)))
        .filter(condition)
        .select("row.*")
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or atypical of its language. Duplicates are kept."""
    return _filter_documents(docs, apply_quality_rules, col("kept"), "text", "lang")


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the threshold. Null text is scored as empty, and duplicates are kept.

    The model is trained on the labelled documents in ``sf_dir``, since the previous stage leaves few negative
    examples. If there are no labels, all documents are kept.
    """
    return _filter_documents(
        docs,
        train_classifier(spark, sf_dir).score,
        col("score") >= MIN_QUALITY_SCORE,
        "text",
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Null and wordless texts form one group."""
    return drop_near_duplicates(use_all_cores(docs), shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null texts and duplicates are kept."""
    benchmark = load_table(spark, sf_dir, "benchmark")
    return _filter_documents(
        docs, lambda df: find_contamination(df, benchmark), ~col("contaminated"), "text"
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences and return the pieces with their token ids. Null text yields only EOS."""
    return pack_and_list_pieces(use_all_cores(docs.select("doc_id", "text")))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to a new subdirectory and read by the next stage."""
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        stage_path = posixpath.join(base_dir, name)
        result.write.parquet(stage_path)
        docs = spark.read.schema(result.schema).parquet(stage_path)
    return docs
