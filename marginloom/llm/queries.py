"""Queries that run each operator on a full table in a data directory, using the corpus build settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each as ``<name>.parquet``. Large outputs are reported as checksums.
"""

import posixpath
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
)

from marginloom.llm.decontamination import find_contamination
from marginloom.llm.licenses import scan_licenses
from marginloom.llm.packing import pack_documents, explode_sequence_pieces
from marginloom.llm.quality_classifier import QualityClassifier, fit_quality_classifier
from marginloom.llm.quality_rules import apply_quality_rules
from marginloom.llm.sharding import assign_shards, write_shards
from marginloom.llm.simhash import group_near_duplicates
from marginloom.llm.token_files import read_token_files, write_token_files
from marginloom.llm.tokens import resolve_tokenizer_path
from marginloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    filter_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from marginloom.llm.warc import extract_page_id, read_archives, write_archives
from marginloom.operators.frames import create_local_df, use_all_cores
from marginloom.workspace import new_scratch_path

END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
TOKEN_FILE_TOKENIZER = "byte_bpe_50k.json"
MIN_QUALITY_SCORE = 0.3
SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "size")
ROW_OVERHEAD_BYTES = 8

SITE_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# Keywords for advertising, adult, gambling and pharmacy spam sites. They only block URLs that match no site rule.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def _load_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return use_all_cores(
        load_table(spark, data_dir, "documents").select("doc_id", "text", *columns)
    )


def load_sql_definition(name: str) -> str:
    """Load the DuckDB SQL definition of a result. The SQL refers to the input tables by name."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out of training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit the quality classifier, excluding the held-out labels."""
    labels = (
        load_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .withColumn("label", col("quality"))
    )
    return fit_quality_classifier(load_table(spark, data_dir, "documents"), labels)


def pack_and_list_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece with its token ids and their checksum."""
    sequences = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_ID
    )
    return explode_sequence_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_and_list_pieces(_load_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination metrics and a checksum of the matched item ids."""
    contamination = find_contamination(
        _load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's classifier score, prediction and holdout flag."""
    scored = train_classifier(spark, data_dir).score(_load_documents(spark, data_dir))
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with the position and text of every notice."""
    return scan_licenses(_load_documents(spark, data_dir)).select(
        "doc_id", "licenses", "notices"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, along with the deciding site rule or spam pattern."""
    site_rules = compile_site_rules(
        create_local_df(spark, SITE_RULES, "host string, path string, action string")
    )
    patterns = [(f"^{word}^", BLOCK) for word in SPAM_WORDS]
    spam_rules = compile_pattern_rules(
        create_local_df(spark, patterns, "pattern string, action string")
    )
    return filter_urls(
        load_table(spark, data_dir, "pages"), site_rules.unionByName(spam_rules)
    ).drop("url")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(_load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read them back and return each record's metadata."""
    output_path = output_dir or new_scratch_path(spark, "archives")
    write_archives(load_table(spark, data_dir, "pages"), output_path)
    return read_archives(spark, output_path).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
        "problem",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, distances from its language reference, and quality filter result."""
    return apply_quality_rules(_load_documents(spark, data_dir, "lang")).drop(
        "text", "lang"
    )


def shard_slots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents to shards of equal row counts, clustered by language, source and size, and return their slots."""
    content = coalesce(col("text").cast("binary"), lit(b""))
    size = length(content).cast("long") + ROW_OVERHEAD_BYTES
    docs = load_table(spark, data_dir, "documents").withColumn("size", size)
    sharded_docs = assign_shards(docs, SHARD_DIMENSIONS, SHARDS)
    return write_shards(
        sharded_docs, output_dir or new_scratch_path(spark, "shards")
    ).select(
        "doc_id",
        "size",
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to token files, then read them back and return a summary row per document."""
    output_path = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        _load_documents(spark, data_dir),
        output_path,
        resolve_tokenizer_path(TOKEN_FILE_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
