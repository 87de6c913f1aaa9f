"""Small test corpora. All texts are synthetic, including the deliberate edge cases."""

import os
import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

from marginloom.llm.queries import load_sql_definition
from marginloom.operators.frames import create_local_df

COMMON = {
    "en": "the of and to in is that it for was".split(),
    "de": "der die und den von zu das mit sich für".split(),
}
SYLLABLES = "ba ko mi tur sel van ra ne lo pi dre gal".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "ÉCOLE École ΟΔΟΣ. İx ß 漢字、かな 🙂 e\u0301 \u0301",
    "a\u00a0 b\u2003\n c\u3000 \u0085 d\x1c e\x00f",
    "it's  5,678.90 ... we'll\n\n\n  go, <|endoftext|> on.\r\n",
    "same line\nsame line\n \n \nsame line \nsame line",
    "x" * 30_000,
    "la " * 5_000,
]


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Generate sentences that mix random pseudowords with the language's stop words."""
    rng, parts = random.Random(seed), []
    for _ in range(words):
        pseudoword = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        word = (
            rng.choices(COMMON[lang], [1 / n for n in range(1, 11)])[0]
            if rng.random() < 0.35
            else pseudoword
        )
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0])
    return "".join(parts)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3, more: str = ""
) -> DataFrame:
    """Create a repartitioned DataFrame with ``doc_id``, ``text`` and any extra columns in the DDL string ``more``."""
    return create_local_df(
        spark, rows, "doc_id long, text string" + (more and f", {more}")
    ).repartition(num_partitions)


def run_reference_sql(name: str, data_dir: str) -> list[tuple]:
    """Run the named reference SQL query in DuckDB and return its rows sorted by ID."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            path = os.path.join(data_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')"
            )
        return sorted(connection.execute(load_sql_definition(name)).fetchall())
