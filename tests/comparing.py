"""Helpers for comparing Spark results with expected rows and the reference SQL."""

import codecs
import csv
import io
import json
import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from marginloom.catalog import build_sql_statement
from marginloom.sources.tables import SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(str(data_dir), name)
        if os.path.exists(path):
            files = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    """Run the named reference SQL query in DuckDB and return its rows."""
    return (
        connect_duckdb(data_dir)
        .sql(build_sql_statement(name))
        .to_arrow_table()
        .to_pylist()
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Only doubles are compared with a tolerance."""
    left, right = (
        [tuple(row) for row in (r.collect() if isinstance(r, DataFrame) else r)]
        for r in (actual, expected)
    )
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    float_indices = {
        index
        for row in left + right
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list[tuple]:
        indices = sorted(range(len(row)), key=lambda index: index in float_indices)
        return [
            (row[index] is None, 0 if row[index] is None else row[index])
            for index in indices
        ]

    for left_row, right_row in zip(
        sorted(left, key=sort_key), sorted(right, key=sort_key)
    ):
        assert len(left_row) == len(right_row) and all(
            map(_values_match, left_row, right_row)
        ), f"{left_row} != {right_row}"


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, name: str
) -> None:
    """Assert that the result has the same columns, types and rows as the named reference SQL query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connection.sql(build_sql_statement(name)).to_arrow_table()
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def read_exported_records(
    output_dir: Path, separator: str = ",", marked: bool = False
) -> list[dict[str, str]]:
    """Read exported CSV records in filename order. Each file must have a byte order mark if and only if ``marked``."""
    files = sorted((output_dir / "export").glob("*.csv"))
    assert files and all(
        file.read_bytes().startswith(codecs.BOM_UTF8) == marked for file in files
    )
    streams = (
        io.StringIO(file.read_bytes().decode("utf-8-sig"), newline="") for file in files
    )
    return [
        record
        for stream in streams
        for record in csv.DictReader(stream, delimiter=separator)
    ]


def summary(output_dir: Path) -> dict:
    """Load a job's ``summary.json``."""
    return json.loads((output_dir / "summary.json").read_text())


def read_parquet_columns(path: Path, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    return list(zip(*pq.read_table(path, columns=list(columns)).to_pydict().values()))
