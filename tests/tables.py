"""Helpers to build and write small input tables for tests."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marginloom.sources.tables import SCHEMAS, table_path

LOADED_AT = datetime(2025, 2, 1, 9)

Rows = Iterable[tuple | Mapping[str, object]]


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or mappings, converting values in decimal columns to Decimal."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    decimal_cols = {
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    }
    records = []
    for row_id, row in enumerate(rows, 1):
        values = (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        record = {
            "row_id": row_id,
            "entry_id": row_id,
            "source_file": "a.xls",
            "loaded_at": LOADED_AT,
            **values,
        }
        records.append(
            {
                k: Decimal(str(v)) if k in decimal_cols and v is not None else v
                for k, v in record.items()
            }
        )
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write each input table as a single Parquet file and return the data directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[table_name], rows),
            table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def add_part_file(data_dir: Path, table_name: str, rows: Rows) -> None:
    """Append a Parquet part file to an input table stored as a directory."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def make_file_table_rows(files: Mapping[str, bytes]) -> list[tuple]:
    """Build file table rows from a mapping of paths to file contents."""
    return [(path, LOADED_AT, content) for path, content in files.items()]


def write_folder(folder: Path, files: Mapping[str, bytes]) -> str:
    """Write files to a drop folder and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)
