"""CSV readers and writers for the company's two dialects: regional (semicolons, decimal commas) and standard."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, regexp_replace, substr
from pyspark.sql.types import FractionalType, StringType, StructField, StructType

from marginloom.functions.numbers import format_decimal_comma
from marginloom.operators.frames import create_local_df
from marginloom.sources.filesystem import qualify_path, move_to_backup
from marginloom.sources.folders import (
    DropFolder,
    is_unsupported_path,
    file_name_matches,
    unescape_path,
)

BYTE_ORDER_MARK = "\ufeff"
REGIONAL_SEPARATOR = ";"

# CSV files with quoted line breaks are not splittable, so each file must be read by a single task.
RECORDS_PER_FILE = 200_000

_MALFORMED = "_malformed"

# Spark's parser allocates four bytes per column up to maxColumns and fails the job on a wider record. A record cannot
# have more fields than its file has bytes, so maxColumns is derived from the file size, capped at 16 MB per task.
_USUAL_FIELDS, _MOST_FIELDS = 20_480, 1 << 22

# Doubling a quote is the only form of escaping. By default, Spark treats a backslash or NUL as an escape character.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def read_drop_folder_csv(
    folder: DropFolder, pattern: str, headers: Mapping[str, str], separator: str = ","
) -> DataFrame:
    """Read a drop folder's matching files with ``read_csv_records``, handling unsupported paths and wide records."""
    spark = folder.listing.sparkSession
    max_columns = min(max(folder.largest + 2, _USUAL_FIELDS), _MOST_FIELDS)
    if not folder.files:
        return create_local_df(
            spark,
            [],
            ", ".join(
                f"{name} string" for name in ("file_path", *headers, "malformed")
            ),
        )
    records = read_csv_records(
        spark, folder.location, pattern, headers, separator, max_columns
    )
    if staging_dir := folder.only(file_name_matches(pattern)).stage_awkward_files():
        staged_records = read_csv_records(
            spark, staging_dir, "*", headers, separator, max_columns
        )
        direct_records = records.filter(~is_unsupported_path(col("file_path")))
        return direct_records.unionByName(
            staged_records.withColumn("file_path", unescape_path(col("file_path")))
        )
    return records


def read_csv_records(
    spark: SparkSession,
    folder: str,
    pattern: str,
    headers: Mapping[str, str],
    separator: str = ",",
    max_columns: int = _USUAL_FIELDS,
) -> DataFrame:
    """Read the matching CSV files that Spark finds under ``folder`` into string columns, mapped by position.

    ``headers`` maps output column names to CSV header names, in file order. The result also includes ``file_path``
    and ``malformed``, which holds the raw record if its field count is wrong. Numeric parsing is left to the
    caller because Spark's parser reads ``1234,56`` as 123456.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in (*headers.values(), _MALFORMED)]
    )
    # A fixed line separator preserves line breaks in quoted fields and allows files to mix LF with CRLF.
    # With CRLF, this leaves a trailing carriage return on the last field, which is removed below.
    records = spark.read.csv(
        folder,
        recursiveFileLookup=True,
        pathGlobFilter=re.sub(r"([?\[\]{}\\])", r"\\\1", pattern),
        maxColumns=max_columns,
        schema=schema,
        sep=separator,
        header=True,
        multiLine=True,
        **_QUOTE_OPTIONS,
        lineSep="\n",
        columnNameOfCorruptRecord=_MALFORMED,
    )
    fields = {field: col(f"`{header}`") for field, header in headers.items()}
    last_field = list(fields)[-1]
    fields[last_field] = nullif(
        regexp_replace(fields[last_field], r"\r\z", ""), lit("")
    )
    is_blank_line = col(_MALFORMED).eqNullSafe("")
    relative_path = substr(
        unescape_path(col("_metadata.file_path")),
        lit(len(qualify_path(spark, folder).rstrip("/")) + 2),
    )
    return records.filter(~is_blank_line).select(
        relative_path.alias("file_path"),
        *(value.alias(field) for field, value in fields.items()),
        col(_MALFORMED).alias("malformed"),
    )


def write_csv(
    frame: DataFrame,
    folder: str,
    separator: str = ",",
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write UTF-8 CSV with headers, backing up existing output. Strings are preserved; nulls become empty fields.

    ``records_per_file`` limits the records in each file, with 0 meaning no limit. A user-configured
    ``spark.sql.files.maxRecordsPerFile`` takes precedence.
    """
    move_to_backup(frame.sparkSession, folder)
    configured_limit = int(
        frame.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")
    )
    frame.write.option("maxRecordsPerFile", configured_limit or records_per_file).csv(
        folder,
        sep=separator,
        header=True,
        **_QUOTE_OPTIONS,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_dashboard_csv(frame: DataFrame, folder: str) -> None:
    """Write standard CSV files with a leading byte order mark, which desktop tools need to detect UTF-8."""
    first_column = frame.columns[0]
    # Write one file per task so file names follow the sort order; a task's names sort correctly only up to 1,000 files.
    write_csv(
        frame.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column),
        folder,
        records_per_file=0,
    )


def write_semicolon_csv(frame: DataFrame, folder: str) -> None:
    """Write semicolon-delimited regional CSV, formatting fractional numbers with a decimal comma and two decimals."""
    fractional_columns = [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, FractionalType)
    ]
    formatted = frame.withColumns(
        {name: format_decimal_comma(col(name)) for name in fractional_columns}
    )
    write_csv(formatted, folder, REGIONAL_SEPARATOR)
