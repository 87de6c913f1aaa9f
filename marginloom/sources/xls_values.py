"""Decode legacy cell records, using a join for shared strings and column expressions for other types.

Values are formatted as the same text an XLSX file would store, so downstream stages are independent of the format.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    lit,
    regexp_replace,
    shiftleft,
    shiftright,
    when,
)

from marginloom.sources.xls import BOOLERR, ERRORS, FORMULA, LABELSST, NUMBER, RK, SST


def resolve_values(records_df: DataFrame) -> DataFrame:
    """Populate each record's ``cell_value`` from its ``kind`` and ``bits``, and drop empty cells.

    ``SST`` rows hold the shared strings for their ``file_no``, with the string index in ``bits``. Rows with a null
    ``kind`` pass through unchanged. ``records_df`` is scanned more than once.
    """
    record_type = col("kind")
    bits = col("bits")
    value = col("cell_value")
    # A formula's result is a double unless its top two bytes are 0xFFFF.
    is_number = record_type.isin(NUMBER, RK) | (
        (record_type == FORMULA) & (shiftright(bits, 48) != -1)
    )
    sst_df = records_df.filter(record_type == SST).select(
        "file_no", "bits", "cell_value"
    )
    string_cells_df = (
        records_df.filter(record_type == LABELSST)
        .drop("cell_value")
        .join(sst_df, ["file_no", "bits"])
    )
    numeric_cells_df = (
        records_df.filter(is_number)
        .withColumn(
            "cell_value",
            when(record_type == RK, _unpack_rk(bits)).otherwise(_bits_to_double(bits)),
        )
        .withColumn("cell_value", _number_to_string(value))
    )
    other_rows_df = records_df.filter(
        record_type.isNull() | ~(is_number | record_type.isin(SST, LABELSST))
    ).withColumn(
        "cell_value", coalesce(value, _decode_boolean_or_error(record_type, bits))
    )
    cells_df = other_rows_df.unionByName(numeric_cells_df).unionByName(string_cells_df)
    return cells_df.filter(record_type.isNull() | is_number | (value != "")).drop(
        "kind", "bits", "file_no"
    )


def _extract_bits(bits: Column, start: int, width: int) -> Column:
    return shiftright(bits, start).bitwiseAND((1 << width) - 1)


def _bits_to_double(bits: Column) -> Column:
    """Interpret 64 bits as an IEEE 754 double. Scaling by a power of two is exact."""
    exponent = _extract_bits(bits, 52, 11)
    fraction = _extract_bits(bits, 0, 52)
    magnitude = (
        when(exponent == 0, fraction * 2.0**-1074)
        .when(exponent < 0x7FF, (fraction + (1 << 52)) * F.pow(2.0, exponent - 1075))
        .when(fraction == 0, float("inf"))
        .otherwise(float("nan"))
    )
    return magnitude * when(bits < 0, -1.0).otherwise(1.0)


def _unpack_rk(packed: Column) -> Column:
    """Decode an RK number: a 30-bit integer or the high 30 bits of a double, optionally divided by 100."""
    payload = shiftright(packed, 2)
    number = when(_extract_bits(packed, 1, 1) == 1, payload.cast("double")).otherwise(
        _bits_to_double(shiftleft(payload, 34))
    )
    return number / when(_extract_bits(packed, 0, 1) == 1, 100.0).otherwise(1.0)


def _format_doubles(numbers: pa.Array) -> pa.Array:
    return pa.array(
        [None if number is None else repr(number) for number in numbers.to_pylist()],
        pa.string(),
    )


def _number_to_string(number: Column) -> Column:
    """Format a number as the shortest string that round-trips, without a trailing ``.0``.

    Before Java 19, a cast can produce extra digits, such as 1.9999999999999998E23 for 2e+23. The cast is therefore used
    only for up to 15 digits without an exponent. Other values are formatted by a Python UDF.
    """
    cast_text = number.cast("string")
    is_short = cast_text.rlike(r"\A-?[0-9.]{1,16}\z")
    udf_text = arrow_udf(_format_doubles, "string")(when(~is_short, number))
    return regexp_replace(coalesce(udf_text, cast_text), r"\.0\z", "")


def _decode_boolean_or_error(record_type: Column, bits: Column) -> Column:
    """Decode a boolean to 0 or 1, or an error code to its name. Formula text results follow in a STRING record."""
    error_names = create_map(*(lit(item) for entry in ERRORS.items() for item in entry))
    byte0, byte1, byte2 = (
        _extract_bits(bits, start, 8).cast("int") for start in (0, 8, 16)
    )
    return (
        when(
            record_type == BOOLERR,
            when(byte1 == 0, byte0.cast("string")).otherwise(error_names[byte0]),
        )
        .when((record_type == FORMULA) & (byte0 == 1), byte2.cast("string"))
        .when((record_type == FORMULA) & (byte0 == 2), error_names[byte2])
    )
