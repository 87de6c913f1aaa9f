"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source: str
) -> None:
    """Fail fast if required columns are missing, reporting the source and every missing column."""
    available = df.columns
    missing = [name for name in required_columns if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the column(s) {', '.join(missing)}; it has {', '.join(available)}"
        )


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame. Using Arrow embeds the rows in the plan, so no Python task is launched."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_parsed_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where an expensive-to-parse column is not null.

    Predicate pushdown would copy the parsing expression into a plain filter below the projection, parsing every row
    twice. The ``explode`` prevents this, because a filter on a generator's output is not pushed down.
    """
    return df.withColumn(column, explode(array(column))).where(col(column).isNotNull())


def use_all_cores(
    df: DataFrame, splits_per_core: float = 2, by: Sequence[str] = ()
) -> DataFrame:
    """Repartition a scan that has too few splits to use all cores, ahead of expensive per-row work.

    Large inputs have enough splits and are not shuffled. The default allows for splits that contain no row group.
    Partitioning ``by`` the keys of the next join or aggregation avoids a second shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *by)
        if df.rdd.getNumPartitions() < splits_per_core * cores
        else df
    )
