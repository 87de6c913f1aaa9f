"""Salted joins for skewed data, where one join key holds a large share of the rows.

Adaptive query execution cannot split a skewed join whose other side is an aggregate on the join keys, which is the
common case here: rows joined back to their own totals. Hot keys are salted instead. Their rows are distributed over
several slices (salt buckets) and their lookup row is replicated to each slice; all other keys are joined unsalted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from marginloom.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.marginloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20

ROWS_PER_SLICE_SETTING = "spark.marginloom.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 50_000

# The hot key list is broadcast, at 12 bytes per key. Keys beyond this limit are still joined in full, just unsalted,
# and each of them holds less than 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000
MAX_SLICES = 16_384

# Rows sampled per slice when estimating row counts per key; enough to be accurate to within a few percent.
_SAMPLES_PER_SLICE = 500

SLICE = "_slice"


def rows_per_slice(spark: SparkSession) -> int:
    """Return the target row count per slice. Keys with more rows than this are salted."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


@dataclass(frozen=True)
class HotKeys:
    """Hashes and slice counts of the keys too large for one task. ``slices`` is None if there are no hot keys.

    The hot key list affects only partitioning, never the result.
    """

    keys: tuple[str, ...]
    slices: DataFrame | None

    @classmethod
    def from_counts(
        cls, counts: DataFrame, keys: Sequence[str], rows: Column
    ) -> "HotKeys":
        """Identify hot keys from precomputed row counts, given as one row per key."""
        spark = counts.sparkSession
        num_slices = least(ceil(rows / rows_per_slice(spark)), lit(MAX_SLICES)).cast(
            "int"
        )
        hot_keys = (
            counts.select(
                xxhash64(*keys).alias("_key_hash"), num_slices.alias("_slices")
            )
            .filter(col("_slices") > 1)
            .orderBy(desc("_slices"))
            .limit(MAX_HOT_KEYS)
            .groupBy("_key_hash")
            .agg(F.max("_slices").alias("_slices"))
            .toArrow()
        )
        return cls(
            tuple(keys), spark.createDataFrame(hot_keys) if hot_keys.num_rows else None
        )

    @classmethod
    def estimate(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Identify hot keys from a sample of the key columns (1% of rows by default)."""
        fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice(df.sparkSession))
        counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
        return cls.from_counts(counts, keys, col("count") / fraction)

    def deal(self, df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
        """Add the ``SLICE`` salt column. It is a hash of ``salt_by``, so it is deterministic across task retries."""
        if self.slices is None:
            return df.withColumn(SLICE, lit(0))
        salt = pmod(xxhash64(*salt_by), col("_slices")).cast("int")
        return self.with_slice_count(df).withColumn(SLICE, salt).drop("_slices")

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        salt_by: Sequence[str],
        how: str = "inner",
        hashed: bool = False,
    ) -> DataFrame:
        """Join facts to a lookup with few rows per key. ``salt_by`` must vary among fact rows that share a key.

        ``hashed`` requests a shuffle hash join (no sort or broadcast). Use it with narrow lookups, since each task
        holds its lookup partition in memory.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join would return the copies of unmatched lookup rows"
            )
        if facts.select(*self.keys).dtypes != lookup.select(*self.keys).dtypes:
            raise TypeError(
                f"the keys {', '.join(self.keys)} must have the same types on both sides to hash alike"
            )
        if self.slices is None:
            return facts.join(
                lookup.hint("shuffle_hash") if hashed else lookup, list(self.keys), how
            )
        all_salts = explode(sequence(lit(0), col("_slices") - 1))
        salted_lookup = (
            self.with_slice_count(lookup).withColumn(SLICE, all_salts).drop("_slices")
        )
        salted_lookup = salted_lookup.hint("shuffle_hash") if hashed else salted_lookup
        return (
            self.deal(facts, salt_by)
            .join(salted_lookup, [*self.keys, SLICE], how)
            .drop(SLICE)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into hot-key rows and all other rows, without a shuffle."""
        if self.slices is None:
            return df.limit(0), df
        hot_keys = broadcast(self.slices)
        is_hot = xxhash64(*self.keys) == self.slices["_key_hash"]
        return df.join(hot_keys, is_hot, "left_semi"), df.join(
            hot_keys, is_hot, "left_anti"
        )

    def with_slice_count(self, df: DataFrame) -> DataFrame:
        """Add ``_slices``, the number of slices for each row's key."""
        if self.slices is None:
            return df.withColumn("_slices", lit(1))
        return (
            df.withColumn("_key_hash", xxhash64(*self.keys))
            .join(broadcast(self.slices), "_key_hash", "left")
            .withColumn("_slices", coalesce("_slices", lit(1)))
            .drop("_key_hash")
        )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    hashed: bool = False,
) -> DataFrame:
    """Return the same rows as ``facts.join(lookup, keys, how)``, salting the hot keys of ``facts`` to avoid skew."""
    return HotKeys.estimate(facts, keys).join(facts, lookup, salt_by, how, hashed)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Materialize and measure a lookup of unknown size, then use a broadcast join if small, else a salted join."""
    lookup = materialize(lookup)
    broadcast_threshold = int(
        lookup.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    size_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= broadcast_threshold:
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, salt_by, how)
