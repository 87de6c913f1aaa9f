"""Streaming jobs for the purchase and supplier ledgers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    unix_date,
)

from marginloom.audits.ledgers import get_paint_supplier_vouchers
from marginloom.jobs.output import RESULT_TABLE, JobOutput
from marginloom.plans import purchases, supplier
from marginloom.streaming.feeds import read_table_stream
from marginloom.streaming.running import (
    build_append_writer,
    deduplicate_stream,
    run_available_now,
    totals_table,
    build_upsert_writer,
)

MATCH_WINDOW_DAYS = 30

# Number of salt values per voucher and time bucket. Must not change when a stream resumes from its checkpoint.
MATCH_SALTS = 8


def match_vouchers(
    purchase_ledger: DataFrame,
    supplier_ledger: DataFrame,
    window_days: int = MATCH_WINDOW_DAYS,
    salts: int = MATCH_SALTS,
) -> DataFrame:
    """Return distinct pairs of purchase and supplier postings for the same voucher at most ``window_days`` apart.

    Both sides are deduplicated, then joined on voucher and time bucket. Purchase postings are replicated to adjacent
    buckets, so a frequently reused voucher number is compared only with postings close in time. To reduce skew, the
    purchase side is salted by a hash of its timestamp and the supplier side is replicated across all ``salts`` values.
    """

    def get_distinct_postings(ledger: DataFrame, timestamp_alias: str) -> DataFrame:
        return deduplicate_stream(
            ledger.select("doc_no", col("loaded_at").alias(timestamp_alias))
        )

    def to_time_bucket(timestamp: Column) -> Column:
        return floor(unix_date(timestamp.cast("date")) / window_days)

    purchase_ts = col("purchase_loaded_at")
    supplier_ts = col("supplier_loaded_at")
    purchase_df = get_distinct_postings(
        get_paint_supplier_vouchers(purchase_ledger), "purchase_loaded_at"
    )
    supplier_df = get_distinct_postings(
        supplier.filter_voucher_lines(supplier_ledger), "supplier_loaded_at"
    )
    salted_supplier_df = supplier_df.withColumn(
        "salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    return (
        purchase_df.withColumn("salt", pmod(F.hash(purchase_ts), lit(salts)))
        .withColumn(
            "bucket",
            explode(
                sequence(
                    to_time_bucket(purchase_ts) - 1, to_time_bucket(purchase_ts) + 1
                )
            ),
        )
        .join(
            salted_supplier_df.withColumn("bucket", to_time_bucket(supplier_ts)),
            ["doc_no", "bucket", "salt"],
        )
        .filter(F.abs(purchase_ts - supplier_ts) <= make_dt_interval(lit(window_days)))
        .drop("bucket", "salt")
    )


def stream_supplier_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the monthly cost pools as supplier lines are posted. The state store holds unrounded sums."""
    with JobOutput(spark, "stream_supplier_spend", output_dir) as output:
        ledger = read_table_stream(data_dir, "supplier_ledger", output)
        monthly_spend_df = supplier.spend_by_month(supplier.classify_lines(ledger))
        table = totals_table(monthly_spend_df, output.path(RESULT_TABLE), ["period"])
        run_available_now(
            output,
            months=build_upsert_writer(monthly_spend_df, table),
            quarantine=build_append_writer(
                supplier.get_undated_lines(ledger), output.path("quarantine", "lines")
            ),
        )
        return table.read()


def stream_clean_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean purchase exports as they arrive, deduplicating invoices across overlapping exports."""
    with JobOutput(spark, "stream_clean_purchases", output_dir) as output:
        ledger = read_table_stream(data_dir, "purchase_ledger", output)
        invoices_df = deduplicate_stream(purchases.to_purchase_rows(ledger))
        run_available_now(
            output,
            invoices=build_append_writer(invoices_df, output.path(RESULT_TABLE)),
            quarantine=build_append_writer(
                purchases.get_invalid_date_invoices(ledger),
                output.path("quarantine", "invoices"),
            ),
        )
        return output.read(RESULT_TABLE, invoices_df.schema)


def stream_voucher_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salts: int = MATCH_SALTS,
) -> DataFrame:
    """Match the paint supplier's vouchers across both ledgers as postings arrive."""
    with JobOutput(spark, "stream_voucher_match", output_dir) as output:
        purchase_ledger = read_table_stream(data_dir, "purchase_ledger", output)
        matches_df = match_vouchers(
            purchase_ledger,
            read_table_stream(data_dir, "supplier_ledger", output),
            salts=salts,
        )
        run_available_now(
            output, matches=build_append_writer(matches_df, output.path(RESULT_TABLE))
        )
        return output.read(RESULT_TABLE, matches_df.schema)
