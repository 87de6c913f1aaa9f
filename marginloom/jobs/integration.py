"""Integration stage: allocate costs, run data quality checks and export the margin report."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from marginloom.audits.coverage import find_unmatched_articles
from marginloom.audits.production import count_undefined_shares
from marginloom.audits.reconciliation import reconcile_months
from marginloom.functions.dates import DEFAULT_YEAR
from marginloom.jobs.handover import validate_handoffs_complete
from marginloom.jobs.ingest import load_records, open_drop_folder
from marginloom.jobs.output import RESULT_TABLE, JobOutput
from marginloom.operators.ordering import sort_for_write
from marginloom.plans import handoff
from marginloom.plans.allocation import (
    REPORT_COLUMNS,
    AreaTotals,
    allocate_costs,
    report_order,
)
from marginloom.plans.articles import known_articles
from marginloom.plans.margins import allocate_customer_months, billing_aggregates
from marginloom.plans.production import conform_handoff
from marginloom.reports.months import headline_totals
from marginloom.session import run_concurrently
from marginloom.sources.delimited import write_dashboard_csv
from marginloom.sources.folders import (
    DropFolder,
    file_name_matches,
    small_file_settings,
)
from marginloom.sources.tables import read_table


def run_integration_stage(
    rows: DataFrame,
    spend: DataFrame,
    master: DataFrame,
    control_totals: DataFrame,
    output: JobOutput,
    row_key: Sequence[str],
    labour_order: Column,
) -> DataFrame:
    """Store and export the margin report for conformed rows, and write three data quality checks to ``checks/``.

    The checks reuse the allocation totals. Failed checks are logged and never modify or block the report.
    """
    totals = (
        AreaTotals.of(rows, labour_order, billing_aggregates())
        .with_spend(spend)
        .with_months_settled()
    )

    def publish_report() -> DataFrame:
        report_df = output.store(RESULT_TABLE, allocate_costs(rows, totals, row_key))
        output.export(
            sort_for_write(report_df, report_order(row_key)).select(*REPORT_COLUMNS),
            write_dashboard_csv,
        )
        return report_df

    def check_coverage() -> None:
        output.store("checks/orphan_articles", find_unmatched_articles(rows, master))
        output.warn_if_any(
            "checks/orphan_articles", "reported articles are missing from the master"
        )

    def check_denominators() -> None:
        metrics = {
            name: F.sum(name) for name in ("zero_month_rows", "zero_customer_rows")
        }
        output.store(
            "checks/zero_denominators", count_undefined_shares(totals), **metrics
        )
        output.warn_if_any(
            "zero_month_rows", "rows have no costs because their month's area is zero"
        )
        output.warn_if_any(
            "zero_customer_rows",
            "rows have no revenue because their customer's area is zero",
        )

    def check_totals() -> None:
        reconciliation_df = reconcile_months(
            headline_totals(allocate_customer_months(totals)), control_totals
        )
        reported_df = reconciliation_df.filter(col("actual").isNotNull())
        output.store(
            "checks/control_totals",
            reported_df,
            failed_checks=count_if(col("verdict") == "fail"),
        )
        output.warn_if_any(
            "failed_checks",
            "monthly totals are out of tolerance against the control totals",
        )

    return run_concurrently(
        output.spark, publish_report, check_coverage, check_denominators, check_totals
    )[0]


def integrate_handoff(
    folder: DropFolder,
    control_totals: DataFrame,
    output: JobOutput,
    default_year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Run the integration stage on a folder of CSV handoffs.

    There is no defined order across files, so each month uses its maximum labour value.
    """
    readers = {
        "production": handoff.read_production_records,
        "spend": handoff.read_spend_records,
        "articles": handoff.read_article_records,
    }
    with small_file_settings(output.spark):
        load_tasks = (
            partial(load_records, reader, folder, name, output)
            for name, reader in readers.items()
        )
        production_df, spend_df, articles_df = run_concurrently(
            output.spark, *load_tasks
        )
    report_df = run_integration_stage(
        conform_handoff(production_df, default_year),
        handoff.sum_desk_spend(spend_df, default_year),
        known_articles(articles_df),
        control_totals,
        output,
        row_key=["record_id"],
        labour_order=-col("labour"),
    )
    return report_df.drop("record_id")


def profitability_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    default_year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Read the three CSV handoffs from ``folder`` (default: the restored archive) and publish the margin report."""
    with JobOutput(spark, "profitability_job", output_dir) as output:
        if folder:
            validate_handoffs_complete(spark, folder)
        file_filter = file_name_matches(
            handoff.PRODUCTION_FILE, handoff.SPEND_FILE, handoff.ARTICLES_FILE
        )
        files = open_drop_folder(spark, data_dir, "handoff_files", folder, file_filter)
        return integrate_handoff(
            files, read_table(spark, data_dir, "control_totals"), output, default_year
        )
