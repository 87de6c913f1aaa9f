"""Monthly close pipeline: runs all stages, from raw workbooks and ledgers to the exported margin report."""

from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, split, struct

from marginloom.jobs import ingest, stages
from marginloom.jobs.handover import get_handoff_record_counts
from marginloom.jobs.integration import integrate_handoff, run_integration_stage
from marginloom.jobs.output import RESULT_TABLE, JobOutput, log
from marginloom.operators.frames import union_by_name
from marginloom.plans import article_sheets, ledger_sheets, purchases, sheets, supplier
from marginloom.plans.production import conform_consolidated
from marginloom.session import run_concurrently
from marginloom.sources.folders import DropFolder, file_name_matches, table_fingerprint
from marginloom.sources.tables import read_table, table_path
from marginloom.sources.workbooks import DecodedWorkbooks, decode_workbooks


class Stage(NamedTuple):
    """A stage's callable, plus the input fingerprints and arguments that its result depends on."""

    run: Callable[[JobOutput], DataFrame]
    inputs: Sequence[object]


class Source:
    """An input source: a table in the data directory, or a drop folder that overrides an archive table."""

    def __init__(
        self, spark: SparkSession, data_dir: str, table: str, folder: str | None = None
    ) -> None:
        self.table = partial(read_table, spark, data_dir, table)
        self._folder = DropFolder.walk(spark, folder) if folder else None
        self.state = (
            self._folder.fingerprint()
            if folder
            else table_fingerprint(spark, table_path(data_dir, table))
        )

    def files(self, file_filter: Column) -> DropFolder:
        """Return the files matching ``file_filter``. Archives are extracted lazily, so reused stages skip that cost."""
        return (
            self._folder.only(file_filter)
            if self._folder
            else DropFolder.restore(self.table().filter(file_filter))
        )


def _open_sources(
    spark: SparkSession, data_dir: str, **folders: str | None
) -> list[Source]:
    return run_concurrently(
        spark, *(partial(Source, spark, data_dir, *entry) for entry in folders.items())
    )


def run_or_reuse(close: JobOutput, name: str, stage: Stage) -> DataFrame:
    """Reuse a stage's stored result if it already finished with the same inputs; otherwise run it from scratch."""
    output = JobOutput(
        close.spark, name, close.path(name), " ".join(map(str, stage.inputs))
    )
    if output.resume():
        log.info("%s is reused from %s", name, output.folder)
        result_df = close.spark.read.parquet(output.path(RESULT_TABLE))
    else:
        with output:
            result_df = stage.run(output)
    close.counts[name] = output.counts[RESULT_TABLE]
    if "files_found" in output.counts:
        close.counts[f"{name}_files"] = output.counts["files_found"]
    return result_df


def _run_close(
    close: JobOutput,
    control_source: Source,
    workbook_key: Sequence[str],
    **upstream: Stage,
) -> DataFrame:
    """Run the upstream stages concurrently, then run the integration stage once all have succeeded.

    Each month's labour comes from its first workbook, sorted by the ``workbook_key`` columns from last to first.
    """
    tasks = (
        partial(run_or_reuse, close, name, stage) for name, stage in upstream.items()
    )
    stage_results = dict(zip(upstream, run_concurrently(close.spark, *tasks)))
    integrate = partial(
        run_integration_stage,
        conform_consolidated(stage_results["production"]),
        stage_results["supplier_spend"],
        stage_results["articles"],
        control_source.table(),
        row_key=[*workbook_key, "row_no"],
        labour_order=struct(*reversed(workbook_key)),
    )
    inputs = [*(stage.inputs for stage in upstream.values()), control_source.state]
    return run_or_reuse(close, "integration", Stage(integrate, inputs))


def full_close_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    production_pattern: str = sheets.WORKBOOK_PATTERN,
    purchase_prefixes: Sequence[str] = purchases.INVOICE_PREFIXES,
    supplier_prefixes: Sequence[str] = supplier.VOUCHER_PREFIXES,
    labour_columns: Sequence[int] = sheets.LABOUR_COLUMNS,
    read_thousands: bool = False,
) -> DataFrame:
    """Run the four upstream stages concurrently, then the integration stage, and return the margin report.

    Each stage writes to its own subdirectory of ``output_dir``. A rerun with the same ``output_dir`` reuses finished
    stages whose input files and arguments are unchanged. Production workbooks are read from ``folder`` if given,
    otherwise from the archive in ``data_dir``. The ledgers and the article list are read from tables.
    """
    with JobOutput(spark, "full_close_job", output_dir) as close:
        tables = dict.fromkeys(
            ["purchase_ledger", "supplier_ledger", "article_sheet", "control_totals"]
        )
        (
            drop_source,
            purchase_source,
            supplier_source,
            article_source,
            control_source,
        ) = _open_sources(spark, data_dir, workbook_files=folder, **tables)

        def consolidate_production(output: JobOutput) -> DataFrame:
            decoded_df = decode_workbooks(
                drop_source.files(file_name_matches(production_pattern)),
                sheets.PRODUCTION_SHEETS,
            )
            cells_df = ingest.store_cells(decoded_df, output).rows
            return stages.run_production_stage(
                cells_df, output, production_pattern, labour_columns
            )

        return _run_close(
            close,
            control_source,
            ["file_path"],
            purchases=Stage(
                lambda output: stages.run_purchases_stage(
                    purchase_source.table(), output, purchase_prefixes
                ),
                [purchase_source.state, *purchase_prefixes],
            ),
            supplier_spend=Stage(
                lambda output: stages.run_supplier_stage(
                    supplier_source.table(), output, supplier_prefixes, read_thousands
                ),
                [supplier_source.state, *supplier_prefixes, read_thousands],
            ),
            production=Stage(
                consolidate_production,
                [drop_source.state, production_pattern, *labour_columns],
            ),
            articles=Stage(
                lambda output: stages.run_article_stage(article_source.table(), output),
                [article_source.state],
            ),
        )


def close_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    legacy_folder: str | None = None,
    article_folder: str | None = None,
    production_pattern: str = sheets.WORKBOOK_PATTERN,
    purchase_pattern: str = ledger_sheets.PURCHASE_PATTERN,
    supplier_pattern: str = ledger_sheets.SUPPLIER_PATTERN,
    article_pattern: str = article_sheets.ARTICLE_PATTERN,
    supplier_sheet: str = ledger_sheets.SUPPLIER_SHEET,
    purchase_prefixes: Sequence[str] = purchases.INVOICE_PREFIXES,
    supplier_prefixes: Sequence[str] = supplier.VOUCHER_PREFIXES,
    labour_columns: Sequence[int] = sheets.LABOUR_COLUMNS,
    read_thousands: bool = False,
) -> DataFrame:
    """Run the full close directly from current and legacy spreadsheets, and return the margin report.

    Production and both ledgers are read from the union of the drop and legacy folders; ``source`` records the origin.
    Any folder not given is restored from its archive in ``data_dir``. Reruns behave as in ``full_close_job``.
    """
    with JobOutput(spark, "close_from_workbooks", output_dir) as close:
        folders = {
            "workbook_files": folder,
            "legacy_files": legacy_folder,
            "article_files": article_folder,
        }
        drop_source, legacy_source, article_source, control_source = _open_sources(
            spark, data_dir, **folders, control_totals=None
        )

        def decode_sources(
            pattern: str, selected_sheets: Collection[str | int], output: JobOutput
        ) -> DecodedWorkbooks:
            # Prefix each path with its source name to keep workbooks distinct until they are consolidated.
            decoded_dfs = (
                decode_workbooks(
                    source.files(file_name_matches(pattern)),
                    selected_sheets,
                    legacy=source is legacy_source,
                ).withColumn("file_path", concat(lit(f"{name}/"), "file_path"))
                for name, source in (("drop", drop_source), ("legacy", legacy_source))
            )
            return ingest.store_cells(union_by_name(decoded_dfs), output)

        def clean_purchases(output: JobOutput) -> DataFrame:
            decoded = decode_sources(
                purchase_pattern, [ledger_sheets.PURCHASE_SHEET_INDEX], output
            )
            ledger_df = output.store(
                "ledger", ingest.extract_purchase_ledger(decoded, output)
            )
            return stages.run_purchases_stage(ledger_df, output, purchase_prefixes)

        def aggregate_supplier_spend(output: JobOutput) -> DataFrame:
            decoded = decode_sources(supplier_pattern, [supplier_sheet], output)
            ledger_df = output.store(
                "ledger",
                ingest.extract_supplier_ledger(decoded, output, read_thousands),
            )
            return stages.run_supplier_stage(ledger_df, output, supplier_prefixes)

        def consolidate_production(output: JobOutput) -> DataFrame:
            cells_df = decode_sources(
                production_pattern, sheets.PRODUCTION_SHEETS, output
            ).rows
            return stages.run_production_stage(
                cells_df, output, production_pattern, labour_columns, _split_source_path
            )

        def build_article_master(output: JobOutput) -> DataFrame:
            entries_df = ingest.extract_article_entries(
                article_source.files(file_name_matches(article_pattern, any_case=True)),
                output,
            )
            return stages.run_article_stage(output.store("entries", entries_df), output)

        fingerprints = [drop_source.state, legacy_source.state]
        return _run_close(
            close,
            control_source,
            ["source", "file_path"],
            purchases=Stage(
                clean_purchases, [*fingerprints, purchase_pattern, *purchase_prefixes]
            ),
            supplier_spend=Stage(
                aggregate_supplier_spend,
                [
                    *fingerprints,
                    supplier_pattern,
                    supplier_sheet,
                    *supplier_prefixes,
                    read_thousands,
                ],
            ),
            production=Stage(
                consolidate_production,
                [*fingerprints, production_pattern, *labour_columns],
            ),
            articles=Stage(
                build_article_master, [article_source.state, article_pattern]
            ),
        )


def _split_source_path(rows: DataFrame) -> DataFrame:
    parts = split("file_path", "/", 2)
    return rows.withColumns({"source": parts[0], "file_path": parts[1]})


def chain_stage_handoffs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    handoff_dir: str | None = None,
) -> DataFrame:
    """Run the production, supplier and article stages, then run the integration stage on their CSV handoffs.

    The CSV values have two decimal places, so the margins match what business teams would compute from the same
    files. The summary includes the number of records written and read for each handoff.
    """
    with JobOutput(spark, "chain_stage_handoffs", output_dir) as pipeline_output:
        handoff_dir = handoff_dir or pipeline_output.path("handoff")
        run_concurrently(
            spark,
            partial(
                stages.consolidate_workbook_files,
                spark,
                data_dir,
                pipeline_output.path("production"),
                folder,
                handoff_dir,
            ),
            partial(
                stages.monthly_supplier_spend,
                spark,
                data_dir,
                pipeline_output.path("supplier_spend"),
                handoff_dir,
            ),
            partial(
                stages.article_master,
                spark,
                data_dir,
                pipeline_output.path("articles"),
                handoff_dir,
            ),
        )
        written_counts = get_handoff_record_counts(spark, handoff_dir)
        with JobOutput(
            spark, "integration", pipeline_output.path("integration")
        ) as output:
            control_totals = read_table(spark, data_dir, "control_totals")
            report_df = integrate_handoff(
                DropFolder.walk(spark, handoff_dir), control_totals, output
            )
        for kind, record_count in written_counts.items():
            pipeline_output.counts |= {
                f"written/{kind}": record_count,
                f"read/{kind}": output.counts[f"records/{kind}"],
            }
        return report_df
