"""Write stage results as CSV handoff files for the integration job.

Each handoff type has its own subdirectory. Rerunning a stage keeps its previous files as ``.bak`` backups, following
the business teams' convention. A receipt containing the record count is written last as a completion marker; a
handoff without one is incomplete.
"""

import posixpath
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from marginloom.jobs.output import CsvWriter, JobOutput
from marginloom.plans import handoff
from marginloom.sources.delimited import write_csv, write_semicolon_csv
from marginloom.sources.filesystem import list_names, move, read_json, write_json

RECEIPT_FILE = "receipt.json"


class HandoffSpec(NamedTuple):
    """The file name, record transformation and CSV writer for one of the three handoff types."""

    file_name: str
    records_of: Callable[[DataFrame], DataFrame]
    write: CsvWriter


HANDOFF_SPECS = {
    "production": HandoffSpec(
        handoff.PRODUCTION_FILE, handoff.as_production_records, write_semicolon_csv
    ),
    "spend": HandoffSpec(
        handoff.SPEND_FILE, handoff.as_spend_records, write_semicolon_csv
    ),
    "articles": HandoffSpec(
        handoff.ARTICLES_FILE, handoff.as_article_records, write_csv
    ),
}


def publish_handoff(
    rows: DataFrame, kind: str, handoff_dir: str | None, output: JobOutput
) -> DataFrame:
    """Write a stage's stored rows as a CSV handoff if ``handoff_dir`` is set, and return them unchanged."""
    if not handoff_dir:
        return rows
    spark, base_dir, (file_name, to_records, writer) = (
        output.spark,
        posixpath.join(handoff_dir, kind),
        HANDOFF_SPECS[kind],
    )
    write_json(spark, posixpath.join(base_dir, RECEIPT_FILE), None)
    for part_path in (
        path
        for run_dir in _list_child_paths(spark, base_dir, "run-")
        for path in _list_child_paths(spark, run_dir, "part-")
    ):
        if file_name in list_names(spark, part_path):
            move(
                spark,
                posixpath.join(part_path, file_name),
                posixpath.join(part_path, f"{file_name}.bak"),
            )

    run_dir = posixpath.join(base_dir, f"run-{uuid.uuid4().hex}")
    observation = Observation()
    writer(to_records(rows).observe(observation, count("*").alias("records")), run_dir)
    for part_path in _list_child_paths(spark, run_dir, "part-"):
        move(
            spark, part_path, posixpath.join(part_path.removesuffix(".csv"), file_name)
        )
    write_json(spark, posixpath.join(base_dir, RECEIPT_FILE), observation.get)
    output.counts["handoff"] = observation.get["records"]
    return rows


def _list_child_paths(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    return [
        posixpath.join(folder, name)
        for name in list_names(spark, folder)
        if name.startswith(prefix)
    ]


def get_handoff_record_counts(spark: SparkSession, handoff_dir: str) -> dict[str, int]:
    """Return the record count of each handoff. Raise ``FileNotFoundError`` if any is missing or incomplete."""
    receipts = {
        kind: read_json(spark, posixpath.join(handoff_dir, kind, RECEIPT_FILE))
        for kind in HANDOFF_SPECS
    }
    if missing := [kind for kind, receipt in receipts.items() if receipt is None]:
        raise FileNotFoundError(
            f"{handoff_dir} has no complete hand-off of {', '.join(missing)}"
        )
    return {kind: receipt["records"] for kind, receipt in receipts.items()}


def validate_handoffs_complete(spark: SparkSession, folder: str) -> None:
    """Raise if a stage left a partially written handoff in ``folder``. Files from business teams need no receipt."""
    for base_dir in (posixpath.join(folder, kind) for kind in HANDOFF_SPECS):
        if (
            RECEIPT_FILE in list_names(spark, base_dir)
            and read_json(spark, posixpath.join(base_dir, RECEIPT_FILE)) is None
        ):
            raise FileNotFoundError(
                f"the hand-off in {base_dir} is unfinished; run its stage again"
            )
