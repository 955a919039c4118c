"""Stream exports directly into the statistics table, bypassing staging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull

from harvane.operators.keyed import latest_by_key
from harvane.plans.analysis.statistics import with_run_statistics
from harvane.plans.ingest.exports import (
    classify_lines,
    select_rejects,
    clear_accepted_line_text,
)
from harvane.schemas import LINE_POSITION, STATISTICS_COLUMNS, STATISTICS_KEY
from harvane.sources.export_files import (
    SCAN_POSITION,
    number_lines,
    stream_export_files,
    with_serial,
)
from harvane.sources.scratch import materialize
from harvane.sources.table import Batch
from harvane.sources.warehouse import Warehouse
from harvane.streaming.runner import run_stream


class ExportStatisticsSink:
    """Upserts statistics for exported runs, and quarantines malformed lines and invalid runs.

    Each row records its source export line, and the row from the latest line is kept for each key.
    The result is therefore independent of file arrival order.
    """

    def __init__(self, warehouse: Warehouse):
        self.statistics = warehouse.statistics
        self.quarantine = warehouse.rejected_lines

    def apply(self, export_lines: DataFrame, batch: Batch) -> None:
        """Process one micro-batch of export lines."""
        self._store(materialize(_analyze_lines(export_lines, LINE_POSITION)), batch)

    def read(self) -> DataFrame:
        """Read the full statistics table."""
        return self.statistics.read().select(*STATISTICS_COLUMNS)

    def _store(self, analyzed_lines: DataFrame, batch: Batch) -> None:
        data_lines = analyzed_lines.filter(isnull("framing"))
        self.quarantine.append(select_rejects(data_lines), batch)
        self.statistics.merge(
            self.statistics.padded(data_lines.filter(isnull("reject_reason"))),
            STATISTICS_KEY,
            lambda existing, updates: latest_by_key(
                existing.union(updates), STATISTICS_KEY, LINE_POSITION
            ),
            batch,
        )


class ExportFileStatisticsSink(ExportStatisticsSink):
    """Statistics sink for raw export files. Numbers the lines after dropping their HAR captures."""

    def apply(self, scanned_lines: DataFrame, batch: Batch) -> None:
        """Process one micro-batch of complete files."""
        self._store(
            number_lines(_analyze_lines(with_serial(scanned_lines), SCAN_POSITION)),
            batch,
        )


def process_new_export_files(warehouse: Warehouse, source_dir: str) -> DataFrame:
    """Upsert statistics from the unprocessed raw export files in `source_dir`, then stop."""
    lines = stream_export_files(warehouse.spark, source_dir)
    return run_stream(
        lines, ExportFileStatisticsSink(warehouse), f"{warehouse.root}/export_files"
    )


def _analyze_lines(export_lines: DataFrame, position_cols: Sequence[str]) -> DataFrame:
    """Classify each line as framing, a valid run with statistics, or a reject with text and reason."""
    lines = classify_lines(export_lines).withColumnRenamed(
        "reject_reason", "line_fault"
    )
    reject_reason = coalesce("line_fault", "reject_reason").alias("reject_reason")
    return clear_accepted_line_text(
        with_run_statistics(lines).select(
            *position_cols, "framing", *STATISTICS_COLUMNS, reject_reason, "line_text"
        )
    )
