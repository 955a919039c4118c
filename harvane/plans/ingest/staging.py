"""Manage the staging table, the queue of imported runs awaiting analysis.

Staging holds one row per run. HAR captures dominate the data volume, so deduplication uses ids
only. Each import is a separate partition, rewritten only if a later import replaces some of its
runs. As a result, a purge usually only needs to drop whole partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    octet_length,
    struct,
    when,
)

from harvane.functions.columns import sum_or_zero
from harvane.operators.keyed import broadcast_if_small, latest_by_key
from harvane.plans.ingest import exports
from harvane.schemas import LINE_POSITION
from harvane.sources.export_files import (
    compute_split_offsets,
    scan_export_files,
    with_line_no,
)
from harvane.sources.scratch import materialize
from harvane.sources.table import Batch, Table
from harvane.sources.warehouse import Warehouse, next_import_id


def import_exports(warehouse: Warehouse, export_lines: DataFrame) -> None:
    """Stage valid records and quarantine rejected lines, ignoring framing lines.

    The first pass classifies each line. The second writes the HAR captures directly from the
    source scan to staging, so they are written only once.
    """
    lines = exports.classify_lines(export_lines)
    _import_lines(warehouse, lines, _materialize_line_classifications(lines))


def import_export_files(warehouse: Warehouse, path: str) -> None:
    """Import raw exports from a file, folder or glob. See `import_exports`."""
    lines = exports.classify_lines(scan_export_files(warehouse.spark, path))
    classifications = _materialize_line_classifications(lines)
    split_offsets = compute_split_offsets(classifications)
    _import_lines(
        warehouse,
        with_line_no(lines, split_offsets),
        with_line_no(classifications, split_offsets),
    )


def import_new_exports(warehouse: Warehouse, export_lines: DataFrame) -> None:
    """Incrementally import exports that no previous call has completed, regardless of arrival order."""
    imported_exports = warehouse.imported_exports
    imported_exports.refresh()
    new_ids = materialize(
        export_lines.select("export_id").distinct().subtract(imported_exports.read())
    )
    min_id, max_id = new_ids.agg(F.min("export_id"), F.max("export_id")).first()
    if min_id is not None:
        lines_in_range = export_lines.filter(col("export_id").between(min_id, max_id))
        import_exports(warehouse, lines_in_range.join(new_ids, "export_id", "semi"))
        imported_exports.append(new_ids)


def upsert_staged_runs(
    staging: Table, runs: DataFrame, batch: Batch | None = None
) -> None:
    """Upsert runs into staging by `testresult_id`, keeping the last export line for each run.

    `runs` is read twice: once for the ids, then for the HAR captures of the retained rows.
    """
    staging.refresh()
    if batch is None or not staging.has_applied(batch):
        _upsert_runs(
            staging,
            runs,
            materialize(runs.select("testresult_id", *LINE_POSITION)),
            batch,
        )


def get_latest_versions(staged: DataFrame) -> DataFrame:
    """Deduplicate staged runs, keeping the last export line of the latest import for each run.

    Only concurrent imports can stage a run twice. Reduce the HAR captures to the required fields
    before calling this, to avoid shuffling the full captures.
    """
    return latest_by_key(staged, ["testresult_id"], ["import_id", *LINE_POSITION])


def purge_processed(staging: Table, scanned: DataFrame) -> None:
    """Delete the scanned `(testresult_id, import_id)` versions and any earlier versions of those runs.

    A run that was reimported after the scan has a higher `import_id` and is retained.
    """
    staging.refresh()
    processed = scanned.select(
        col("testresult_id").alias("scanned_run"),
        col("import_id").alias("scanned_import"),
    )
    was_scanned = (col("testresult_id") == col("scanned_run")) & (
        col("import_id") <= col("scanned_import")
    )
    purge_counts = (
        staging.read()
        .join(processed, was_scanned, "left")
        .groupBy("import_id")
        .agg(count("*").alias("staged"), count("scanned_run").alias("purged"))
        .filter(col("purged") > 0)
        .collect()
    )
    affected_partitions = [row.import_id for row in purge_counts]
    if partitions_to_rewrite := [
        row.import_id for row in purge_counts if row.purged < row.staged
    ]:
        retained_runs = staging.read(partitions_to_rewrite).join(
            processed, was_scanned, "anti"
        )
        staging.replace(retained_runs, affected_partitions)
    else:
        staging.drop(affected_partitions)


def build_purge_report(scanned: DataFrame, retained: DataFrame) -> DataFrame:
    """Label each run scanned before a purge or staged after it as purged, new or reimported."""

    def select_versions(runs: DataFrame, struct_name: str) -> DataFrame:
        return runs.select(
            "testresult_id", struct("testcase_id", "datetime_run").alias(struct_name)
        )

    purge_status = (
        when(isnull("kept"), "purged")
        .when(isnull("scanned"), "kept_new")
        .otherwise("kept_reimported")
    )
    return (
        select_versions(scanned, "scanned")
        .join(select_versions(retained, "kept"), "testresult_id", "full")
        .withColumn("shown", coalesce("kept", "scanned"))
        .select("testresult_id", purge_status.alias("fate"), "shown.*")
    )


def summarize_backlog(testresults: DataFrame) -> DataFrame:
    """Return a single-row summary of all staged runs, including invalid ones."""
    return testresults.agg(
        count("*").alias("runs"),
        count_distinct("testcase_id").alias("testcases"),
        F.min("datetime_run").alias("oldest_run"),
        F.max("datetime_run").alias("newest_run"),
        sum_or_zero(octet_length("har")).alias("har_bytes"),
    )


def _materialize_line_classifications(lines: DataFrame) -> DataFrame:
    """Materialize classified lines, dropping all content except record ids and rejected line text."""
    payload_cols = set(exports.RECORD_FIELDS.values()) - {"testresult_id"}
    return materialize(exports.clear_accepted_line_text(lines).drop(*payload_cols))


def _import_lines(
    warehouse: Warehouse, lines: DataFrame, classifications: DataFrame
) -> None:
    quarantine = warehouse.rejected_lines
    quarantine.append(
        exports.select_rejects(classifications).join(
            quarantine.read(), [*LINE_POSITION], "anti"
        )
    )
    ids = classifications.filter("is_record").select("testresult_id", *LINE_POSITION)
    _upsert_runs(
        warehouse.staging, exports.to_testresults(exports.select_records(lines)), ids
    )


def _upsert_runs(
    staging: Table, runs: DataFrame, ids: DataFrame, batch: Batch | None = None
) -> None:
    """Upsert `runs` into staging, given their materialized ids and line positions in `ids`."""
    import_id = next_import_id(staging)
    latest_ids = latest_by_key(ids, ["testresult_id"], LINE_POSITION)
    # Join the large HAR rows only against the small set of superseded line positions.
    superseded_positions = ids.select(*LINE_POSITION).join(
        latest_ids, [*LINE_POSITION], "anti"
    )
    superseded_lookup = broadcast_if_small(materialize(superseded_positions))
    replaced_ids = materialize(
        staging.read()
        .select("testresult_id", "import_id")
        .join(ids, "testresult_id", "semi")
    )
    affected_partitions = staging.partitions_of(replaced_ids)
    retained_runs = staging.read(affected_partitions).join(
        replaced_ids, "testresult_id", "anti"
    )
    new_runs = runs.join(superseded_lookup, [*LINE_POSITION], "anti").withColumn(
        "import_id", import_id
    )
    staging.replace(
        retained_runs.unionByName(staging.padded(new_runs)), affected_partitions, batch
    )
