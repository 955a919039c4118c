"""Tables shared by the import, analysis and maintenance jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from harvane.schemas import RUN_TIME, STATISTICS, TESTRESULTS
from harvane.session import configure
from harvane.sources.dataset import read_input
from harvane.sources.table import Table

# Identifies a row's source export line; null for rows loaded from other sources.
_LINEAGE_SCHEMA = "export_id BIGINT, line_no BIGINT"


class Warehouse:
    """Staging, statistics, archive and quarantine tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = str(root)

        staging_schema = f"{TESTRESULTS}, {_LINEAGE_SCHEMA}, import_id STRING"
        self.staging = self._table("staging", staging_schema, "import_id")
        self.imported_exports = self._table("imported_exports", "export_id BIGINT")
        self.rejected_runs = self._table(
            "rejected_runs", f"{staging_schema}, reject_reason STRING", "import_id"
        )
        self.rejected_lines = self._table(
            "rejected_lines",
            f"{_LINEAGE_SCHEMA}, reject_reason STRING, line_text STRING",
        )

        # Partitioning by testcase and day would leave only a few hundred rows per partition.
        # Sorting each day's files by testcase is just as effective, as lookups can skip row groups.
        statistics_layout = (
            f"{STATISTICS}, {_LINEAGE_SCHEMA}",
            "day_bucket",
            ("testcase_id", RUN_TIME),
        )
        self.statistics = self._table("statistics", *statistics_layout)
        self.archive = self._table("statistics_archive", *statistics_layout)

    def load_statistics(self, data_dir: str) -> Table:
        """Return the statistics table, initializing it from the dataset if it does not exist."""
        return _initialize_table(
            self.statistics, read_input(self.spark, data_dir, "stored_statistics")
        )

    def load_staging(self, data_dir: str) -> Table:
        """Return the staging table, initializing it from the dataset if it does not exist."""
        runs = read_input(self.spark, data_dir, "testresults")
        return _initialize_table(
            self.staging, runs.withColumn("import_id", next_import_id(self.staging))
        )

    def _table(self, name: str, *layout) -> Table:
        return Table(self.spark, f"{self.root}/{name}", *layout)


def next_import_id(staging: Table) -> Column:
    """Return an import id that sorts after all previous ids, including purged ones."""
    staging.refresh()
    return lit(f"{staging.version() + 1:010d}")


def _initialize_table(table: Table, df: DataFrame) -> Table:
    if not table.exists():
        table.replace(table.padded(df))
    return table
