"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from harvane.session import is_single_machine
from harvane.sources.folder import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path that every executor can access."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        # In local mode, use the driver's temp directory, which Spark deletes when the session ends.
        root = SparkFiles.getRootDirectory()
    return f"{root.rstrip('/')}/harvane-{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output directory: `out_dir` if given, otherwise a new scratch directory."""
    return str(out_dir) if out_dir else new_scratch_folder(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate
    size statistics so that it only broadcasts small data. The files are kept until the application
    exits or the enclosing `released_afterwards` block ends.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(spark, "step")
    cleanup = Folder(spark, path).create_temporary()
    if stack := _cleanup_stack.get():
        stack.callback(cleanup)
    # Dictionary encoding can compress millions of rows to below the broadcast threshold.
    rows.write.mode("append").option("parquet.enable.dictionary", "false").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def released_afterwards() -> Iterator[None]:
    """On exit, delete any data that the current thread materialized inside the block."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield
