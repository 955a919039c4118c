"""Readers that load raw export files as one row per line.

Large files are split across tasks, so a scan only knows a line's `SCAN_POSITION`: its file split
and a serial number within it. Line numbers are derived from the line counts of preceding splits.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from harvane.operators.keyed import broadcast_if_small
from harvane.session import configure
from harvane.sources.dataset import MAX_BYTES_PER_BATCH
from harvane.sources.scratch import materialize

# Matches the last number in a file name, as in `export-20240330.json`.
EXPORT_ID_PATTERN = r"(\d+)[^\d/]*(?:\.(?:bz2|lz4))?\z"

SCAN_POSITION = ("export_id", "split", "serial")

# Only a line feed terminates a line; a carriage return is treated as whitespace.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def read_export_files(
    spark: SparkSession, path: str, id_pattern: str = EXPORT_ID_PATTERN
) -> DataFrame:
    """Read a file, directory or glob of exports as `export_id, line_no, exported_at, line_text`.

    `export_id` is the first capture group of `id_pattern` in the file path. A missing id is an
    error, because the id determines which version of a run is the latest. This materializes the
    full text; jobs that need less should reduce the output of `scan_export_files` before numbering.
    """
    lines = number_lines(scan_export_files(spark, path, id_pattern))
    return lines.select("export_id", "line_no", "exported_at", "line_text")


def scan_export_files(
    spark: SparkSession, path: str, id_pattern: str = EXPORT_ID_PATTERN
) -> DataFrame:
    """Scan export lines without materializing them, with `SCAN_POSITION` instead of `line_no`."""
    return with_serial(
        _with_export_and_split(
            configure(spark).read.text(path, **_TEXT_OPTIONS), id_pattern
        )
    )


def stream_export_files(
    spark: SparkSession, source_dir: str, id_pattern: str = EXPORT_ID_PATTERN
) -> DataFrame:
    """Read a directory of exports as a stream. Pass each micro-batch through `with_serial`."""
    reader = configure(spark).readStream.option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    return _with_export_and_split(reader.text(source_dir, **_TEXT_OPTIONS), id_pattern)


def with_serial(scanned_lines: DataFrame) -> DataFrame:
    """Add the `serial` column of `SCAN_POSITION`. The lines must still be in scan order."""
    return scanned_lines.withColumn("serial", monotonically_increasing_id())


def number_lines(lines: DataFrame) -> DataFrame:
    """Materialize one row per scanned line and convert `SCAN_POSITION` to `export_id, line_no`."""
    lines = materialize(lines)
    return with_line_no(lines, compute_split_offsets(lines))


def compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's serial range and line offset from the `SCAN_POSITION` of every line."""
    cumulative_window = Window.partitionBy("export_id").orderBy("split")
    line_count = col("last_serial") - col("first_serial") + 1
    split_offsets = (
        lines.groupBy("export_id", "split")
        .agg(
            F.min("serial").alias("first_serial"), F.max("serial").alias("last_serial")
        )
        .select(
            xxhash64("split").alias("split_id"),
            "first_serial",
            "last_serial",
            (F.sum(line_count).over(cumulative_window) - line_count).alias(
                "lines_before"
            ),
        )
    )
    return broadcast_if_small(materialize(split_offsets))


def with_line_no(lines: DataFrame, split_offsets: DataFrame) -> DataFrame:
    """Add `line_no` from `compute_split_offsets`. Fails if a rescan split the files differently."""
    serial = col("serial")
    line_no = when(
        serial.between(col("first_serial"), col("last_serial")),
        col("lines_before") + serial - col("first_serial") + 1,
    ).otherwise(
        raise_error("The export files were split differently when they were counted")
    )
    return (
        lines.withColumn("split_id", xxhash64("split"))
        .join(split_offsets, "split_id", "left")
        .withColumn("line_no", line_no)
        .drop("split", "serial", *split_offsets.columns)
    )


def _with_export_and_split(raw_lines: DataFrame, id_pattern: str) -> DataFrame:
    """Add each line's export id, file split and export time from the file metadata."""
    file_path = col("_metadata.file_path")
    export_id = coalesce(
        regexp_extract(file_path, id_pattern, 1).try_cast("long"),
        raise_error(concat(lit("No export id in "), file_path)),
    )
    split = struct(
        file_path, "_metadata.file_block_start", "_metadata.file_block_length"
    )
    return raw_lines.select(
        export_id.alias("export_id"),
        split.alias("split"),
        col("_metadata.file_modification_time").alias("exported_at"),
        col("value").alias("line_text"),
    )
