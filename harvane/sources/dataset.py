"""Readers for a dataset: a directory with one `NAME.parquet` file or directory per input table."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from harvane.schemas import TABLES
from harvane.session import configure
from harvane.sources.folder import Folder

# Approximate limit on compressed input per micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 256 * 2**30


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure(spark).read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def read_days(
    spark: SparkSession, data_dir: str, name: str, days: Collection[str]
) -> DataFrame:
    """Read the given days of an input table, listing only their partitions if any exist."""
    path = f"{data_dir}/{name}.parquet"
    partition_dirs = {f"day_bucket={day}" for day in days}
    partition_paths = [
        f"{path}/{folder}"
        for folder in Folder(spark, path).names()
        if folder in partition_dirs
    ]
    if partition_paths:
        df = (
            configure(spark)
            .read.schema(TABLES[name])
            .option("basePath", path)
            .parquet(*partition_paths)
        )
    else:
        df = read_input(spark, data_dir, name)
    return df.filter(col("day_bucket").isin(list(days)))


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, processing each new file once."""
    # The file source requires a plain path to be a directory, but a glob may match a single file.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    return (
        configure(spark)
        .readStream.schema(TABLES[name])
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        .parquet(f"{escaped_dir}/{{{name}.parquet}}")
    )
