"""Helpers for reading corpus tables and building row keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, xxhash64

from harvane.session import configure


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `NAME.parquet` from a corpus directory, including any extra columns."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    """Return the `doc_id` column cast to BIGINT."""
    return col("doc_id").cast("long").alias("doc_id")


def encode_utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def row_key(*content_columns: str) -> Column:
    """Build a join key from `doc_id` and `content_columns` that handles null and duplicate ids."""
    hash_inputs = [
        expr for name in content_columns for expr in (isnull(name), col(name))
    ]
    return concat_ws(":", doc_id().cast("string"), F.hex(xxhash64(*hash_inputs)))


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Flatten a struct column into top-level columns, overwriting any with the same names."""
    fields = df.schema[name].dataType.fieldNames()
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)
