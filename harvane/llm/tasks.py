"""Helpers for running Python on executors: Arrow UDFs and model broadcasts."""

import pickle
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from harvane.llm.corpus import get_unused_column_name, flatten_struct
from harvane.operators.keyed import with_column_no_pushdown


def apply_batch_udf(
    func: Callable[..., Iterable], return_type: str, *columns: Column
) -> Column:
    """Apply `func` as an Arrow UDF that takes one list per column and returns one result per row.

    Only `columns` are serialized to the Python worker. Struct results are returned as tuples.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(func(*(array.to_pylist() for array in arrays))), arrow_type
        )

    return arrow_udf(apply, spark_type)(*columns)


def apply_row_udf(func: Callable, return_type: str, *columns: Column) -> Column:
    """Like `apply_batch_udf`, but call `func` once per row."""
    return apply_batch_udf(
        lambda *column_values: map(func, *column_values), return_type, *columns
    )


def with_struct_fields(df: DataFrame, value: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns. Downstream filters do not recompute it."""
    struct_col = get_unused_column_name(df, "_computed")
    return flatten_struct(with_column_no_pushdown(df, struct_col, value), struct_col)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, together with its class definition."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    """Cloudpickle wrapper that unpickles to the wrapped value.

    Needed because broadcasts use plain pickle, which does not serialize code.
    """

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
