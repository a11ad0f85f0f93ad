"""Helpers for the readers that run Python inside Spark tasks."""

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Spark's default maximum partition size for a file scan.
_BYTES_PER_TASK = 128 * 1024 * 1024


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` across all cores if it fits in one task; otherwise return it unchanged."""
    if df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() > _BYTES_PER_TASK:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def replace_content_field(df: DataFrame, added_schema: pa.Schema) -> StructType:
    """Return the schema of `df` with `content` dropped and the `added_schema` fields appended."""
    retained_fields = [field for field in df.schema if field.name != "content"]
    return StructType(retained_fields + from_arrow_schema(added_schema).fields)
