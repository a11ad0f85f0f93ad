"""Apply vectorized functions to a partition's texts, a few megabytes at a time."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, inline
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays are about 30x the size of the input text, so this bounds task memory.
TEXT_BYTES_PER_SLICE = 4 * 1024 * 1024


def iter_text_slices(
    texts: pa.Array, target_bytes: int | None = None
) -> Iterator[slice]:
    """Yield row slices of about `target_bytes` each (default: `TEXT_BYTES_PER_SLICE`).

    Texts are never split, so the last text in a slice may push it over the target size.
    """
    start_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    _, slice_starts = np.unique(
        start_offsets // (target_bytes or TEXT_BYTES_PER_SLICE), return_index=True
    )
    return (slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(texts)]))


def text_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function of non-null texts and any additional arrays."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_text_slices(columns[0]):
                yield func(*(column[row_slice] for column in columns)).cast(return_type)

    return arrow_udf(apply_to_slices, from_arrow_type(return_type))


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, wrapped: object) -> None:
        self._wrapped = wrapped

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._wrapped),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Workers reuse it and its caches across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def with_struct_fields(
    df: DataFrame, struct: Column, struct_type: pa.StructType
) -> DataFrame:
    """Add each struct field as a column, replacing any existing column of the same name.

    The generator ensures the struct is evaluated once; a later filter would otherwise recompute it.
    """
    replaced_columns = (
        df[name] for name in df.columns if name.lower() in struct_type.names
    )
    return df.select("*", inline(F.array(struct))).drop(*replaced_columns)


def struct_array(
    struct_type: pa.StructType, *field_values: np.ndarray | pa.Array | list
) -> pa.Array:
    """Build a struct array from the values of each field."""
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(field_values, struct_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive run lengths, return each element's run index and position in its run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack runs of numbers into binary values, which Spark transfers much faster than arrays."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null binary or string data into values and offsets. Inverse of `pack_binary`."""
    array = pa.chunked_array(column).cast(pa.large_binary()).combine_chunks()
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
