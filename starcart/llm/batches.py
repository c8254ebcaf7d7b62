"""Run NumPy code over the Arrow batches of a DataFrame, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from starcart.operators.frames import with_expensive_column

SLICE_BYTES = 1 << 20
BATCH_BYTES = 3 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to BATCH_BYTES, unless a limit is already configured.

    Text columns fill Spark's default 64 MB batches, and a task holds several copies of each batch off-heap,
    which exceeds the typical executor memory overhead.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES))


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of `schema` using an Arrow UDF, replacing existing columns of the same name.

    `compute` receives one Arrow array per input and returns one array or list per new column. Only the
    inputs leave the JVM, and the UDF is evaluated once even if its result is filtered downstream.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in split_batch(batch, slice_bytes):
                columns = [
                    _to_arrow_array(values, field.type)
                    for values, field in zip(compute(*chunk.flatten()), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)
        # Python workers are reused across tasks and would otherwise retain the memory Arrow has freed.
        pa.default_memory_pool().release_unused()

    temp_col = unused_column_name(df, "computed")
    arguments = F.struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    df = with_expensive_column(df, temp_col, compute_udf(arguments))
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in output_schema.names}
    ).drop(temp_col)


def _to_arrow_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def split_batch(
    batch: pa.Array | pa.RecordBatch, max_bytes: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield consecutive slices of at most `max_bytes`; a row that exceeds the limit gets its own slice."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        middle = len(batch) // 2
        yield from split_batch(batch.slice(0, middle), max_bytes)
        yield from split_batch(batch.slice(middle), max_bytes)
    elif len(batch):
        yield batch


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    used_names = {column.lower() for column in df.columns}
    while name.lower() in used_names:
        name += "_"
    return name


def to_utf8_bytes(text_col: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - to_offsets(counts)[group_idx]


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of a binary or string array and the offsets of its values in that buffer."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose element `i` holds the bytes of `data[offsets[i]:offsets[i + 1]]`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array whose element `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
