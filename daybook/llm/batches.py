"""Helpers for applying NumPy and Arrow functions to a column in size-bounded batches."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from daybook.session import RECOMMENDED_SETTINGS

BATCH_BYTES = 1 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to the ``build_session`` default if it is not configured.

    The setting is not restored afterwards because Spark reads it at execution time.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(
            _ARROW_BATCH_BYTES_KEY, RECOMMENDED_SETTINGS[_ARROW_BATCH_BYTES_KEY]
        )


def add_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[Iterator[pa.Array]], Iterator[Sequence]],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, which ``compute`` yields for each batch of ``source``.

    ``compute`` is called once per task. Only the source column is serialised to Python workers.
    """
    set_default_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(split_by_bytes(batches, batch_bytes)):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_fields)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
        release_memory()

    # The UDF is deterministic; the flag stops Spark from duplicating the call at each reference.
    udf_expr = arrow_udf(process_batches, output_schema).asNondeterministic()(source)
    temp_col = f"result_{uuid.uuid4().hex}"
    output_cols = {name: col(temp_col)[name] for name in output_schema.names}
    return df.withColumn(temp_col, udf_expr).withColumns(output_cols).drop(temp_col)


def release_memory() -> None:
    """Release unused Arrow pool memory, which Python workers would otherwise hold across tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def split_by_bytes(
    batches: Iterable[pa.Array], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Split string or list batches into evenly sized chunks of up to roughly ``batch_bytes``."""
    for batch in batches:
        if pa.types.is_list(batch.type):
            sizes = pc.list_value_length(batch).fill_null(0).to_numpy()
            sizes = sizes.astype(np.int64) * batch.type.value_type.byte_width
        else:
            sizes = pc.binary_length(batch).fill_null(0).to_numpy()
        offsets = sizes_to_offsets(sizes)
        split_offsets = np.linspace(
            0, offsets[-1], offsets[-1] // batch_bytes + 1, endpoint=False
        )
        boundaries = np.unique(
            np.append(np.searchsorted(offsets, split_offsets), len(batch))
        )
        for start, stop in zip(boundaries, boundaries[1:]):
            yield batch[start:stop]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment, given the segment sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a flat array to an Arrow binary array with one value per segment."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
