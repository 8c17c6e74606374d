"""Helpers for vectorized text processing over Arrow batches, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Target text size per chunk. Rows are never split, so the last row may take a chunk over the limit.
CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, which caps a chunk at 2**15 rows.
_ROW_BYTES = 32


def _byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the size in bytes of each text or list of texts."""
    if pa.types.is_list(values.type):
        return np.diff(
            sizes_to_offsets(_byte_sizes(values.values))[values.offsets.to_numpy()]
        )
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by `text` size, so that task memory usage is independent of Spark's batch size."""
    for batch in batches:
        sizes = _byte_sizes(batch["text"]) + _ROW_BYTES
        chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
        for start, end in pairwise([*run_starts(chunk_ids), len(sizes)]):
            yield batch.slice(start, end - start)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to offsets, from 0 through the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def texts_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous UTF-8 buffer and their offsets into it. Nulls are treated as empty."""
    _, offsets_buffer, data = (
        filled := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffer_to_byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a buffer and its offsets in a binary array without copying the data. Inverse of `texts_to_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def carried(names: Iterable[str], exclude: Iterable[str] = ()) -> Column:
    """Pack passthrough columns into a `carried` struct to avoid name collisions with intermediate columns."""
    excluded_names = {name.lower() for name in exclude}
    return struct(
        *(column(name) for name in names if name.lower() not in excluded_names)
    ).alias("carried")


def annotate(
    docs: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence[np.ndarray | pa.Array]],
    schema: str,
    keep: Sequence[str],
    **inputs: Column,
) -> DataFrame:
    """Return the `keep` columns followed by the computed `schema` columns, which replace any with the same name.

    `compute` receives a chunk with `text` and any additional `inputs`, and returns one array per column of `schema`.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    input_cols = {"text": F.col("text"), **inputs}
    input_df = docs.select(
        carried(keep, added_schema.names),
        *(col.alias(name) for name, col in input_cols.items()),
    )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            arrays = (
                values if isinstance(values, pa.Array) else pa.array(values)
                for values in compute(chunk)
            )
            typed_arrays = [
                array.cast(arrow_type)
                for array, arrow_type in zip(arrays, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [chunk["carried"], *typed_arrays], ["carried", *added_schema.names]
            )

    return input_df.mapInArrow(
        process_batches, StructType([input_df.schema["carried"], *added_schema])
    ).select("carried.*", *added_schema.names)
