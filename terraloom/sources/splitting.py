"""Split files of any size into records when the record boundaries depend on all preceding bytes.

Whether a line feed ends a CSV record, or a comma a JSON value, depends on the quotes and brackets since the start
of the file. Spark's built-in readers therefore read such a file in a single task. This module parallelizes it:

1. Each task scans one split and computes its state transition for both cases: starting outside quotes and starting
   inside. The bytes are staged in chunks, so later steps see the same splits.
2. A prefix scan over one summary row per split resolves each split's actual start state.
3. Each chunk is segmented independently. Only the two fragments at its ends are shuffled, to be merged with adjacent
   ones. A running sum over one summary row per chunk gives the number of preceding records.

Records are counted only after the start state is resolved. Under the wrong assumption, brackets inside strings look
structural and the depth drifts without bound, so counts for every possible depth would be larger than the file.
"""

from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    get,
    length,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terraloom.scratch import stage
from terraloom.sources import scanning

# Pickle the scanning helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(scanning)

# An unclosed quote turns the rest of a file into one record, so cap the record size a task has to hold in memory.
MAX_RECORD_BYTES = 1 << 28
SEGMENT_KEY = ["file_path", "segment_no"]
_SPLIT_KEY = ["file_path", "split"]
_CHUNK_KEY = [*_SPLIT_KEY, "chunk_no"]
_CHUNK_KEY_SCHEMA = "file_path string, split bigint, chunk_no bigint"
_SCAN_STATES_TYPE = "array<struct<quoted: boolean, depth: bigint>>"
_CHUNK_SCHEMA = f"{_CHUNK_KEY_SCHEMA}, data binary, before {_SCAN_STATES_TYPE}, after {_SCAN_STATES_TYPE}"
_FRAGMENT_SCHEMA = (
    f"{_CHUNK_KEY_SCHEMA}, segment_no bigint, depth bigint, border string, data binary"
)
# Parquet reads and writes hundreds or thousands of rows at a time, which is too many when each row is a whole chunk.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(1 << 21),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class SplitFiles:
    """File segments delimited by separators and brackets, down to the record depth.

    `segments` has rows of (file_path, segment_no, depth, border, data), numbered from 0 in each file. `border` is
    the segment's terminating delimiter, or empty for a file's last segment. `data` is null if the segment is too long.
    `outline` is a small subset that is cheap to read. It includes at least each file's first and last segment and
    all segments outside the records.
    """

    segments: DataFrame
    outline: DataFrame


def _compute_split_start_states(chunks: DataFrame) -> DataFrame:
    """Compute each split's start state: `quoted` (1 or 0) and nesting `depth`."""
    preceding_splits = (
        Window.partitionBy("file_path")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_preceding(value: Column) -> Column:
        return zeroifnull(F.sum(value).over(preceding_splits))

    # A split preserves the quote state, toggles it, or resets it to a fixed value. Only toggles since the last reset count.
    after = col("after")
    n_toggles = col("n_flips")
    toggles_at_reset = zeroifnull(
        F.max(when(after[0].quoted == after[1].quoted, n_toggles)).over(
            preceding_splits
        )
    )
    end_state = get(after, "quoted")
    return (
        chunks.groupBy(*_SPLIT_KEY)
        .agg(max_by("after", "chunk_no").alias("after"))
        .withColumn("n_flips", sum_preceding(after[0].quoted.cast("int")))
        .withColumn("quoted", ((n_toggles - toggles_at_reset) % 2).cast("int"))
        .select(*_SPLIT_KEY, "quoted", sum_preceding(end_state.depth).alias("depth"))
    )


def _compute_segment_offsets(fragments: DataFrame) -> DataFrame:
    """Count the segments that end before each chunk, as `n_before`. `fragments` must be numbered from 0 per chunk."""
    running_window = Window.partitionBy("file_path").orderBy("split", "chunk_no")
    n_ended = col("n_ended")
    counts = fragments.groupBy(*_CHUNK_KEY).agg(F.max("segment_no").alias("n_ended"))
    return counts.select(
        *_CHUNK_KEY, (F.sum(n_ended).over(running_window) - n_ended).alias("n_before")
    )


def _merge_fragments(fragments: DataFrame, max_bytes: int) -> DataFrame:
    """Reassemble segments that span multiple chunks."""
    sizes = fragments.groupBy(*SEGMENT_KEY).agg(F.sum(length("data")).alias("n_bytes"))
    sort_key = struct("split", "chunk_no").alias("place")
    data = col("data").cast("string").alias("data")
    sorted_fragments = sort_array(
        collect_list(when(col("n_bytes").isNull(), struct(sort_key, data)))
    )
    merged_data = when(
        F.max("n_bytes").isNull(), array_join(sorted_fragments.data, "").cast("binary")
    )
    return (
        fragments.join(sizes.where(col("n_bytes") > max_bytes), SEGMENT_KEY, "left")
        .groupBy(*SEGMENT_KEY)
        .agg(
            max_by("depth", sort_key).alias("depth"),
            F.max("border").alias("border"),
            merged_data.alias("data"),
        )
    )


def split_files(
    pieces: DataFrame, syntax: scanning.Syntax, max_bytes: int = MAX_RECORD_BYTES
) -> SplitFiles:
    """Split files, as read by `files.read_file_pieces` with the syntax's anchor, into segments of up to `max_bytes`."""
    chunk_schema = StructType.fromDDL(_CHUNK_SCHEMA)
    fragment_schema = StructType.fromDDL(_FRAGMENT_SCHEMA)
    pack_chunks = partial(
        scanning.pack, syntax=syntax, schema=to_arrow_schema(chunk_schema)
    )
    chunks = stage(
        pieces.mapInArrow(pack_chunks, chunk_schema), _SMALL_ROW_GROUP_OPTIONS
    )
    start_state = get("before", "quoted")
    resolved_chunks = (
        chunks.join(stage(_compute_split_start_states(chunks)), _SPLIT_KEY)
        .withColumn("segment_no", lit(0).cast("bigint"))
        .withColumn("depth", col("depth") + start_state.depth)
        .withColumn("quoted", start_state.quoted)
        .drop("before", "after")
    )

    def split_chunks(df: DataFrame, inner: bool) -> DataFrame:
        return df.mapInArrow(
            partial(
                scanning.cut,
                syntax=syntax,
                schema=to_arrow_schema(fragment_schema),
                inner=inner,
            ),
            fragment_schema,
        )

    outer_fragments = stage(split_chunks(resolved_chunks, inner=False))
    segment_offsets = stage(_compute_segment_offsets(outer_fragments))

    def apply_offsets(df: DataFrame) -> DataFrame:
        segment_no = col("segment_no") + col("n_before")
        return (
            df.join(segment_offsets, _CHUNK_KEY)
            .withColumn("segment_no", segment_no)
            .drop("n_before")
        )

    outline = stage(_merge_fragments(apply_offsets(outer_fragments), max_bytes))
    return SplitFiles(
        split_chunks(apply_offsets(resolved_chunks), inner=True)
        .select(*outline.columns)
        .union(outline),
        outline,
    )
