"""Executor-side byte scanning used to split large files into records. See `splitting` for the full algorithm."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_QUOTE, _BACKSLASH, _LINE_FEED = b'"\\\n'
_JSON_DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)]
)
_JSON_DELIMITER_MASK = np.array([byte in b"[]{}," for byte in range(256)])


class Delimiters(NamedTuple):
    """Positions of unquoted separators and brackets, their depth deltas, and whether the data ends inside quotes."""

    positions: np.ndarray
    steps: np.ndarray
    quoted: bool

    def levels(self, depth: int) -> np.ndarray:
        """Return each delimiter's nesting depth, starting from `depth`. Brackets take the depth of their contents."""
        return depth + np.cumsum(self.steps) + (self.steps < 0)


def _find_odd_length_runs(data: np.ndarray, byte: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of the odd-length runs of `byte`."""
    positions = np.flatnonzero(data == byte)
    run_indices = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
    starts = positions[run_indices]
    lengths = np.diff(run_indices, append=len(positions))
    return starts[lengths % 2 == 1], (starts + lengths)[lengths % 2 == 1]


@dataclass(frozen=True)
class CsvSyntax:
    """CSV scanning rules: an unquoted line feed ends a record, and a field is quoted only if it starts with a quote."""

    delimiter: str = ","
    anchor = "\n"
    record_depth = 0

    def __post_init__(self) -> None:
        if len(self.delimiter.encode()) != 1 or self.delimiter in '"\r\n':
            raise ValueError(
                "The delimiter must be one ASCII character other than a quote or a line end."
            )

    def marks(self, data: np.ndarray, quoted: bool) -> Delimiters:
        # Paired quotes don't affect the state. An odd-length run closes an open quoted field. If none is open, it opens
        # one at the start of a field and is literal text elsewhere. So each run either toggles or resets the state.
        run_starts, _ = _find_odd_length_runs(data, _QUOTE)
        is_toggle = (
            (run_starts == 0)
            | (data[run_starts - 1] == ord(self.delimiter))
            | (data[run_starts - 1] == _LINE_FEED)
        )
        n_toggles = np.cumsum(is_toggle) + quoted
        in_quotes = np.append(
            quoted,
            (n_toggles - np.maximum.accumulate(np.where(is_toggle, 0, n_toggles))) % 2
            == 1,
        )
        line_feeds = np.flatnonzero(data == _LINE_FEED)
        record_ends = line_feeds[~in_quotes[np.searchsorted(run_starts, line_feeds)]]
        return Delimiters(
            record_ends, np.zeros(len(record_ends), np.int64), bool(in_quotes[-1])
        )


@dataclass(frozen=True)
class JsonSyntax:
    """JSON scanning rules: records are the values at `record_depth`, 1 for a top-level array or 2 for an object's arrays."""

    record_depth: int
    anchor = "{"

    def marks(self, data: np.ndarray, quoted: bool) -> Delimiters:
        quotes = np.setdiff1d(
            np.flatnonzero(data == _QUOTE),
            _find_odd_length_runs(data, _BACKSLASH)[1],
            assume_unique=True,
        )
        candidates = np.flatnonzero(_JSON_DELIMITER_MASK[data])
        positions = candidates[(np.searchsorted(quotes, candidates) + quoted) % 2 == 0]
        return Delimiters(
            positions,
            _JSON_DEPTH_DELTAS[data[positions]],
            (len(quotes) + quoted) % 2 == 1,
        )


# Each syntax defines an `anchor`, a character present in every record, so a reader never buffers more than one record.
Syntax = CsvSyntax | JsonSyntax


def _group_consecutive_pieces(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """Yield consecutive pieces of the same file and split in groups of roughly `CHUNK_BYTES`."""
    for batch in filter(len, batches):
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["piece"]).to_numpy() + 1, dtype=np.int64)
            // CHUNK_BYTES
        )
        starts_group = np.diff(chunk_ids) != 0
        for key in (batch["file_path"], batch["split"]):
            starts_group |= pc.not_equal(key[1:], key[:-1]).to_numpy(
                zero_copy_only=False
            )
        for start, end in pairwise([0, *np.flatnonzero(starts_group) + 1, len(batch)]):
            yield (
                batch["file_path"][start].as_py(),
                batch["split"][start].as_py(),
            ), batch["piece"][start:end]


def _iter_chunks(
    piece_groups: Iterable[pa.Array], anchor: bytes, is_first_split: bool
) -> Iterator[bytes]:
    """Yield a split's bytes in chunks, restoring the anchors that the reader stripped before the pieces."""
    buffer = b""
    for i, pieces in enumerate(piece_groups):
        if len(buffer) >= CHUNK_BYTES:
            yield buffer
            buffer = b""
        if i or not is_first_split:
            buffer += anchor
        buffer += pc.binary_join(
            pa.ListArray.from_arrays([0, len(pieces)], pieces.cast(pa.binary())), anchor
        )[0].as_py()
    yield buffer


def _advance_state(state: dict, marks: Delimiters) -> dict:
    return {"quoted": marks.quoted, "depth": state["depth"] + int(marks.steps.sum())}


def pack(
    batches: Iterable[pa.RecordBatch], syntax: Syntax, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pack pieces into chunks of `data`, with the scan states `before` and `after` each chunk.

    States are computed for both cases: the split starting outside quotes, and inside. Each state holds whether a
    quote is open and the nesting depth relative to the start of the split.
    """
    for (file_path, split), groups in groupby(
        _group_consecutive_pieces(batches), lambda group: group[0]
    ):
        after = [
            {"quoted": quoted, "depth": 0, "marks": []} for quoted in (False, True)
        ]
        for chunk_no, data in enumerate(
            _iter_chunks(
                (pieces for _, pieces in groups), syntax.anchor.encode(), split == 0
            )
        ):
            before, quote_states = after, {state["quoted"] for state in after}
            marks = {
                quoted: syntax.marks(np.frombuffer(data, np.uint8), quoted)
                for quoted in quote_states
            }
            after = [_advance_state(state, marks[state["quoted"]]) for state in before]
            yield pa.record_batch(
                [[file_path], [split], [chunk_no], [data], [before], [after]], schema
            )


def cut(
    batches: Iterable[pa.RecordBatch], syntax: Syntax, schema: pa.Schema, inner: bool
) -> Iterator[pa.RecordBatch]:
    """Split chunks with resolved `quoted` and `depth` into segments, numbered from each chunk's `segment_no`.

    If `inner` is set, yield only the records fully contained in a chunk; otherwise yield everything else.
    """
    for chunk in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        data = np.frombuffer(chunk["data"], np.uint8)
        marks = syntax.marks(data, chunk["quoted"])
        is_boundary = marks.levels(chunk["depth"]) <= syntax.record_depth
        boundaries = marks.positions[is_boundary]
        depths = (
            chunk["depth"]
            + np.append(0, np.cumsum(marks.steps))[np.append(is_boundary, True)]
        )
        # The array alternates between segments and their delimiters, and ends with an empty delimiter.
        offsets = np.concatenate(
            [
                [0],
                np.stack([boundaries, boundaries + 1], axis=1).ravel(),
                [len(data)] * 2,
            ]
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(chunk["data"]),
        ]
        spans = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        is_inner = depths == syntax.record_depth
        is_inner[[0, -1]] = False
        indices = np.flatnonzero(is_inner == inner)
        key_arrays = [
            pa.repeat(chunk[name], len(indices))
            for name in ("file_path", "split", "chunk_no")
        ]
        segment_arrays = [
            chunk["segment_no"] + indices,
            depths[indices],
            spans.take(2 * indices + 1),
            spans.take(2 * indices),
        ]
        yield pa.record_batch([*key_arrays, *segment_arrays], schema.names).cast(schema)
