"""Per-partition logic for the time-window operators, over Arrow batches sorted by series and `_time`.

Spark's built-in sliding frames recompute the aggregate for every window, in time linear in the window size.
This module builds each window's aggregate from a logarithmic number of pre-aggregated blocks.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A step maps a state matrix (one column per input row) and each row's window [start, stop) to a new state matrix.
WindowStep = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _merge_window_states(
    state: np.ndarray, start: np.ndarray, stop: np.ndarray, merge_fn: Callable
) -> np.ndarray:
    """Merge each window's states from blocks of 1, 2, 4, ... rows. States are never subtracted, so a huge
    value outside a window can't cause precision loss inside it."""
    acc = state[:, start]
    cursor = start + 1
    block_size = 1
    while (remaining := stop - cursor).any():
        active_idx = np.flatnonzero(remaining & block_size)
        acc[:, active_idx] = merge_fn(acc[:, active_idx], state[:, cursor[active_idx]])
        cursor[active_idx] += block_size
        state = merge_fn(state[:, :-block_size], state[:, block_size:])
        block_size = 2 * block_size
    return acc


def _pool(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    n, delta = a[0] + b[0], b[1] - a[1]
    mean_shift = delta * b[0] / n
    return np.stack([n, a[1] + mean_shift, a[2] + b[2] + delta * mean_shift * a[0]])


def own_limits(
    moments: np.ndarray, start: np.ndarray, stop: np.ndarray, deviations: float
) -> np.ndarray:
    """Compute the (lower, upper) limits of each row's window from (count, mean, sum of squared deviations)."""
    n, mean, sum_sq_dev = _merge_window_states(moments, start, stop, _pool)
    margin = deviations * np.sqrt(sum_sq_dev / n)
    return np.stack([mean - margin, mean + margin])


def tightest_limits(
    limits: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Return the maximum lower limit and the minimum upper limit in each row's window."""
    return _merge_window_states(
        limits,
        start,
        stop,
        lambda a, b: np.stack([np.fmax(a[0], b[0]), np.fmin(a[1], b[1])]),
    )


def _build_time_axis(table: pa.Table, series: Sequence[str], radius: int) -> np.ndarray:
    """Map timestamps onto a single monotonic axis, with consecutive series more than `radius` apart."""
    gaps = np.minimum(np.diff(table["_time"].to_numpy()), radius + 1)
    for name in series:
        gaps[pc.not_equal(table[name][1:], table[name][:-1]).to_numpy()] = radius + 1
    return np.concatenate([[0], np.cumsum(gaps)])


def slide(
    batches: Iterable[pa.RecordBatch],
    series: Sequence[str],
    radius: int,
    inputs: Sequence[str],
    steps: Sequence[WindowStep],
    outputs: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Apply the window `steps` in order, replacing the `inputs` columns with the `outputs` columns.

    Only rows near the end of a batch are buffered, until a later batch completes their windows.
    """
    total_radius = len(steps) * radius
    buffer, n_emitted = [], 0
    for batch in chain(batches, [None]):
        buffer += [batch] if batch else []
        if not buffer:
            continue
        table = pa.Table.from_batches(buffer)
        axis = _build_time_axis(table, series, radius)
        start = np.searchsorted(axis, axis - radius)
        stop = np.searchsorted(axis, axis + radius, "right")
        state = np.stack([table[name].to_numpy() for name in inputs])
        for step in steps:
            state = step(state, start, stop)
        result = table.drop_columns(inputs)
        for name, values in zip(outputs, state):
            result = result.append_column(name, pa.array(values))

        n_complete = (
            len(table)
            if batch is None
            else np.searchsorted(axis, axis[-1] - total_radius)
        )
        yield from result[n_emitted:n_complete].to_batches()
        if batch is not None:
            buffer_start = np.searchsorted(axis, axis[n_complete] - total_radius)
            buffer = table[buffer_start:].to_batches()
            n_emitted = n_complete - buffer_start
