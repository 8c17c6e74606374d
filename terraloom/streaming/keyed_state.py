"""Per-key state update logic for the stateful streams. Times are in microseconds.

The watermark tracks file dates. A reading can arrive up to `delay` after its event time, so a key's state
times out once the watermark is that far past the latest event time that could affect it.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

from terraloom.operators.sliding import own_limits, tightest_limits

FOUND = "found"
WITHDRAWN = "withdrawn"
PASSED_ON = "passed on"
_READING_DTYPE = np.dtype(
    [
        ("line_id", "<i8"),
        ("time", "<i8"),
        ("value", "<f8"),
        ("series", "<i4"),
        ("outlier", "?"),
    ]
)
# (location, first timestamp, last timestamp, row count) for a run of readings with no session gap.
Span = tuple[str, int, int, int]
_SPAN_COLUMNS = ("location", "time_min", "time_max", "time_count")


def _to_timeout_ms(time_micros: int) -> int:
    """Convert to a timeout of at least 1 ms: the watermark always starts at 0, and nothing may expire until it advances."""
    return max(int(time_micros) // 1000 + 1, 1)


def _set_timeout(state: GroupState, time_micros: int) -> None:
    state.setTimeoutTimestamp(
        max(_to_timeout_ms(time_micros), state.getCurrentWatermarkMs())
    )


def collapse_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate rows to a time range and count per location, file date and time slot before the shuffle."""
    for batch in batches:
        grouped = pa.table(batch).group_by(
            ["location", "file_date", "slot"], use_threads=False
        )
        spans = grouped.aggregate([("time", "min"), ("time", "max"), ("time", "count")])
        yield from spans.select(
            ["location", "file_date", "time_min", "time_max", "time_count"]
        ).to_batches()


@dataclass(frozen=True)
class SessionTracker:
    """Sessionizes readings. Each key is a shard of locations, and its state holds their open sessions."""

    gap: int
    delay: int
    state_schema = "sessions array<struct<location: string, first: bigint, last: bigint, n_rows: bigint>>"
    output_schema = (
        "location string, first bigint, last bigint, n_rows bigint, removed boolean"
    )

    def merged(self, spans: Iterable[Span]) -> list[Span]:
        """Merge the spans of a single location into sessions."""
        (location, first, last, n_rows), *remaining_spans = sorted(spans)
        sessions = []
        for _, start, end, count in remaining_spans:
            if start - last > self.gap:
                sessions.append((location, first, last, n_rows))
                first, n_rows = start, 0
            last, n_rows = max(last, end), n_rows + count
        return [*sessions, (location, first, last, n_rows)]

    def update(
        self, key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_sessions = sessions = set(
            map(tuple, state.get[0] if state.exists else ())
        )
        if not state.hasTimedOut:
            incoming_spans = (
                zip(*(pdf[name].tolist() for name in _SPAN_COLUMNS)) for pdf in pdfs
            )
            by_location: dict[str, list[Span]] = defaultdict(list)
            for spans in chain([previous_sessions], incoming_spans):
                for location, location_spans in groupby(
                    sorted(spans, key=itemgetter(0)), itemgetter(0)
                ):
                    by_location[location] = self.merged(
                        [*by_location[location], *location_spans]
                    )
            sessions = set(chain.from_iterable(by_location.values()))
            session_keys = {session[:2] for session in sessions}
            changes = [(*session, False) for session in sessions - previous_sessions]
            changes += [
                (*session, True)
                for session in previous_sessions
                if session[:2] not in session_keys
            ]
            yield pd.DataFrame(
                sorted(changes),
                columns=["location", "first", "last", "n_rows", "removed"],
            )
        retention = self.gap + self.delay
        watermark_ms = state.getCurrentWatermarkMs()
        open_sessions = sorted(
            session
            for session in sessions
            if _to_timeout_ms(session[2] + retention) >= watermark_ms
        )
        if open_sessions:
            state.update((open_sessions,))
            # Closed sessions are evicted whenever rows arrive, so the timeout only needs to clean up idle keys.
            _set_timeout(
                state, max(last for _, _, last, _ in open_sessions) + retention
            )
        else:
            state.remove()


def _to_reading_array(
    pdf: pd.DataFrame, series_ids: dict[tuple[str, str], int]
) -> np.ndarray:
    """Convert rows to a structured array with dictionary-encoded series keys, adding new series to `series_ids`."""
    readings = np.zeros(len(pdf), _READING_DTYPE)
    series_keys = zip(pdf["location"].tolist(), pdf["parameter"].tolist())
    readings["series"] = [
        series_ids.setdefault(series_key, len(series_ids)) for series_key in series_keys
    ]
    for name in _READING_DTYPE.names[:3]:
        readings[name] = pdf[name].to_numpy()
    return readings


@dataclass(frozen=True)
class OutlierDetector:
    """Detects outliers per series shard and time block. State holds the readings in and near the block, with outlier flags.

    If the state exceeds `most_rows`, the largest series are spilled: their buffered and future readings are
    emitted as `PASSED_ON` events, and only their IDs remain in state.
    """

    radius: int
    deviations: float
    tolerance: float
    block_length: int
    delay: int
    most_rows: int
    state_schema = "series string, readings binary, busy binary"
    output_schema = """
        location string, parameter string, block bigint, line_id bigint, time bigint, value double, event string"""

    def verdicts(self, readings: np.ndarray) -> np.ndarray:
        """Flag outliers in readings sorted by series and time. Series share one time axis, spaced so no window spans two."""
        series_gap = self.radius + 1
        values = readings["value"]
        gaps = np.where(
            np.diff(readings["series"]),
            series_gap,
            np.minimum(np.diff(readings["time"]), series_gap),
        )
        times = np.append(0, np.cumsum(gaps))[: len(readings)]
        start = np.searchsorted(times, times - self.radius)
        stop = np.searchsorted(times, times + self.radius, "right")
        moments = np.stack([np.ones(len(values)), values, np.zeros(len(values))])
        lower_bound, upper_bound = tightest_limits(
            own_limits(moments, start, stop, self.deviations), start, stop
        )
        return (values < lower_bound - self.tolerance) | (
            values > upper_bound + self.tolerance
        )

    def overflowing(self, readings: np.ndarray) -> np.ndarray:
        """Return the IDs of the fewest series that must be spilled for the rest to fit in state."""
        counts = np.bincount(readings["series"])
        smallest_first = np.argsort(counts, kind="stable")
        return smallest_first[np.cumsum(counts[smallest_first]) > self.most_rows]

    def update(
        self, key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        def emit_events(
            readings: np.ndarray, event_type: str | np.ndarray
        ) -> Iterator[pd.DataFrame]:
            if len(readings):
                location, parameter = np.array(list(series_ids), object)[
                    readings["series"]
                ].T
                key_columns = {
                    "location": location,
                    "parameter": parameter,
                    "block": block,
                }
                yield pd.DataFrame(
                    {
                        **key_columns,
                        **{name: readings[name] for name in _READING_DTYPE.names[:3]},
                        "event": event_type,
                    }
                )

        if state.hasTimedOut:
            state.remove()
            return
        series_json, reading_bytes, spilled_id_bytes = (
            state.get if state.exists else ("[]", b"", b"")
        )
        series_ids = {
            tuple(series_key): series_id
            for series_id, series_key in enumerate(json.loads(series_json))
        }
        buffered = np.frombuffer(reading_bytes, _READING_DTYPE)
        spilled_ids = np.frombuffer(spilled_id_bytes, np.int64)
        block = int(key[-1])
        for pdf in pdfs:
            incoming = _to_reading_array(pdf, series_ids)
            is_spilled = np.isin(incoming["series"], spilled_ids)
            yield from emit_events(incoming[is_spilled], PASSED_ON)
            buffered = np.concatenate([buffered, incoming.compress(~is_spilled)])
            if len(buffered) > self.most_rows:
                spilled_ids = np.append(spilled_ids, self.overflowing(buffered))
                is_spilled = np.isin(buffered["series"], spilled_ids)
                yield from emit_events(buffered[is_spilled], PASSED_ON)
                buffered = buffered[~is_spilled]
        buffered = buffered.take(np.lexsort((buffered["time"], buffered["series"])))
        is_outlier = self.verdicts(buffered) & (
            buffered["time"] // self.block_length == block
        )
        is_changed = is_outlier != buffered["outlier"]
        yield from emit_events(
            buffered[is_changed], np.where(is_outlier[is_changed], FOUND, WITHDRAWN)
        )
        buffered["outlier"] = is_outlier
        state.update(
            (json.dumps(list(series_ids)), buffered.tobytes(), spilled_ids.tobytes())
        )
        _set_timeout(
            state, (block + 1) * self.block_length + 2 * self.radius + self.delay
        )
