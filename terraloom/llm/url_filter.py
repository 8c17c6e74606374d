"""URL filtering with glob rules, all matched in a single pass by a Shift-And automaton.

Globs are matched against a URL's canonical form: a dot, the lowercased host, and the path. In a glob, `?` matches
one non-slash character, `*` matches zero or more of them, `**` matches anything, and a backslash escapes the next
character. The leading dot lets `*.example.com/**` match both example.com and all its subdomains.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract

from terraloom.llm.batches import annotate, texts_to_buffer
from terraloom.llm.sharing import share
from terraloom.llm.words import ascii_lower

Verdict = Literal["allow", "block"]

# The automaton takes 64 bytes per state and is broadcast, so this bounds it at 64 MB.
MAX_STATES = 1 << 20
_STATE_WORDS_PER_BATCH = 1 << 18
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_GLOB_PARTS = re.compile(r"\\.|\*\*|.", re.DOTALL)
_BYTES = np.arange(256)
_NOT_SLASH = _BYTES != ord("/")
_IS_CONTINUATION_BYTE = _BYTES >> 6 == 0b10


@dataclass(frozen=True)
class Rule:
    name: str
    glob: str
    verdict: Verdict


def build_site_rules(sites: Sequence[tuple[Verdict, str, str]]) -> list[Rule]:
    """Build rules that each match a path prefix on a host and its subdomains.

    Rules are sorted longest first, so the most specific takes precedence. Block rules win ties.
    """
    rules = [
        Rule(
            host + path,
            "*." + re.sub(r"[*?\\]", r"\\\g<0>", host + path) + "**",
            verdict,
        )
        for verdict, host, path in sites
    ]
    return sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )


class GlobAutomaton:
    """Shift-And automaton that packs all globs into one bit vector of 64-bit words.

    Each glob has a start bit and one bit per byte to match. For each input byte, a set bit shifts left by one if
    the `advance` mask allows the target state, and also remains set if the `stay` mask allows it.
    """

    def __init__(self, globs: Sequence[str]):
        n_states = sum(len(glob.encode()) + 1 for glob in globs)
        if n_states > MAX_STATES:
            raise ValueError(
                f"The rules need {n_states} states; judge by at most {MAX_STATES} at a time."
            )
        self.advance, self.stay = np.zeros((2, 256, n_states // 64 + 1), np.uint64)
        self.initial = np.zeros(n_states // 64 + 1, np.uint64)
        self.accepting = np.zeros_like(self.initial)
        state, last_states = -1, []
        for glob in globs:
            state += 1
            self._set(self.initial, ..., state)
            state = self._add(glob, state)
            self._set(self.accepting, ..., state)
            last_states.append(state)
        self.last_states = np.array(last_states, np.int64)

    @staticmethod
    def _set(masks: np.ndarray, byte_selector: object, state: int) -> None:
        masks[byte_selector, state // 64] |= np.uint64(1 << state % 64)

    def _add(self, glob: str, state: int) -> int:
        for token in _GLOB_PARTS.findall(glob):
            if token in ("*", "**"):
                self._set(self.stay, _NOT_SLASH if token == "*" else _BYTES, state)
            elif token == "?":
                state += 1
                self._set(self.advance, _NOT_SLASH & ~_IS_CONTINUATION_BYTE, state)
                self._set(self.stay, _IS_CONTINUATION_BYTE, state)
            else:
                for byte in token[-1].encode():
                    state += 1
                    self._set(self.advance, byte, state)
        return state

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or the number of globs if none does."""
        data, offsets = texts_to_buffer(texts)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(texts), np.int32)
        batch_size = _STATE_WORDS_PER_BATCH // len(self.initial)
        for start in range(0, len(texts), batch_size):
            rows = longest_first[start : start + batch_size]
            matches[rows] = self._first_accepted(
                self._run(data, offsets[rows], lengths[rows])
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths_desc: np.ndarray
    ) -> np.ndarray:
        states = np.tile(self.initial, (len(starts), 1))
        n_active = np.searchsorted(-lengths_desc, -np.arange(lengths_desc[0]))
        for position, n_rows in enumerate(n_active):
            current = states[:n_rows]
            byte = data[starts[:n_rows] + position]
            shifted = current << 1
            shifted[:, 1:] |= current[:, :-1] >> 63
            current[:] = (shifted & self.advance[byte]) | (current & self.stay[byte])
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self.accepting
        first_word = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(states)), first_word]
        lowest_bit = np.bitwise_count(~bits & (bits - 1))
        first_state = np.where(
            bits != 0, 64 * first_word + lowest_bit, 64 * len(self.initial)
        )
        return np.searchsorted(self.last_states, first_state)


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], default: Verdict = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the name of the first matching `rule` and its `verdict`.

    The host follows the first `://`; the query and fragment are ignored. A URL that is null or has no `://` has an
    empty host and path. If no rule matches, `rule` is null and the verdict is `default`. Each row, including
    duplicates, is classified independently, without truncation or a shuffle. Output columns replace existing
    columns of the same name, and empty input returns an empty result.
    """
    rule_names = pa.array([*(rule.name for rule in rules), None], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in rules), default])
    load_rules = share(
        pages.sparkSession,
        (GlobAutomaton([rule.glob for rule in rules]), rule_names, verdicts),
    )

    def classify_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        automaton, *lookups = load_rules()
        rule_idx = automaton.first_match(batch["text"])
        return [lookup.take(rule_idx) for lookup in lookups]

    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
    canonical_url = concat(lit("."), "host", "path")
    return annotate(
        parsed,
        classify_batch,
        "rule string, verdict string",
        parsed.columns,
        text=canonical_url,
    )
