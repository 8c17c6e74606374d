"""The Best Position Algorithm (Akbarinia, Pacitti and Valduriez, 2007) for top-k search within one shard.

Each posting list holds a term's documents in descending impact order. Scoring a document looks it up in all of the
query's lists, which marks it as *seen* in each, often far beyond the current scan position. A list's *best position*
is the end of its contiguous prefix of seen positions. Direct access resumes from there, and the sum of the impacts
at the best positions is an upper bound on the score of any unseen document. This threshold never exceeds the one
computed from the last scanned positions, so the search terminates earlier.
"""

from typing import NamedTuple

import numpy as np

from terraloom.llm.batches import offsets_to_group_ids, concat_ranges

_LOOKUPS_PER_BATCH = 1 << 20


class Leaders(NamedTuple):
    """The current top-k documents, sorted by descending score with ties broken by ascending id."""

    doc_ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0, np.int64)

    def joined_by(self, doc_ids: np.ndarray, scores: np.ndarray, k: int) -> "Leaders":
        is_candidate = scores >= self.bar(k)
        doc_ids = np.append(self.doc_ids, doc_ids[is_candidate])
        scores = np.append(self.scores, scores[is_candidate])
        top_indices = np.lexsort((doc_ids, -scores))[:k]
        return Leaders(doc_ids[top_indices], scores[top_indices])

    def bar(self, k: int) -> int:
        """Return the minimum score that can enter the top k. A tie with the kth score needs a smaller id."""
        return int(self.scores[k - 1]) if len(self.scores) >= k else 1


class ImpactLists:
    """Concatenated posting lists delimited by `borders`. Within each, `docs` are ascending indices into `doc_ids`."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        offsets: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
    ):
        self.doc_ids = doc_ids
        self.borders = offsets
        self.n_scored = 0
        list_ids = offsets_to_group_ids(offsets)
        self._keys = list_ids * len(doc_ids) + docs
        self._impacts_by_key = impacts
        order = np.lexsort((-impacts, list_ids))
        self._docs = docs[order]
        self._impacts = impacts[order]

    def _scores(self, list_ids: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Sum each document's impacts across the given lists using random access."""
        scores = np.zeros(len(docs), np.int64)
        batch_size = max(1, _LOOKUPS_PER_BATCH // len(docs))
        for start in range(0, len(list_ids), batch_size):
            keys = list_ids[start : start + batch_size, None] * len(self.doc_ids) + docs
            indices = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            scores += np.sum(
                self._impacts_by_key[indices], axis=0, where=self._keys[indices] == keys
            )
        return scores

    def _best_positions(
        self, best_pos: np.ndarray, last_pos: np.ndarray, seen: np.ndarray
    ) -> np.ndarray:
        """Advance each best position to the end of the contiguous run of seen positions that follows it."""
        best_pos, active, window_size = best_pos.copy(), np.arange(len(best_pos)), 8
        while len(active):
            lookahead = best_pos[active, None] + np.arange(1, window_size + 1)
            limit = last_pos[active, None]
            is_seen = (lookahead <= limit) & seen[
                self._docs[np.minimum(lookahead, limit)]
            ]
            run_lengths = np.logical_and.accumulate(is_seen, axis=1).sum(axis=1)
            best_pos[active] += run_lengths
            active = active[run_lengths == window_size]
            window_size = 2 * window_size
        return best_pos

    def search(self, list_ids: np.ndarray, top_k: Leaders, k: int) -> Leaders:
        """Merge this shard's documents, scored by their impacts in `list_ids`, into the `top_k` from other shards.

        Each round accesses twice as many positions as the previous one to limit the number of array operations. The
        search stops once the threshold is strictly below the kth score, so no ties are missed.
        """
        seen = np.zeros(len(self.doc_ids), bool)
        best_pos = self.borders[list_ids] - 1
        last_pos = self.borders[list_ids + 1] - 1
        stride = 1
        threshold = self._impacts[best_pos + 1].sum()
        while threshold >= top_k.bar(k):
            n_accessed = np.minimum(stride, last_pos - best_pos)
            accessed_docs = self._docs[concat_ranges(best_pos + 1, n_accessed)]
            new_docs = np.unique(accessed_docs[~seen[accessed_docs]])
            seen[new_docs] = True
            self.n_scored += len(new_docs)
            top_k = top_k.joined_by(
                self.doc_ids[new_docs], self._scores(list_ids, new_docs), k
            )
            best_pos = self._best_positions(best_pos + n_accessed, last_pos, seen)
            stride = 2 * stride
            threshold = self._impacts[best_pos[best_pos < last_pos]].sum()
        return top_k
