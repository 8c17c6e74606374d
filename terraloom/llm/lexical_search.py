"""Ranked lexical search: exact BM25 top-k over an inverted index sharded by document.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each task indexes its own
documents, so indexing needs no shuffle and even the most frequent term's posting list is bounded by the shard size.
A search fetches the posting lists of the query terms, weights them using corpus-wide statistics, and evaluates each
block of queries against each shard with the Best Position Algorithm.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    desc,
    explode,
    floor,
    lit,
    log,
    pmod,
    regexp_extract_all,
    xxhash64,
    zeroifnull,
)

from terraloom.functions import ColumnOrName
from terraloom.llm.batches import (
    buffer_to_byte_strings,
    offsets_to_group_ids,
    sizes_to_offsets,
    pieces,
    run_starts,
    texts_to_buffer,
)
from terraloom.llm.best_position import ImpactLists, Leaders
from terraloom.llm.words import ascii_lower
from terraloom.operators.columns import spread
from terraloom.operators.joins import skew_safe_join
from terraloom.operators.ranking import top_rows
from terraloom.scratch import stage

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHARD_TERMS = 1 << 21
BLOCK_TERMS = 1 << 17
# A shard is flushed once it has this many rows. Even with one more batch, row indices still fit in 16 bits.
_SHARD_ROWS = 1 << 15
# Sentinel term for the row holding a shard's document ids and lengths. Real terms are never empty.
_DOC_LIST_TERM = ""
_POSTINGS_SCHEMA = "shard long, term string, n_docs int, n_occurrences long, docs binary, counts binary"
_IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so scores don't depend on term order. Defaults to k1 = 0.8 and b = 0.9."""

    k1_tenths: int = 8
    b_percent: int = 90

    def norms(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length normalization factor, in percent. The product may exceed 64 bits."""
        return (
            100
            - self.b_percent
            + self.b_percent * n_docs * lengths.astype(object) // n_terms
        ).astype(np.int64)

    def impacts(
        self, weights: np.ndarray, counts: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        return weights * (
            1_000_000_000 * counts // (1000 * counts + self.k1_tenths * norms)
        )


@dataclass(frozen=True)
class LexicalIndex:
    """Materialized posting `lists`, one row per shard and term, for `n_docs` documents totalling `n_terms` terms."""

    lists: DataFrame
    n_docs: int
    n_terms: int

    @classmethod
    def of(cls, postings: DataFrame) -> "LexicalIndex":
        """Create an index from posting lists, which may have been saved and reloaded."""
        totals = (zeroifnull(F.sum(name)) for name in ("n_docs", "n_occurrences"))
        return cls(
            postings,
            *postings.filter(col("term") == _DOC_LIST_TERM).agg(*totals).first(),
        )


def extract_terms(text: ColumnOrName) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(TERM_PATTERN), 0)


def _pack_arrays(values: np.ndarray, dtype: str, offsets: np.ndarray) -> pa.Array:
    data = values.astype(dtype)
    return buffer_to_byte_strings(data.view(np.uint8), offsets * data.itemsize).cast(
        pa.binary()
    )


def _unpack_column(postings: pa.Table, name: str, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(postings[name].to_pylist()), dtype).astype(np.int64)


class _ShardBuffer:
    """Buffers the documents a task has read since it last flushed a shard."""

    def __init__(self, number: int):
        self.number = number
        self.n_rows = self.n_terms = 0
        self._doc_ids = []
        self._lengths = []
        self._terms = []

    def add(self, batch: pa.RecordBatch) -> None:
        lowered = pc.ascii_lower(batch["text"].cast(pa.string()))
        data, offsets = texts_to_buffer(pc.binary_join_element_wise(lowered, "", " "))
        is_term_byte = _IS_TERM_BYTE[data]
        term_bounds = np.flatnonzero(is_term_byte != np.roll(is_term_byte, 1))
        lengths = np.diff(np.searchsorted(term_bounds[::2], offsets))
        self._terms.append(
            buffer_to_byte_strings(
                data[is_term_byte],
                sizes_to_offsets(term_bounds[1::2] - term_bounds[::2]),
            )
        )
        self._doc_ids.append(batch["doc_id"].to_numpy()[lengths > 0])
        self._lengths.append(lengths[lengths > 0])
        self.n_rows += np.count_nonzero(lengths)
        self.n_terms += len(term_bounds) // 2

    def lists(self) -> Iterator[pa.RecordBatch]:
        if not self.n_terms:
            return
        lengths = np.concatenate(self._lengths)
        shard_bounds = np.array([0, self.n_rows])
        yield self._rows(
            pa.array([_DOC_LIST_TERM]),
            shard_bounds,
            _pack_arrays(np.concatenate(self._doc_ids), "<i8", shard_bounds),
            lengths,
        )
        encoded = pa.chunked_array(self._terms).dictionary_encode().combine_chunks()
        keys = np.sort(
            encoded.indices.to_numpy().astype(np.int64) << 16
            | offsets_to_group_ids(sizes_to_offsets(lengths))
        )
        key_starts = run_starts(keys)
        offsets = np.append(run_starts(keys[key_starts] >> 16), len(key_starts))
        terms = encoded.dictionary.cast(pa.binary()).view(pa.string())
        docs = _pack_arrays(keys[key_starts], "<u2", offsets)
        yield self._rows(terms, offsets, docs, np.diff(key_starts, append=len(keys)))

    def _rows(
        self, terms: pa.Array, offsets: np.ndarray, docs: pa.Array, counts: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "shard": np.full(len(terms), self.number),
                "term": terms,
                "n_docs": np.diff(offsets).astype(np.int32),
                "n_occurrences": np.add.reduceat(counts, offsets[:-1]),
                "docs": docs,
                "counts": _pack_arrays(counts, "<u4", offsets),
            }
        )


def index_documents(docs: DataFrame, shard_terms: int = SHARD_TERMS) -> LexicalIndex:
    """Build an inverted index of (doc_id, text) rows in shards of about `shard_terms` terms, ignoring other columns.

    Texts are never truncated; one that exceeds the shard size triggers a flush. Rows with no id or no terms (such
    as null or empty texts) are excluded from both the index and the statistics. Duplicate rows are indexed as
    separate documents. Empty input gives an empty index.
    """

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _ShardBuffer(TaskContext.get().partitionId() << 32)
        for batch in pieces(batches):
            shard.add(batch)
            if shard.n_terms >= shard_terms or shard.n_rows >= _SHARD_ROWS:
                yield from shard.lists()
                shard = _ShardBuffer(shard.number + 1)
        yield from shard.lists()

    return LexicalIndex.of(
        stage(
            docs.select(col("doc_id").cast("long"), "text")
            .dropna()
            .mapInArrow(index_partition, _POSTINGS_SCHEMA)
        )
    )


def _build_term_requests(
    index: LexicalIndex, queries: DataFrame, block_terms: int
) -> DataFrame:
    """Stage (block, term, askers, weight) rows for the posting lists and document lists each query block needs."""
    term = explode(array_distinct(extract_terms("text"))).alias("term")
    query_terms = stage(queries.select(col("query_id").cast("long"), term).dropna())
    block = pmod(
        xxhash64("query_id"), max(math.ceil(query_terms.count() / block_terms), 1)
    ).alias("block")
    idf = floor(
        1000 * log(lit(2 * index.n_docs + 2) / (2 * F.sum("n_docs") + 1))
    ).alias("weight")
    doc_freqs = skew_safe_join(
        index.lists.select("term", "n_docs"),
        query_terms.select("term"),
        ["term"],
        "left_semi",
    )
    weights = doc_freqs.groupBy("term").agg(idf).filter(col("weight") > 0)
    term_requests = (
        query_terms.groupBy(block, "term")
        .agg(collect_set("query_id").alias("askers"))
        .join(weights, "term")
    )
    doc_list_requests = query_terms.select(
        block, lit(_DOC_LIST_TERM).alias("term")
    ).distinct()
    return stage(term_requests.unionByName(doc_list_requests, allowMissingColumns=True))


def _iter_block_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    """Yield the block id and posting lists of each (block, shard) group. Input must be sorted by block and shard."""

    def iter_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.union1d(
                *(run_starts(batch[name].to_numpy()) for name in ("block", "shard"))
            )
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    for (block_id, _), runs in groupby(
        iter_runs(), lambda run: (run["block"][0].as_py(), run["shard"][0].as_py())
    ):
        yield block_id, pa.Table.from_batches(list(runs))


def _group_postings_by_query(
    query_ids_by_term: pa.ListArray,
) -> Iterator[tuple[int, np.ndarray]]:
    query_ids = query_ids_by_term.flatten().to_numpy()
    list_ids = offsets_to_group_ids(query_ids_by_term.offsets.to_numpy())
    order = np.argsort(query_ids, kind="stable")
    query_starts = run_starts(query_ids[order])
    return zip(
        query_ids[order[query_starts]].tolist(),
        np.split(list_ids[order], query_starts[1:]),
    )


def search(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return (query_id, rank, doc_id, score) for the top `k` documents scoring above 0 per (query_id, text) query.

    Ties are broken by ascending doc_id. Query terms are deduplicated, and rows with the same id form one query.
    Queries with no id or no indexed term return nothing; other columns are ignored. Query count and length are
    unbounded: queries run against the shards in blocks of about `block_terms` terms. Each task keeps its running
    top-k across shards, so searches of later shards terminate earlier.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    n_docs, n_terms = index.n_docs, index.n_terms

    def build_impact_lists(doc_list: pa.Table, postings: pa.Table) -> ImpactLists:
        sizes = postings["n_docs"].to_numpy()
        docs = _unpack_column(postings, "docs", "<u2")
        norms = scoring.norms(
            _unpack_column(doc_list, "counts", "<u4"), n_docs, n_terms
        )
        weights = np.repeat(postings["weight"].to_numpy(), sizes)
        impacts = scoring.impacts(
            weights, _unpack_column(postings, "counts", "<u4"), norms[docs]
        )
        return ImpactLists(
            _unpack_column(doc_list, "docs", "<i8"),
            sizes_to_offsets(sizes),
            docs,
            impacts,
        )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block_shards in groupby(
            _iter_block_shards(batches), lambda block_shard: block_shard[0]
        ):
            top_k: dict[int, Leaders] = {}
            for _, shard_table in block_shards:
                doc_list = shard_table[:1]
                postings = shard_table[1:]
                shard = build_impact_lists(doc_list, postings)
                for query_id, list_ids in (
                    _group_postings_by_query(postings["askers"].combine_chunks())
                    if len(postings)
                    else ()
                ):
                    top_k[query_id] = shard.search(
                        list_ids, top_k.get(query_id, Leaders()), k
                    )
            if top_k:
                doc_ids, scores = map(np.concatenate, zip(*top_k.values()))
                query_ids = np.repeat(
                    list(top_k), [len(hits.scores) for hits in top_k.values()]
                )
                yield pa.record_batch(
                    {"query_id": query_ids, "doc_id": doc_ids, "score": scores}
                )

    matched_postings = skew_safe_join(
        index.lists.drop("n_occurrences"),
        _build_term_requests(index, queries, block_terms),
        ["term"],
    )
    partitioned = (
        spread(matched_postings, "block", "shard")
        .sortWithinPartitions("block", "shard", "term")
        .drop("term")
    )
    candidates = partitioned.mapInArrow(
        search_partition, "query_id long, doc_id long, score long"
    )
    ranked = top_rows(
        candidates, [desc("score"), "doc_id"], k, "rank", per=["query_id"]
    )
    return ranked.select("query_id", "rank", "doc_id", "score")
