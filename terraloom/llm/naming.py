"""Distributed lookup rounds in which checkpointed text blocks match their keys against the keys of all blocks.

In each round, every block hash-partitions its distinct keys into buckets. Each bucket compares keys byte for byte
and computes a response for each. Responses return to their blocks in request order, so they need no per-key ids,
only a small request context recording that order. A hot key is sent once per block, and no text is ever sent.

A key is a byte string terminated by its only space: either a word or an integer sequence from `encode_keys`.
"""

import pickle
import random
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from terraloom.filesystem import TemporaryFolder
from terraloom.llm.batches import buffer_to_byte_strings, run_starts, texts_to_buffer
from terraloom.llm.shuffles import freeing_shuffles, group_by_partition_id
from terraloom.llm.words import mix64
from terraloom.scratch import shared_root

Block = dict[str, np.ndarray]

_SPACE_BYTE = 0x20
_MESSAGE_SCHEMA = "bucket int, block long, note binary"
# Each block is one large row, so Parquet must not buffer the default 100 rows before flushing a row group.
_PARQUET_OPTIONS = {
    "parquet.block.size": 1 << 19,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "compression": "none",
}


def serialize_block(block: Block) -> pa.Table:
    """Serialize a block of integer arrays into one `state` value, split into byte planes for better compression."""

    def to_byte_planes(values: np.ndarray) -> tuple[str, str, np.ndarray]:
        downcast = (
            values.astype(np.min_scalar_type(values.max(initial=0)))
            if values.min(initial=0) >= 0
            else values
        )
        return (
            values.dtype.str,
            downcast.dtype.str,
            downcast.view(np.uint8).reshape(-1, downcast.itemsize).T.copy(),
        )

    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        stream.write(
            pickle.dumps(
                {name: to_byte_planes(values) for name, values in block.items()}
            )
        )
    return pa.table({"state": [sink.getvalue().to_pybytes()]})


def deserialize_block(state: pa.Scalar) -> Block:
    arrays = pickle.loads(pa.input_stream(state.as_buffer(), "zstd").read())
    return {
        name: np.stack(list(byte_planes), axis=1)
        .ravel()
        .view(storage_dtype)
        .astype(dtype)
        for name, (dtype, storage_dtype, byte_planes) in arrays.items()
    }


def split_keys(data: np.ndarray) -> pa.Array:
    return buffer_to_byte_strings(
        data, np.append(0, np.flatnonzero(data == _SPACE_BYTE) + 1)
    )


def encode_keys(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each offset-delimited, non-empty sequence of non-negative integers as a collision-free varint key.

    An integer's last byte holds six bits and is in 0x40-0x7F; any preceding bytes hold seven and are 0x80 or above.
    """
    shifts = range(6, int(values.max(initial=0)).bit_length(), 7)
    encoded = np.zeros((len(values), len(shifts) + 2), np.uint8)
    for i, shift in enumerate(reversed(shifts)):
        high_bits = values >> shift
        encoded[:, i] = (high_bits.astype(np.uint8) | 0x80) * (high_bits > 0)
    encoded[:, -2] = values.astype(np.uint8) & 0x3F | 0x40
    encoded[offsets[1:] - 1, -1] = _SPACE_BYTE
    return split_keys(np.compress(encoded.ravel() != 0, encoded.ravel()))


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the rows between each pair of consecutive offsets into one binary value."""
    row_bytes = values.nbytes // len(values) if len(values) else 0
    return buffer_to_byte_strings(
        values.ravel().view(np.uint8), offsets * row_bytes
    ).cast(pa.binary())


def _unpack_array(values: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), dtype)


def min_by_code(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value for each dictionary code."""
    min_values = np.full(codes.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, codes, values)
    return min_values


class LookupRequest(NamedTuple):
    """A block's keys, optional doc ids for first-document lookups, and arrays to merge into the block afterwards."""

    keys: pa.Array
    doc_ids: np.ndarray | None = None
    memo: Block | None = None


class Bucket(NamedTuple):
    """The keys hashed to one bucket. `codes` are bucket-local key ids, and `names` are globally unique key ids."""

    codes: np.ndarray
    names: np.ndarray
    doc_ids: np.ndarray


class Lookup(NamedTuple):
    kind: type
    answer: Callable[[Bucket], np.ndarray]


GLOBAL_ID = Lookup(np.int64, lambda bucket: bucket.names)
IS_IN_ANOTHER_BLOCK = Lookup(
    np.bool_, lambda bucket: np.bincount(bucket.codes)[bucket.codes] > 1
)
FIRST_DOCUMENT = Lookup(
    np.int64, lambda bucket: min_by_code(bucket.codes, bucket.doc_ids)[bucket.codes]
)

RequestBuilder = Callable[[Block], LookupRequest]
# Takes a block, the responses for its distinct keys, and each requested key's index into those responses.
ResponseHandler = Callable[[Block, np.ndarray, np.ndarray], pa.Table]


def _buckets(keys: pa.Array, n_buckets: int) -> np.ndarray:
    """Assign keys to buckets by tabulation hashing of adjacent byte pairs."""
    data, offsets = texts_to_buffer(keys)
    table = mix64(np.arange(1 << 16, dtype=np.uint64)).astype(np.uint32)
    hashes = np.add.reduceat(
        table[np.roll(data, 1).astype(np.uint16) << 8 | data],
        offsets[:-1],
        dtype=np.uint32,
    )
    return (hashes % n_buckets).astype(np.min_scalar_type(n_buckets))


def _serialize_request_context(
    codes: np.ndarray, buckets: np.ndarray, extra_state: Block
) -> bytes:
    """Serialize the request context. New keys get sequential codes, so only the codes of repeated keys are stored."""
    is_repeated = codes <= np.append(-1, np.maximum.accumulate(codes)[:-1])
    return serialize_block(
        extra_state | {"repeated": (codes + 1) * is_repeated, "buckets": buckets}
    )["state"][0].as_py()


def _run_lookup_round(
    blocks: DataFrame,
    n_buckets: int,
    build_request: RequestBuilder,
    lookup: Lookup,
    handle_response: ResponseHandler,
    schema: str,
) -> DataFrame:
    def send_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, state in (
            row
            for batch in batches
            for row in zip(batch["block"].to_pylist(), batch["state"])
        ):
            keys, doc_ids, extra_state = build_request(deserialize_block(state))
            encoded = keys.dictionary_encode()
            codes = encoded.indices.to_numpy()
            buckets = _buckets(encoded.dictionary, n_buckets)
            order = np.argsort(buckets, kind="stable")
            offsets = np.append(run_starts(buckets[order]), len(order))
            data, key_offsets = texts_to_buffer(encoded.dictionary.take(order))
            min_doc_ids = (
                np.empty(0, np.int64)
                if doc_ids is None
                else min_by_code(codes, doc_ids)[order]
            )
            # The request context is sent as a final message with no keys, so any bucket can forward it.
            target_buckets = np.append(
                buckets[order[offsets[:-1]]],
                random.Random(block_id).randrange(n_buckets),
            )
            offsets = np.append(offsets, len(order))
            messages = {
                "bucket": target_buckets.astype(np.int32),
                "block": np.full(len(target_buckets), block_id),
                "note": [None] * (len(target_buckets) - 1)
                + [_serialize_request_context(codes, buckets, extra_state or {})],
                "keys": packed(data, key_offsets[offsets]),
                "ids": packed(min_doc_ids, offsets),
            }
            yield pa.record_batch(messages)

    def process_bucket(bucket_requests: pa.Table) -> pa.Table:
        # Sort so that a retried task assigns the same global ids, which other tasks may already have fetched.
        bucket_requests = bucket_requests.sort_by("block")
        data, offsets = texts_to_buffer(bucket_requests["keys"].combine_chunks())
        keys = split_keys(data)
        codes = keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        bucket = Bucket(
            codes,
            codes * n_buckets + bucket_requests["bucket"][0].as_py(),
            _unpack_array(bucket_requests["ids"], np.int64),
        )
        results = packed(
            lookup.answer(bucket), np.searchsorted(texts_to_buffer(keys)[1], offsets)
        )
        return bucket_requests.select(["bucket", "block", "note"]).append_column(
            "answers", results
        )

    def receive_responses(
        stored_block: pa.Table, block_responses: pa.Table
    ) -> pa.Table:
        block = deserialize_block(stored_block["state"][0]) | deserialize_block(
            block_responses["note"].drop_null()[0]
        )
        order = np.argsort(block.pop("buckets"), kind="stable")
        repeated = block.pop("repeated")
        results = np.empty(len(order), lookup.kind)
        results[order] = _unpack_array(
            block_responses.sort_by("bucket")["answers"], lookup.kind
        )
        return handle_response(
            block, results, np.where(repeated, repeated, np.cumsum(repeated == 0)) - 1
        )

    requests = blocks.mapInArrow(
        send_requests, f"{_MESSAGE_SCHEMA}, keys binary, ids binary"
    )
    responses = group_by_partition_id(requests, "bucket", n_buckets).applyInArrow(
        process_bucket, f"{_MESSAGE_SCHEMA}, answers binary"
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(receive_responses, schema)
    )


class LookupRounds:
    """Runs lookups over `serialize_block` rows in the shared checkpoint folder, keeping only their latest state."""

    def __init__(self, states: DataFrame, n_buckets: int):
        self._n_buckets = n_buckets
        self._folder, self._blocks = self._stored(states)

    def results(
        self,
        build_request: RequestBuilder,
        lookup: Lookup,
        handle_response: ResponseHandler,
        schema: str,
    ) -> DataFrame:
        """Return the response handler's output for one round. Materialize it before the next `advance` or `close`."""
        return _run_lookup_round(
            self._blocks,
            self._n_buckets,
            build_request,
            lookup,
            handle_response,
            schema,
        )

    def advance(
        self,
        build_request: RequestBuilder,
        lookup: Lookup,
        handle_response: ResponseHandler,
    ) -> None:
        """Run a round and checkpoint its results as the new block states."""
        next_checkpoint = self._stored(
            self.results(build_request, lookup, handle_response, "state binary")
        )
        self.close()
        self._folder, self._blocks = next_checkpoint

    def close(self) -> None:
        self._folder.remove()

    @staticmethod
    def _stored(states: DataFrame) -> tuple[TemporaryFolder, DataFrame]:
        spark = states.sparkSession
        blocks = states.withColumn("block", monotonically_increasing_id())
        folder = TemporaryFolder(spark, shared_root(spark))
        with freeing_shuffles(spark):
            blocks.write.options(**_PARQUET_OPTIONS).parquet(f"{folder.path}/blocks")
        return folder, spark.read.schema(blocks.schema).parquet(f"{folder.path}/blocks")
