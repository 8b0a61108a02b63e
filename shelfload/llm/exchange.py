"""Corpus-wide lookups for high-cardinality keys that are too expensive to shuffle one per row.

A corpus has about as many distinct n-grams as words. One row per n-gram, with its document and position,
would be many times larger than the text, so texts are stored in blocks instead. Each block sends its
distinct keys, sorted and compressed, as one request row per shard (key range). A single task handles all
requests for a shard. Responses preserve the request order, so they do not need to include the keys.
Even a hot key costs only one entry per block.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfload.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    argsort_hashes,
    lengths_to_offsets,
    release_arrow_memory,
    run_start_mask,
    iter_text_blocks,
)
from shelfload.llm.corpus import StepStorage, limit_arrow_batch_bytes

Arrays = Sequence[np.ndarray]

_MESSAGE_SCHEMA = "block long, shard long, layout string, payload binary"
_PACKED_LAYOUT = "packed"
_MIN_PACK_BYTES = 2048
_RESPONSE_CHUNK_BYTES = 1 << 20


class BlockStore:
    """A corpus stored as blocks of arrays, each built by `prepare_fn` from about `block_bytes` of text.

    Blocks and responses are written to shared storage, so a retried task reads the same data as the failed attempt.
    The number of shards equals the number of blocks, so a shard holds about as many entries as a block.
    """

    def __init__(
        self,
        steps: StepStorage,
        texts: DataFrame,
        prepare_fn: Callable[[pa.RecordBatch], Arrays],
        block_bytes: int,
    ) -> None:
        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, block_bytes):
                yield pa.record_batch(
                    {
                        "block": block["doc_id"][:1],
                        "payload": [pack_arrays(prepare_fn(block))],
                    }
                )

        self._steps = steps
        with limit_arrow_batch_bytes(texts.sparkSession, block_bytes):
            self._stored, self._count = steps.store_measuring(
                texts.mapInArrow(build_blocks, "block long, payload binary")
            )

    def ask(
        self,
        request_fn: Callable[..., Arrays],
        response_fn: Callable[..., Arrays],
        *prior_responses: DataFrame,
    ) -> DataFrame:
        """Run one lookup across all blocks and return the stored responses, for use in later lookups or `finish`.

        `request_fn` receives a block's arrays and its `prior_responses`, and returns sorted 64-bit hashes plus
        any extra columns. `response_fn` receives those columns for one shard, in block order, and returns
        columns of the same length.
        """
        num_shards = self._count

        def build_requests(block_id: int, *inputs: Arrays) -> pa.Table:
            columns = request_fn(*inputs)
            shard_ids = ((columns[0] >> 32) * np.uint64(num_shards) >> 32).view(
                np.int64
            )
            if not len(shard_ids):
                return _encode_messages(
                    [block_id], [block_id % num_shards], columns, [0, 0]
                )
            starts = np.flatnonzero(run_start_mask(shard_ids))
            return _encode_messages(
                np.full(len(starts), block_id),
                shard_ids[starts],
                columns,
                [*starts, len(shard_ids)],
            )

        def handle_requests(messages: pa.Table) -> pa.Table:
            messages = messages.sort_by("block")
            columns, offsets = _decode_messages(messages)
            responses = response_fn(*columns)
            release_arrow_memory()
            return _encode_messages(
                messages["block"], messages["shard"], responses, offsets
            )

        requests = self._each_block(build_requests, _MESSAGE_SCHEMA, prior_responses)
        return self._steps.store(
            requests.groupBy("shard").applyInArrow(handle_requests, _MESSAGE_SCHEMA)
        )

    def finish(
        self, block_fn: Callable[..., pa.Table], schema: str, *responses: DataFrame
    ) -> DataFrame:
        """Apply `block_fn` to each block's arrays and lookup responses, and return the resulting rows."""
        return self._each_block(lambda _, *inputs: block_fn(*inputs), schema, responses)

    def _each_block(
        self,
        block_fn: Callable[..., pa.Table],
        schema: str,
        responses: Sequence[DataFrame],
    ) -> DataFrame:
        lookup_ids = range(len(responses))

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(batch["block"], batch["payload"]):
                    yield from block_fn(
                        block_id.as_py(), unpack_arrays(payload.as_py())
                    ).to_batches()
                    release_arrow_memory()

        def map_with_responses(block: pa.Table, messages: pa.Table) -> pa.Table:
            decoded = [
                _decode_messages(
                    messages.filter(pc.equal(messages["lookup"], n)).sort_by("shard")
                )[0]
                for n in lookup_ids
            ]
            rows = block_fn(
                block["block"][0].as_py(),
                unpack_arrays(block["payload"][0].as_py()),
                *decoded,
            )
            release_arrow_memory()
            return rows

        if not responses:
            return self._stored.mapInArrow(map_blocks, schema)
        messages = reduce(
            DataFrame.union,
            (responses[n].withColumn("lookup", lit(n)) for n in lookup_ids),
        )
        return (
            self._stored.groupBy("block")
            .cogroup(messages.groupBy("block"))
            .applyInArrow(map_with_responses, schema)
        )


def add_up(keys: np.ndarray, *counts: np.ndarray) -> Arrays:
    """Build a lookup response: a flag marking one owner block per key, followed by corpus-wide sums of `counts`.

    The owner is the first block whose first count is positive, so summing the flags counts distinct keys.
    """
    order = argsort_hashes(keys)
    is_group_start = run_start_mask(keys[order])
    group_ids = np.empty(len(keys), np.int32)
    group_ids[order] = np.cumsum(is_group_start, dtype=np.int32) - 1
    positive_idx = order[counts[0][order] > 0]
    is_owner = np.zeros(len(keys), bool)
    is_owner[positive_idx[run_start_mask(group_ids[positive_idx])]] = True
    return [
        is_owner,
        *(
            np.bincount(group_ids, column).astype(np.int64)[group_ids]
            for column in counts
        ),
    ]


def collect_totals(responses: DataFrame, num_columns: int) -> list[int]:
    """Return the number of flagged keys in `add_up` responses, then the totals of the first `num_columns` counts."""
    names = [f"total_{n}" for n in range(num_columns + 1)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(names), 1), np.int64)
        for chunk in iter_text_blocks(batches, _RESPONSE_CHUNK_BYTES, "payload"):
            columns, _ = _decode_messages(pa.Table.from_batches([chunk]))
            totals[:, 0] += [
                column.sum(where=columns[0]) for column in columns[: len(names)]
            ]
        yield pa.record_batch(list(totals), names)

    partial_sums = responses.mapInArrow(
        sum_partition, ", ".join(f"{name} long" for name in names)
    )
    return [total or 0 for total in partial_sums.groupBy().sum().first()]


def pack_arrays(arrays: Arrays) -> bytes:
    """Compress integer arrays. Each is downcast and byte-shuffled first, so that sorted keys compress well."""
    layout, byte_planes = [], []
    for array in arrays:
        storage_dtype = _narrowest_dtype(array)
        layout.append((array.dtype.str, storage_dtype.str, array.shape))
        byte_planes.append(
            np.ascontiguousarray(array, storage_dtype)
            .view(np.uint8)
            .reshape(-1, storage_dtype.itemsize)
            .T.tobytes()
        )
    return (
        json.dumps(layout).encode()
        + b"\n"
        + pa.compress(b"".join(byte_planes), "zstd", asbytes=True)
    )


def unpack_arrays(payload: bytes) -> list[np.ndarray]:
    header, _, body = payload.partition(b"\n")
    layout = [
        (dtype, np.dtype(storage_dtype), shape)
        for dtype, storage_dtype, shape in json.loads(header)
    ]
    offsets = lengths_to_offsets(
        [storage_dtype.itemsize * np.prod(shape) for _, storage_dtype, shape in layout]
    )
    data = np.frombuffer(
        pa.decompress(body, offsets[-1], "zstd", asbytes=True), np.uint8
    )
    return [
        np.stack(data[start:stop].reshape(storage_dtype.itemsize, -1), axis=1)
        .view(storage_dtype)
        .reshape(shape)
        .astype(dtype)
        for (dtype, storage_dtype, shape), (start, stop) in zip(
            layout, pairwise(offsets)
        )
    ]


def _narrowest_dtype(array: np.ndarray) -> np.dtype:
    return (
        array.dtype
        if array.min(initial=0) < 0
        else np.min_scalar_type(array.max(initial=0))
    )


def _encode_messages(
    block_ids: Iterable[int],
    shard_ids: Iterable[int],
    columns: Arrays,
    offsets: Sequence[int],
) -> pa.Table:
    """Encode one message row for each slice of `columns` delimited by `offsets`.

    The more blocks a corpus has, the fewer entries each has per shard. Small slices are not worth compressing
    individually, so they are taken from a single structured array and sent with its `layout`.
    """
    fields = [
        (column.dtype.str, _narrowest_dtype(column).str, column.shape[1:])
        for column in columns
    ]
    records = np.empty(offsets[-1], _record_dtype(fields))
    if records.nbytes >= _MIN_PACK_BYTES * (len(offsets) - 1):
        layout = _PACKED_LAYOUT
        payloads = [
            pack_arrays([column[a:b] for column in columns])
            for a, b in pairwise(offsets)
        ]
    else:
        for name, column in zip(records.dtype.names, columns):
            records[name] = column
        layout = json.dumps(fields)
        payloads = binary_array(
            records.view(np.uint8), np.multiply(offsets, records.itemsize)
        )
    return pa.table(
        {
            "block": block_ids,
            "shard": shard_ids,
            "layout": pa.repeat(layout, len(payloads)),
            "payload": payloads,
        }
    )


def _record_dtype(fields: Iterable[Sequence]) -> np.dtype:
    return np.dtype(
        [("", storage_dtype, tuple(shape)) for _, storage_dtype, shape in fields]
    )


def _decode_messages(messages: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the decoded columns, concatenated in message order, and the start offset of each message."""
    sizes, source_rows, parts = np.zeros(len(messages), np.int64), [], []
    for layout in messages["layout"].unique().to_pylist():
        rows = np.flatnonzero(pc.equal(messages["layout"], layout))
        payloads = messages["payload"].take(rows).combine_chunks()
        if layout == _PACKED_LAYOUT:
            parts += (
                unpacked := [unpack_arrays(payload.as_py()) for payload in payloads]
            )
            sizes[rows] = [len(part[0]) for part in unpacked]
        else:
            fields, (data, offsets) = json.loads(layout), flatten_to_bytes(payloads)
            records = data.view(_record_dtype(fields))
            parts.append(
                [
                    records[name].astype(dtype)
                    for name, (dtype, _, _) in zip(records.dtype.names, fields)
                ]
            )
            sizes[rows] = np.diff(offsets) // records.itemsize
        source_rows.append(np.repeat(rows, sizes[rows]))
    order = (
        np.argsort(np.concatenate(source_rows), kind="stable")
        if len(source_rows) > 1
        else slice(None)
    )
    return [
        np.concatenate(column)[order] for column in zip(*parts)
    ], lengths_to_offsets(sizes)
