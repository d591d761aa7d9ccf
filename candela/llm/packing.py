"""Pack tokenised documents into rows of equal length for training."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Tokens that are packed together: 16 MB of ids in a task's memory.
WINDOW_TOKENS = 4 << 20

PACKED = """input_ids array<int>, position_ids array<int>, cu_seqlens array<int>,
            segments array<struct<doc_id: bigint, start: bigint>>"""


class Capacities:
    """Bins by free space, in a segment tree whose leaves are the capacities
    0 to most and whose nodes count the bins below them."""

    def __init__(self, most: int) -> None:
        self.width = 1 << most.bit_length()
        self.count = [0] * (2 * self.width)
        self.bins: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, capacity: int, bin_id: int) -> None:
        self.bins[capacity].append(bin_id)
        self._change(capacity, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (capacity, bin) with the least capacity that
        holds size; None if no bin does."""
        node = size + self.width
        while not self.count[node]:
            while node & 1:  # a right child: nothing further right below its parent
                node >>= 1
            if node == 0:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last leaf of the level
                return None
        while node < self.width:
            node *= 2
            if not self.count[node]:
                node += 1
        capacity = node - self.width
        self._change(capacity, -1)
        return capacity, self.bins[capacity].pop()

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.width
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Bins of item numbers; each bin's sizes add up to length at most. Items
    go largest first into the fullest bin that still holds them."""
    free, bins = Capacities(length), []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        found = free.take_tightest(size)
        if found is None:
            found = length, len(bins)
            bins.append([])
        capacity, bin_id = found
        bins[bin_id].append(item)
        if capacity > size:
            free.add(capacity - size, bin_id)
    return bins


def _pack_window(docs: list[tuple[int, int, np.ndarray]], length: int, pad: int, schema: pa.Schema) -> pa.RecordBatch:
    pieces = [(doc_id, first + at, ids[at:at + length]) for doc_id, first, ids in docs for at in range(0, len(ids), length)]
    bins = best_fit_decreasing(np.array([len(p[2]) for p in pieces], np.int64), length)
    ids = np.full((len(bins), length), pad, np.int32)
    positions = np.zeros((len(bins), length), np.int32)
    bounds, segments = [], []
    for row, items in enumerate(bins):
        at, ends = 0, [0]
        for doc_id, start, piece in map(pieces.__getitem__, items):
            ids[row, at:at + len(piece)] = piece
            positions[row, at:at + len(piece)] = np.arange(len(piece))
            at += len(piece)
            ends.append(at)
        bounds.append(ends)
        segments.append([{"doc_id": pieces[i][0], "start": pieces[i][1]} for i in items])
    rows = pa.array(np.arange(0, ids.size + 1, length, dtype=np.int32))
    matrices = [pa.ListArray.from_arrays(rows, pa.array(m.ravel())) for m in (ids, positions)]
    return pa.RecordBatch.from_arrays(
        [*matrices, pa.array(bounds, schema.field("cu_seqlens").type), pa.array(segments, schema.field("segments").type)],
        schema=schema,
    )


def pack(docs: DataFrame, length: int, pad: int, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Rows of exactly length ids that hold every id of every document once.

    Documents longer than length are cut into pieces of length and a rest;
    nothing is dropped. input_ids is a row of the id matrix, filled up with
    pad; cu_seqlens has the cumulative segment lengths from 0, so what follows
    its last entry is padding; position_ids start again at 0 with each segment
    and are 0 in the padding; segments names each segment's document and the
    offset of its first id there. A document with null or no ids has no
    segment. Each task packs its own documents in windows of WINDOW_TOKENS.
    """
    schema = pa.schema([
        ("input_ids", pa.list_(pa.int32())),
        ("position_ids", pa.list_(pa.int32())),
        ("cu_seqlens", pa.list_(pa.int32())),
        ("segments", pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64())]))),
    ])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window, held = [], 0
        for batch in batches:
            for row_id, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.frombuffer(row.as_py() or b"", "<u4")
                # A document larger than a window is packed in several; every
                # cut is at a multiple of length.
                for at in range(0, len(found), WINDOW_TOKENS // length * length):
                    part = found[at:at + WINDOW_TOKENS // length * length]
                    window.append((row_id, at, part))
                    held += len(part)
                    if held >= WINDOW_TOKENS:
                        yield _pack_window(window, length, pad, schema)
                        window, held = [], 0
        if window:
            yield _pack_window(window, length, pad, schema)

    return docs.select(doc_id, ids).mapInArrow(pack_partition, PACKED)
