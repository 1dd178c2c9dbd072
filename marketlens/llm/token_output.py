"""Packed token-id matrices as binary columns, ready for a training loader."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import encoder

SCHEMA = "doc_ids array<bigint>, starts array<bigint>, cu_seqlens array<int>, input_ids binary, position_ids binary"
TYPES = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]


class CapacityTree:
    """Open rows by free space: a segment tree finds the fullest row that still takes a piece."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.width)
        self.rows: dict[int, list[int]] = {}

    def add(self, free: int, row: int, change: int = 1) -> None:
        if change > 0:
            self.rows.setdefault(free, []).append(row)
        node = free + self.width
        while node:
            self.count[node] += change
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (free, row) with the least free space of at least ``need``."""
        node = need + self.width
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.width
        row = self.rows[free].pop()
        self.add(free, row, -1)
        return free, row


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of item numbers whose lengths sum to ``capacity`` at most."""
    tree, rows = CapacityTree(capacity), []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        free, row = tree.take(lengths[item]) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        tree.add(free - lengths[item], row)
    return rows


def matrix_rows(pieces: list[tuple[int | None, int, bytes]], length: int) -> pa.RecordBatch:
    """Packed rows of (document, start, little-endian 32-bit ids) pieces; ids and positions are padded with zeros."""
    out = []
    for row in best_fit_decreasing([len(ids) // 4 for _, _, ids in pieces], length):
        chosen = [pieces[i] for i in row]
        sizes = [len(ids) // 4 for _, _, ids in chosen]
        positions = np.concatenate([np.arange(n, dtype="<u4") for n in sizes])
        out.append(([d for d, _, _ in chosen], [s for _, s, _ in chosen], np.cumsum([0, *sizes]).tolist(),
                    b"".join(ids for _, _, ids in chosen).ljust(4 * length, b"\0"), positions.tobytes().ljust(4 * length, b"\0")))
    names = ["doc_ids", "starts", "cu_seqlens", "input_ids", "position_ids"]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), TYPES)], names)


def packed_matrices(documents: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", length: int = 4096, end_id: int = 1, buffer_tokens: int = 4_000_000) -> DataFrame:
    """One row of ``length`` token ids per packed sequence.

    ``input_ids`` and ``position_ids`` are little-endian unsigned 32-bit rows of
    the id matrix and of positions that restart at each segment.  ``cu_seqlens``
    holds the segments' cumulative lengths, ``doc_ids`` and ``starts`` what each
    segment is: a document's ids from that index on.  A document over ``length``
    is split without loss.  Every document ends in ``end_id``; a missing or empty
    text is that id alone.  Each task packs ``buffer_tokens`` at a time.
    """
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, held = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for document, ids in zip(part["doc_id"].to_pylist(), encoder(vocabulary).encode(part["text"].to_pylist())):
                    ids += end
                    pieces += [(document, start, ids[4 * start : 4 * (start + length)]) for start in range(0, len(ids) // 4, length)]
                    held += len(ids) // 4
                if held >= buffer_tokens:
                    yield matrix_rows(pieces, length)
                    pieces, held = [], 0
        if pieces:
            yield matrix_rows(pieces, length)

    return documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(packed, SCHEMA)
