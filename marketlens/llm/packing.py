"""Packing token pieces into sequences by vector best fit."""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import write_version
from .tokens import encoder

PIECE = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


def piece_column(text: Column, path: str, limit: int, end_id: int = 1) -> Column:
    """Pieces of at most ``limit`` token ids of each whole text plus ``end_id``; only longer ones are cut."""
    end = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf(PIECE)
    def cut(texts: pd.Series) -> pd.Series:
        out = []
        for ids in encoder(path).encode(list(texts)):
            ids += end
            out.append([{"piece": i, "start": i * limit, "length": len(part) // 4, "ids_crc32": crc32(part)}
                        for i, part in enumerate(ids[at : at + 4 * limit] for at in range(0, len(ids), 4 * limit))])
        return pd.Series(out, dtype=object)

    return cut(text)


def best_fit(sizes: np.ndarray, capacity: np.ndarray, rule: str = "norm") -> np.ndarray:
    """Bin number of each item, largest first, under every column's capacity.

    Among the open bins that can take an item in all dimensions, ``norm`` takes
    the one whose residual is shortest afterwards, and ``dot`` the one whose
    residual, weighted by the capacities, points most along the item.
    """
    scaled = sizes / capacity
    order = np.lexsort((-scaled.sum(1), -scaled[:, 0]))
    smallest = scaled.min(0)
    bins, room, open_bins, made = np.empty(len(sizes), int), np.empty((256, sizes.shape[1])), np.empty(256, int), 0
    used = 0
    for item in order:
        need = scaled[item]
        left = room[:used] - need
        fits = np.flatnonzero((left >= -1e-12).all(1))
        if len(fits):
            rank = (left[fits] ** 2).sum(1) if rule == "norm" else -(room[fits] @ need)
            at = int(fits[rank.argmin()])
            room[at] = left[at]
        else:
            if used == len(room):
                room, open_bins = np.concatenate([room, np.empty_like(room)]), np.concatenate([open_bins, np.empty_like(open_bins)])
            at, room[used], open_bins[used] = used, 1 - need, made
            used, made = used + 1, made + 1
        bins[item] = open_bins[at]
        if (room[at] < smallest - 1e-12).any():
            used -= 1
            room[at], open_bins[at] = room[used], open_bins[used]
    return bins


def pack(pieces: DataFrame, limit: int, max_pieces: int | None = None, max_attention: float | None = None, rule: str = "norm", group_rows: int = 5_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (with a ``length`` of 1 to ``limit`` each).

    A sequence holds at most ``limit`` tokens, ``max_pieces`` pieces and
    ``max_attention`` as its sum of squared lengths; by default only the tokens
    bind.  Pieces are packed in random groups of about ``group_rows``, each of
    which leaves about one sequence part empty.
    """
    capacity = np.array([limit, max_pieces or limit, max_attention or float(limit) ** 2])
    groups = math.ceil(pieces.count() / group_rows) or 1
    fields = pieces.schema.simpleString()[7:-1]

    def fill(rows: pa.Table) -> pa.Table:
        length = rows["length"].to_numpy()
        chosen = best_fit(np.column_stack([length, np.ones(len(length)), length.astype(float) ** 2]), capacity, rule)
        offset = pd.Series(length).groupby(chosen).cumsum().to_numpy() - length
        group = int(rows["_group"][0].as_py()) << 32
        return rows.drop_columns(["_group"]).append_column("sequence_id", pa.array(chosen + group)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(fill, f"{fields},sequence_id:bigint,offset:bigint")


def pack_documents(documents: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", limit: int = 4096, **constraints) -> DataFrame:
    """One row per piece of each document: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Missing and empty texts are a single end token.  Repeated rows are packed
    as often as they come.
    """
    cut = documents.select(F.col(doc_id).alias("doc_id"), F.explode(piece_column(F.col(text), vocabulary, limit)).alias("p")).select("doc_id", "p.*")
    return pack(write_version(cut, "token_pieces"), limit, **constraints)
