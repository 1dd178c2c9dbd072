"""Near-duplicate groups of documents by one-permutation MinHash.

Each document's five-word shingles are hashed once and dealt over bins; the
smallest hash of each bin is its signature.  An empty bin borrows from a filled
bin drawn for it.  Documents that agree on a band of bins share a bucket.  First
each is compared with the bucket's hub, the member that meets most others over
all its bands, which joins most groups with few pairs.  Buckets whose members are
not in one group by then are compared member by member.  All comparisons are on
the full sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import write_version
from .components import connected_components

SHINGLE, BINS, ROWS = 5, 128, 4
#: Up to so many wanted documents (16 bytes each) are broadcast to the texts; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000
#: Documents and shingles of one part of a bucket; two parts are in memory at once.
PART_ROWS, PART_SHINGLES = 2000, 500_000
POWERS = np.cumprod(np.full(SHINGLE, 0x9E3779B97F4A7C15, np.uint64))
EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(57)
_draw = np.random.default_rng(11)
#: For each bin, the order in which it asks the others for a value.
PROBES = np.array([_draw.permutation(BINS) for _ in range(BINS)])
MIX = _draw.integers(1 << 62, size=(BINS // ROWS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles; a shorter text is one shingle, a blank one none."""
    words = text.lower().split() if text else []
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(SHINGLE, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total += hashes[k : k + len(total)] * POWERS[k]
    return np.unique(total)


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One bucket key for each band of a non-empty sorted set."""
    first = np.searchsorted(hashes, EDGES)
    filled = np.append(first[1:], len(hashes)) > first
    signature = hashes[np.minimum(first, len(hashes) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        asked = PROBES[empty]
        signature[empty] = signature[asked[np.arange(len(empty)), filled[asked].argmax(1)]]
    keys = (signature.reshape(-1, ROWS) * MIX).sum(1)
    keys ^= keys >> np.uint64(31)
    return (keys * MIX[:, 0]).view(np.int64)


def sketch_column(text: Column) -> Column:
    """Struct of the set's size, a fingerprint of the whole set and the band keys (null for an empty set)."""

    @F.pandas_udf("n_shingles bigint, node bigint, bands array<bigint>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            found = shingles(text)
            out.append((len(found), xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63), band_keys(found)) if len(found) else (0, None, None))
        return pd.DataFrame({"n_shingles": [x[0] for x in out], "node": pd.array([x[1] for x in out], "Int64"), "bands": [x[2] for x in out]})

    return sketched(text.cast("binary"))


def shingle_column(text: Column) -> Column:
    """The sorted shingle hashes as array<bigint>."""

    @F.pandas_udf("array<bigint>")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(text).view(np.int64) for text in texts], dtype=object)

    return hashed(text.cast("binary"))


def bucket_members(nodes: DataFrame) -> DataFrame:
    """(bucket, node, n_shingles, hub, hub_shingles) for each member of a bucket of two or more."""
    buckets = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared = write_version(buckets.join(buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "bucket"), "near_buckets")
    met = shared.groupBy("node").agg(F.sum("members").alias("met"))
    hubs = shared.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "node", "n_shingles")).alias("hub"))
    return shared.join(hubs, "bucket").select("bucket", "node", "n_shingles", F.col("hub.node").alias("hub"), F.col("hub.n_shingles").alias("hub_shingles"))


def hub_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b), a < b, of each bucket's members with its hub, where sizes allow a link."""
    fits = F.least("n_shingles", "hub_shingles") * 100 >= F.greatest("n_shingles", "hub_shingles") * percent
    return members.where((F.col("node") != F.col("hub")) & fits).select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def linked_roots(roots: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Pairs of different roots that links between any two of the sets join, at most one for each root.

    Members of the most frequent root are not compared with each other.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(numbers, kind="stable")]
    starts = np.append(0, np.cumsum(np.bincount(numbers)))
    values, counts = np.unique(roots, return_counts=True)
    labels = roots.copy()
    for i in np.flatnonzero(roots != values[counts.argmax()]):
        own = numbers[ends[i] - sizes[i] : ends[i]]
        held = starts[own + 1] - starts[own]
        places = np.repeat(starts[own] - np.cumsum(held) + held, held) + np.arange(held.sum())
        shared = np.bincount(holders[places], minlength=len(sets))
        near = np.unique(labels[shared * 100 >= (sizes + sizes[i] - shared) * percent])
        if len(near) > 1:
            labels[np.isin(labels, near)] = near[0]
    pairs = np.unique(np.column_stack([roots, labels]), axis=0)
    return pairs[pairs[:, 0] != pairs[:, 1]]


def remaining_links(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of roots in ``groups`` that are joined by links between members other than the hubs.

    A large bucket is dealt over parts, and each two parts are compared in one task.
    """
    rest = members.where("node <> hub").join(groups, "node", "left").select("bucket", "node", "n_shingles", F.coalesce("root", "node").alias("root"))
    parts = F.ceil(F.greatest(F.count("*") / PART_ROWS, F.sum("n_shingles") / PART_SHINGLES)).cast("int")
    apart = rest.groupBy("bucket").agg(parts.alias("parts"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket", "parts")
    part = F.pmod(F.xxhash64("node"), "parts").cast("int")
    dealt = rest.join(apart, "bucket").select("bucket", "node", "root", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    blocks = dealt.select("bucket", "node", "root", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))

    def compared(rows: pa.Table) -> pa.Table:
        found = linked_roots(rows["root"].to_numpy(), [s.values.to_numpy() for s in rows["set"]], percent)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return blocks.join(sets, "node").groupBy("bucket", "i", "j").applyInArrow(compared, "a bigint, b bigint").distinct()


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets share ``percent`` of their union or
    more.  ``component_id`` is the smallest id reachable over links, and the
    document that bears it is kept.  Missing, empty and blank texts have no
    shingles and stay alone.  Rows with equal ids share their group; rows
    without an id take part but name no group.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = write_version(texts.select("doc_id", sketch_column(F.col("text")).alias("s")).select("doc_id", "s.*"), "near_sketches")
    nodes = rows.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    members = write_version(bucket_members(nodes), "near_members")
    pairs = write_version(hub_pairs(members, percent), "near_pairs")
    wanted = write_version(members.select("node").distinct().join(nodes.select("node", "doc_id"), "node"), "near_wanted")
    near = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted
    sets = write_version(texts.join(near, "doc_id").dropDuplicates(["node"]).select("node", shingle_column(F.col("text")).alias("set")), "near_sets")
    both = pairs.join(sets.toDF("a", "first"), "a").join(sets.toDF("b", "second"), "b")
    shared = F.size(F.array_intersect("first", "second"))
    links = both.select("a", "b", shared.alias("shared"), (F.size("first") + F.size("second")).alias("sizes"))
    groups = connected_components(links.where(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * percent).select("a", "b"))
    groups = write_version(groups, "near_groups")
    joined = connected_components(remaining_links(members, groups, sets, percent)).toDF("root", "joined")
    named = nodes.select("node", "doc_id").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = named.join(joined, "root", "left").select("node", "doc_id", F.coalesce("joined", "root").alias("root"))
    least = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = write_version(named.join(least, "root").select("node", "component_id"), "near_labels")
    component = F.coalesce("component_id", "doc_id")
    return rows.select("doc_id", "n_shingles", "node").join(labels, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
