"""Reachability in directed transfer graphs.

Searches that list what they reach are breadth-first joins: each round joins the frontier to the edge table on its current wallet and
removes what was already reached (an anti join), so cycles end the search;
the state is checkpointed every round to keep the plan short and a lost
executor from recomputing earlier rounds.  Searches that only count keep no pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import storage_root
from ..sources.tables import write_version


def hop_reach(edges: DataFrame, seeds: DataFrame, max_hops: int, group: list[str] = ()) -> DataFrame:
    """Shortest distance (within ``max_hops``) from each seed to every wallet it reaches.

    ``edges`` has ``src``, ``dst`` (and the ``group`` columns); ``seeds`` has
    ``seed`` (and ``group``).  Returns ``(group..., seed, node, hops)``, the
    seed itself included at 0.
    """
    storage_root(edges.sparkSession)
    g = list(group)
    e = edges.select(*g, "src", "dst").distinct().checkpoint()
    visited = seeds.select(*g, "seed", F.col("seed").alias("node"), F.lit(0).alias("hops")).distinct().checkpoint()
    frontier = visited
    for hop in range(1, max_hops + 1):
        step = frontier.join(e.withColumnRenamed("src", "node"), g + ["node"]).select(
            *g, "seed", F.col("dst").alias("node")).distinct()
        new = step.join(visited.select(*g, "seed", "node"), g + ["seed", "node"], "left_anti").withColumn(
            "hops", F.lit(hop)).checkpoint()
        if new.limit(1).count() == 0:
            break
        # Each piece is checkpointed once; the visited set is their union, never rewritten.
        visited = visited.unionByName(new)
        frontier = new
    return visited


def nearest_seeds(edges: DataFrame, seeds: DataFrame, max_hops: int) -> DataFrame:
    """For every wallet within ``max_hops`` of any seed: the shortest distance and how many seeds attain it.

    Only wallets first reached in the previous round are expanded, carrying the
    seeds that reached them at their shortest distance; a wallet reached
    earlier is never revisited, so the seed sets stay those of shortest paths.
    """
    storage_root(edges.sparkSession)
    e = edges.select("src", "dst").distinct().checkpoint()
    frontier = seeds.select(F.col("seed").alias("node"), "seed").distinct().checkpoint()
    settled = frontier.select("node", F.lit(0).alias("hops")).distinct()
    result = frontier.groupBy("node").agg(F.count(F.lit(1)).alias("seeds")).withColumn("hops", F.lit(0)).checkpoint()
    for hop in range(1, max_hops + 1):
        step = frontier.join(e.withColumnRenamed("src", "node"), "node").select(F.col("dst").alias("node"), "seed").distinct()
        new = step.join(settled.select("node"), "node", "left_anti").checkpoint()
        if new.limit(1).count() == 0:
            break
        level = new.groupBy("node").agg(F.count(F.lit(1)).alias("seeds")).withColumn("hops", F.lit(hop))
        level = level.checkpoint()
        result = result.unionByName(level)
        settled = settled.unionByName(level.select("node", "hops"))
        frontier = new
    return result.select(F.col("node").alias("wallet"), F.col("hops").cast("int"), F.col("seeds").cast("bigint"))


def numbered_links(edges: DataFrame, nodes: DataFrame, group: list[str]) -> tuple[DataFrame, Callable[[str], Column]]:
    """Distinct links between different wallets as whole numbers ``a`` and ``b``, and what numbers a wallet's column.

    Links of senders that are neither among ``nodes`` nor receive anything are left
    out: no search from ``nodes`` comes across them.
    The numbers are hashes of group and wallet.  A second hash tells whether two
    wallets share a number; if so, all are numbered anew.
    """
    whole = edges.where(" and ".join(f"{c} is not null" for c in [*group, "src", "dst"]))
    for salt in itertools.count():
        def number(wallet: str, salt: int = salt) -> Column:
            return F.xxhash64(F.lit(salt), *group, wallet)

        def check(wallet: str) -> Column:
            return F.xxhash64(wallet, *group, F.lit("check"))

        links = write_version(whole.where("src != dst").select(
            F.xxhash64(F.lit(salt), *group).alias("graph"), number("src").alias("a"), number("dst").alias("b"),
            check("src").alias("check_a"), check("dst").alias("check_b")).distinct(), "links")
        both = links.select(F.col("a").alias("id"), F.col("check_a").alias("c")).union(links.select("b", "check_b"))
        if not both.groupBy("id").agg((F.min("c") != F.max("c")).alias("shared")).where("shared").limit(1).count():
            met = links.select(F.col("b").alias("a")).union(nodes.select(number("node"))).distinct()
            return write_version(links.select("graph", "a", "b").join(met, "a", "left_semi"), "links"), number


def with_reach(nodes: DataFrame, number: Callable[[str], Column], found: DataFrame, max_hops: int, enough: float) -> DataFrame:
    """``nodes`` with ``reach``, and as ``depth`` the first hop count that covers a share of ``enough`` of it.

    ``found`` has the wallets reached within each number of hops, ``h1`` and so on.
    """
    within = [F.coalesce(f"h{i}", F.lit(0)).cast("bigint") for i in range(1, max_hops + 1)]
    reach = within[-1]
    depth = sum(((n < enough * reach).cast("int") for n in within), F.lit(1))
    return nodes.withColumn("id", number("node")).join(found, "id", "left").select(
        *nodes.columns, reach.alias("reach"), F.when(reach > 0, depth).otherwise(0).alias("depth"))


def count_within(links: pd.DataFrame, max_hops: int, part: int, parts: int) -> pd.DataFrame:
    """How many wallets each sender in ``links`` reaches within 1 to ``max_hops`` hops, of one of ``parts`` shares of them.

    Every wallet has a place in its graph.  Wallets are looked for 64 at a time, in the
    order of their places and in all graphs at once: a wallet's word has a bit for each
    of them that it reaches, and takes in the words of its receivers once a hop.
    """
    ids, ends = np.unique(links[["a", "b"]].to_numpy().T, return_inverse=True)
    ends = ends.reshape(2, -1)
    graph = np.empty(len(ids), "i8")
    graph[ends] = links["graph"].to_numpy()
    _, member, sizes = np.unique(graph, return_inverse=True, return_counts=True)
    # Large graphs come first, so that those with places left are always the first wallets.
    order = np.lexsort((member, -sizes[member]))
    size, member = sizes[member][order], member[order]
    moved = np.empty(len(ids), "i8")
    moved[order] = np.arange(len(ids))
    place = np.arange(len(ids)) - np.flatnonzero(np.r_[True, member[1:] != member[:-1]])[np.cumsum(np.r_[False, member[1:] != member[:-1]])]
    a, b = moved[ends]
    b, a = b[np.argsort(a, kind="stable")], np.sort(a)
    senders, first, degree = np.unique(a, return_index=True, return_counts=True)
    only, many = np.flatnonzero(degree == 1), np.flatnonzero(degree > 1)
    to_one, several = b[first[only]], np.repeat(degree > 1, degree)
    to_many, starts = b[several], np.r_[0, np.cumsum(degree[many])]
    by_word, bit = np.argsort(place >> 6, kind="stable"), np.uint64(1) << (place & 63).astype("u8")
    words = -(-int(size[0]) // 64)
    bounds = np.searchsorted((place >> 6)[by_word], np.arange(words + 1))
    counts = np.zeros((max_hops, len(senders)), "i8")
    for word in range(part * words // parts, (part + 1) * words // parts):
        near, own = np.zeros(np.searchsorted(-size, -64 * word), "u8"), by_word[bounds[word] : bounds[word + 1]]
        near[own] = bit[own]
        n = np.searchsorted(senders, len(near))
        one, more = only[: np.searchsorted(only, n)], many[: np.searchsorted(many, n)]
        for hop in range(max_hops):
            new = near[senders[:n]]
            new[one] |= near[to_one[: len(one)]]
            if len(more):
                new[more] |= np.bitwise_or.reduceat(near[to_many[: starts[len(more)]]], starts[: len(more)])
            near[senders[:n]] = new
            counts[hop, :n] += np.bitwise_count(new)
        counts[:, np.searchsorted(senders, own[np.isin(own, senders)])] -= 1  # itself
    return pd.DataFrame({"id": ids[order][senders], **{f"h{i + 1}": c for i, c in enumerate(counts)}})


def exact_reach(edges: DataFrame, nodes: DataFrame, max_hops: int, group: list[str] = (), links_a_task: int = 200_000,
                work_a_task: float = 4e10) -> DataFrame:
    """For every one of ``nodes``, how many others it reaches within ``max_hops``, and how many hops the farthest is away.

    The pairs are counted and never listed: their number grows with the square of a
    graph's size.  Small graphs share a task; a large one is searched by many tasks,
    each for its share of the wallets.  A task holds its graphs' links as numbers,
    and one bit for each wallet and each of the 64 it looks for at a time.
    """
    links, number = numbered_links(edges, nodes, list(group))
    sizes = links.groupBy("graph").agg(F.count(F.lit(1)).alias("n"))
    tasks = (sizes.agg(F.sum("n")).first()[0] or 0) // links_a_task + 1
    shared = F.when(F.col("n") < links_a_task // 2, F.pmod("graph", F.lit(tasks))).otherwise(F.col("graph"))
    parts = F.ceil(F.col("n") * F.col("n").cast("double") / work_a_task).cast("int")
    dealt = links.join(sizes.select("graph", shared.alias("task"), parts.alias("parts")), "graph").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    hops = [f"h{i}" for i in range(1, max_hops + 1)]

    def search(key: tuple, links: pd.DataFrame) -> pd.DataFrame:
        return count_within(links, max_hops, key[2], key[1])

    found = dealt.groupBy("task", "parts", "part").applyInPandas(search, "id bigint, " + ", ".join(f"{h} bigint" for h in hops))
    return with_reach(nodes, number, found.groupBy("id").agg(*[F.sum(h).alias(h) for h in hops]), max_hops, 1)


def approximate_reach(edges: DataFrame, max_hops: int, group: list[str] = (), enough: float = 0.95, lg_k: int = 12,
                      nodes: DataFrame | None = None) -> DataFrame:
    """For every wallet, or every one of ``nodes``, about how many others it reaches within ``max_hops``, and within how many hops most of them lie.

    Each sender carries a distinct-count sketch of what it reaches and takes
    in those of its direct receivers once per hop, so the state is one sketch
    of at most ``2^lg_k`` bytes per sender, never a list of pairs.  The
    standard error is about ``1.04 / sqrt(2^lg_k)`` (1.6%), and small counts
    are exact.  ``depth`` is the first hop count that covers a share of
    ``enough`` of the reach.

    Most senders have one receiver that sends on: they take its sketch where it is
    read, without a shuffle.  Sketches that nobody takes in later aren't stored.
    """
    g = list(group)
    if nodes is None:
        nodes = edges.select(*g, F.explode(F.array("src", "dst")).alias("node")).distinct()
    links, number = numbered_links(edges, nodes, g)
    none, yes, no = F.lit(None).cast("bigint"), F.lit(True), F.lit(False)
    told = links.select(F.col("a").alias("id"), F.col("b").alias("to"), yes.alias("sends"), no.alias("receives")).union(
        links.select("a", "a", yes, no)).union(links.select("b", none, no, yes))
    near = write_version(told.groupBy("id").agg(F.hll_sketch_agg("to", lg_k).alias("near"), F.bool_or("sends").alias("sends"),
                                                F.bool_or("receives").alias("receives")).where("sends").drop("sends"), "near_sketches")
    onward = links.select(F.col("a").alias("id"), F.col("b").alias("via")).join(near.where("receives").select(F.col("id").alias("via")), "via")
    degrees = onward.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.min("via").alias("via"))
    senders = write_version(near.join(degrees, "id", "left"), "senders")
    several = write_version(onward.join(senders.where("n > 1").select("id", "receives"), "id"), "several_receivers")
    last = senders.where("n is null").select("id", "near", "receives")
    reached = F.hll_sketch_estimate("sketch") - 1  # The wallet itself is in its sketch and does not count.
    state = near.select("id", "receives", F.col("near").alias("sketch"))
    found = [state.select("id", F.lit(1).alias("hop"), reached.alias("n"))]
    for hop in range(2, max_hops + 1):
        taken = state.where("receives").select(F.col("id").alias("via"), "sketch")
        one = senders.where("n = 1").join(taken, "via").select("id", "receives", F.hll_union("near", "sketch").alias("sketch"))
        more = several.join(taken, "via").select("id", "receives", "sketch").union(senders.where("n > 1").select("id", "receives", "near"))
        new = one.union(more.groupBy("id", "receives").agg(F.hll_union_agg("sketch"))).union(last.select("id", "receives", "near"))
        kept = F.when(F.col("receives") & F.lit(hop < max_hops), F.col("sketch")).alias("sketch")
        state = write_version(new.select("id", "receives", kept, reached.alias("n")), "sketches")
        found.append(state.select("id", F.lit(hop).alias("hop"), "n"))
    counts = reduce(DataFrame.union, found).groupBy("id").agg(
        *[F.max(F.when(F.col("hop") == i, F.col("n"))).alias(f"h{i}") for i in range(1, max_hops + 1)])
    return with_reach(nodes, number, counts, max_hops, enough)
