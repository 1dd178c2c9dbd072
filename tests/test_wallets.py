"""Transfer reduction, flows, totals, spikes and reachability on small hand-built transfers."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.functions.numbers import from_base_units
from marketlens.operators import graph
from marketlens.operators import transfers as tr
from marketlens.operators.percentiles import with_percentile
from marketlens.plans import wallets

from .helpers import TRANSFERS_DDL, hours, write_tables


def t(tx, src, dst, amount=None, raw=None, dec=None, ts=0, fetched=0, source="rpc", token="TOK", suspicious=None):
    approvals = None if suspicious is None else (suspicious,)
    return (tx, hours(ts), 1, "solana", token, src, dst, raw, dec, amount, None, approvals, source, hours(fetched))


def test_base_units_are_exact_before_one_rounding(spark):
    cases = [("1", 18), ("123456789012345678901234", 18), ("480552378", 6), ("7", 0), ("100", 2), ("5", 3)]
    df = spark.createDataFrame(cases, "raw string, d int").select(from_base_units(F.col("raw"), F.col("d")).alias("x"))
    got = [r.x for r in df.collect()]
    assert got == [float(Decimal(r) / (Decimal(10) ** d)) for r, d in cases]


def test_deliveries_reduce_to_one_row_per_transaction(spark):
    rows = [
        t("h1", "a", "b", raw="2000", dec=3, fetched=2, source="stream"),
        t("h1", "a", "b", amount=2.0, fetched=1, source="scanner"),       # earliest delivery wins
        t(None, "a", "c", amount=1.0, fetched=3, source="stream"),
        t(None, "a", "c", amount=1.0, fetched=4, source="stream"),        # same content without a hash
        t(None, "a", "c", amount=1.5, fetched=5, source="stream"),        # different content
    ]
    out = tr.prepare_transfers(spark.createDataFrame(rows, TRANSFERS_DDL))
    got = sorted((r.tx_hash or "", r.amount, r.source) for r in out.collect())
    assert got == [("", 1.0, "stream"), ("", 1.5, "stream"), ("h1", 2.0, "scanner")]


def test_flows_self_transfer_and_mint(spark):
    rows = [t("s", "a", "a", amount=3.0), t("m", None, "b", amount=None)]
    flows = tr.directional_flows(tr.prepare_transfers(spark.createDataFrame(rows, TRANSFERS_DDL)))
    assert sorted((r.tx_hash, r.wallet, r.inflow, r.outflow) for r in flows.collect()) == [
        ("m", "b", 0.0, 0.0), ("s", "a", 3.0, 3.0)]


def test_counterparty_totals_and_spikes_against_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = [t(f"h{i}", rnd.choice("abcd") if i % 5 else None, rnd.choice("wxyz"), amount=rnd.choice([1.0, 2.0, None, 5.0]),
              token=rnd.choice(["T1", "T2"])) for i in range(60)]
    folder = write_tables(spark, {"transfers": spark.createDataFrame(rows, TRANSFERS_DDL)})
    got = {r.tx_hash: (r.inflow, r.outflow) for r in wallets.counterparty_totals(spark, folder).collect()}
    for tx, _, _, _, _, src, dst, _, _, amount, _, _, _, _ in rows:
        tok = next(r[4] for r in rows if r[0] == tx)
        same_dst = [r[9] for r in rows if r[4] == tok and r[6] == dst and r[9] is not None]
        same_src = [r[9] for r in rows if r[4] == tok and src is not None and r[5] == src and r[9] is not None]
        assert got[tx][0] == (sum(same_dst) if same_dst else None)
        assert got[tx][1] == (sum(same_src) if src is not None and same_src else None)
    spikes = {r.tx_hash: r.liquidity_spike for r in wallets.liquidity_spikes(spark, folder).collect()}
    import numpy as np

    for tok in ["T1", "T2"]:
        vals = [got[r[0]][0] for r in rows if r[4] == tok]
        p = np.percentile([v for v in vals if v is not None], 95)
        for r in rows:
            if r[4] == tok:
                v = got[r[0]][0]
                assert spikes[r[0]] == (1 if v is not None and v > p else 0)


def test_hop_reach_terminates_on_cycles(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a")], "src string, dst string")
    seeds = spark.createDataFrame([("a",)], "seed string")
    got = {r.node: r.hops for r in graph.hop_reach(edges, seeds, 10).collect()}
    assert got == {"a": 0, "b": 1, "c": 2}


def test_nearest_seeds_counts_seeds_at_shortest_distance(spark):
    edges = spark.createDataFrame([("s1", "x"), ("s2", "x"), ("x", "y"), ("s1", "z"), ("z", "y"), ("y", "w")],
                                  "src string, dst string")
    seeds = spark.createDataFrame([("s1",), ("s2",)], "seed string")
    got = {r.wallet: (r.hops, r.seeds) for r in graph.nearest_seeds(edges, seeds, 2).collect()}
    assert got == {"s1": (0, 1), "s2": (0, 1), "x": (1, 2), "z": (1, 1), "y": (2, 2)}


def test_fresh_flag_is_on_first_nine(spark):
    rows = [t(f"h{i}", "w", "v", amount=1.0, ts=i) for i in range(10)]
    folder = write_tables(spark, {"transfers": spark.createDataFrame(rows, TRANSFERS_DDL)})
    out = wallets.fresh_wallets(spark, folder).where(F.col("wallet") == "w").orderBy("tx_number").collect()
    assert [r.fresh for r in out] == [1] * 9 + [0]


def test_running_by_key_matches_a_window_with_a_hot_key(spark):
    from pyspark.sql import Window

    from marketlens.operators.running import running_by_key

    rows = [("hot" if i % 3 else f"w{i % 7}", i // 2, float(i % 5), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t int, v double, i int")
    got = running_by_key(df, ["k"], ["t", "i"], "v", partitions=16)
    w = Window.partitionBy("k").orderBy("t", "i")
    want = df.withColumn("_number", F.row_number().over(w)).withColumn(
        "_running", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    a = {r.i: (r._number, r._running) for r in got.collect()}
    b = {r.i: (r._number, r._running) for r in want.collect()}
    assert a == b


def test_running_by_key_keeps_rows_without_a_key(spark):
    from marketlens.operators.running import running_by_key

    df = spark.createDataFrame([(None, 1, 2.0), (None, 2, None), ("a", 1, 5.0), (None, 3, 4.0)], "k string, t int, v double")
    got = {(r["k"], r["t"]): (r["_number"], r["_running"]) for r in running_by_key(df, ["k"], ["t"], "v", partitions=3).collect()}
    assert got == {(None, 1): (1, 2.0), (None, 2): (2, 2.0), (None, 3): (3, 6.0), ("a", 1): (1, 5.0)}


def test_percentiles_by_selection_equal_the_built_in_ones(spark):
    draw = random.Random(8)
    rows = [(key, draw.choice([None, float(draw.randrange(30)), draw.random() * 30])) for key in ("a", "a", "a", "b", None) for _ in range(150)] + [("c", None), ("d", 4.0)]
    df = spark.createDataFrame(rows, "key string, value double")
    for q in (0.0, 0.5, 0.95, 1.0):
        expected = {(r.key, r.p) for r in df.groupBy("key").agg(F.percentile("value", q).alias("p")).collect()}
        found = with_percentile(df, ["key"], "value", q, "p")
        assert found.count() == len(rows) and {(r.key, r.p) for r in found.select("key", "p").distinct().collect()} == expected
