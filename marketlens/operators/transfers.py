"""On-chain transfers: delivery reduction, wallet flows and per-wallet totals.

Transfers are the largest table and the most skewed: one stablecoin carries
about a tenth of all rows and one exchange wallet appears in a few percent.
Per-key totals are therefore grouped aggregations (combined map-side before
the shuffle) joined back to the rows, never windows over a token or wallet,
so no single task receives a hot key's rows whole; adaptive execution splits
skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import from_base_units
from .bars import keep_one
from .percentiles import with_percentile

CONTENT_KEY = ["chain", "token", "src", "dst", "ts", "amount_raw", "amount"]
#: Which delivery of a transaction is kept; columns that the caller leaves out of the scan decide nothing.
TIE_BREAKS = ["fetched_at", "source", "src", "dst", "amount_raw", "amount", "block", "gas_used"]


def prepare_transfers(transfers: DataFrame) -> DataFrame:
    """One row per transaction, amounts in whole tokens.

    Rows sharing a non-null ``tx_hash`` are one transaction; rows without a
    hash are one transaction when all content columns are equal (NULLs equal).
    The earliest ``fetched_at`` wins, then the lowest feed name.  ``amount``
    is the delivered amount, else ``amount_raw / 10^decimals``.
    """
    key = [F.col("tx_hash").alias("_k_hash")] + [
        F.when(F.col("tx_hash").isNull(), F.col(c)).alias(f"_k_{c}") for c in CONTENT_KEY
    ]
    keyed = transfers.select(*key, *transfers.columns)
    key_names = ["_k_hash"] + [f"_k_{c}" for c in CONTENT_KEY]
    order = [c for c in TIE_BREAKS if c in transfers.columns]
    one = keep_one(keyed, key_names, order, "min").select(*transfers.columns)
    return one.withColumn("amount", F.coalesce(F.col("amount"), from_base_units(F.col("amount_raw"), F.col("decimals"))))


def directional_flows(prepared: DataFrame) -> DataFrame:
    """Per transfer and distinct non-null wallet among src and dst: inflow and outflow rows.

    A self-transfer gives one row carrying both; a NULL amount counts as 0.
    """
    amt = F.coalesce(F.col("amount"), F.lit(0.0))
    wallets = F.array_compact(F.array_distinct(F.array("src", "dst")))
    return (
        prepared.select("*", F.explode(wallets).alias("wallet"))
        .withColumn("inflow", F.when(F.col("wallet") == F.col("dst"), amt).otherwise(F.lit(0.0)))
        .withColumn("outflow", F.when(F.col("wallet") == F.col("src"), amt).otherwise(F.lit(0.0)))
    )


def wallet_net_flow(flows: DataFrame) -> DataFrame:
    """Per wallet across tokens: total inflow, total outflow and their difference."""
    return flows.groupBy("wallet").agg(
        F.sum("inflow").alias("total_inflow"), F.sum("outflow").alias("total_outflow")
    ).withColumn("net_flow", F.col("total_inflow") - F.col("total_outflow"))


def counterparty_totals(prepared: DataFrame) -> DataFrame:
    """On each transfer: the receiver's total received and the sender's total sent in its token."""
    received = prepared.groupBy("token", "dst").agg(F.sum("amount").alias("inflow"))
    sent = prepared.where(F.col("src").isNotNull()).groupBy("token", "src").agg(F.sum("amount").alias("outflow"))
    return prepared.join(received, ["token", "dst"], "left").join(sent, ["token", "src"], "left")


def liquidity_spikes(with_inflow: DataFrame, q: float = 0.95) -> DataFrame:
    """1 where the receiver's token inflow exceeds the token's exact ``q`` percentile over rows."""
    return with_percentile(with_inflow, ["token"], "inflow", q, "_p95").withColumn(
        "liquidity_spike", F.when(F.col("inflow") > F.col("_p95"), 1).otherwise(0)).drop("_p95")


def liquidity_spikes_approx(with_inflow: DataFrame, q: float = 0.95, accuracy: int = 10000) -> DataFrame:
    """As ``liquidity_spikes`` against a bounded-memory sketch (rank error about N / accuracy)."""
    p = with_inflow.groupBy("token").agg(F.percentile_approx("inflow", q, accuracy).alias("_thr"))
    return with_inflow.join(p, "token", "left").withColumn(
        "liquidity_spike", F.when(F.col("inflow") > F.col("_thr"), 1).otherwise(0)).drop("_thr")


def transfer_edges(prepared: DataFrame) -> DataFrame:
    """One edge per (token, src, dst) with the latest transfer's time and amount, and a count."""
    return (
        prepared.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .groupBy("token", "src", "dst")
        .agg(F.max_by(F.struct("ts", "amount"), F.struct("ts", "amount")).alias("_l"),
             F.count(F.lit(1)).alias("transfers"))
        .select("token", "src", "dst", "_l.ts", "_l.amount", "transfers")
    )


def scam_flag(prepared: DataFrame) -> DataFrame:
    """1 when the approval check says suspicious; false, NULL or no check gives 0."""
    return prepared.withColumn("scam_flag", F.when(F.col("approvals.suspicious"), 1).otherwise(0))
