"""Wallet and transfer jobs over ``transfers`` and ``holdings``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import transfers as tr
from ..operators.bars import keep_one
from ..operators.graph import hop_reach
from ..sources.tables import read_table, write_version

HOLDING_COLUMNS = ["wallet", "chain", "token", "kind", "amount", "usd_value", "fetched_at"]


def prepared_transfers(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """One row per transaction of the stored ``transfers`` table.

    The scan reads what identifies, orders and values a transaction, and the ``columns`` named besides.
    """
    needed = ["tx_hash", *tr.CONTENT_KEY, "decimals", "fetched_at", "source", *columns]
    return tr.prepare_transfers(read_table(spark, base, "transfers", needed))


def transfer_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Reduce multi-feed deliveries to one row per transaction and write the deduplicated table."""
    df = prepared_transfers(spark, base, "approvals").select(
        "tx_hash", "ts", "chain", "token", "src", "dst", "amount",
        F.coalesce(F.col("approvals.suspicious"), F.lit(False)).alias("suspicious"), "source")
    return write_version(df, "transfers")


def directional_flows(spark: SparkSession, base: str) -> DataFrame:
    """Per-wallet inflow and outflow rows of every transfer."""
    return tr.directional_flows(prepared_transfers(spark, base)).select(
        "tx_hash", "ts", "chain", "token", "wallet", "inflow", "outflow")


def wallet_net_flow(spark: SparkSession, base: str) -> DataFrame:
    """Per wallet: total received, total sent and the difference, across tokens."""
    return tr.wallet_net_flow(tr.directional_flows(prepared_transfers(spark, base)))


def counterparty_totals(spark: SparkSession, base: str) -> DataFrame:
    """Each transfer with its receiver's token inflow and its sender's token outflow."""
    return tr.counterparty_totals(prepared_transfers(spark, base)).select(
        "tx_hash", "ts", "token", "src", "dst", "amount", "inflow", "outflow")


def with_inflow(transfers: DataFrame) -> DataFrame:
    """Transfers with what their receiver got of the token in all; written, since a percentile reads them twice."""
    received = transfers.groupBy("token", "dst").agg(F.sum("amount").alias("inflow"))
    return write_version(transfers.join(received, ["token", "dst"], "left"), "transfers_with_inflow")


def liquidity_spikes(spark: SparkSession, base: str) -> DataFrame:
    """Transfers whose receiver inflow exceeds the token's exact 95th percentile."""
    return tr.liquidity_spikes(with_inflow(prepared_transfers(spark, base))).select("tx_hash", "ts", "token", "dst", "inflow", "liquidity_spike")


def liquidity_spikes_approx(spark: SparkSession, base: str) -> DataFrame:
    """Liquidity spikes against a percentile sketch, for tokens with very many transfers."""
    return tr.liquidity_spikes_approx(with_inflow(prepared_transfers(spark, base))).select("tx_hash", "ts", "token", "dst", "inflow", "liquidity_spike")


def transfer_edges(spark: SparkSession, base: str) -> DataFrame:
    """Directed wallet-pair edges per token with the latest transfer's time and amount."""
    return tr.transfer_edges(prepared_transfers(spark, base))


def scam_flags(spark: SparkSession, base: str) -> DataFrame:
    """Each transfer flagged 1 when its approval check says suspicious."""
    return tr.scam_flag(prepared_transfers(spark, base, "approvals")).select("tx_hash", "ts", "token", "src", "dst", "scam_flag")


def fresh_wallets(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Each wallet's flows numbered in time order; the first ``n - 1`` are fresh.

    Numbering is a range-partitioned running count, so an exchange wallet
    with a large share of all flows is numbered by many tasks, not one.
    """
    from ..operators.running import running_by_key

    flows = tr.directional_flows(prepared_transfers(spark, base)).select(
        "wallet", "ts", "tx_hash", "token", "inflow", "outflow", "chain", "src", "dst", "amount")
    order = ["ts", F.col("tx_hash").asc_nulls_last(), "token", "inflow", "outflow", "chain", "src", "dst", "amount"]
    numbered = running_by_key(flows, ["wallet"], order)
    return numbered.select("wallet", "ts", "tx_hash", "token", F.col("_number").alias("tx_number")).withColumn(
        "fresh", F.when(F.col("tx_number") < n, 1).otherwise(0))


def running_wallet_balance(spark: SparkSession, base: str) -> DataFrame:
    """Running net amount (inflow - outflow) per wallet and token over time.

    A range-partitioned running sum: a hot (wallet, token) pair is summed by
    many tasks, each adding the totals of the partitions before it.
    """
    from ..operators.running import running_by_key

    flows = tr.directional_flows(prepared_transfers(spark, base)).select(
        "wallet", "token", "ts", "tx_hash", "inflow", "outflow", "chain", "src", "dst", "amount")
    flows = flows.withColumn("_net", F.col("inflow") - F.col("outflow"))
    order = ["ts", F.col("tx_hash").asc_nulls_last(), "inflow", "outflow", "chain", "src", "dst", "amount"]
    out = running_by_key(flows, ["wallet", "token"], order, "_net")
    return out.select("wallet", "token", "ts", "tx_hash", "inflow", "outflow", F.col("_running").alias("balance"))


def transfers_among_tracked(spark: SparkSession, base: str, start: dt.date = dt.date(2024, 3, 1),
                            end: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Transfers in a date range whose sender and receiver both appear in ``holdings``."""
    tracked = read_table(spark, base, "holdings", ["wallet"]).distinct()
    p = prepared_transfers(spark, base).where(F.to_date("ts").between(F.lit(start), F.lit(end)))
    p = p.join(tracked.withColumnRenamed("wallet", "src"), "src", "left_semi")
    p = p.join(tracked.withColumnRenamed("wallet", "dst"), "dst", "left_semi")
    return p.select("tx_hash", "ts", "token", "src", "dst", "amount")


def latest_holdings(holdings: DataFrame, key: list[str]) -> DataFrame:
    """The latest snapshot of each holding key."""
    return keep_one(holdings, key, ["fetched_at", "amount", "usd_value"], "max").select(*holdings.columns)


def portfolio_share(spark: SparkSession, base: str) -> DataFrame:
    """Each holding's share of its wallet's USD value on one chain, largest first."""
    h = latest_holdings(read_table(spark, base, "holdings", HOLDING_COLUMNS), ["wallet", "chain", "token", "kind"])
    h = h.where(F.col("usd_value").isNotNull())
    wall = Window.partitionBy("wallet", "chain")
    total = F.sum("usd_value").over(wall)
    pos = F.row_number().over(Window.partitionBy("wallet", "chain").orderBy(F.col("usd_value").desc(), "token", "kind"))
    return h.select("wallet", "chain", "token", "kind", "usd_value",
                    (F.col("usd_value") / F.when(total != 0, total)).alias("share"),
                    pos.cast("int").alias("position"))


def top_holders(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` largest holders of each token.

    ``row_number() <= k`` lets the optimizer keep only each task's top ``k``
    per token before the shuffle, so a token with millions of holders sends
    at most ``k`` rows per task.
    """
    h = read_table(spark, base, "holdings", HOLDING_COLUMNS).where(F.col("kind") == "token")
    h = latest_holdings(h, ["wallet", "token"])
    w = Window.partitionBy("token").orderBy(F.col("amount").desc(), "wallet")
    return h.select("token", F.row_number().over(w).alias("rank"), "wallet", "amount").where(F.col("rank") <= k) \
        .select("token", F.col("rank").cast("int").alias("rank"), "wallet", "amount")


def price_at(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the latest ``price`` at or before each row's ``ts``, however old.

    Prices and rows meet by the hour.  An hour's own prices are searched
    first; otherwise the last price of the hours before it holds, which one
    ordered pass over the hours (a few thousand a year) carries forward.
    """
    hour = F.date_trunc("hour", "ts").alias("_hour")
    within = prices.groupBy(hour).agg(F.sort_array(F.collect_list(F.struct("ts", "price"))).alias("_prices"),
                                      F.max_by("price", "ts").alias("_last"))
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.select(hour).distinct().join(within, "_hour", "full").select(
        "_hour", "_prices", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    at = F.try_element_at(F.filter("_prices", lambda p: p["ts"] <= F.col("ts")), F.lit(-1))["price"]
    return rows.withColumn("_hour", F.date_trunc("hour", "ts")).join(hours, "_hour", "left").withColumn(
        "price", F.coalesce(at, "_before")).drop("_hour", "_prices", "_before")


def gas_cost_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per day: Ethereum transfers, distinct senders, mean gas price (gwei) and fees (ether).

    ``correlation`` relates senders to the gas price over all days that have
    one.
    """
    from .ingest import gas_rows, payloads

    history = gas_rows(payloads(spark, base)).where(F.col("source") == "history")
    prices = keep_one(history, ["ts"], ["seq", "pos"], "min").select("ts", F.col("average_gas").alias("price"))
    t = prepared_transfers(spark, base, "gas_used").where(F.col("chain") == "ethereum").select("ts", "src", "gas_used")
    daily = price_at(t, prices).groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("transfers"), F.countDistinct("src").alias("senders"),
        (F.avg("price") / 1e9).alias("mean_gas"), F.sum(F.col("gas_used") * F.col("price") / 1e18).alias("fees"))
    # One row per calendar day, so one frame over all of them is small.
    days = Window.partitionBy(F.lit(0))
    with_gas = F.when(F.col("mean_gas").isNotNull(), F.col("senders"))
    varies = (F.min(with_gas).over(days) < F.max(with_gas).over(days)) & (F.min("mean_gas").over(days) < F.max("mean_gas").over(days))
    return daily.withColumn("correlation", F.when(varies, F.corr(with_gas.cast("double"), F.col("mean_gas")).over(days)))


def holder_behaviour(spark: SparkSession, base: str, k: int = 10, max_hops: int = 4, fresh_below: int = 10) -> DataFrame:
    """What the ``k`` largest holders of each token moved, how far it spreads, and whether they look fresh or suspicious.

    Only transfers that touch a holder are totalled; a wallet is fresh when it
    takes part in fewer than ``fresh_below`` transfers over all tokens.
    """
    holders = write_version(top_holders(spark, base, k).withColumnRenamed("amount", "balance"), "top_holders")
    t = write_version(prepared_transfers(spark, base, "approvals").select(
        "ts", "token", "src", "dst", "amount", F.coalesce("approvals.suspicious", F.lit(False)).alias("suspicious")), "holder_transfers")
    flows = tr.directional_flows(t).join(holders.select("wallet").distinct(), "wallet", "left_semi")
    moved = flows.groupBy("token", "wallet").agg(
        F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow"), F.count(F.lit(1)).alias("transfers"),
        F.count_if("suspicious").alias("suspicious"), F.min("ts").alias("first_ts"))
    moved = write_version(moved, "holder_flows")
    total = moved.groupBy("wallet").agg(F.sum("transfers").alias("_all"))
    edges = t.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    reach = hop_reach(edges, holders.select("token", F.col("wallet").alias("seed")), max_hops, ["token"])
    depth = reach.groupBy("token", F.col("seed").alias("wallet")).agg(F.max("hops").alias("depth"))
    out = holders.join(moved, ["token", "wallet"], "left").join(total, "wallet", "left").join(depth, ["token", "wallet"], "left")
    out = out.fillna(0, ["inflow", "outflow", "transfers", "suspicious", "depth", "_all"])
    return out.select("token", "rank", "wallet", "balance", "inflow", "outflow", "transfers", "suspicious", "first_ts", "depth",
                      F.when(F.col("_all") < fresh_below, 1).otherwise(0).alias("fresh"))


# -- Reference SQL (DuckDB; tables as views under their names) ---------------------

PREPARED_TRANSFERS_SQL = """
WITH prepared AS (
  SELECT tx_hash, ts, block, chain, token, src, dst, amount_raw, decimals, approvals, source, fetched_at,
         coalesce(amount, CASE WHEN amount_raw IS NOT NULL AND decimals IS NOT NULL THEN
           CASE WHEN decimals = 0 THEN CAST(amount_raw AS DOUBLE)
                WHEN length(amount_raw) > decimals
                  THEN CAST(left(amount_raw, length(amount_raw) - decimals) || '.' || right(amount_raw, decimals) AS DOUBLE)
                ELSE CAST('0.' || lpad(amount_raw, decimals, '0') AS DOUBLE) END END) AS amount
  FROM (SELECT *, row_number() OVER (
          PARTITION BY tx_hash,
            CASE WHEN tx_hash IS NULL THEN chain END, CASE WHEN tx_hash IS NULL THEN token END,
            CASE WHEN tx_hash IS NULL THEN src END, CASE WHEN tx_hash IS NULL THEN dst END,
            CASE WHEN tx_hash IS NULL THEN ts END, CASE WHEN tx_hash IS NULL THEN amount_raw END,
            CASE WHEN tx_hash IS NULL THEN amount END
          ORDER BY fetched_at, source, src, dst, amount_raw, amount, block, gas_used) AS rn
        FROM transfers)
  WHERE rn = 1),
flows AS (
  SELECT p.*, w.wallet,
         CASE WHEN w.wallet = p.dst THEN coalesce(p.amount, 0.0) ELSE 0.0 END AS inflow,
         CASE WHEN w.wallet = p.src THEN coalesce(p.amount, 0.0) ELSE 0.0 END AS outflow
  FROM prepared p, (SELECT DISTINCT unnest(list_filter([src, dst], lambda x: x IS NOT NULL)) AS wallet) w)
"""
"""One row per transaction (earliest delivery), and its per-wallet flow rows."""

DIRECTIONAL_FLOWS_SQL = PREPARED_TRANSFERS_SQL + "SELECT tx_hash, ts, chain, token, wallet, inflow, outflow FROM flows"

WALLET_NET_FLOW_SQL = PREPARED_TRANSFERS_SQL + """
SELECT wallet, sum(inflow) AS total_inflow, sum(outflow) AS total_outflow, sum(inflow) - sum(outflow) AS net_flow
FROM flows GROUP BY wallet"""

COUNTERPARTY_TOTALS_SQL = PREPARED_TRANSFERS_SQL + """
SELECT tx_hash, ts, token, src, dst, amount,
       sum(amount) OVER (PARTITION BY token, dst) AS inflow,
       CASE WHEN src IS NOT NULL THEN sum(amount) OVER (PARTITION BY token, src) END AS outflow
FROM prepared"""

LIQUIDITY_SPIKES_SQL = PREPARED_TRANSFERS_SQL + """,
t AS (SELECT *, sum(amount) OVER (PARTITION BY token, dst) AS inflow FROM prepared)
SELECT tx_hash, ts, token, dst, inflow,
       CASE WHEN inflow > quantile_cont(inflow, 0.95) OVER (PARTITION BY token) THEN 1 ELSE 0 END AS liquidity_spike
FROM t"""

TRANSFER_EDGES_SQL = PREPARED_TRANSFERS_SQL + """
SELECT token, src, dst, arg_max(ts, (ts, coalesce(amount, -1e308))) AS ts,
       arg_max(amount, (ts, coalesce(amount, -1e308))) AS amount, count(*) AS transfers
FROM prepared WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY token, src, dst"""

SCAM_FLAGS_SQL = PREPARED_TRANSFERS_SQL + """
SELECT tx_hash, ts, token, src, dst, CASE WHEN approvals.suspicious THEN 1 ELSE 0 END AS scam_flag FROM prepared"""

FRESH_WALLETS_SQL = PREPARED_TRANSFERS_SQL + """,
numbered AS (
  SELECT wallet, ts, tx_hash, token,
         row_number() OVER (PARTITION BY wallet ORDER BY ts, tx_hash NULLS LAST, token, inflow, outflow) AS tx_number
  FROM flows)
SELECT wallet, ts, tx_hash, token, tx_number, CASE WHEN tx_number < 10 THEN 1 ELSE 0 END AS fresh FROM numbered"""

RUNNING_WALLET_BALANCE_SQL = PREPARED_TRANSFERS_SQL + """
SELECT wallet, token, ts, tx_hash, inflow, outflow,
       sum(inflow - outflow) OVER (PARTITION BY wallet, token ORDER BY ts, tx_hash NULLS LAST, inflow, outflow
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM flows"""

TRANSFERS_AMONG_TRACKED_SQL = PREPARED_TRANSFERS_SQL + """
SELECT tx_hash, ts, token, src, dst, amount FROM prepared
WHERE CAST(ts AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
  AND src IN (SELECT wallet FROM holdings) AND dst IN (SELECT wallet FROM holdings)"""

PORTFOLIO_SHARE_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wallet, chain, token, kind
                                              ORDER BY fetched_at DESC, amount DESC, usd_value DESC) AS rn FROM holdings)
  WHERE rn = 1 AND usd_value IS NOT NULL)
SELECT wallet, chain, token, kind, usd_value,
       usd_value / nullif(sum(usd_value) OVER (PARTITION BY wallet, chain), 0) AS share,
       CAST(row_number() OVER (PARTITION BY wallet, chain ORDER BY usd_value DESC, token, kind) AS INTEGER) AS position
FROM latest"""

TOP_HOLDERS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wallet, token
                                              ORDER BY fetched_at DESC, amount DESC, usd_value DESC) AS rn
                 FROM holdings WHERE kind = 'token')
  WHERE rn = 1),
ranked AS (SELECT token, CAST(row_number() OVER (PARTITION BY token ORDER BY amount DESC, wallet) AS INTEGER) AS rank,
                  wallet, amount FROM latest)
SELECT * FROM ranked WHERE rank <= 10"""

TRANSFER_INGEST_SQL = PREPARED_TRANSFERS_SQL + """
SELECT tx_hash, ts, chain, token, src, dst, amount, coalesce(approvals.suspicious, false) AS suspicious, source
FROM prepared"""

GAS_COST_DAILY_SQL = """
WITH one AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY tx_hash, CASE WHEN tx_hash IS NULL THEN (chain, token, src, dst, ts, amount_raw, amount) END
      ORDER BY fetched_at, source, src, dst, amount_raw, amount, gas_used) AS rn FROM transfers)
  WHERE rn = 1 AND chain = 'ethereum'),
bodies AS (SELECT DISTINCT ON (seq) seq, body FROM payloads WHERE source = 'gas_history' AND json_valid(body)),
entries AS (
  SELECT seq, pos, TRY_CAST(json_extract_string(body, '$.result[' || pos || '].unixTimeStamp') AS DOUBLE) AS unix_s,
         TRY_CAST(json_extract_string(body, '$.result[' || pos || '].gasPrice') AS DOUBLE) AS price
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(body, '$.result'), 0) AS BIGINT))) AS pos FROM bodies)),
prices AS (
  SELECT make_timestamp(CAST(unix_s * 1000000 AS BIGINT)) AS ts, arg_min(price, (seq, pos)) AS price
  FROM entries WHERE unix_s IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
daily AS (
  SELECT CAST(one.ts AS DATE) AS day, count(*) AS transfers, count(DISTINCT src) AS senders, avg(price) / 1e9 AS mean_gas,
         sum(gas_used * price / 1e18) AS fees
  FROM one ASOF LEFT JOIN prices ON one.ts >= prices.ts GROUP BY ALL)
SELECT *, (SELECT corr(senders, mean_gas) FROM daily WHERE mean_gas IS NOT NULL) AS correlation FROM daily"""
