"""Transactions of saved chain-feed responses as transfers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import from_base_units
from ..functions.times import iso_time

VALUE = "amount: double, amount_raw: string, decimals: int"
RPC = f"struct<result: array<struct<signature: string, blockTime: bigint, fromAddress: string, toAddress: string, {VALUE}>>>"
INDEXER = ("struct<data: struct<transfers: array<struct<hash: string, block: struct<timestamp: struct<iso8601: string>>, "
           f"senderAddress: string, receiverAddress: string, {VALUE}>>>>")
SCANNER = ("struct<transactions: array<struct<hash: string, timestamp: string, `from`: string, `to`: string, "
           f"approvals: struct<suspicious: boolean>, {VALUE}>>>")
STREAM = f"struct<messages: array<struct<signature: string, block_time: bigint, account_keys: array<string>, {VALUE}>>>"


def entry(e: Column, tx_hash: Column, ts: Column, src: Column, dst: Column, suspicious: Column | None = None) -> Column:
    """The common form of one response entry."""
    return F.struct(
        tx_hash.alias("tx_hash"), ts.alias("ts"), src.alias("src"), dst.alias("dst"),
        F.coalesce(e["amount"], from_base_units(e["amount_raw"], e["decimals"])).alias("amount"),
        (F.coalesce(suspicious, F.lit(False)) if suspicious is not None else F.lit(False)).alias("suspicious"))


def chain_transactions(responses: DataFrame) -> DataFrame:
    """One transfer per entry of the responses (source, chain, token, body) of four feeds.

    Amounts are in whole tokens.  Only the scanner tells of suspicious approvals.
    Responses of other feeds, and bodies that do not parse, give no rows.
    """
    def parsed(source: str, schema: str) -> Column:
        return F.from_json(F.when(F.col("source") == source, F.col("body")), schema)

    shapes = F.coalesce(
        F.transform(parsed("rpc", RPC)["result"], lambda e: entry(e, e["signature"], F.timestamp_seconds(e["blockTime"]), e["fromAddress"], e["toAddress"])),
        F.transform(parsed("indexer", INDEXER)["data"]["transfers"], lambda e: entry(e, e["hash"], iso_time(e["block"]["timestamp"]["iso8601"]), e["senderAddress"], e["receiverAddress"])),
        F.transform(parsed("scanner", SCANNER)["transactions"], lambda e: entry(e, e["hash"], iso_time(e["timestamp"]), e["from"], e["to"], e["approvals"]["suspicious"])),
        F.transform(parsed("stream", STREAM)["messages"], lambda e: entry(e, e["signature"], F.timestamp_seconds(e["block_time"]), F.get(e["account_keys"], 0), F.get(e["account_keys"], 1))))
    rows = responses.select("source", "chain", "token", F.explode(shapes).alias("e"))
    return rows.select("e.tx_hash", "e.ts", "chain", "token", "e.src", "e.dst", "e.amount", "e.suspicious", "source")
