"""The deduplicated transfer feed, on deliveries made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from marketlens.plans.chains import chain_transactions

from .helpers import hours


def delivery(tx, day, fetched, amount=1.0, source="rpc", src="a"):
    return (tx, hours(24 * day), 1, "c", "t", src, "b", None, None, amount, None, None, source, hours(24 * fetched))


def test_transactions_of_four_feeds(spark):
    value = {"amount_raw": "1500", "decimals": 3}
    bodies = {
        "rpc": {"result": [{"signature": "h", "blockTime": 60, "fromAddress": "a", "toAddress": "b", **value}, {"toAddress": "b", "amount": 2}]},
        "indexer": {"data": {"transfers": [{"hash": "h", "block": {"timestamp": {"iso8601": "1970-01-01T00:01:00.5Z"}}, "senderAddress": "a", "receiverAddress": "b", **value}]}},
        "scanner": {"transactions": [{"hash": "h", "timestamp": "1970-01-01T00:01:00Z", "from": "a", "to": "b", "approvals": {"suspicious": True}, "amount": 1}, {"approvals": {}}]},
        "stream": {"messages": [{"signature": "h", "block_time": 60, "account_keys": [None, "b"], **value}]},
        "other": {"result": [{"signature": "h"}]},
    }
    rows = [(source, "c", "t", json.dumps(body)) for source, body in bodies.items()] + [("rpc", "c", "t", "<html>")]
    minute = dt.datetime(1970, 1, 1, 0, 1)
    found = chain_transactions(spark.createDataFrame(rows, "source string, chain string, token string, body string")).collect()
    assert sorted((tuple(r) for r in found), key=str) == sorted([
        ("h", minute, "c", "t", "a", "b", 1.5, False, "rpc"), (None, None, "c", "t", None, "b", 2.0, False, "rpc"),
        ("h", minute.replace(microsecond=500_000), "c", "t", "a", "b", 1.5, False, "indexer"),
        ("h", minute, "c", "t", "a", "b", 1.0, True, "scanner"), (None, None, "c", "t", None, None, None, False, "scanner"),
        ("h", minute, "c", "t", None, "b", 1.5, False, "stream")], key=str)
