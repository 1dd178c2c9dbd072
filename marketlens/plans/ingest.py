"""Ingest jobs: saved API responses (``payloads``) to typed, keyed tables.

Each response shape has a declared schema; bodies that are not valid JSON
never reach a parser (see ``payload_rejects``).  Conflicts on a table key are
resolved by the table's policy: the stored row wins (keep first), or the
latest delivery replaces the whole row (keep last), ties broken by payload
``seq`` and the entry's position in its array.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_ws, vibe_label, vibe_score
from ..functions.times import epoch_millis, epoch_seconds, event_time, iso_time
from ..operators.bars import keep_one
from ..operators.merge import merge_keep_first, merge_keep_last
from ..operators.sentiment import classify, lexicon_model
from ..session import run_folder
from ..sources import payloads as pl
from ..sources.store import add_to_table
from ..sources.tables import read_table

GAS_HISTORY = "struct<result: array<struct<unixTimeStamp: string, gasPrice: string>>>"
GAS_SNAPSHOT = "struct<result: struct<FastGasPrice: string, ProposeGasPrice: string, SafeGasPrice: string, LastBlock: string>>"
GAS_DAILY = "struct<rows: array<struct<day: string, avg_gas_gwei: string>>>"
OPTION_SIDE = "array<struct<strike: string, lastPrice: string, impliedVolatility: string, openInterest: string, volume: string>>"
OPTION_CHAIN = f"struct<symbol: string, expiration: string, calls: {OPTION_SIDE}, puts: {OPTION_SIDE}>"
SOCIAL_POST = ("struct<id: string, user: struct<username: string>, created_at: string, text: string, "
               "favorite_count: string, retweet_count: string, reply_count: string, media: array<string>>")
TICKER_CHAT = ("struct<symbol: struct<symbol: string>, messages: array<struct<id: string, body: string, created_at: string, "
               "user: struct<username: string>, likes: struct<total: string>, conversation: struct<id: string>>>>")
NEWSWIRE = "struct<articles: array<struct<url: string, title: string, description: string, publishedAt: string>>>"
MACRO_RECORDS = "struct<name: string, interval: string, unit: string, data: array<struct<date: string, value: string>>>"
BARS_COLUMNAR = ("struct<s: string, t: array<string>, o: array<string>, h: array<string>, l: array<string>, "
                 "c: array<string>, v: array<string>>")
BARS_RECORDS = "struct<results: array<struct<t: string, o: string, h: string, l: string, c: string, v: string>>>"
COIN_SERIES = "struct<prices: array<array<string>>, market_caps: array<array<string>>, total_volumes: array<array<string>>>"
FLOW_ENTRY = "struct<timestamp: string, wallet: string, token: string, amount: string>"
WALLET_HOLDERS = "struct<result: struct<value: array<struct<address: string, uiAmount: string>>>>"
WALLET_HISTORY = "array<struct<timestamp: string, token: string, amount: string>>"
WALLET_TRANSFERS = ("struct<data: struct<solana: struct<transfers: array<struct<block: struct<timestamp: struct<iso8601: string>>, "
                    "receiverAddress: string, amount: string>>>>>")
WALLET_SCANNER = f"struct<transactions: array<{FLOW_ENTRY}>>"
WALLET_EVENTS = f"struct<events: array<{FLOW_ENTRY}>>"


def payloads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "payloads")


def payload_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Responses whose body is not a complete JSON value, written to a quarantine table."""
    return add_to_table(pl.rejects(payloads(spark, base)), base, "quarantine", "payloads", ["seq"])


# -- gas prices ---------------------------------------------------------------

def gas_rows(p: DataFrame) -> DataFrame:
    """Rows of the three gas feeds with their precedence (history 0, snapshot 1, daily 2)."""
    cols = ["ts", "fast_gas", "average_gas", "slow_gas", "last_block", "source", "_rank", "seq", "pos"]
    hist = pl.entries(pl.parse(pl.of_source(p, "gas_history"), GAS_HISTORY), F.col("j.result"))
    hist = hist.where(pl.num(F.col("e.unixTimeStamp")).isNotNull() & pl.num(F.col("e.gasPrice")).isNotNull()).select(
        epoch_seconds(F.col("e.unixTimeStamp")).alias("ts"), F.lit(None).cast("double").alias("fast_gas"),
        pl.num(F.col("e.gasPrice")).alias("average_gas"), F.lit(None).cast("double").alias("slow_gas"),
        F.lit(None).cast("bigint").alias("last_block"), F.lit("history").alias("source"), F.lit(0).alias("_rank"),
        "seq", "pos")

    def field(name, cast="double"):
        v = F.col(f"j.result.{name}")
        return F.when(v.isNull(), F.lit(0).cast(cast)).otherwise(v.try_cast("double").cast(cast) if cast == "bigint" else v.try_cast(cast))

    snap = pl.parse(pl.of_source(p, "gas_snapshot"), GAS_SNAPSHOT).select(
        F.col("fetched_at").alias("ts"), field("FastGasPrice").alias("fast_gas"), field("ProposeGasPrice").alias("average_gas"),
        field("SafeGasPrice").alias("slow_gas"), field("LastBlock", "bigint").alias("last_block"),
        F.lit("snapshot").alias("source"), F.lit(1).alias("_rank"), "seq", F.lit(0).alias("pos"))
    daily = pl.entries(pl.parse(pl.of_source(p, "gas_daily"), GAS_DAILY), F.col("j.rows")).select(
        F.when(F.col("e.day").isNull(), F.col("fetched_at")).otherwise(iso_time(F.col("e.day"))).alias("ts"),
        F.lit(None).cast("double").alias("fast_gas"),
        F.when(F.col("e.avg_gas_gwei").isNull(), F.lit(0.0)).otherwise(pl.num(F.col("e.avg_gas_gwei"))).alias("average_gas"),
        F.lit(None).cast("double").alias("slow_gas"), F.lit(None).cast("bigint").alias("last_block"),
        F.lit("daily").alias("source"), F.lit(2).alias("_rank"), "seq", "pos")
    return hist.select(*cols).unionByName(snap.select(*cols)).unionByName(daily.select(*cols)).where(F.col("ts").isNotNull())


def gas_price_ingest(spark: SparkSession, base: str, stored: DataFrame | None = None) -> DataFrame:
    """One gas price row per time from three feeds; history beats snapshot beats daily; stored rows kept.

    Responses that do not parse go to the quarantine table.
    """
    p = payloads(spark, base)
    add_to_table(pl.rejects(p.where(F.col("source").startswith("gas_"))), base, "quarantine", "gas", ["seq"])
    rows = gas_rows(p)
    best = keep_one(rows, ["ts"], ["_rank", "seq", "pos"], "min").drop("_rank", "seq", "pos")
    if stored is not None:
        best = stored.select(*best.columns).unionByName(best.join(stored.select("ts"), "ts", "left_anti"))
    return add_to_table(best, base, "gas_prices", "gas", ["ts"])


# -- option quotes ------------------------------------------------------------

def option_rows(p: DataFrame) -> DataFrame:
    """Calls and puts of option-chain responses, tagged with their side; entries without strike dropped."""
    chain = pl.parse(pl.of_source(p, "option_chain"), OPTION_CHAIN)
    sides = F.concat(
        F.transform(F.coalesce(F.col("j.calls"), F.array()), lambda e: F.struct(F.lit("call").alias("option_type"), e.alias("q"))),
        F.transform(F.coalesce(F.col("j.puts"), F.array()), lambda e: F.struct(F.lit("put").alias("option_type"), e.alias("q"))))

    def n(c, cast="double"):
        v = F.col(f"e.q.{c}")
        return F.when(v.isNull(), F.lit(0).cast(cast)).otherwise(v.try_cast("double").cast(cast))

    out = pl.entries(chain, sides).where(F.col("e.q.strike").isNotNull())
    return out.select(
        F.col("j.symbol").alias("symbol"), F.col("e.option_type").alias("option_type"),
        F.col("j.expiration").try_cast("date").alias("expiration"), pl.num(F.col("e.q.strike")).alias("strike"),
        n("lastPrice").alias("last_price"), n("impliedVolatility").alias("implied_vol"),
        n("openInterest", "bigint").alias("open_interest"), n("volume", "bigint").alias("volume"),
        "fetched_at", "seq", "pos").where(F.col("strike").isNotNull())


def option_chain_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Merge saved option chains into the stored quotes; the latest delivery replaces the whole row.

    New deliveries are added to the stored table; the rows returned are the
    merged view of it.
    """
    key = ["symbol", "option_type", "expiration", "strike"]
    cols = key + ["last_price", "implied_vol", "open_interest", "volume", "fetched_at"]
    new = add_to_table(option_rows(payloads(spark, base)), base, "option_quotes", "option_chains", ["seq"])
    new = new.select(*cols, F.lit(1).alias("_src"), "seq", "pos")
    stored = read_table(spark, base, "option_quotes").select(*cols, F.lit(0).alias("_src"), "seq", F.lit(0).alias("pos"))
    return merge_keep_last(stored, new, key, ["_src", "seq", "pos"]).select(*cols)


# -- posts ----------------------------------------------------------------------

def social_post_rows(p: DataFrame) -> DataFrame:
    """Microblog posts of saved social responses: counts default to 0, text to '', media to []."""
    s = pl.parse(pl.of_source(p, "social"), SOCIAL_POST)

    def cnt(c):
        return F.coalesce(F.col(f"j.{c}").try_cast("bigint"), F.lit(0).cast("bigint"))

    return s.select(
        F.lit("microblog").alias("source"), F.col("j.id").alias("id"), F.col("j.user.username").alias("username"),
        F.lit(None).cast("string").alias("channel"), iso_time(F.col("j.created_at")).alias("created_at"), "fetched_at", "seq",
        F.coalesce(F.col("j.text"), F.lit("")).alias("text"), cnt("favorite_count").alias("likes"),
        cnt("retweet_count").alias("reposts"), cnt("reply_count").alias("replies"),
        F.coalesce(F.col("j.media"), F.array().cast("array<string>")).alias("media"),
        F.lit(None).cast("string").alias("conversation_id"))


def social_post_ingest(spark: SparkSession, base: str, model_factory=lexicon_model) -> DataFrame:
    """Normalise saved social posts, classify their sentiment, add the vibe, store posts not yet held.

    Posts without an id are left out; the first arrival of each id wins and
    stored posts always win.  The rows appended are returned.
    """
    rows = social_post_rows(payloads(spark, base)).where(F.col("id").isNotNull())
    stored = read_table(spark, base, "posts", ["source", "id"])
    new = merge_keep_first(stored, rows, ["source", "id"], "seq")
    scored = new.withColumn("_s", classify(F.col("text"), model_factory)).select(
        "*", F.col("_s.label").alias("sentiment_label"), F.col("_s.score").alias("sentiment_score")).drop("_s")
    v = vibe_score(F.col("sentiment_label"), F.col("sentiment_score"), F.col("likes"), F.col("reposts"), F.col("replies"))
    out = scored.withColumn("vibe_score", v).withColumn(
        "vibe_label", vibe_label(F.col("vibe_score"), F.col("likes"), F.col("reposts"), F.col("replies"))).withColumn(
        "approved", F.lit(False))
    return add_to_table(out, base, "posts", "social_posts", ["source", "id"])


def ticker_message_rows(p: DataFrame) -> DataFrame:
    """Ticker-chat messages as post rows; messages under 5 characters after trimming dropped."""
    t = pl.entries(pl.parse(pl.of_source(p, "ticker_chat"), TICKER_CHAT), F.col("j.messages"))
    out = t.select(
        F.lit("ticker_chat").alias("source"), F.col("e.id").alias("id"), F.col("j.symbol.symbol").alias("channel"),
        F.col("e.user.username").alias("username"), iso_time(F.col("e.created_at")).alias("created_at"),
        strip_ws(F.col("e.body")).alias("text"),
        F.coalesce(F.col("e.likes.total").try_cast("bigint"), F.lit(0).cast("bigint")).alias("likes"),
        F.coalesce(F.col("e.conversation.id"), F.lit("0")).alias("conversation_id"), "seq", "pos")
    return out.where(F.length("text") >= 5)


def ticker_message_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ticker-chat messages, first arrival of each id; ids not yet in ``posts`` are appended."""
    cand = keep_one(ticker_message_rows(payloads(spark, base)).where(F.col("id").isNotNull()), ["id"], ["seq", "pos"], "min")
    cols = ["source", "id", "channel", "username", "created_at", "text", "likes", "conversation_id"]
    cand = cand.select(*cols)
    stored = read_table(spark, base, "posts", ["source", "id"]).where(F.col("source") == "ticker_chat").select("id")
    add_to_table(cand.join(stored, "id", "left_anti"), base, "posts", "ticker_messages", ["id"])
    return cand


def news_rows(p: DataFrame) -> DataFrame:
    """Articles of saved news-search responses with a URL."""
    n = pl.entries(pl.parse(pl.of_source(p, "newswire"), NEWSWIRE), F.col("j.articles")).where(F.col("e.url").isNotNull())
    return n.select(
        F.col("e.url").alias("url"), iso_time(F.col("e.publishedAt")).alias("ts"), F.col("e.title").alias("title"),
        F.concat(F.coalesce(F.col("e.title"), F.lit("")), F.lit(" "), F.coalesce(F.col("e.description"), F.lit(""))).alias("text"),
        "seq", "pos")


def news_ingest(spark: SparkSession, base: str) -> DataFrame:
    """One article row per URL (first arrival); URLs not yet stored are appended to the article table."""
    cand = keep_one(news_rows(payloads(spark, base)), ["url"], ["seq", "pos"], "min").select("url", "ts", "title", "text")
    stored = read_table(spark, base, "news", ["url"])
    add_to_table(cand.join(stored, "url", "left_anti"), base, "news", "newswire", ["url"])
    return cand


# -- indicators -----------------------------------------------------------------

def indicator_rows(p: DataFrame) -> DataFrame:
    """Date/value records as indicator observations; absent value 0, unparseable NULL, undated dropped."""
    m = pl.entries(pl.parse(pl.of_source(p, "macro_records"), MACRO_RECORDS), F.col("j.data"))
    out = m.select(
        F.col("j.name").alias("series"), F.lit("global").alias("entity"), F.to_timestamp(F.try_to_date(F.col("e.date"))).alias("ts"),
        F.lit("macro_records").alias("source"),
        F.when(F.col("e.value").isNull(), F.lit(0.0)).otherwise(pl.num(F.col("e.value"))).alias("value"),
        F.col("j.unit").alias("unit"), F.col("j.interval").alias("frequency"), "seq", "pos")
    return out.where(F.col("ts").isNotNull())


def indicator_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Observation rows whose key is not stored yet (stored rows win), appended to ``indicators``."""
    key = ["series", "entity", "ts", "source"]
    cand = keep_one(indicator_rows(payloads(spark, base)), key, ["seq", "pos"], "min")
    stored = read_table(spark, base, "indicators", key)
    new = cand.join(stored, key, "left_anti").select(*key, "value", "unit", "frequency")
    return add_to_table(new, base, "indicators", "macro_records", key)


# -- bars -------------------------------------------------------------------------

def bar_rows(p: DataFrame) -> DataFrame:
    """Price bars of the four bar-response shapes, with payload ``seq`` and entry position."""
    cols = ["symbol", "ts", "source", "open", "high", "low", "close", "volume", "seq", "pos"]
    col = pl.parse(pl.of_source(p, "bars_columnar"), BARS_COLUMNAR).where(F.col("j.s") == "ok")
    col = pl.entries(col, F.arrays_zip(F.col("j.t").alias("t"), F.col("j.o").alias("o"), F.col("j.h").alias("h"),
                                       F.col("j.l").alias("l"), F.col("j.c").alias("c"), F.col("j.v").alias("v")))
    col = col.select(F.col("entity").alias("symbol"), epoch_seconds(F.col("e.t")).alias("ts"), "source",
                     *[pl.num(F.col(f"e.{k}")).alias(n) for k, n in
                       [("o", "open"), ("h", "high"), ("l", "low"), ("c", "close"), ("v", "volume")]], "seq", "pos")
    rec = pl.entries(pl.parse(pl.of_source(p, "bars_records"), BARS_RECORDS), F.col("j.results"))
    rec = rec.select(F.col("entity").alias("symbol"), epoch_millis(F.col("e.t")).alias("ts"), "source",
                     *[pl.num(F.col(f"e.{k}")).alias(n) for k, n in
                       [("o", "open"), ("h", "high"), ("l", "low"), ("c", "close"), ("v", "volume")]], "seq", "pos")
    coin = pl.entries(pl.parse(pl.of_source(p, "coin_series"), COIN_SERIES), F.col("j.prices"))
    vol = F.get(F.col("j.total_volumes"), F.col("pos"))
    coin = coin.select(F.col("entity").alias("symbol"), epoch_millis(F.get(F.col("e"), 0)).alias("ts"), "source",
                       F.lit(None).cast("double").alias("open"), F.lit(None).cast("double").alias("high"),
                       F.lit(None).cast("double").alias("low"), pl.num(F.get(F.col("e"), 1)).alias("close"),
                       F.when(vol.isNull(), F.lit(0.0)).otherwise(pl.num(F.get(vol, 1))).alias("volume"), "seq", "pos")
    csv = pl.unique_payloads(p.where(F.col("source") == "bars_csv"))
    lines = csv.select("*", F.posexplode(F.split("body", r"\r?\n")).alias("pos", "line")).where(F.col("pos") > 0)
    fields = F.split("line", ",")
    csv = lines.where(F.size(fields) >= 5).select(
        F.col("entity").alias("symbol"), F.to_timestamp(F.try_to_date(F.trim(F.get(fields, 0)))).alias("ts"), "source",
        F.lit(None).cast("double").alias("open"), F.lit(None).cast("double").alias("high"),
        F.lit(None).cast("double").alias("low"), pl.num(F.trim(F.get(fields, 4))).alias("close"),
        F.lit(None).cast("double").alias("volume"), "seq", "pos")
    return (col.select(*cols).unionByName(rec.select(*cols)).unionByName(coin.select(*cols)).unionByName(csv.select(*cols))
            .where(F.col("ts").isNotNull()))


def bar_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Bars from four response shapes; per (symbol, ts, source) the latest delivery replaces the row."""
    rows = bar_rows(payloads(spark, base))
    best = keep_one(rows, ["symbol", "ts", "source"], ["seq", "pos"], "max")
    stored = add_to_table(best, base, "bars", "bar_responses", ["symbol", "ts", "source", "seq"])
    return stored.select("symbol", "ts", "source", "open", "high", "low", "close", "volume")


def coin_turnover(spark: SparkSession, base: str) -> DataFrame:
    """Daily turnover (volume over market cap) of each coin from saved coin-series responses."""
    coin = pl.entries(pl.parse(pl.of_source(payloads(spark, base), "coin_series"), COIN_SERIES), F.col("j.prices"))
    out = coin.select(
        F.col("entity").alias("symbol"), epoch_millis(F.get(F.col("e"), 0)).alias("ts"),
        pl.num(F.get(F.get(F.col("j.total_volumes"), F.col("pos")), 1)).alias("volume"),
        pl.num(F.get(F.get(F.col("j.market_caps"), F.col("pos")), 1)).alias("market_cap"), "seq", "pos")
    out = keep_one(out.where(F.col("ts").isNotNull()), ["symbol", "ts"], ["seq", "pos"], "max")
    return out.select("symbol", "ts", "volume", "market_cap",
                      (F.col("volume") / F.when(F.col("market_cap") != 0, F.col("market_cap"))).alias("turnover"))


# -- wallet flows -----------------------------------------------------------------

def wallet_flow_rows(p: DataFrame) -> DataFrame:
    """Inflow rows of the five wallet-feed shapes; entries lacking wallet or amount dropped."""
    cols = ["ts", "wallet", "token", "inflow", "outflow", "source", "seq"]

    def finish(df, ts, wallet, token, amount):
        return df.where(wallet.isNotNull() & amount.isNotNull()).select(
            ts.alias("ts"), wallet.alias("wallet"), token.alias("token"), pl.num(amount).alias("inflow"),
            F.lit(0.0).alias("outflow"), "source", "seq")

    h = pl.entries(pl.parse(pl.of_source(p, "wallet_holders"), WALLET_HOLDERS), F.col("j.result.value"))
    h = finish(h, F.col("fetched_at"), F.col("e.address"), F.col("entity"), F.col("e.uiAmount"))
    hi = pl.entries(pl.parse(pl.of_source(p, "wallet_history"), WALLET_HISTORY), F.col("j"))
    hi = finish(hi, event_time(F.col("e.timestamp")), F.col("entity"), F.col("e.token"), F.col("e.amount"))
    t = pl.entries(pl.parse(pl.of_source(p, "wallet_transfers"), WALLET_TRANSFERS), F.col("j.data.solana.transfers"))
    t = finish(t, event_time(F.col("e.block.timestamp.iso8601")), F.col("e.receiverAddress"), F.col("entity"), F.col("e.amount"))
    s = pl.entries(pl.parse(pl.of_source(p, "wallet_scanner"), WALLET_SCANNER), F.col("j.transactions"))
    s = finish(s, event_time(F.col("e.timestamp")), F.col("e.wallet"), F.col("e.token"), F.col("e.amount"))
    e = pl.entries(pl.parse(pl.of_source(p, "wallet_events"), WALLET_EVENTS), F.col("j.events"))
    e = finish(e, event_time(F.col("e.timestamp")), F.col("e.wallet"), F.col("e.token"), F.col("e.amount"))
    return h.select(*cols).unionByName(hi.select(*cols)).unionByName(t.select(*cols)).unionByName(
        s.select(*cols)).unionByName(e.select(*cols))


def wallet_flow_ingest(spark: SparkSession, base: str) -> DataFrame:
    """One append-only log of wallet inflows from five feed shapes (nothing deduplicated)."""
    return add_to_table(wallet_flow_rows(payloads(spark, base)), base, "wallet_flows", "wallet_feeds", ["seq"])


def raw_result_landing(spark: SparkSession, base: str) -> DataFrame:
    """Every row of saved dashboard results as JSON text, with its query id and batch time."""
    d = pl.parse(pl.of_source(payloads(spark, base), "gas_daily"), "struct<rows: array<string>>")
    out = d.select(F.col("entity").alias("query_id"), F.explode("j.rows").alias("data"),
                   F.col("fetched_at").alias("ingested_at"), "seq")
    return add_to_table(out, base, "raw_results", "saved_results", ["seq"])


# -- free-form shapes -------------------------------------------------------------

def unpivot_fundamentals(wide: DataFrame, metrics: list[str], symbol: str = "symbol", ts: str = "ts",
                         source: str = "source") -> DataFrame:
    """Wide company statements to long indicator rows named ``{symbol}_{metric}`` (NULL metrics dropped)."""
    long = wide.unpivot([symbol, ts, source], metrics, "metric", "value")
    return long.where(F.col("value").isNotNull()).select(
        F.concat_ws("_", F.col(symbol), F.col("metric")).alias("series"), F.lit("global").alias("entity"),
        F.col(ts).alias("ts"), F.col(source).alias("source"), F.col("value").cast("double").alias("value"))


def fundamentals_unpivot(spark: SparkSession, base: str) -> DataFrame:
    """Per-coin daily statements (price, market cap, traded volume) as ``{symbol}_{metric}`` indicator rows.

    The statements are built from saved coin-series responses: one wide row
    per coin and day, the latest delivery winning, then unpivoted.
    """
    coin = pl.entries(pl.parse(pl.of_source(payloads(spark, base), "coin_series"), COIN_SERIES), F.col("j.prices"))
    wide = coin.select(
        F.col("entity").alias("symbol"), epoch_millis(F.get(F.col("e"), 0)).alias("ts"), F.col("source"),
        pl.num(F.get(F.col("e"), 1)).alias("price"),
        pl.num(F.get(F.get(F.col("j.market_caps"), F.col("pos")), 1)).alias("market_cap"),
        pl.num(F.get(F.get(F.col("j.total_volumes"), F.col("pos")), 1)).alias("total_volume"), "seq", "pos")
    wide = keep_one(wide.where(F.col("ts").isNotNull()), ["symbol", "ts"], ["seq", "pos"], "max")
    return unpivot_fundamentals(wide, ["price", "market_cap", "total_volume"])


def numeric_fields(spark: SparkSession, base: str) -> DataFrame:
    """Each top-level numeric field of a response object as an ``{entity}_{key}`` indicator row.

    Numbers and booleans (as 0 or 1) count; numeric text does not.  Values
    are parsed as variants, so any open object works without a schema.  Of a
    repeated key the last value counts; a body with a repeated key inside a
    nested object is skipped.
    """
    p = pl.unique_payloads(payloads(spark, base)).where(F.json_object_keys("body").isNotNull())
    entries = p.select("entity", "source", "fetched_at", "seq", F.posexplode(F.from_json("body", "map<string, variant>")).alias("pos", "key", "value"))
    fields = entries.select("*", F.schema_of_variant("value").alias("kind"), F.try_variant_get("value", "$", "double").alias("number"),
                            F.try_variant_get("value", "$", "boolean").cast("double").alias("truth")).drop("value")
    fields = keep_one(fields, ["seq", "key"], "pos", "max")
    numeric = fields.where(F.col("kind").isin("BIGINT", "DOUBLE", "FLOAT", "BOOLEAN") | F.col("kind").startswith("DECIMAL"))
    value = F.when(F.col("kind") == "BOOLEAN", F.col("truth")).otherwise(F.col("number"))
    return numeric.select(F.concat_ws("_", "entity", "key").alias("series"), F.lit("global").alias("entity"),
                          F.col("fetched_at").alias("ts"), "source", value.alias("value"), "seq")


def valuation_columns(bars_df: DataFrame, change_pct: str | None = None, split_factor: str | None = None,
                      shares: str | None = None, vendor_adjusted: str | None = None) -> DataFrame:
    """Adjusted close and market capitalisation, from whichever of the named columns a row has.

    Adjusted close is the vendor's own value, else ``close * (1 + change% /
    100)``, else ``close * split factor``, else the close.  Market cap is
    ``close * shares`` (shares 1 when absent).
    """
    close = F.col("close")
    ways = [F.col(vendor_adjusted)] if vendor_adjusted else []
    ways += [close * (1 + F.col(change_pct) / 100)] if change_pct else []
    ways += [close * F.col(split_factor)] if split_factor else []
    cap = close * (F.coalesce(F.col(shares), F.lit(1.0)) if shares else F.lit(1.0))
    return bars_df.withColumn("adjusted_close", F.coalesce(*ways, close)).withColumn("market_cap", cap)


def valuation_columns_job(spark: SparkSession, base: str) -> DataFrame:
    """Prepared bars with adjusted close and market capitalisation.

    Daily stock bars take change, split factor and shares from their latest
    ``bar_adjustments`` row.  For crypto pairs the coin's circulating supply
    (market cap over price, from the latest saved coin-series response of the
    coin) serves as the share count.
    """
    from .market import bars

    coin = pl.entries(pl.parse(pl.of_source(payloads(spark, base), "coin_series"), COIN_SERIES), F.col("j.prices"))
    supply = coin.select(
        F.upper(F.col("entity")).alias("coin"), "seq", "pos",
        F.try_divide(pl.num(F.get(F.get(F.col("j.market_caps"), F.col("pos")), 1)), pl.num(F.get(F.col("e"), 1))).alias("supply"))
    supply = keep_one(supply.where(F.col("supply").isNotNull()), ["coin"], ["seq", "pos"], "max").select(
        F.concat(F.col("coin"), F.lit("-USD")).alias("symbol"), "supply")
    adjustments = read_table(spark, base, "bar_adjustments")
    fields = ["change_percent", "split_factor", "shares_outstanding"]
    adjustments = keep_one(adjustments, ["symbol", "source", "ts"], ["fetched_at", *fields], "max").select(
        "symbol", "source", "ts", *fields, F.lit("1d").alias("resolution"))
    b = bars(spark, base, "close").join(adjustments, ["symbol", "source", "ts", "resolution"], "left").join(supply, "symbol", "left")
    b = b.withColumn("shares", F.coalesce(F.col("shares_outstanding").cast("double"), "supply"))
    out = valuation_columns(b, change_pct="change_percent", split_factor="split_factor", shares="shares")
    return out.select("symbol", "resolution", "source", "ts", "close", "adjusted_close", "market_cap")


def csv_corpus_ingest(spark: SparkSession, base: str, paths: list[str] | None = None) -> DataFrame:
    """Read CSV post files with every column as text, skipping bad lines and missing files, then clean them.

    ``paths`` name the CSV files (globs allowed); those that match nothing are
    skipped.  Each path is read by its own header, so column orders may differ
    between paths, though not among the files of one glob.
    Without paths, the corpus is the ``posts`` table exported as one CSV set
    per source under the shared folder, read back the same way.  Cleaning
    drops NULL text, keeps one row per id (lowest seq), trims, and keeps
    texts of at least 6 characters.
    """
    from ..functions.text import strip_ws
    from ..sources.tables import path_matches

    if paths is None:
        folder = run_folder(spark, "csv_corpus")
        posts = read_table(spark, base, "posts", ["source", "id", "seq", "text", "username"])
        posts.write.partitionBy("source").option("header", True).option("escape", '"').option("multiLine", True).csv(folder)
        paths = [f"{folder}/source=*/*.csv"]
    existing = [p for p in paths if path_matches(spark, p)]
    if not existing:
        return spark.createDataFrame([], "id string, seq string, text string")
    reader = (spark.read.option("header", True).option("mode", "DROPMALFORMED").option("multiLine", True)
              .option("escape", '"').option("ignoreMissingFiles", True))
    raw = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), [reader.csv(p) for p in existing])
    raw = raw.where(F.col("text").isNotNull())
    one = keep_one(raw, ["id"], F.col("seq").try_cast("bigint"), "min").select(*raw.columns)
    return one.withColumn("text", strip_ws(F.col("text"))).where(F.length("text") >= 6)


def wallet_flow_report(spark: SparkSession, base: str, capital: float = 1000.0) -> DataFrame:
    """Flow log, per-wallet totals, a daily net-flow price proxy, a baseline trade summary and an export.

    Side outputs under the shared folder: the appended flow log, the replaced
    ``wallet_analysis`` table (per-wallet totals), the trade summary and the
    flow log as JSON lines.  Returns the daily series (day, net, close).
    """
    from pyspark.sql import Window

    log = wallet_flow_ingest(spark, base)
    root = run_folder(spark, "wallet_flow_report")
    log.groupBy("wallet").agg(F.sum("inflow").alias("total_inflow"), F.sum("outflow").alias("total_outflow")).withColumn(
        "net_flow", F.col("total_inflow") - F.col("total_outflow")).write.mode("overwrite").parquet(f"{root}/wallet_analysis")
    daily = log.where(F.col("ts").isNotNull()).groupBy(F.to_date("ts").alias("day")).agg(
        F.sum(F.col("inflow") - F.col("outflow")).alias("net"))
    # One row per calendar day: a few hundred rows a year, so one ordered partition is small.
    daily = daily.withColumn("close", F.sum("net").over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    daily.write.mode("overwrite").parquet(f"{root}/daily")
    daily = spark.read.parquet(f"{root}/daily")
    buys = daily.where(F.col("close") > 0)
    buys.agg(F.count(F.lit(1)).alias("trades"), F.coalesce(F.sum(F.col("close") - F.col("close")), F.lit(0.0)).alias("profit")) \
        .withColumn("final_capital", F.lit(float(capital)) + F.col("profit")).write.mode("overwrite").parquet(f"{root}/trade_summary")
    log.write.option("ignoreNullFields", False).json(f"{root}/export")
    return daily.select("day", "net", "close")


# -- Reference SQL (DuckDB; tables as views under their names) ---------------------

UNIQUE_PAYLOADS_SQL = """
WITH unique_payloads AS (
  SELECT source, entity, fetched_at, seq, body
  FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY fetched_at, source, entity) AS rn FROM payloads)
  WHERE rn = 1)
"""
"""One row per delivery ``seq``."""

PAYLOAD_REJECTS_SQL = UNIQUE_PAYLOADS_SQL + """
SELECT source, entity, fetched_at, seq FROM unique_payloads
WHERE source <> 'bars_csv' AND (body IS NULL OR NOT coalesce(json_valid(body), false) OR trim(body) = '')"""

COIN_TURNOVER_SQL = UNIQUE_PAYLOADS_SQL + """,
coin AS (SELECT entity, seq, body, unnest(range(CAST(json_array_length(body, '$.prices') AS BIGINT))) AS pos
         FROM unique_payloads WHERE source = 'coin_series' AND json_valid(body) AND trim(body) <> ''),
rows AS (
  SELECT entity AS symbol, seq, pos,
         make_timestamp(CAST(TRY_CAST(json_extract(body, '$.prices[' || pos || '][0]') AS DOUBLE) AS BIGINT) * 1000) AS ts,
         TRY_CAST(json_extract(body, '$.total_volumes[' || pos || '][1]') AS DOUBLE) AS volume,
         TRY_CAST(json_extract(body, '$.market_caps[' || pos || '][1]') AS DOUBLE) AS market_cap
  FROM coin),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY seq DESC, pos DESC) AS rn FROM rows
                 WHERE ts IS NOT NULL) WHERE rn = 1)
SELECT symbol, ts, volume, market_cap, volume / nullif(market_cap, 0) AS turnover FROM latest"""

NEWS_INGEST_SQL = UNIQUE_PAYLOADS_SQL + """,
wire AS (SELECT seq, body, unnest(range(CAST(json_array_length(body, '$.articles') AS BIGINT))) AS pos
         FROM unique_payloads WHERE source = 'newswire' AND json_valid(body) AND trim(body) <> ''),
articles AS (
  SELECT seq, pos, json_extract_string(body, '$.articles[' || pos || '].url') AS url,
         json_extract_string(body, '$.articles[' || pos || '].title') AS title,
         json_extract_string(body, '$.articles[' || pos || '].description') AS description,
         json_extract_string(body, '$.articles[' || pos || '].publishedAt') AS published
  FROM wire)
SELECT url, CAST(TRY_CAST(published AS TIMESTAMPTZ) AS TIMESTAMP) AS ts, title,
       coalesce(title, '') || ' ' || coalesce(description, '') AS text
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq, pos) AS rn FROM articles WHERE url IS NOT NULL)
WHERE rn = 1"""

_EVENT_TIME = ("CASE WHEN regexp_matches(trim({t}), '^[0-9]{{4}}$') THEN make_timestamp(CAST(trim({t}) AS BIGINT), 12, 31, 0, 0, 0) "
               "ELSE CAST(TRY_CAST({t} AS TIMESTAMPTZ) AS TIMESTAMP) END")


def _feed_sql(source: str, array_path: str, ts: str, wallet: str, token: str, amount: str) -> str:
    """One wallet-feed shape: entries of the array at ``array_path`` (JSON path expressions use ``pos``)."""
    return f"""
  SELECT {ts} AS ts, {wallet} AS wallet, {token} AS token, TRY_CAST({amount} AS DOUBLE) AS inflow, 0.0 AS outflow,
         source, seq, {amount} AS _amount
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(body, '{array_path}'), 0) AS BIGINT))) AS pos
        FROM valid WHERE source = '{source}')"""


def _entry(path: str, field: str) -> str:
    return f"json_extract_string(body, '{path}[' || pos || '].{field}')"


WALLET_FLOW_INGEST_SQL = UNIQUE_PAYLOADS_SQL + """,
valid AS (SELECT * FROM unique_payloads WHERE json_valid(body) AND trim(body) <> ''),
flows AS (""" + " UNION ALL ".join([
    _feed_sql("wallet_holders", "$.result.value", "fetched_at", _entry("$.result.value", "address"), "entity",
              _entry("$.result.value", "uiAmount")),
    _feed_sql("wallet_history", "$", _EVENT_TIME.format(t=_entry("$", "timestamp")), "entity", _entry("$", "token"),
              _entry("$", "amount")),
    _feed_sql("wallet_transfers", "$.data.solana.transfers",
              _EVENT_TIME.format(t=_entry("$.data.solana.transfers", "block.timestamp.iso8601")),
              _entry("$.data.solana.transfers", "receiverAddress"), "entity", _entry("$.data.solana.transfers", "amount")),
    _feed_sql("wallet_scanner", "$.transactions", _EVENT_TIME.format(t=_entry("$.transactions", "timestamp")),
              _entry("$.transactions", "wallet"), _entry("$.transactions", "token"), _entry("$.transactions", "amount")),
    _feed_sql("wallet_events", "$.events", _EVENT_TIME.format(t=_entry("$.events", "timestamp")),
              _entry("$.events", "wallet"), _entry("$.events", "token"), _entry("$.events", "amount")),
]) + """)
SELECT ts, wallet, token, inflow, outflow, source, seq FROM flows WHERE wallet IS NOT NULL AND _amount IS NOT NULL"""

GAS_PRICE_INGEST_SQL = UNIQUE_PAYLOADS_SQL + """,
valid AS (SELECT * FROM unique_payloads WHERE json_valid(body) AND trim(body) <> ''),
hist AS (
  SELECT seq, pos, json_extract_string(body, '$.result[' || pos || '].unixTimeStamp') AS u,
         json_extract_string(body, '$.result[' || pos || '].gasPrice') AS g
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(body, '$.result'), 0) AS BIGINT))) AS pos
        FROM valid WHERE source = 'gas_history')),
daily AS (
  SELECT seq, pos, fetched_at, json_extract_string(body, '$.rows[' || pos || '].day') AS d,
         json_extract_string(body, '$.rows[' || pos || '].avg_gas_gwei') AS a
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(body, '$.rows'), 0) AS BIGINT))) AS pos
        FROM valid WHERE source = 'gas_daily')),
snap AS (
  SELECT seq, fetched_at,
         json_extract_string(body, '$.result.FastGasPrice') AS f, json_extract_string(body, '$.result.ProposeGasPrice') AS p,
         json_extract_string(body, '$.result.SafeGasPrice') AS s, json_extract_string(body, '$.result.LastBlock') AS b
  FROM valid WHERE source = 'gas_snapshot'),
rows AS (
  SELECT make_timestamp(CAST(TRY_CAST(u AS DOUBLE) * 1000000 AS BIGINT)) AS ts, CAST(NULL AS DOUBLE) AS fast_gas,
         TRY_CAST(g AS DOUBLE) AS average_gas, CAST(NULL AS DOUBLE) AS slow_gas, CAST(NULL AS BIGINT) AS last_block,
         'history' AS source, 0 AS r, seq, pos
  FROM hist WHERE TRY_CAST(u AS DOUBLE) IS NOT NULL AND TRY_CAST(g AS DOUBLE) IS NOT NULL
  UNION ALL
  SELECT fetched_at, CASE WHEN f IS NULL THEN 0.0 ELSE TRY_CAST(f AS DOUBLE) END,
         CASE WHEN p IS NULL THEN 0.0 ELSE TRY_CAST(p AS DOUBLE) END, CASE WHEN s IS NULL THEN 0.0 ELSE TRY_CAST(s AS DOUBLE) END,
         CASE WHEN b IS NULL THEN 0 ELSE CAST(TRY_CAST(b AS DOUBLE) AS BIGINT) END, 'snapshot', 1, seq, 0
  FROM snap
  UNION ALL
  SELECT CASE WHEN d IS NULL THEN fetched_at ELSE CAST(TRY_CAST(d AS TIMESTAMPTZ) AS TIMESTAMP) END, CAST(NULL AS DOUBLE),
         CASE WHEN a IS NULL THEN 0.0 ELSE TRY_CAST(a AS DOUBLE) END, CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT), 'daily', 2,
         seq, pos
  FROM daily)
SELECT ts, fast_gas, average_gas, slow_gas, last_block, source
FROM (SELECT *, row_number() OVER (PARTITION BY ts ORDER BY r, seq, pos) AS rn FROM rows WHERE ts IS NOT NULL)
WHERE rn = 1"""
