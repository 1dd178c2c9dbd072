"""Social-post jobs over ``posts`` and ``reviews``: scoring, search, moderation, archive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions import text as tx
from ..operators.bars import keep_one
from ..operators.merge import update_by_key
from ..operators.sentiment import classify, lexicon_model
from ..session import run_folder
from ..sources.tables import read_table, write_version

POST_KEY = ["source", "id"]


def prepare_posts(posts: DataFrame) -> DataFrame:
    """Posts with an id, the first arrival (lowest ``seq``) of each (source, id)."""
    return keep_one(posts.where(F.col("id").isNotNull()), POST_KEY, "seq", "min").select(*posts.columns)


def posts(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Prepared posts, restricted to ``columns`` (plus the key and ``seq``) so the scan reads only those."""
    p = read_table(spark, base, "posts")
    if columns:
        p = p.select(*dict.fromkeys(["source", "id", "seq", *columns]))
    return prepare_posts(p)


def vibe_scores(spark: SparkSession, base: str) -> DataFrame:
    """Vibe score from sentiment and engagement, and its label."""
    p = posts(spark, base, "sentiment_label", "sentiment_score", "likes", "reposts", "replies")
    v = tx.vibe_score(F.col("sentiment_label"), F.col("sentiment_score"), F.col("likes"), F.col("reposts"), F.col("replies"))
    return p.select(*POST_KEY, v.alias("vibe_score"), "likes", "reposts", "replies").select(
        *POST_KEY, "vibe_score", tx.vibe_label(F.col("vibe_score"), F.col("likes"), F.col("reposts"), F.col("replies")).alias("vibe_label"))


def lexicon_sentiment(spark: SparkSession, base: str, positive=("good", "great", "bull"),
                      negative=("bad", "bear", "crash")) -> DataFrame:
    """Positive minus negative lexicon words present in each post."""
    return posts(spark, base, "text").select(*POST_KEY, tx.lexicon_score(F.col("text"), positive, negative).alias("score"))


def ensemble_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Mean of the lexicon score and the signed classifier score, labelled by sign."""
    p = posts(spark, base, "text", "sentiment_label", "sentiment_score")
    s = (tx.lexicon_score(F.col("text")).cast("double") + tx.signed_sentiment(F.col("sentiment_label"), F.col("sentiment_score"))) / 2
    return p.select(*POST_KEY, s.alias("ensemble_score")).withColumn(
        "ensemble_label",
        F.when(F.col("ensemble_score") > 0, "positive").when(F.col("ensemble_score") < 0, "negative").otherwise("neutral"))


def sentiment_scoring(spark: SparkSession, base: str, model_factory=lexicon_model) -> DataFrame:
    """Classify each post's first 512 characters with a supplied model; failures give (NEUTRAL, 0.0)."""
    p = posts(spark, base, "text")
    return p.select(*POST_KEY, classify(F.col("text"), model_factory).alias("_s")).select(
        *POST_KEY, F.col("_s.label").alias("sentiment_label"), F.col("_s.score").alias("sentiment_score"))


def hash_embeddings(spark: SparkSession, base: str, dim: int = 64) -> DataFrame:
    """Each post as an L2-normalised 64-bucket hashed bag of words."""
    return posts(spark, base, "text").select(*POST_KEY, tx.hashed_embedding(F.col("text"), dim).alias("embedding"))


DEFAULT_QUERIES = ("moon pump", "rate cut inflation", "scam rug")


def cosine_search(spark: SparkSession, base: str, queries=DEFAULT_QUERIES, k: int = 5, dim: int = 64) -> DataFrame:
    """Per query text, the ``k`` posts with the highest cosine similarity of hashed embeddings.

    Query vectors are embedded by the same expression and carried as literal
    arrays (their number is the caller's list), so posts are scored in one
    projection with no join; each task keeps only its top ``k`` per query
    before the shuffle.
    """
    qdf = spark.createDataFrame([(q,) for q in queries], "query string")
    qvecs = [(r["query"], list(r["v"])) for r in qdf.select("query", tx.hashed_embedding(F.col("query"), dim).alias("v")).collect()]
    p = posts(spark, base, "text").select(*POST_KEY, tx.hashed_embedding(F.col("text"), dim).alias("e"))
    scored = F.array(*[F.struct(F.lit(q).alias("query"), tx.dot(F.col("e"), F.array(*[F.lit(float(x)) for x in v])).alias("score"))
                       for q, v in qvecs])
    rows = p.select(*POST_KEY, F.explode(scored).alias("s")).select("s.query", *POST_KEY, "s.score")
    # Equal similarities may differ in the last bits; rank on 12 decimals so ties fall to (source, id).
    w = Window.partitionBy("query").orderBy(F.round("score", 12).desc(), "source", "id")
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "query", F.col("rank").cast("int").alias("rank"), *POST_KEY, "score")


def substring_search(spark: SparkSession, base: str, query: str = "moon", k: int = 5) -> DataFrame:
    """The first ``k`` posts in arrival order whose text contains ``query``, ignoring case."""
    p = posts(spark, base, "text").where(F.lower(F.col("text")).contains(query.lower()))
    top = p.orderBy("seq").limit(k)
    # At most k rows remain, so ranking them in one partition is free.
    return top.select(F.row_number().over(Window.orderBy("seq")).cast("int").alias("rank"), *POST_KEY, "seq", "text")


def clean_posts(spark: SparkSession, base: str, min_len: int = 6) -> DataFrame:
    """Drop NULL text, keep one row per id (lowest seq), trim, keep texts of at least ``min_len`` characters."""
    raw = read_table(spark, base, "posts", ["source", "id", "seq", "text"]).where(F.col("text").isNotNull())
    one = keep_one(raw, ["id"], "seq", "min").select("source", "id", "seq", "text")
    trimmed = one.withColumn("text", tx.strip_ws(F.col("text")))
    return trimmed.where(F.length("text") >= min_len)


def _decisions(reviews: DataFrame) -> DataFrame:
    """Reviews split once at the first underscore into verb and post id (no underscore: ignored)."""
    pos = F.instr("decision", "_")
    return reviews.where(pos > 0).select(
        F.expr("substring(decision, 1, instr(decision, '_') - 1)").alias("verb"),
        F.expr("substring(decision, instr(decision, '_') + 1)").alias("post_id"),
        "decided_at")


def review_queue(spark: SparkSession, base: str) -> DataFrame:
    """Posts with text and no moderation decision, with a 200-character preview."""
    p = posts(spark, base, "text", "sentiment_label").where(F.col("text").isNotNull())
    decided = _decisions(read_table(spark, base, "reviews")).select(F.col("post_id").alias("id")).distinct()
    return p.join(decided, "id", "left_anti").select(
        *POST_KEY, F.substring("text", 1, 200).alias("preview"), F.col("sentiment_label").alias("label"))


def latest_decisions(reviews: DataFrame) -> DataFrame:
    """Per post id the latest decision; on equal times a denial wins."""
    d = _decisions(reviews).withColumn("approved", F.col("verb") == "approve")
    return d.groupBy("post_id").agg(F.max_by("approved", F.struct("decided_at", ~F.col("approved"))).alias("approved"))


def apply_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Apply moderation decisions, changing only the approval flag, and write the new posts version.

    The new version holds every stored row, posts without an id and later
    deliveries included.  Returned are the posts that have a decision.
    """
    stored = read_table(spark, base, "posts")
    dec = write_version(latest_decisions(read_table(spark, base, "reviews")).withColumnRenamed("post_id", "id"), "latest_decisions")
    write_version(with_approval(stored, dec), "posts_reviewed")
    return posts(spark, base, "id").select(*POST_KEY).join(dec, "id").select(*POST_KEY, "approved")


def with_approval(posts: DataFrame, decisions: DataFrame) -> DataFrame:
    """All rows of ``posts`` with the approval flag of their id's decision; false where there is none."""
    return update_by_key(posts, decisions, ["id"], ["approved"]).withColumn("approved", F.coalesce("approved", F.lit(False)))


def archive_restore(spark: SparkSession, base: str) -> DataFrame:
    """Archive ``posts`` as compressed JSON and restore it with the declared schema.

    Timestamps are written with microseconds and NULL fields are omitted (an
    empty list stays an empty list), so the restored rows equal the input.
    """
    src = read_table(spark, base, "posts")
    schema: StructType = src.schema
    folder = run_folder(spark, "archive/posts")
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    src.write.option("compression", "gzip").option("timestampFormat", fmt).json(folder)
    return spark.read.schema(schema).option("timestampFormat", fmt).option("mode", "FAILFAST").json(folder)


def term_counts(spark: SparkSession, base: str, ngrams=(1, 2), min_df: int = 2, max_df: float = 0.95,
                stop_words=None) -> DataFrame:
    """Document frequency and total count of each word n-gram, stop words removed first."""
    from ..operators.topics import doc_terms, term_statistics

    docs = posts(spark, base, "text").where(F.col("text").isNotNull())
    terms = doc_terms(docs, "text", ngrams, stop_words)
    return term_statistics(terms, docs.count(), min_df, max_df)


def topic_model(spark: SparkSession, base: str, k: int = 20, seed: int = 42) -> DataFrame:
    """Learn ``k`` topics (20, 30 or 50) from all posts' terms; each post's topic mixture."""
    from ..operators.topics import fit_topics

    docs = posts(spark, base, "text").where(F.col("text").isNotNull())
    return fit_topics(docs, k, seed).select(*POST_KEY, "topic", "topic_distribution")


def topic_tuning(spark: SparkSession, base: str, grid=None, folds: int = 5, seed: int = 42) -> DataFrame:
    """Search topic count, learning decay, batch fraction and offset by perplexity over five folds."""
    from ..operators.topics import tune_topics

    docs = posts(spark, base, "text").where(F.col("text").isNotNull())
    return tune_topics(docs, grid, folds, seed)


PNG_START, PNG_END = "89504E470D0A1A0A0000000D49484452", "0000000049454E44AE426082"
"""Hex of a PNG file's signature with the head of its first chunk, and of its closing chunk."""


def png_sizes(images: DataFrame) -> DataFrame:
    """Width and height of PNG files, from their header; NULL for cut-off, empty or other content."""
    def number(at):
        return F.conv(F.hex(F.substring("content", at, 4)), 16, 10).cast("int")

    whole = (F.hex(F.substring("content", 1, 16)) == PNG_START) & (F.hex(F.substring("content", -12, 12)) == PNG_END)
    return images.select("url", "fetched_at", F.when(whole, number(17)).alias("width"), F.when(whole, number(21)).alias("height"))


def media_annotation(spark: SparkSession, base: str) -> DataFrame:
    """Each image of a post with width, height, status and the post's first 50 characters.

    Files are matched by link, the latest readable fetch of a link winning.
    Status is ``ok``, ``missing`` (no file for the link) or ``unreadable``
    (the content is no whole PNG file).
    """
    p = posts(spark, base, "text", "media").select(
        *POST_KEY, F.substring("text", 1, 50).alias("text_50"), F.posexplode("media").alias("media_pos", "media_url"))
    sizes = png_sizes(read_table(spark, base, "images", ["url", "fetched_at", "content"]))
    readable = F.col("width").isNotNull().alias("_ok")
    files = keep_one(sizes, ["url"], [readable, "fetched_at", "width", "height"], "max")
    out = p.join(files.withColumnRenamed("url", "media_url").withColumn("_found", F.lit(True)), "media_url", "left")
    status = F.when(F.col("_found").isNull(), "missing").when(F.col("width").isNull(), "unreadable").otherwise("ok")
    return out.select(*POST_KEY, "media_pos", "media_url", "width", "height", status.alias("status"), "text_50")


COUNTS = ["likes", "reposts", "replies"]


def refreshed_counts(posts: DataFrame) -> DataFrame:
    """The first arrival of each post with its newest known counts, and whether any of them ``changed``."""
    rest = [c for c in posts.columns if c not in POST_KEY]
    newest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"_new_{c}") for c in COUNTS]
    one = posts.where(F.col("id").isNotNull()).groupBy(*POST_KEY).agg(F.min_by(F.struct(*rest), "seq").alias("_row"), *newest)
    same = reduce(lambda a, b: a & b, [F.col(f"_row.{c}").eqNullSafe(F.col(f"_new_{c}")) for c in COUNTS])
    return one.select(*[F.col(c) if c in POST_KEY else F.col(f"_new_{c}" if c in COUNTS else f"_row.{c}").alias(c)
                        for c in posts.columns], (~same).alias("changed"))


def post_count_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Engagement counts and vibe of every post as of its latest fetch; all else stays as first stored.

    A later NULL never erases a count.  The new version of the posts table
    holds one row per post, and all posts without an id as they are.
    """
    stored = read_table(spark, base, "posts")
    fresh = refreshed_counts(stored)
    no_id = stored.where(F.col("id").isNull()).withColumn("changed", F.lit(False))
    p = write_version(fresh.unionByName(no_id), "posts_refreshed").where(F.col("id").isNotNull())
    v = tx.vibe_score(F.col("sentiment_label"), F.col("sentiment_score"), *[F.col(c) for c in COUNTS])
    return p.withColumn("vibe_score", v).select(
        *POST_KEY, "text", *COUNTS, "vibe_score",
        tx.vibe_label(F.col("vibe_score"), *[F.col(c) for c in COUNTS]).alias("vibe_label"), "changed")


# -- Reference SQL (DuckDB; tables as views under their names) ---------------------

PREPARED_POSTS_SQL = """
WITH prepared AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY source, id ORDER BY seq) AS rn FROM posts WHERE id IS NOT NULL)
  WHERE rn = 1)
"""
"""First arrival of each post with an id."""

VIBE_SCORES_SQL = PREPARED_POSTS_SQL + """,
v AS (
  SELECT source, id, likes, reposts, replies,
         least(greatest((CASE WHEN sentiment_label = 'POSITIVE' THEN coalesce(sentiment_score, 0.0)
                              WHEN sentiment_label = 'NEGATIVE' THEN -coalesce(sentiment_score, 0.0) ELSE 0.0 END
                         + (coalesce(likes, 0) + 2 * coalesce(reposts, 0) + coalesce(replies, 0)) / 1000.0) * 5, 0.0), 10.0)
           AS vibe_score
  FROM prepared)
SELECT source, id, vibe_score,
       CASE WHEN coalesce(likes, 0) < 0 OR coalesce(reposts, 0) < 0 OR coalesce(replies, 0) < 0
              THEN 'Negative/Low Engagement'
            WHEN vibe_score > 7 THEN 'Hype/Positive Impact' WHEN vibe_score > 5 THEN 'Engaging/Neutral'
            WHEN vibe_score > 3 THEN 'Controversial/Mixed' ELSE 'Negative/Low Engagement' END AS vibe_label
FROM v"""

_LEXICON = """(CAST(contains(lower(coalesce(text, '')), 'good') AS INTEGER)
   + CAST(contains(lower(coalesce(text, '')), 'great') AS INTEGER)
   + CAST(contains(lower(coalesce(text, '')), 'bull') AS INTEGER)
   - CAST(contains(lower(coalesce(text, '')), 'bad') AS INTEGER)
   - CAST(contains(lower(coalesce(text, '')), 'bear') AS INTEGER)
   - CAST(contains(lower(coalesce(text, '')), 'crash') AS INTEGER))"""

LEXICON_SENTIMENT_SQL = PREPARED_POSTS_SQL + f"SELECT source, id, CAST({_LEXICON} AS INTEGER) AS score FROM prepared"

ENSEMBLE_SENTIMENT_SQL = PREPARED_POSTS_SQL + f""",
e AS (SELECT source, id,
             ({_LEXICON} + CASE WHEN sentiment_label = 'POSITIVE' THEN coalesce(sentiment_score, 0.0)
                                WHEN sentiment_label = 'NEGATIVE' THEN -coalesce(sentiment_score, 0.0) ELSE 0.0 END) / 2.0
               AS ensemble_score
      FROM prepared)
SELECT source, id, ensemble_score,
       CASE WHEN ensemble_score > 0 THEN 'positive' WHEN ensemble_score < 0 THEN 'negative' ELSE 'neutral' END
         AS ensemble_label
FROM e"""

SUBSTRING_SEARCH_SQL = PREPARED_POSTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY seq) AS INTEGER) AS rank, source, id, seq, text
FROM (SELECT * FROM prepared WHERE contains(lower(text), 'moon') ORDER BY seq LIMIT 5)"""

_DECISIONS = """
decisions AS (
  SELECT substr(decision, 1, strpos(decision, '_') - 1) AS verb, substr(decision, strpos(decision, '_') + 1) AS post_id,
         decided_at
  FROM reviews WHERE strpos(decision, '_') > 0)
"""

REVIEW_QUEUE_SQL = PREPARED_POSTS_SQL + "," + _DECISIONS + """
SELECT source, id, substr(text, 1, 200) AS preview, sentiment_label AS label
FROM prepared WHERE text IS NOT NULL AND id NOT IN (SELECT post_id FROM decisions)"""

APPLY_REVIEWS_SQL = PREPARED_POSTS_SQL + "," + _DECISIONS + """,
latest AS (
  SELECT post_id, arg_max(verb = 'approve', (decided_at, verb <> 'approve')) AS approved FROM decisions GROUP BY post_id)
SELECT p.source, p.id, l.approved FROM prepared p JOIN latest l ON p.id = l.post_id"""

POST_COUNT_REFRESH_SQL = """
WITH fresh AS (
  SELECT source, id, arg_min(struct_pack(t := text, label := sentiment_label, score := sentiment_score, l := likes, rp := reposts, re := replies), seq) AS s,
         arg_max(likes, seq) FILTER (likes IS NOT NULL) AS likes, arg_max(reposts, seq) FILTER (reposts IS NOT NULL) AS reposts,
         arg_max(replies, seq) FILTER (replies IS NOT NULL) AS replies
  FROM posts WHERE id IS NOT NULL GROUP BY ALL),
v AS (
  SELECT *, least(greatest((CASE s.label WHEN 'POSITIVE' THEN coalesce(s.score, 0.0) WHEN 'NEGATIVE' THEN -coalesce(s.score, 0.0)
                            ELSE 0.0 END + (coalesce(likes, 0) + 2 * coalesce(reposts, 0) + coalesce(replies, 0)) / 1000.0) * 5,
                           0.0), 10.0) AS vibe_score
  FROM fresh)
SELECT source, id, s.t AS text, likes, reposts, replies, vibe_score,
       CASE WHEN least(coalesce(likes, 0), coalesce(reposts, 0), coalesce(replies, 0)) < 0 THEN 'Negative/Low Engagement'
            WHEN vibe_score > 7 THEN 'Hype/Positive Impact' WHEN vibe_score > 5 THEN 'Engaging/Neutral'
            WHEN vibe_score > 3 THEN 'Controversial/Mixed' ELSE 'Negative/Low Engagement' END AS vibe_label,
       likes IS DISTINCT FROM s.l OR reposts IS DISTINCT FROM s.rp OR replies IS DISTINCT FROM s.re AS changed
FROM v"""
