"""Per-post projections of the feed: text, measures, tokens, hashtags, buckets.

Every function takes the feed (a batch or streaming DataFrame with the
``feed_posts`` columns) and returns one row per post row or per token.
Repeated deliveries stay repeated: these are per-row views.

Arrays are exploded with the ``_outer`` generators and a null filter: for a
plain explode Spark infers ``size(array) > 0`` and pushes it below the
projection, evaluating the whole tokenisation a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.functions.time import BATCH_S, LENGTH_S, SECOND_US, SLIDE_S, bucket_us, to_ts


def posts(feed: DataFrame) -> DataFrame:
    """Feed rows that carry text (withheld posts have a null text)."""
    return feed.where(F.col("text").isNotNull())


def measured(feed: DataFrame) -> DataFrame:
    """Posts with tokens, UTF-16 length, word count and tag keys, derived once."""
    return (posts(feed)
            .withColumn("toks", tx.tokens("text"))
            .withColumn("n_chars", tx.n_chars("text"))
            .withColumn("n_words", tx.n_words("toks"))
            .withColumn("tags", tx.tag_keys("toks")))


def post_text(feed: DataFrame) -> DataFrame:
    return posts(feed).select("post_id", "arrived_at", "text")


def char_count(feed: DataFrame) -> DataFrame:
    return posts(feed).select("post_id", "arrived_at", tx.n_chars("text").alias("n_chars"))


def word_count(feed: DataFrame) -> DataFrame:
    return posts(feed).select("post_id", "arrived_at",
                              tx.n_words(tx.tokens("text")).alias("n_words"))


def word_tokens(feed: DataFrame) -> DataFrame:
    """One row per token occurrence with its 0-based position."""
    return (posts(feed).select("post_id", "arrived_at",
                               F.posexplode_outer(tx.tokens("text")).alias("pos", "token"))
            .where(F.col("pos").isNotNull()))


def hashtag_filter(feed: DataFrame) -> DataFrame:
    """Token occurrences starting with '#'.  The array is filtered before the
    explode so rows that are not hashtags are never materialised."""
    toks = tx.tokens("text")
    indexed = F.filter(
        F.transform(toks, lambda t, i: F.struct(i.alias("pos"), t.alias("token"))),
        lambda s: s["token"].startswith("#"))
    return (posts(feed)
            .select("post_id", "arrived_at", F.inline_outer(indexed))
            .where(F.col("pos").isNotNull()))


def hashtag_keys(feed: DataFrame) -> DataFrame:
    """Tag key (token without its '#') of each hashtag occurrence."""
    return (hashtag_filter(feed)
            .select("post_id", "arrived_at", "pos",
                    F.substring("token", 2, 1 << 30).alias("tag")))


def tumbling_batches(feed: DataFrame, width_s: int = BATCH_S) -> DataFrame:
    """Each post with the epoch-aligned arrival batch that holds it."""
    start = bucket_us("arrived_at", width_s)
    return (posts(feed)
            .select("post_id", "arrived_at",
                    to_ts(start).alias("batch_start"),
                    to_ts(start + width_s * SECOND_US).alias("batch_end")))


def sliding_windows(feed: DataFrame, length_s: int = LENGTH_S,
                    slide_s: int = SLIDE_S) -> DataFrame:
    """Each post once per sliding window that contains its arrival."""
    w = F.window("arrived_at", f"{length_s} seconds", f"{slide_s} seconds")
    return (posts(feed)
            .select("post_id", "arrived_at", w.alias("w"))
            .select("post_id", "arrived_at",
                    F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end")))
