"""Whole-feed analytics: hashtags, tokens and authors over all posts.

Rows that would otherwise need a second pass (posts holding a token, not
just its occurrences) come from one generator per post that emits one entry
per occurrence and one per distinct value; a single aggregation then yields
both counts.  Hot keys (a bot account, a trending tag) are handled by
partial aggregation before the shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.operators.feed import measured, posts
from postlens.operators.feed_stats import TOP_K, top_k
from postlens.session import ensure_checkpoint_dir


def _entries(values: Column | str) -> Column:
    """One struct per occurrence (occ=1) and one per distinct value (holds=1)."""
    v = F.col(values) if isinstance(values, str) else values
    return F.concat(
        F.transform(v, lambda t: F.struct(t.alias("value"), F.lit(1).alias("occ"),
                                          F.lit(0).alias("holds"))),
        F.transform(F.array_distinct(v), lambda t: F.struct(
            t.alias("value"), F.lit(0).alias("occ"), F.lit(1).alias("holds"))))


def hashtag_totals(feed: DataFrame) -> DataFrame:
    """Per tag: occurrences, post rows holding it, distinct authors."""
    e = (measured(feed).select("user_id", F.inline_outer(_entries("tags")))
         .where(F.col("value").isNotNull()))
    return (e.groupBy(F.col("value").alias("tag"))
            .agg(F.sum("occ").cast("long").alias("n"), F.sum("holds").cast("long").alias("posts"),
                 F.count_distinct("user_id").alias("users")))


def word_frequencies(feed: DataFrame) -> DataFrame:
    """Per distinct token: occurrences and post rows holding it."""
    e = measured(feed).select(F.inline_outer(_entries("toks"))).where(F.col("value").isNotNull())
    return (e.groupBy(F.col("value").alias("token"))
            .agg(F.sum("occ").cast("long").alias("n"), F.sum("holds").cast("long").alias("posts")))


def top_hashtags_by_lang(feed: DataFrame, k: int = TOP_K) -> DataFrame:
    counts = (measured(feed).select("lang", F.explode_outer("tags").alias("tag"))
              .where(F.col("tag").isNotNull()).groupBy("lang", "tag").agg(F.count(F.lit(1)).alias("n")))
    return (top_k(counts, ["lang"], [F.desc("n"), F.asc("tag")], k)
            .select("lang", "rank", "tag", "n"))


def hashtag_cooccurrence(feed: DataFrame) -> DataFrame:
    """Post rows holding each unordered pair of different tags.

    Posts are first grouped by their set of distinct tags (reposts and bot
    templates repeat sets), so each distinct set expands to its pairs once
    and carries its post count as a weight.
    """
    sets = (measured(feed).select(F.array_sort(F.array_distinct("tags")).alias("s"))
            .where(F.size("s") >= 2)
            .groupBy("s").agg(F.count(F.lit(1)).alias("w")))
    # two generators: the pairs of a set pass one by one, never as one array
    firsts = sets.select("w", "s", F.posexplode("s").alias("i", "tag_a"))
    return (firsts.select("w", "tag_a", F.explode(F.slice("s", F.col("i") + 2, F.size("s"))).alias("tag_b"))
            .groupBy("tag_a", "tag_b").agg(F.sum("w").cast("long").alias("n")))


def repost_cascades(feed: DataFrame) -> DataFrame:
    """Per post with reposts: all its direct and indirect reposts, the longest chain
    and the authors.

    A post counts once, as first delivered.  Every round doubles the steps that a
    repost has looked back, so long chains take few rounds.  Chains that run in a
    circle have no origin and are left out: once they alone remain, a round no
    longer finishes any repost."""
    ensure_checkpoint_dir(feed.sparkSession)
    found = (feed.groupBy("post_id").agg(F.min(F.struct("arrived_at", "user_id", "repost_of")).alias("first"))
             .select("post_id", "first.user_id", "first.repost_of").checkpoint())
    chains = found.where(F.col("repost_of").isNotNull()).select(
        "post_id", "user_id", F.col("repost_of").alias("up"), F.lit(1).cast("long").alias("steps"), F.lit(False).alias("done"))
    before, still = None, -1
    while still and still != before:
        ahead = chains.select(F.col("post_id").alias("up"), F.col("up").alias("next"),
                              F.col("steps").alias("more"), F.col("done").alias("ended"))
        moved = chains.where(~F.col("done")).join(ahead, "up", "left").select(
            "post_id", "user_id", F.coalesce("next", "up").alias("up"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.coalesce("ended", F.lit(True)).alias("done"))
        chains = chains.where("done").union(moved).checkpoint()
        before, still = still, chains.where(~F.col("done")).count()
    origins = chains.where("done").groupBy(F.col("up").alias("origin_id")).agg(
        F.count(F.lit(1)).alias("reposts"), F.count_if(F.col("steps") == 1).alias("direct"),
        F.max("steps").cast("int").alias("depth"), F.count_distinct("user_id").alias("users"))
    known = found.select(F.col("post_id").alias("origin_id"), F.lit(True).alias("known"))
    return origins.join(known, "origin_id", "left").select(
        "origin_id", F.coalesce("known", F.lit(False)).alias("in_feed"), "reposts", "direct", "depth", "users")


def user_post_stats(feed: DataFrame) -> DataFrame:
    m = measured(feed)
    return m.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("post_id").alias("distinct_posts"),
        F.expr("sum(n_chars) div count(1)").alias("avg_chars"),
        F.expr("sum(n_words) div count(1)").alias("avg_words"),
        F.sum(F.size("tags")).cast("long").alias("tags"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"))


def approx_distinct_users_by_lang(feed: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per language (null is a group): exact posts and an HLL sketch estimate
    of distinct authors (2^16 registers: about 0.4% relative standard error,
    mergeable and compact per group)."""
    return (posts(feed).groupBy("lang")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("users_est")))


def _tag_folder():
    """The folding function, built in a closure so that it travels to the
    executors by value (they need not have this package installed)."""
    def fold(tag: str) -> str:
        key = unicodedata.normalize("NFKC", tag).casefold()
        end = len(key)
        while end > 0 and unicodedata.category(key[end - 1]).startswith("P"):
            end -= 1
        return key[:end]
    return fold


# Spelling-variant key of a tag: NFKC, full case folding, trailing
# punctuation (general category P) removed.
fold_tag = _tag_folder()


def hashtag_folded_counts(feed: DataFrame) -> DataFrame:
    """Tag occurrences merged across spelling variants.

    Raw tags are counted first, so the Unicode folding (a vectorised Python
    function: Spark has no NFKC or full case folding) runs once per distinct
    raw tag, not once per occurrence.
    """
    raw = (measured(feed).select(F.explode_outer("tags").alias("tag"))
           .where(F.col("tag").isNotNull()).groupBy("tag").agg(F.count(F.lit(1)).alias("n")))
    fold = fold_tag

    @F.pandas_udf(T.StringType())
    def fold_tags(tags: pd.Series) -> pd.Series:
        return tags.map(fold)

    keyed = raw.withColumn("tag_key", fold_tags("tag")).where(F.col("tag_key") != "")
    return keyed.groupBy("tag_key").agg(F.sum("n").cast("long").alias("n"),
                                        F.count(F.lit(1)).alias("variants"))
