"""What reposts tell: who is heard, and where a withheld text lives on.

A post may be delivered several times.  Its author and the post that it repeats are those
of its earliest delivery."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import ensure_checkpoint_dir, written

# Share of an author's influence that comes from reposts; the rest is equal for all.
DAMPING = 0.85
# Largest relative error of an influence.
TOLERANCE = 0.0005


def distinct_posts(feed: DataFrame) -> DataFrame:
    """One row per post: author, repeated post, and whether any delivery was withheld."""
    return feed.groupBy("post_id").agg(
        F.min_by(F.struct("user_id", "repost_of"), "arrived_at").alias("first"),
        F.bool_or(F.col("text").isNull()).alias("withheld")).select("post_id", "first.*", "withheld")


def repost_counts(posts: DataFrame) -> DataFrame:
    """How often author ``by`` reposted author ``of``; reposts of oneself do not count."""
    originals = posts.select(F.col("post_id").alias("repost_of"), F.col("user_id").alias("of"))
    reposts = (posts.where(F.col("repost_of").isNotNull())
               .groupBy("repost_of", F.col("user_id").alias("by")).agg(F.count(F.lit(1)).alias("n")))
    return (reposts.join(originals, "repost_of").where(F.col("by") != F.col("of"))
            .groupBy("by", "of").agg(F.sum("n").alias("n")))


def author_influence(feed: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Per author: reposts by others, and an influence that adds up to 1 over all authors.

    An author hands a fixed share of their influence on to those they repost, in proportion
    to the reposts.  Authors who repost nobody hand theirs to all alike, which only scales
    the result.  So every author starts with 1 and passes it on in steps, each author's sum
    is taken, and all are scaled at the end.  A step holds only authors that still receive
    something.  Once no author receives more than ``tolerance / (1 + tolerance)`` in a step,
    all later steps together add less than ``tolerance`` of each sum."""
    posts = written(distinct_posts(feed).select("post_id", "user_id", "repost_of"), "distinct-posts")
    counts = written(repost_counts(posts), "repost-counts")
    given = counts.groupBy("by").agg(F.sum("n").alias("all"))
    shares = written(counts.join(given, "by").select("by", "of", (damping * F.col("n") / F.col("all")).alias("share")),
                     "repost-shares")
    authors = posts.select("user_id").distinct()
    steps = [written(authors.withColumn("part", F.lit(1.0)), "influence")]
    while True:
        passed = (shares.join(steps[-1].withColumnRenamed("user_id", "by"), "by")
                  .groupBy(F.col("of").alias("user_id")).agg(F.sum(F.col("share") * F.col("part")).alias("part")))
        steps.append(written(passed, "influence"))
        most = steps[-1].agg(F.max("part")).first()[0]
        if most is None or most <= tolerance / (1 + tolerance):
            break
    sums = written(reduce(DataFrame.union, steps).groupBy("user_id").agg(F.sum("part").alias("part")), "influence")
    whole = sums.agg(F.sum("part")).first()[0]
    received = counts.groupBy(F.col("of").alias("user_id")).agg(F.sum("n").alias("reposted"))
    return sums.join(received, "user_id", "left").select(
        "user_id", F.coalesce("reposted", F.lit(0)).alias("reposted"), (F.col("part") / F.lit(whole)).alias("influence"))


def leads_to_withheld(feed: DataFrame) -> DataFrame:
    """Posts that are withheld or repeat a withheld post over any number of steps:
    ``post_id``, the first withheld post on the way (``withheld_id``) and the ``steps`` to it.

    Every post knows the one it repeats.  In each round it moves on to where that one has
    got to, so chains take the logarithm of their length in rounds.  Posts whose chain ends
    without a withheld post drop out.  Those on a circle neither end nor drop out: when a
    round settles nothing, only they are left."""
    ensure_checkpoint_dir(feed.sparkSession)
    ways = (distinct_posts(feed).where("withheld or repost_of is not null")
            .select("post_id", F.when(F.col("withheld"), F.col("post_id")).otherwise(F.col("repost_of")).alias("at"),
                    F.when(F.col("withheld"), 0).otherwise(1).alias("steps"), F.col("withheld").alias("found"))
            .checkpoint())
    before, still = None, ways.where("not found").count()
    while still and still != before:
        ahead = ways.select(F.col("post_id").alias("at"), F.col("at").alias("next"),
                            F.col("steps").alias("more"), F.col("found").alias("ended"))
        moved = ways.where("not found").join(ahead, "at").select(
            "post_id", F.col("next").alias("at"), (F.col("steps") + F.col("more")).alias("steps"), F.col("ended").alias("found"))
        ways = ways.where("found").union(moved).checkpoint()
        before, still = still, ways.where("not found").count()
    return ways.where("found").select("post_id", F.col("at").alias("withheld_id"), "steps")
