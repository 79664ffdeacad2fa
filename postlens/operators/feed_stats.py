"""Per-second and sliding-window feed statistics, merged from partials.

Inputs are partial tables from ``postlens.streaming.partials`` (written by a
stream, one folder per micro-batch, or computed from a table as one batch).
Merging is a group-by on the time key: counts and sums add up.

Windows are rolled up from 30-second panes: each pane is expanded to the ten
5-minute windows that contain it, so the expansion touches one row per pane
(and key), never one row per post.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.time import (
    LENGTH_S, SECOND_US, SLIDE_S, to_ts, window_starts_us,
)

TOP_K = 10
MINUTE_US = 60 * SECOND_US


def top_k(df: DataFrame, partition: list[str], order: list[Column],
          k: int = TOP_K) -> DataFrame:
    """Rows ranked 1..k within each partition; Spark limits each group
    before the shuffle (WindowGroupLimit), so no group is sorted whole."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def _pane_of(us: Column) -> Column:
    return us - F.pmod(us, F.lit(SLIDE_S * SECOND_US))


def to_windows(df: DataFrame, time_us: str, keys: list[str],
               aggs: list[Column], length_s: int = LENGTH_S,
               slide_s: int = SLIDE_S) -> DataFrame:
    """Expand rows keyed by pane start (micros in ``time_us``) to every
    sliding window holding that pane and aggregate per window and key."""
    expanded = df.withColumn(
        "window_start_us", F.explode(window_starts_us(time_us, length_s, slide_s)))
    return (expanded.groupBy("window_start_us", *keys).agg(*aggs)
            .withColumn("window_start", to_ts("window_start_us"))
            .withColumn("window_end", to_ts(F.col("window_start_us") + length_s * SECOND_US)))


def running_windows(counts: DataFrame, time_us: str, key: str, n: str, length_s: int = LENGTH_S,
                    slide_s: int = SLIDE_S) -> DataFrame:
    """Totals of the positive number ``n`` per sliding window and ``key``, as running sums.

    A row adds its number to the first window that holds it and takes it off again in the
    first that does not.  So each counts twice, however many slides a window spans.  One task
    adds up a key's changes in order: at most two for each slide of the whole time."""
    slide = slide_s * SECOND_US
    pane = F.col(time_us) - F.pmod(F.col(time_us), F.lit(slide))
    changes = F.array(
        F.struct((pane - (length_s * SECOND_US - slide)).alias("window_start_us"), F.col(n).alias("change")),
        F.struct((pane + slide).alias("window_start_us"), (-F.col(n)).alias("change")))
    in_order = Window.partitionBy(key).orderBy("window_start_us")
    totals = (counts.select(key, F.inline(changes)).groupBy(key, "window_start_us")
              .agg(F.sum("change").alias("change"))
              .select(key, F.sum("change").over(in_order).alias(n), F.col("window_start_us").alias("_from"),
                      F.lead("window_start_us").over(in_order).alias("_until")))
    return (totals.where(F.col(n) > 0)
            .select(key, n, F.explode(F.sequence("_from", F.col("_until") - slide, F.lit(slide))).alias("window_start_us"))
            .withColumn("window_start", to_ts("window_start_us"))
            .withColumn("window_end", to_ts(F.col("window_start_us") + length_s * SECOND_US)))


# ---------------------------------------------------------------- seconds

def seconds(second_stats: DataFrame) -> DataFrame:
    """Merged per-second totals: posts, chars, words."""
    return (second_stats.groupBy("second_us")
            .agg(F.sum("posts").alias("posts"), F.sum("chars").alias("chars"),
                 F.sum("words").alias("words"))
            .withColumn("batch_start", to_ts("second_us"))
            .withColumn("batch_end", to_ts(F.col("second_us") + SECOND_US)))


def post_count(second_stats: DataFrame) -> DataFrame:
    return seconds(second_stats).select("batch_start", "batch_end", "posts")


def batch_avg_chars(second_stats: DataFrame) -> DataFrame:
    return seconds(second_stats).select(
        "batch_start", "batch_end", "posts",
        F.floor(F.col("chars") / F.col("posts")).cast("long").alias("avg_chars"))


def batch_avg_words(second_stats: DataFrame) -> DataFrame:
    return seconds(second_stats).select(
        "batch_start", "batch_end", "posts",
        F.expr("words div posts").alias("avg_words"))


def batch_result_table(second_stats: DataFrame) -> DataFrame:
    """The per-second result table: totals and truncated means."""
    return seconds(second_stats).select(
        "batch_start", "batch_end", "posts",
        F.col("chars").alias("total_chars"), F.col("words").alias("total_words"),
        F.expr("chars div posts").alias("avg_chars"),
        F.expr("words div posts").alias("avg_words"))


def batch_hashtag_counts(second_tags: DataFrame) -> DataFrame:
    return (second_tags.groupBy("second_us", "tag").agg(F.sum("n").alias("n"))
            .select(to_ts("second_us").alias("batch_start"),
                    to_ts(F.col("second_us") + SECOND_US).alias("batch_end"),
                    "tag", "n"))


def batch_top_hashtags(second_tags: DataFrame, k: int = TOP_K) -> DataFrame:
    counts = batch_hashtag_counts(second_tags)
    return (top_k(counts, ["batch_start"], [F.desc("n"), F.asc("tag")], k)
            .select("batch_start", "batch_end", "rank", "tag", "n"))


def batch_preview(second_preview: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` posts of each second by arrival, then post id."""
    ranked = top_k(second_preview, ["second_us"], [F.asc("arrived_at"), F.asc("post_id")], k)
    return ranked.select(to_ts("second_us").alias("batch_start"), "rank", "post_id",
                         "text", "n_chars", "n_words", "tags")


# ---------------------------------------------------------------- windows

def windows(second_stats: DataFrame) -> DataFrame:
    """Merged per-window totals: posts, chars, words."""
    panes = (second_stats.withColumn("pane_us", _pane_of(F.col("second_us")))
             .groupBy("pane_us")
             .agg(F.sum("posts").alias("posts"), F.sum("chars").alias("chars"),
                  F.sum("words").alias("words")))
    return to_windows(panes, "pane_us", [],
                      [F.sum("posts").alias("posts"), F.sum("chars").alias("chars"),
                       F.sum("words").alias("words")])


def window_post_count(second_stats: DataFrame) -> DataFrame:
    return windows(second_stats).select("window_start", "window_end", "posts")


def window_avg_chars(second_stats: DataFrame) -> DataFrame:
    return windows(second_stats).select(
        "window_start", "window_end", "posts", F.expr("chars div posts").alias("avg_chars"))


def window_avg_words(second_stats: DataFrame) -> DataFrame:
    return windows(second_stats).select(
        "window_start", "window_end", "posts", F.expr("words div posts").alias("avg_words"))


def pane_tag_counts(second_tags: DataFrame) -> DataFrame:
    return (second_tags.withColumn("pane_us", _pane_of(F.col("second_us")))
            .groupBy("pane_us", "tag").agg(F.sum("n").alias("n")))


def window_hashtag_counts(second_tags: DataFrame) -> DataFrame:
    return (running_windows(second_tags, "second_us", "tag", "n")
            .select("window_start", "window_end", "tag", "n"))


def window_top_hashtags(second_tags: DataFrame, k: int = TOP_K) -> DataFrame:
    counts = window_hashtag_counts(second_tags)
    return (top_k(counts, ["window_start"], [F.desc("n"), F.asc("tag")], k)
            .select("window_start", "window_end", "rank", "tag", "n"))


# ---------------------------------------------------------------- report

def _top_tag_arrays(ranked: DataFrame, key: str) -> DataFrame:
    """Collapse ranked (key, rank, tag, n) rows into one ordered array per
    key; each array holds at most ``TOP_K`` entries."""
    return (ranked.groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct("rank", "tag", "n"))).alias("t"))
            .select(key, F.transform("t", lambda e: F.struct(
                e["tag"].alias("tag"), e["n"].alias("n"))).alias("top_tags")))


def stream_report(second_stats: DataFrame, second_tags: DataFrame) -> DataFrame:
    """Per second and per sliding window: posts, truncated mean characters
    and words, and the ten most used tags."""
    empty = F.array().cast("array<struct<tag:string,n:bigint>>")
    sec = seconds(second_stats)
    sec_tags = _top_tag_arrays(batch_top_hashtags(second_tags), "batch_start")
    per_second = (sec.join(sec_tags, "batch_start", "left")
                  .select(F.lit("second").alias("scope"),
                          F.col("batch_start").alias("window_start"),
                          F.col("batch_end").alias("window_end"), "posts",
                          F.expr("chars div posts").alias("avg_chars"),
                          F.expr("words div posts").alias("avg_words"),
                          F.coalesce("top_tags", empty).alias("top_tags")))
    win = windows(second_stats)
    win_tags = _top_tag_arrays(window_top_hashtags(second_tags), "window_start")
    per_window = (win.join(win_tags, "window_start", "left")
                  .select(F.lit("window").alias("scope"), "window_start", "window_end",
                          "posts",
                          F.expr("chars div posts").alias("avg_chars"),
                          F.expr("words div posts").alias("avg_words"),
                          F.coalesce("top_tags", empty).alias("top_tags")))
    return per_second.unionByName(per_window)


# ---------------------------------------------------------------- authors, lag

def _panes(df: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Merge pane partials of all micro-batches."""
    return df.groupBy("pane_us", *keys).agg(*aggs)


def top_posters_per_window(pane_user_posts: DataFrame, k: int = TOP_K) -> DataFrame:
    panes = _panes(pane_user_posts, ["user_id"], [F.sum("posts").alias("posts")])
    counts = to_windows(panes, "pane_us", ["user_id"], [F.sum("posts").alias("posts")])
    return (top_k(counts, ["window_start"], [F.desc("posts"), F.asc("user_id")], k)
            .select("window_start", "window_end", "rank", "user_id", "posts"))


def arrival_lag_per_window(pane_lag: DataFrame) -> DataFrame:
    merged = [F.sum("posts").alias("posts"), F.sum("timed").alias("timed"),
              F.sum("late").alias("late"), F.max("max_lag_s").alias("max_lag_s")]
    return (to_windows(_panes(pane_lag, [], merged), "pane_us", [], merged)
            .select("window_start", "window_end", "posts", "timed", "late", "max_lag_s"))


def trending_hashtags(second_tags: DataFrame, k: int = TOP_K,
                      lag_s: int = LENGTH_S) -> DataFrame:
    """Per window, the tags whose count grew most against the window
    ``lag_s`` seconds earlier (an equi-join on tag and shifted start)."""
    cur = to_windows(pane_tag_counts(second_tags), "pane_us", ["tag"], [F.sum("n").alias("n")])
    prev = cur.select((F.col("window_start_us") + lag_s * SECOND_US).alias("window_start_us"),
                      "tag", F.col("n").alias("n_prev"))
    joined = (cur.join(prev, ["window_start_us", "tag"], "left")
              .withColumn("n_prev", F.coalesce("n_prev", F.lit(0)).cast("long"))
              .withColumn("growth", F.col("n") - F.col("n_prev")))
    return (top_k(joined, ["window_start"], [F.desc("growth"), F.asc("tag")], k)
            .select("window_start", "window_end", "rank", "tag", "n", "n_prev", "growth"))


# ---------------------------------------------------------------- sketches

def approx_distinct_users_per_window(pane_users_hll: DataFrame) -> DataFrame:
    """Window author counts from unions of per-pane HLL sketches."""
    merged = [F.sum("posts").alias("posts"), F.hll_union_agg("users").alias("users")]
    return (to_windows(_panes(pane_users_hll, [], merged), "pane_us", [], merged)
            .select("window_start", "window_end", "posts",
                    F.hll_sketch_estimate("users").alias("users_est")))


def approx_distinct_tags_per_window(pane_tags_hll: DataFrame) -> DataFrame:
    merged = [F.hll_union_agg("tags").alias("tags")]
    return (to_windows(_panes(pane_tags_hll, [], merged), "pane_us", [], merged)
            .select("window_start", "window_end",
                    F.hll_sketch_estimate("tags").alias("tags_est")))


def approx_char_quantiles_per_window(pane_lengths: DataFrame,
                                     quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Length quantiles per window from merged length histograms.

    The histogram per pane is exact and has at most one row per distinct
    length, so each window's cumulative distribution is small; the value at
    rank ceil(q * posts) is exact (well within the allowed rank error).
    """
    merged = [F.sum("posts").alias("posts")]
    hist = to_windows(_panes(pane_lengths, ["n_chars"], merged), "pane_us", ["n_chars"], merged)
    w = Window.partitionBy("window_start").orderBy("n_chars")
    cum = (hist.withColumn("cum", F.sum("posts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("total", F.sum("posts").over(Window.partitionBy("window_start"))))
    picks = []
    for q, name in zip(quantiles, ("p50", "p90", "p99")):
        target = F.greatest(F.ceil(F.col("total") * F.lit(q)), F.lit(1))
        picks.append(F.min(F.when(F.col("cum") >= target, F.col("n_chars"))).cast("int").alias(name))
    return (cum.groupBy("window_start", "window_end")
            .agg(F.max("total").alias("posts"), *picks)
            .select("window_start", "window_end", "posts", "p50", "p90", "p99"))


def approx_top_hashtags(pane_tag_summary: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per window, the tags with the largest count upper bounds.

    Each piece (pane and micro-batch) keeps exact counts of its top tags and
    a residual r, an upper bound for any tag it left out.  For a window,
    ``n_est = sum of kept counts + sum of r over pieces that left the tag
    out``, so ``n <= n_est <= n + sum(r)``; since r <= piece total / (kept + 1),
    the error is at most N / (kept + 1).
    """
    per_tag = to_windows(pane_tag_summary, "pane_us", ["tag"],
                         [F.sum("n").alias("lower"), F.sum("residual").alias("res_in")])
    per_window = to_windows(pane_tag_summary.where("top"), "pane_us", [], [F.sum("residual").alias("res_all")])
    est = (per_tag.join(per_window.select("window_start_us", "res_all"), "window_start_us")
           .withColumn("n_est", (F.col("lower") + F.col("res_all") - F.col("res_in")).cast("long")))
    return (top_k(est, ["window_start"], [F.desc("n_est"), F.asc("tag")], k)
            .select("window_start", "window_end", "rank", "tag", "n_est"))


def hashtag_bursts(second_stats: DataFrame, second_tags: DataFrame, deviations: float = 3.0,
                   least: int = 5) -> DataFrame:
    """Minutes in which a tag is used far more often than in the hour before: more than
    its mean per minute plus some standard deviations, and at least ``least`` times.

    Only minutes after a full hour of posts are judged.  A tag's history is one row
    per minute that used it; the others count as 0."""
    def minute(us: str = "second_us") -> Column:
        return F.col(us) - F.pmod(F.col(us), F.lit(MINUTE_US))

    begin = second_stats.agg(F.min(minute()).alias("us")).first()["us"]
    counts = second_tags.groupBy(minute().alias("minute_us"), "tag").agg(F.sum("n").alias("n"))
    hour = Window.partitionBy("tag").orderBy("minute_us").rangeBetween(-60 * MINUTE_US, -1)
    used = [F.coalesce(F.sum(c).over(hour), F.lit(0)).cast("double") for c in (F.col("n"), F.col("n") * F.col("n"))]
    judged = counts.select("minute_us", "tag", "n", used[0].alias("total"), used[1].alias("squares"))
    # in sixtieths, so that whole numbers are compared as they are
    sd = F.sqrt(60 * F.col("squares") - F.col("total") * F.col("total"))
    return (judged.withColumn("sd", sd)
            .where((F.col("n") >= least) & (60 * F.col("n") > F.col("total") + deviations * F.col("sd"))
                   & (F.col("minute_us") >= F.lit(begin).cast("long") + 60 * MINUTE_US))
            .select(to_ts("minute_us").alias("minute_start"), "tag", "n",
                    (F.col("total") / 60).alias("mean"), (F.col("sd") / 60).alias("sd")))


def live_reports(second_stats: DataFrame, second_tags: DataFrame, period_s: int) -> DataFrame:
    """Per period with a post, the report of the last window that ended by then:
    ``as_of`` (the period's end) and the columns of :func:`stream_report`'s windows."""
    period = period_s * SECOND_US
    found = stream_report(second_stats, second_tags).where("scope = 'window'").drop("scope")
    end = F.unix_micros("window_end")
    ended = found.withColumn("as_of", to_ts(end + F.pmod(-end, F.lit(period))))
    inside = F.unix_micros("window_start") >= F.unix_micros("as_of") - period
    return (ended.where(inside).groupBy("as_of")
            .agg(F.max_by(F.struct(*found.columns), "window_start").alias("r")).select("as_of", "r.*"))


def window_sentiment_share(pane_sentiment: DataFrame) -> DataFrame:
    merged = [F.sum("posts").alias("posts"), F.sum("positive").alias("positive")]
    return (to_windows(_panes(pane_sentiment, [], merged), "pane_us", [], merged)
            .select("window_start", "window_end", "posts", "positive",
                    (F.col("positive") / F.col("posts")).alias("share")))
