"""Feed jobs over ``<data_dir>/feed_posts.parquet``.

Per-post views read the feed as a table.  Per-second and per-window
statistics run the partials stream (``postlens.streaming.partials``) over the
landed feed with an available-now trigger into a fresh folder under the
checkpoint root, then merge what the stream wrote.  A long-running
deployment starts the same stream with a processing-time trigger and reads
the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import feed as fd
from postlens.operators import feed_analytics as fa
from postlens.operators import feed_stats as st
from postlens.operators import reposts
from postlens.session import fresh_dir, written
from postlens.sources.tables import read_feed, read_feed_stream, table_path
from postlens.streaming import landing
from postlens.streaming.partials import stream_partials


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "feed_posts"))


def feed_partials(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """Run the partials stream over the landed feed and read its output."""
    out = fresh_dir(spark, "feed-partials")
    return stream_partials(spark, table_path(data_dir, "feed_posts"), out, names)


# ------------------------------------------------------------- per post

def post_text(spark, data_dir):
    return fd.post_text(_feed(spark, data_dir))


def char_count(spark, data_dir):
    return fd.char_count(_feed(spark, data_dir))


def word_count(spark, data_dir):
    return fd.word_count(_feed(spark, data_dir))


def word_tokens(spark, data_dir):
    return fd.word_tokens(_feed(spark, data_dir))


def hashtag_filter(spark, data_dir):
    return fd.hashtag_filter(_feed(spark, data_dir))


def hashtag_keys(spark, data_dir):
    return fd.hashtag_keys(_feed(spark, data_dir))


def tumbling_batches(spark, data_dir):
    return fd.tumbling_batches(_feed(spark, data_dir))


def sliding_windows(spark, data_dir):
    return fd.sliding_windows(_feed(spark, data_dir))


# ------------------------------------------------------------- per second

def post_count(spark, data_dir):
    return st.post_count(feed_partials(spark, data_dir, ["second_stats"])["second_stats"])


def batch_avg_chars(spark, data_dir):
    return st.batch_avg_chars(feed_partials(spark, data_dir, ["second_stats"])["second_stats"])


def batch_avg_words(spark, data_dir):
    return st.batch_avg_words(feed_partials(spark, data_dir, ["second_stats"])["second_stats"])


def batch_hashtag_counts(spark, data_dir):
    return st.batch_hashtag_counts(feed_partials(spark, data_dir, ["second_tags"])["second_tags"])


def batch_top_hashtags(spark, data_dir):
    return st.batch_top_hashtags(feed_partials(spark, data_dir, ["second_tags"])["second_tags"])


def batch_preview(spark, data_dir):
    return st.batch_preview(feed_partials(spark, data_dir, ["second_preview"])["second_preview"])


def batch_result_sink(spark, data_dir):
    """Stream per-second partials, then write the per-second result table
    (one row per second) and read it back."""
    out = fresh_dir(spark, "batch-results")
    parts = stream_partials(spark, table_path(data_dir, "feed_posts"), f"{out}/partials",
                            ["second_stats"])
    st.batch_result_table(parts["second_stats"]).write.parquet(f"{out}/seconds")
    return spark.read.parquet(f"{out}/seconds")


# ------------------------------------------------------------- per window

def window_post_count(spark, data_dir):
    return st.window_post_count(feed_partials(spark, data_dir, ["second_stats"])["second_stats"])


def window_avg_chars(spark, data_dir):
    return st.window_avg_chars(feed_partials(spark, data_dir, ["second_stats"])["second_stats"])


def window_avg_words(spark, data_dir):
    return st.window_avg_words(feed_partials(spark, data_dir, ["second_stats"])["second_stats"])


def window_hashtag_counts(spark, data_dir):
    return st.window_hashtag_counts(feed_partials(spark, data_dir, ["second_tags"])["second_tags"])


def window_top_hashtags(spark, data_dir):
    return st.window_top_hashtags(feed_partials(spark, data_dir, ["second_tags"])["second_tags"])


def stream_report(spark, data_dir):
    """Per-second and per-window statistics of the streamed feed.  Writes
    the preview of each second's first ten posts and the report as result
    tables under a fresh run folder, and returns the report table."""
    out = fresh_dir(spark, "stream-report")
    p = stream_partials(spark, table_path(data_dir, "feed_posts"), f"{out}/partials",
                        ["second_stats", "second_tags", "second_preview"])
    st.batch_preview(p["second_preview"]).write.parquet(f"{out}/preview")
    st.stream_report(p["second_stats"], p["second_tags"]).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


# ------------------------------------------------------------- authors, lag, trends

def top_posters_per_window(spark, data_dir):
    p = feed_partials(spark, data_dir, ["pane_user_posts"])
    return st.top_posters_per_window(p["pane_user_posts"])


def arrival_lag_per_window(spark, data_dir):
    return st.arrival_lag_per_window(feed_partials(spark, data_dir, ["pane_lag"])["pane_lag"])


def trending_hashtags(spark, data_dir):
    return st.trending_hashtags(feed_partials(spark, data_dir, ["second_tags"])["second_tags"])


def hashtag_bursts(spark, data_dir):
    """Minutes in which a hashtag is used far more often than in the hour before."""
    p = feed_partials(spark, data_dir, ["second_stats", "second_tags"])
    return st.hashtag_bursts(p["second_stats"], p["second_tags"])


# ------------------------------------------------------------- approximate

def approx_distinct_users_per_window(spark, data_dir):
    p = feed_partials(spark, data_dir, ["pane_users_hll"])
    return st.approx_distinct_users_per_window(p["pane_users_hll"])


def approx_distinct_tags_per_window(spark, data_dir):
    p = feed_partials(spark, data_dir, ["pane_tags_hll"])
    return st.approx_distinct_tags_per_window(p["pane_tags_hll"])


def approx_char_quantiles_per_window(spark, data_dir):
    p = feed_partials(spark, data_dir, ["pane_lengths"])
    return st.approx_char_quantiles_per_window(p["pane_lengths"])


def approx_top_hashtags(spark, data_dir):
    p = feed_partials(spark, data_dir, ["pane_tag_summary"])
    return st.approx_top_hashtags(p["pane_tag_summary"])


# ------------------------------------------------------------- whole feed

def hashtag_totals(spark, data_dir):
    return fa.hashtag_totals(_feed(spark, data_dir))


def hashtag_folded_counts(spark, data_dir):
    return fa.hashtag_folded_counts(_feed(spark, data_dir))


def top_hashtags_by_lang(spark, data_dir):
    return fa.top_hashtags_by_lang(_feed(spark, data_dir))


def hashtag_cooccurrence(spark, data_dir):
    return fa.hashtag_cooccurrence(_feed(spark, data_dir))


def repost_cascades(spark, data_dir):
    """How far each post spread: its direct and indirect reposts."""
    return fa.repost_cascades(_feed(spark, data_dir))


def author_influence(spark, data_dir):
    """Authors by how much they are reposted, above all by influential authors."""
    return reposts.author_influence(_feed(spark, data_dir))


def user_post_stats(spark, data_dir):
    return fa.user_post_stats(_feed(spark, data_dir))


def word_frequencies(spark, data_dir):
    return fa.word_frequencies(_feed(spark, data_dir))


def approx_distinct_users_by_lang(spark, data_dir):
    return fa.approx_distinct_users_by_lang(_feed(spark, data_dir))


# ------------------------------------------------------------- landing

def _landed(spark, data_dir, table: str, out_dir: str | None, files: int | None) -> str:
    """Land one table of the feed under ``out_dir``, where an earlier run is resumed."""
    out = out_dir or fresh_dir(spark, "feed-landing")
    landing.run_landing(spark, table_path(data_dir, "feed_posts"), out, names=[table], max_files_per_trigger=files)
    return out


def feed_landing(spark, data_dir, out_dir=None, files_per_trigger=None):
    """Land the feed as a stream; the posts table once the input is consumed."""
    return landing.read_posts(spark, _landed(spark, data_dir, "posts", out_dir, files_per_trigger))


def feed_rejects(spark, data_dir, out_dir=None, files_per_trigger=None):
    """The quarantine table of posts without text, landed as a stream."""
    return landing.read_rejects(spark, _landed(spark, data_dir, "rejects", out_dir, files_per_trigger))


def feed_upsert(spark, data_dir, out_dir=None, files_per_trigger=None, posts_dir=None):
    """Land the feed as a stream and write the posts table, one row per post id."""
    landed = _landed(spark, data_dir, "upserts", out_dir, files_per_trigger)
    return written(landing.read_upserted(spark, landed), "posts", posts_dir)


def withheld_post_purge(spark, data_dir, out_dir=None, files_per_trigger=None):
    """Land the feed as a stream, then remove withheld texts from the posts table, also
    where earlier deliveries and reposts carry them; one row per row removed."""
    out = out_dir or fresh_dir(spark, "feed-landing")
    landing.run_landing(spark, table_path(data_dir, "feed_posts"), out, names=["posts", "rejects"],
                        max_files_per_trigger=files_per_trigger)
    return landing.purge_withheld(spark, out)


def post_stream(spark, data_dir):
    """Ingest the feed as an unbounded stream of landed files into a table
    of ``post_id, arrived_at, text`` with Spark's file sink, whose commit
    log makes the table exactly-once across restarts; returns the table once
    everything landed so far has been consumed."""
    out = fresh_dir(spark, "post-stream")
    query = (read_feed_stream(spark, table_path(data_dir, "feed_posts"))
             .select("post_id", "arrived_at", "text")
             .writeStream.format("parquet")
             .option("path", f"{out}/posts")
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out}/posts").select("post_id", "arrived_at", "text")
