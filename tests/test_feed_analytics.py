"""Whole-feed analytics, windowed author and lag statistics, approximate
sketches and the landing stream."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postlens import sqltext
from postlens.operators import feed_analytics as fa
from postlens.operators import feed_stats as st
from postlens.plans import feed_jobs as fj
from postlens.streaming import landing, live
from postlens.streaming.partials import batch_partials, read_partials
from tests.conftest import assert_matches_sql, duck_rows, spark_rows

EXACT = ["hashtag_totals", "word_frequencies", "top_hashtags_by_lang", "hashtag_cooccurrence",
         "user_post_stats", "top_posters_per_window", "arrival_lag_per_window",
         "trending_hashtags", "approx_char_quantiles_per_window", "feed_landing",
         "feed_rejects", "feed_upsert"]


def _exact_windows(folder, sql):
    names, rows = duck_rows(sql, folder)
    return {r[0]: dict(zip(names, r)) for r in rows}


def _window_sql(select):
    posts = sqltext.sql_for("window_top_hashtags").split("), window_tags AS (")[0] + ")"
    return posts + select


def test_approx_distinct_users_by_lang(spark, sf001):
    names, rows = duck_rows("""SELECT lang, count(*) AS posts, count(DISTINCT user_id) AS users
        FROM feed_posts WHERE text IS NOT NULL GROUP BY lang""", sf001)
    exact = {r[0]: r for r in rows}
    got = fj.approx_distinct_users_by_lang(spark, sf001).collect()
    assert {r["lang"] for r in got} == set(exact)
    for r in got:
        _, posts, users = exact[r["lang"]]
        assert r["posts"] == posts
        assert abs(r["users_est"] - users) <= 0.02 * users


def test_fold_tag_laws():
    # case, composed versus decomposed accents and trailing punctuation fold together
    assert fa.fold_tag("LaunchWeek") == fa.fold_tag("launchweek") == fa.fold_tag("LAUNCHWEEK")
    assert fa.fold_tag("café") == fa.fold_tag("café")
    assert fa.fold_tag("tag,!") == "tag"
    assert fa.fold_tag("Straße") == "strasse"
    assert fa.fold_tag("!!") == ""


def test_hashtag_folded_counts_brute_force(spark, odd):
    raw = [r["tag"] for r in fj.hashtag_keys(spark, odd).collect()]
    expected = {}
    for tag in raw:
        key = fa.fold_tag(tag)
        if key:
            n, variants = expected.get(key, (0, set()))
            expected[key] = (n + 1, variants | {tag})
    got = {r["tag_key"]: (r["n"], r["variants"])
           for r in fj.hashtag_folded_counts(spark, odd).collect()}
    assert got == {k: (n, len(v)) for k, (n, v) in expected.items()}


def test_hashtag_bursts_brute_force(spark, sf001):
    used, begin = {}, None
    rows = (spark.read.parquet(f"{sf001}/feed_posts.parquet").where("text is not null")
            .select(F.floor(F.unix_seconds("arrived_at") / 60).alias("m"), "text").collect())
    begin = min(r["m"] for r in rows)
    for r in rows:
        for token in r["text"].split(" "):
            if token.startswith("#"):
                used.setdefault(token[1:], {}).setdefault(r["m"], 0)
                used[token[1:]][r["m"]] += 1
    expected = {}
    for tag, by_minute in used.items():
        for m, n in by_minute.items():
            past = np.array([by_minute.get(m - i, 0) for i in range(1, 61)])
            if n >= 5 and m >= begin + 60 and n > past.mean() + 3 * past.std():
                expected[m, tag] = (n, pytest.approx(past.mean()), pytest.approx(past.std()))
    got = fj.hashtag_bursts(spark, sf001).withColumn("m", F.floor(F.unix_seconds("minute_start") / 60)).collect()
    assert expected and {(r["m"], r["tag"]): (r["n"], r["mean"], r["sd"]) for r in got} == expected


def test_repost_cascades(spark):
    # made up: a chain of nine reposts, a post outside the feed, a circle with a tail, a repeated delivery
    posts = [(1, 1, 7, None)] + [(i, i, 7 + i % 2, i - 1) for i in range(2, 11)]
    posts += [(11, 11, 9, 1), (11, 12, 9, 5), (20, 1, 1, 99), (30, 1, 1, 31), (31, 1, 1, 30), (32, 1, 1, 31), (40, 1, 1, 40)]
    df = spark.createDataFrame(posts, "post_id long, arrived_at long, user_id long, repost_of long")
    assert {tuple(r) for r in fa.repost_cascades(df).collect()} == {(1, True, 10, 2, 9, 3), (99, False, 1, 1, 1, 1)}
    assert fa.repost_cascades(df.limit(0)).count() == 0


def test_many_tags_in_one_post(spark):
    text = " ".join(f"#t{i}" for i in range(1500))
    df = spark.createDataFrame([(1, text), (2, "#t1 #t0 #t1")], "post_id long, text string")
    got = fa.hashtag_cooccurrence(df)
    assert got.count() == 1500 * 1499 // 2
    assert [tuple(r) for r in got.where("n > 1").collect()] == [("t0", "t1", 2)]


def test_landing_jobs_resume_and_write_one_table(spark, odd):
    out = tempfile.mkdtemp(prefix="rejects-")
    for _ in range(2):
        assert_matches_sql(fj.feed_rejects(spark, odd, out, 1), sqltext.sql_for("feed_rejects"), odd)
    assert {f for f in os.listdir(out) if not f.startswith("_")} == {"rejects"}
    fj.feed_upsert(spark, odd, posts_dir=f"{out}/keyed")
    assert_matches_sql(spark.read.parquet(f"{out}/keyed"), sqltext.sql_for("feed_upsert"), odd)


def test_reports_published_while_the_stream_runs(spark, odd):
    scratch = tempfile.mkdtemp(prefix="live-")
    parts = _split_feed(spark, odd, 3, f"{scratch}/parts")
    inbox, out = f"{scratch}/inbox", f"{scratch}/out"
    os.makedirs(inbox)
    for upto in (1, 2, 3):
        # each turn stops the stream and starts it again
        _land(spark, parts, inbox, upto)
        query = live.start_live_report(spark, inbox, out)
        query.processAllAvailable()
        query.stop()
        landed = spark.read.parquet(*parts[:upto])
        expected = {}
        seen = batch_partials(landed, live.NAMES)
        for r in st.stream_report(seen["second_stats"], seen["second_tags"]).where("scope = 'window'").collect():
            period = math.ceil(r["window_end"].timestamp() / live.PERIOD_S) * live.PERIOD_S
            if r["window_start"].timestamp() >= period - live.PERIOD_S:
                expected[period] = max(expected.get(period, r[1:]), r[1:], key=lambda w: w[0])
        assert {r["as_of"].timestamp(): tuple(r)[1:] for r in live.read_live_report(spark, out).collect()} == expected


def _split_feed(spark, folder, parts, out):
    """Write the feed as ``parts`` landed files, in arrival order."""
    feed = spark.read.parquet(f"{folder}/feed_posts.parquet").withColumn(
        "_part", F.ntile(parts).over(Window.orderBy("arrived_at", "post_id")))
    for i in range(1, parts + 1):
        feed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{out}/part{i}")
    return [f"{out}/part{i}" for i in range(1, parts + 1)]


def _land(spark, parts, landing_dir, upto):
    for p in parts[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(f"{landing_dir}/{os.path.basename(p)}-{f}"):
                os.link(f"{p}/{f}", f"{landing_dir}/{os.path.basename(p)}-{f}")


def test_landing_restart_neither_loses_nor_repeats(spark, odd):
    scratch = tempfile.mkdtemp(prefix="landing-")
    parts = _split_feed(spark, odd, 4, f"{scratch}/parts")
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    out = f"{scratch}/out"
    _land(spark, parts, inbox, 2)
    landing.run_landing(spark, inbox, out, max_files_per_trigger=1)
    _land(spark, parts, inbox, 4)
    landing.run_landing(spark, inbox, out, max_files_per_trigger=1)
    # a second restart with nothing new adds nothing
    landing.run_landing(spark, inbox, out)
    assert_matches_sql(landing.read_posts(spark, out), sqltext.sql_for("feed_landing"), odd)
    assert_matches_sql(landing.read_rejects(spark, out), sqltext.sql_for("feed_rejects"), odd)
    assert_matches_sql(landing.read_upserted(spark, out), sqltext.sql_for("feed_upsert"), odd)


def test_upsert_is_order_free(spark, odd):
    feed = spark.read.parquet(f"{odd}/feed_posts.parquet")
    a, b, c = feed.randomSplit([0.3, 0.3, 0.4], seed=3)
    whole = spark_rows(landing.merge_upserts(landing.upsert_partial(feed)))
    for order in ([a, b, c], [c, a, b], [b, c, a]):
        parts = [landing.upsert_partial(x) for x in order]
        merged = landing.merge_upserts(parts[0].unionByName(parts[1]).unionByName(parts[2]))
        assert spark_rows(merged) == whole


def test_replayed_batch_leaves_tables_unchanged(spark, odd):
    from postlens.streaming.partials import PartialsWriter
    out = tempfile.mkdtemp(prefix="replay-")
    feed = spark.read.parquet(f"{odd}/feed_posts.parquet")
    writer = landing.LandingWriter(out)
    partials = PartialsWriter(f"{out}/partials", ["second_stats"])
    writer(feed, 0)
    partials(feed, 0)
    first = (spark_rows(landing.read_upserted(spark, out)), spark_rows(landing.read_posts(spark, out)),
             spark_rows(st.seconds(read_partials(spark, f"{out}/partials", ["second_stats"])["second_stats"])))
    # the same batch again: retried in the same run, then replayed by a new run
    writer(feed, 0)
    partials(feed, 0)
    landing.LandingWriter(out)(feed, 0)
    PartialsWriter(f"{out}/partials", ["second_stats"])(feed, 0)
    again = (spark_rows(landing.read_upserted(spark, out)), spark_rows(landing.read_posts(spark, out)),
             spark_rows(st.seconds(read_partials(spark, f"{out}/partials", ["second_stats"])["second_stats"])))
    assert again == first
