"""Influence against a linear solve, and withheld chains against a walk in Python."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from postlens.operators import reposts
from postlens.plans import feed_jobs as fj
from postlens.sources.tables import FEED_SCHEMA, read_feed
from postlens.streaming import landing

START = dt.datetime(2026, 3, 14, 9)


def _feed(spark, rows):
    """Rows of (post_id, second of arrival, user_id, text, repost_of), made up for the test."""
    named = [{"post_id": p, "arrived_at": START + dt.timedelta(seconds=s), "user_id": u, "text": t, "repost_of": r}
             for p, s, u, t, r in rows]
    return spark.createDataFrame([tuple(n.get(f.name) for f in FEED_SCHEMA.fields) for n in named], FEED_SCHEMA)


def _first_deliveries(rows):
    posts = {}
    for p, s, u, t, r in sorted(rows, key=lambda row: row[1]):
        posts.setdefault(p, (u, r))
    return posts


def _influence(posts):
    authors = sorted({u for u, _ in posts.values()})
    at = {u: i for i, u in enumerate(authors)}
    n = len(authors)
    w = np.zeros((n, n))  # [by, of]
    for by, original in posts.values():
        if original in posts and posts[original][0] != by:
            w[at[by], at[posts[original][0]]] += 1
    given = w.sum(axis=1)
    move = np.where(given[:, None] > 0, w / np.maximum(given, 1)[:, None], 1 / n)
    solved = np.linalg.solve(np.eye(n) - 0.85 * move.T, np.full(n, 0.15 / n))
    return {u: (int(w[:, i].sum()), solved[i]) for u, i in at.items()}


def _check_influence(df, posts):
    got = {r["user_id"]: (r["reposted"], r["influence"]) for r in df.collect()}
    expected = _influence(posts)
    assert got.keys() == expected.keys()
    assert sum(v for _, v in got.values()) == pytest.approx(1)
    for user, (count, value) in expected.items():
        assert got[user][0] == count and got[user][1] == pytest.approx(value, rel=1e-3)


def test_influence_of_authors_who_repost_each_other(spark):
    rng = random.Random(4)
    rows = [(p, p, rng.randrange(8) if p % 3 else 1, "t", rng.randrange(p) if p and p % 4 else None) for p in range(150)]
    rows += [(p, 500 + p, u, t, None) for p, _, u, t, _ in rows[::7]]  # later deliveries change nothing
    rows += [(900, 900, 50, "t", 12345), (901, 901, 51, "t", None)]
    _check_influence(reposts.author_influence(_feed(spark, rows)), _first_deliveries(rows))


def test_influence_without_posts(spark):
    assert reposts.author_influence(_feed(spark, [])).count() == 0


def test_influence_over_a_feed(spark, odd):
    feed = read_feed(spark, f"{odd}/feed_posts.parquet")
    rows = [(r["post_id"], r["arrived_at"], r["user_id"], r["text"], r["repost_of"]) for r in feed.collect()]
    _check_influence(fj.author_influence(spark, odd), _first_deliveries(rows))


def _removed(rows):
    posts = _first_deliveries(rows)
    withheld = {p for p, _, _, t, _ in rows if t is None}
    out = []
    for p, s, _, t, _ in rows:
        at, steps, seen = p, 0, set()
        while at in posts and at not in withheld and at not in seen:
            seen.add(at)
            at, steps = posts[at][1], steps + 1
        if t is not None and at in withheld:
            out.append((p, at, steps))
    return sorted(out)


def test_withheld_texts_go_with_their_reposts(spark):
    chain = [(p, p, p, "t", p - 1) for p in range(11, 40)]
    rows = [(10, 10, 1, "t", None), (10, 60, 1, None, None), *chain, (25, 80, 25, None, 24), (26, 90, 26, "t", 25),
            (50, 1, 1, "t", 51), (51, 2, 2, "t", 52), (52, 3, 3, "t", 50), (53, 4, 4, "t", 50),  # a circle
            (60, 1, 1, "t", 61), (61, 1, 1, None, 60),  # a circle through a withheld post
            (70, 1, 1, "t", None), (71, 1, 1, "t", 70), (72, 1, 1, "t", 999)]
    ways = {r["post_id"]: (r["withheld_id"], r["steps"]) for r in reposts.leads_to_withheld(_feed(spark, rows)).collect()}
    got = sorted((p, *ways[p]) for p, _, _, t, _ in rows if t is not None and p in ways)
    assert got == _removed(rows) and len(got) > 30


def test_purge_swaps_the_table_once_and_the_stream_goes_on(spark, odd, tmp_path):
    out = str(tmp_path / "landed")
    removed = fj.withheld_post_purge(spark, odd, out)
    feed = read_feed(spark, f"{odd}/feed_posts.parquet")
    rows = [(r["post_id"], r["arrived_at"], r["user_id"], r["text"], r["repost_of"]) for r in feed.collect()]
    expected = _removed(rows)
    assert sorted((r["post_id"], r["withheld_id"], r["steps"]) for r in removed.collect()) == expected and expected
    gone = {p for p, _, _ in expected}
    kept = feed.where("text is not null").where(~feed.post_id.isin(gone))

    def purged():
        posts = landing.read_posts(spark, out)
        return posts.exceptAll(kept).isEmpty() and kept.exceptAll(posts).isEmpty()

    assert purged()
    assert landing.purge_withheld(spark, out).isEmpty() and purged()
    landing.run_landing(spark, f"{odd}/feed_posts.parquet", out, names=["posts", "rejects"])  # nothing new
    assert purged() and landing.read_rejects(spark, out).count() == feed.where("text is null").count()
