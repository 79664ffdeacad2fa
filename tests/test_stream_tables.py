"""Tables of a stream: bounded folders, replays, merges cut short; and the windows
published while a stream runs.  The posts are made up for the tests."""

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pytest

from postlens.sources.tables import FEED_SCHEMA
from postlens.streaming import windows

NUMBERS = "n long"


def _numbers(spark, *ns):
    return spark.createDataFrame([(n,) for n in ns], NUMBERS)


def _folders(root, name="t"):
    return len(os.listdir(f"{root}/{name}"))


START = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)


def _posts():
    """Posts in order of arrival: most just written, some late, some dated ahead."""
    rnd, rows = random.Random(5), []
    for i in range(400):
        arrived = START + dt.timedelta(seconds=rnd.choice([30 * rnd.randrange(100), rnd.random() * 3000]))
        lag = rnd.choice([0, 1, 20, 200, 400, 700, -90, -2000])
        text = rnd.choice([None, "", "plain words", "#a #b", "#B #b x", "#c " * 3])
        rows.append((i, None if lag == 1 else arrived - dt.timedelta(seconds=lag), arrived, text))
    return sorted(rows, key=lambda r: r[2])


def _expected(rows):
    """Every version, counted post by post."""
    found = {}
    for _, created, arrived, text in rows:
        if text is None:
            continue
        at = (created or arrived).timestamp()
        first = int(at // 30) * 30
        for start in range(first - 270, first + 30, 30):
            for version, as_of in (("first", start + 300), ("final", start + 600)):
                if arrived.timestamp() < as_of:
                    posts, chars, tags = found.setdefault((start, version, as_of), ([], [], Counter()))
                    posts.append(1)
                    chars.append(len(text))
                    tags.update(w[1:] for w in text.split() if w.startswith("#"))
    return {k: (len(p), sum(c) // len(p), sorted(t.items(), key=lambda x: (-x[1], x[0]))[:10])
            for k, (p, c, t) in found.items()}


def _feed(spark, rows):
    columns = {"post_id": 0, "created_at": 1, "arrived_at": 2, "text": 3}
    return spark.createDataFrame(
        [tuple(r[columns[f.name]] if f.name in columns else None for f in FEED_SCHEMA.fields) for r in rows],
        FEED_SCHEMA)


def _seen(df):
    rows = [((int(r["window_start"].timestamp()), r["version"], int(r["as_of"].timestamp())),
             (r["posts"], r["avg_chars"], [tuple(t) for t in r["top_tags"]])) for r in df.collect()]
    assert len(dict(rows)) == len(rows)
    return dict(rows)


@pytest.mark.parametrize("cuts", [[], [37, 38, 150, 260, 399]])
def test_windows_are_published_as_they_close(spark, cuts):
    rows, out = _posts(), tempfile.mkdtemp(prefix="windows-")
    expected = _expected(rows)
    publish = windows.WindowPublisher(out, fan=3, keep=2)
    for batch_id, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        publish(_feed(spark, rows[a:b]), batch_id)
        if batch_id == 2:  # replayed after a restart
            publish = windows.WindowPublisher(out, fan=3, keep=2)
            publish(_feed(spark, rows[a:b]), batch_id)
        clock = rows[b - 1][2].timestamp() // 30 * 30
        if any(r[3] is not None and r[2].timestamp() >= clock for r in rows[a:b]):
            assert _seen(windows.read_window_reports(spark, out)) == {
                k: v for k, v in expected.items() if k[2] <= clock}
    assert _seen(windows.read_window_reports(spark, out, ended=True)) == expected


def test_a_stopped_stream_resumes(spark):
    rows, scratch = _posts(), tempfile.mkdtemp(prefix="windows-")
    for part in (rows[:250], rows[250:]):
        _feed(spark, part).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        query = windows.start_window_reports(spark, f"{scratch}/feed", f"{scratch}/out", "1 second")
        query.processAllAvailable()
        query.stop()
    assert _seen(windows.read_window_reports(spark, f"{scratch}/out", ended=True)) == _expected(rows)
