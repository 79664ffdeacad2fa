"""Geo line parsing against DuckDB statements, hand-written lines, and the
k-means quality laws checked by brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from postlens.operators import clustering as cl
from postlens.operators import geo
from postlens.plans import geo_jobs as gj
from postlens.sources.tables import read_text_lines

GEO_QUERIES = ["geo_point_ingest", "geo_message_ingest", "geo_line_parse", "geo_rejects",
               "geo_out_of_range", "text_line_scan"]


LINES = [
    # line, spam, message, last_field, point?
    ("1.5,2,10,7,0,plain", 0, "plain", "plain", True),
    ("1.5,2,10,7,no flag", None, "no flag", "no flag", True),
    ("1.5,2,10,7,well, done", None, "well, done", " done", True),
    ("1.5,2,10,7,1,ends,", 1, "ends,", "ends", True),
    ("1.5,2,10,7,1", None, "1", "1", True),
    ("1.5,2,10,7,1\r", None, "1", "1", True),
    (" +12.5 ,-1.68e+01,10,7,x", None, "x", "x", True),
    ("abc,2,10,7,bad", None, None, "bad", False),
    ("NaN,2,10,7,bad", None, None, "bad", False),
    ("1,,10,7,bad", None, None, "bad", False),
    ("1,2", None, None, "2", True),
    ("", None, None, "", False),
    ("1,2,x,7,m", None, None, "m", True),
    ("1e999,2,3,4,m", None, None, "m", False),
]


def test_hand_written_lines(spark):
    rows = [(i + 1, "f", i + 1, c[0]) for i, c in enumerate(LINES)]
    df = spark.createDataFrame(rows, "line_id long, source_file string, line_no long, line string")
    got = {r["line_id"]: r for r in geo.parsed_lines(df).collect()}
    for i, (line, spam, message, last, point) in enumerate(LINES):
        r = got[i + 1]
        assert r["is_point"] == point, line
        assert r["last_field"] == last, line
        if message is None:
            assert r["reason"] is not None, line
        else:
            assert r["reason"] is None, line
            assert (r["spam"], r["message"]) == (spam, message), line
    assert (got[7]["x"], got[7]["y"]) == (12.5, -16.8)


def _brute_force_cost(pts: np.ndarray, k: int, restarts: int = 40, seed: int = 0) -> float:
    """Lowest cost of Lloyd's algorithm from many k-means++ starts (numpy)."""
    rng = np.random.default_rng(seed)
    best = np.inf
    for _ in range(restarts):
        centres = [pts[rng.integers(len(pts))]]
        for _ in range(1, k):
            d2 = np.min(((pts[:, None, :] - np.array(centres)[None]) ** 2).sum(-1), axis=1)
            centres.append(pts[rng.choice(len(pts), p=d2 / d2.sum())])
        c = np.array(centres)
        for _ in range(100):
            lab = ((pts[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
            new = np.array([pts[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, ((pts - c[lab]) ** 2).sum())
    return best


@pytest.fixture(scope="module")
def sf001_clusters(spark, sf001):
    return gj.GeoClustering(spark, sf001)


def test_kmeans_laws(sf001_clusters):
    run = sf001_clusters
    a = run.assigned.select("x", "y", "cluster", "dist2").toPandas()
    c = np.array(run.clusters.centres)
    pts = a[["x", "y"]].to_numpy()
    d2 = ((pts[:, None, :] - c[None]) ** 2).sum(-1)
    # each point's cluster is its nearest centre (ties may take either)
    own = d2[np.arange(len(pts)), a["cluster"].to_numpy()]
    assert np.all(own <= d2.min(1) + 1e-9)
    assert np.allclose(own, a["dist2"].to_numpy())
    # no cluster is empty and each centre is the mean of its points
    for j in range(4):
        members = pts[a["cluster"].to_numpy() == j]
        assert len(members) > 0
        assert np.allclose(members.mean(0), c[j], atol=1e-6)
    # clusters are numbered by ascending centre x, then y
    assert [tuple(x) for x in c] == sorted(tuple(x) for x in c)
    # cost within 1% of the best of many restarts
    assert own.sum() <= 1.01 * _brute_force_cost(pts, 4)


def test_kmeans_outputs_agree(spark, sf001_clusters):
    run = sf001_clusters
    centres = run.centres().orderBy("cluster").collect()
    sizes = run.assigned.groupBy("cluster").count().orderBy("cluster").collect()
    assert [r["size"] for r in centres] == [r["count"] for r in sizes]
    total = cl.cost(run.assigned).first()
    assert total["points"] == sum(r["size"] for r in centres)
    assert total["cost"] == pytest.approx(run.clusters.cost, rel=1e-9)


def test_posts_by_cluster_is_a_stable_sort(spark, sf0001):
    got = gj.posts_by_cluster(spark, sf0001).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    keys = [(r["cluster"], r["line_id"]) for r in got]
    assert keys == sorted(keys)


def test_k_sweep_laws(spark, sf0001):
    sweep = {r["k"]: r for r in gj.kmeans_k_sweep(spark, sf0001).collect()}
    assert sorted(sweep) == list(range(2, 9))
    pts = (geo.geo_points(spark.read.parquet(f"{sf0001}/geo_lines.parquet"))
           .select("x", "y").toPandas().to_numpy())
    for k, r in sweep.items():
        assert r["smallest_size"] >= 1
        assert r["cost"] <= 1.01 * _brute_force_cost(pts, k, restarts=25, seed=k)


def test_cluster_profile_counts(spark, sf0001):
    prof = gj.cluster_profile(spark, sf0001).collect()
    parsed = gj.geo_line_parse(spark, sf0001)
    points = gj.geo_point_ingest(spark, sf0001)
    assert sum(r["points"] for r in prof) == points.count()
    assert sum(r["parsed"] for r in prof) == parsed.join(points, "line_id", "left_semi").count()
    for r in prof:
        assert r["spam"] + r["not_spam"] + r["unflagged"] == r["parsed"]


def test_cluster_hashtags_ranked(spark, sf0001):
    rows = gj.cluster_hashtags(spark, sf0001).collect()
    assert rows
    for cluster in {r["cluster"] for r in rows}:
        ranked = sorted((r for r in rows if r["cluster"] == cluster), key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
        assert [(-r["n"], r["tag"]) for r in ranked] == sorted((-r["n"], r["tag"]) for r in ranked)


def test_returns_inside_a_line_are_no_line_ends(spark):
    rows = [(1, "1,2,12\r,7,m"), (2, "1,2\r\r"), (3, "1,2\r,12,7,m"), (4, "1,2\r"), (5, "1,2,12,7,m\r")]
    lines = spark.createDataFrame([(i, "f", i, t) for i, t in rows], "line_id long, source_file string, line_no long, line string")
    assert {r.line_id for r in geo.geo_line_parse(lines).collect()} == {5}
    assert {r.line_id for r in geo.geo_points(lines).collect()} == {1, 4, 5}


def test_widely_spread_points_can_be_clustered(spark):
    points = spark.range(200_000).selectExpr("id as line_id", "(id % 500) * 10d as x", "floor(id / 500) * 10d as y")
    model = cl.fit_clusters(points, 4)
    assert model.k == 4 and model.cost > 0


def test_text_files_become_numbered_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("x,y\r\n1,2,3,4,é\n".encode())
    (tmp_path / "b.txt").write_bytes(b"\n5,6")
    found = read_text_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [(r.line_id, r.source_file[-5:], r.line_no, r.line) for r in found] == [
        (1, "a.txt", 1, "x,y"), (2, "a.txt", 2, "1,2,3,4,é"), (3, "b.txt", 1, ""), (4, "b.txt", 2, "5,6")]
    assert {r.line_id for r in geo.geo_points(read_text_lines(spark, str(tmp_path))).collect()} == {2, 4}


def test_saved_clusters_serve_other_jobs(spark, sf0001, sf001_clusters):
    """One model, fitted on another folder, assigns points in every job."""
    model, saved = sf001_clusters.clusters, sf001_clusters.model_dir
    assert cl.load_clusters(spark, saved) == model
    centres = np.array(model.centres)
    points = {r["line_id"]: int(((centres - (r["x"], r["y"])) ** 2).sum(1).argmin())
              for r in gj.geo_point_ingest(spark, sf0001).collect()}
    assert {r["line_id"]: r["cluster"] for r in gj.message_cluster_pairs(spark, sf0001, saved).collect()} == points
    expected, tags, users = {}, {}, {}
    for r in gj.geo_line_parse(spark, sf0001).collect():
        cluster = points[r["line_id"]]
        users.setdefault(cluster, set()).add(r["user_id"])
        for token in r["message"].split(" "):
            if token.startswith("#"):
                tags[cluster, token[1:]] = tags.get((cluster, token[1:]), 0) + 1
        if r["ts_ms"] < gj.LAST_MS:
            counts = expected.setdefault(r["ts_ms"] // gj.SHIFT_MS * 1800, [0] * 4)
            counts[cluster] += 1
    rows = gj.cluster_shift_per_window(spark, sf0001, saved).withColumn("s", F.unix_seconds("window_start")).collect()
    assert {(r["s"], r["cluster"]): (r["points"], r["window_points"], r["share"]) for r in rows} == {
        (s, i): (n, sum(counts), n / sum(counts)) for s, counts in expected.items() for i, n in enumerate(counts)}
    assert all(tags[r["cluster"], r["tag"]] == r["n"] for r in gj.cluster_hashtags(spark, sf0001, saved).collect())
    assert {r["cluster"]: r["users"] for r in gj.cluster_profile(spark, sf0001, saved).collect()} == {
        c: len(u) for c, u in users.items()}


def test_spam_flags_come_from_a_saved_model(spark, tmp_path):
    # made-up lines: messages with "win" are flagged as spam
    texts = [(f"1,2,3,4,{i % 2},{'win now' if i % 2 else 'see you'} {i % 5}") for i in range(200)]
    texts += ["1,2,3,4,now win", "1,2,3,4,you see", "1,2,3,4,   ", "bad"]
    spark.createDataFrame([(i, "f", i, t) for i, t in enumerate(texts)],
                          "line_id long, source_file string, line_no long, line string").write.parquet(f"{tmp_path}/geo_lines.parquet")
    got = {r["line_id"]: (r["message"], r["predicted_spam"]) for r in gj.spam_flag_fill(spark, str(tmp_path)).collect()}
    assert got == {200: ("now win", 1), 201: ("you see", 0), 202: ("   ", 0)}


def test_a_fit_that_still_moves_says_so(spark):
    rng = np.random.default_rng(4)
    points = spark.createDataFrame(rng.random((500, 2)).tolist(), "x double, y double")
    with pytest.warns(UserWarning, match="still moved after 1 rounds"):
        (centres, cost, _, _), = cl._refine_many(points, [np.array([[0.1, 0.1], [0.2, 0.1]])], 1)
    pts = np.array(points.collect())
    assert cost == pytest.approx(((pts[:, None] - centres[None]) ** 2).sum(-1).min(1).sum())


def test_settled_cells_hold_no_point_of_another_cluster(spark, monkeypatch):
    monkeypatch.setattr(cl, "GRID", 12)
    rng = np.random.default_rng(5)
    pts = np.concatenate([rng.normal(c, 1, (900, 2)) for c in ((0, 0), (4, 1), (1, 5))] + [[[1e6, -3e5]], [[0, 0]] * 50])
    table = cl._in_cells(spark.createDataFrame(pts.tolist(), "x double, y double"), np.insert(pts, 0, 1, axis=1))
    (cost, centres), = cl._settle(table, [pts[[0, 1000, 2000, 2700]]])
    near = ((pts[:, None] - centres[None]) ** 2).sum(-1)
    assert cost == pytest.approx(near.min(1).sum(), rel=1e-6)
    assert np.allclose([pts[near.argmin(1) == j].mean(0) for j in range(4)], centres, atol=1e-6)


def test_the_report_prints_cost_and_rejected_lines(spark, sf0001, capsys, tmp_path):
    gj.geo_cluster_report(spark, sf0001, f"{tmp_path}/report")
    said, total = capsys.readouterr().out, spark.read.parquet(f"{tmp_path}/report/cost").first()
    rejected = spark.read.parquet(f"{tmp_path}/report/rejected").count()
    assert f"{rejected} lines rejected; {total['points']} points in 4 clusters, cost {total['cost']}" in said
    assert "k-means model: " in said and f"report: {tmp_path}/report" in said
