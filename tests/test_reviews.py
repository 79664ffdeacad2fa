"""Review parsing, features, split and the SVM: DuckDB statements where SQL
states the answer, brute force (a pure-Python Murmur3) where it hashes, and
an exact dual solver for the training objective."""

from __future__ import annotations

import struct
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from postlens.operators import reviews as rv
from postlens.plans import review_jobs as rj

SQL_QUERIES = ["labeled_text_ingest", "review_rejects", "train_test_split",
               "review_label_conflicts", "token_label_counts"]


def _mix(h: int, k: int) -> int:
    k = (k * 0xCC9E2D51) & 0xFFFFFFFF
    k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
    k = (k * 0x1B873593) & 0xFFFFFFFF
    h ^= k
    h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
    return (h * 5 + 0xE6546B64) & 0xFFFFFFFF


def spark_murmur3(s: str, seed: int = 42) -> int:
    """Murmur3 x86 32-bit as Spark hashes strings: 4-byte little-endian
    words, then each leftover byte (sign-extended) as a round of its own."""
    data = s.encode("utf-8")
    h = seed
    aligned = len(data) - len(data) % 4
    for i in range(0, aligned, 4):
        h = _mix(h, struct.unpack_from("<I", data, i)[0])
    for b in data[aligned:]:
        h = _mix(h, (b - 256 if b > 127 else b) & 0xFFFFFFFF)
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def bucket(token: str) -> int:
    return spark_murmur3(token) % 100_000


def java_split(text: str) -> list[str]:
    if text == "":
        return [""]
    return text.rstrip(" ").split(" ") if text.rstrip(" ") else []


def test_murmur3_matches_known_buckets():
    known = {"": 93372, "a": 73170, "good": 86168, "movie": 1305, "Movie": 23733,
             "bad.": 93935, "great": 54260, "é": 6806, "terrible!": 14876}
    assert {t: bucket(t) for t in known} == known


@pytest.fixture(scope="module")
def valid_sf0001(spark, sf0001):
    return {r["line_id"]: (r["sentence"], r["label"])
            for r in rj.labeled_text_ingest(spark, sf0001).collect()}


def test_hashing_tf_brute_force(spark, sf0001, valid_sf0001):
    expected = set()
    for lid, (sentence, _) in valid_sf0001.items():
        counts = {}
        for t in java_split(sentence):
            counts[bucket(t)] = counts.get(bucket(t), 0) + 1
        expected |= {(lid, b, n) for b, n in counts.items()}
    got = {(r["line_id"], r["bucket"], r["n"]) for r in rj.hashing_tf(spark, sf0001).collect()}
    assert got == expected


def test_labeled_examples_sorted_and_consistent(spark, sf0001, valid_sf0001):
    for r in rj.labeled_examples(spark, sf0001).collect():
        sentence, label = valid_sf0001[r["line_id"]]
        assert r["label"] == label
        assert r["buckets"] == sorted(r["buckets"])
        counts = {}
        for t in java_split(sentence):
            counts[bucket(t)] = counts.get(bucket(t), 0) + 1
        assert dict(zip(r["buckets"], r["counts"])) == {b: float(n) for b, n in counts.items()}


def test_semi_join_brute_force(spark, sf0001, valid_sf0001):
    split = {r["line_id"]: r["split"] for r in rj.train_test_split(spark, sf0001).collect()}

    def key(lid):
        sentence, label = valid_sf0001[lid]
        counts = {}
        for t in java_split(sentence):
            counts[bucket(t)] = counts.get(bucket(t), 0) + 1
        return label, tuple(sorted(counts.items()))

    test_keys = {key(lid) for lid, s in split.items() if s == "test"}
    expected = {(lid, split[lid] == "test") for lid in valid_sf0001 if key(lid) in test_keys}
    got = {(r["line_id"], r["in_test"]) for r in rj.test_set_semi_join(spark, sf0001).collect()}
    assert got == expected


def test_semi_join_leaks_word_order(spark):
    # made-up reviews: a test row, a reordered training copy and a relabelled one
    df = spark.createDataFrame([(1, "x y", 1.0, "test"), (2, "y x", 1.0, "train"),
                                (3, "x y", 0.0, "train")],
                               "line_id long, sentence string, label double, split string")
    got = {r["line_id"]: r["in_test"] for r in rv.evaluated(rv.with_features(df)).collect()}
    assert got == {1: True, 2: False}


def test_hash_bucket_collisions_brute_force(spark, sf001):
    valid = rj.labeled_text_ingest(spark, sf001).collect()
    by_bucket = {}
    for r in valid:
        for t in java_split(r["sentence"]):
            by_bucket.setdefault(bucket(t), set()).add(t)
    expected = {(b, len(ts), tuple(sorted(ts, key=lambda s: s.encode("utf-8"))))
                for b, ts in by_bucket.items() if len(ts) >= 2}
    got = {(r["bucket"], r["n_tokens"], tuple(r["tokens"]))
           for r in rj.hash_bucket_collisions(spark, sf001).collect()}
    assert got == expected


def _optimum(rows, reg, tol=1e-9):
    """Exact minimum of the SVM objective by dual coordinate descent."""
    n = len(rows)
    c_bound = 1.0 / (reg * n)
    x = [(np.array(b, dtype=np.int64), np.array(c, dtype=float)) for b, c, _ in rows]
    y = np.array([2 * lab - 1 for _, _, lab in rows], dtype=float)
    q = np.array([(c * c).sum() for _, c in x])
    w, a = np.zeros(100_000), np.zeros(n)
    rng = np.random.default_rng(0)
    for _ in range(5000):
        worst = 0.0
        for i in rng.permutation(n):
            if q[i] == 0:
                continue
            b, c = x[i]
            g = y[i] * (w[b] @ c) - 1
            pg = g if 0 < a[i] < c_bound else (min(g, 0) if a[i] == 0 else max(g, 0))
            worst = max(worst, abs(pg))
            if pg != 0:
                old = a[i]
                a[i] = min(max(a[i] - g / q[i], 0), c_bound)
                w[b] += (a[i] - old) * y[i] * c
        if worst < tol:
            break
    margins = np.array([w[b] @ c for b, c in x])
    return np.maximum(0, 1 - y * margins).mean() + reg / 2 * (w * w).sum()


def test_sentiment_metrics_consistent(spark, sf001):
    run = rj.SentimentRun(spark, sf001)
    m = {r["scope"]: r for r in run.metrics().collect()}
    ev = run.evaluated.collect()
    assert m["evaluated"]["positives"] + m["evaluated"]["negatives"] == len(ev)
    test_rows = [r for r in ev if r["in_test"]]
    assert m["test"]["tp"] + m["test"]["fp"] + m["test"]["tn"] + m["test"]["fn"] == len(test_rows)
    for r in ev:
        assert r["prediction"] == (1.0 if r["margin"] > 0 else 0.0)
    sample = run.sample().collect()
    assert [r["rank"] for r in sample] == list(range(1, min(100, len(ev)) + 1))
    assert [r["line_id"] for r in sample] == sorted(r["line_id"] for r in ev)[:100]


def test_reg_sweep_objectives_grow(spark, sf0001):
    sweep = rj.svm_reg_sweep(spark, sf0001).orderBy("reg").collect()
    train = [(r["buckets"], r["counts"], r["label"]) for r in rj.labelled(spark, sf0001).where("split = 'train'").collect()]
    assert [r["reg"] for r in sweep] == list(rj.SWEEP_REGS)
    assert [r["objective"] for r in sweep] == sorted(r["objective"] for r in sweep)
    assert all(r["objective"] <= 1.01 * _optimum(train, r["reg"]) for r in sweep if r["reg"] >= 0.01)


def test_the_report_prints_its_quality_and_leaves_nothing_cached(spark, sf0001, capsys, tmp_path):
    spark.catalog.clearCache()
    rj.sentiment_report(spark, sf0001, f"{tmp_path}/report").count()
    said = capsys.readouterr().out
    for r in spark.read.parquet(f"{tmp_path}/report/metrics").collect():
        assert f"{r['scope']} reviews: AUROC {r['auroc']} by prediction, {r['auroc_margin']} by margin" in said
    assert f"{spark.read.parquet(f'{tmp_path}/report/rejected').count()} lines rejected" in said
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_only_fingerprints_in_common_are_compared(spark, monkeypatch):
    rows = [(i, f"w{i % 40} w{i % 7}" if i % 3 else "", float(i % 2)) for i in range(600)]
    df = rv.with_features(spark.createDataFrame(rows, "line_id long, sentence string, label double"))
    df = df.withColumn("split", rv.split_of("line_id"))
    keys = {r["line_id"]: (r["label"], tuple(r["buckets"]), tuple(r["counts"]), r["split"]) for r in df.collect()}
    tested = {k[:3] for k in keys.values() if k[3] == "test"}
    expected = {(i, k[3] == "test") for i, k in keys.items() if k[:3] in tested}
    for bits in (20, 0):  # 0: one word, which is soon full
        monkeypatch.setattr(rv, "FILTER_BITS", bits)
        got = rv.evaluated(df).select("line_id", "in_test").collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_suspects_are_judged_by_models_that_have_not_seen_them(spark, tmp_path):
    good, bad = ["fine", "lovely", "great"], ["awful", "dull", "broken"]
    # made-up reviews; the last three are labelled wrongly
    lines = [f"{words[i % 3]} {words[(i + i // 3) % 3]} item{i}  \t{label}"
             for i in range(60) for label, words in ((1, good), (0, bad))]
    lines += ["fine great lovely great fine  \t0", "great fine lovely fine great  \t0", "awful dull broken dull awful  \t1", "  \t1", "no label"]
    rows = [(i, "made_up.txt", i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, source_file string, line_no long, line string").write.parquet(
        str(tmp_path / "review_lines.parquet"))
    got = {r["line_id"]: r for r in rj.review_label_suspects(spark, str(tmp_path)).collect()}
    assert sorted(got) == list(range(124))
    assert {i for i, r in got.items() if r["suspect"]} == {120, 121, 122}
    assert (got[120]["fold"], got[120]["margin"]) == (got[121]["fold"], got[121]["margin"])  # equal words
    assert got[123]["margin"] == 0 and {r["fold"] for r in got.values()} == set(range(5))
