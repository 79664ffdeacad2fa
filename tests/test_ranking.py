"""The distributed rank against a sort in Python, with groups that span
partition boundaries and uneven group sizes."""

from __future__ import annotations

import random

from postlens.operators.ranking import global_rank, rank_by_ranges


def test_global_rank_matches_sort(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c"]) if i % 5 else "a", i * 3 + rng.randrange(3))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "grp string, key long").repartition(7)
    ranked = global_rank(df, ["key"], "pos", group=["grp"], num_partitions=5).collect()
    expected = {}
    for grp in {g for g, _ in rows}:
        keys = sorted(k for g, k in rows if g == grp)
        expected.update({(grp, k): i + 1 for i, k in enumerate(keys)})
    assert {(r["grp"], r["key"]): r["pos"] for r in ranked} == expected


def test_global_rank_without_groups(spark):
    rows = [(k,) for k in random.Random(3).sample(range(100_000), 3000)]
    ranked = global_rank(spark.createDataFrame(rows, "key long"), ["key"], num_partitions=6).collect()
    expected = {k: i + 1 for i, (k,) in enumerate(sorted(rows))}
    assert {r["key"]: r["rank"] for r in ranked} == expected


def test_rank_by_ranges_matches_sort(spark):
    rng = random.Random(5)
    keys = rng.sample(range(-10**6, 10**6), 1500) + [2**60, 2**60 + 1, 2**60 + 2]  # equal as doubles
    rows = [("b" if i % 7 == 0 else "a", k) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "grp string, key long").repartition(5)
    for ranges in (1, 2, 9):
        ranked = rank_by_ranges(df, "key", "pos", group=["grp"], ranges=ranges).collect()
        expected = {(g, k): i + 1 for g in "ab" for i, k in enumerate(sorted(k for h, k in rows if h == g))}
        assert len(ranked) == len(rows) and {(r["grp"], r["key"]): r["pos"] for r in ranked} == expected
    assert {r["key"]: r["rank"] for r in rank_by_ranges(df.drop("grp"), "key").collect()} == {
        k: i + 1 for i, k in enumerate(sorted(keys))}
    assert rank_by_ranges(df.limit(0), "key").count() == 0
