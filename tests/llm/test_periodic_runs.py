import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import jobs, periodic_runs


def plain(words, repeats, least):
    """All runs, by comparing the words with themselves at every lag."""
    found, n = [], len(words)
    for q in range(1, n // repeats + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            own = words[start:i + q]
            shorter = any(all(own[k] == own[k + d] for k in range(len(own) - d)) for d in range(1, q))
            if i - start + q >= max(least, repeats * q) and not shorter:
                found.append((start, i - start + q, q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("repeats", "least"), [(4, 6), (3, 2), (5, 20)])
def test_runs_equal_those_found_at_every_lag(repeats, least):
    pick = random.Random(repeats)
    for _ in range(600):
        words = [pick.randrange(pick.choice([1, 2, 5])) for _ in range(pick.randrange(50))]
        for _ in range(pick.randrange(3)):
            at, q = pick.randrange(len(words) + 1), pick.randrange(1, 15)
            words[at:at] = words[at:at + q] * pick.randrange(1, 9)
        assert periodic_runs.find_runs(np.array(words, np.int64), repeats, least) == plain(words, repeats, least)


def test_odd_rows(table, spark):
    song = "na na na na na na hey hey"
    rows = [(None, None, "s"), (1, "", "s"), (2, " \n\t", "s"), (3, song, "s"), (3, song, "s"), (2**60 + 1, "x y z", "s"),
            (4, "ab\ncd\t" * 40_000, "s")]
    got = sorted(tuple(r) for r in periodic_runs.periodic_runs(table(rows), "doc_id", F.col("text")).select(
        F.coalesce("doc_id", F.lit(-1)), "n_words", "runs", "collapsed").collect())
    run = (3, 8, [(0, 6, 1)], "na hey hey")
    assert got == [(-1, 0, [], ""), (1, 0, [], ""), (2, 0, [], ""), run, run, (4, 80_000, [(0, 80_000, 2)], "ab cd"),
                   (2**60 + 1, 2, [], "x y z")]
    assert periodic_runs.periodic_runs(table([]), "doc_id", F.col("text")).collect() == []


def test_the_longest_run_is_reported(table):
    text = "a a a a a a x b c b c b c b c y d e f d e f d e f d e"
    found, = jobs.repeated_passages(table([(1, text, "s")])).collect()
    assert found[:6] == (1, 2, 7, 8, 2, 4000)
    assert jobs.repeated_passages(table([(1, "a b", "s")])).first()[:6] == (1, 0, None, None, None, None)
