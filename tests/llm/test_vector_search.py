import random

import pytest
from pyspark.sql import functions as F

from postlens.llm import vector_search


def brute(rows, k):
    items = {}
    for i, v in rows:
        if i is not None and v is not None and None not in v:
            items[i] = min(items.get(i, v), v)
    found = []
    for q, a in items.items():
        if q % 4 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), i) for i, b in items.items() if i != q)
            found += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(found)


def searched(spark, rows, k):
    df = spark.createDataFrame(rows, "id long, v array<long>").repartition(3)
    return sorted(map(tuple, vector_search.search(df, "id", F.col("v"), F.col("id") % 4 == 0, k).collect()))


@pytest.mark.parametrize("size", [1, 300, 2**40])
def test_equals_brute_force(spark, monkeypatch, size):
    for name, value in (("SAMPLE", 100), ("PIVOTS", 5), ("CELL", 16), ("BLOCK", 8), ("STRETCH", 4)):
        monkeypatch.setattr(vector_search, name, value)
    pick = random.Random(6)
    small = min(size, 2**28)
    centres = [[pick.randrange(-size, size + 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [c // 2**12 * (size > 2**20) + c * (size <= 2**20) + pick.randrange(-small, small + 1) // 4
                 for c in pick.choice(centres)]) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]  # one vector many times
    rows += [(8, [1, 2]), (12, None), (2000, [1, None]), (None, [1]), (2004, []), (2005, [0] * 6), (2008, [5])]
    assert searched(spark, rows, 5) == brute(rows, 5)


def test_few_items(spark):
    assert searched(spark, [], 3) == searched(spark, [(4, None)], 3) == searched(spark, [(4, [1])], 3) == []
    assert searched(spark, [(4, [1]), (5, [2]), (8, [3])], 3) == [(4, 1, 8, 3), (4, 2, 5, 2), (8, 1, 5, 6), (8, 2, 4, 3)]
