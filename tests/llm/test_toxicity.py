import random

import pytest
from pyspark.sql import functions as F

from postlens.llm import toxicity


def brute_segments(scores):
    """Split at the best segment, again and again."""
    best = max(((sum(scores[a:b]), a - b, -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
               default=(0,))
    if best[0] <= 1e-9:
        return []
    a, b = best[3:]
    return [*brute_segments(scores[:a]), (a, b, best[0]), *[(x + b, y + b, s) for x, y, s in brute_segments(scores[b:])]]


def test_segments_equal_brute_force():
    pick = random.Random(2)
    for _ in range(300):
        scores = [pick.choice([-0.3, -0.3, -0.3, pick.random()]) for _ in range(pick.randrange(30))]
        found = toxicity.maximal_segments([(i, s) for i, s in enumerate(scores) if s > 0], 0.3)
        expected = brute_segments(scores)
        assert [x[:2] for x in found] == [x[:2] for x in expected]
        assert [x[2] for x in found] == pytest.approx([x[2] for x in expected])


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts; the insults stand for toxic words."""
    pick = random.Random(4)
    plain = [a + b for a in "ka lo mi nu re so tu va".split() for b in "ban del fir gos hum jek".split()]
    rows = []
    for i in range(1200):
        words, toxic = pick.choices(plain, k=pick.randrange(5, 200)), i % 6 == 0
        if toxic:
            for _ in range(max(2, len(words) // 20)):
                words.insert(pick.randrange(len(words)), pick.choice(["numskull", "Blockhead", "blockheaded"]))
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_documents(labelled):
    train, test = labelled.where("doc_id % 5 > 0"), labelled.where("doc_id % 5 = 0")
    model = toxicity.fit(labelled.drop("toxic"), train.select("doc_id", "toxic"), "doc_id", "text", "toxic")
    found = toxicity.toxicity(test, "doc_id", F.col("text"), model).join(test, "doc_id").collect()
    assert len(found) == 240
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in found) >= 235
    assert all(r.passages for r in found if r.toxic)


def test_odd_rows(table, labelled):
    model = toxicity.fit(labelled, labelled.select("doc_id", "toxic"), "doc_id", "text", "toxic")
    rows = [(1, None, "s"), (2, "", "s"), (3, "!!", "s"), (4, "numskull " * 30_000, "s"), (4, "numskull " * 30_000, "s")]
    found = toxicity.toxicity(table(rows), "doc_id", F.col("text"), model).collect()
    scores = sorted((r.doc_id, r.score, len(r.passages)) for r in found)
    assert len(found) == 5 and scores[3] == scores[4] and scores[3][1] > 0.9 and scores[3][2] == 1
    assert scores[0][1:] == scores[1][1:] == scores[2][1:] and scores[0][1] < 0.5
    assert toxicity.toxicity(table([]), "doc_id", F.col("text"), model).count() == 0


def test_one_class_alone_gives_a_model_that_finds_nothing(labelled):
    for labels in (labelled.where("toxic = 0"), labelled.where("toxic = 1"), labelled.where("false")):
        model = toxicity.fit(labelled, labels.select("doc_id", "toxic"), "doc_id", "text", "toxic")
        assert not model.gains and model.score(model.evidence(*model.passages("numskull"))) < 0.5
