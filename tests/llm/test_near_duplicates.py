import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import near_duplicates as nd
from postlens.llm.components import components


def test_components(spark):
    pick = random.Random(1)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    links += [(pick.randrange(200, 400), pick.randrange(200, 400)) for _ in range(120)]
    root = {x: x for link in links for x in link}
    for _ in links:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, found)) == {x: r for x, r in root.items() if any(x in link and link[0] != link[1] for link in links)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def bag(text):
    words = (text or "").split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_shingles_and_similarity_equal_brute_force():
    pick = random.Random(2)
    texts = ["", "a", "a b c", "a b c d e", "x y " * 20] + [" ".join(pick.choices("abcdef", k=30)) for _ in range(40)]
    marks, times, sizes = nd._counted(*nd.shingles(texts))
    assert sizes.tolist() == [len(bag(t)) for t in texts] and times.sum() == sum(sum(bag(t).values()) for t in texts)
    ends, even = np.cumsum(sizes), np.ones(nd.BUCKETS, np.float32)
    rows = [np.stack([marks[b - n:b], times[b - n:b]]) for b, n in zip(ends, sizes, strict=True)]
    for i in range(1, len(texts)):
        for j in range(1, len(texts)):
            a, b = bag(texts[i]), bag(texts[j])
            assert nd.weighted_jaccard(rows[i], rows[j], even) == pytest.approx(sum((a & b).values()) / sum((a | b).values()))


def test_draws_agree_as_often_as_the_weighted_similarity(monkeypatch):
    monkeypatch.setattr(nd, "BANDS", 400)
    monkeypatch.setattr(nd, "ROWS", 1)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words), " ".join(words[:250]), " ".join(words[:150] * 2)]
    counted = nd._counted(*nd.shingles(texts))
    bands = nd.sampler(np.full(nd.BUCKETS, 3.0, np.float32))(*counted)
    for i, j in ((0, 1), (0, 2), (1, 2)):
        a, b = bag(texts[i]), bag(texts[j])
        assert (bands[i] == bands[j]).mean() == pytest.approx(sum((a & b).values()) / sum((a | b).values()), abs=0.08)


def test_classes(table):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    shared = " ".join(pick.choices(words, k=60))  # a passage that many documents quote
    rows, group = [], {}
    for g in range(150):
        own = pick.choices(words, k=200)
        for c in range(pick.choice([1, 1, 2, 5, 30 if g == 0 else 3])):
            copy = list(own)
            if c % 3:
                copy[pick.randrange(200)] = "changed"
            group[len(rows)] = g
            rows.append((len(rows), " ".join(copy) + (" " + shared if g % 2 else ""), "s"))
    n = len(rows)
    rows += [(n, None, "s"), (n + 1, "", "s"), (n + 2, "", "s"), (n + 3, "a b", "s"), (n + 4, "a b", "s"), (n + 5, "a c", "s"),
             (n + 6, "long " * 50_000, "s"), (n + 6, "long " * 50_000, "s"), (None, "a b", "s")]
    found = dict(map(tuple, nd.near_duplicates(table(rows), "doc_id", F.col("text")).collect()))
    first = {}
    for i, g in group.items():
        first.setdefault(g, i)
    assert {i: found[i] for i in group} == {i: first[g] for i, g in group.items()}
    assert [found[n + i] - n for i in range(7)] == [0, 1, 2, 3, 3, 5, 6] and len(found) == n + 7
    assert nd.near_duplicates(table([]), "doc_id", F.col("text")).count() == 0


@pytest.mark.parametrize("piece", [nd.PIECE, 40_000])
def test_edited_copies_of_a_late_original_are_one_class(table, monkeypatch, piece):
    # all shingles weigh the same, as in a corpus that fills all counters
    monkeypatch.setattr(nd, "rarity", lambda docs, text: np.ones(nd.BUCKETS, np.float32))
    monkeypatch.setattr(nd, "PIECE", piece)
    pick = random.Random(4)
    own, rows = [f"w{i}" for i in range(104)], []
    for i in range(400):
        copy = list(own)
        copy[pick.randrange(5, 50)], copy[pick.randrange(55, 99)] = f"x{i}", f"y{i}"
        rows.append((i, " ".join(copy)))
    rows.append((400, " ".join(own)))
    assert nd.weighted_jaccard(*(np.stack(nd._counted(*nd.shingles([rows[i][1]]))[:2]).astype(np.uint32) for i in (0, 400)),
                               np.ones(nd.BUCKETS)) > 0.8
    found = nd.near_duplicates(table([(*row, "s") for row in rows]), "doc_id", F.col("text")).collect()
    assert len(found) == 401 and {r.class_id for r in found} == {0}


def test_joining_links_what_all_pairs_would():
    pick = random.Random(5)
    texts = []
    for _ in range(12):
        text = pick.choices("abcdefgh", k=60)
        for _ in range(pick.randrange(1, 12)):
            text = list(text)
            text[pick.randrange(60)] = pick.choice("abcdefgh")
            texts.append(" ".join(text))
    pick.shuffle(texts)
    marks, times, sizes = nd._counted(*nd.shingles(texts))
    bags = [np.stack([marks[b - n:b], times[b - n:b]]).astype(np.uint32) for b, n in zip(np.cumsum(sizes), sizes, strict=True)]
    idf = np.random.default_rng(6).random(nd.BUCKETS).astype(np.float32) + 1

    def classes(links):
        root = list(range(len(texts)))
        for a, b in links:
            root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
        return root

    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if nd.weighted_jaccard(bags[i], bags[j], idf) >= 0.7]
    for known in ([], pairs[::5]):
        links = nd.joining(np.array(classes(known)), bags, idf, 0.7)
        assert set(links) <= {*pairs, *((j, i) for i, j in pairs)}
        assert classes(known + links) == classes(pairs) and 1 < len(set(classes(pairs))) < len(texts)


def test_only_documents_that_meet_send_their_shingles(table, monkeypatch):
    text, sent = " ".join(f"w{i}" for i in range(200)), []
    listed = nd.listed
    monkeypatch.setattr(nd, "listed", lambda rows, ids, on: sent.append(ids.count()) or listed(rows, ids, on))
    rows = [(i, " ".join(f"x{i}y{n}" for n in range(50)), "s") for i in range(3, 20)]
    found = nd.near_duplicates(table([(1, text, "s"), (2, text + " end", "s"), *rows]), "doc_id", F.col("text"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {1: 1, 2: 1} | {i: i for i in range(3, 20)}
    assert sent == [2]
