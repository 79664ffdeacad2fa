import random

import pytest
from pyspark.sql import functions as F

from postlens import session
from postlens.llm import line_dedup


def shingles(line):
    words = line.replace("\t", " ").replace("\r", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def found(df):
    return {r.doc_id: (r.n_lines, r.removed) for r in line_dedup.repeated_lines(df, "doc_id", F.col("text")).collect()}


def alike(a, b):
    return len(a & b) >= 0.8 * len(a | b)


def test_no_similar_lines_stay_and_every_removed_line_has_an_earlier_one(spark):
    pick = random.Random(9)
    words = [f"w{i}" for i in range(40)]
    pool = []
    for _ in range(90):
        line = pick.choices(words, k=pick.randrange(3, 60))
        for _ in range(pick.choice([1, 1, 3, 12])):
            copy = list(line)
            for _ in range(pick.randrange(3)):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            pool.append(" ".join(copy))
    pick.shuffle(pool)
    docs = [(i, "\n".join(pool[4 * i:4 * i + 4])) for i in range(len(pool) // 4)]
    df = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    got = found(df)
    sets = [(i, n, shingles(line)) for i, text in docs for n, line in enumerate(text.split("\n"))]
    sets = [(i, n, s, n in got[i][1]) for i, n, s in sets if s]
    assert sum(x[3] for x in sets) > 50
    for at, (_, _, own, removed) in enumerate(sets):
        before = [x for x in sets[:at] if alike(own, x[2])]
        assert bool(before) if removed else all(x[3] for x in before)


def test_earlier_means_a_smaller_key_however_the_table_lies(spark, tmp_path):
    """Files are read largest first."""
    same = "terms of use apply\nall of these words stand in both"
    spark.createDataFrame([(2, same + "\n" + " ".join(f"w{i}" for i in range(9000)))], "doc_id long, text string").write.parquet(f"{tmp_path}/t")
    spark.createDataFrame([(1, same)], "doc_id long, text string").write.mode("append").parquet(f"{tmp_path}/t")
    assert found(spark.read.parquet(f"{tmp_path}/t")) == {1: (2, []), 2: (3, [0, 1])}


@pytest.mark.parametrize("passes", [1, 4])
def test_lines_go_if_their_only_earlier_match_goes_too(spark, monkeypatch, passes):
    monkeypatch.setattr(line_dedup, "FIRST_PASSES", passes)
    pick = random.Random(10)
    own, lines = [f"w{i}" for i in range(60)], []
    for i in range(60):
        copy = list(own)
        if i != 3:
            copy[pick.randrange(5, 55)] = f"x{i}"
        lines.append(" ".join(copy))
    sets = [shingles(line) for line in lines]
    later = [i for i in range(60) if any(alike(sets[i], s) for s in sets[:i])]
    assert len(later) >= 56
    assert found(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")) == {1: (60, later)}


def test_odd_rows(table, spark):
    line = "one two three four five six"
    rows = [(1, None, "s"), (2, "", "s"), (3, "a b\n \na  b\nb a", "s"), (4, f"{line}\nx\n{line}\t\r", "s"), (5, "x\ny", "s"),
            (6, "long " * 50_000, "s"), (7, "w x y z u v", "s"), (7, "w x y z u v", "s")]
    got = found(table(rows))
    assert got == {3: (3, [2]), 4: (3, [2]), 5: (2, [0]), 6: (1, []), 7: (1, [])}
    with_null = spark.createDataFrame([(None, "a b\nc"), (9, "a b")], "doc_id long, text string")
    assert found(with_null) == {None: (2, []), 9: (1, [0])}
    assert found(table([])) == {}
    texts = spark.createDataFrame([("a\nb\nc", [1]), ("a\nb", []), ("a\nb", None), (None, None), ("a", [0])], "t string, r array<int>")
    assert [r[0] for r in texts.select(line_dedup.without(F.col("t"), F.col("r"))).collect()] == ["a\nc", "a\nb", "a\nb", None, ""]


def test_tokens_of_all_lines_are_counted(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a b c d e f{i}\n\nx\ty  z{i % 3}") for i in range(50)], "doc_id long, text string")
    rarity, counted = line_dedup._rarity, []
    monkeypatch.setattr(line_dedup, "_rarity", lambda lines: counted.append(lines.count()) or rarity(lines))
    assert found(docs)[49] == (2, [2])
    assert counted == [100]
    lines = line_dedup._lines(docs, "doc_id", F.col("text"))
    marks = [m for r in line_dedup._shingled(lines).collect() for m in r.marks]
    assert len(marks) == 150
    assert {i for i, often in enumerate(rarity(lines)) if often} == {m % line_dedup.BUCKETS for m in marks}


def test_texts_are_split_once(spark, monkeypatch):
    lines, calls = line_dedup._lines, []
    monkeypatch.setattr(line_dedup, "_lines", lambda *args: calls.append(args) or lines(*args))
    docs = spark.createDataFrame([(1, "a b c d e f g\nx"), (2, "a b  c d e f g\ny")], "doc_id long, text string")
    assert found(docs) == {1: (2, []), 2: (2, [0])}
    assert len(calls) == 1


def test_prefixes_are_the_first_tokens_and_rarely_need_all(spark):
    pick = random.Random(11)
    lines = [" ".join(f"w{pick.randrange(500)}" for _ in range(60)) for _ in range(80)] + ["a b c d e f g h", "x y"]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    rows = line_dedup._shingled(line_dedup._lines(docs, "doc_id", F.col("text"))).collect()
    common = {m % line_dedup.BUCKETS for r in rows[:5] for m in r.marks[:30]}
    rarity = bytes(3 if i in common else 0 for i in range(line_dedup.BUCKETS))
    got = {r.set: r.prefix for r in line_dedup._prefixes(line_dedup._lines(docs, "doc_id", F.col("text")), rarity, 0.8).collect()}
    low = 0
    for r in rows:
        tokens = sorted((4 if m % line_dedup.BUCKETS in common else int(w >= line_dedup.LOW)) << 59 | (m % 2**64) >> 5
                        for w, m in zip(r.words, r.marks))
        assert got[r.set] == tokens[:len(tokens) // 5 + 1]
        low += max(got[r.set]) < 1 << 59
    assert low > 70


def test_prefixes_are_removed_after_use(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "checkpoint_root", lambda spark: str(tmp_path))
    assert found(spark.createDataFrame([(1, "a b\nc\na b")], "doc_id long, text string")) == {1: (3, [2])}
    names = {p.name.rsplit("-", 1)[0] for p in (tmp_path / "postlens").iterdir()}
    assert "line-words" in names and "line-prefixes" not in names
