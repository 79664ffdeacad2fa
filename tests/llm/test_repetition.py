import random
import re

import numpy as np
from pyspark.sql import functions as F

from postlens.llm import repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    """The measures by comparing all windows."""
    words = WORD.findall(text or "")
    seen, covered = {}, set()
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i:i + 5]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            covered |= {i + k for i in places for k in range(5)}
    longest = 0
    for n in range(5, len(words)):
        grams = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        if len(grams) == len(set(grams)):
            break
        longest = n
    full = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(full) - len(set(full)), len(covered), longest)


def test_measures_equal_brute_force(table):
    pick = random.Random(5)
    texts = [None, "", "   ", "a " * 60, "one two three four five " * 2, "é x   #$ | <b>\n\nx\nx\n \n", "a\x0bb\x1cc"]
    texts += [" ".join(pick.choices("ab\ncd", k=pick.randrange(90))) for _ in range(150)]
    texts += ["x y z w v u", "x y z w v u", "u x y z w v"]  # repeats between documents don't count
    found = repetition.repetition(table([(i, t, "s") for i, t in enumerate(texts)]), F.col("text"),
                                  doc_id=F.col("doc_id"), size=F.col("size"))
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.longest_repeat) == brute(t), t
        assert sum(s.end - s.start for s in r.repeats) == r.n_repeat_words


def test_very_long_repeats_and_neighbouring_documents():
    words = np.array([7] * 50_000 + [7] * 50_000)
    docs = np.repeat([0, 1], 50_000)
    found = repetition.repeat_lengths(words, docs)
    assert found[0] == found[50_000] == 49_999 and found[49_995] == 5 and found[49_996] == 0


def test_verdict(table):
    clean = " ".join(f"w{i}" for i in range(1000))
    rows = [(1, clean, "s"), (2, "too short", "s"), (3, "spam spam " * 50, "s"), (4, clean + " " + " ".join(clean.split()[:101]), "s"),
            (5, None, "s")]
    failed, kept = repetition.verdict()
    found = repetition.repetition(table(rows), F.col("text"), doc_id=F.col("doc_id"))
    assert {r[0]: (r[1], r[2]) for r in found.select("doc_id", failed, kept).collect()} == {
        1: (False, True), 2: (True, False), 3: (True, False), 4: (False, False), 5: (True, False)}
    assert repetition.repetition(table([]), F.col("text")).count() == 0
