import random
import re

from pyspark.sql import functions as F

from postlens.llm import jobs, license_scan

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
MIT = next(text for label, text in license_scan.TEMPLATES if label == "mit" and len(text) > 200).replace("{", "").replace("}", "")


def places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_all_places_of_the_phrases_are_found(table):
    pick = random.Random(2)
    words = [w for p in PHRASES for w in p.split()] + ["CC", "By", "é", "byé", "Key", "x1", "reserveİd"]
    texts = ["".join(w + pick.choice([" ", "-", "\n", ". ", "\t("]) for w in pick.choices(words, k=pick.randrange(60))) for _ in range(300)]
    texts += [None, "", "...", "cc by", "cc by", "CC-BY cc by", "general public license " * 3000]
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    got = {r.doc_id: (r.n_words, [tuple(p) for p in r.places]) for r in license_scan.licenses(table(rows), "doc_id", F.col("text")).collect()}
    assert got == {i: places(t) for i, t, _ in rows}
    assert license_scan.licenses(table([]), "doc_id", F.col("text")).collect() == []


def test_licences_are_recognised_with_small_changes_but_not_without_a_key_phrase(table):
    texts = [f"Some words first.\n{MIT}", MIT.replace("associated documentation", "documentation").upper(),
             MIT.replace("free of charge", "for a fee"), "permission granted to any person to deal in software",
             "Released under the MIT License.", "This mit is licensed"]
    got = {r.doc_id: {(f.label, f.start) for f in r.found} for r in license_scan.licenses(
        table([(i, t, "s") for i, t in enumerate(texts)]), "doc_id", F.col("text")).collect()}
    assert {i: {label for label, _ in found} for i, found in got.items()} == {0: {"mit"}, 1: {"mit"}, 2: set(), 3: set(), 4: {"mit"}, 5: set()}
    assert min(start for _, start in got[0]) == 3


def test_labels_are_joined(spark, tmp_path, table):
    table([(1, "CC BY-NC 4.0, licensed under CC BY-NC. All rights reserved", "s"), (2, None, "s")]).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in jobs.license_notices(spark, str(tmp_path)).collect())
    assert got == [(1, 13, 3, 0, 10, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0), (2, 0, 0, None, None, "", "", 0.0)]
