"""Licences and rights notices in texts, found through their rarest words.

Every notice is a template: a short text with the key phrases that it cannot do
without.  How many texts hold each word of the templates is counted over the whole
table, and each template is indexed by its rarest words and by the rarest word of each
key phrase, with their positions.  A text's own words are looked up there; every
hit says where the template would have to start.  Hits that agree on it are
gathered, and the notice is reported if they carry enough of the index's weight and
every key phrase stands there word for word.

All work is done by DataFrame functions.  Each text is split into words twice; only
the few words that the index holds are shuffled.  The index has a few rows per
template, whatever the size of the table.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words, after A-Z are lower case.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Label and text of each notice; key phrases stand in braces.
NOTICES = (
    ("cc-by", "{CC BY}"),
    ("gpl", "{General Public License}"),
    ("reserved", "{All rights reserved}"),
)
TEMPLATES = (
    ("mit", "Released under the {MIT License}"),
    ("apache-2.0", "Licensed under the {Apache License}, {Version 2.0}"),
    ("cc-by-nc", "Licensed under {CC BY-NC}"),
    ("gpl-3.0", "Licensed under the GNU {General Public License}, {version 3}"),
    ("mit", """{Permission is hereby granted, free of charge}, to any person obtaining a copy of this
     software and associated documentation files (the "Software"), to {deal in the Software without
     restriction}, including without limitation the rights to use, copy, modify, merge, publish, distribute,
     sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
     to do so, subject to the following conditions"""),
    ("isc", """{Permission to use, copy, modify}, and/or distribute this software for any purpose with or
     without fee is hereby granted, provided that the above copyright notice and {this permission notice
     appear in all copies}"""),
    ("bsd", """{Redistribution and use in source and binary forms}, with or without modification, are permitted
     provided that the following conditions are met: {Redistributions of source code must retain} the above
     copyright notice, this list of conditions and the following disclaimer"""),
    ("mpl-2.0", """{This Source Code Form is subject to} the terms of the {Mozilla Public License}, v. 2.0. If a
     copy of the MPL was not distributed with this file, You can obtain one"""),
)
#: Rarest words by which a template is indexed, besides those of its key phrases.
RARE = 6
#: Words by which a notice may be longer or shorter than its template.
SLACK = 6
#: Share of its index's weight that a notice needs.
ENOUGH = 0.5

Phrase = tuple[int, list[str]]


def parsed(text: str) -> tuple[list[str], list[Phrase]]:
    """A template's words, and its key phrases with their places."""
    words, phrases = [], []
    for part in re.split(r"(\{[^}]*\})", text):
        own = re.findall(r"[a-z0-9]+", part.lower())
        if part.startswith("{"):
            phrases.append((len(words), own))
        words += own
    return words, phrases


def _lower(text: Column) -> Column:
    # the Kelvin sign is the one letter outside ASCII whose lower case is an ASCII letter
    return F.lower(F.replace(text, F.lit("K"), F.lit("å")))


def _words(text: Column) -> Column:
    """An empty string, the text's words, and an empty string."""
    return F.split(F.concat(F.lit(" "), _lower(F.coalesce(text, F.lit(""))), F.lit(" ")), GAP)


def _index(docs: DataFrame, text: Column, templates: list[tuple[list[str], list[Phrase]]]) -> list[tuple]:
    """(word, template, at, weight, phrase's start, phrase) for the rarest words of every
    template, ``at`` being the word's position there."""
    vocabulary = sorted({w for words, _ in templates for w in words})
    found = docs.select(F.explode(F.array_intersect(_words(text), F.array(*map(F.lit, vocabulary)))).alias("word"))
    # a row per template word at most
    often = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    rows = docs.count()

    def weight(word: str) -> float:
        return math.log((rows + 1) / (often.get(word, 0) + 1)) + 1

    index = []
    for number, (words, phrases) in enumerate(templates):
        own = {}
        for start, phrase in phrases:
            at = max(range(len(phrase)), key=lambda i: (weight(phrase[i]), -i))
            own[start + at] = (start, " ".join(phrase))
        once = [i for i, w in enumerate(words) if words.index(w) == i]
        if len(words) > len(phrases[0][1]):
            for at in sorted(once, key=lambda i: (-weight(words[i]), i))[:RARE]:
                own.setdefault(at, (None, None))
        index += [(words[at], number, at, weight(words[at]), *phrase) for at, phrase in own.items()]
    return index


def licenses(docs: DataFrame, key: str, text: Column, notices: tuple = NOTICES, templates: tuple = TEMPLATES) -> DataFrame:
    """Per row: key, n_words, places and found.

    ``places`` lists every place (start, label) of the ``notices``, which are single key
    phrases, by start; ``found`` lists the licences of ``templates`` as (label, start,
    score), score being the share of the index's weight that agrees on the place.
    Words are runs of letters of any script and ASCII digits, counted from 0.
    Null and empty texts have no words; repeated rows and null keys each give a row."""
    both = [parsed(t) for _, t in (*notices, *templates)]
    labels = F.array(*[F.lit(label) for label, _ in (*notices, *templates)])
    spark, index = docs.sparkSession, _index(docs, text, both)
    rows = spark.createDataFrame(index, "word string, template int, at int, weight double, first int, phrase string")
    total = F.array(*[F.lit(sum(r[3] for r in index if r[1] == n)) for n in range(len(both))])
    n_phrases = F.array(*[F.lit(len(phrases)) for _, phrases in both])
    reach = max(len(phrase) for _, phrases in both for _, phrase in phrases)

    # exploded with its own array beside it, so that a hit can show the words around it
    split = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), _words(text).alias("words"))
    lead = F.least(F.col("pos"), F.lit(reach))
    hits = (split.select("row", "key", "words", F.posexplode("words").alias("pos", "word"))
            .where(F.col("word").isin(sorted({r[0] for r in index})) | ((F.col("word") == "") & (F.col("pos") > 0)))
            .select("row", "key", "word", (F.col("pos") - 1).alias("pos"), lead.alias("lead"),
                    F.when(F.col("word") != "", F.slice("words", F.col("pos") - lead + 1, lead + reach)).alias("near")))

    # a key phrase begins so many words before its rarest one
    before = F.col("at") - F.col("first")
    verified = (F.col("lead") >= before) & (F.array_join(F.slice(
        "near", F.col("lead") - F.least("lead", before) + 1, F.size(F.split("phrase", " "))), " ") == F.col("phrase"))
    looked_up = (hits.join(F.broadcast(rows), "word", "left")
                 .select("row", "key", "template", "at", "weight", (F.col("pos") - F.col("at")).alias("start"),
                         F.when(F.col("word") == "", F.col("pos")).alias("n_words"), F.when(verified, F.col("first")).alias("phrase")))

    base = F.col("template") < len(notices)
    # every start lies in two overlapping stretches, one of which holds all that is near it
    stretch = F.floor(F.col("start") / SLACK)
    agreed = (looked_up.withColumn("stretch", F.explode(F.when(base | F.col("template").isNull(), F.array("start"))
                                                        .otherwise(F.array(stretch, stretch - 1))))
              .groupBy("row", "template", "stretch", "at")
              .agg(F.max("key").alias("key"), F.max("n_words").alias("n_words"), F.max("weight").alias("weight"),
                   F.min(F.when(F.col("phrase").isNotNull(), F.col("start"))).alias("start"), F.max("phrase").alias("phrase"))
              .groupBy("row", "template", "stretch")
              .agg(F.max("key").alias("key"), F.max("n_words").alias("n_words"), F.min("start").alias("start"),
                   F.count("phrase").alias("phrases"), F.sum("weight").alias("weight")))
    score = F.least(F.lit(1.0), F.col("weight") / F.get(total, F.col("template")))
    whole = (F.col("phrases") == F.get(n_phrases, F.col("template"))) & (score >= ENOUGH)
    label = F.get(labels, F.col("template"))
    return (agreed.groupBy("row").agg(
        F.max("key").alias(key), F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_list(F.when(whole & base, F.struct(F.col("start").cast("long").alias("start"), label.alias("label"))))).alias("places"),
        F.array_sort(F.collect_set(F.when(whole & ~base, F.struct(
            label.alias("label"), F.col("start").cast("long").alias("start"), score.alias("score"))))).alias("found"))
            .withColumn("found", F.filter("found", _best_of_place)).drop("row"))


def _best_of_place(found: Column, at: Column) -> Column:
    """Whether a notice is the last, and so the best, of its label and start."""
    after = F.get("found", at + 1)
    return ~F.coalesce((after["label"] == found["label"]) & (after["start"] == found["start"]), F.lit(False))
