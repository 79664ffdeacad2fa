"""Quality rules on repetition inside a document, by suffix arrays.

The suffixes of a document's word sequence that start with a window of words
seen elsewhere in the document are sorted by prefix doubling; the longest common
prefixes of neighbours give the maximal repeated word sequences.  Their spans
are united.  A document fails if the spans cover too much of it or if one repeat
is too long.  Suffixes whose first window is unique share no repeat and are left
out of the sort, which keeps clean text cheap.

Documents are independent: tasks read rows, sort blocks of some hundred thousand words
with numpy, and shuffle nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
BLOCK_WORDS = 300_000
SYMBOLS = b"#*$%&|<>"

MEASURES = ("key long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, longest_repeat long, repeats array<struct<start:long,end:long>>")


def repeat_lengths(words: np.ndarray, docs: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each position, the length of the longest word sequence that starts
    there and occurs again in the same document; 0 if under ``window`` words.

    words: a number of 0 or more for each word; docs: each word's document, in
    ascending order from 0."""
    place = np.arange(len(words)) + docs  # each document is followed by an end mark
    text = np.full(len(words) + (docs[-1] if len(docs) else 0) + window + 1, -1, np.int64)
    text[place] = words
    out = np.zeros(len(text), np.int64)
    # fingerprints of all windows find the ones that may recur
    mixed = text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    marks = np.zeros(len(text), np.uint64)
    marks[place] = docs.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for i in range(window):
        marks[:len(text) - i] ^= mixed[i:]
        marks *= np.uint64(0xBF58476D1CE4E5B9)
        marks ^= marks >> np.uint64(31)
    whole = place[:len(words) - window + 1]
    whole = whole[docs[:len(whole)] == docs[window - 1:]] if len(words) >= window else whole[:0]
    ordered = np.sort(marks[whole])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return out[place]
    at = whole[twice[np.minimum(np.searchsorted(twice, marks[whole]), len(twice) - 1)] == marks[whole]]

    def ranked(*keys):
        """Dense ranks by keys, the first one counting most."""
        order = np.lexsort(keys[::-1])
        new = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(np.append(0, new))
        return ranks

    # Sort the suffixes by ever longer prefixes.  Where two agree so far, what follows
    # stands right after a recurring window, so no other positions need a rank.
    owner = np.zeros(len(text), np.int64)
    owner[place + 1] = docs
    owner[place] = docs
    known, end = np.union1d(at, at + window), len(text) - 1
    rank = np.zeros(len(text), np.int64)
    rank[known] = ranked(owner[known], *[text[np.minimum(known + i, end)] for i in range(window)])
    levels, width = [(window, rank)], window
    while rank[known].max() + 1 < len(known):
        longer = np.zeros(len(text), np.int64)
        longer[known] = ranked(rank[known], rank[np.minimum(known + width, end)])
        rank, width = longer, 2 * width
        levels.append((width, rank))
    suffixes = at[np.argsort(rank[at])]
    # common prefixes of neighbours, from the longest ranked prefix down to single words
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    for width, rank in reversed(levels):
        step = width * (rank[a] == rank[b])
        a += step
        b += step
    same = a > suffixes[:-1]
    for _ in range(window - 1):
        same = same & (text[a] == text[b])
        a += same
        b += same
    common = a - suffixes[:-1]
    out[suffixes] = np.maximum(np.append(common, 0), np.append(0, common))
    return out[place]


def _measured(texts: list[str]) -> pd.DataFrame:
    """The measures of some documents, without their keys."""
    raw = [t.encode() for t in texts]
    split = [b.split() for b in raw]  # of bytes: at ASCII white space only
    sizes = np.array([len(w) for w in split])
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    words = np.fromiter((numbers[w] for ws in split for w in ws), np.int64, sizes.sum())
    docs = np.repeat(np.arange(len(texts)), sizes)
    longest = repeat_lengths(words, docs)
    # unite the spans: a word is covered if a repeat that starts at or before it reaches past it
    first = np.append(0, np.cumsum(sizes))
    reach = np.maximum.accumulate(np.arange(len(words)) + longest) if len(words) else longest
    covered = reach > np.arange(len(words))
    edge = np.diff(np.concatenate(([0], covered.astype(np.int8), [0])))
    # repeats never cross documents, but neighbours' spans may touch there
    inner = first[1:-1][(first[1:-1] > 0) & (first[1:-1] < len(words))]
    touch = np.unique(inner[covered[inner - 1] & covered[inner]]) if len(words) else inner
    starts = np.sort(np.append(np.flatnonzero(edge == 1), touch))
    ends = np.sort(np.append(np.flatnonzero(edge == -1), touch))
    spans: list[list[dict]] = [[] for _ in texts]
    for d, a, b in zip(docs[starts] if len(starts) else [], starts, ends, strict=True):
        spans[d].append({"start": int(a - first[d]), "end": int(b - first[d])})
    blank, lines = b" \t\n\x0b\x0c\r", []
    for t in texts:
        full = [x for x in t.split("\n") if x.strip(" \t\x0b\x0c\r")] if "\n" in t else []
        lines.append(len(full) - len(set(full)))
    return pd.DataFrame({
        "n_words": sizes,
        "word_chars": [len(t) - len(b) + len(b.translate(None, blank)) for t, b in zip(texts, raw, strict=True)],
        "n_symbols": [len(b) - len(b.translate(None, SYMBOLS)) for b in raw],
        "n_dup_lines": lines,
        "n_repeat_words": np.bincount(docs[covered], minlength=len(texts)),
        "longest_repeat": [int(longest[a:b].max()) if a < b else 0 for a, b in zip(first[:-1], first[1:], strict=True)],
        "repeats": spans,
    })


def repetition(docs: DataFrame, text: Column, **carried: Column) -> DataFrame:
    """Measure every row's whole text: n_words, word_chars (code points in
    words), n_symbols (characters of ``#*$%&|<>``), n_dup_lines (lines with a
    word that equal an earlier line), n_repeat_words (words inside repeats of
    ``WINDOW`` words or more, first occurrences included), longest_repeat (in
    words) and repeats (the united spans, in words).

    Words lie between ASCII white space.  Null and empty texts measure zero;
    equal rows give equal rows.  ``carried`` columns are passed through."""
    passed = docs.select(text.alias("text"), F.struct(*[c.alias(k) for k, c in carried.items()]).alias("row"))
    kind = passed.schema["row"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("")
            block = (texts.str.len().cumsum() // (6 * BLOCK_WORDS)).to_numpy()
            for at in np.unique(block):
                part = block == at
                found = _measured(list(texts[part]))
                found.insert(0, "row", batch["row"][part].to_numpy())
                yield found

    schema = MEASURES.replace("key long", f"row {kind}")
    return passed.select("row", "text").mapInPandas(run, schema).select("row.*", *[
        x.split()[0] for x in MEASURES.split(", ")[1:]])


def verdict(max_covered_percent: int = 20, max_repeat: int = 100, min_words: int = 10) -> tuple[Column, Column]:
    """Columns (base_failed, kept) over the measures: too few words or too much
    text in repeats fails a document, and so does a single repeat of more than
    ``max_repeat`` words."""
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_covered_percent * F.col("n_words"))
    return failed, ~failed & (F.col("longest_repeat") <= max_repeat)
