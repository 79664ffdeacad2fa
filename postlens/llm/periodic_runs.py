"""Stretches of text that repeat the same words over and over.

A run is a stretch of words that equals itself moved on by its period, from end to
end and at least ``REPEATS`` periods long.  Moved on by one period q, a run still overlaps
itself in (REPEATS - 1) * q words, so for all periods from q on, a seed of that many
words is found again one period later.  Seeds of growing length each serve the
periods up to their own length; for those, the next occurrence of a seed lies
exactly one period away, so each occurrence is paired with the next one only.

A pair is a place on the diagonal of its lag and is extended along it.  A table
holds how far each lag is covered, and pairs inside are not extended again.  So a
text costs about its length times the number of seed lengths, and memory in
proportion to its own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEATS, LEAST = 4, 6
#: Texts that a task turns out at a time.
TEXTS = 500

Run = tuple[int, int, int]


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """Words that two stretches have in common from their start."""
    at, step, n = 0, 16, min(len(a), len(b))
    while at < n:
        stop = min(at + step, n)
        differs = np.flatnonzero(a[at:stop] != b[at:stop])
        if differs.size:
            return at + int(differs[0])
        at, step = stop, 2 * step
    return n


def find_runs(words: np.ndarray, repeats: int = REPEATS, least: int = LEAST) -> list[Run]:
    """All runs (start, length, period) of a list of word numbers, by start and period."""
    found, n, low = [], len(words), 1
    seeds, size, span = words, 1, int(words.max(initial=0)) + 1
    while max(least, repeats * low) <= n:
        high = (repeats - 1) * low
        while size < high:  # numbers of longer stretches, made of those of shorter ones
            step = min(size, high - size)
            seeds, size, span = seeds[:-step] * span + seeds[step:], size + step, span * span
            if span > 1 << 31:
                seeds = np.unique(seeds, return_inverse=True)[1]
                span = int(seeds.max()) + 1
        order = np.argsort(seeds, kind="stable")
        again = seeds[order[1:]] == seeds[order[:-1]]
        if not again.any():
            break  # nor does any longer stretch occur twice
        lag = np.diff(order)
        near = np.flatnonzero(again & (lag >= low) & (lag <= high))
        covered: dict[int, int] = {}
        at, lag = order[near], lag[near]
        by = np.lexsort((at, lag))
        at, lag = at[by], lag[by]
        # a pair right after another one of its lag is covered by it
        new = np.append(True, (np.diff(at) != 1) | (np.diff(lag) != 0))[:len(at)]
        for i, q in zip(at[new].tolist(), lag[new].tolist(), strict=True):
            if i >= covered.get(q, 0):
                end = covered[q] = i + high + _equal(words[i + high:], words[i + high + q:])
                if end + q - i >= max(least, repeats * q):
                    found.append((i, end + q - i, q))
        low = high + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapsed(words: list[bytes], runs: list[Run]) -> str:
    """The words without those that any run repeats, joined by spaces."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode()


def periodic_runs(docs: DataFrame, key: str, text: Column, repeats: int = REPEATS, least: int = LEAST) -> DataFrame:
    """Per row: key, n_words, runs (start, length and period in words, by start and
    period) and collapsed, the text with the first period of every run only.

    Words are separated by ASCII white space and numbered from 0.  A run has at least
    ``least`` words and ``repeats`` (3 or more) periods, no shorter period, and cannot be
    extended.  Null and empty texts have no words, no runs and an empty collapsed text;
    texts of any length are taken whole; repeated rows each give a row and null keys stay."""
    if repeats < 3:
        raise ValueError("runs of fewer than three periods are not found")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part, rows = batch.slice(at, TEXTS), []
                for value in part.column("text").to_pylist():
                    words = value.encode().split()
                    number = {w: i for i, w in enumerate(set(words))}
                    runs = find_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words)), repeats, least)
                    rows.append((len(words), [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs], _collapsed(words, runs)))
                yield pa.RecordBatch.from_arrays([part.column("key"), *map(pa.array, zip(*rows, strict=True), types)],
                                                 ["key", "n_words", "runs", "collapsed"])

    place = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    types = (pa.int64(), pa.list_(place), pa.string())
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).mapInArrow(
        run, f"key {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    ).withColumnRenamed("key", key)
