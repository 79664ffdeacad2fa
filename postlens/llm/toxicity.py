"""Toxic passages as maximum-scoring segments of token log-odds.

Training compares how often word stems occur in toxic and in clean documents:
log-odds with a Dirichlet prior that follows the stems' overall frequency, so
rare stems need evidence.  Stems that are significantly toxic score their
log-odds, all other words a small loss.  One pass over a document finds all its
maximal scoring segments.  The best segments of random text follow an
extreme-value distribution, whose scale comes from the clean documents'
frequencies; the segments' summed evidence against it, less the document's
length, is the document's measure, and a logistic curve fitted on training rows
turns that into a probability.

The model is fitted on at most ``FIT_ROWS`` labelled rows, chosen by a hash, which
also bounds its stems.  Scoring reads every document once and shuffles nothing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIT_ROWS = 20_000
#: Lengths at which words are cut to stems; a word counts as its longest toxic stem.
STEMS = (4, 5, 6, 7, 8)
#: Words in the prior; standard deviations by which a stem's toxic occurrences must
#: exceed chance; the least log-odds of a toxic stem; what any other word loses.
PRIOR, SIGNIFICANT, CLEAR, LOSS = 1000.0, 8.0, 3.0, 0.03
LETTERS = re.compile(r"[^\W\d_]+")

Segment = tuple[int, int, float]


def maximal_segments(scores: list[tuple[int, float]], loss: float = LOSS) -> list[Segment]:
    """All maximal scoring segments (start, end, score) in linear time.

    scores: positions and scores of the words that gain, in order; every other
    word loses ``loss``."""
    found: list[list] = []  # start, end, sum before, sum at the end, last segment with a smaller sum before
    for at, gain in scores:
        gained = found[-1][5] if found else 0.0
        before = gained - loss * at
        new = [at, at + 1, before, before + gain]
        last = len(found) - 1
        while True:
            while last >= 0 and found[last][2] >= new[2]:
                last = found[last][4]
            if last < 0 or found[last][3] >= new[3]:
                break
            new[0], new[2] = found[last][0], found[last][2]
            del found[last:]
            last = len(found) - 1
        found.append([*new, last, gained + gain + loss])
    return [(a, b, right - left) for a, b, left, right, _, _ in found]


@dataclass
class Model:
    """Gains of toxic stems, scale of random segments, and the logistic curve."""

    gains: dict[str, float] = field(default_factory=dict)
    scale: float = 1.0
    slope: float = 0.0
    offset: float = -10.0

    def __post_init__(self):
        self.begins = {s[:STEMS[0]] for s in self.gains}

    def passages(self, text: str | None) -> tuple[int, list[Segment]]:
        """The number of words of a text and its maximal segments, in words."""
        words, shortest = LETTERS.findall((text or "").lower()), STEMS[0]
        hits = []
        for i, w in enumerate(words):
            if w[:shortest] in self.begins:
                gain = next((self.gains[w[:n]] for n in reversed(STEMS) if w[:n] in self.gains), None)
                if gain is not None:
                    hits.append((i, gain))
        return len(words), maximal_segments(hits)

    def evidence(self, n_words: int, segments: list[Segment]) -> float:
        """Log evidence of all segments against random text of this length."""
        best = [self.scale * s for _, _, s in segments]
        top = max(best, default=0.0)
        total = top + math.log(sum(math.exp(x - top) for x in best)) if best else 0.0
        return max(total - math.log(n_words + 1), -20.0)

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * evidence + self.offset))))


def _first(n: int):
    return lambda word: F.substring(word, 1, n)


def fit(docs: DataFrame, labels: DataFrame, key: str, text: str, toxic: str) -> Model:
    """Fit a model on labelled rows.  A key with several labels is toxic if any
    is; null labels are no labels.  Without rows of both classes nothing counts
    as toxic."""
    chosen = (labels.where(F.col(toxic).isNotNull() & F.col(key).isNotNull())
              .groupBy(F.col(key).alias("key")).agg(F.max(toxic).alias("toxic"))
              .orderBy(F.xxhash64("key"), "key").limit(FIT_ROWS))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    # once per document: a clean word that one document repeats is no evidence
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    cuts = F.array_distinct(F.flatten(F.array(*[F.transform(words, _first(n)) for n in STEMS])))
    stems = (rows.select("toxic", F.explode(cuts).alias("stem")).where(F.length("stem") >= STEMS[0]).groupBy("stem")
             .agg(F.sum((F.col("toxic") == 1).cast("long")).alias("bad"), F.count("*").alias("n")))
    bad, total = stems.agg(F.sum("bad"), F.sum("n")).first()
    if not bad or bad == total:
        return Model()
    prior = PRIOR * F.col("n") / total
    ours, others = F.col("bad") + prior, F.col("n") - F.col("bad") + prior
    odds = F.log(ours / (bad + PRIOR - ours)) - F.log(others / (total - bad + PRIOR - others))
    rate = bad / total
    surplus = (F.col("bad") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    gains = (stems.select("stem", "n", "bad", odds.alias("odds"), surplus.alias("z"))
             .where((F.col("z") > SIGNIFICANT) & (F.col("odds") > CLEAR))
             .orderBy("stem").collect())
    model = Model({r.stem: r.odds for r in gains})
    if not gains:
        return model
    # the scale at which clean text's expected exponential score is 1
    share = np.array([(r.n - r.bad + 0.5) / (total - bad) for r in gains])
    odds = np.array([r.odds for r in gains])
    low, high = 0.0, 5.0
    for _ in range(60):
        model.scale = (low + high) / 2
        mean = share @ np.exp(model.scale * odds) + (1 - share.sum()) * math.exp(-model.scale * LOSS)
        low, high = (low, model.scale) if mean > 1 else (model.scale, high)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: model.evidence(*model.passages(t)), na_action=None)

    known = rows.select(evidence("text").alias("x"), F.col("toxic").cast("double").alias("y")).toPandas()
    model.slope, model.offset = _logistic(known["x"].to_numpy(), known["y"].to_numpy())
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method."""
    data, w = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ w, -30, 30)))
        slope = data.T @ (p - y) + ridge * w
        step = np.linalg.solve((data * (p * (1 - p))[:, None]).T @ data + ridge * np.eye(2), slope)
        w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
    return float(w[0]), float(w[1])


def toxicity(docs: DataFrame, key: str, text: Column, model: Model) -> DataFrame:
    """Per row: key, score (0 to 1) and passages (start and end in words, score)
    of the whole text.  Null and empty texts hold no passage and score lowest;
    equal texts score alike."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.passages(t) for t in batch["text"]]
            yield pd.DataFrame({
                "key": batch["key"],
                "score": [model.score(model.evidence(*x)) for x in found],
                "passages": [[{"start": a, "end": b, "score": s} for a, b, s in x[1]] for x in found]})

    schema = "key string, score double, passages array<struct<start:int,end:int,score:double>>"
    # keys travel as text, as pandas rounds numbers beside nulls
    return (docs.select(F.col(key).cast("string").alias("key"), text.alias("text")).mapInPandas(run, schema)
            .withColumn("key", F.col("key").cast(docs.schema[key].dataType)).withColumnRenamed("key", key))
