"""Token counts under a unigram model, by dynamic programming over a trie.

The model is a byte vocabulary whose pieces are as likely as Zipf's law says for
their rank; single bytes come last, as the fallback for everything else.  The
tokens of a pre-token (a word with the space before it) are its most likely
division into pieces.

Distinct pre-tokens are sorted, which lays their trie out in rows: a row owns
the trie nodes beyond the prefix that it shares with the row above.  Forward
scores are computed once per node, for all nodes of one depth together, and the
number of pieces at a word's last node is kept for all its further occurrences.
Tasks do this for their own rows, so nothing is shuffled; what a task remembers
is bounded by ``MEMORY`` pre-tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEMORY = 1_000_000
#: Rows of the trie that are scored together, and bytes of the longest word in it.
BLOCK, LONGEST = 100_000, 64


def zipf_pieces(vocabulary_file: str) -> dict[bytes, float]:
    """Pieces and their log probabilities from a file of ranked byte pieces."""
    import base64

    with open(vocabulary_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    order = sorted(ranks, key=lambda p: (len(p) == 1, ranks[p]))
    scores = -np.log(np.arange(1, len(order) + 1))
    return dict(zip(order, (scores - np.log(np.exp(scores).sum())).tolist(), strict=True))


class Counter:
    """Counts the pieces of words; every single byte has to be a piece."""

    def __init__(self, pieces: dict[bytes, float]):
        self.pieces, self.longest = pieces, max(map(len, pieces))
        # the pieces read backwards, as steps (state, byte) -> state
        steps: dict[int, int] = {}
        scores = [-np.inf]
        for piece, score in pieces.items():
            state = 0
            for byte in reversed(piece):
                after = steps.setdefault(state << 8 | byte, len(scores))
                if after == len(scores):
                    scores.append(-np.inf)
                state = after
            scores[state] = score
        self.keys = np.array(sorted(steps))
        self.after = np.array([steps[k] for k in self.keys.tolist()])
        self.scores = np.array(scores)

    def counts(self, words: list[bytes]) -> list[int]:
        """The number of pieces of each word."""
        found = dict.fromkeys(words, 0)
        short = sorted(w for w in found if 0 < len(w) <= LONGEST)
        for i in range(0, len(short), BLOCK):
            part = short[i:i + BLOCK]
            found.update(zip(part, self._trie(part), strict=True))
        found.update((w, self._single(w)) for w in found if len(w) > LONGEST)
        return [found[w] for w in words]

    def _single(self, word: bytes) -> int:
        """Forward scores of one word too long to share a trie."""
        best, number = [0.0], [0]
        for end in range(1, len(word) + 1):
            options = ((best[at] + score, -number[at] - 1) for at in range(max(0, end - self.longest), end)
                       if (score := self.pieces.get(word[at:end])) is not None)
            score, less = max(options)
            best.append(score)
            number.append(-less)
        return number[-1]

    def _trie(self, words: list[bytes]) -> list[int]:
        lengths = np.array(list(map(len, words)))
        width = int(lengths.max())
        text = np.array(words, f"S{width}").view(np.uint8).reshape(-1, width)
        row = np.arange(len(words))
        # a word that begins the next one differs from it at its end, zero bytes or not
        differs = text[1:] != text[:-1]
        differs[row[:-1][lengths[:-1] < lengths[1:]], lengths[:-1][lengths[:-1] < lengths[1:]]] = True
        shared = np.append(0, differs.argmax(1))
        best = np.full((width + 1, len(words)), -np.inf)
        number = np.zeros((width + 1, len(words)), np.int32)
        best[0] = 0
        for depth in range(1, width + 1):
            nodes = np.flatnonzero((shared < depth) & (lengths >= depth))
            top, least = np.full(len(nodes), -np.inf), np.zeros(len(nodes), np.int32)
            live, state = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
            for start in range(depth - 1, max(-1, depth - 1 - self.longest), -1):
                key = state << 8 | text[nodes[live], start]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                step = self.keys[at] == key
                live, state = live[step], self.after[at[step]]
                if not len(live):
                    break
                score = best[start, nodes[live]] + self.scores[state]
                better = score > top[live]
                top[live[better]] = score[better]
                least[live[better]] = number[start, nodes[live[better]]] + 1
            best[depth, nodes], number[depth, nodes] = top, least
            # rows below share the node of the last row that owns one at this depth
            owner = np.maximum.accumulate(np.where(shared < depth, row, 0))
            best[depth], number[depth] = best[depth, owner], number[depth, owner]
        return number[lengths, row].tolist()


def token_counts(docs: DataFrame, key: str, text: Column, vocabulary_file: str) -> DataFrame:
    """Per row: key, n_pretokens and n_tokens of the whole text.

    Texts are read as if a space stood before them.  Null and empty texts have
    no tokens; equal rows get equal counts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import re

        cut, loose = re.compile(r" (?=\S)"), re.compile(r" (?!\S)")
        counter, known = Counter(zipf_pieces(vocabulary_file)), {}
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch[at:at + 500]
                parts = [(cut.split(t) if loose.search(t) else t.split(" ")) if t else [] for t in part["text"]]
                if len(known) > MEMORY:
                    known.clear()
                new = list({w for p in parts for w in p if w not in known})
                known.update(zip(new, counter.counts([b" " + w.encode() for w in new]), strict=True))
                yield pd.DataFrame({"key": part["key"], "n_pretokens": list(map(len, parts)),
                                    "n_tokens": [sum(map(known.__getitem__, p)) for p in parts]})

    # keys travel as text, as pandas rounds numbers beside nulls
    return (docs.select(F.col(key).cast("string").alias("key"), text.alias("text"))
            .mapInPandas(run, "key string, n_pretokens long, n_tokens long")
            .withColumn("key", F.col("key").cast(docs.schema[key].dataType)).withColumnRenamed("key", key))
