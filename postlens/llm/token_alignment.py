"""Alignment of two tokenizers' tokens over the same bytes.

Both token sequences of a text end at increasing byte offsets.  Where both end at
the same offset the text is cut into groups: the smallest stretches that either
tokenizer covers with whole tokens.  The two tokens that end there are linked, and
how often a pair of ids is linked in the whole table tells which tokens of the two
vocabularies stand for each other.

The two lists of ends are merged along a merge path: binary searches on evenly spaced
diagonals divide the merge into pieces of equal work that need nothing from each
other, however the tokens are spread over texts.  Each piece reports the ends that
both lists share; a pair that a diagonal separates is found at the boundary, and the
cuts of all pieces in a row give the groups.

Of two linked tokens one is always the end of the other, so the table of linked pairs
has at most as many rows as the vocabularies' tokens have bytes (about half a million
here), whatever the size of the corpus.  It is sent to all tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.packing import SPLIT
from postlens.session import written

#: Ends that a piece of the merge takes from both lists together.
PIECE = 1 << 15
#: Texts that are encoded and merged at a time, and word encodings that a task remembers.
TEXTS, MEMORY = 400, 400_000
#: New words that are encoded at a time.
WORDS = 256
#: A space that no visible character follows; such texts are encoded whole.
LOOSE = re.compile(r" (?!\S)")


def first_vocabulary(path: str):
    """A byte-level vocabulary of ranks: how to encode a text, and its tokens' bytes."""
    import base64

    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda text: encoding.encode_ordinary(f" {text}"), sorted(ranks, key=ranks.get)


def second_vocabulary(path: str):
    """A vocabulary of pieces, which puts the leading space itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model.encode, [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                          for i, p in enumerate(pieces)]


class _Encoder:
    """Encodes texts word by word, each distinct word once.

    Neither vocabulary has a token that goes on past a space after a visible
    character, so where every space starts a word, a text's ids are its words' ids."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode, self.tokens, self.known = encode, tokens, {}
        self.width, self.type = np.array([len(t) for t in tokens]), np.min_scalar_type(len(tokens)).newbyteorder("<")

    def _ids(self, text: str) -> bytes | None:
        """A text's ids, or None if their bytes are not those of the text."""
        ids = self.encode(text)
        same = b"".join(map(self.tokens.__getitem__, ids)) == b" " + text.encode()
        return np.array(ids, self.type).tobytes() if same else None

    def _learn(self, words: list[str]) -> None:
        """New words are encoded some at a time and their ids dealt back."""
        for at in range(0, len(words), WORDS):
            part = words[at:at + WORDS]
            joined = self._ids(" ".join(part))
            if joined is None:
                self.known |= {w: self._ids(w) for w in part}
                continue
            ends = np.cumsum(self.width[np.frombuffer(joined, self.type)])
            stops = self.type.itemsize * (np.searchsorted(ends, np.cumsum([1 + len(w.encode()) for w in part])) + 1)
            start = 0
            for w, stop in zip(part, stops.tolist(), strict=True):
                self.known[w] = joined[start:stop]
                start = stop

    def __call__(self, texts: list[str], parts: list[list[str] | None]) -> list[bytes | None]:
        """Each text's ids, or None; ``parts`` has its words, None for texts to encode whole."""
        if len(self.known) > MEMORY:
            self.known.clear()
        self._learn(list(set().union(*filter(None, parts)) - self.known.keys()))
        out = []
        for text, words in zip(texts, parts, strict=True):
            ids = [self._ids(text)] if words is None else list(map(self.known.__getitem__, words))
            out.append(None if None in ids else b"".join(ids))
        return out


def shared_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The places i and j of all ends a[i] == b[j] of two strictly increasing lists."""
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        # of the first `diagonal` ends, at least `low` and at most `high` are of a
        mid = (low[open_] + high[open_]) // 2
        further = a[mid] <= b[diagonal[open_] - mid - 1]
        low[open_], high[open_] = np.where(further, mid + 1, low[open_]), np.where(further, high[open_], mid)
    firsts, seconds = [], []
    bounds = list(zip(low.tolist(), (diagonal - low).tolist(), strict=True))
    for (i, j), (i_end, j_end) in zip(bounds, bounds[1:], strict=False):
        # an end of a comes before the same end of b, which may open the next piece
        own, other = a[i:i_end], b[j:j_end + 1]
        at = np.searchsorted(other, own)
        found = np.flatnonzero(other[np.minimum(at, len(other) - 1)] == own) if len(other) else at[:0]
        firsts.append(i + found)
        seconds.append(j + at[found])
    none = np.zeros(0, int)
    return np.concatenate(firsts or [none]), np.concatenate(seconds or [none])


class _Merged:
    """The tokens of a batch of texts, merged."""

    def __init__(self, a: pa.Array, b: pa.Array, widths: tuple[np.ndarray, np.ndarray], types: tuple):
        self.ids, self.stops, ends = [], [], []
        for column, width, kind in zip((a, b), widths, types, strict=True):
            texts = [x or b"" for x in column.to_pylist()]
            self.ids.append(np.frombuffer(b"".join(texts), kind).astype(np.int64))
            self.stops.append(np.cumsum([0] + [len(t) // kind.itemsize for t in texts]))
            ends.append(np.cumsum(width[self.ids[-1]]))
        # texts end together, so no group reaches from one into the next
        self.cuts = shared_ends(*ends)
        self.links = [ids[at] for ids, at in zip(self.ids, self.cuts, strict=True)]
        self.groups = np.searchsorted(self.cuts[0], self.stops[0])

    def described(self, symbols: list[str], half_a: int, half_b: int) -> list[str]:
        """Each text's groups, ``a,a|b`` joined by ``;``.  ``symbols`` has every id of the
        first vocabulary inside and at the end of a group, then those of the second."""
        (a, b), (cut_a, cut_b) = self.ids, self.cuts
        last_a, last_b = np.zeros(len(a), int), np.zeros(len(b), int)
        last_a[cut_a] = last_b[cut_b] = 1
        # a group's tokens of a stand after all tokens of b in earlier groups
        before = np.append(0, cut_b + 1)[np.cumsum(last_a) - last_a]
        after = (cut_a + 1)[np.cumsum(last_b) - last_b]
        codes = np.empty(len(a) + len(b), int)
        codes[np.arange(len(a)) + before] = a + half_a * last_a
        codes[np.arange(len(b)) + after] = 2 * half_a + b + half_b * last_b
        stops = (self.stops[0] + self.stops[1]).tolist()
        return ["".join(map(symbols.__getitem__, codes[i:j].tolist()))[:-1] for i, j in zip(stops, stops[1:], strict=False)]


def _sums(values: np.ndarray, stops: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[stops])


def align(docs: DataFrame, key: str, text: Column, first_file: str, second_file: str) -> DataFrame:
    """Tokens of every text by two vocabularies, a file of byte-level ranks and a model
    of pieces, and how they correspond.

    Per row: key, n_a, n_b (tokens), n_groups, n_links, n_best (links that are the most
    frequent one of their second id in the table, ties included), count_sum (of the
    links' frequencies), groups (``a1,a2|b1;a3|b2``: ids in order).  Null and empty texts,
    and those that a vocabulary cannot give back byte for byte, have no tokens: zeros and
    an empty string.  Repeated rows each give a row and count each; texts of any length
    are taken whole.  Keys pass unchanged, nulls too."""
    _, a_tokens = first_vocabulary(first_file)
    _, b_tokens = second_vocabulary(second_file)
    widths = tuple(np.array([len(t) for t in tokens]) for tokens in (a_tokens, b_tokens))
    types = tuple(np.min_scalar_type(len(w)).newbyteorder("<") for w in widths)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = [_Encoder(*first_vocabulary(first_file)), _Encoder(*second_vocabulary(second_file))]
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                texts = part.column("text").to_pylist()
                words = [None if LOOSE.search(f" {t}") else t.split(" ") for t in texts]
                # an empty text is loose and encoded to a space at most
                ids = [[x if t else None for x, t in zip(e(texts, words), texts, strict=True)] for e in encoders]
                whole = [None not in x for x in zip(*ids, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("key")] + [pa.array(
                    [x if ok else None for x, ok in zip(own, whole, strict=True)], pa.binary()) for own in ids], ["key", "a", "b"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Merged]]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                yield part, _Merged(part.column("a"), part.column("b"), widths, types)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, int), np.zeros(0, int)
        for _, m in merged(batches):
            new, times = np.unique(m.links[1] * len(a_tokens) + m.links[0], return_counts=True)
            pairs, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, times]), len(pairs)).astype(int)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    tokens = written(rows.mapInArrow(encode, f"key {kind}, a binary, b binary"), "tokens")
    # at most one row per byte of the vocabularies' tokens
    table = tokens.mapInArrow(linked, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).orderBy("pair").toPandas()
    pairs, counts = table["pair"].to_numpy(int), table["n"].to_numpy(int)
    most = np.zeros(len(b_tokens), int)
    np.maximum.at(most, pairs // len(a_tokens), counts)
    best = counts == most[pairs // len(a_tokens)]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = [f"{i}{mark}" for n, marks in ((len(a_tokens), ",|"), (len(b_tokens), ",;")) for mark in marks for i in range(n)]
        for part, m in merged(batches):
            at = np.searchsorted(pairs, m.links[1] * len(a_tokens) + m.links[0])
            groups = np.diff(m.groups)
            columns = [np.diff(m.stops[0]), np.diff(m.stops[1]), groups, groups, _sums(best[at], m.groups), _sums(counts[at], m.groups)]
            yield pa.RecordBatch.from_arrays([part.column("key"), *[pa.array(c, pa.int64()) for c in columns],
                                              pa.array(m.described(symbols, len(a_tokens), len(b_tokens)), pa.string())],
                                             ["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return tokens.mapInArrow(aligned, f"key {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                      "count_sum long, groups string").withColumnRenamed("key", key)
