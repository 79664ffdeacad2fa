"""Packing examples into training sequences by vector bin packing.

An example demands three things of a sequence: tokens, one segment, and
loss-bearing tokens.  A sequence is limited in all three.  The dot-product
heuristic fills one sequence at a time with the example whose demand, weighted
by the sequence's remaining room, is largest; where nothing fits whole, that
example is cut to fill the rest.

Each task tokenises and packs its own share of the rows from a small pool, so
nothing is shuffled, no group of rows meets in one task, and memory does not
depend on the size of the input.  A rerun task packs the same rows alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The published split pattern of the byte-level vocabulary, and its special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
END_ID = 1
#: Examples a task keeps at hand to choose from.
POOL = 256
#: Word encodings a task remembers before it starts afresh.
MEMORY = 1_000_000

PIECES = ("key string, start long, length long, loss_tokens long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


def word_encoder(vocabulary_file: str):
    """A function from texts to their ids as little-endian 32-bit bytes.

    Byte-level pre-tokenisation always starts a new pre-token at a space before
    a visible character, so a text's ids are those of its parts cut there.
    Words recur; each is encoded once, all new ones of a batch in one call, and
    the ids are dealt back to the words by the bytes that they stand for."""
    import base64
    import re

    import tiktoken

    with open(vocabulary_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                                 special_tokens={END_OF_TEXT: len(ranks)})
    width = np.array([len(b) for b in sorted(ranks, key=ranks.get)] + [len(END_OF_TEXT)])
    cut, loose = re.compile(r" (?=\S)"), re.compile(r" (?!\S)")
    known: dict[str, bytes] = {}

    def encoded(texts: list[str]) -> list[bytes]:
        if len(known) > MEMORY:
            known.clear()
        parts = [cut.split(t) if loose.search(t) else t.split(" ") for t in texts]
        heads = [p.pop(0) for p in parts]
        new = list({w for p in parts for w in p if w not in known})
        ids = encoding.encode_to_numpy(" " + " ".join(new), allowed_special="all") if new else np.array([], int)
        ends = np.cumsum([1 + len(w.encode()) for w in new])
        stops = 4 * (np.searchsorted(np.cumsum(width[ids]), ends) + 1)
        packed, at = ids.astype("<u4").tobytes(), 0
        for w, stop in zip(new, stops.tolist(), strict=True):
            known[w] = packed[at:stop]
            at = stop
        first = [encoding.encode_to_numpy(h, allowed_special="all").astype("<u4").tobytes() for h in heads]
        return [h + b"".join(map(known.__getitem__, p)) for h, p in zip(first, parts, strict=True)]

    return encoded


class _Packer:
    """Fills sequences from a pool of pieces [key, start, end, loss_from, ids]."""

    def __init__(self, limits: tuple[int, int, int], first_id: int):
        self.limits, self.sequence, self.pool, self.tokens = limits, first_id, [], 0

    def add(self, key, ids: bytes, loss_from: int) -> None:
        self.pool.append([key, 0, len(ids) // 4, loss_from, ids])
        self.tokens += len(ids) // 4

    def fill(self) -> Iterator[tuple]:
        """One sequence.  What is left at the end goes into sequences whose
        lengths are powers of two, which need no padding."""
        most = self.limits[0]
        size = most if self.tokens >= most else 1 << (self.tokens.bit_length() - 1)
        limit = np.array((size, *self.limits[1:]), float)
        start, end, loss_from = np.array([x[1:4] for x in self.pool]).T
        demand = np.stack([end - start, np.ones(len(end)), end - np.maximum(start, loss_from)]).clip(0)
        room, gone = limit.copy(), np.zeros(len(end), bool)
        while room[0] >= 1 and room[1] >= 1 and not gone.all():
            value = np.where(gone, -1, (room / limit**2) @ demand)
            fits = (demand <= room[:, None]).all(0) & ~gone
            # the last free segment has to fill the sequence
            whole = fits.any() and room[1] > 1
            i = int(np.argmax(np.where(fits, value, -1) if whole else value))
            piece = self.pool[i]
            key, a, b, loss, ids = piece
            n = int(min(b - a, room[0], max(0, loss - a) + room[2]))
            if n < 1:
                break
            used = max(0, a + n - max(a, loss))
            yield (key, a, n, used, len(ids) // 4, self.sequence, int(size - room[0]), ids[4 * a:4 * (a + n)])
            room -= (n, 1, used)
            self.tokens -= n
            piece[1] += n
            gone[i] = True  # the rest of a cut piece waits for the next sequence
        self.pool = [x for x in self.pool if x[1] < x[2]]
        self.sequence += 1


def pack(docs: DataFrame, key: str, text: Column, vocabulary_file: str, prompt: Column | None = None,
         max_tokens: int = 2048, max_segments: int = 128, max_loss_tokens: int = 2048) -> DataFrame:
    """Pack every row's tokens, each ended by id 1, into sequences.

    ``prompt`` is text before ``text`` whose tokens bear no loss.  Returns a row
    per piece: key, start (tokens of its document before it), length,
    loss_tokens, doc_tokens, sequence_id, offset in the sequence, ids
    (little-endian unsigned 32-bit).  Null and empty texts have the end id
    alone; texts of any length are cut as needed; equal rows are packed each."""

    prompted = prompt is not None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, names = word_encoder(vocabulary_file), [x.split()[0] for x in PIECES.split(", ")]
        packer = _Packer((max_tokens, max_segments, max_loss_tokens), 0)
        end, out = END_ID.to_bytes(4, "little"), []
        for batch in batches:
            if not packer.sequence and len(batch):
                packer.sequence = int(batch["part"].iloc[0]) << 33
            for at in range(0, len(batch), 500):
                part = batch[at:at + 500]
                prompts = encode(list(part["prompt"])) if prompted else [b""] * len(part)
                for k, before, ids in zip(part["key"], prompts, encode(list(part["text"])), strict=True):
                    packer.add(k, before + ids + end, len(before) // 4)
                    while len(packer.pool) >= POOL or packer.tokens > POOL * max_tokens:
                        out += packer.fill()
                yield pd.DataFrame(out, columns=names)
                out = []
        while packer.pool:
            out += packer.fill()
        yield pd.DataFrame(out, columns=names)

    none = F.lit("")
    # keys travel as text, as pandas rounds numbers beside nulls; a task may compute several
    # partitions, so sequences are numbered by the partition of the rows
    return docs.select(F.col(key).cast("string").alias("key"), F.coalesce(text, none).alias("text"),
                       (none if prompt is None else F.coalesce(prompt, none)).alias("prompt"),
                       F.spark_partition_id().alias("part")
                       ).mapInPandas(run, PIECES).withColumn("key", F.col("key").cast(docs.schema[key].dataType)
                                                             ).withColumnRenamed("key", key)
