"""Near-duplicate documents by consistent weighted sampling of their shingles.

A document is its multiset of five-word shingles, weighted by TF-IDF.  Document
frequencies are counted over all documents in ``BUCKETS`` hashed counters, which
tell common shingles from rare ones at any corpus size.  Improved consistent
weighted sampling draws shingles so that two documents share a draw with the
probability of their weighted Jaccard similarity; draws are banded, and
documents that agree in a band are candidates.

Equal texts are collapsed first.  In each band's bucket documents are compared
with the bucket's first document, and with the first one that also agrees in the
next band, by their exact weighted Jaccard similarity; verified links make
classes.  That settles most buckets with candidates in proportion to their size.
Where a bucket's documents are still in several classes, every document is
compared with those outside its class, until no two candidates that are similar
are left apart.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.components import components
from postlens.llm.shuffles import listed, release
from postlens.session import ensure_checkpoint_dir

WORDS, SIMILAR = 5, 0.8
BANDS, ROWS = 12, 3
BUCKETS = 1 << 16
#: Sets of random draws per band; a shingle takes the one that its hash names.
DRAWS = 1 << 14
BLOCK = 100_000
#: Bytes of shingles up to which a bucket is compared in one piece.
PIECE = 1 << 22


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit marks of all shingles of the texts, and how many each text has.  A
    text of fewer than five words is one shingle; one without words has none."""
    split = [t.encode().split() for t in texts]
    sizes = np.array([len(w) for w in split])
    names = [w for words in split for w in words]
    marks = pd.util.hash_array(np.array(names, object), categorize=True) if names else np.array([], np.uint64)
    last = np.concatenate([marks, np.zeros(WORDS, np.uint64)])
    mixed = np.zeros(len(marks), np.uint64)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(marks))  # words from here to the text's end
    for i in range(WORDS):
        mixed = (mixed ^ np.where(left > i, last[i:len(marks) + i], np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    first = np.repeat(np.cumsum(sizes) - sizes, sizes) == np.arange(len(marks))
    return mixed[(left >= WORDS) | first], np.where(sizes > 0, np.maximum(sizes - WORDS + 1, 1), 0)


def _counted(marks: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct 32-bit shingles of each text in ascending order, how often each
    occurs, and how many each text has."""
    owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    both, times = np.unique(owner << np.uint64(32) | marks >> np.uint64(32), return_counts=True)
    return both.astype(np.uint32), times, np.bincount((both >> np.uint64(32)).astype(np.int64), minlength=len(sizes))


def _blocks(texts: pd.Series) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Rows of a batch in blocks of about ``BLOCK`` words."""
    block = (texts.str.len().cumsum() // (6 * BLOCK)).to_numpy()
    for at in np.unique(block):
        yield block == at, list(texts[block == at])


def rarity(docs: DataFrame, text: Column) -> np.ndarray:
    """Inverse document frequency of the shingles of each bucket."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, texts in _blocks(batch["text"]):
                found += np.bincount(_counted(*shingles(texts))[0] % BUCKETS, minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.flatnonzero(found), "n": found[found > 0]})

    rows = docs.select(F.coalesce(text, F.lit("")).alias("text"))
    counted = rows.mapInPandas(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    n = np.ones(BUCKETS)
    n[counted["bucket"]] += counted["n"]
    return np.log1p(max(n.sum() / 1000, 1) / n).astype(np.float32)


def sampler(idf: np.ndarray, seed: int = 11):
    """A function from counted shingles to each text's band hashes."""
    pick = np.random.default_rng(seed)
    r = pick.gamma(2, 1, (BANDS, DRAWS, ROWS)).astype(np.float32)
    log_c = np.log(pick.gamma(2, 1, (BANDS, DRAWS, ROWS))).astype(np.float32)
    beta = pick.random((BANDS, DRAWS, ROWS)).astype(np.float32)

    def bands(marks: np.ndarray, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        out = np.zeros((len(sizes), BANDS), np.int64)
        full = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[full]
        weight = np.log(times * idf[marks % BUCKETS]).astype(np.float32)[:, None]
        wide = marks.astype(np.uint64)
        for band in range(BANDS):
            mixed = (wide + np.uint64(band + 1)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed ^= mixed >> np.uint64(31)
            at = (mixed >> np.uint64(40)).astype(np.int64) % DRAWS
            step = np.floor(weight / r[band][at] + beta[band][at])
            height = log_c[band][at] - r[band][at] * (step - beta[band][at] + 1)
            # floats in the order of unsigned numbers, with the shingle and its step below
            bits = height.view(np.uint32)
            order = np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64) << np.uint64(32)
            name = (mixed.astype(np.uint32)[:, None] + step.astype(np.int32).astype(np.uint32) * np.uint32(2654435761)).astype(np.uint64)
            drawn = np.minimum.reduceat(order | name, starts) & np.uint64(0xFFFFFFFF) if len(full) else order[:0]
            mark = np.full(len(full), band, np.uint64)
            for i in range(ROWS):
                mark = (mark ^ drawn[:, i]) * np.uint64(0x9E3779B97F4A7C15)
                mark ^= mark >> np.uint64(29)
            out[full, band] = mark.view(np.int64)
        return out

    return bands


def weighted_jaccard(a: np.ndarray, b: np.ndarray, idf: np.ndarray) -> float:
    """Of two texts' rows (shingle, times)."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    weight = idf[a[0][i] % BUCKETS]
    shared = float((np.minimum(a[1][i], b[1][j]) * weight).sum())
    total = float((a[1] * idf[a[0] % BUCKETS]).sum() + (b[1] * idf[b[0] % BUCKETS]).sum())
    return shared / (total - shared)


def joining(classes: np.ndarray, bags: list[np.ndarray], idf: np.ndarray, similar: float) -> list[tuple[int, int]]:
    """Links between similar texts that join all classes which such links connect.

    Every text leads once against those outside its class, the newly linked ones
    first; a class whose texts have all led is done with and meets no later one."""
    sizes = np.array([bag.shape[1] for bag in bags])
    marks, times = np.concatenate(bags, axis=1)
    names, at, found_in = np.unique(marks, return_inverse=True, return_counts=True)
    weight, owner = idf[names % BUCKETS].astype(float), np.repeat(np.arange(len(bags)), sizes)
    total = np.bincount(owner, times * weight[at], len(bags))
    # the texts of each shingle, one shingle after the other
    order = np.argsort(at, kind="stable")
    holders, held, starts, ends = owner[order], times[order], np.cumsum(found_in) - found_in, np.cumsum(sizes)

    def like(i: int) -> np.ndarray:
        own = slice(ends[i] - sizes[i], ends[i])
        n = found_in[at[own]]
        rows = np.repeat(starts[at[own]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        both = np.minimum(held[rows], np.repeat(times[own], n)) * np.repeat(weight[at[own]], n)
        shared = np.bincount(holders[rows], both, len(bags))
        return shared >= similar * (total[i] + total - shared)

    links, classes, left = [], classes.copy(), np.ones(len(bags), bool)
    while left.any():
        mine = classes[np.argmax(left)]
        queue = deque(np.flatnonzero(classes == mine))
        while queue and (apart := left & (classes != mine)).any():
            i = queue.popleft()
            near = np.flatnonzero(like(i) & apart)
            for j in near[np.unique(classes[near], return_index=True)[1]]:
                links.append((i, j))
            joined = np.isin(classes, classes[near])
            joined[near] = False
            queue.extendleft(near)
            queue.extend(np.flatnonzero(joined))
            classes[joined] = classes[near] = mine
        left &= classes != mine
    return links


def near_duplicates(docs: DataFrame, key: str, text: Column, similar: float = SIMILAR) -> DataFrame:
    """Per distinct key: key and class_id, the smallest key of its class.

    Classes are what links of a similarity of ``similar`` or more connect, between
    any two documents that agree in a band.  Texts
    without words are no duplicates of anything; equal texts always are.  Rows
    that repeat a key stand or fall together; null keys are left out."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    release(spark)  # of what made the documents
    docs = docs.where(F.col(key).isNotNull())
    idf = rarity(docs, text)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draw = sampler(idf)
        for batch in batches:
            for rows, texts in _blocks(batch["text"]):
                marks, times, sizes = _counted(*shingles(texts))
                ends = np.cumsum(sizes)
                yield pd.DataFrame({
                    "id": batch["id"][rows].to_numpy(), "bands": list(draw(marks, times, sizes)),
                    "bag": [np.stack([marks[a:b], times[a:b].astype(np.uint32)]).tobytes() for a, b in zip(ends - sizes, ends, strict=True)]})

    rows = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    copy = F.xxhash64("text", F.reverse("text"))
    firsts = rows.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).groupBy(copy.alias("copy")).agg(F.min("id").alias("first"))
    copies = rows.select("id", copy.alias("copy")).join(firsts, "copy").select(F.col("id").alias("a"), F.col("first").alias("b")).checkpoint()
    alone = copies.where("a = b").select(F.col("a").alias("id")).distinct()
    sketches = rows.join(alone, "id", "left_semi").mapInPandas(
        sketch, "id long, bands array<long>, bag binary").checkpoint()
    release(spark)

    both = F.transform("bands", lambda x, i: F.xxhash64(x, F.element_at("bands", (i + 1) % BANDS + 1)))
    keys = sketches.select("id", F.octet_length("bag").alias("bytes"), F.posexplode(F.concat("bands", both)).alias("at", "band"))
    leaders = keys.groupBy("band").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = keys.join(leaders, "band").where("id > b").checkpoint()
    release(spark)
    pairs = met.select(F.col("id").alias("a"), "b").distinct()
    # most documents meet no other one: their shingles need not be shuffled
    compared = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct().checkpoint()
    bag = listed(sketches.select("id", "bag"), compared, "id")

    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good = [weighted_jaccard(*(np.frombuffer(x, np.uint32).reshape(2, -1) for x in pair), idf) >= similar
                    for pair in zip(batch["bag_a"], batch["bag_b"], strict=True)]
            yield batch.loc[good, ["a", "b"]]

    links = (pairs.join(bag.select(F.col("id").alias("b"), F.col("bag").alias("bag_b")), "b")
             .join(bag.select(F.col("id").alias("a"), F.col("bag").alias("bag_a")), "a")
             .mapInPandas(verified, "a long, b long"))
    roots = components(links.union(copies.where("a > b")))
    release(spark)

    # buckets of several classes, without the first document, which has met all
    # others; of buckets with the same documents one is enough
    classed = (met.where(F.col("at") < BANDS).join(roots.withColumnRenamed("node", "id"), "id", "left")
               .select("band", "id", "bytes", F.coalesce("root", "id").alias("class")))
    apart = (classed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.sum("bytes").alias("size"),
                                         F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("ids"))
             .where("low < high").groupBy("n", "ids", "size").agg(F.min("band").alias("band")))
    # a large bucket is dealt into parts, and every two parts meet in one piece
    parts = F.ceil(F.col("size") / PIECE).cast("int")
    dealt = (classed.join(apart.select("band", parts.alias("parts")), "band")
             .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("parts = 1 or part != other")
             .select("band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "id", "class"))

    def joined(piece: pd.DataFrame) -> pd.DataFrame:
        bags = [np.frombuffer(x, np.uint32).reshape(2, -1) for x in piece["bag"]]
        found = np.array(joining(piece["class"].to_numpy(), bags, idf, similar), np.int64).reshape(-1, 2)
        ids = piece["id"].to_numpy()
        return pd.DataFrame({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    more = dealt.join(bag, "id").groupBy("band", "low", "high").applyInPandas(joined, "a long, b long").checkpoint()
    if not more.isEmpty():
        roots = components(roots.select("node", "root").union(more).toDF("a", "b"))
    ids = docs.select(key).distinct()
    return ids.join(roots.withColumnRenamed("node", key), key, "left").select(
        key, F.coalesce("root", key).alias("class_id"))
