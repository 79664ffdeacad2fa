"""Exact search for the items of largest inner product, by a pivot-distance index.

With one more component that brings every item to the same length, the largest
inner product is the smallest distance, so the triangle inequality applies.  The
index keys each item by its nearest pivot and its distance to that pivot, and
stores it in cells: stretches of up to ``CELL`` items of one pivot, sorted by
distance (annuli).

Queries come in blocks.  A bounded sample of the items gives each query a first
radius that surely holds its k best.  A block meets only the annuli that its
queries' radii touch, nearest first; each cell searched shrinks the radii, and
the search of a stretch of cells stops mattering as soon as no radius reaches it.
Results are exact whatever the pivots: they only decide how much is skipped.

Cells and blocks have bounded size whatever the data, so equal vectors in any
number spread over many cells.  Cells go through a checkpoint, so a lost executor
cannot change them between the steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import ensure_checkpoint_dir

PIVOTS, SAMPLE = 32, 4096
CELL, BLOCK = 1024, 512
#: Cells that one task searches for one block of queries.
STRETCH = 64

PACKED = "pivot int, near double, far double, ids binary, vectors binary, distances binary, bounds binary"


def _pivots(sample: np.ndarray, seed: int = 5) -> np.ndarray:
    """Centres of the sample, by a few k-means steps."""
    pick = np.random.default_rng(seed)
    centres = sample[pick.permutation(len(sample))[:PIVOTS]].copy()
    for _ in range(8):
        nearest = _distances(sample, centres).argmin(1)
        for i in np.unique(nearest):
            centres[i] = sample[nearest == i].mean(0)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    square = (points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T
    return np.sqrt(np.maximum(square, 0))


def _products(a: np.ndarray, b: np.ndarray, length: float) -> np.ndarray:
    """Exact integer inner products; floats hold them while they stay small."""
    if length**2 < 2**52:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows; missing components of shorter ones are zero."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _pack(rows: DataFrame, size: int, by_pivot: bool) -> DataFrame:
    """Rows (pivot, distance, id, vector, bound) in blocks of at most ``size``."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = None
        for batch in _with_end(batches):
            if batch is not None:
                left = batch if left is None else pd.concat([left, batch])
            out = []
            while left is not None and len(left) and (batch is None or len(left) > size):
                n = min(size, len(left))
                if by_pivot:
                    n = min(n, int((left["pivot"].to_numpy() == left["pivot"].iloc[0]).sum()))
                part, left = left.iloc[:n], left.iloc[n:]
                out.append((int(part["pivot"].iloc[0]), part["distance"].min(), part["distance"].max(),
                            part["id"].to_numpy(np.int64).tobytes(), b"".join(part["vector"]),
                            part["distance"].to_numpy(float).tobytes(), part["bound"].to_numpy(float).tobytes()))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in PACKED.split(", ")])

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["pivot", "distance", "id"]
    return (rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInPandas(packed, PACKED)
            .withColumn("no", F.monotonically_increasing_id()).checkpoint())


def _with_end(batches):
    yield from batches
    yield None


def search(items: DataFrame, key: str, vector: Column, is_query: Column, k: int = 20) -> DataFrame:
    """For each query its k items of largest inner product, itself left out:
    query_id, rank (from 1), item_id, score; ties go to the smaller id.

    ``vector`` is an array of whole numbers.  Null vectors, vectors with null
    components and null keys take no part; shorter vectors count as if filled up
    with zeros.  Rows that share a key are one item, with the least of their
    vectors.  Queries with fewer than k other items have them all."""
    spark = items.sparkSession
    ensure_checkpoint_dir(spark)
    rows = (items.select(F.col(key).cast("long").alias("id"), vector.alias("v"), is_query.alias("q"))
            .where(F.col("id").isNotNull() & F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull()))
            .groupBy("id").agg(F.min(F.struct("v", "q")).alias("x")).select("id", "x.v", "x.q").checkpoint())
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest, width = rows.agg(F.max(square), F.max(F.size("v"))).first()
    if longest is None:
        return spark.createDataFrame([], "query_id long, rank int, item_id long, score long")
    length, width = float(np.sqrt(longest)), max(1, width)
    kind = np.int16 if length < 2**15 else np.int64
    slack = 1e-6 * (length + 1)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "v").toPandas()
    known, known_ids = _matrix(sample["v"], width), sample["id"].to_numpy()

    def lifted(points: np.ndarray) -> np.ndarray:
        points = points.astype(float)
        return np.column_stack([points, np.sqrt(np.maximum(length**2 - (points**2).sum(1), 0))])

    pivots = _pivots(lifted(known))

    def keyed(as_query: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), BLOCK):
                    part = batch[at:at + BLOCK]
                    points, bound = _matrix(part["v"], width), np.full(len(part), -np.inf)
                    if as_query:
                        scores = _products(points, known, length).astype(float)
                        scores[part["id"].to_numpy()[:, None] == known_ids] = -np.inf
                        if len(known) >= k:
                            bound = np.partition(scores, -k, axis=1)[:, -k]
                    distance = _distances(np.column_stack([points, np.zeros(len(points))]) if as_query
                                          else lifted(points), pivots)
                    yield pd.DataFrame({"pivot": distance.argmin(1), "distance": distance.min(1), "id": part["id"],
                                        "vector": [p.tobytes() for p in points.astype(kind)], "bound": bound})
        return run

    schema = "pivot int, distance double, id long, vector binary, bound double"
    cells = _pack(rows.mapInPandas(keyed(False), schema), CELL, True)
    blocks = _pack(rows.where("q").mapInPandas(keyed(True), schema), BLOCK, False)

    def radius(norms: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Within this distance of a query lie all items that score its bound."""
        return np.sqrt(np.maximum(norms + length**2 - 2 * bound, 0)) + slack

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each block and pivot, the distances that the queries' radii cover."""
        for batch in batches:
            for no, vectors, bounds in zip(batch["no"], batch["vectors"], batch["bounds"], strict=True):
                points = np.frombuffer(vectors, kind).reshape(-1, width).astype(float)
                around = radius((points**2).sum(1), np.frombuffer(bounds))[:, None]
                distance = _distances(np.column_stack([points, np.zeros(len(points))]), pivots)
                yield pd.DataFrame({"block": no, "pivot": np.arange(len(pivots)), "middle": distance.mean(0),
                                    "low": (distance - around).min(0), "high": (distance + around).max(0)})

    reached = blocks.select("no", "vectors", "bounds").mapInPandas(
        reach, "block long, pivot int, middle double, low double, high double")
    pairs = (reached.join(cells.select(F.col("no").alias("cell"), "pivot", "near", "far"), "pivot")
             .where("near <= high and far >= low")
             .select("block", "cell", F.greatest(F.col("near") - F.col("middle"), F.col("middle") - F.col("far"),
                                                 F.lit(0.0)).alias("gap")))

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, bound = None, None
        for batch in batches:
            for r in batch.itertuples():
                queries = np.frombuffer(r.queries, kind).reshape(-1, width)
                if now != (r.block, r.stretch):
                    now, bound = (r.block, r.stretch), np.frombuffer(r.bounds).copy()
                    query_ids, norms = np.frombuffer(r.query_ids, np.int64), (queries.astype(float)**2).sum(1)
                    to_pivots = _distances(np.column_stack([queries, np.zeros(len(queries))]), pivots)
                # the part of the annulus that each query still reaches
                around, here, distances = radius(norms, bound), to_pivots[:, r.pivot], np.frombuffer(r.distances)
                first = np.searchsorted(distances, here - around - slack)
                last = np.searchsorted(distances, here + around + slack, "right")
                live = np.flatnonzero(first < last)
                if not len(live):
                    continue
                a, b = first[live].min(), last[live].max()
                ids = np.frombuffer(r.ids, np.int64)[a:b]
                scores = _products(queries[live], np.frombuffer(r.vectors, kind).reshape(-1, width)[a:b], length)
                good = (scores >= bound[live, None]) & (ids != query_ids[live, None])
                out = []
                for i in np.flatnonzero(good.any(1)):
                    at = np.flatnonzero(good[i])
                    at = at[_best(scores[i, at], ids[at], k)]
                    out.append((np.full(len(at), query_ids[live[i]]), ids[at], scores[i, at]))
                    if len(at) == k:
                        bound[live[i]] = max(bound[live[i]], scores[i, at[-1]])
                if out:
                    yield pd.DataFrame(dict(zip(("query_id", "item_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    searched = (pairs.join(cells.select(F.col("no").alias("cell"), "pivot", "ids", "vectors", "distances"), "cell")
                .join(blocks.select(F.col("no").alias("block"), F.col("ids").alias("query_ids"),
                                    F.col("vectors").alias("queries"), "bounds"), "block")
                .withColumn("stretch", F.floor(F.col("cell") / STRETCH))
                .repartition("block", "stretch").sortWithinPartitions("block", "stretch", "gap", "cell")
                .mapInPandas(found, "query_id long, item_id long, score long"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "item_id"))
    return searched.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "item_id", "score")
