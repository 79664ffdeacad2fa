"""K-means clustering of geo points (planar x, y in raw degrees).

Clusters minimise the sum of squared Euclidean distances.  The fit is built
for data far larger than one machine:

1. *Sample.*  Two passes draw a weighted sample whose size is a fixed parameter,
   however many points there are and however widely they are spread.
2. *Seeding.*  Weighted k-means++ with many restarts runs on that bounded
   sample in the driver (numpy), where a restart costs microseconds instead
   of a pass over the data.  A single k-means|| start often settles in a poor
   local minimum; many cheap restarts avoid that.
3. *Cells.*  One pass sums up all points in a grid of at most ``GRID * GRID``
   cells.  A cell whose whole extent is nearest to one centre is settled: its sums
   stand for its points.  Only points of the cells on the borders between clusters
   are read again, up to ``BORDER_POINTS`` of them for each set of centres, and the
   iterations run on sums and border points in the driver.
4. *Refinement.*  The cheapest solution goes through Lloyd iterations over
   all points in Spark: each iteration assigns every point to its nearest
   centre with a generated expression and aggregates per cluster (partial
   aggregation, k rows back).  Iteration stops when no centre moves, so every
   centre is the mean of its points; after step 3 that mostly takes one or two
   passes.  A fit that has not settled after ``MAX_ITER`` rounds says so.

Clusters are numbered 0..k-1 by ascending centre x, then y, so results do
not depend on seeds or partitioning.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

K = 4
MAX_ITER = 100
SEED = 6
# Expected size of the weighted sample brought to the driver for seeding, and of the
# part of it that the many restarts run on.
SAMPLE_POINTS = 20_000
SEED_POINTS = 3_000
RESTARTS = 30
REFINED = 3
# Columns and rows of the grid, and the points read again for one set of centres at most.
GRID = 128
BORDER_POINTS = 50_000
# Times that border points are read, as moving centres reach other cells.
BORDER_READS = 3
# Centres closer than this (in degrees) to the previous round count as unmoved.
MOVE_TOL = 1e-9


@dataclass
class GeoClusters:
    """Fitted centres, indexed by stable cluster number, with the cost of the points
    they were fitted to and the size of the smallest cluster."""

    centres: list[tuple[float, float]]
    cost: float
    iterations: int
    smallest: int

    @property
    def k(self) -> int:
        return len(self.centres)

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``cluster`` (nearest centre, lowest number on ties) and
        ``dist2`` (squared distance to it)."""
        return points.withColumn("_near", nearest(self.centres)).select(
            "*", F.col("_near.cluster").alias("cluster"),
            F.col("_near.dist2").alias("dist2")).drop("_near")

    def centres_frame(self, spark) -> DataFrame:
        rows = [(i, float(c[0]), float(c[1])) for i, c in enumerate(self.centres)]
        return spark.createDataFrame(rows, "cluster int, x double, y double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder, for :func:`load_clusters`."""
        (self.centres_frame(spark).select("*", F.lit(self.cost).alias("cost"), F.lit(self.iterations).alias("iterations"),
                                          F.lit(self.smallest).alias("smallest")).coalesce(1).write.parquet(path))


def load_clusters(spark: SparkSession, path: str) -> GeoClusters:
    """A model that :meth:`GeoClusters.save` wrote."""
    rows = spark.read.parquet(path).orderBy("cluster").collect()
    return GeoClusters([(r["x"], r["y"]) for r in rows], rows[0]["cost"], rows[0]["iterations"], rows[0]["smallest"])


def nearest(centres, x: str = "x", y: str = "y") -> Column:
    """Struct ``(dist2, cluster)`` of the nearest centre, as one expression."""
    cands = []
    for j, (cx, cy) in enumerate(centres):
        dx = F.col(x) - F.lit(float(cx))
        dy = F.col(y) - F.lit(float(cy))
        cands.append(F.struct((dx * dx + dy * dy).alias("dist2"),
                              F.lit(j).alias("cluster")))
    return F.array_min(F.array(*cands))


def _weighted_sample(points: DataFrame) -> np.ndarray:
    """About ``SAMPLE_POINTS`` points as ``[weight, x, y]``, whatever the input's size
    and spread: a lightweight coreset.  Half of a point's chance is even, half
    follows its squared distance from the mean, so small far clusters are seen;
    weights undo the chances.  Tables smaller than the sample are taken whole."""
    s = points.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("x"), F.avg("y").alias("y"),
                   F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy")).first()
    if not s["n"]:
        return np.empty((0, 3))
    spread = (s["vx"] + s["vy"]) * s["n"]
    far = (F.col("x") - s["x"]) ** 2 + (F.col("y") - s["y"]) ** 2
    share = F.lit(0.5 / s["n"]) + (far * (0.5 / spread) if spread > 0 else F.lit(0.5 / s["n"]))
    chance = (F.lit(1.0) if s["n"] <= SAMPLE_POINTS else F.least(F.lit(1.0), share * SAMPLE_POINTS))
    rows = (points.select("x", "y", chance.alias("p"), F.rand(SEED).alias("u"))
            .where("u < p").select((1 / F.col("p")).alias("w"), "x", "y").collect())
    return np.array(rows, dtype=float).reshape(-1, 3)


def _lloyd(pts: np.ndarray, w: np.ndarray, c: np.ndarray) -> tuple[float, np.ndarray]:
    """Weighted Lloyd iterations on sampled points; returns (cost, centres)."""
    def nearest_of(c):
        d2 = np.stack([(pts[:, 0] - x) ** 2 + (pts[:, 1] - y) ** 2 for x, y in c])
        lab = d2.argmin(0)
        return lab, d2[lab, np.arange(len(pts))]

    for _ in range(MAX_ITER):
        lab, _ = nearest_of(c)
        cnt = np.bincount(lab, weights=w, minlength=len(c))
        sums = np.stack([np.bincount(lab, weights=w * pts[:, i], minlength=len(c)) for i in (0, 1)], 1)
        new = np.where(cnt[:, None] > 0, sums / np.maximum(cnt, 1e-300)[:, None], c)
        if np.allclose(new, c, rtol=0, atol=MOVE_TOL):
            break
        c = new
    return float(w @ nearest_of(c)[1]), c


def _seedings(summary: np.ndarray, k: int, restarts: int, rng,
              keep: int) -> list[tuple[float, np.ndarray]]:
    """Weighted k-means++ with Lloyd from many starts on a part of the sample;
    the best ``keep`` distinct solutions are then polished by
    Lloyd on the full sample."""
    coarse = summary[rng.permutation(len(summary))[:SEED_POINTS]]
    w, pts = coarse[:, 0], coarse[:, 1:]
    out = []
    for _ in range(restarts):
        idx = rng.choice(len(pts), p=w / w.sum())
        centres = [pts[idx]]
        d2 = ((pts - pts[idx]) ** 2).sum(1)
        for _ in range(1, k):
            p = w * d2
            if p.sum() <= 0:
                break
            idx = rng.choice(len(pts), p=p / p.sum())
            centres.append(pts[idx])
            d2 = np.minimum(d2, ((pts - pts[idx]) ** 2).sum(1))
        out.append(_lloyd(pts, w, np.array(centres)))
    out.sort(key=lambda t: t[0])
    distinct = []
    for cost, c in out:
        if all(abs(cost - d[0]) > 1e-6 * max(1.0, cost) for d in distinct):
            distinct.append((cost, c))
    polished = [_lloyd(summary[:, 1:], summary[:, 0], c) for _, c in distinct[:keep]]
    return sorted(polished, key=lambda t: t[0])


def _in_cells(points: DataFrame, summary: np.ndarray) -> DataFrame:
    """Points with their cell in a grid that follows the sample's density."""
    edges = [[-np.inf, *np.unique(np.quantile(summary[:, i], np.linspace(0, 1, GRID + 1)[1:-1])).tolist(), np.inf]
             for i in (1, 2)]
    cells = Bucketizer(splitsArray=edges, inputCols=["x", "y"], outputCols=["across", "down"]).transform(points)
    return cells.select("x", "y", (F.col("across") * GRID + F.col("down")).cast("int").alias("cell"))


def _settled(cells: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Which cells (x, y, lowest and highest x, y) are nearest to one centre in every
    corner.  The difference of two squared distances is linear, so corners decide."""
    own = centres[((cells[:, None, :2] - centres[None]) ** 2).sum(-1).argmin(1)]
    out = np.ones(len(cells), bool)
    for other in centres:
        slope = 2 * (other - own)
        far = np.where(slope > 0, cells[:, 4:6], cells[:, 2:4])
        worst = (slope * far).sum(1) + (own**2).sum(1) - (other**2).sum()
        out &= (worst < 0) | (own == other).all(1)
    return out


def _settle(points: DataFrame, starts: list[np.ndarray]) -> list[tuple[float, np.ndarray]]:
    """Iterate each set of centres on the cells' sums and its border points; returns
    costs and centres.  Cells with more points than fit count as their mean."""
    rows = points.groupBy("cell").agg(
        F.avg("x"), F.avg("y"), F.min("x"), F.min("y"), F.max("x"), F.max("y"), F.count(F.lit(1)),
        (F.var_pop("x") + F.var_pop("y")) * F.count(F.lit(1))).collect()
    table = np.array(rows, dtype=float)
    ids, cells, n, inner = table[:, 0], table[:, 1:7], table[:, 7], table[:, 8]
    fits = [(np.inf, c) for c in starts]
    known: dict[int, np.ndarray] = {}
    opened = [np.zeros(len(cells), bool) for _ in starts]
    for read in range(BORDER_READS):
        for i, (_, c) in enumerate(fits):
            border = opened[i] | ~_settled(cells, c)
            small = np.flatnonzero(border)[np.argsort(n[border], kind="stable")]
            opened[i] = np.isin(np.arange(len(cells)), small[np.cumsum(n[small]) <= BORDER_POINTS])
        wanted = [int(ids[i]) for i in np.flatnonzero(np.any(opened, axis=0)) if int(ids[i]) not in known]
        if wanted:
            listed = points.sparkSession.createDataFrame([(i,) for i in wanted], "cell int")
            found = points.join(F.broadcast(listed), "cell").toPandas()
            known.update({k: g[["x", "y"]].to_numpy() for k, g in found.groupby("cell")})
        elif read:
            break
        for i, (_, c) in enumerate(fits):
            single = [known[int(k)] for k in ids[opened[i]]]
            pts = np.concatenate([cells[~opened[i], :2], *single])
            w = np.concatenate([n[~opened[i]], np.ones(len(pts) - (~opened[i]).sum())])
            cost, c = _lloyd(pts, w, c)
            fits[i] = (cost + inner[~opened[i]].sum(), c)
    return fits


def _refine_many(points: DataFrame, starts: list[np.ndarray],
                 max_iter: int) -> list[tuple[np.ndarray, float, int, int]]:
    """Lloyd iterations over all points for several centre sets at once.

    Each iteration is one pass: every point yields its nearest centre under
    each still-moving set, and one aggregation per (set, cluster) returns the
    new means and costs.  Returns (centres, cost, rounds, smallest size) per set.
    """
    cands = [[tuple(v) for v in c] for c in starts]
    done = [False] * len(cands)
    costs = [float("inf")] * len(cands)
    rounds = [0] * len(cands)
    smallest = [0] * len(cands)
    for it in range(1, max_iter + 1):
        active = [j for j in range(len(cands)) if not done[j]]
        if not active:
            break
        per_set = F.array(*[F.struct(F.lit(j).alias("set"), nearest(cands[j]).alias("near"))
                            for j in active])
        stats = (points.select(F.explode(per_set).alias("e"), "x", "y")
                 .groupBy(F.col("e.set").alias("set"), F.col("e.near.cluster").alias("cluster"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"),
                      F.sum("y").alias("sy"), F.sum("e.near.dist2").alias("d2"))
                 .collect())
        for j in active:
            mine = [r for r in stats if r["set"] == j]
            c = cands[j]
            new = list(c)
            for r in mine:
                new[r["cluster"]] = (r["sx"] / r["n"], r["sy"] / r["n"])
            empty = set(range(len(c))) - {r["cluster"] for r in mine}
            for e in empty:
                # re-seed an empty cluster at the point farthest from its centre
                far = (points.select("x", "y", nearest(c).alias("near"))
                       .orderBy(F.desc("near.dist2")).first())
                new[e] = (far["x"], far["y"])
            moved = max(max(abs(a[0] - b[0]), abs(a[1] - b[1])) for a, b in zip(new, c))
            costs[j] = sum(r["d2"] for r in mine)
            rounds[j] = it
            smallest[j] = min(r["n"] for r in mine)
            done[j] = moved <= MOVE_TOL and not empty
            if done[j] or it < max_iter:
                cands[j] = new
            else:
                warnings.warn(f"k-means with {len(c)} centres still moved after {max_iter} rounds", stacklevel=2)
    return [(np.array(c), costs[j], rounds[j], smallest[j]) for j, c in enumerate(cands)]


def fit_many(points: DataFrame, ks, max_iter: int = MAX_ITER, seed: int = SEED,
             restarts: int = RESTARTS, refined: int = REFINED) -> dict[int, GeoClusters]:
    """Fit k centres to ``points(x, y)`` for each k, sharing one
    sample and refining all of them in the same passes."""
    pts = cells = points.select("x", "y").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary = _weighted_sample(pts)
        if len(summary) == 0:
            raise ValueError("no points to cluster")
        rng = np.random.default_rng(seed)
        owners, starts = [], []
        for k in ks:
            for _, start in _seedings(summary, k, restarts, rng, refined):
                owners.append(k)
                starts.append(start)
        cells = _in_cells(pts, summary).persist(StorageLevel.MEMORY_AND_DISK)
        settled = _settle(cells, starts)
        best = {k: min((s for s, o in zip(settled, owners) if o == k), key=lambda s: s[0])[1] for k in ks}
        owners = list(best)
        refined_sets = _refine_many(pts, list(best.values()), max_iter)
    finally:
        cells.unpersist()
        pts.unpersist()
    result = {}
    for k, (centres, cost, rounds, smallest) in zip(owners, refined_sets):
        if k not in result or cost < result[k].cost:
            order = sorted(range(len(centres)), key=lambda i: tuple(centres[i]))
            result[k] = GeoClusters(
                centres=[tuple(float(v) for v in centres[i]) for i in order],
                cost=float(cost), iterations=rounds, smallest=smallest)
    return result


def fit_clusters(points: DataFrame, k: int = K, max_iter: int = MAX_ITER,
                 seed: int = SEED, restarts: int = RESTARTS,
                 refined: int = REFINED) -> GeoClusters:
    """Fit k centres to ``points(x, y)``."""
    return fit_many(points, [k], max_iter, seed, restarts, refined)[k]


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))


def cost(assigned: DataFrame) -> DataFrame:
    """One row: number of points and the sum of squared distances."""
    return assigned.agg(F.count(F.lit(1)).alias("points"),
                        F.coalesce(F.sum("dist2"), F.lit(0.0)).alias("cost"))
