"""Mixing documents of several, possibly overlapping, sources to target weights.

Documents are aggregated by membership pattern (the set of sources they belong
to).  A min-cost flow routes the word capacity of each pattern to the sources'
quotas: the first copy of a pattern's words costs nothing, each further copy
costs more, so words repeat only where a quota needs it.  The flow says how
many copies of a pattern the mix takes; a fraction of a copy is filled with
documents in the order of a seeded hash, so reruns select the same documents.

Only one row per pattern reaches Spark's driver (``MAX_PATTERNS`` at most; more
is an error, never a silent cut).  Everything else is aggregations that combine
before they shuffle, so a source that holds most rows needs no special care.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import ensure_checkpoint_dir

MAX_PATTERNS = 100_000
WORD = r"[^\x20\x09-\x0D]+"
#: A document's place in the seeded order has 2 * HALF bits, resolved in two steps.
HALF = 12

Pattern = tuple[str | None, ...]


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights=(3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> dict[str | None, float]:
    """Words wanted from each source.  Sources in code point order (null last)
    take ``weights`` in turn and divide ``share`` times all words.  No target
    exceeds ``most`` times its source's size; what is over is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left = {}, share * sum(sizes.values())
    while order:
        unit = left / sum(weight[s] for s in order)
        full = [s for s in order if weight[s] * unit > most * sizes[s]]
        for s in full or order:
            target[s] = most * sizes[s] if full else weight[s] * unit
        left -= sum(target[s] for s in full)
        order = [s for s in order if s not in target] if full else []
    return target


def route(sizes: dict[Pattern, int], quotas: dict[str | None, float],
          copies: int = 2) -> dict[Pattern, float]:
    """Words to take from each pattern: a flow that fills the quotas as far as
    ``copies`` of every pattern allow, at the least convex repetition cost.

    Cost lies on the pattern's own capacity alone, so the cheapest augmenting
    paths are found by raising all capacities one copy at a time."""
    flow = {p: dict.fromkeys(p, 0.0) for p in sizes}
    open_quota = dict(quotas)
    members: dict[str | None, list[Pattern]] = {}
    for p in sizes:
        for s in set(p):
            members.setdefault(s, []).append(p)
    spare = dict.fromkeys(sizes, 0.0)
    for _ in range(copies):
        spare = {p: spare[p] + n for p, n in sizes.items()}
        for start in sizes:
            while spare[start] > 1e-6 and (path := _path(start, flow, members, open_quota)):
                pairs = list(zip(path[::2], path[1::2], strict=True))
                back = list(zip(path[2::2], path[1::2], strict=False))
                amount = min([spare[start], open_quota[path[-1]], *(flow[p][s] for p, s in back)])
                for p, s in pairs:
                    flow[p][s] += amount
                for p, s in back:
                    flow[p][s] -= amount
                spare[start] -= amount
                open_quota[path[-1]] -= amount
    return {p: sum(f.values()) for p, f in flow.items()}


def _path(start: Pattern, flow, members, open_quota) -> list | None:
    """Shortest path pattern, source, pattern, ..., source to an open quota; a
    step back from a source to a pattern gives up words routed there before."""
    queue, came = deque([start]), {("p", start): None}
    while queue:
        p = queue.popleft()
        for s in flow[p]:
            if ("s", s) in came:
                continue
            came["s", s] = p
            if open_quota.get(s, 0) > 1e-6:
                path = [s]
                while p is not None:
                    path.append(p)
                    s = came["p", p]
                    if s is None:
                        break
                    path.append(s)
                    p = came["s", s]
                return path[::-1]
            for q in members[s]:
                if flow[q][s] > 1e-6 and ("p", q) not in came:
                    came["p", q] = s
                    queue.append(q)
    return None


def _cut(rows: DataFrame, bucket: Column) -> DataFrame:
    """Per pattern, the first bucket that the wanted rest doesn't fill, with the
    rest that remains there.  rows: pattern, rest, size."""
    before = Window.partitionBy("pattern").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.groupBy("pattern", "rest", bucket.alias("bucket")).agg(F.sum("size").alias("n"))
            .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
            .where("before <= rest and rest < before + n")
            .select("pattern", "bucket", (F.col("rest") - F.col("before")).alias("rest"), "n"))


def mix(docs: DataFrame, key: str, size: Column, sources: Column, targets=source_targets,
        copies: int = 2, seed: int = 17) -> DataFrame:
    """How often each document enters the mix.

    ``sources`` is an array column with the sources a document belongs to;
    ``targets`` maps the sources' sizes to the words wanted.  Returns one row
    per row of ``docs``: key, sources, size, source_size and target (arrays in
    the order of sources), copies (int, how often the document is taken).

    Null keys are keys like any other, rows that repeat a key are taken
    together, documents without words are never needed and follow their
    pattern's order, and an empty table gives an empty result."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - 2 * HALF)
    slim = docs.select(F.col(key).alias("key"), size.alias("size"), place.alias("place"),
                       F.array_sort(F.array_distinct(sources)).alias("pattern")).checkpoint()
    found = slim.groupBy("pattern").agg(F.sum("size").alias("n")).limit(MAX_PATTERNS + 1).collect()
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} combinations of sources")
    sizes = {tuple(r.pattern): r.n for r in found}
    by_source: dict[str | None, int] = {}
    for p, n in sizes.items():
        for s in p:
            by_source[s] = by_source.get(s, 0) + n
    target = targets(by_source)
    taken = route(sizes, target, copies)
    plan = []
    for p, n in sizes.items():
        whole = min(int(taken[p] // n), copies) if n else 0
        plan.append((list(p), whole, float(taken[p] - whole * n),
                     [by_source[s] for s in p], [float(target[s]) for s in p]))
    wanted = F.broadcast(spark.createDataFrame(
        plan, "pattern array<string>, whole int, rest double, source_size array<long>, target array<double>"))

    high, low = F.shiftright("place", HALF), F.col("place") % (1 << HALF)
    rows = slim.join(wanted.select("pattern", "rest"), "pattern")
    edge = _cut(rows, high).select("pattern", "rest", F.col("bucket").alias("high"))
    fine = _cut(rows.drop("rest").withColumn("high", high).join(F.broadcast(edge), ["pattern", "high"]), low)
    # the documents at the edge itself are taken if that comes nearer to the target
    last = F.col("bucket") + F.when(2 * F.col("rest") >= F.col("n"), 1).otherwise(0)
    cut = F.broadcast(edge.select("pattern", "high").join(fine, "pattern")
                      .select("pattern", (F.shiftleft("high", HALF) + last).alias("end")))
    extra = F.when(F.col("place") < F.col("end"), 1).otherwise(0)
    return (slim.join(wanted, "pattern").join(cut, "pattern", "left")
            .select(F.col("key").alias(key), F.col("pattern").alias("sources"), "size", "source_size",
                    "target", (F.col("whole") + extra).alias("copies")))
