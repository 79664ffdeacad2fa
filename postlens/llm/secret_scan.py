"""Secrets in texts, with weak parts of credentials linked by where they stand.

Assignments to names like ``password``, access keys and long hexadecimal strings
are reported wherever they match.  A user name, an address or a random-looking
string alone says little.  Such weak candidates are reported only where the
parts complement each other: an identifier and a secret within ``SCOPE``
characters.

The link is an interval join on bins as wide as the scope.  Each bin of a text is
first reduced to the outermost places of its identifiers and secrets, which
suffice to tell whether one lies in reach, so a text full of candidates never
yields pairs of them.  All work is done by DataFrame functions: one scan finds
the matches, and only their places are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import ensure_checkpoint_dir

SCOPE = 300
#: Kind, pattern, and the least length of the match (for assignments, of the value).
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = (
    ("assign", ASSIGN, 6),
    ("access", r"AKIA[A-Z0-9]+", 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 24),
    ("identifier", r"""(?i)\b(?:user|client|account|tenant|login)(?:[_-]?(?:id|name))?["']?\x20*[:=]\x20*["']?[\w.@-]+""", 8),
    ("endpoint", r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?", 12),
    ("random", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{32,}={0,2}", 32),
)
STRONG = 3  # the first kinds are reported on their own
IDENTIFIERS, SECRETS = (1, 3), (0, 2, 5)


def _matches(text: Column, kind: int) -> Column:
    """All matches of a kind in order: the characters before each since the last
    one, its length, and whether it is long enough."""
    _, pattern, least = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = (lambda m: F.regexp_extract(m, pattern, 2)) if kind == 0 else (lambda m: m)
    parts = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found, lambda gap, m: F.struct(
        F.char_length(gap).alias("gap"), F.char_length(m).alias("length"), (F.char_length(value(m)) >= least).alias("good")))
    return F.when(F.size(found) > 0, F.transform(parts, lambda p, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), p["gap"].alias("gap"), p["length"].alias("length"), p["good"].alias("good"))))


def _within_reach(parts: DataFrame) -> DataFrame:
    """The weak parts that have an identifier and a secret in their scope, each
    being one itself or having it near."""
    bin_of = F.floor(F.col("start") / SCOPE)
    bins = parts.groupBy("row", bin_of.alias("bin")).agg(*[
        side(F.when(F.col("kind").isin(*kinds), F.col("start"))).alias(f"{name}_{end}")
        for name, kinds in (("identifier", IDENTIFIERS), ("secret", SECRETS))
        for side, end in ((F.min, "first"), (F.max, "last"))])
    weak = parts.where(F.col("kind") >= STRONG).withColumn(
        "bin", F.explode(F.array(bin_of - 1, bin_of, bin_of + 1)))

    def near(name: str) -> Column:
        # of a neighbouring bin the outermost places count; in its own bin any place is near
        gap = F.least(*[F.abs(F.col(f"{name}_{end}") - F.col("start")) for end in ("first", "last")])
        return F.max(F.coalesce(gap <= SCOPE, F.lit(False)))

    return (weak.join(bins, ["row", "bin"]).groupBy("row", "kind", "start", "end")
            .agg(near("identifier").alias("identifier"), near("secret").alias("secret"))
            .where("identifier and secret").select("row", "kind", "start", "end"))


def secrets(docs: DataFrame, key: str, text: Column) -> DataFrame:
    """Per row: key and spans, an array of (start, kind, end) in the order of start
    and kind, where kind is a place in ``KINDS``, positions count code points and
    the end is exclusive.

    Matches of a kind are leftmost and don't overlap; those too short are dropped
    after matching.  Null and empty texts have no spans; every row of ``docs``
    gives one row, repeated rows too."""
    ensure_checkpoint_dir(docs.sparkSession)
    found = F.flatten(F.array_compact(F.array(*[_matches(F.col("text"), k) for k in range(len(KINDS))])))
    rows = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                        F.coalesce(text, F.lit("")).alias("text"))
            .select("row", "key", F.explode_outer(found).alias("m")).select("row", "key", "m.*"))
    so_far = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    parts = rows.withColumn("end", end).select(
        "row", "key", F.when(F.col("good"), F.col("kind")).alias("kind"), (F.col("end") - F.col("length")).alias("start"),
        "end").checkpoint()
    good = parts.where("kind is not null")
    linked = _within_reach(good).select("row", F.lit(None).cast(parts.schema["key"].dataType).alias("key"), "kind", "start", "end")
    span = F.when((F.col("kind") < STRONG) | F.col("linked"), F.struct("start", "kind", "end"))
    return (parts.withColumn("linked", F.lit(False)).unionByName(linked.withColumn("linked", F.lit(True)))
            .groupBy("row").agg(F.max("key").alias(key), F.array_sort(F.collect_list(span)).alias("spans")).drop("row"))


def described(spans: Column) -> Column:
    """Spans as text, kind:start:end joined by commas."""
    names = F.array(*[F.lit(k) for k, _, _ in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
