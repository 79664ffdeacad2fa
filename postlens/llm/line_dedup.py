"""Removal of lines that repeat an earlier line, by an exact set-similarity join.

A line's tokens are its five-word shingles; a line of fewer words is a single token.
Tokens are ordered by rarity.  Two lines whose Jaccard similarity reaches the threshold
share one of their few rarest tokens (the prefix filter), have similar lengths, and share
it early enough (the positional filter); what passes is verified on all tokens.  The
tokens of all lines are counted for the order, in ``BUCKETS`` hashed counters.  Among the
tokens that are not frequent, those whose first word has a low number come first; most
lines find their prefix among these, and the others need not be made.

Equal lines are one line to the join.  In a group of lines that share a prefix token,
the first one is compared with all others before the rest is joined, so a line that was
copied with small changes thousands of times mostly meets its first occurrence only.
Lines that have no similar one by then meet all earlier lines of their groups, also those
that are removed themselves.  Texts are split once: all later steps read the words of the
lines as numbers from a file.  Everything is done by DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.shuffles import listed, release
from postlens.session import briefly_written, ensure_checkpoint_dir, written

WORDS, SIMILAR = 5, 0.8
BUCKETS = 1 << 16
#: Two fifths of all words have a lower number.
LOW = -(1 << 31) + (1 << 32) * 2 // 5
#: Tokens from here on are in frequent buckets.
FREQUENT = 2 << 59
#: Passes in which groups are compared with their first line alone.
FIRST_PASSES = 4


def _lines(docs: DataFrame, key: str, text: Column) -> DataFrame:
    """A row per line with a word: key, no, a mark of its content, and its words as numbers."""
    blanks = "\t\x0b\x0c\r"
    spaced = reduce(lambda t, blank: F.replace(t, F.lit(blank), F.lit(" ")), blanks, text)
    # looking for a blank is much faster than replacing none
    text = F.when(reduce(Column.__or__, [text.contains(blank) for blank in blanks]), spaced).otherwise(text)
    split = docs.select(F.col(key).alias("key"), F.posexplode(F.split(text, "\n")).alias("no", "line"))
    line = F.col("line")
    # splitting at single spaces is much faster
    words = F.when(line.contains("  "), F.split(line, " +")).otherwise(F.split(line, " "))
    return (split.withColumn("line", F.trim("line")).where("line != ''")
            .select("key", "no", F.xxhash64("line").alias("set"), F.transform(words, lambda w: F.hash(w)).alias("words")))


def _first_words() -> Column:
    """The words that begin a shingle.  A line of fewer words than a shingle has one."""
    return F.slice("words", 1, F.greatest(F.size("words") - WORDS + 1, F.lit(1)))


def _shingle(word: Column, at: Column) -> list[Column]:
    """The word at a place (from 0) of a line and those that follow it in its shingle."""
    return [word, *[F.get("words", at + n) for n in range(1, WORDS)]]


def _marks(begin: Callable[[Column], Column] | None = None) -> Column:
    """The marks of a line's shingles, or null for those whose first word does not meet ``begin``."""
    def mark(word: Column, at: Column) -> Column:
        full = F.xxhash64(*_shingle(word, at))
        return F.when(begin(word), full) if begin else full

    return F.transform(_first_words(), mark)


def _shingled(lines: DataFrame, begin: Callable[[Column], Column] | None = None) -> DataFrame:
    """The lines with the marks of their shingles."""
    return lines.select("*", _marks(begin).alias("marks"))


def _rarity(lines: DataFrame) -> bytes:
    """For each bucket of shingles one byte, the higher the more frequent; 0 if it has less
    than a quarter more than an even share."""
    # a row per shingle takes less time than the arrays of marks, which are the same
    rows = lines.select("words", F.posexplode(_first_words()).alias("at", "word"))
    mark = F.xxhash64(*_shingle(F.col("word"), F.col("at")))
    counted = rows.groupBy(mark.bitwiseAND(BUCKETS - 1).alias("bucket")).count().collect()
    total, out = sum(r["count"] for r in counted), bytearray(BUCKETS)
    for r in counted:
        # doublings of what is above an even share of all shingles, from a quarter of it
        out[r.bucket] = min(14, max(0, 4 * r["count"] * BUCKETS // total - 4).bit_length())
    return bytes(out)


def _prefixes(lines: DataFrame, rarity: bytes, similar: float) -> DataFrame:
    """Per line: set and prefix, the first of its tokens in order, so many that two similar
    lines share one of them."""
    # what a frequent bucket puts above 59 bits of a shingle's mark
    often = F.split(F.lit(",".join(str((r + 1) << 59 if r else 0) for r in rarity)), ",").cast("array<long>")

    def tokens(marks: Column, least: int) -> Column:
        def token(mark: Column) -> Column:
            frequency = F.coalesce(F.get(often, mark.bitwiseAND(BUCKETS - 1).cast("int")), F.lit(0))
            return (F.greatest(frequency, F.lit(least)) if least else frequency).bitwiseOR(F.shiftrightunsigned(mark, 5))

        # distinct marks without null
        return F.transform(F.array_except(marks, F.array(F.lit(None).cast("long"))), token)

    low = _shingled(lines, lambda word: word < LOW).select("set", "words", F.sort_array(tokens(F.col("marks"), 0)).alias("low"))
    # repeated shingles count here, which makes some prefixes longer than they need be
    n = F.greatest(F.size("words") - WORDS + 1, F.lit(1))
    length = n - F.ceil(similar * n - 1e-9).cast("int") + 1
    # only made for lines without enough low tokens
    every = F.sort_array(F.concat("low", tokens(_marks(lambda word: word >= LOW), 1 << 59)))
    enough = F.get("low", length - 1) < FREQUENT
    return low.select("set", F.slice(F.when(enough, F.col("low")).otherwise(every), 1, length).alias("prefix"))


def _overlap(similar: float) -> Column:
    """Tokens that two lines of n and m tokens must share."""
    return F.ceil(similar / (1 + similar) * (F.col("n") + F.col("m")) - 1e-9)


def repeated_lines(docs: DataFrame, key: str, text: Column, similar: float = SIMILAR) -> DataFrame:
    """Per distinct key with a line that has a word: key, n_lines (such lines) and
    removed, the sorted numbers (from 0) of those that repeat an earlier one.

    Lines are ordered by key, then by their number.  A line is removed exactly if it is
    similar to one before it, whether that one stays or not; so no two lines that stay are
    similar.  Lines of fewer than five words are similar if their words are equal.  Null
    and empty texts have no lines.  Null keys are a key like others, before all others.
    Where rows repeat a key, a line goes only if it goes from all of them."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    # texts are split once; numbers of 32 bits are enough to tell the words of two lines apart
    lines = written(_lines(docs, key, text), "line-words")
    with briefly_written(_prefixes(lines, _rarity(lines), similar), "line-prefixes") as prefixes:
        spread = prefixes.select("set", F.posexplode("prefix").alias("at", "token"))
        shared = (spread.groupBy("token").agg(F.min("set").alias("a"), F.max("set").alias("b")).where("a != b")
                  .select("token").checkpoint())
        release(spark)
        sharing = written(listed(spread, shared, "token").distinct(), "line-sharing")
    release(spark)
    # equal lines go by the place of the first one
    firsts = written(lines.groupBy("set").agg(F.min(F.struct("key", "no")).alias("place")), "line-firsts")
    # lines that share a token are numbered in their order
    places = written(listed(firsts, sharing.select("set").distinct().checkpoint(), "set").orderBy("place")
                     .select("set", "place", F.monotonically_increasing_id().alias("id")), "line-places")
    found = listed(lines.withColumn("place", F.struct("key", "no")), places, ["set", "place"], "inner")
    shingles = F.transform(_first_words(), lambda w, at: F.hash(*_shingle(w, at)))
    own = written(found.select("set", "id", F.array_distinct(shingles).alias("tokens"))
                  .select("set", "id", F.size("tokens").alias("n"), "tokens"), "line-tokens")
    if own.count() > places.count():  # rows that repeat a key and text
        own = written(own.dropDuplicates(["id"]), "line-tokens")
    group = written(sharing.join(own.select("set", "id", "n"), "set").select("token", "id", "n", "at"), "line-groups")

    def similar_lines(met: DataFrame) -> DataFrame:
        """Of lines that met an earlier one (other, m, bt), those that are similar to it."""
        room = F.least(F.col("n") - F.col("at"), F.col("m") - F.col("bt"))
        pairs = (met.where((F.least("n", "m") >= similar * F.greatest("n", "m") - 1e-9) & (room >= _overlap(similar)))
                 .select("id", "other").distinct().checkpoint())
        both = pairs.select("id").union(pairs.select("other")).distinct().checkpoint()
        met = listed(own.select("id", "tokens"), both, "id")
        common = F.size(F.array_intersect("tokens", "others"))
        return (pairs.join(met, "id").join(met.select(F.col("id").alias("other"), F.col("tokens").alias("others")), "other")
                .where(common >= similar * (F.size("tokens") + F.size("others") - common) - 1e-9)
                .select("id").distinct().checkpoint())

    gone, partners, waiting = [], [], group
    for _ in range(FIRST_PASSES):
        # the first line of a group meets all that wait and is no partner any more
        first = waiting.groupBy("token").agg(F.min(F.struct("id", "n", "at")).alias("first"))
        rest = written(waiting.join(first, "token").where("id != first.id").select(
            "token", "id", "n", "at", F.col("first.id").alias("other"), F.col("first.n").alias("m"), F.col("first.at").alias("bt")), "line-groups")
        gone.append(similar_lines(rest))
        partners.append(listed(rest, gone[-1], "id").select(group.columns))
        waiting = listed(rest, gone[-1], "id", "left_anti").select(group.columns)
        del first, rest
        release(spark)
    # what is left to judge are first lines too: they have not met the removed lines before them
    judged = group.join(reduce(DataFrame.union, gone), "id", "left_anti")
    others = reduce(DataFrame.union, partners, waiting).select(
        "token", F.col("id").alias("other"), F.col("n").alias("m"), F.col("at").alias("bt"))
    gone.append(similar_lines(judged.join(others, "token").where("other < id")))
    release(spark)
    gone = places.join(reduce(DataFrame.union, gone), "id").select("set", F.lit(True).alias("gone"))

    again = (F.col("key").eqNullSafe(F.col("place.key")) & (F.col("no") == F.col("place.no")))
    state = firsts.join(gone, "set", "left")
    marked = lines.select("key", "no", "set").join(state, "set").select(
        "key", "no", (~again | F.coalesce("gone", F.lit(False))).alias("gone"))
    return (marked.groupBy("key", "no").agg(F.min("gone").alias("gone"))
            .groupBy("key").agg(F.count("*").alias("n_lines"), F.array_sort(F.collect_list(F.when(F.col("gone"), F.col("no")))).alias("removed"))
            .withColumnRenamed("key", key))


def without(text: Column, removed: Column) -> Column:
    """A text without the lines of the given numbers (null: none)."""
    lines = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(removed, i))
    return F.when(F.size(removed) > 0, F.array_join(lines, "\n")).otherwise(text)
