"""Labelled review sentences: parsing, hashed term counts and the split.

A well-formed line is ``sentence``, two spaces, a tab, ``label``.  After one
trailing carriage return is dropped, the line is split at each two-spaces-tab
delimiter with trailing empty parts dropped; the first part is the sentence
(unchanged) and the second, trimmed of spaces and control characters, must be
a decimal number equal to 0 or 1.  Other lines go to quarantine.

Sentence features are raw counts of tokens (split on U+0020, JVM semantics)
in 100,000 buckets, a bucket being the non-negative remainder of the signed
Murmur3 x86 32-bit hash (seed 42) of the token's UTF-8 bytes.  Counts per
row are computed inside the row from the sorted bucket ids, so no shuffle is
needed to build them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import drop_one_cr, hash_bucket, tokens
from postlens.operators.geo import DECIMAL_RE

DELIMITER = "  \t"
# Seed of the repeatable train/test split and the share of training rows.
SPLIT_SEED = 6
TRAIN_PERCENT = 60
# Words of the fingerprint bitmap, as a power of two: about 16 MB when full.
FILTER_BITS = 20
# Spaces and control characters trimmed from a label.
LABEL_TRIM_RE = r"^[\p{Cc} ]+|[\p{Cc} ]+\z"


def parsed_reviews(lines: DataFrame) -> DataFrame:
    """Every raw line with ``sentence``, ``label`` and ``valid``."""
    clean = drop_one_cr("line")
    # drop trailing delimiters first: the split then has no trailing empties
    parts = F.split(F.regexp_replace(clean, r"(  \t)+\z", ""), DELIMITER, -1)
    df = lines.withColumn("_parts", parts)
    raw_label = F.regexp_replace(F.get(F.col("_parts"), 1), LABEL_TRIM_RE, "")
    df = df.withColumn("_value", F.when(raw_label.rlike(DECIMAL_RE), raw_label.try_cast("double")))
    # 0 or 1 written any way ("1.0", "-0", "1e0"); adding 0.0 turns -0.0 into 0.0
    label = F.when(F.col("_value").isin(0.0, 1.0), F.col("_value") + F.lit(0.0))
    return (df.withColumn("sentence", F.get(F.col("_parts"), 0))
            .withColumn("label", label)
            .withColumn("valid", F.col("label").isNotNull())
            .drop("_parts", "_value"))


def valid_reviews(lines: DataFrame) -> DataFrame:
    return parsed_reviews(lines).where("valid").select("line_id", "sentence", "label")


def review_rejects(lines: DataFrame) -> DataFrame:
    return (parsed_reviews(lines).where(~F.col("valid"))
            .select("line_id", "source_file", "line_no", "line"))


def _runs(ids: Column) -> Column:
    """Struct ``(buckets, counts)`` of the runs in sorted bucket ids.

    Every lambda reads only its own arguments, never an outer array, so the
    per-row cost stays O(n log n) however the optimizer merges projections
    (a lambda that read the outer array would rebuild it for every element).
    """
    n = F.size(ids)
    previous = F.slice(F.concat(F.array(F.lit(-1)), ids), 1, n)
    is_start = F.zip_with(ids, previous, lambda cur, prev: cur != prev)
    positions = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    starts = F.filter(F.zip_with(positions, is_start, lambda i, st: F.when(st, i)),
                      lambda i: i.isNotNull())
    buckets = F.filter(F.zip_with(ids, is_start, lambda v, st: F.when(st, v)),
                       lambda v: v.isNotNull())
    ends = F.when(n > 0, F.concat(F.slice(starts, 2, n), F.array(n + 1))).otherwise(
        F.array().cast("array<int>"))
    counts = F.zip_with(starts, ends, lambda st, nxt: nxt - st)
    return F.struct(buckets.alias("buckets"), counts.alias("counts"))


def add_bucket_counts(df: DataFrame, text_col: str, buckets: str = "buckets",
                      counts: str = "counts") -> DataFrame:
    """Add ``buckets`` and ``counts`` (array<int>) of ``text_col``."""
    ids = F.sort_array(F.transform(tokens(text_col), lambda t: hash_bucket(t)))
    runs = df.withColumn("_ids", ids).withColumn("_runs", _runs(F.col("_ids")))
    return (runs.withColumn(buckets, F.col("_runs.buckets"))
            .withColumn(counts, F.col("_runs.counts")).drop("_ids", "_runs"))


def with_features(reviews: DataFrame, text_col: str = "sentence") -> DataFrame:
    """Add ``buckets`` (array<int>) and ``counts`` (array<double>)."""
    return (add_bucket_counts(reviews, text_col, "buckets", "_counts")
            .withColumn("counts", F.transform("_counts", lambda c: c.cast("double")))
            .drop("_counts"))


def hashing_tf(reviews: DataFrame) -> DataFrame:
    """One row per review and bucket hit, with the token count."""
    return (add_bucket_counts(reviews, "sentence", "_bk", "_ct")
            .select("line_id", F.inline_outer(F.arrays_zip(F.col("_bk").alias("bucket"),
                                                           F.col("_ct").alias("n"))))
            .where(F.col("bucket").isNotNull()))


def split_of(line_id: str, seed: int = SPLIT_SEED,
             train_percent: int = TRAIN_PERCENT) -> Column:
    """'train' or 'test': a fixed function of the id and the seed only (the
    first 32 bits of ``md5('<seed>:<id>')`` modulo 100)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(line_id).cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10)
    return F.when(F.pmod(h.cast("long"), F.lit(100)) < train_percent, "train").otherwise("test")


def fold_of(buckets: str, counts: str, folds: int) -> Column:
    """Fold 0..folds-1 of a review, a fixed function of its token counts."""
    return F.pmod(F.xxhash64(F.lit("fold"), buckets, counts), F.lit(folds)).cast("int")


def evaluated(reviews: DataFrame) -> DataFrame:
    """Reviews whose (label, bucket counts) equals that of some test row;
    ``in_test`` says whether the row is itself a test row.

    Test rows belong by definition.  A training row is compared with them only if its
    fingerprint's bit is set in a bitmap of the test rows' fingerprints, and only test rows
    whose bit a training row shares take part, so few arrays are shuffled.  The bitmap has
    ``2 ** FILTER_BITS`` words of 64 bits at most.  If it fills up, more rows are compared and
    the result stays the same.

    Test keys are made distinct first, so the semi join probes one row per
    key however many copies a key has; adaptive execution splits skewed
    partitions of the probing side.  Keys compare null-safely: the join still
    hashes on them, but Spark then infers no not-null filters, which it would
    otherwise push below the feature projection and evaluate on raw lines.
    """
    keys = ["label", "buckets", "counts"]
    test = F.col("split") == "test"
    marked = (reviews.withColumn("_print", F.xxhash64(*keys))
              .withColumn("_word", F.col("_print").bitwiseAND((1 << FILTER_BITS) - 1))
              .withColumn("_bit", F.expr(f"shiftleft(1L, cast(shiftrightunsigned(_print, {FILTER_BITS}) & 63 as int))")))
    both = F.bit_or(F.when(test, F.col("_bit"))).bitwiseAND(F.bit_or(F.when(~test, F.col("_bit"))))
    shared = marked.groupBy("_word").agg(both.alias("_both")).where("_both != 0")
    near = (marked.join(F.broadcast(shared), "_word").where("_both & _bit != 0")
            .select(*reviews.columns))
    test_keys = near.where(test).select(*[F.col(k).alias(f"_t_{k}") for k in keys]).distinct()
    cond = [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in keys]
    return (reviews.where(test).unionByName(near.where(~test).join(test_keys, cond, "left_semi"))
            .withColumn("in_test", test))
