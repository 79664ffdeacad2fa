"""Text measures with JVM string semantics, as column expressions.

Posts are measured the way a JVM program measures a ``String``:

* length counts UTF-16 code units, so a character outside the Basic
  Multilingual Plane counts two;
* words come from splitting on U+0020 only, where leading and inner empty
  tokens count and trailing ones are dropped (``""`` has one token, an
  all-space text none);
* a hashtag is any token whose first character is ``#``; its tag drops that
  one character and keeps case and punctuation.

Everything stays inside Catalyst expressions, so it runs in whole-stage
generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of hashed feature buckets for sentence term counts.
NUM_BUCKETS = 100_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Split on U+0020 with trailing empty tokens dropped."""
    t = _col(text)
    right_trimmed = F.rtrim(t)  # strips U+0020 only
    return (F.when(t == "", F.array(F.lit("")))
             .when(right_trimmed == "", F.array().cast("array<string>"))
             .otherwise(F.split(right_trimmed, " ", -1)))


def n_chars(text: Column | str) -> Column:
    """Length in UTF-16 code units."""
    return (F.octet_length(F.encode(_col(text), "UTF-16LE")) / 2).cast("int")


def n_words(toks: Column | str) -> Column:
    """Number of tokens in a token array."""
    return F.size(_col(toks)).cast("int")


def hashtag_tokens(toks: Column | str) -> Column:
    """Tokens whose first character is '#', in token order."""
    return F.filter(_col(toks), lambda tok: tok.startswith("#"))


def tag_keys(toks: Column | str) -> Column:
    """Tag keys of a token array: each hashtag token without its first '#'."""
    return F.transform(hashtag_tokens(toks), lambda tok: F.substring(tok, 2, 1 << 30))


def hash_bucket(token: Column | str, num_buckets: int = NUM_BUCKETS) -> Column:
    """Bucket of a term: signed Murmur3 x86 32-bit, seed 42, over UTF-8, mod n."""
    return F.pmod(F.hash(_col(token)), F.lit(num_buckets)).cast("int")


def drop_one_cr(line: Column | str) -> Column:
    """A raw line without one trailing carriage return."""
    return F.regexp_replace(_col(line), r"\r\z", "")
