"""Parsing of raw geo-tagged post lines.

A well-formed line is ``x,y,timestamp,user_id[,spam],message``: the first
four fields hold no comma, ``spam`` is an optional fifth field ``0`` or ``1``
followed by a comma, and the message is the rest of the line, commas
included.  One trailing carriage return is dropped first.

* a *point* only needs its first two comma fields, trimmed of spaces, to be
  finite decimal numbers (the clustering input);
* a *parsed* line passes every check; other lines go to quarantine with the
  first check they failed;
* ``last_field`` is what a naive reader takes as the message: the text after
  the last comma once trailing commas are removed.

All checks are column expressions evaluated in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import drop_one_cr

# A finite decimal number: sign, digits with optional fraction, optional exponent.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DIGITS_RE = r"^[0-9]+\z"

VALID_X = (-180.0, 180.0)
VALID_Y = (-90.0, 90.0)


def decimal_value(field: Column) -> Column:
    """The field, trimmed of spaces, as a finite double; null otherwise."""
    t = F.trim(field)
    v = F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))
    # one reference to v: abs(null) < inf is null, so nulls stay null
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def last_field(line: Column) -> Column:
    """Text after the last comma once trailing commas are removed."""
    return F.substring_index(F.regexp_replace(line, r",+\z", ""), ",", -1)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every raw line with all derived fields and validity flags.

    Adds ``clean`` (line without one trailing CR), ``px``/``py`` (point
    coordinates), ``is_point``, the full-parse fields ``x, y, ts_ms, user_id,
    spam, message``, ``last_field`` and ``reason`` (null for a valid line).

    One split with a limit of five parts yields the four comma-free fields
    and the rest of the line; the rest starts with the spam flag when it
    begins with ``0,`` or ``1,``.  Only cheap, anchored checks follow.
    """
    df = lines.withColumn("clean", drop_one_cr("line"))
    df = df.withColumn("_f", F.split("clean", ",", 5))
    f = F.col("_f")
    rest = F.get(f, 4)
    flagged = rest.startswith("0,") | rest.startswith("1,")
    # the coordinates need only the text up to the second comma; reading
    # them from there keeps point detection cheap on very long lines
    line = F.col("line")
    first = F.substring_index(line, ",", 1)
    head = F.substring_index(line, ",", 2)
    field = F.substring_index(head, ",", -1)
    # a return ends the second field only where the line ends with it
    second = F.when(F.instr(line, ",") > 0, F.when(
        F.length(head) == F.length(line), drop_one_cr(field)).otherwise(field))
    df = (df.withColumn("px", decimal_value(first))
          .withColumn("py", decimal_value(second))
          .withColumn("is_point", F.col("px").isNotNull() & F.col("py").isNotNull())
          .withColumn("_m", F.size(f) == 5)
          .withColumn("_ts", F.get(f, 2))
          .withColumn("_user", F.get(f, 3))
          .withColumn("ts_ms", F.when(F.col("_ts").rlike(DIGITS_RE), F.col("_ts").try_cast("long")))
          .withColumn("user_id", F.when(F.col("_user").rlike(DIGITS_RE),
                                        F.col("_user").try_cast("long")))
          .withColumn("spam", F.when(F.col("_m") & flagged, F.substring(rest, 1, 1).cast("int")))
          .withColumn("message", F.when(F.col("_m") & flagged, F.substring(rest, 3, 1 << 30))
                      .when(F.col("_m"), rest))
          .withColumn("last_field", last_field(F.col("clean"))))
    reason = (F.when(F.col("clean") == "", "empty line")
              .when(~F.col("_m"), "too few fields")
              .when(F.col("px").isNull(), "x is not a finite number")
              .when(F.col("py").isNull(), "y is not a finite number")
              .when(~F.col("_ts").rlike(DIGITS_RE), "timestamp is not a digit string")
              .when(F.col("ts_ms").isNull(), "timestamp out of range")
              .when(~F.col("_user").rlike(DIGITS_RE), "user is not a digit string")
              .when(F.col("user_id").isNull(), "user out of range"))
    return (df.withColumn("reason", reason)
            .withColumn("x", F.when(F.col("reason").isNull(), F.col("px")))
            .withColumn("y", F.when(F.col("reason").isNull(), F.col("py")))
            .drop("_f", "_m", "_ts", "_user"))


def geo_points(lines: DataFrame) -> DataFrame:
    """Lines whose first two fields are coordinates: ``line_id, x, y``."""
    return (parsed_lines(lines).where("is_point")
            .select("line_id", F.col("px").alias("x"), F.col("py").alias("y")))


def geo_non_points(lines: DataFrame) -> DataFrame:
    """Lines that are not points, as landed."""
    return (parsed_lines(lines).where(~F.col("is_point"))
            .select("line_id", "source_file", "line_no", "line"))


def geo_message_ingest(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", last_field(drop_one_cr("line")).alias("last_field"))


def geo_line_parse(lines: DataFrame) -> DataFrame:
    return (parsed_lines(lines).where(F.col("reason").isNull())
            .select("line_id", "x", "y", "ts_ms", "user_id", "spam", "message",
                    "last_field"))


def geo_rejects(lines: DataFrame) -> DataFrame:
    return (parsed_lines(lines).where(F.col("reason").isNotNull())
            .select("line_id", "source_file", "line_no", "line", "reason"))


def geo_out_of_range(lines: DataFrame) -> DataFrame:
    """Points outside longitude [-180, 180] or latitude [-90, 90]."""
    # filters are pushed below the parse, where each column reference expands
    # to its whole expression: test each coordinate once
    p = parsed_lines(lines).where("is_point")
    outside = (F.abs("px") > VALID_X[1]) | (F.abs("py") > VALID_Y[1])
    return p.where(outside).select("line_id", F.col("px").alias("x"),
                                   F.col("py").alias("y"), F.col("clean").alias("line"))
