"""Readers for the landed inputs, each with a declared schema."""

from postlens.sources.tables import (
    FEED_SCHEMA, LINES_SCHEMA, read_feed, read_feed_stream, read_lines,
    table_path,
)

__all__ = ["FEED_SCHEMA", "LINES_SCHEMA", "read_feed", "read_feed_stream",
           "read_lines", "table_path"]
