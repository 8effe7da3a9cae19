"""Readers: Parquet tables with text decoding, and the landing-area audits."""

from reviewlens.sources.parquet import (
    REVIEW_COLUMNS,
    footer_schema,
    read_reviews,
    read_trips,
    scan_binary_as_string,
    scan_parquet,
    text_schema,
)

__all__ = [
    "REVIEW_COLUMNS",
    "footer_schema",
    "read_reviews",
    "read_trips",
    "scan_binary_as_string",
    "scan_parquet",
    "text_schema",
]
