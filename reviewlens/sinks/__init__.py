"""Writers that keep earlier output intact when a write fails."""

from reviewlens.sinks.parquet import ExportCheckError, replace_parquet

__all__ = ["ExportCheckError", "replace_parquet"]
