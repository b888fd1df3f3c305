"""Reading raw exports and writing warehouse tables."""

from tallyhouse.sources.exports import (
    EXPORT_OF_STAGING,
    RAW_SCHEMAS,
    Exports,
    conform,
    missing_exports,
    read_csv,
    read_export,
)

__all__ = [
    "EXPORT_OF_STAGING",
    "RAW_SCHEMAS",
    "Exports",
    "conform",
    "missing_exports",
    "read_csv",
    "read_export",
]
