"""Output sinks: atomic tables, upserts and merges, relational database writes and CSV exports."""

from patronlens.sinks.export import export_csv, read_export
from patronlens.sinks.merge import merge_all, merge_by_key, rows_concerning
from patronlens.sinks.table import StoredTable

__all__ = [
    "StoredTable",
    "export_csv",
    "merge_all",
    "merge_by_key",
    "read_export",
    "rows_concerning",
]
