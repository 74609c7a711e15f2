"""Exceptions that fail a job, each identifying the offending setting, table or key."""


class SegmentationError(Exception):
    """Base class for all library-specific exceptions."""


class SettingsError(SegmentationError):
    """A tenant or environment setting is missing or invalid."""

    def __init__(self, key: str, reason: str):
        super().__init__(f"setting '{key}' {reason}")
        self.key = key


class SourceError(SegmentationError):
    """A source table cannot be opened or does not match its declared schema."""

    def __init__(self, table: str, reason: str):
        super().__init__(f"source table '{table}' {reason}")
        self.table = table


class BatchError(SegmentationError):
    """Merging a batch would corrupt the target table."""


class ConcurrentWriteError(SegmentationError):
    """Another run committed to a table after this run had read it."""
