"""Exceptions for stored corpus files."""

from patronlens.errors import SegmentationError


class CorruptFileError(SegmentationError):
    """An archive or token file is truncated, malformed or fails its checksum."""
