"""CSV exports for consumers outside Spark."""

from __future__ import annotations

import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronlens.errors import ConcurrentWriteError
from patronlens.files import Location, OwnedLocation

log = logging.getLogger(__name__)

# Lossless RFC 4180 CSV: microseconds, surrounding whitespace and line breaks all round-trip.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
SUCCESS_MARKER = "_SUCCESS"

_EXPORT_FILE_PATTERN = re.compile(r"export-\d{6}\.csv")


def export_csv(df: DataFrame, path: str, key: str = "profile_id") -> None:
    """Replace the CSV export in ``path`` with ``df``, sorted by ``key`` across files.

    Files are written to a staging directory and then moved into place; ``_SUCCESS`` exists only while the
    export is complete. The previous export is archived under ``<path>_earlier``, and unrelated files in
    the directory are left untouched.
    """
    output_dir = Location(df.sparkSession, path)
    archive_root = Location(df.sparkSession, f"{output_dir.path}_earlier")
    staging_dir = OwnedLocation(df.sparkSession, archive_root.path, "_staging")
    archive_dir = archive_root / uuid.uuid4().hex
    try:
        df.orderBy(key).write.options(**CSV_OPTIONS).csv(staging_dir.path)
        old_files = [
            name
            for name in output_dir.children()
            if name == SUCCESS_MARKER or _EXPORT_FILE_PATTERN.fullmatch(name)
        ]
        new_files = [name for name in staging_dir.children() if name.endswith(".csv")]
        moves = [(output_dir / name, archive_dir / name) for name in old_files]
        moves += [
            (staging_dir / name, output_dir / f"export-{index:06d}.csv")
            for index, name in enumerate(new_files)
        ]
        if not (
            all(source.move_to(target) for source, target in moves)
            and (output_dir / SUCCESS_MARKER).create_text("")
        ):
            raise ConcurrentWriteError(f"another run is exporting to {output_dir.path}")
    finally:
        staging_dir.remove()
    log.info("exported %d CSV files to %s", len(new_files), output_dir.path)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the current CSV export from ``path``."""
    return spark.read.options(**CSV_OPTIONS, pathGlobFilter="export-*.csv").csv(
        path, schema
    )
