"""A versioned Parquet table with atomic commits.

Plain Parquet has no transactions, and most jobs here read the same table they write. Each write is
therefore staged in a new data directory and then published through a small commit file::

    <table>/v7-<id>/part-....parquet
    <table>/_commits/7.json        schema, current data directories and input progress

Readers use the latest commit. A job that stops before committing leaves the table unchanged.

An append or upsert writes a new directory, a *run* (as in an LSM tree), so its cost is proportional to the
new rows. A run is compacted only once the combined size of later runs reaches its own. This keeps both
the number of runs and the write amplification logarithmic in the size of the table.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, url_encode
from pyspark.sql.types import StructType

from patronlens.errors import ConcurrentWriteError, SourceError
from patronlens.files import Location, OwnedLocation
from patronlens.operators.frames import union_all

# A long-running writer retains this many of its own versions for in-flight reads.
RETAINED_VERSIONS = 5

_DATA_DIR_PATTERN = re.compile(r"v(\d+)-[0-9a-f]{32}")
_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version.

    Attributes:
        folders: the data directory of each partition or run, oldest first.
        keys: upsert keys, if any; rows in a later run supersede earlier rows with the same key.
        batch: the ID of the latest micro-batch committed to the table.
        progress: any other state a job needs to resume from this version.
    """

    version: int = 0
    schema: dict | None = None
    folders: dict[str, str] = field(default_factory=dict)
    keys: Sequence[str] = ()
    batch: int | None = None
    progress: dict = field(default_factory=dict)


class StoredTable:
    """An output table, pinned to the version that was current when it was opened or last written.

    Any write may set the commit's ``batch`` or ``progress``. Writes for an already committed batch
    are skipped, which makes batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)
        self._commit = self._latest_commit()
        self._recent: deque[Commit] = deque(maxlen=RETAINED_VERSIONS)
        self._written: list[OwnedLocation] = []

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._commit.version

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def progress(self) -> dict:
        return self._commit.progress

    @property
    def folders(self) -> dict[str, str]:
        """The current data directory path of each partition or run."""
        return {
            part: f"{self._root.path}/{data_dir}"
            for part, data_dir in self._commit.folders.items()
        }

    def read(
        self,
        parts: Iterable[object] | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the whole table or the given partitions. ``narrow`` is an optional key filter applied to each scan."""
        if not self.exists:
            raise SourceError(
                self._root.name, f"has not been written to {self._root.path} yet"
            )
        data_dirs = self.folders
        selected = data_dirs if parts is None else {str(part) for part in parts}
        paths = [path for part, path in data_dirs.items() if part in selected]
        runs = (
            [self._load(path) for path in paths]
            if self._commit.keys
            else [self._load(*paths)]
        )
        return _merge_runs(
            [narrow(run) if narrow else run for run in runs], self._commit.keys
        )

    def replace(self, rows: DataFrame, **metadata: object) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, kept={}, **metadata)

    def append(
        self, rows: DataFrame, order: Sequence[str] = (), **metadata: object
    ) -> None:
        """Append ``rows``. Compacted runs are sorted by ``order`` so that later scans can skip files."""
        self._add_run(rows, (), order, metadata)

    def upsert(self, rows: DataFrame, keys: Sequence[str], **metadata: object) -> None:
        """Insert ``rows``, replacing all stored rows with matching keys. Key comparison is null-safe."""
        self._add_run(rows, keys, keys, metadata)

    def replace_parts(
        self,
        rows: DataFrame,
        partition_by: Column | str,
        parts: Iterable[object] | None = None,
        **metadata: object,
    ) -> None:
        """Write ``rows`` partitioned by ``partition_by``, overwriting the given partitions (all by default)."""
        replaced = (
            self._commit.folders if parts is None else {str(part) for part in parts}
        )
        kept = {
            name: data_dir
            for name, data_dir in self._commit.folders.items()
            if name not in replaced
        }
        self._write(
            rows,
            kept,
            split_by=(
                col(partition_by) if isinstance(partition_by, str) else partition_by
            ),
            **metadata,
        )

    def has_batch(self, batch_id: int | None) -> bool:
        return (
            None not in (batch_id, self._commit.batch)
            and batch_id <= self._commit.batch
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from old versions and aborted writes, for a retention job to delete.

        This instance only deletes directories that it wrote itself.
        """
        referenced = _referenced_data_dirs([self._commit])
        matches = filter(None, map(_DATA_DIR_PATTERN.fullmatch, self._root.children()))
        # A directory for a later version may belong to a write that is still in progress.
        unused = [
            match[0]
            for match in matches
            if int(match[1]) <= self.version and match[0] not in referenced
        ]
        return [f"{self._root.path}/{name}" for name in unused]

    def _load(self, *paths: str) -> DataFrame:
        return self._root.spark.read.schema(
            StructType.fromJson(self._commit.schema)
        ).parquet(*paths)

    def _add_run(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        metadata: Mapping[str, object],
    ) -> None:
        paths = list(self.folders.values())
        sizes = [Location(self._root.spark, path).size() for path in paths]
        compact_from = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes),
        )
        if compact_from < len(sizes):
            rows = _merge_runs([*map(self._load, paths[compact_from:]), rows], keys)
            rows = rows.orderBy(*order) if order else rows.hint("rebalance")
        self._write(
            rows,
            dict(list(self._commit.folders.items())[:compact_from]),
            keys=keys,
            **metadata,
        )

    def _write(
        self,
        rows: DataFrame,
        kept: Mapping[str, str],
        split_by: Column | None = None,
        **metadata: object,
    ) -> None:
        if self.has_batch(metadata.get("batch")):
            return
        version = self.version + 1
        metadata = {"batch": self._commit.batch, "progress": self.progress} | metadata
        staging_dir = OwnedLocation(self._root.spark, self._root.path, f"v{version}")
        commit_file = self._root / f"_commits/{version}.json"
        try:
            commit = Commit(
                version,
                rows.schema.jsonValue(),
                {**kept, **self._stage(rows, staging_dir, split_by)},
                **metadata,
            )
            if not commit_file.create_text(json.dumps(asdict(commit))):
                raise ConcurrentWriteError(
                    f"another run has written version {version} of {self._root.path}"
                )
        except BaseException:
            # The commit may have succeeded even though the call raised an exception.
            if not (
                commit_file.exists() and staging_dir.name in commit_file.read_text()
            ):
                staging_dir.remove()
            raise
        self._commit = commit
        self._recent.append(commit)
        self._written.append(staging_dir)
        self._remove_own_old_versions()

    def _stage(
        self, rows: DataFrame, staging_dir: Location, split_by: Column | None
    ) -> dict[str, str]:
        if split_by is None:
            rows.write.parquet(staging_dir.path)
            return {staging_dir.name: staging_dir.name}
        rows = rows.withColumn(_PARTITION_COLUMN, url_encode(split_by.cast("string")))
        rows.write.parquet(staging_dir.path, partitionBy=_PARTITION_COLUMN)
        partition_dirs = [
            name
            for name in staging_dir.children()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            _parse_partition_value(name): f"{staging_dir.name}/{name}"
            for name in partition_dirs
        }

    def _latest_commit(self) -> Commit:
        file_names = (self._root / "_commits").children()
        versions = [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]
        if not versions:
            return Commit()
        return Commit(
            **json.loads((self._root / f"_commits/{max(versions)}.json").read_text())
        )

    def _remove_own_old_versions(self) -> None:
        referenced = _referenced_data_dirs(self._recent)
        for data_dir in self._written:
            if data_dir.name not in referenced:
                data_dir.remove()
        self._written = [
            data_dir for data_dir in self._written if data_dir.name in referenced
        ]


def _merge_runs(runs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union all runs, dropping rows whose key also appears in a later run."""
    if not keys or len(runs) == 1:
        return union_all(runs)
    indexed_runs = [run.withColumn("run", lit(index)) for index, run in enumerate(runs)]
    later_keys = union_all(indexed_runs[1:]).select(
        *[col(name).alias(f"later_{name}") for name in ("run", *keys)]
    )
    is_superseded = [
        col("later_run") > col("run"),
        *[col(key).eqNullSafe(col(f"later_{key}")) for key in keys],
    ]
    return (
        union_all(indexed_runs).join(later_keys, is_superseded, "left_anti").drop("run")
    )


def _referenced_data_dirs(commits: Iterable[Commit]) -> set[str]:
    return {
        data_dir.partition("/")[0]
        for commit in commits
        for data_dir in commit.folders.values()
    }


def _parse_partition_value(dir_name: str) -> str:
    escaped = dir_name.partition("=")[2]
    return "" if escaped == _DEFAULT_PARTITION else unquote_plus(unquote(escaped))
