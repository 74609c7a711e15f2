"""Incrementally read the source rows that a stored table has not processed yet.

A table commits its progress for each source atomically with its data, so a run can be stopped,
restarted or repeated without losing or double-counting rows.

Progress lists the processed files, so loads may arrive in parts and out of order. It also holds a
watermark (the latest load time) and a row count. These are the fallback when files cannot be tracked, as with
a database or rewritten files. In that case a run fails if the row count of previously merged loads has changed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnotnull, lit

from patronlens.errors import SourceError
from patronlens.operators.frames import union_all
from patronlens.sinks import StoredTable
from patronlens.sources import Catalog

# Sentinel date strings that sort before and after all real load dates.
_START, _END = str(date.min), str(date.max)


def read_incremental_rows(
    catalog: Catalog,
    table: str,
    columns: Sequence[str],
    progress: Mapping,
    loaded_before: date | None = None,
) -> tuple[DataFrame, dict]:
    """Return the rows not yet covered by ``progress``, along with the updated progress.

    ``loaded_before`` is an exclusive load date cutoff. The result includes ``columns`` and ``loaded_at``.
    """
    read_files = partial(catalog.read_files, table, columns=[*columns, "loaded_at"])
    files = catalog.files(table)
    cutoff = str(loaded_before or date.max)
    if files is None:
        return _filter_new_loads(
            catalog.read(table, *columns, "loaded_at"), table, progress, cutoff
        )

    # Files are keyed by size and path, and mapped to the load date up to which they have been read.
    file_cutoffs = progress.get("files", {})
    paths_by_key = {f"{size} {path}": path for path, size in files.items()}
    paths_by_start = defaultdict(list)
    for file_key, path in paths_by_key.items():
        if file_cutoffs.get(file_key, _START) < cutoff:
            paths_by_start[file_cutoffs.get(file_key, _START)].append(path)
    if not paths_by_start:
        return catalog.read(table, *columns, "loaded_at").limit(0), dict(progress)
    if (
        file_cutoffs.keys() - paths_by_key.keys()
        and _START in paths_by_start
        and _get_load_stats(read_files(paths_by_start[_START]), progress)[0]
    ):
        # Rewritten files mix merged rows with new ones, so read them in one batch regardless of the cutoff.
        new_df, new_progress = _filter_new_loads(
            read_files(files), table, progress, _END
        )
        return new_df, new_progress | {"files": dict.fromkeys(paths_by_key, _END)}
    new_df = union_all(
        read_files(paths).filter(_loaded_before(cutoff) & ~_loaded_before(start))
        for start, paths in paths_by_start.items()
    )
    _, n_rows, watermark = _get_load_stats(new_df, progress)
    new_file_cutoffs = {
        file_key: max(file_cutoffs.get(file_key, _START), cutoff)
        for file_key in paths_by_key
    }
    return new_df, {
        "load": watermark,
        "rows": progress.get("rows", 0) + n_rows,
        "files": new_file_cutoffs,
    }


def iter_incremental_batches(
    target: StoredTable,
    catalog: Catalog,
    table: str,
    columns: Sequence[str],
    cutoffs: Sequence[date] = (),
) -> Iterator[tuple[DataFrame, dict]]:
    """Yield ``read_incremental_rows`` batches for one source, split at the given load dates. Commit each batch and its
    progress to the target before requesting the next. A cutoff can yield a batch even if no rows precede it.
    """
    for cutoff in [*sorted(cutoffs), None]:
        batch_df, progress = read_incremental_rows(
            catalog, table, columns, target.progress, cutoff
        )
        if progress != target.progress or not target.exists:
            yield batch_df, progress


def _filter_new_loads(
    df: DataFrame, table: str, progress: Mapping, cutoff: str
) -> tuple[DataFrame, dict]:
    """Return rows loaded after the watermark and the updated progress. Raise if the row count of earlier loads changed."""
    is_new = col("loaded_at") > _timestamp_literal(progress.get("load", _START))
    n_old, n_rows, watermark = _get_load_stats(
        df.filter(~is_new | _loaded_before(cutoff)), progress
    )
    if n_old != progress.get("rows", 0):
        error_detail = (
            f"{progress.get('load', _START)}, but {progress.get('rows', 0)} were merged"
        )
        raise SourceError(
            table,
            f"has {n_old} rows without a load time or loaded up to {error_detail}",
        )
    # A live source may grow between this scan and the merge; leave those rows for the next run.
    return df.filter(is_new & (col("loaded_at") <= _timestamp_literal(watermark))), {
        "load": watermark,
        "rows": n_rows,
    }


def _get_load_stats(df: DataFrame, progress: Mapping) -> tuple[int, int, str]:
    """Return the number of rows no newer than the watermark, the total row count, and the updated watermark."""
    previous_watermark = _timestamp_literal(progress.get("load", _START))
    watermark_expr = greatest(F.max("loaded_at"), previous_watermark).cast("string")
    n_new, n_rows, watermark = df.agg(
        count_if(col("loaded_at") > previous_watermark), count("*"), watermark_expr
    ).first()
    return n_rows - n_new, n_rows, watermark


def _loaded_before(cutoff: str) -> Column:
    """Build a predicate for rows loaded before ``cutoff``. A null ``loaded_at`` counts as loaded last."""
    if cutoff in (_START, _END):
        return lit(cutoff == _END)
    return isnotnull("loaded_at") & (col("loaded_at") < _timestamp_literal(cutoff))


def _timestamp_literal(text: str) -> Column:
    return lit(text).cast("timestamp_ntz")
