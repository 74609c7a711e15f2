"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Most jobs reduce raw rows to one row per customer and then read that result several times. Writing
it as Parquet cuts the lineage, so a lost executor never causes the raw rows to be read again, and
gives later steps column pruning and true sizes to plan their joins with.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from patronlens.errors import SettingsError
from patronlens.files import OwnedLocation

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scoped_locations: ContextVar[list[OwnedLocation] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise SettingsError(
            CHECKPOINT_DIR_CONF, "must name a shared folder on a cluster"
        )
    return _get_local_dir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to the shared directory and return a DataFrame that reads it back."""
    path = _create_scratch_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return a job's output directory: ``output`` if set, otherwise a new scratch directory for an ad hoc run."""
    return str(output) if output else _create_scratch_dir(spark, "output")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch directories created inside the block.

    DataFrames built inside the block read from those directories, so write them out before exiting.
    """
    locations: list[OwnedLocation] = []
    token = _scoped_locations.set(locations)
    try:
        yield
    finally:
        _scoped_locations.reset(token)
        for location in locations:
            location.remove()


@cache
def _get_local_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="patronlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def _create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    location = OwnedLocation(spark, get_shared_dir(spark), f"patronlens-{prefix}")
    locations = _scoped_locations.get()
    if locations is not None:
        locations.append(location)
    return location.path
