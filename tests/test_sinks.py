"""Test that table writes, upserts and exports are atomic, idempotent and preserve unrelated files."""

import csv
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from patronlens import scratch_scope
from patronlens.errors import ConcurrentWriteError, SettingsError
from patronlens.functions.columns import sum_columns
from patronlens.operators.frames import create_small_df
from patronlens.scratch import materialize, get_shared_dir
from patronlens.session import run_concurrently
from patronlens.sinks import (
    StoredTable,
    export_csv,
    merge_by_key,
    read_export,
    rows_concerning,
)
from patronlens.sinks.table import RETAINED_VERSIONS
from tests.support import assert_same_rows, collect_rows, session_conf

EXISTING_ROWS = [
    (1, 10, "a"),
    (1, 11, "b"),
    (2, 20, " é "),
    (2, 20, " é "),
    (None, 30, "d"),
]
UPSERTED_ROWS = [(1, 1, None), (3, 3, None), *EXISTING_ROWS[2:]]


@pytest.fixture
def old(spark):
    return create_small_df(
        spark, EXISTING_ROWS, "profile_id bigint, recency bigint, note string"
    )


@pytest.fixture
def new(spark):
    return create_small_df(
        spark, [(1, 1), (3, 3)], "Recency_Days bigint, Profile_ID bigint"
    )


@pytest.fixture
def table(spark, old, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.replace(old)
    return stored_table


def read_stored_rows(spark, path):
    return collect_rows(StoredTable(spark, str(path)).read())


def list_scratch_dirs(spark):
    return set(Path(get_shared_dir(spark)).glob("patronlens-*"))


def test_failed_write_is_rolled_back(spark, table, tmp_path):
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(4).selectExpr(
                "if(id = 3, raise_error('made to fail'), id) AS id"
            )
        )
    assert len(list(tmp_path.glob("v*"))) == 1
    assert_same_rows(read_stored_rows(spark, tmp_path), EXISTING_ROWS)


def test_reader_keeps_snapshot_and_stale_writer_is_rejected(spark, table, tmp_path):
    snapshot_df = table.read()
    stale_writer = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace(spark.range(2))
    assert_same_rows(collect_rows(snapshot_df), EXISTING_ROWS)
    assert read_stored_rows(spark, tmp_path) == [(0,)]


def test_writer_deletes_only_its_own_expired_versions(spark, table, tmp_path):
    (tmp_path / "notes.txt").write_text("kept by a colleague")
    (previous_version_dir,) = table.folders.values()
    writer = StoredTable(spark, str(tmp_path))
    for _ in range(RETAINED_VERSIONS + 2):
        writer.replace(spark.range(1, numPartitions=1))
    assert len(list(tmp_path.glob("v*"))) == RETAINED_VERSIONS + 1
    assert (tmp_path / "notes.txt").exists()
    assert previous_version_dir in writer.unused_folders()
    assert len(writer.unused_folders()) == RETAINED_VERSIONS


def test_partitions_with_arbitrary_names_are_overwritten_independently(spark, tmp_path):
    partition_names = ["plain", "", "a/b", "ü 100%+", "x=1", "../up", "*"]
    table = StoredTable(spark, str(tmp_path))
    table.replace_parts(
        create_small_df(
            spark, [(name, 1) for name in partition_names], "name string, n int"
        ),
        "name",
    )
    assert set(table.folders) == set(partition_names)
    table.replace_parts(
        create_small_df(spark, [("a/b", 2)], "name string, n int"), "name", ["a/b", ""]
    )
    assert dict(read_stored_rows(spark, tmp_path)) == {
        name: 1 for name in partition_names if name
    } | {"a/b": 2}
    assert collect_rows(table.read(["*"])) == [("*", 1)]


def test_append_is_idempotent_per_batch(spark, tmp_path):
    for batch_id in (0, 1, 0, 1):
        StoredTable(spark, str(tmp_path)).append(spark.range(1), batch=batch_id)
    assert read_stored_rows(spark, tmp_path) == [(0,), (0,)]


@pytest.mark.parametrize(
    "broadcast_limit",
    ["10m", "8k", "-1"],
    ids=["small table", "small batch", "large batch"],
)
def test_merge_by_key_is_consistent_across_broadcast_thresholds(
    spark, tmp_path, broadcast_limit
):
    def sum_by_key(df):
        return df.groupBy("key").agg(*sum_columns("n"))

    table = StoredTable(spark, str(tmp_path))
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        for batch_id, key_range in [(0, (0, 9000)), (1, (-2, 3)), (1, (-2, 3))]:
            batch_df = spark.range(*key_range).selectExpr(
                "nullif(id, 0) AS key", "1L AS n"
            )
            merge_by_key(table, batch_df, ["key"], sum_by_key, batch=batch_id)
    expected = [(key or None, 2 if 0 <= key < 3 else 1) for key in range(-2, 9000)]
    assert_same_rows(collect_rows(table.read()), expected)


def test_repeated_upserts_keep_run_count_and_commit_size_bounded(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.upsert(spark.range(50_000).selectExpr("id", "-1 AS batch"), ["id"])
    (base_run,) = table.folders
    for batch_id in range(20):
        table.upsert(
            spark.range(batch_id, batch_id + 3, numPartitions=1).selectExpr(
                "id", f"{batch_id} AS batch"
            ),
            ["id"],
        )
        assert base_run in table.folders and len(table.folders) <= 5
    assert max(path.stat().st_size for path in tmp_path.glob("_commits/*.json")) < 1000
    assert sorted(read_stored_rows(spark, tmp_path)) == [
        (key, min(key, 19) if key < 22 else -1) for key in range(50_000)
    ]


def test_batch_lookup_pushes_down_key_filters_and_avoids_shuffle(
    spark, no_broadcasts, tmp_path
):
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(100_000))
    with session_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        matched_df = rows_concerning(
            create_small_df(spark, [(7,), (99_000,), (99_009,)], "id bigint"),
            table,
            ["id"],
        )
        plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert sorted(collect_rows(matched_df)) == [(7,), (99_000,), (99_009,)]
    assert "LessThanOrEqual(id,7)" in plan and "GreaterThanOrEqual(id,99000)" in plan
    assert "hashpartitioning(id" not in plan


def test_csv_export_is_globally_sorted_and_replaces_previous_export(spark, tmp_path):
    df = spark.range(200).selectExpr(
        "199 - id AS profile_id",
        "TIMESTAMP_NTZ '2025-03-09 02:30:00.000001' AS time",
        "if(id % 2 = 0, NULL, id) AS bound",
        "1 / (id + 3) AS share",
        "' ü, \"quoted\"\n' AS text",
    )
    export_dir = tmp_path / "export"
    export_csv(spark.range(5).toDF("profile_id"), str(export_dir))
    (export_dir / "notes.txt").write_text("kept by a colleague")
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        export_csv(df, str(export_dir))
    files = [
        list(csv.reader(path.read_text("utf-8").splitlines(True)))
        for path in sorted(export_dir.rglob("*.csv"))
    ]
    assert len(files) > 1
    assert all(lines[0] == df.columns for lines in files)
    assert [line[0] for lines in files for line in lines[1:]] == [
        str(key) for key in range(200)
    ]
    assert [line[2] for line in files[0][1:3]] == ["199", ""]
    assert sorted(
        collect_rows(read_export(spark, str(export_dir), df.schema))
    ) == sorted(collect_rows(df))
    assert (export_dir / "notes.txt").exists() and (export_dir / "_SUCCESS").exists()
    assert spark.read.csv(f"{export_dir}_earlier/*", header=True).count() == 5


def test_scratch_scope_cleans_up_only_dirs_created_by_its_threads(spark):
    unscoped_df = materialize(spark.range(1))
    initial_dirs = list_scratch_dirs(spark)
    with scratch_scope():
        run_concurrently(
            spark,
            lambda: materialize(spark.range(2)),
            lambda: materialize(spark.range(3)),
        )
        assert len(list_scratch_dirs(spark) - initial_dirs) == 2
    assert list_scratch_dirs(spark) == initial_dirs
    assert unscoped_df.count() == 1


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SettingsError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(cluster_session)
