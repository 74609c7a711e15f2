from collections import Counter

import pytest

from patronlens.llm import rows
from patronlens.llm.rows import select_rows_by_key, row_hash
from patronlens.scratch import materialize
from tests.llm.support import make_documents_df, physical_plan
from tests.support import collect_rows

RETAINED_ROWS = [(1, "stays"), (2, "stays"), (2, None), (None, "stays"), (None, None)]
DROPPED_ROWS = [(2, "goes"), (3, "goes"), (None, "goes")]


def get_filter_plan(spark, input_rows):
    ids, texts = zip(*input_rows, strict=True)
    df = materialize(
        make_documents_df(spark, texts, ids).selectExpr(
            "*", "1 AS copies", "2 AS stays"
        )
    )
    hashed_df = df.withColumn("row_hash", row_hash(df))
    result_df = select_rows_by_key(
        df,
        hashed_df,
        hashed_df.filter("text IS DISTINCT FROM 'goes'").distinct(),
        "doc_id",
    )
    assert result_df.dtypes == df.dtypes
    assert Counter(collect_rows(result_df.select("doc_id", "text"))) == Counter(
        RETAINED_ROWS
    )
    return physical_plan(result_df)


@pytest.mark.parametrize(("keys_per_task", "is_sorted"), [(100, False), (0, True)])
def test_sorts_only_when_keys_exceed_per_task_limit(
    spark, monkeypatch, keys_per_task, is_sorted
):
    monkeypatch.setattr(rows, "KEYS_PER_TASK", keys_per_task)
    assert ("Sort" in get_filter_plan(spark, RETAINED_ROWS + DROPPED_ROWS)) == is_sorted


def test_deduplicates_rows_before_shuffle(spark):
    plan = get_filter_plan(spark, (RETAINED_ROWS + DROPPED_ROWS) * 50)
    assert "partial_first(text" in plan
    assert plan.count("hashpartitioning") == 2
