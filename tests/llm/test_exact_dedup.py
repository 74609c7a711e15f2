import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import create_map, lit

from patronlens.llm import drop_exact_duplicates, exact_duplicates
from patronlens.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_documents_df,
    nulls_last,
    physical_plan,
    generate_text,
    split_words,
)
from tests.support import collect_rows

LONG_TEXT = generate_text(1, 50_000)
IDS, TEXTS = make_edge_case_rows(
    [
        *EDGE_CASE_TEXTS,
        "a b",
        "ab",
        "a\tb",
        "a  b",
        "AB",
        "a\u00a0b",
        LONG_TEXT,
        LONG_TEXT + "!",
        LONG_TEXT + "\n",
    ]
)


def reference_duplicate_groups(ids, texts):
    groups = defaultdict(list)
    for doc_id, text in zip(ids, texts, strict=True):
        groups["".join(split_words(text))].append((doc_id, text))
    for normalized_text, rows in groups.items():
        yield normalized_text, sorted(
            rows, key=lambda row: (-len(row[1] or ""), nulls_last(row[0]))
        )


def expected_rows(ids, texts):
    return Counter(
        (
            doc_id,
            rows[0][0],
            len(rows),
            rank == 0,
            hashlib.sha256(normalized_text.encode()).digest(),
        )
        for normalized_text, rows in reference_duplicate_groups(ids, texts)
        for rank, (doc_id, _) in enumerate(rows)
    )


@pytest.mark.parametrize("fan_in", [2, 16])
def test_duplicate_groups_match_reference_for_any_fan_in(spark, fan_in):
    result_df = exact_duplicates(
        make_documents_df(spark, TEXTS, IDS, partitions=7), fan_in=fan_in
    )
    assert Counter(collect_rows(result_df)) == expected_rows(IDS, TEXTS)


def test_handles_skewed_duplicate_group(spark, no_broadcasts):
    texts = ["hot" if i % 3 == 0 else f"text {i // 4}" for i in range(900)]
    assert Counter(
        collect_rows(exact_duplicates(make_documents_df(spark, texts)))
    ) == expected_rows(range(900), texts)


@pytest.mark.parametrize("compare_texts", [False, True])
def test_hash_collision_does_not_merge_distinct_texts(spark, compare_texts):
    documents_df = make_documents_df(spark, ["ab", "ba", "a b", "abc"])
    result_df = exact_duplicates(
        documents_df, digest=lambda _: lit(b"same"), compare_texts=compare_texts
    )
    assert sorted(collect_rows(result_df.select("doc_id", "keep_id"))) == [
        (0, 2),
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_drop_duplicates_keeps_one_full_row_per_text_without_python_udfs(
    spark, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return materialize(df)

    for module in ("exact_dedup", "rows"):
        monkeypatch.setattr(f"patronlens.llm.{module}.materialize", materialize_spy)
    documents_df = make_documents_df(spark, TEXTS, IDS, partitions=5).withColumn(
        "tags.all", create_map(lit("a"), lit(1))
    )
    deduplicated_df = drop_exact_duplicates(documents_df, fan_in=2)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert Counter(collect_rows(deduplicated_df.select("doc_id", "text"))) == Counter(
        rows[0] for _, rows in reference_duplicate_groups(IDS, TEXTS)
    )
    all_plans = "".join([*plans, physical_plan(deduplicated_df)])
    assert all_plans.count("Exchange hashpartitioning(run") == 3
    assert "Python" not in all_plans


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(make_documents_df(spark, [])).count() == 0
    assert drop_exact_duplicates(make_documents_df(spark, [])).count() == 0
