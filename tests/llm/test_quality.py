import os
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.llm import QualityRules, drop_low_quality, judge_quality
from patronlens.llm.suffix_array import (
    build_lcp_array,
    find_maximal_repeats,
    suffix_array,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_documents_df,
    physical_plan,
    generate_text,
    find_repeated_word_indices,
    split_words,
)
from tests.support import collect_rows

sequences = st.lists(st.integers(0, 2), max_size=40).map(lambda symbols: [*symbols, -1])


@settings(max_examples=300, deadline=None)
@given(sequences)
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    lcp = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(order, order[1:], strict=False)
    ]
    assert suffix_array(np.array(symbols)).tolist() == order
    assert build_lcp_array(np.array(symbols), np.array(order)).tolist() == [0, *lcp]


@settings(max_examples=200, deadline=None)
@given(sequences)
def test_maximal_repeats_match_brute_force(symbols):
    spans = [(start, end) for end in range(len(symbols) + 1) for start in range(end)]
    counts = Counter(tuple(symbols[start:end]) for start, end in spans)
    repeated = {
        (start, end) for start, end in spans if counts[tuple(symbols[start:end])] > 1
    }
    maximal = [
        (start, end - start)
        for start, end in repeated
        if not {(start - 1, end), (start, end + 1)} & repeated
    ]
    assert list(zip(*find_maximal_repeats(np.array(symbols)), strict=True)) == sorted(
        maximal
    )


def reference_profile(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(find_repeated_word_indices(words, 3)),
        len(find_repeated_word_indices(words, 10)),
        next(
            width
            for width in range(len(words) + 1)
            if not find_repeated_word_indices(words, width + 1)
        ),
    )


def test_quality_metrics_match_reference(spark):
    line = generate_text(1, 12)
    repetitive = [
        "a a a a",
        "a b c a b c",
        "x\n \nx\n \nx \n#*$",
        f"{line}\n{generate_text(2, 70)}\n{line}\n{line}",
        line,
    ]
    ids, texts = make_edge_case_rows([*EDGE_CASE_TEXTS, *repetitive])
    metrics_df = judge_quality(make_documents_df(spark, texts, ids, partitions=2)).drop(
        "passages", "rejected_for", "kept"
    )
    expected = [
        (doc_id, *reference_profile(text))
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    assert Counter(collect_rows(metrics_df)) == Counter(expected)


def test_each_rule_rejects_just_past_its_threshold(spark):
    def repeat_passage(n_words, n_filler):
        return f"{generate_text(1, n_words)} {generate_text(2, n_filler)} {generate_text(1, n_words)}"

    def repeat_phrase(n_repeats, n_filler):
        return (
            " ".join(f"one two three {i}" for i in range(n_repeats))
            + " "
            + generate_text(3, n_filler)
        )

    cases = {
        generate_text(1, 49): "too_short",
        generate_text(1, 50): None,
        repeat_phrase(10, 20): None,
        repeat_phrase(10, 19): "repeated_phrases",
        repeat_passage(15, 70): None,
        repeat_passage(15, 69): "repeated_passages",
        repeat_passage(200, 2000): None,
        repeat_passage(201, 2000): "long_repeat",
    }
    docs_df = make_documents_df(spark, list(cases))
    verdicts = sorted(
        collect_rows(
            judge_quality(docs_df).select("doc_id", "rejected_for", "kept", "passages")
        )
    )
    assert [row[1:3] for row in verdicts] == [
        (reason, reason is None) for reason in cases.values()
    ]
    assert verdicts[4][3] == [{"start": 0, "end": 15}, {"start": 85, "end": 100}]
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(row[0] for row in collect_rows(filtered_df)) == [1, 2, 4, 6]
    assert (
        drop_low_quality(
            docs_df, QualityRules(fewest_words=1, longest_repeat=500)
        ).count()
        == 6
    )


def test_profiles_long_texts_without_truncation(spark):
    passage = generate_text(1, 300)
    texts = [
        "spam " * 300_000,
        "a b c a b c",
        f"{passage} {' '.join(map(str, range(200_000)))} {passage}",
        "z\nz",
    ]
    quality_df = judge_quality(make_documents_df(spark, texts, partitions=1))
    actual = sorted(
        collect_rows(
            quality_df.select(
                "doc_id", "n_repeat_words", "longest_repeat", "n_dup_lines"
            )
        )
    )
    assert actual == [
        (0, 300_000, 299_999, 0),
        (1, 6, 3, 0),
        (2, 600, 300, 0),
        (3, 0, 1, 1),
    ]


def test_profiles_texts_once_without_shuffle(spark, tiny_data):
    plan = physical_plan(
        drop_low_quality(spark.read.parquet(f"{tiny_data}/documents.parquet"))
    )
    assert plan.count("over_slices(") == 1
    assert "Exchange" not in plan


def test_handles_empty_input(spark):
    assert collect_rows(judge_quality(make_documents_df(spark, []))) == []
