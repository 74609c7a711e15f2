from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings

from patronlens import llm
from patronlens.errors import SettingsError
from patronlens.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from patronlens.llm.token_counts import PrefixCounter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_documents_df,
    library_ids,
    generate_text,
    edge_case_texts_strategy,
)
from tests.support import collect_rows


@cache
def counter():
    return PrefixCounter(Path(llm.tokenizer_file(BYTE_TOKENIZER)).read_bytes())


def reference_prefix_token_counts(text):
    return [
        len(library_ids(BYTE_TOKENIZER, text[:end])) for end in range(len(text) + 1)
    ]


def make_token_counts_df(spark, texts, ids=None):
    counts_col = llm.prefix_token_counts("text", llm.tokenizer_file(BYTE_TOKENIZER))
    return make_documents_df(spark, texts, ids).withColumn("counts", counts_col)


@settings(max_examples=400, deadline=None)
@given(texts=edge_case_texts_strategy)
def test_prefix_counts_match_encoding_each_prefix(texts):
    assert counter().count(pa.array(texts, pa.string())).to_pylist() == [
        reference_prefix_token_counts(text) for text in texts
    ]


def test_prefix_counts_for_edge_case_and_duplicate_rows(spark):
    ids, texts = make_edge_case_rows(
        [*EDGE_CASE_TEXTS[:-1], "x" * 200, "=" * 200, generate_text(1, 60)]
    )
    actual = collect_rows(
        make_token_counts_df(spark, texts, ids).select("doc_id", "counts")
    )
    expected = [
        (doc_id, *reference_prefix_token_counts(text or ""))
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    assert Counter((doc_id, *counts) for doc_id, counts in actual) == Counter(expected)


def test_prefix_counts_for_long_text():
    text = generate_text(2, 40_000) + "y" * 20_000
    counts = counter().count(pa.array([text]))[0].as_py()
    for end in (1001, 200_003, len(text) - 7, len(text)):
        assert counts[end] == len(library_ids(BYTE_TOKENIZER, text[:end]))


def test_token_budget_functions_match_reference(spark):
    text = "An international understanding"
    counts = reference_prefix_token_counts(text)
    assert counts != sorted(counts)
    input_df = make_token_counts_df(spark, [text]).selectExpr(
        "text", "counts", "explode(array(-1, 0, 1, 2, 3, 12, 99)) AS n"
    )
    result_df = input_df.select(
        "n",
        llm.tokens_in_prefix("counts", input_df.n),
        llm.longest_prefix_within("counts", input_df.n),
        llm.truncate_to_budget("text", "counts", input_df.n),
    )
    for n, n_prefix_tokens, max_prefix_length, truncated in collect_rows(result_df):
        assert n_prefix_tokens == len(library_ids(BYTE_TOKENIZER, text[: max(n, 0)]))
        assert max_prefix_length == max(
            (end for end, count in enumerate(counts) if count <= n), default=None
        )
        assert truncated == (None if n < 0 else text[:max_prefix_length])


def test_handles_empty_input(spark):
    assert collect_rows(make_token_counts_df(spark, [])) == []


def test_rejects_normalising_tokenizer(spark):
    with pytest.raises(SettingsError, match="byte-level"):
        llm.prefix_token_counts("text", llm.tokenizer_file(WORD_TOKENIZER))
