"""Tests for secret detection and masking. All credentials in this file are fake."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.errors import SettingsError
from patronlens.llm import SecretRule, find_secrets, mask_secrets
from patronlens.llm.automaton import compile_matcher, compile_start_finder
from patronlens.llm.secret_scan import DEFAULT_RULES, SecretScanner
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
)
from tests.support import collect_rows

SCANNER = SecretScanner(DEFAULT_RULES)
# One fake credential for each kind of secret.
EXAMPLES = {
    "assign": 'API_Key" : "made-up.value',
    "access": "AKIA" + "MADEUP00" * 2,
    "hex": "0123abcd" * 3,
    "private_key": "-----BEGIN MADE UP PRIVATE KEY-----\nbWFkZSB1cA==\n-----END MADE UP PRIVATE KEY-----",
    "github": "ghp_" + "MadeUp" * 6,
    "slack": "xoxb-" + "made-up-" * 3,
    "stripe": "sk_live_" + "MadeUp" * 4,
    "google": "AIza" + "Made_Up" * 5,
    "jwt": "eyJMadeUpMadeUp.eyJMadeUpMadeUp.MadeUp",
    "bearer": "Bearer " + "MadeUp" * 4,
}
FRAGMENTS = [
    *"\"' :=\né😀Zſ",
    "token",
    "PassWd",
    "toKen",
    "apikey",
    "AKIA",
    "ABCD1234",
    "deadbeef0123",
    *EXAMPLES.values(),
]


def reference_spans(text):
    spans = []
    for rule_index, rule in enumerate(DEFAULT_RULES):
        for match in re.finditer(
            f"(?:{rule.lead})(?P<value>{rule.value})", text or "", re.ASCII
        ):
            if len(match["value"]) >= rule.shortest_value:
                spans.append(
                    (
                        match.start(),
                        rule_index,
                        rule.kind,
                        match.start("value"),
                        match.end(),
                    )
                )
    return [
        (kind, start, value_start, end)
        for start, _, kind, value_start, end in sorted(spans)
    ]


def as_tuples(spans):
    return [tuple(span.values()) for span in spans]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=20
    )
)
def test_automaton_spans_match_backtracking_regex(texts):
    actual = SCANNER.spans(pa.array(texts, pa.string())).to_pylist()
    assert [as_tuples(spans) for spans in actual] == [
        reference_spans(text) for text in texts
    ]


@settings(max_examples=60, deadline=None)
@given(st.text("abAB1 \n", max_size=20))
def test_finds_match_starts_for_all_patterns_in_one_pass(text):
    patterns = [
        r"(ab|b)+1?",
        r"(?i)a{2,3}[^b]",
        r"\d\s*\w",
        r"a.B",
        r"(a*b*)*1",
        r"[^\da]{2}",
    ]
    finder = compile_start_finder(patterns)
    is_start = finder.accepts[
        finder.states(np.frombuffer(text.encode()[::-1], np.uint8))[::-1]
    ]
    assert is_start.tolist() == [
        [bool(re.match(pattern, text[i:])) for pattern in patterns]
        for i in range(len(text))
    ]


def test_automata_are_minimal():
    # The textbook DFA has four states; this implementation adds a dead state.
    assert len(compile_matcher("(a|b)*abb").moves) == 5
    assert (
        len(compile_matcher("a|aa|aaa+").moves) == len(compile_matcher("a+").moves) == 3
    )


@pytest.mark.parametrize("pattern", [r"^a", r"a(?=b)", r"(a)\1", r"a+?", r"a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(SettingsError):
        SecretScanner([SecretRule("kind", pattern)])


def test_finds_spans_in_edge_case_long_and_duplicate_rows(spark):
    edge_cases = [
        "token=short",
        "token=token = shadowed",
        "é😀 secret=" + "f" * 24,
        "token=abc",
        "defghi",
        "a" * 23,
    ]
    long_texts = [
        generate_text(1, 100_000) + " passwd:at-the-end",
        "token" + " " * 5000 + "=" + "a" * 70_000 + " b",
    ]
    ids, texts = make_edge_case_rows(
        [*EDGE_CASE_TEXTS, *EXAMPLES.values(), *edge_cases, *long_texts]
    )
    rows = collect_rows(find_secrets(make_documents_df(spark, texts, ids)))
    actual = Counter((doc_id, *as_tuples(spans)) for doc_id, spans in rows)
    assert actual == Counter(
        (doc_id, *reference_spans(text))
        for doc_id, text in zip(ids, texts, strict=True)
    )
    assert [reference_spans(text)[0][0] for text in EXAMPLES.values()] == [
        rule.kind for rule in DEFAULT_RULES
    ]


def test_masking_redacts_only_secret_values(spark):
    cases = {
        None: None,
        "": "",
        "nothing to hide": "nothing to hide",
        'é token = "' + "0123abcd" * 4 + '" ü': 'é token = "[REDACTED]" ü',
        EXAMPLES["hex"] + " and " + EXAMPLES["access"]: "[REDACTED] and [REDACTED]",
    }
    masked_df = make_documents_df(spark, list(cases)).select(
        "doc_id", mask_secrets("text")
    )
    assert [text for _, text in sorted(collect_rows(masked_df))] == list(cases.values())


def test_handles_empty_input(spark):
    assert collect_rows(find_secrets(make_documents_df(spark, []))) == []
