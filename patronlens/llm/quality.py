"""Quality rules that reject short and repetitive documents.

Repetition is measured with a suffix array over each document's words, which finds repeated passages of
any length at any position. Documents are evaluated independently, so no shuffle is needed, and
passages shared with other documents do not count as repetition.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from patronlens.llm.suffix_array import find_maximal_repeats
from patronlens.llm.texts import map_texts, sizes_to_offsets

SYMBOL_PATTERN = "[#*$%&|<>]"
SLICE_BYTES = 1 << 20

_PROFILE_SCHEMA = """struct<
    n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint,
    n_passage_words: bigint, longest_repeat: bigint, passages: array<struct<start: bigint, end: bigint>>>"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy. All lengths are in words.

    Attributes:
        fewest_words: minimum document length.
        phrase_words: minimum length for a repeat to count as a repeated phrase.
        most_phrase_percent: maximum percentage of a document covered by repeated phrases.
        passage_words: minimum length for a repeat to count as a repeated passage.
        most_passage_percent: maximum percentage of a document covered by repeated passages.
        longest_repeat: maximum length of any repeat, regardless of document length.
    """

    fewest_words: int = 50
    phrase_words: int = 3
    most_phrase_percent: int = 50
    passage_words: int = 10
    most_passage_percent: int = 30
    longest_repeat: int = 200


DEFAULT_RULES = QualityRules()


def judge_quality(
    documents_df: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Evaluate each row and return ``doc_id``, the ``text_profile`` fields, ``rejected_for`` and ``kept``.

    A null or empty text has no words and is rejected as too short. Duplicate rows are each evaluated,
    other columns are ignored, and empty input returns no rows.
    """
    profiled_df = documents_df.select(
        col(id_column).alias("doc_id"),
        text_profile(text_column, rules).alias("profile"),
    )
    reason = rejection_reason(col("profile"), rules)
    return profiled_df.select(
        "doc_id",
        "profile.*",
        reason.alias("rejected_for"),
        reason.isNull().alias("kept"),
    )


def drop_low_quality(
    documents_df: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, preserving all columns."""
    return documents_df.filter(
        rejection_reason(text_profile(text_column, rules), rules).isNull()
    )


def text_profile(text: Column | str, rules: QualityRules = DEFAULT_RULES) -> Column:
    """Compute quality metrics over the full text, splitting words on ASCII whitespace.

    * ``n_words``, ``word_chars`` (total code points in words) and ``n_symbols``;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``, ``n_passage_words``: words inside any occurrence of a repeated phrase or passage, respectively;
    * ``longest_repeat``: length of the longest word sequence that occurs twice, overlaps allowed;
    * ``passages``: the union of the repeated passages as zero-based, end-exclusive word offsets.
    """
    return map_texts(
        text, partial(_compute_profiles, rules=rules), _PROFILE_SCHEMA, SLICE_BYTES
    )


def rejection_reason(profile: Column, rules: QualityRules = DEFAULT_RULES) -> Column:
    """Return the first rule that the profile violates, or null if it passes."""
    n_words = profile["n_words"]
    return (
        when(n_words < rules.fewest_words, "too_short")
        .when(
            100 * profile["n_repeat_words"] > rules.most_phrase_percent * n_words,
            "repeated_phrases",
        )
        .when(
            100 * profile["n_passage_words"] > rules.most_passage_percent * n_words,
            "repeated_passages",
        )
        .when(profile["longest_repeat"] > rules.longest_repeat, "long_repeat")
    )


def _compute_profiles(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    words, word_text_indices = _flatten_non_blank_parts(
        pc.ascii_split_whitespace(texts)
    )
    lines, line_text_indices = _flatten_non_blank_parts(pc.split_pattern(texts, "\n"))

    def count_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, minlength=len(texts)).astype(np.int64)

    # All texts share one suffix array. Each uses a disjoint set of symbols and ends with a unique sentinel.
    n_words = count_per_text(word_text_indices)
    symbols = np.insert(
        _encode_as_symbols(words, word_text_indices),
        np.cumsum(n_words),
        -1 - np.arange(len(texts)),
    )
    text_starts = sizes_to_offsets(n_words + 1)
    position_to_text = np.repeat(np.arange(len(texts)), n_words + 1)

    starts, lengths = find_maximal_repeats(symbols)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, position_to_text[starts], lengths)
    phrase_starts, phrase_ends = _merge_repeat_spans(
        starts, lengths, rules.phrase_words
    )
    passage_starts, passage_ends = _merge_repeat_spans(
        starts, lengths, rules.passage_words
    )
    base_offsets = text_starts[position_to_text[passage_starts]]
    passages = pa.StructArray.from_arrays(
        [passage_starts - base_offsets, passage_ends - base_offsets], ["start", "end"]
    )
    _, unique_line_indices = np.unique(
        _encode_as_symbols(lines, line_text_indices), return_index=True
    )
    profile = {
        "n_words": n_words,
        "word_chars": count_per_text(
            word_text_indices, pc.utf8_length(words).to_numpy()
        ),
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN).cast(pa.int64()),
        "n_dup_lines": count_per_text(line_text_indices)
        - count_per_text(line_text_indices[unique_line_indices]),
        "n_repeat_words": count_per_text(
            position_to_text[phrase_starts], phrase_ends - phrase_starts
        ),
        "n_passage_words": count_per_text(
            position_to_text[passage_starts], passage_ends - passage_starts
        ),
        "longest_repeat": longest_repeat,
        "passages": pa.ListArray.from_arrays(
            np.searchsorted(passage_starts, text_starts), passages
        ),
    }
    return pa.StructArray.from_arrays(list(profile.values()), list(profile))


def _flatten_non_blank_parts(split_texts: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the non-blank parts and the index of each part's source text."""
    parts = split_texts.flatten()
    is_non_blank = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(parts)), 0)
    return (
        parts.filter(is_non_blank),
        pc.list_parent_indices(split_texts).filter(is_non_blank).to_numpy(),
    )


def _encode_as_symbols(parts: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Encode parts as integers that are equal only for identical parts of the same text."""
    return text_indices * len(parts) + parts.dictionary_encode().indices.to_numpy()


def _merge_repeat_spans(
    starts: np.ndarray, lengths: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge repeats of at least ``min_length`` words into disjoint spans, and return their starts and ends."""
    starts, ends = (
        starts[lengths >= min_length],
        (starts + lengths)[lengths >= min_length],
    )
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )
