"""Compute the exact token count of every prefix of a text in one dynamic programming pass.

Truncating a text changes how its last word is encoded, so the number of tokens ending before a
position can differ from the token count of that prefix. In byte-pair encoding (BPE), however, a token
sequence is a valid encoding if and only if each adjacent pair is the encoding of its own text. Exactly
one token ending at each position is therefore compatible with the last token of the preceding prefix:

    count[end] = count[end - length of that token] + 1.

``prefix_token_counts`` returns these counts, so truncation and token budget checks become array lookups.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache, partial
from itertools import accumulate, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    element_at,
    get,
    greatest,
    least,
    left,
    lit,
    nullif,
    reverse,
    size,
    transform,
)

from patronlens.errors import SettingsError
from patronlens.llm.chunks import ChunkCache
from patronlens.llm.long_words import split_in_windows
from patronlens.llm.texts import map_texts, text_or_empty
from patronlens.llm.tokenizing import (
    PLAIN_WORD,
    load_tokenizer,
    build_plain_char_map,
    broadcast_file,
    word_chunks,
    supports_wordwise_encoding,
)

MAX_CACHED_PAIRS = 600_000


def prefix_token_counts(text: Column | str, tokenizer_path: str) -> Column:
    """Return an array whose element ``n`` is the token count of the text's first ``n`` code points.

    The array starts with 0, followed by one element per code point; null text yields ``[0]``. Each count
    matches the tokenizer's output for that prefix alone, with each special token counted as one. The
    tokenizer must be a byte-level BPE that does not normalise its input.
    """
    definition = broadcast_file(tokenizer_path)
    _require_plain_bpe(json.loads(definition.value))
    return map_texts(
        text,
        lambda texts: _get_prefix_counter(definition.value).count(texts),
        "array<int>",
    )


def total_tokens(counts: Column | str) -> Column:
    return element_at(counts, -1).cast("bigint")


def tokens_in_prefix(counts: Column | str, code_points: Column | int) -> Column:
    """Return the token count of the prefix of length ``code_points``, clamped to the text length."""
    clamped_length = greatest(least(lit(code_points), size(counts) - 1), lit(0))
    return get(counts, clamped_length.cast("int")).cast("bigint")


def longest_prefix_within(counts: Column | str, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens.

    Counts are not monotonic: a complete word can have fewer tokens than its prefix, so the result may
    lie beyond the first prefix that exceeds the budget. A negative budget yields null.
    """
    within_budget = transform(counts, lambda count: count <= budget)
    return size(counts) - nullif(array_position(reverse(within_budget), True), lit(0))


def truncate_to_budget(
    text: Column | str, counts: Column | str, budget: Column | int
) -> Column:
    """Truncate the text to its longest prefix with at most ``budget`` tokens."""
    return left(text_or_empty(text), longest_prefix_within(counts, budget).cast("int"))


class PrefixCounter:
    """Count prefix tokens by running the recurrence once per distinct word and accumulating the deltas per text."""

    def __init__(self, definition: bytes):
        tokenizer = load_tokenizer(definition)
        self._model = tokenizer.model
        self._words_of = partial(
            split_in_windows, tokenizer.pre_tokenizer.pre_tokenize_str
        )
        self._plain_spelling = build_plain_char_map(tokenizer)
        added_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._spelling = {
            token_id: text
            for text, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        }
        self._word_start = max(self._spelling) + 1
        self._tokens_ending = ahocorasick.Automaton()
        for token_id, text in self._spelling.items():
            self._tokens_ending.add_word(text, (token_id, len(text)))
        self._tokens_ending.make_automaton()
        self._fitting_pairs: dict[int, bool] = {}
        self._table = ChunkCache(
            lambda chunks: [self._steps(chunk) for chunk in chunks]
        )

    def count(self, texts: pa.Array) -> pa.ListArray:
        deltas = self._table.join(word_chunks(texts))
        offsets = deltas.offsets.to_numpy()
        counts = np.insert(deltas.values.to_numpy(), offsets[:-1], 0)
        offsets = offsets + np.arange(len(offsets), dtype=offsets.dtype)
        for start, end in pairwise(offsets):
            np.cumsum(counts[start:end], out=counts[start:end])
        return pa.ListArray.from_arrays(offsets, counts)

    def _steps(self, chunk: str) -> list[int]:
        """Return the token count delta for each code point in a chunk."""
        if self._plain_spelling and PLAIN_WORD.fullmatch(chunk):
            counts = _reindex_by_code_point(
                self._word_counts(chunk.translate(self._plain_spelling)), chunk
            )
        else:
            counts = self._chunk_counts(chunk)
        return [after - before for before, after in pairwise(counts)]

    def _chunk_counts(self, chunk: str) -> array:
        """Return prefix counts, treating a special token as ordinary text until complete, then as one token."""
        counts, offset = array("i", [0]), 0
        for match in self._special.finditer(chunk):
            counts.extend(
                counts[offset] + count
                for count in self._ordinary_counts(chunk[offset : match.end() - 1])
            )
            counts.append(counts[match.start()] + 1)
            offset = match.end()
        counts.extend(
            counts[offset] + count for count in self._ordinary_counts(chunk[offset:])
        )
        return counts

    def _ordinary_counts(self, text: str) -> array:
        """Return the token count after each code point of a text without special tokens."""
        counts = array("i", [0])
        totals = array("i", [0])
        previous_start = 0
        for symbols, (start, end) in self._words_of(text):
            word_prefix_counts = _reindex_by_code_point(
                self._word_counts(symbols), text[start:end]
            )
            counts.extend(totals[-1] + count for count in word_prefix_counts[1:])
            # A prefix is pre-tokenized differently from the full text in two cases: trailing whitespace
            # remains a single pre-token, and a partial contraction (such as 'l from 'll) splits into two.
            if start and text[previous_start : start + 1].isspace():
                counts[start + 1] = totals[-2] + self._count_alone(
                    text[previous_start : start + 1]
                )
            if text[start] == "'" and end - start == 3:
                counts[start + 2] = totals[-1] + self._count_alone(
                    text[start : start + 2]
                )
            totals.append(totals[-1] + word_prefix_counts[-1])
            previous_start = start
        return counts[1:]

    def _count_alone(self, text: str) -> int:
        return sum(
            self._word_counts(symbols)[-1] for symbols, _ in self._words_of(text)
        )

    def _word_counts(self, symbols: str) -> array:
        """Run the recurrence over a word represented as one symbol per byte, trying longer tokens first."""
        counts = array("i", [0])
        last_tokens = [self._word_start]
        for end_index, (token_id, length) in self._tokens_ending.iter(symbols):
            if end_index + 1 == len(counts):
                pair_key = last_tokens[-length] * self._word_start + token_id
                is_compatible = self._fitting_pairs.get(pair_key)
                if is_compatible or (
                    is_compatible is None and self._test_pair(pair_key)
                ):
                    counts.append(counts[-length] + 1)
                    last_tokens.append(token_id)
        return counts

    def _test_pair(self, pair_key: int) -> bool:
        """Check and cache whether a token pair, or a word's first token, re-encodes to itself."""
        token_ids = [
            token_id
            for token_id in divmod(pair_key, self._word_start)
            if token_id != self._word_start
        ]
        reencoded = self._model.tokenize(
            "".join([self._spelling[token_id] for token_id in token_ids])
        )
        if len(self._fitting_pairs) >= MAX_CACHED_PAIRS:
            self._fitting_pairs.clear()
        is_compatible = self._fitting_pairs[pair_key] = [
            token.id for token in reencoded
        ] == token_ids
        return is_compatible


@lru_cache(maxsize=1)
def _get_prefix_counter(definition: bytes) -> PrefixCounter:
    return PrefixCounter(definition)


def _reindex_by_code_point(counts_by_byte: array, text: str) -> array:
    if text.isascii():
        return counts_by_byte
    return array(
        "i",
        (
            counts_by_byte[end]
            for end in accumulate(map(len, map(str.encode, text)), initial=0)
        ),
    )


def _require_plain_bpe(settings: dict) -> None:
    model = settings["model"]
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_byte_level = (
        supports_wordwise_encoding(settings)
        and settings["pre_tokenizer"]["type"] == "ByteLevel"
    )
    if (
        not is_byte_level
        or settings["normalizer"]
        or "merges" not in model
        or any(map(model.get, unsupported_options))
    ):
        raise SettingsError(
            "tokenizer_path",
            "must name a byte-level BPE tokenizer without a normaliser",
        )
