"""Detect and mask credentials, checking all rules in a single pass over the bytes.

The rules are compiled into one minimal DFA that marks match start positions. Each byte costs one table
lookup regardless of the number of rules, and no input can cause backtracking. Only the matches are
rescanned, to find their end positions. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from patronlens.errors import SettingsError
from patronlens.llm.automaton import SEPARATOR, compile_matcher, compile_start_finder
from patronlens.llm.texts import map_texts, utf8_bytes

MASK = "[REDACTED]"

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, value_start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: the longest match of the non-secret prefix ``lead``, followed by the secret ``value``.

    Each rule produces non-overlapping, leftmost-longest matches. Matches whose value is shorter than
    ``shortest_value`` bytes are then discarded.
    """

    kind: str
    value: str
    lead: str = ""
    shortest_value: int = 1


# Assignments and long hexadecimal strings, followed by the published formats of common credentials.
DEFAULT_RULES = (
    SecretRule(
        "assign",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        value=r"[A-Za-z0-9+/_.=-]+",
        shortest_value=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", shortest_value=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]+", shortest_value=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", shortest_value=24),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", shortest_value=24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", shortest_value=39),
    SecretRule(
        "jwt",
        r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+",
        shortest_value=30,
    ),
    SecretRule(
        "bearer", lead=r"Bearer\x20+", value=r"[A-Za-z0-9+/_.=-]+", shortest_value=24
    ),
)


def secret_spans(
    text: Column | str, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> Column:
    """Return all matches in the text, sorted by ``start`` and then by rule order.

    Each span has a ``kind`` and the zero-based code point offsets ``start``, ``value_start`` and ``end``
    (exclusive). Matches from different rules may overlap. Null or empty text yields an empty array.
    """
    return map_texts(text, _get_scanner(tuple(rules)).spans, _SPANS_SCHEMA)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including duplicates. Other columns are ignored."""
    return documents.select(
        col(id_column).alias("doc_id"), secret_spans(text_column, rules).alias("spans")
    )


def mask_secrets(
    text: Column | str, rules: Sequence[SecretRule] = DEFAULT_RULES, mask: str = MASK
) -> Column:
    """Replace each secret value with ``mask``, merging overlapping values. Nulls are preserved."""
    scanner = _get_scanner(tuple(rules))
    return when(
        isnotnull(text),
        map_texts(text, lambda texts: scanner.masked(texts, mask), "string"),
    )


class SecretScanner:
    """Scan texts using rules that are compiled once and serialised to tasks as arrays."""

    def __init__(self, rules: Sequence[SecretRule]):
        patterns = [f"(?:{rule.lead})(?:{rule.value})" for rule in rules]
        self.rules = rules
        self.starts = compile_start_finder(patterns)
        self._wholes = [compile_matcher(pattern) for pattern in patterns]
        self._leads = [compile_matcher(rule.lead) for rule in rules]
        if self.starts.accepts[self.starts.start].any():
            raise SettingsError("pattern", "must not match the empty text")

    def spans(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(texts)
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        matches = np.array(sorted(self._matches(data)), np.int64).reshape(-1, 4)
        starts, rule_indices, value_starts, ends = matches.T
        text_starts = offsets[np.searchsorted(offsets, starts, side="right") - 1]
        continuations = np.flatnonzero(data & 0xC0 == 0x80)

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return (
                byte_offsets
                - text_starts
                - (
                    np.searchsorted(continuations, byte_offsets)
                    - np.searchsorted(continuations, text_starts)
                )
            )

        kinds = pa.array([rule.kind for rule in self.rules], pa.string()).take(
            rule_indices
        )
        fields = [
            kinds,
            to_code_point_offsets(starts),
            to_code_point_offsets(value_starts),
            to_code_point_offsets(ends),
        ]
        spans = pa.StructArray.from_arrays(
            fields, ["kind", "start", "value_start", "end"]
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), spans)

    def masked(self, texts: pa.Array, mask: str) -> pa.Array:
        pairs = zip(texts.to_pylist(), self.spans(texts).to_pylist(), strict=True)
        return pa.array(
            [
                mask.join(_iter_non_secret_segments(text, spans))
                for text, spans in pairs
            ],
            pa.string(),
        )

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, rule_index, value_start, end)`` for each match, using byte offsets."""
        states = self.starts.states(data[::-1])[::-1]
        candidate_starts = np.flatnonzero(self.starts.accepts.any(axis=1)[states])
        for rule_index, rule in enumerate(self.rules):
            starts = candidate_starts[
                self.starts.accepts[states[candidate_starts], rule_index]
            ]
            while len(starts):
                start = int(starts[0])
                end = self._wholes[rule_index].longest_match(data, start)
                value_start = self._leads[rule_index].longest_match(data[:end], start)
                if end - value_start >= rule.shortest_value:
                    yield start, rule_index, value_start, end
                starts = starts[np.searchsorted(starts, end) :]


@lru_cache(maxsize=4)
def _get_scanner(rules: tuple[SecretRule, ...]) -> SecretScanner:
    return SecretScanner(rules)


def _iter_non_secret_segments(text: str, spans: list[dict]) -> Iterator[str]:
    """Yield the text segments before, between and after the secret values."""
    masked_end = None
    for start, end in sorted((span["value_start"], span["end"]) for span in spans):
        if masked_end is None or start > masked_end:
            yield text[masked_end:start]
        masked_end = max(masked_end or 0, end)
    yield text[masked_end:]
