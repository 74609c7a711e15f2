"""Exact, bounded-memory tokenization of text with no safe split point.

The tokenizer libraries need about 100 bytes of memory per byte of a word, so a multi-megabyte run of
letters or whitespace would exhaust a worker's memory. Such text is tokenized in overlapping windows.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np

WINDOW_CHARS = 1 << 16
# Several times the maximum token length.
OVERLAP_CHARS = 1 << 9
# Detecting a word boundary takes fewer than this many code points of lookahead.
LOOKAHEAD_CHARS = 4

EncodeFn = Callable[[str], list[int]]
# A byte-level word (one symbol per byte) with its start and end offsets in code points.
Word = tuple[str, tuple[int, int]]


def encode_in_windows(
    encode: EncodeFn,
    text: str,
    window: int = WINDOW_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> Sequence[int]:
    """Apply a BPE ``encode`` in windows, with the same result as encoding the whole text.

    ``window`` must exceed twice the ``overlap``.

    A token sequence is a word's encoding if and only if each adjacent pair is the encoding of its own text.
    Two windows can therefore be spliced at a token that both have at the same position. If there is none,
    as in a very long run of combining marks, this falls back to encoding the whole text in one call.
    """
    ids = encode(text[:window])
    end = window
    finalized_chunks = []
    while end < len(text):
        splice_point = _find_splice_point(encode, text, ids, end, overlap)
        if splice_point is None:
            return encode(text)
        start, overlap_ids = splice_point
        finalized_chunks.append(np.array(ids[: len(ids) - len(overlap_ids)], np.int32))
        ids = encode(text[start : start + window])
        end = start + window
        # The second half of the overlapping tokens may change now that more text follows them.
        half = (len(overlap_ids) + 1) // 2
        if ids[:half] != overlap_ids[:half]:
            return encode(text)
    return (
        np.concatenate([*finalized_chunks, np.array(ids, np.int32)])
        if finalized_chunks
        else ids
    )


def split_in_windows(
    split: Callable[[str], list[Word]], text: str, window: int = WINDOW_CHARS
) -> Iterator[Word]:
    """Apply a byte-level ``split`` in windows, yielding the same words as splitting the whole text.

    A word that fills a window is a run of one character class, so the next window can resume mid-word.
    """
    word_start, start, pending_parts = 0, 0, []
    while start < len(text):
        window_start, window_end = start, start + window
        safe_end = window_end - LOOKAHEAD_CHARS if window_end < len(text) else len(text)
        words = split(text[window_start:window_end])
        for symbols, (_, word_end) in words:
            if window_start + word_end <= safe_end:
                start = window_start + word_end
                yield "".join([*pending_parts, symbols]), (word_start, start)
                word_start, pending_parts = start, []
        if start == window_start:
            start = safe_end - LOOKAHEAD_CHARS
            pending_parts.append(words[0][0][: len(text[window_start:start].encode())])


def _find_splice_point(
    encode: EncodeFn, text: str, ids: list[int], end: int, overlap: int
) -> tuple[int, list[int]] | None:
    """Find an offset near ``end`` from which re-encoding reproduces a suffix of ``ids``. Return both, or None."""
    for start in range(end - overlap, end - 2 * overlap, -1):
        # Unicode normalization can move a combining mark back past any number of others.
        if not unicodedata.combining(unicodedata.normalize("NFD", text[start])[0]):
            overlap_ids = encode(text[start:end])
            if ids[len(ids) - len(overlap_ids) :] == overlap_ids:
                return start, overlap_ids
    return None
