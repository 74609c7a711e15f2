"""Static range asymmetric numeral systems (rANS, Duda 2013), interleaved as described by Giesen (2014).

The tokens of a block are distributed round-robin across ``LANES`` coders that share one stream of 32-bit
words. Each block is serialised as the coders' 64-bit states followed by that stream, so it can be decoded
independently given the frequency table. Each step is vectorised across all lanes of multiple blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from patronlens.llm.texts import sizes_to_offsets

LANES = 32
SCALE_BITS = 20
SCALE = 1 << SCALE_BITS
# Renormalisation keeps coder states between this bound and 2**63.
STATE_LOWER_BOUND = 1 << 31


@dataclass(frozen=True)
class FrequencyTable:
    """Observed token ``ids`` in ascending order, with positive ``frequencies`` that sum to ``SCALE``."""

    ids: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        ids = np.flatnonzero(counts)
        if not 0 < len(ids) <= SCALE:
            raise ValueError(
                f"a frequency table holds 1 to {SCALE} different ids, not {len(ids)}"
            )
        # Reserve one slot per id and allocate the remaining slots in proportion to the counts.
        cumulative_slots = np.cumsum(counts[ids]) * (SCALE - len(ids)) // counts.sum()
        return cls(
            ids.astype(np.uint32),
            (1 + np.diff(cumulative_slots, prepend=0)).astype(np.uint32),
        )

    @property
    def first_slots(self) -> np.ndarray:
        return sizes_to_offsets(self.frequencies)[:-1].astype(np.uint64)


def encode_blocks(blocks: Sequence[np.ndarray], table: FrequencyTable) -> list[bytes]:
    # Pad short blocks with an id of frequency SCALE, which leaves the coder state unchanged.
    pad_id = int(table.ids[-1]) + 1
    frequency_by_id = np.full(pad_id + 1, SCALE, np.uint64)
    first_slot_by_id = np.zeros(pad_id + 1, np.uint64)
    frequency_by_id[table.ids], first_slot_by_id[table.ids] = (
        table.frequencies,
        table.first_slots,
    )
    tokens = np.full((len(blocks), _steps(map(len, blocks)), LANES), pad_id, np.uint32)
    for row, block in zip(tokens, blocks, strict=True):
        row.ravel()[: len(block)] = block

    states = np.full((len(blocks), LANES), STATE_LOWER_BOUND, np.uint64)
    words = np.empty(tokens.shape, "<u4")
    emit_mask = np.empty(tokens.shape, bool)
    for step in reversed(range(tokens.shape[1])):
        ids = tokens[:, step].astype(np.intp)
        frequencies = frequency_by_id[ids]
        overflows = emit_mask[:, step] = states >> (63 - SCALE_BITS) >= frequencies
        words[:, step] = states
        quotients, remainders = np.divmod(
            np.where(overflows, states >> 32, states), frequencies
        )
        states = (quotients << SCALE_BITS) + remainders + first_slot_by_id[ids]
    return [
        states[i].astype("<u8").tobytes() + words[i][emit_mask[i]].tobytes()
        for i in range(len(blocks))
    ]


def decode_blocks(
    blocks: Sequence[bytes], sizes: Sequence[int], table: FrequencyTable
) -> list[np.ndarray]:
    """Decode blocks into token ids, given each block's token count in ``sizes``."""
    frequencies = table.frequencies.astype(np.uint64)
    first_slots = table.first_slots
    entry_by_slot = np.repeat(
        np.arange(len(table.ids), dtype=np.min_scalar_type(len(table.ids))),
        table.frequencies,
    )
    states = np.stack([np.frombuffer(block, "<u8", LANES) for block in blocks])
    streams = [np.frombuffer(block, "<u4", offset=8 * LANES) for block in blocks]
    # Exhausted lanes keep decoding past the end of their block; the extra tokens are truncated below.
    words = np.concatenate([*streams, np.zeros(1, "<u4")])
    last_read = sizes_to_offsets([len(stream) for stream in streams])[:-1, None] - 1

    tokens = np.empty((len(blocks), _steps(sizes), LANES), "<u4")
    for step in range(tokens.shape[1]):
        slots = states & (SCALE - 1)
        entries = entry_by_slot[slots.view(np.int64)].astype(np.intp)
        tokens[:, step] = table.ids[entries]
        states = (
            frequencies[entries] * (states >> SCALE_BITS) + slots - first_slots[entries]
        )
        underflows = states < STATE_LOWER_BOUND
        read_positions = last_read + np.cumsum(underflows, axis=1)
        states = np.where(
            underflows, states << 32 | words.take(read_positions, mode="clip"), states
        )
        last_read = read_positions[:, -1:]
    return [row.ravel()[:size] for row, size in zip(tokens, sizes, strict=True)]


def _steps(sizes: Sequence[int]) -> int:
    return -(-max(sizes) // LANES)
