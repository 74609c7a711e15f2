"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns may use literals, character classes, groups, alternation, greedy quantifiers and ``(?i)``, all with
ASCII semantics. Anchors, lookaround and backreferences cannot be expressed in this automaton and are rejected.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

from patronlens.errors import SettingsError

# This byte never occurs in valid UTF-8 and no pattern matches it, so it is safe as a text delimiter.
SEPARATOR = 0xFF
MAX_STATES = 60_000
LANE_BYTES = 1000

_ANY_BYTE = frozenset(range(SEPARATOR))
_CATEGORIES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA.

    Attributes:
        byte_classes: maps each byte to its column in ``moves``; bytes that are equivalent in every pattern share a class.
        moves: the transition table, indexed by state and byte class.
        accepts: whether a state is accepting for a pattern, indexed by state and pattern.
        start: the initial state.
        dead: the state from which no match is reachable, or -1 if there is none.
    """

    byte_classes: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray
    start: int
    dead: int

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that are scanned in one vectorized pass from the start state. Each lane
        is then rescanned from the previous lane's final state until the states converge with the first pass.
        """
        classes = self.byte_classes[np.pad(data, (0, -len(data) % LANE_BYTES))]
        classes_by_step = np.ascontiguousarray(classes.reshape(-1, LANE_BYTES).T)
        states_by_step = np.empty(classes_by_step.shape, self.moves.dtype)
        lane_states = np.full(classes_by_step.shape[1], self.start)
        for step, class_ids in enumerate(classes_by_step):
            lane_states = states_by_step[step] = self.moves[lane_states, class_ids]
        states = states_by_step.T.ravel()
        states_view = memoryview(states)
        transitions = memoryview(self.moves)
        class_ids = memoryview(classes)
        for lane_start in range(LANE_BYTES, len(data), LANE_BYTES):
            for position in range(lane_start, lane_start + LANE_BYTES):
                state = transitions[states_view[position - 1], class_ids[position]]
                if state == states_view[position]:
                    break
                states_view[position] = state
        return states[: len(data)]

    def longest_match(self, data: np.ndarray, start: int) -> int:
        """Return the end offset of the longest match that begins at ``start``, or ``start`` if there is none."""
        transitions = memoryview(self.moves)
        classes = memoryview(self.byte_classes)
        accepts = memoryview(self.accepts)
        state, end = self.start, start
        for position, byte in enumerate(memoryview(data)[start:], start + 1):
            state = transitions[state, classes[byte]]
            if state == self.dead:
                break
            if accepts[state, 0]:
                end = position
        return end


def compile_matcher(pattern: str) -> Automaton:
    """Compile a DFA that accepts exactly the strings matching ``pattern``."""
    return _minimise_dfa(*_determinise_nfa(_NFA([pattern], backwards=False)))


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans a text in reverse and accepts a pattern at each position where a match starts."""
    nfa = _NFA(patterns, backwards=True)
    nfa.on_byte[0].append((frozenset(range(256)), 0))
    return _minimise_dfa(*_determinise_nfa(nfa))


class _NFA:
    """An NFA built by Thompson's construction. Node 0 is the start state; ``for_free`` holds the epsilon transitions."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self.on_byte: dict[int, list[tuple[frozenset[int], int]]] = defaultdict(list)
        self.for_free: dict[int, list[int]] = defaultdict(list)
        self._nodes, self._backwards = 1, backwards
        parsed = [syntax.parse(pattern.encode()) for pattern in patterns]
        self.ends = [
            self._sequence(items, self._node(0), items.state.flags) for items in parsed
        ]

    def closure(self, nodes: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(nodes)
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                stack += self.for_free[node]
        return frozenset(visited)

    def _node(self, *epsilon_sources: int) -> int:
        node, self._nodes = self._nodes, self._nodes + 1
        for source in epsilon_sources:
            self.for_free[source].append(node)
        return node

    def _sequence(self, items: Sequence[tuple], node: int, flags: int) -> int:
        for opcode, value in reversed(items) if self._backwards else items:
            node = self._item(opcode, value, node, flags)
        return node

    def _item(self, opcode: object, value: object, node: int, flags: int) -> int:
        if opcode is syntax.SUBPATTERN:
            _, flags_on, flags_off, items = value
            return self._sequence(items, node, (flags | flags_on) & ~flags_off)
        if opcode is syntax.BRANCH:
            return self._node(
                *[self._sequence(items, node, flags) for items in value[1]]
            )
        if opcode is syntax.MAX_REPEAT:
            return self._repeat(*value, node, flags)
        target = self._node()
        self.on_byte[node].append((_get_matching_bytes(opcode, value, flags), target))
        return target

    def _repeat(
        self,
        min_repeats: int,
        max_repeats: int,
        items: Sequence[tuple],
        node: int,
        flags: int,
    ) -> int:
        for _ in range(min_repeats):
            node = self._sequence(items, node, flags)
        if max_repeats == syntax.MAXREPEAT:
            loop = self._node(node)
            self.for_free[self._sequence(items, loop, flags)].append(loop)
            return self._node(loop)
        exits = [node]
        for _ in range(max_repeats - min_repeats):
            exits.append(self._sequence(items, exits[-1], flags))
        return self._node(*exits)


def _get_matching_bytes(opcode: object, value: object, flags: int) -> frozenset[int]:
    """Return the set of bytes matched by a single pattern element."""
    if opcode is syntax.LITERAL or opcode is syntax.RANGE:
        byte_values = bytes(
            [value] if opcode is syntax.LITERAL else range(value[0], value[1] + 1)
        )
        return _ANY_BYTE.intersection(
            byte_values + byte_values.swapcase()
            if flags & re.IGNORECASE
            else byte_values
        )
    if opcode is syntax.NOT_LITERAL:
        return _ANY_BYTE - _get_matching_bytes(syntax.LITERAL, value, flags)
    if opcode is syntax.ANY:
        return _ANY_BYTE if flags & re.DOTALL else _ANY_BYTE - {ord("\n")}
    if opcode is syntax.CATEGORY:
        return frozenset(
            byte for byte in _ANY_BYTE if re.match(_CATEGORIES[value], bytes([byte]))
        )
    if opcode is syntax.IN:
        class_bytes = frozenset().union(
            *[
                _get_matching_bytes(*item, flags)
                for item in value
                if item[0] is not syntax.NEGATE
            ]
        )
        return _ANY_BYTE - class_bytes if value[0][0] is syntax.NEGATE else class_bytes
    raise SettingsError(
        "pattern", f"uses {opcode}, which a finite automaton cannot match"
    )


def _determinise_nfa(nfa: _NFA) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a DFA by subset construction and return its byte classes, transitions and accept table. State 0 is the start."""
    byte_sets = {
        _ANY_BYTE,
        *[byte_set for edges in nfa.on_byte.values() for byte_set, _ in edges],
    }
    memberships = [[byte in byte_set for byte_set in byte_sets] for byte in range(256)]
    _, representatives, byte_classes = np.unique(
        memberships, axis=0, return_index=True, return_inverse=True
    )
    subsets = [nfa.closure([0])]
    state_ids = {frozenset([0]): 0}
    transitions = []
    for subset in subsets:
        edges = [edge for node in subset for edge in nfa.on_byte[node]]
        for byte in representatives.tolist():
            targets = frozenset(
                [target for byte_set, target in edges if byte in byte_set]
            )
            if targets not in state_ids:
                state_ids[targets] = len(subsets)
                subsets.append(nfa.closure(targets))
            transitions.append(state_ids[targets])
        if len(subsets) > MAX_STATES:
            raise SettingsError(
                "pattern", f"needs over {MAX_STATES} states; use fewer counted repeats"
            )
    accepts = np.array(
        [[end in subset for end in nfa.ends] for subset in subsets], bool
    )
    return (
        byte_classes.astype(np.uint8),
        np.reshape(transitions, (len(subsets), -1)),
        accepts,
    )


def _minimise_dfa(
    byte_classes: np.ndarray, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Minimise a DFA with Moore's algorithm, splitting blocks whose states differ in accepted patterns or target blocks."""
    blocks = np.zeros(len(transitions), np.int64)
    n_blocks = 0
    while n_blocks <= blocks.max():
        n_blocks = blocks.max() + 1
        signatures = np.column_stack([accepts, blocks, blocks[transitions]])
        _, representatives, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    transitions = blocks[transitions[representatives]].astype(np.uint16)
    accepts = accepts[representatives]
    is_dead = (transitions == np.arange(len(transitions))[:, None]).all(
        axis=1
    ) & ~accepts.any(axis=1)
    return Automaton(
        byte_classes,
        transitions,
        accepts,
        int(blocks[0]),
        int(is_dead.argmax()) if is_dead.any() else -1,
    )
