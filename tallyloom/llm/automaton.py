"""Compile multiple regular expressions into one minimal DFA over bytes, stored as arrays.

Patterns must be ASCII and may use literals, escapes, character classes, groups, ``|`` and greedy quantifiers. Anchors,
lookarounds and backreferences cannot be represented in this DFA and are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can safely delimit texts.
SEPARATOR = 0xFF
LANE_BYTES = 512
MAX_STATES = 200_000
TOKEN_PATTERN = re.compile(
    r"\(\?:|\{\d+(?:,\d*)?\}|\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9a-fA-F]{2}|\\.|.",
    re.DOTALL,
)
UNSUPPORTED_SYNTAX = re.compile(r"[$^*+?]|\{.*|\\[bBAZ1-9]|[^\x00-\x7f]")
QUANTIFIERS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}


class Automaton(NamedTuple):
    """A DFA with start state 0. Bit i of ``accepts[state]`` is set if a match of pattern i ends in that state."""

    byte_classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def scan(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        The input is split into lanes that are scanned in lockstep, each speculatively from the start state. A lane that
        actually begins inside a potential match is then rescanned until it converges with the speculative states.
        """
        n_classes = self.transitions.shape[1]
        table = self.transitions.ravel()
        padded = data.tobytes() + bytes([SEPARATOR]) * (-len(data) % LANE_BYTES)
        classes = padded.translate(self.byte_classes.tobytes())
        steps = np.frombuffer(classes, np.uint8).reshape(-1, LANE_BYTES).T.copy()
        lane_states = np.empty(steps.shape, table.dtype)
        state = np.zeros(steps.shape[1], table.dtype)
        for step, next_state in zip(steps, lane_states):
            state = table.take(state * n_classes + step, out=next_state, mode="clip")

        states = lane_states.T.ravel()
        states_view = memoryview(states)
        table_view = memoryview(table)
        for lane_start in range(LANE_BYTES, len(data), LANE_BYTES):
            for position in range(lane_start, len(data)):
                actual_state = table_view[
                    states_view[position - 1] * n_classes + classes[position]
                ]
                if actual_state == states_view[position]:
                    break
                states_view[position] = actual_state
        return states[: len(data)]

    def walk(self, data: Sequence[int], positions: range) -> Iterator[tuple[int, int]]:
        """Read the bytes at ``positions``, yielding each position and its ``accepts`` while a match is in progress."""
        classes, transitions, accepts = map(memoryview, self)
        state = 0
        for position in positions:
            state = transitions[state, classes[data[position]]]
            # The separator ends every match, so only the state with no match in progress has a self-loop on it.
            if transitions[state, classes[SEPARATOR]] == state:
                return
            yield position, accepts[state]


def compile_patterns(
    patterns: Sequence[str], anchored: bool = False, reverse: bool = False
) -> Automaton:
    """Compile up to 63 patterns into a DFA. A leading ``(?i)`` makes a pattern case-insensitive for ASCII letters.

    Matches may start anywhere, or only at the first byte if ``anchored``. With ``reverse``, the DFA matches backwards.
    """
    if len(patterns) > 63:
        raise ValueError("An automaton holds at most 63 patterns")
    nfa = _GlushkovAutomaton(reverse)
    fragments = [nfa.add(pattern) for pattern in patterns]
    first = reduce(or_, (fragment.first for fragment in fragments), 0)
    byte_masks = [
        sum(1 << i for i, byte_set in enumerate(nfa.byte_sets) if byte in byte_set)
        for byte in range(256)
    ]
    class_masks = list(dict.fromkeys(byte_masks))

    # Subset construction. Each state is the set of positions just matched; None is the anchored start state.
    subsets: list[int | None] = [None if anchored else 0]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        successors = first if subset is None or not anchored else 0
        successors = reduce(
            or_,
            (nfa.follow[position] for position in _iter_set_bits(subset or 0)),
            successors,
        )
        targets = [successors & mask for mask in class_masks]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states together; use fewer counted repeats"
            )
    accepts = [
        sum(
            1 << i
            for i, fragment in enumerate(fragments)
            if (subset or 0) & fragment.last
        )
        for subset in subsets
    ]
    classes = np.array([class_masks.index(mask) for mask in byte_masks], np.uint8)
    return _minimise(
        Automaton(classes, np.array(transitions, np.int32), np.array(accepts, np.int64))
    )


def _minimise(automaton: Automaton) -> Automaton:
    """Merge equivalent states by partition refinement (Moore's algorithm), starting from groups of equal ``accepts``."""
    groups = np.unique(automaton.accepts, return_inverse=True)[1].astype(np.int32)
    n_groups = 0
    while groups.max() + 1 > n_groups:
        n_groups, group_ids = groups.max() + 1, {}
        signatures = np.column_stack([groups, groups[automaton.transitions]])
        groups = np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in signatures],
            np.int32,
        )
    representatives = np.unique(groups, return_index=True)[1]
    return Automaton(
        automaton.byte_classes,
        groups[automaton.transitions[representatives]],
        automaton.accepts[representatives],
    )


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


class _Fragment(NamedTuple):
    """A subexpression: whether it matches the empty string, and bitsets of its possible first and last positions."""

    optional: bool = True
    first: int = 0
    last: int = 0


class _GlushkovAutomaton:
    """A Glushkov (position) NFA, with one state and follow set for each character position in the patterns."""

    def __init__(self, reverse: bool):
        self.reverse = reverse
        self.byte_sets: list[set[int]] = []
        self.follow: list[int] = []
        self.tokens: list[str] = []
        self.at = self.flags = 0

    def add(self, pattern: str) -> _Fragment:
        self.flags = re.IGNORECASE if pattern.startswith("(?i)") else 0
        self.tokens, self.at = [
            *TOKEN_PATTERN.findall(pattern.removeprefix("(?i)")),
            ")",
        ], 0
        fragment = self._group()
        if self.at != len(self.tokens) or fragment.optional:
            raise ValueError(
                f"The pattern {pattern} is unbalanced or matches the empty text"
            )
        return fragment

    def _group(self) -> _Fragment:
        branches = [_Fragment()]
        while (token := self._peek()) != ")":
            if token == "|":
                branches.append(_Fragment())
                self.at += 1
            else:
                branches[-1] = self._chain(branches[-1], self._repeat())
        self.at += 1
        return _Fragment(*(reduce(or_, values) for values in zip(*branches)))

    def _repeat(self) -> _Fragment:
        start, copies = self.at, [self._atom()]
        bounds = re.fullmatch(
            r"\{(\d+)(,?)(\d*)\}", QUANTIFIERS.get(self._peek(), self._peek())
        )
        if not bounds:
            return copies[0]
        min_repeats = int(bounds[1])
        unbounded = bounds[2] and not bounds[3]
        n_copies = max(min_repeats, 1) if unbounded else int(bounds[3] or min_repeats)
        while len(copies) < n_copies:
            self.at = start
            copies.append(self._atom())
        self.at += 1
        if unbounded:
            self._chain(copies[-1], copies[-1])
        optional = [
            copy._replace(optional=True) for copy in copies[min_repeats:n_copies]
        ]
        return reduce(self._chain, copies[:min_repeats] + optional, _Fragment())

    def _atom(self) -> _Fragment:
        token = self._peek()
        self.at += 1
        if token in ("(", "(?:"):
            return self._group()
        if UNSUPPORTED_SYNTAX.fullmatch(token):
            raise ValueError(f"A pattern cannot use {token} here")
        matched = re.findall(token.encode("ascii"), bytes(range(SEPARATOR)), self.flags)
        self.byte_sets.append(set(b"".join(matched)))
        self.follow.append(0)
        position_bit = 1 << len(self.follow) - 1
        return _Fragment(False, position_bit, position_bit)

    def _chain(self, left: _Fragment, right: _Fragment) -> _Fragment:
        if self.reverse:
            left, right = right, left
        for position in _iter_set_bits(left.last):
            self.follow[position] |= right.first
        first = left.first | (right.first if left.optional else 0)
        return _Fragment(
            left.optional and right.optional,
            first,
            right.last | (left.last if right.optional else 0),
        )

    def _peek(self) -> str:
        return self.tokens[min(self.at, len(self.tokens) - 1)]
