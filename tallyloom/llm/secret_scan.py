"""Detect and redact passwords, keys and tokens.

All rules are compiled once into a single automaton, which is shipped to tasks as arrays. One pass over the bytes finds
where matches end, and a backward scan from only those few positions finds where they start. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tallyloom.llm.automaton import SEPARATOR, compile_patterns
from tallyloom.llm.batches import (
    lists,
    map_texts,
    to_bytes_and_offsets,
    to_struct_array,
)
from tallyloom.llm.expressions import column
from tallyloom.llm.words import code_points, find_segment_indices

SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int>>"


class SecretRule(NamedTuple):
    """A secret is a leftmost-longest, non-overlapping match of ``pattern`` that also fully matches ``confirm``.

    Counted repetitions multiply the states of the shared automaton, so put length constraints in ``confirm``.
    """

    kind: str
    pattern: str
    confirm: str | None = None

    @classmethod
    def run_after(
        cls, kind: str, prefix: str, char_class: str, min_length: int
    ) -> SecretRule:
        """Build a rule that matches ``prefix`` followed by at least ``min_length`` characters from ``char_class``."""
        return cls(
            kind, f"{prefix}{char_class}+", f"{prefix}{char_class}{{{min_length},}}"
        )


ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
)
BASE_RULES = (
    SecretRule.run_after("assign", ASSIGNMENT_PATTERN, "[A-Za-z0-9+/_.=-]", 6),
    SecretRule.run_after("access", "AKIA", "[A-Z0-9]", 16),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Published formats of some widely used credentials.
FORMAT_RULES = (
    SecretRule.run_after("github", "gh[opsur]_", "[A-Za-z0-9]", 36),
    SecretRule.run_after("slack", "xox[abprs]-", "[A-Za-z0-9-]", 20),
    SecretRule.run_after("stripe", "[rs]k_live_", "[A-Za-z0-9]", 24),
    SecretRule("url_login", r"://[A-Za-z0-9._-]+:[A-Za-z0-9._~!$%*+-]+@"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]+-----)?",
    ),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, text_col: str = "text"
) -> DataFrame:
    """Add or overwrite the ``secrets`` column with the ``kind``, ``start`` and ``end`` of every full match.

    Positions are zero-based character offsets, end exclusive. Spans are sorted by start, then by rule order, and spans
    of different kinds may overlap. Null and empty texts have no spans. Texts are never truncated, and duplicate rows
    are each scanned. Empty input produces empty output.
    """
    return docs.withColumn(
        "secrets", map_texts(text_col, SecretScanner(rules).spans, SPANS_SCHEMA)
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
    text_col: str = "text",
) -> DataFrame:
    """Replace each secret with ``mask``, merging overlaps. Null texts and texts without secrets are unchanged.

    Long texts and duplicate rows are fully redacted, and other columns are kept. Empty input produces empty output.
    """
    scanner = SecretScanner(rules)
    redacted_text = map_texts(
        text_col, lambda texts: scanner.redactions(texts, mask), "string"
    )
    return docs.withColumn(text_col, coalesce(redacted_text, column(text_col)))


class SecretScanner:
    """Compiled rules: one search automaton for all rules, plus two small ones per rule to find match boundaries."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.kinds = [rule.kind for rule in rules]
        self.search = compile_patterns([rule.pattern for rule in rules])
        self.backward = [
            compile_patterns([rule.pattern], reverse=True) for rule in rules
        ]
        self.forward = [
            compile_patterns(
                [rule.pattern, rule.confirm or rule.pattern], anchored=True
            )
            for rule in rules
        ]

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return the list of secret spans in each text."""
        data, offsets = _concat_with_separators(texts)
        starts, rule_indices, ends = self._find(data).T
        matches = to_struct_array(
            kind=pa.array(self.kinds, pa.string()).take(rule_indices),
            start=code_points(data, offsets, starts),
            end=code_points(data, offsets, ends),
        )
        return lists(matches, np.searchsorted(starts, offsets))

    def redactions(self, texts: pa.Array, mask: str) -> list[str | None]:
        """Return each text with its secrets masked, or None if it has none."""
        data, offsets = _concat_with_separators(texts)
        starts, _, ends = self._find(data).T
        match_offsets = np.searchsorted(starts, offsets)
        redacted = [None] * len(texts)
        for text_idx in np.unique(find_segment_indices(offsets, starts)):
            match_slice = slice(match_offsets[text_idx], match_offsets[text_idx + 1])
            gap_starts = [offsets[text_idx], *np.maximum.accumulate(ends[match_slice])]
            gaps = zip(gap_starts, [*starts[match_slice], offsets[text_idx + 1] - 1])
            redacted[text_idx] = mask.join(
                data[start:end].tobytes().decode(errors="replace")
                for start, end in gaps
                if start <= end
            )
        return redacted

    def _find(self, data: np.ndarray) -> np.ndarray:
        """Return all matches as sorted (start, rule index, end) rows, using byte offsets."""
        states = self.search.scan(data)
        end_positions = np.flatnonzero((self.search.accepts != 0).take(states))
        accept_masks = self.search.accepts[states[end_positions]]
        matches = [
            (start, rule_idx, end)
            for rule_idx in range(len(self.kinds))
            for start, end in self._matches(
                rule_idx,
                memoryview(data),
                end_positions[accept_masks >> rule_idx & 1 == 1].tolist(),
            )
        ]
        return np.array(sorted(matches), np.int64).reshape(-1, 3)

    def _matches(
        self, rule_idx: int, data: memoryview, end_positions: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield one rule's confirmed matches, given the position of the last byte of every candidate match."""
        starts, scan_pos = [], len(data)
        for last_pos in reversed(end_positions):
            if last_pos < scan_pos:
                for scan_pos, is_start in self.backward[rule_idx].walk(
                    data, range(last_pos, -1, -1)
                ):
                    if is_start:
                        starts.append(scan_pos)
        end = 0
        for start in reversed(starts):
            if start >= end:
                last_pos, accept_mask = max(
                    step
                    for step in self.forward[rule_idx].walk(
                        data, range(start, len(data))
                    )
                    if step[1] & 1
                )
                end = last_pos + 1
                if accept_mask & 2:
                    yield start, end


def _concat_with_separators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes_and_offsets(texts)
    return np.insert(data, offsets[1:], SEPARATOR), offsets + np.arange(len(offsets))
