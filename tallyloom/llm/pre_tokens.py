"""Split texts into pre-tokens (words that a tokenizer encodes independently) and cache results per word."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa

from tallyloom.llm.batches import to_binary_array, to_bytes_and_offsets

# UTF-8 lead bytes of non-ASCII whitespace, and the last byte of SentencePiece's metaspace symbol.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
METASPACE_LAST_BYTE = "▁".encode()[-1]
MAX_CACHE_ENTRIES = 300_000
MAX_CACHED_CHARS = 48


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``). Executors do not need a copy."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def split_pre_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each isolated space. Return the pre-tokens as binary values and each text's offset into them.

    Tokenizers differ in how they handle consecutive whitespace, so a space is not a split point if an adjacent
    character might also be whitespace.
    """
    data, offsets = to_bytes_and_offsets(texts)
    space_positions = np.flatnonzero(data[1:-1] == 0x20) + 1
    prev_bytes = data[space_positions - 1]
    next_bytes = data[space_positions + 1]
    is_isolated = (
        (prev_bytes > 0x20)
        & (prev_bytes != METASPACE_LAST_BYTE)
        & (next_bytes > 0x20)
        & ~np.isin(next_bytes, UNICODE_SPACE_LEAD_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions[is_isolated]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def validate_word_independence(
    encode: Callable[[str], list[int]], prefix: str = ""
) -> None:
    """Raise ``ValueError`` if encoding a sample text word by word gives different tokens than encoding it whole.

    ``prefix`` is the string that the tokenizer prepends to each text.
    """
    sample_text = "It's one of the  tests,\n\tin the year 2024: é 字 ."
    words = (
        split_pre_tokens(pa.array([prefix + sample_text]))[0]
        .cast(pa.string())
        .to_pylist()
    )
    if encode(sample_text) != [
        token for word in words for token in encode(word.removeprefix(prefix))
    ]:
        raise ValueError(
            "This tokenizer's tokens depend on neighbouring words, which is not supported"
        )


class WordCache:
    """A cache of ``compute`` results keyed by pre-token, local to one Python worker.

    When the cache is full, the newer half is evicted: frequent words tend to appear early, so the older half holds
    most of them.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Sequence],
        value_type: pa.DataType,
        size: int = MAX_CACHE_ENTRIES,
    ):
        self.compute = compute
        self.value_type = value_type
        self.size = size
        self.entries: dict[str, object] = {}

    def lookup(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the result for each pre-token. Cache misses are deduplicated and computed in a single call."""
        dict_encoded = pre_tokens.dictionary_encode()
        words = (
            dict_encoded.dictionary.cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        values = list(map(self.entries.get, words))
        miss_indices = [idx for idx, value in enumerate(values) if value is None]
        for idx, value in zip(
            miss_indices,
            self.compute([words[idx] for idx in miss_indices]),
            strict=True,
        ):
            values[idx] = value
            if len(self.entries) >= self.size:
                self.entries = dict(islice(self.entries.items(), self.size // 2))
            if len(words[idx]) <= MAX_CACHED_CHARS:
                self.entries[words[idx]] = value
        return pa.array(values, self.value_type).take(dict_encoded.indices)
