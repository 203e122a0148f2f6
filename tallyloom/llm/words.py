"""Vectorised tokenization and word hashing for batches of texts, without creating Python strings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.batches import (
    expand_run_lengths,
    sizes_to_offsets,
    to_bytes_and_offsets,
)

# Non-ASCII punctuation and symbols, as (UTF-8 prefix, character length in bytes): Latin-1 symbols,
# U+2000 to U+2FFF, CJK punctuation and emoji.
MULTIBYTE_SEPARATORS = ((b"\xc2", 2), (b"\xe2", 3), (b"\xe3\x80", 3), (b"\xf0\x9f", 4))
IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Lowercased, newline-terminated texts concatenated in ``data``, with the byte span of each word."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # The words of text i have indices offsets[i]:offsets[i + 1].
    offsets: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
        data, text_offsets = _newline_terminated_bytes(pc.ascii_lower(texts))
        return cls._runs(
            data, text_offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercased runs of letters and digits in any script."""
        data, text_offsets = _newline_terminated_bytes(pc.utf8_lower(texts))
        word_mask = np.frombuffer(bytearray(data).translate(IS_WORD_BYTE), bool)
        for prefix, length in MULTIBYTE_SEPARATORS:
            matches = np.flatnonzero(data == prefix[0])
            matches = matches[data[matches + len(prefix) - 1] == prefix[-1]]
            word_mask[matches[:, None] + np.arange(length)] = False
        return cls._runs(data, text_offsets, word_mask)

    @classmethod
    def letters(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into runs of lowercased ASCII letters and any non-ASCII characters."""
        data, text_offsets = _newline_terminated_bytes(pc.ascii_lower(texts))
        return cls._runs(
            data,
            text_offsets,
            (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z"))),
        )

    @classmethod
    def _runs(
        cls, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> TokenizedTexts:
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to character offsets within their own texts."""
        return code_points(self.data, self.text_offsets, positions)


def code_points(
    data: np.ndarray, text_offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Convert byte positions in separator-terminated UTF-8 texts to character offsets within their own texts."""
    continuations = np.flatnonzero((data & 0xC0) == 0x80)
    text_starts = text_offsets[find_segment_indices(text_offsets, positions)]
    return (
        positions
        - text_starts
        - np.searchsorted(continuations, positions)
        + np.searchsorted(continuations, text_starts)
    )


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position, for segments that start at ``offsets``."""
    return np.searchsorted(offsets, positions, "right") - 1


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on uint64 in which every output bit depends on every input bit."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def read_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read the first eight bytes of each span as a little-endian integer, zero-padding shorter spans."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    sliding_view = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    return sliding_view[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans can be of any length."""
    hashes = splitmix64(read_uint64_prefixes(data, starts, lengths)) + lengths.astype(
        np.uint64
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_idx, block_idx = expand_run_lengths(n_extra_blocks)
    span_idx = long_spans[span_idx]
    offset = 8 * (block_idx + 1)
    block_hashes = splitmix64(
        read_uint64_prefixes(
            data, starts[span_idx] + offset, lengths[span_idx] - offset
        )
    ) + offset.astype(np.uint64)
    hashes[long_spans] += np.add.reduceat(
        splitmix64(block_hashes), sizes_to_offsets(n_extra_blocks)[:-1]
    )
    return splitmix64(hashes)


def hash_shingles(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every shingle of ``length`` consecutive words, indexed by the position of its first word."""
    shingles = word_hashes
    for shift in range(1, length):
        shingles = splitmix64(shingles[:-1]) + word_hashes[shift:]
    return shingles


def _newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return to_bytes_and_offsets(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        )
    )
