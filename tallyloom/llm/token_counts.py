"""Compute exact token counts without shuffling the text or tokenizing most of it.

A text's token count is the sum over its pre-tokens. Frequent pre-tokens are looked up in a compact broadcast table. The
rest go through a per-worker cache, and only cache misses reach the tokenizer.

Finding the frequent pre-tokens does not shuffle them either: each task keeps one fixed-size sketch of all its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyloom.llm.batches import (
    map_texts,
    sizes_to_offsets,
    broadcast_with_worker_cache,
    to_bytes_and_offsets,
    slice_by_bytes,
)
from tallyloom.llm.expressions import text_of
from tallyloom.llm.pre_tokens import (
    WordCache,
    validate_word_independence,
    split_pre_tokens,
)
from tallyloom.llm.tree_merge import tree_aggregate
from tallyloom.llm.words import read_uint64_prefixes, splitmix64

SLICE_BYTES = 4 << 20
# Each slot stores the pre-token itself (15 bytes plus its length), so hash collisions cannot cause false hits.
KEY_BYTES = 15
SLOT = np.dtype([("head", "<u8"), ("tail", "<u8"), ("n_tokens", "<u2")])
TALLY = np.dtype([("head", "<u8"), ("tail", "<u8"), ("count", "<i8")])
# Keep the load factor low so that few frequent pre-tokens are dropped by slot collisions.
SLOTS_PER_ENTRY = 4


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    table_slots: int = 1 << 18,
) -> DataFrame:
    """Add or overwrite the ``n_tokens`` column, using a SentencePiece ``.model`` or a ``.json`` tokenizer file.

    BOS, EOS and padding tokens are not counted, and texts are never truncated. Null and empty texts count as 0, and
    duplicate rows are each counted. The lookup table has ``table_slots`` 18-byte slots, populated by a first pass over
    all texts. Its size only affects speed; counts are always exact. Empty input produces empty output.
    """
    tokenizer_args = (
        tokenizer_path.endswith(".json"),
        Path(tokenizer_path).read_bytes(),
    )
    tokenizer = WordTokenizer(*tokenizer_args)
    frequent_pre_tokens = _find_frequent_pre_tokens(
        docs.select(text_of(text_col)), tokenizer.lead, table_slots // SLOTS_PER_ENTRY
    )
    table = build_table(
        frequent_pre_tokens, tokenizer.lengths(frequent_pre_tokens), table_slots
    )
    get_counter = broadcast_with_worker_cache(
        docs.sparkSession,
        (tokenizer_args, table),
        lambda payload: TokenCounter(WordTokenizer(*payload[0]), payload[1]),
    )
    return docs.withColumn(
        "n_tokens",
        map_texts(
            text_col, lambda texts: get_counter().count(texts), "bigint", SLICE_BYTES
        ),
    )


class WordTokenizer:
    """Wrapper for a Hugging Face or SentencePiece tokenizer. ``lead`` is the prefix it implicitly adds to a text."""

    def __init__(self, is_json: bool, model_bytes: bytes):
        if is_json:
            hf_tokenizer = Tokenizer.from_buffer(model_bytes)
            hf_tokenizer.no_truncation()
            hf_tokenizer.no_padding()
            self.lead = ""
            self.encode = lambda words: [
                hf_tokenizer.encode(word, add_special_tokens=False).ids
                for word in words
            ]
        else:
            processor = SentencePieceProcessor(model_proto=model_bytes)
            self.lead = " " if processor.normalize("a") != "a" else ""
            self.encode = lambda words: processor.encode(words, num_threads=1)
        validate_word_independence(lambda text: self.encode([text])[0], self.lead)

    def lengths(self, pre_tokens: list[str]) -> list[int]:
        """Return the token count of each pre-token, taken from a text prefixed with ``lead``."""
        words = [pre_token.removeprefix(self.lead) for pre_token in pre_tokens]
        return list(map(len, self.encode(words))) if words else []


class TokenCounter:
    """Per-worker token counter with a two-tier lookup: the broadcast table, then a local cache."""

    def __init__(self, tokenizer: WordTokenizer, table: np.ndarray):
        self.lead = tokenizer.lead
        self.table = table
        self.cache = WordCache(tokenizer.lengths, pa.int64())

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, self.lead)
        )
        pre_tokens, text_offsets = split_pre_tokens(prefixed_texts)
        heads, tails, slot_idx = _compute_cache_keys(pre_tokens, len(self.table))
        slots = self.table.take(slot_idx)
        lengths = slots["n_tokens"].astype(np.int64)
        miss_idx = np.flatnonzero((slots["head"] != heads) | (slots["tail"] != tails))
        lengths[miss_idx] = self.cache.lookup(pre_tokens.take(miss_idx))
        return pa.array(np.diff(sizes_to_offsets(lengths)[text_offsets]))


def build_table(pre_tokens: list[str], lengths: list[int], n_slots: int) -> np.ndarray:
    """Build a hash table of token counts for pre-tokens of up to 15 bytes. On a collision, the first one is kept."""
    heads, tails, slot_idx = _compute_cache_keys(
        pa.array(pre_tokens, pa.string()), n_slots
    )
    occupied_slots, first_idx = np.unique(slot_idx, return_index=True)
    table = np.zeros(n_slots, SLOT)
    table[occupied_slots] = np.rec.fromarrays(
        [heads, tails, np.array(lengths, np.int64)], dtype=SLOT
    )[first_idx]
    return table


def _compute_cache_keys(
    pre_tokens: pa.Array, n_slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each key's two halves and slot index. Oversized pre-tokens get a length that matches no stored key."""
    data, offsets = to_bytes_and_offsets(pre_tokens)
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), KEY_BYTES + 1)
    heads = read_uint64_prefixes(data, starts, sizes)
    tails = read_uint64_prefixes(data, starts + 8, sizes - 8) << 8 | sizes.astype(
        np.uint64
    )
    return (
        heads,
        tails,
        (splitmix64(heads + splitmix64(tails)) % n_slots).astype(np.int64),
    )


def _find_frequent_pre_tokens(texts: DataFrame, prefix: str, limit: int) -> list[str]:
    """Return up to ``limit`` short pre-tokens, most frequent first, including all with a share above 1 / (limit + 1).

    Uses a Misra-Gries sketch: when it exceeds the limit, the (limit + 1)-th largest count is subtracted from all
    counts. The guarantee holds for any merge order (Agarwal et al., 2012).
    """

    def count_pre_tokens(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for row_slice in slice_by_bytes(batch[0], SLICE_BYTES):
            pre_tokens, _ = split_pre_tokens(
                pc.utf8_replace_slice(batch[0][row_slice], 0, 0, prefix)
            )
            value_counts = pc.value_counts(
                pre_tokens.filter(
                    pc.less_equal(pc.binary_length(pre_tokens), KEY_BYTES)
                )
            )
            heads, tails, _ = _compute_cache_keys(value_counts.field("values"), 1)
            yield np.rec.fromarrays(
                [heads, tails, value_counts.field("counts")], dtype=TALLY
            )

    def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = np.concatenate([left, right])
        _, first_idx, inverse_idx = np.unique(
            combined["head"] + splitmix64(combined["tail"]),
            return_index=True,
            return_inverse=True,
        )
        merged = combined[first_idx]
        merged["count"] = np.bincount(inverse_idx, combined["count"])
        if len(merged) > limit:
            merged["count"] -= np.partition(merged["count"], -limit - 1)[-limit - 1]
        return merged[merged["count"] > 0]

    sketch = np.sort(
        tree_aggregate(texts, count_pre_tokens, merge_sketches, np.zeros(0, TALLY)),
        order="count",
    )[::-1].tolist()
    return [
        (head | tail >> 8 << 64).to_bytes(KEY_BYTES, "little")[: tail & 0xFF].decode()
        for head, tail, _ in sketch
    ]
