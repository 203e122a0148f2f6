"""BPE encoding and decoding that matches the output of the ``tokenizers`` library for the same JSON file.

For each slice, a task encodes only the distinct words missing from its worker's cache. The library is used only for
normalization and pre-tokenization; merges are applied by ``merge_tree``. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce
from tokenizers import Tokenizer

from tallyloom.llm.batches import (
    to_binary_array,
    slice_by_size,
    lists,
    map_texts,
    sizes_to_offsets,
    broadcast_with_worker_cache,
    to_bytes_and_offsets,
    to_struct_array,
)
from tallyloom.llm.expressions import column, with_struct_fields
from tallyloom.llm.merge_tree import MergeTable
from tallyloom.llm.pre_tokens import (
    WordCache,
    validate_word_independence,
    split_pre_tokens,
)
from tallyloom.runtime import apply_defaults

# Larger slices contain more duplicate words, which only need to be encoded once.
SLICE_BYTES = 2 << 20
SLICE_TOKENS = 1 << 20
# Token ids and decoded text add up to more than the input, and each worker and the JVM hold a batch of all three.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Byte-level vocabularies map these bytes to themselves, and the rest, in order, to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add or replace ``token_ids`` using a byte-level BPE tokenizer, with or without an end-of-word suffix.

    No special tokens are added, and no truncation or padding is applied. A special token that appears in the text is
    encoded as that token. Null and empty texts produce no tokens. Texts and words of any length are encoded in full,
    and duplicate rows are preserved. Empty input produces empty output.
    """
    apply_defaults(docs.sparkSession, BATCH_SETTINGS)
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession, _read_tokenizer_json(tokenizer_path), BpeEncoder
    )
    ids = map_texts(
        text_col, lambda texts: get_encoder().encode(texts), "array<int>", SLICE_BYTES
    )
    return docs.withColumn("token_ids", ids)


def decode(
    encoded_df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` with the text of the token ids, keeping special tokens.

    A byte-level decoder restores the text; if the tokenizer has no decoder, tokens are joined with spaces. Null and
    unknown ids are skipped, and a null list decodes to an empty string.
    """
    apply_defaults(encoded_df.sparkSession, BATCH_SETTINGS)
    get_decoder = broadcast_with_worker_cache(
        encoded_df.sparkSession, _read_tokenizer_json(tokenizer_path), BpeDecoder
    )

    def decode_batch(ids: pa.Array) -> pa.Array:
        return get_decoder().decode(ids)

    ids = coalesce(column(ids_col), array())
    return encoded_df.withColumn("decoded", arrow_udf(decode_batch, "string")(ids))


def round_trip(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in a single UDF, using half as many Python workers as chaining ``encode`` and ``decode``.

    Adds or replaces ``decoded`` and ``packed_ids``, which holds the ids as little-endian uint32, the token file format.
    Null and empty texts produce no ids and an empty string. Texts of any length are encoded in full, and duplicate
    rows are preserved. Empty input produces empty output.
    """
    apply_defaults(docs.sparkSession, BATCH_SETTINGS)
    tokenizer_json = _read_tokenizer_json(tokenizer_path)
    get_codec = broadcast_with_worker_cache(
        docs.sparkSession,
        tokenizer_json,
        lambda payload: (BpeEncoder(payload), BpeDecoder(payload)),
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoder, decoder = get_codec()
        ids = encoder.encode(texts)
        packed = to_binary_array(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        )
        return to_struct_array(packed_ids=packed, decoded=decoder.decode(ids))

    return with_struct_fields(
        docs,
        map_texts(
            text_col,
            encode_and_decode,
            "struct<packed_ids:binary,decoded:string>",
            SLICE_BYTES,
        ),
    )


class BpeEncoder:
    """BPE encoder that stores the vocabulary and merges as arrays and caches encoded words."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        vocabulary = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        merge_pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        n_ids = max([*vocabulary.values(), *self.special_ids.values()]) + 1
        self.merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merge_pairs],
            n_ids,
        )
        self.inner_ids, self.final_ids = np.zeros(
            (2, max(map(ord, CHAR_TO_BYTE)) + 1), np.int64
        )
        for char in CHAR_TO_BYTE:
            self.inner_ids[ord(char)], self.final_ids[ord(char)] = (
                vocabulary[char],
                vocabulary[char + suffix],
            )
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.normalise = (
            str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
        )
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.cache = WordCache(self._encode_words, pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pre_tokens, text_offsets = split_pre_tokens(texts)
        ids, offsets = to_bytes_and_offsets(self.cache.lookup(pre_tokens))
        return lists(ids.view(np.int32), offsets[text_offsets] // 4)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        pieces = []
        word_offsets = [0]
        special_id_by_piece = {}
        for word in words:
            for part in self.specials.split(word):
                if part in self.special_ids:
                    # Any single-symbol piece works as a placeholder, since no merges apply to it.
                    special_id_by_piece[len(pieces)] = self.special_ids[part]
                    pieces.append("!")
                else:
                    pieces += [piece for piece, _ in self.split(self.normalise(part))]
            word_offsets.append(len(pieces))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        last_indices = np.cumsum(lengths) - 1
        symbols = self.inner_ids[code_points]
        symbols[last_indices] = self.final_ids[code_points[last_indices]]
        symbols[last_indices[list(special_id_by_piece)]] = list(
            special_id_by_piece.values()
        )
        tokens, offsets = self.merges.merge(symbols, lengths)
        return (
            to_binary_array(tokens.astype(np.int32), offsets[word_offsets])
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


class BpeDecoder:
    """BPE decoder that stores tokens in an array indexed by token id."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self.byte_level = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self.is_known = np.zeros(max(id_to_token) + 2, bool)
        self.is_known[list(id_to_token)] = True
        self.tokens = pa.array(
            [
                self._bytes(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        slices = slice_by_size(pc.list_value_length(ids).to_numpy(), SLICE_TOKENS)
        return pa.chunked_array(
            [self._decode(ids[row_slice]) for row_slice in slices], pa.string()
        ).combine_chunks()

    def _decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy().clip(-1, len(self.tokens))
        known_mask = self.is_known[flat_ids]
        offsets = sizes_to_offsets(known_mask)[
            sizes_to_offsets(pc.list_value_length(ids).to_numpy())
        ]
        joined = pc.binary_join(
            lists(self.tokens.take(flat_ids[known_mask]), offsets),
            b"" if self.byte_level else b" ",
        )
        if self.byte_level:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        return joined.cast(pa.string())

    def _bytes(self, token: str) -> bytes:
        is_mapped = self.byte_level and all(char in CHAR_TO_BYTE for char in token)
        return bytes(map(CHAR_TO_BYTE.get, token)) if is_mapped else token.encode()


def _read_tokenizer_json(path: str) -> str:
    """Return the contents of a tokenizer file, rejecting features that this module would encode incorrectly."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = config["model"]
    added_tokens = config["added_tokens"]
    feature_checks = {
        "a model other than BPE": model["type"] != "BPE",
        "no byte-level pre-tokenizer": '"ByteLevel"'
        not in json.dumps(config["pre_tokenizer"]),
        "a decoder other than the byte-level one": config["decoder"]
        and config["decoder"]["type"] != "ByteLevel",
        "an added token with a space": any(
            " " in token["content"] for token in added_tokens
        ),
        **{option: model.get(option) for option in UNSUPPORTED_MODEL_OPTIONS},
        **{
            option: any(token[option] for token in added_tokens)
            for option in UNSUPPORTED_TOKEN_OPTIONS
        },
    }
    if unsupported := [
        feature for feature, is_present in feature_checks.items() if is_present
    ]:
        raise ValueError(
            f"The tokenizer {path} is not supported: it has {', '.join(unsupported)}"
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    validate_word_independence(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    )
    return tokenizer_json
