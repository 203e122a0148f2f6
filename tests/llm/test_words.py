"""Tests for text batching, tokenization and hashing, with regular expressions as the tokenization reference."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.batches import slice_by_size, map_texts
from tallyloom.llm.words import TokenizedTexts
from tests.llm.support import blank_separated

# Synthetic texts of letters, digits, whitespace and symbols that take one to four bytes in UTF-8.
TEXTS_STRATEGY = st.lists(
    st.text("aB1 \t\n\x00.,éÉ字’«。😀", max_size=30), min_size=1, max_size=5
)


def decode_words(tokenized):
    words = [
        tokenized.data[start:end].tobytes().decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    return [
        words[start:end] for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
    ]


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_words_and_offsets_match_regex_reference(texts):
    sliced = pa.array(["left out", *texts])[1:]
    assert decode_words(TokenizedTexts.between_blanks(sliced)) == list(
        map(blank_separated, texts)
    )
    tokenized = TokenizedTexts.alphanumeric(sliced)
    assert decode_words(tokenized) == [
        re.findall(r"\w+", text.lower()) for text in texts
    ]
    assert tokenized.code_points(tokenized.ends).tolist() == [
        match.end() for text in texts for match in re.finditer(r"\w+", text)
    ]


def test_hashes_distinguish_words_by_any_byte_or_length():
    words = [
        f"{'a' * prefix_len}b{chr(0) * suffix_len}"
        for prefix_len in range(40)
        for suffix_len in range(40)
    ]
    hashes = TokenizedTexts.between_blanks(
        pa.array([" ".join(words), " ".join(words[::-1])])
    ).hashes()
    assert len(set(hashes)) == len(words) and (hashes == hashes[::-1]).all()


def test_oversized_row_gets_its_own_slice():
    assert list(slice_by_size(np.array([0, 2, 3, 9, 0, 5]), 5)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs = spark.sql("SELECT string(unhex('41FF42')) AS text")
    assert docs.select(map_texts("text", pc.utf8_lower, "string")).first()[0] == "a�b"
