"""Shared test data and helpers for the corpus operator tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df, get_sample_dir

# Synthetic texts covering edge cases in whitespace, casing, Unicode scripts and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    " leading and trailing ",
    "The same row again.",
    "The same row again.",
    "THE SAME\tROW\nAGAIN.",
    "ÄÖÜ İstanbul ΟΔΟΣ Straße ǅ ﬁ e\u0301 \u0301x \u212a",
    "日本語のテキスト。 😀 👩‍👩‍👧 ok",
    "nul\x00byte \x00 \x1c \x7f \x85 a\xa0 b \xa0c \u2003 d\u3000e \ufeff \ufffd \U0010ffff",
    "a ▁ b▁ c ▁▁d   e",
    "it's <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41> 12345 ...!?",
    "ab" * 1500,
]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a two-partition DataFrame of the texts, with sequential ``doc_id`` values starting at 0."""
    return create_df(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).coalesce(2)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def load_sample_rows(name: str, scale: str = "sf0.001") -> list[dict]:
    """Load the rows of a sample table as dicts."""
    return pq.read_table(Path(get_sample_dir(scale)) / f"{name}.parquet").to_pylist()


def load_sample_texts(scale: str = "sf0.001") -> list[str]:
    """Load the sample document texts, ordered by ``doc_id``."""
    return [
        row["text"]
        for row in sorted(
            load_sample_rows("documents", scale), key=lambda row: row["doc_id"]
        )
    ]


def generate_text(rng: Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of ``n_words`` random synthetic words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def blank_separated(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def reference_prefix_report(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Compute the sorted prefix report rows by enumerating every prefix of each conversation's (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    rows = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        n_leaves = sum(not child_counts[node] for node in subtree)
        bytes_saved = sum(
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
            for node in subtree
            if node
        )
        node_position = (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        rows.append(
            (
                *node_position,
                len(ids),
                child_counts[prefix],
                n_leaves,
                bytes_saved,
                sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(rows)
