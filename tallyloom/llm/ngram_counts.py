"""Compute corpus-wide n-gram counts and look them up for every token, without pruning or exploding tokens into rows.

Documents are packed into blocks of a few megabytes. For each n-gram order, a block sends its distinct n-grams and their
local counts to shards partitioned by hash range, and each shard responds with the global totals in request order. Even
the most frequent n-gram is therefore shuffled only once per block, and a task holds one block or one shard at a time.
When there are very many blocks, intermediate relays pre-aggregate the requests to limit the fan-in of each shard.

Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tallyloom.llm.batches import (
    to_binary_array,
    lists,
    sizes_to_offsets,
    to_bytes_and_offsets,
    slice_by_bytes,
)
from tallyloom.llm.varints import decode_varints, encode_varints
from tallyloom.llm.words import TokenizedTexts, splitmix64
from tallyloom.operators.reshape import union_all
from tallyloom.runtime import materialize, releasing_shuffles

BLOCK_BYTES = 4 << 20
SHARD_TOKENS = 1 << 20
# Approximate maximum number of requests per shard or relay.
MAX_SENDERS = 1 << 16
# Sentinel word hashes for the end of a text and for the context of its first token.
END, START = np.uint64(1), np.uint64(2)
REQUESTS_TYPE = "block bigint, shard bigint, keys binary, counts binary"
ANSWERS_TYPE = "block bigint, shard bigint, totals binary, n_seen bigint"
TOTALS_TYPE = "block bigint, n int, totals binary, n_seen bigint"


@dataclass(frozen=True)
class TokenBlock:
    """A block of documents whose concatenated tokens are encoded as indices into a sorted block-local vocabulary."""

    ids: pa.Array
    trains: np.ndarray
    lengths: np.ndarray
    vocabulary: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, table: pa.Table | pa.RecordBatch, row: int = 0) -> TokenBlock:
        ids, is_train, lengths = (
            table[name][row].values for name in ("ids", "trains", "lengths")
        )
        vocabulary_deltas, tokens = (
            _decompress_int64(table[name][row].as_py())
            for name in ("vocabulary", "tokens")
        )
        return cls(
            ids,
            np.asarray(is_train),
            np.asarray(lengths),
            np.cumsum(vocabulary_deltas.view(np.uint64)),
            tokens,
        )

    @property
    def starts(self) -> np.ndarray:
        """The offset of each document's first token."""
        return sizes_to_offsets(self.lengths)[:-1]

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the n-gram that ends at each token."""
        if n == 1:
            return self.vocabulary, self.tokens
        hashes = word_hashes = self.vocabulary[self.tokens]
        for _ in range(1, n):
            contexts = np.roll(hashes, 1)
            contexts[self.starts] = START
            hashes = splitmix64(contexts) + word_hashes
        return np.unique(hashes, return_inverse=True)


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized blocks, each with ``totals``: the training-set counts of its distinct n-grams for every order."""

    blocks: DataFrame
    n_train_docs: int
    n_train_tokens: int
    n_train_types: int

    def map_blocks(
        self, func: Callable[[TokenBlock, list[np.ndarray]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and its counts (in ascending n-gram order) and return the resulting rows."""

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, totals in enumerate(batch["totals"]):
                    yield from func(
                        TokenBlock.read(batch, row),
                        list(map(_decompress_int64, totals.as_py())),
                    ).to_batches()

        return self.blocks.mapInArrow(process_batches, schema)


def count_ngrams(
    docs: DataFrame,
    order: int,
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> CountedCorpus:
    """Count all n-grams up to ``order`` in the rows where ``trains`` is true.

    ``docs`` has the columns ``id``, ``text`` and ``trains``. Each text is split on ASCII whitespace, its ASCII letters
    are lower-cased, and an end token is appended.
    """
    doc_fields_ddl = (
        f"ids array<{docs.dtypes[0][1]}>, trains array<boolean>, lengths array<bigint>"
    )
    packed_df = docs.mapInArrow(
        partial(_make_blocks, block_bytes),
        f"{doc_fields_ddl}, vocabulary binary, tokens binary",
    )
    blocks = materialize(packed_df.withColumn("block", monotonically_increasing_id()))
    doc_lengths_df = blocks.select(inline(arrays_zip("trains", "lengths")))
    stats = doc_lengths_df.selectExpr(
        "sum(lengths)", "count_if(trains)", "sum(IF(trains, lengths, 0))"
    ).first()
    n_tokens, n_train_docs, n_train_tokens = (value or 0 for value in stats)

    totals_by_order, n_blocks = [], blocks.count()
    # Process the highest order first, so the largest shuffle is released before the other results take up storage.
    for n in range(order, 0, -1):
        requests = blocks.mapInArrow(
            partial(_build_count_requests, n, n_tokens // shard_tokens + 1),
            REQUESTS_TYPE,
        )
        responses = _resolve_count_requests(requests, n_blocks)
        with releasing_shuffles(docs.sparkSession):
            totals_by_order.append(
                materialize(
                    responses.groupBy("block").applyInArrow(
                        _make_gather_fn(n), TOTALS_TYPE
                    )
                )
            )
    n_types = totals_by_order[-1].agg(F.sum("n_seen")).first()[0] or 0
    return CountedCorpus(
        _join_block_totals(blocks, union_all(totals_by_order)),
        n_train_docs,
        n_train_tokens,
        n_types,
    )


def _join_block_totals(blocks: DataFrame, totals: DataFrame) -> DataFrame:
    """Join each block with its totals and materialize the result. This is the only shuffle of the blocks."""

    def append_totals(block_table: pa.Table, block_totals: pa.Table) -> pa.Table:
        return block_table.append_column(
            "totals",
            lists(
                block_totals.sort_by("n")["totals"].combine_chunks(),
                [0, len(block_totals)],
            ),
        )

    cogrouped = blocks.groupBy("block").cogroup(
        totals.toDF("owner", *totals.columns[1:]).groupBy("owner")
    )
    with releasing_shuffles(blocks.sparkSession):
        return materialize(
            cogrouped.applyInArrow(
                append_totals, f"{blocks.schema.toDDL()}, totals array<binary>"
            )
        )


def _make_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], block_bytes):
            docs = batch[row_slice]
            words = TokenizedTexts.between_blanks(docs["text"])
            vocabulary, tokens = np.unique(
                np.insert(words.hashes(), words.offsets[1:], END), return_inverse=True
            )
            fields = {
                "ids": docs["id"],
                "trains": docs["trains"],
                "lengths": np.diff(words.offsets) + 1,
            }
            doc_columns = {
                name: lists(values, [0, len(docs)]) for name, values in fields.items()
            }
            vocabulary_deltas = np.diff(vocabulary, prepend=np.uint64(0))
            yield pa.record_batch(
                {
                    **doc_columns,
                    "vocabulary": [_compress_int64(vocabulary_deltas)],
                    "tokens": [_compress_int64(tokens)],
                }
            )


def _build_count_requests(
    n: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one request per block and shard, with the block's n-grams in that shard and their local training counts."""
    for batch in batches:
        for row, block_id in enumerate(batch["block"].to_pylist()):
            block = TokenBlock.read(batch, row)
            keys, key_indices = block.ngrams(n)
            counts = np.bincount(
                key_indices[np.repeat(block.trains, block.lengths)], minlength=len(keys)
            )
            shards, shard_starts = np.unique(
                ((keys >> 32) * n_shards >> 32).astype(np.int64), return_index=True
            )
            offsets = np.append(shard_starts, len(keys))
            payload = {
                "keys": to_binary_array(keys, offsets),
                "counts": encode_varints(counts, offsets),
            }
            yield pa.record_batch(
                {"block": np.full(len(shards), block_id), "shard": shards, **payload}
            )


def _resolve_count_requests(requests: DataFrame, n_senders: int) -> DataFrame:
    """Return the totals for each request. Above ``MAX_SENDERS``, relays merge requests and fan out the responses."""
    if n_senders <= MAX_SENDERS:
        return requests.groupBy("shard").applyInArrow(
            _answer_shard_requests, ANSWERS_TYPE
        )
    n_relays = -(-n_senders // MAX_SENDERS)
    relay_groups = requests.withColumn(
        "relay", pmod(xxhash64("block"), lit(n_relays))
    ).groupBy("relay", "shard")
    relay_responses = _resolve_count_requests(
        relay_groups.applyInArrow(_merge_relay_requests, REQUESTS_TYPE), n_relays
    ).toDF("owner", "part", "totals", "n_seen")
    return relay_groups.cogroup(
        materialize(relay_responses).groupBy("owner", "part")
    ).applyInArrow(_fan_out_response, ANSWERS_TYPE)


def _sum_ngram_counts(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-gram keys, each requested key's index into them, and the summed count per key."""
    keys, key_indices = np.unique(
        to_bytes_and_offsets(requests["keys"].combine_chunks())[0].view(np.uint64),
        return_inverse=True,
    )
    return (
        keys,
        key_indices,
        np.bincount(key_indices, decode_varints(requests["counts"])).astype(np.int64),
    )


def _build_responses(requests: pa.Table, totals: np.ndarray, n_seen: int) -> pa.Table:
    """Build one response per request. Only the first carries ``n_seen``, the shard's distinct training n-gram count."""
    offsets = sizes_to_offsets(pc.binary_length(requests["keys"]).to_numpy() // 8)
    responses = requests.select(["block", "shard"]).append_column(
        "totals", encode_varints(totals, offsets)
    )
    return responses.append_column(
        "n_seen", pa.array(np.where(np.arange(len(requests)) == 0, n_seen, 0))
    )


def _answer_shard_requests(requests: pa.Table) -> pa.Table:
    _, key_indices, totals = _sum_ngram_counts(requests)
    return _build_responses(requests, totals[key_indices], np.count_nonzero(totals))


def _merge_relay_requests(requests: pa.Table) -> pa.Table:
    keys, _, counts = _sum_ngram_counts(requests)
    offsets = np.array([0, len(keys)])
    payload = {
        "keys": to_binary_array(keys, offsets),
        "counts": encode_varints(counts, offsets),
    }
    return pa.table(
        {"block": requests["relay"][:1], "shard": requests["shard"][:1], **payload}
    )


def _fan_out_response(requests: pa.Table, answer: pa.Table) -> pa.Table:
    return _build_responses(
        requests,
        decode_varints(answer["totals"])[_sum_ngram_counts(requests)[1]],
        answer["n_seen"][0].as_py(),
    )


def _make_gather_fn(n: int) -> Callable[[pa.Table], pa.Table]:
    def gather_totals(responses: pa.Table) -> pa.Table:
        totals = decode_varints(responses.sort_by("shard")["totals"])
        key_columns = {"block": responses["block"][:1], "n": pa.array([n], pa.int32())}
        return pa.table(
            {
                **key_columns,
                "totals": [_compress_int64(totals)],
                "n_seen": [responses["n_seen"].to_numpy().sum()],
            }
        )

    return gather_totals


def _compress_int64(values: np.ndarray) -> bytes:
    """Compress 64-bit integers with zstd, splitting them into byte planes so unused high bytes take almost no space."""
    byte_planes = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def _decompress_int64(packed: bytes) -> np.ndarray:
    byte_planes = pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd")
    return (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.int64)
        .ravel()
    )
