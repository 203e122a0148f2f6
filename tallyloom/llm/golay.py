"""LSH keys based on the binary Golay code: fingerprints within Hamming distance 3 always share a key.

The Golay code is perfect: each 23-bit word decodes to exactly one of 4,096 codewords. Decoding a word and its 23
single-bit neighbours yields one or six codewords. Two words that differ in at most two bits share one of those, namely
the codeword of the intermediate word.

A fingerprint is treated as a circular sequence of four 16-bit guards, each followed by a 23-bit segment. Three bit
errors leave at least one guard error-free. If that guard's segment contains all three, a second guard is error-free as
well, and continuing the rotation reaches an error-free guard whose segment contains at most two. Each key therefore
combines a guard with a codeword of its segment.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
)

from tallyloom.llm.expressions import nested_literal

MAX_DISTANCE = 3
GUARD_BITS = 16
SEGMENT_BITS = 23
INDEX_BITS = 12
CHECK_BITS = 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101


def compute_syndrome(word: int) -> int:
    """Return a 23-bit word modulo the generator polynomial: 0 for codewords, whose top 12 bits are their index."""
    while word >> CHECK_BITS:
        word ^= GENERATOR_POLYNOMIAL << (
            word.bit_length() - GENERATOR_POLYNOMIAL.bit_length()
        )
    return word


def build_correction_table() -> list[list[int]]:
    """For each syndrome, list the XOR masks that map a word's top 12 bits to the indices of its nearby codewords."""
    masks = [1 << position for position in range(SEGMENT_BITS)]
    error_by_syndrome = {
        compute_syndrome(sum(bits)): sum(bits)
        for weight in range(4)
        for bits in combinations(masks, weight)
    }
    flip_syndromes = {flip: compute_syndrome(flip) for flip in (0, *masks)}
    return [
        sorted(
            {
                (flip ^ error_by_syndrome[syndrome ^ delta]) >> CHECK_BITS
                for flip, delta in flip_syndromes.items()
            }
        )
        for syndrome in range(1 << CHECK_BITS)
    ]


def explode_lsh_keys(fingerprints_df: DataFrame) -> DataFrame:
    """Explode each bigint ``fingerprint`` into 4 to 24 rows, one per LSH ``key``."""
    bits = col("fingerprint")
    rotations = [
        shiftrightunsigned(bits, n).bitwiseOR(shiftleft(bits, -n % 64))
        for n in range(0, 64, GUARD_BITS)
    ]
    rotated_df = fingerprints_df.select(
        "fingerprint", posexplode(array(*rotations)).alias("turn", "ring")
    )

    guard = col("ring").bitwiseAND((1 << GUARD_BITS) - 1)
    parity = (
        shiftright("ring", GUARD_BITS).bitwiseAND((1 << CHECK_BITS) - 1).cast("int")
    )
    index = (
        shiftright("ring", GUARD_BITS + CHECK_BITS)
        .bitwiseAND((1 << INDEX_BITS) - 1)
        .cast("int")
    )
    parity_table = nested_literal(
        [compute_syndrome(i << CHECK_BITS) for i in range(1 << INDEX_BITS)],
        "array<int>",
    )
    corrections = nested_literal(build_correction_table(), "array<array<int>>")[
        parity_table[index].bitwiseXOR(parity)
    ]
    raw_key = shiftleft(shiftleft("turn", GUARD_BITS) + guard, INDEX_BITS) + index
    exploded_df = rotated_df.select(
        "fingerprint", raw_key.alias("key"), explode(corrections).alias("correction")
    )
    return exploded_df.select(
        col("key").bitwiseXOR(col("correction")).alias("key"), "fingerprint"
    )
