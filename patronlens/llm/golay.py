"""Fuzzy hashing with the binary Golay code: 64-bit values within Hamming distance 4 share at least one key.

The (23, 12) code is perfect: every 23-bit word is within three bits of exactly one of its 4,096
codewords. A segment's *indices* identify the codewords that it and its one-bit neighbours decode to,
either one or six in total. Two segments that differ in at most two bits share a neighbour, and therefore
an index. If they differ in one bit, each has the other's *primary* index, the one the segment itself decodes to.

A value is split into three segments. By the pigeonhole principle, four differing bits leave either

* one segment equal and at most two bits in another, which shares an index (a key of 33 or 34 bits), or
* one bit each in two segments and at most two in the third, so that all three share an index (36 bits).

The second case does not need every combination of indices. The first of the two segments has even parity
in exactly one of the values. That value emits only its primary index there, and the other value emits only
its primary index in the second segment, so they still share a key.

This yields about 117 keys per value. Two unrelated values share 0.00000036 keys on average.

A key without its last index is its *prefix* (the ``stem`` column). A value has far fewer prefixes than keys,
and equal keys have equal prefixes, so rows can be shuffled by prefix and expanded to keys after the shuffle.
"""

from __future__ import annotations

from functools import cache, reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
)

from patronlens.operators.frames import create_small_df

MAX_HAMMING_DISTANCE = 4

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, and its dimensions.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# Bit offset and width of each segment. Segments are zero-padded to a full word.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# A prefix family uses one equal segment, or two that each differ in one bit. Any other segment can be the suffix.
FAMILIES = ((0,), (1,), (2,), (0, 1), (0, 2), (1, 2))
SUFFIX_SEGMENTS = [
    [segment_idx for segment_idx in range(len(SEGMENTS)) if segment_idx not in family]
    for family in FAMILIES
]
# A prefix packs its family with a segment or two indices. A suffix packs a ``SUFFIX_SEGMENTS`` position with an index.
FAMILY_BITS = 3
STEM_BITS = FAMILY_BITS + 2 * INDEX_BITS
ENDING_BITS = 1 + INDEX_BITS


def explode_fuzzy_keys(df: DataFrame, column: str) -> DataFrame:
    """Explode each row into one row per fuzzy ``key`` of the value in ``column``."""
    return expand_prefixes_to_keys(explode_key_prefixes(df, column), column)


def explode_key_prefixes(df: DataFrame, column: str) -> DataFrame:
    """Explode each row into one row per key prefix (``stem``) of the value in ``column``."""
    decoded_df, segments = df, _split_segments(column)
    for segment_idx, segment in enumerate(segments):
        indices = expr("transform(changes, change -> upper_bits ^ change)")
        decoded_df = (
            _decode_word(decoded_df, segment)
            .withColumn(f"indices{segment_idx}", indices)
            .drop("changes")
        )

    def build_prefix_arrays(first: int, second: int | None = None) -> Column:
        """Build the two arrays whose Cartesian product forms a prefix family, at bit offsets 12 and 0."""
        if second is None:
            return struct(lit([0]).alias("high"), array(segments[first]).alias("low"))
        is_even = bit_count(segments[first]) % 2 == 0
        high = col(f"indices{first}")
        low = col(f"indices{second}")
        return struct(
            when(is_even, F.slice(high, 1, 1)).otherwise(high).alias("high"),
            when(is_even, low).otherwise(F.slice(low, 1, 1)).alias("low"),
        )

    families = [build_prefix_arrays(*family) for family in FAMILIES]
    prefixes_df = decoded_df.select(
        *df.columns, posexplode(array(*families)).alias("family", "lists")
    )
    for field in ("high", "low"):
        prefixes_df = prefixes_df.withColumn(field, explode(f"lists.{field}"))
    return prefixes_df.select(
        _pack_indices("family", "high", "low").alias("stem"), *df.columns
    )


def expand_prefixes_to_keys(prefixes_df: DataFrame, column: str) -> DataFrame:
    """Expand each row of ``explode_key_prefixes`` into one row per ``key`` with that prefix.

    Any bits the caller has set above ``STEM_BITS`` become part of the key.
    """
    family = shiftright("stem", 2 * INDEX_BITS).bitwiseAND((1 << FAMILY_BITS) - 1)
    segments = _split_segments(column)
    suffixes = [
        when(family == family_id, array(*[segments[i] for i in segment_ids]))
        for family_id, segment_ids in enumerate(SUFFIX_SEGMENTS)
    ]
    segments_df = prefixes_df.select(
        "*", posexplode(coalesce(*suffixes)).alias("place", "segment")
    )
    decoded_df = _decode_word(segments_df, col("segment")).withColumn(
        "change", explode("changes")
    )
    key = shiftleft("stem", ENDING_BITS) + _pack_indices(
        "place", expr("upper_bits ^ change")
    )
    return decoded_df.select(key.alias("key"), *prefixes_df.drop("stem").columns)


def get_key_prefix(key: Column | str) -> Column:
    return shiftright(key, ENDING_BITS)


@cache
def decoding_table() -> list[tuple[int, list[int]]]:
    """Map each syndrome to the XOR masks that turn a word's upper 12 bits into its indices, primary index first."""
    errors = [
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(WORD_BITS), weight)
    ]
    error_by_syndrome = {syndrome(error): error for error in errors}
    syndrome_by_flip = {
        flip: syndrome(flip) for flip in errors if flip.bit_count() <= 1
    }
    return [
        (
            word_syndrome,
            list(
                dict.fromkeys(
                    (flip ^ error_by_syndrome[word_syndrome ^ flip_syndrome])
                    >> CHECK_BITS
                    for flip, flip_syndrome in syndrome_by_flip.items()
                )
            ),
        )
        for word_syndrome in sorted(error_by_syndrome)
    ]


def syndrome(word: int) -> int:
    """Return the word's polynomial modulo the generator polynomial, which is 0 for codewords."""
    while word >> CHECK_BITS:
        word ^= GENERATOR_POLYNOMIAL << (
            word.bit_length() - GENERATOR_POLYNOMIAL.bit_length()
        )
    return word


def _split_segments(column: str) -> list[Column]:
    return [
        shiftrightunsigned(column, offset).bitwiseAND((1 << width) - 1)
        for offset, width in SEGMENTS
    ]


def _decode_word(df: DataFrame, word: Column) -> DataFrame:
    """Add the word's ``upper_bits`` and the XOR masks (``changes``) that turn them into its indices."""
    # The lookup table is small enough to broadcast: one row for each of the 2,048 syndromes.
    lookup_df = broadcast(
        create_small_df(
            df.sparkSession, decoding_table(), "syndrome int, changes array<bigint>"
        )
    )
    columns = {
        "syndrome": _syndrome_column(word),
        "upper_bits": shiftright(word, CHECK_BITS),
    }
    return df.withColumns(columns).join(lookup_df, "syndrome")


def _pack_indices(*fields: Column | str) -> Column:
    """Bit-pack the fields into one integer, ``INDEX_BITS`` apart, most significant first."""
    return reduce(
        add,
        [
            shiftleft(field, position * INDEX_BITS)
            for position, field in enumerate(reversed(fields))
        ],
    )


def _syndrome_column(word: Column) -> Column:
    """Compute the syndrome as a column. It is linear in the word, so each bit is the parity of the masked word."""
    bits = []
    for position in range(CHECK_BITS):
        mask = sum(
            1 << bit for bit in range(WORD_BITS) if syndrome(1 << bit) >> position & 1
        )
        bits.append(shiftleft(bit_count(word.bitwiseAND(mask)).bitwiseAND(1), position))
    return reduce(add, bits)
