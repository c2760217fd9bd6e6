"""Bloom filters that isolate the few rows that need a shuffle, so the rest can skip it.

A filter is stored as a DataFrame of at most `WORDS` rows, so it can be broadcast regardless of the
number of keys. It has no false negatives, but its false positive rate rises as it fills. Matched
rows must therefore go through an exact step, and a saturated filter only affects performance.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    equal_null,
    lit,
    pmod,
    shiftright,
)

WORDS = 1 << 19
# Offsets of the 6-bit hash slices that select which bits to set. The low bits select the word.
BIT_OFFSETS = (40, 46, 52, 58)


def build_bloom_filter(df: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter from the 64-bit key hashes of `df`."""
    word_index, mask = _word_index_and_mask(key_hash)
    return df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))


def build_duplicate_key_bloom_filter(df: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter of the keys that occur more than once. Only hashes are shuffled."""
    counts = df.groupBy(key_hash.alias("hash")).count()
    return build_bloom_filter(counts.filter(col("count") > 1), col("hash"))


def split_by_bloom_filter(
    df: DataFrame, key_hash: Column, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into matched and unmatched rows. Each output reads both inputs independently."""
    word_index, mask = _word_index_and_mask(key_hash)
    joined_df = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_contain = equal_null(col("_bits").bitwiseAND(mask), mask)
    matched_df = joined_df.filter(might_contain)
    unmatched_df = joined_df.filter(~might_contain)
    return matched_df.drop(*bloom_filter.columns), unmatched_df.drop(
        *bloom_filter.columns
    )


def _word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in BIT_OFFSETS
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return pmod(key_hash, WORDS), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), bit_masks
    )
