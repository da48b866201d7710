"""A blocked Bloom filter of payment ids, stored as a DataFrame so it can scale beyond a single machine.

Each id hashes to one block of eight 64-bit words and sets one bit per word (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). The filter is built with a grouped bitwise OR and probed by joining on the block.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.schemas import PAYMENT_KEY

WORD_COLUMNS = tuple(f"word_{i}" for i in range(8))
# About 13 bits per id, which gives a false positive rate of about 0.3%.
IDS_PER_BLOCK = 40


def build_bloom_filter(ids_df: DataFrame, expected_ids: int) -> DataFrame:
    """Build a Bloom filter of (merchant_id, event_id) pairs. It includes its block count, so it can be persisted."""
    num_blocks = expected_ids // IDS_PER_BLOCK + 1
    one = F.lit(1).cast("bigint")
    word_aggs = (
        F.bit_or(F.call_function("shiftleft", one, bit)).alias(word)
        for word, bit in _bit_masks().items()
    )
    return (
        ids_df.groupBy(_block_index(num_blocks).alias("block"))
        .agg(*word_aggs)
        .withColumn("blocks", F.lit(num_blocks).cast("bigint"))
    )


def probe_bloom_filter(ids_df: DataFrame, filter_df: DataFrame) -> DataFrame:
    """Return each distinct payment key with a `maybe_seen` flag. False is definitive; true needs an exact check."""
    size_row = filter_df.select("blocks").first()
    probes_df = (
        ids_df.select(*PAYMENT_KEY)
        .distinct()
        .withColumn("block", _block_index(size_row.blocks if size_row else 1))
    )
    all_bits_set = reduce(
        and_, (F.getbit(word, bit).eqNullSafe(1) for word, bit in _bit_masks().items())
    )
    return probes_df.join(filter_df, "block", "left").select(
        *PAYMENT_KEY, all_bits_set.alias("maybe_seen")
    )


def _block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), *PAYMENT_KEY), num_blocks)


def _bit_masks() -> dict[str, Column]:
    """Return the id's bit position in each word, taken from consecutive six-bit fields of a second hash."""
    key_hash = F.xxhash64(F.lit("bits"), *PAYMENT_KEY)
    return {
        word: F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i, word in enumerate(WORD_COLUMNS)
    }
