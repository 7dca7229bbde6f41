"""A split-block Bloom filter of deal keys, stored as a table so that it has no size limit.

Spark's built-in Bloom filter is a single value assembled by one task. This one is split into blocks
of four 64-bit words. A key sets two bits in each word of one block, so the filter is built with a
grouped bitwise OR and probed with a join on the block number, both evenly distributed.
"""

from pyspark.sql import DataFrame

from deedmill.functions.sql import exprs, comma_separated
from deedmill.schema import DEAL_KEY

# 16 keys per 48-byte row is 3 bytes per key, with a false positive rate of about 1 in 700.
KEYS_PER_BLOCK = 16

_WORDS = ("word_0", "word_1", "word_2", "word_3")
FILTER_SCHEMA = comma_separated(
    f"{name} bigint" for name in ("block", *_WORDS, "blocks")
)


def _with_bit_masks(keys: DataFrame, num_blocks: int) -> DataFrame:
    """Add each key's ``block`` number and its bit mask for each word."""
    bits = [
        f"shiftleft(1L, CAST(shiftright(bit_hash, {6 * i}) & 63 AS int))"
        for i in range(8)
    ]
    masks = (
        f"{bits[i]} | {bits[i + 4]} AS {word}_mask" for i, word in enumerate(_WORDS)
    )
    return keys.selectExpr(
        *DEAL_KEY,
        f"pmod(xxhash64({comma_separated(DEAL_KEY)}), {num_blocks}L) AS block",
        f"xxhash64({comma_separated(reversed(DEAL_KEY))}) AS bit_hash",
    ).selectExpr("*", *masks)


def build_bloom_filter(keys: DataFrame) -> DataFrame:
    """Build a Bloom filter of (neighborhood, key_hash) pairs, sized by estimated distinct count."""
    num_keys = keys.selectExpr(
        f"approx_count_distinct(xxhash64({comma_separated(DEAL_KEY)}), 0.03)"
    ).first()[0]
    num_blocks = num_keys // KEYS_PER_BLOCK + 1
    agg_exprs = exprs(*(f"bit_or({word}_mask) AS {word}" for word in _WORDS))
    blocks = _with_bit_masks(keys, num_blocks).groupBy("block").agg(*agg_exprs)
    return blocks.selectExpr("*", f"{num_blocks}L AS blocks")


def probe_bloom_filter(keys: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag each distinct (neighborhood, key_hash) with ``maybe_seen``; false is definitely new."""
    first_row = bloom_filter.select("blocks").first()
    probes = _with_bit_masks(
        keys.select(*DEAL_KEY).distinct(), first_row[0] if first_row else 1
    )
    all_bits_set = " AND ".join(
        f"{word} & {word}_mask = {word}_mask" for word in _WORDS
    )
    return probes.join(bloom_filter, "block", "left").selectExpr(
        "neighborhood", "key_hash", f"({all_bits_set}) IS TRUE AS maybe_seen"
    )
