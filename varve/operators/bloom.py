"""A split-block Bloom filter stored as a DataFrame (Putze, Sanders and Singler, 2007).

Each key hashes to one block of eight 64-bit words and sets one bit per word. The filter is built
with an aggregation and probed with a join, so no single task has to hold all of it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from varve.functions.values import all_of, bit_mask
from varve.operators.joins import splittable_join

_WORD_COLUMNS = [f"_word{position}" for position in range(8)]
BLOCK_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("_block", *_WORD_COLUMNS)]
)

# 12.8 bits per key gives a false positive rate of about 0.3%.
KEYS_PER_BLOCK = 40


def required_block_count(key_count: int) -> int:
    return max(1, math.ceil(key_count / KEYS_PER_BLOCK))


@dataclass(frozen=True)
class BloomFilter:
    on: Sequence[str]
    block_count: int
    blocks: DataFrame

    @classmethod
    def of(cls, keys: DataFrame, on: Sequence[str], key_count: int) -> BloomFilter:
        """Build a filter for up to `key_count` keys. Probes must have the same column types."""
        block_count = required_block_count(key_count)
        words = [
            F.bit_or(mask).alias(word)
            for word, mask in zip(_WORD_COLUMNS, _bit_masks(on))
        ]
        return cls(on, block_count, keys.groupBy(_block(on, block_count)).agg(*words))

    def flag(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean membership column, with rare false positives and no false negatives."""
        probes = df.select("*", _block(self.on, self.block_count))
        joined = splittable_join(
            probes, self.blocks, ["_block"], lookup_rows=self.block_count
        )
        masks = _bit_masks(self.on)
        hit = all_of(
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in zip(_WORD_COLUMNS, masks)
        )
        return joined.select(
            *df.columns, F.coalesce(hit, F.lit(False)).alias(output_col)
        )


def _block(on: Sequence[str], block_count: int) -> Column:
    return F.pmod(F.xxhash64(*on), F.lit(block_count)).alias("_block")


def _bit_masks(on: Sequence[str]) -> list[Column]:
    """Return a single-bit mask per word, each derived from six bits of a second hash."""
    bit_hash = F.xxhash64(F.lit("bits"), *on)
    positions = [
        F.shiftright(bit_hash, 6 * word).bitwiseAND(63).cast("int") for word in range(8)
    ]
    return [bit_mask(position) for position in positions]
