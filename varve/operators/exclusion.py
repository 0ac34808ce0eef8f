"""Semi-join and anti-join a table against a set of keys with minimal shuffling of the table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from varve.operators.bloom import BLOCK_SCHEMA, BloomFilter, required_block_count
from varve.operators.joins import fits_broadcast, splittable_join


@dataclass(frozen=True)
class KeySet:
    """Keys used to filter a much larger table. `count` is an upper bound on their row count.

    The table is scanned once. If the keys fit the broadcast limit, they are broadcast and the table
    is not shuffled. Otherwise both sides are shuffled, but `matching` first prefilters the table
    with a Bloom filter, provided the filter itself can be broadcast.

    A row matches if it equals a key on the `on` columns and the pair satisfies `where`. Nulls never
    match. `within` is a predicate true for every match, enabling data skipping via file statistics.
    """

    keys: DataFrame
    on: Sequence[str]
    count: int
    where: Column | None = None
    within: Column | None = None

    @classmethod
    def counted(cls, df: DataFrame, on: Sequence[str]) -> KeySet:
        """Build a key set from the `on` columns of `df`. Counting the keys triggers a Spark job."""
        keys = df.select(*on)
        if not isinstance(keys.schema[0].dataType, IntegralType):
            return cls(keys, on, keys.count())
        count, min_key, max_key = keys.agg(
            F.count("*"), F.min(on[0]), F.max(on[0])
        ).first()
        return cls(keys, on, count, within=F.col(on[0]).between(min_key, max_key))

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the matching rows of `df`, preserving duplicates."""
        if self.within is not None:
            df = df.filter(self.within)
        bloom_fits = fits_broadcast(
            df.sparkSession, BLOCK_SCHEMA, required_block_count(self.count)
        )
        if bloom_fits and not self._is_small:
            cast_keys = [F.col(name).cast(df.schema[name].dataType) for name in self.on]
            bloom_filter = BloomFilter.of(
                self.keys.select(cast_keys), self.on, self.count
            )
            df = (
                bloom_filter.flag(df, "_candidate")
                .filter("_candidate")
                .drop("_candidate")
            )
        return self._join(df, "left_semi")

    def others(
        self, df: DataFrame, regroup: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the unmatched rows of `df`, applying `regroup` if they had to be shuffled."""
        unmatched = self._join(df, "left_anti")
        return unmatched if self._is_small else regroup(unmatched)

    @property
    def _is_small(self) -> bool:
        return fits_broadcast(self.keys.sparkSession, self.keys.schema, self.count)

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        keys = self.keys if self._is_small else self.keys.distinct()
        return splittable_join(
            df, keys, self.on, how, where=self.where, lookup_rows=self.count
        )


def except_all_with_maps(df: DataFrame, other: DataFrame) -> DataFrame:
    """Remove one row from `df` per equal row in `other`. Unlike `exceptAll`, this supports maps."""
    signed = df.withColumn("_sign", F.lit(1)).unionByName(
        other.withColumn("_sign", F.lit(-1))
    )
    net_counts = (
        signed.groupBy(df.columns)
        .agg(F.sum("_sign").alias("_left"))
        .filter("_left > 0")
    )
    copy_index = F.explode(F.sequence(F.lit(1), "_left")).alias("_copy")
    return net_counts.select("*", copy_index).select(df.columns)
