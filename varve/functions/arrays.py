"""Search helpers for array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from varve.functions.values import bit_mask, zero_if_null


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count elements <= `value` in an ascending array by binary search. Return 0 for null input."""

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + bit_mask(exponent).cast("int")
        return F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    size = F.array_size(sorted_array)
    exponents = F.sequence(F.log2(size).cast("int"), F.lit(0))
    # Spark evaluates the search without codegen, so skip it for the common single-element case.
    fast_path_count = (F.get(sorted_array, 0) <= value).cast("int")
    return zero_if_null(
        F.when(size > 1, F.aggregate(exponents, F.lit(0), search_step)).otherwise(
            fast_path_count
        )
    )
