"""Incrementally maintained aggregate tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.sources.folder import Folder
from varve.sources.publish import TableChange
from varve.sources.scratch import materialize
from varve.sources.table import Table


@dataclass(frozen=True)
class TotalsSpec:
    """The measure columns of an aggregate table. All other columns are grouping keys.

    `count` holds a group's row count, and the group is dropped when it reaches 0. `sums` are also
    additive, and `maxima` keep the highest value.
    """

    count: str
    sums: tuple[str, ...] = ()
    maxima: tuple[str, ...] = ()

    def negated(self, totals_df: DataFrame) -> DataFrame:
        """Return the delta that retracts the rows behind `totals_df`. Maxima cannot be retracted."""
        return totals_df.withColumns(
            {name: -F.col(name) for name in (self.count, *self.sums)}
        )

    def plan(self, table: Table, delta: DataFrame, scratch: Folder) -> TableChange:
        """Plan the merge of `delta`, which has the table's columns, into the affected partitions."""
        layout = table.layout
        materialized = materialize(
            delta, scratch, partitions=F.collect_set(layout.partition)
        )
        affected = set(materialized.figures["partitions"])
        aggregations = {name: F.sum(name) for name in (self.count, *self.sums)}
        aggregations |= {name: F.max(name) for name in self.maxima}
        totals_df = (
            table.read(affected)
            .unionByName(materialized.rows)
            .groupBy([name for name in layout.schema.names if name not in aggregations])
            .agg(*[measure.alias(name) for name, measure in aggregations.items()])
            .filter(F.col(self.count) != 0)
        )
        return TableChange(affected, layout.cluster(totals_df.to(layout.schema)))
