"""How a table's rows map to partition folders and files."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegralType, StructType

from varve.functions.schemas import create_empty_df

# A partition's relative path, such as "eff_to_month=5999-12-31/eff_from_month=2024-01-31".
Partition = str

# The placeholder Spark writes in a partition path for a null value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def parse_partition_values(partition: Partition) -> dict[str, str | None]:
    pairs = (segment.split("=") for segment in partition.split("/"))
    return {
        name: None if value == HIVE_DEFAULT_PARTITION else value
        for name, value in pairs
    }


@dataclass(frozen=True)
class Storage:
    """File format and codec. `rows_per_file` caps the size of a file; 0 leaves it to Spark."""

    file_format: str = "parquet"
    codec: str = "snappy"
    rows_per_file: int = 0


PARQUET = Storage("parquet")
ORC = Storage("orc")


@dataclass(frozen=True)
class TableLayout:
    """The schema, partition column order and storage settings shared by readers and writers."""

    schema: StructType
    partition_by: tuple[str, ...]
    storage: Storage = PARQUET

    @classmethod
    def of(
        cls, schema: StructType, partition_by: Sequence[str], storage: Storage = PARQUET
    ) -> TableLayout:
        if not partition_by:
            raise ValueError("a table needs at least one partition column")
        for name in partition_by:
            if not isinstance(
                schema[name].dataType, (DateType, IntegralType, BooleanType)
            ):
                raise TypeError(
                    f"partition column {name} must be a date, an integer or a boolean"
                )
        return cls(schema.toNullable(), tuple(partition_by), storage)

    @classmethod
    def from_json(cls, metadata: dict[str, Any]) -> TableLayout:
        schema = StructType.fromJson(metadata["schema"])
        return cls.of(schema, metadata["partition_by"], Storage(**metadata["storage"]))

    def to_json(self) -> dict[str, Any]:
        return {
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "storage": asdict(self.storage),
        }

    @property
    def depth(self) -> int:
        return len(self.partition_by)

    @property
    def partition(self) -> Column:
        """A row's partition path. It uses only partition columns, so filters on it prune partitions."""
        return F.expr(self._partition_sql)

    @property
    def _partition_sql(self) -> str:
        segments = [
            f"'{name}=' || nvl(string(`{name}`), '{HIVE_DEFAULT_PARTITION}')"
            for name in self.partition_by
        ]
        return f"concat_ws('/', {', '.join(segments)})"

    def lies_in(self, partitions: Collection[Partition]) -> str:
        """Return a SQL predicate that matches rows in any of the given partitions."""
        quoted_paths = ", ".join(f"'{partition}'" for partition in sorted(partitions))
        return f"{self._partition_sql} IN ({quoted_paths})" if quoted_paths else "false"

    def partition_clause(self, subtree: str) -> str:
        """Return the SQL PARTITION clause for all partitions under a top-level partition folder."""
        static_col, *dynamic_cols = self.partition_by
        value = parse_partition_values(subtree)[static_col]
        static_spec = (
            f"`{static_col}` = NULL" if value is None else f"`{static_col}` = '{value}'"
        )
        return f"PARTITION ({', '.join([static_spec, *(f'`{name}`' for name in dynamic_cols)])})"

    def per_partition(self, df: DataFrame, aggregate: Column) -> dict[Partition, Any]:
        """Compute `aggregate` for each table partition present in `df`."""
        metrics_df = df.groupBy(*self.partition_by).agg(aggregate.alias("figure"))
        return dict(metrics_df.select(self.partition, "figure").collect())

    def row_counts(self, df: DataFrame) -> dict[Partition, int]:
        return self.per_partition(df, F.count("*"))

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to write fewer files. Spark splits oversized partitions."""
        return df.hint("rebalance", *self.partition_by)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.to(self.schema)
        if self.storage.file_format == "orc":
            date_cols = {
                field.name
                for field in self.schema
                if isinstance(field.dataType, DateType)
            }
            non_partition_date_cols = date_cols.difference(self.partition_by)
            df = df.withColumns(
                {name: _validate_orc_date(name) for name in non_partition_date_cols}
            )
        return (
            df.write.format(self.storage.file_format)
            .option("compression", self.storage.codec)
            .option("maxRecordsPerFile", self.storage.rows_per_file)
            .partitionBy(*self.partition_by)
        )

    def load(
        self, spark: SparkSession, base_path: str, subfolders: Collection[str]
    ) -> DataFrame:
        """Read the given subfolders of a table without listing any files outside them."""
        if not subfolders:
            return create_empty_df(spark, self.schema)
        return (
            spark.read.format(self.storage.file_format)
            .schema(self.schema)
            .option("basePath", base_path)
            .load([f"{base_path}/{name}" for name in sorted(subfolders)])
            .to(self.schema)
        )


def _validate_orc_date(name: str) -> Column:
    """Fail on dates in the ten-day Gregorian cutover gap, which ORC would store as 1582-10-15."""
    in_cutover_gap = F.col(name).between("1582-10-05", "1582-10-14")
    error = F.raise_error(
        f"ORC cannot hold the days from 1582-10-05 to 1582-10-14 in {name}"
    )
    return F.when(in_cutover_gap, error).otherwise(F.col(name))
