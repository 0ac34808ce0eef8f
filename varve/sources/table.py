"""A table stored as a partitioned folder of Parquet or ORC files.

Any Spark reader can open the folder. Data is only deleted through Spark's own table or
partition overwrites; this module never deletes a path directly.
"""

from __future__ import annotations

import re
import secrets
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NullType, StructField, StructType

from varve.functions.schemas import find_new_fields
from varve.functions.values import any_of
from varve.sources.folder import Folder
from varve.sources.journal import Journal
from varve.sources.layout import (
    PARQUET,
    TableLayout,
    Partition,
    Storage,
    parse_partition_values,
)

# File counts by partition, then by write ID.
PartitionWrites = dict[Partition, dict[str, int]]
Result = TypeVar("Result")

# Spark includes the write job's UUID in every output file name.
_WRITE_ID_PATTERN = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_LAYOUT_FOLDER = "_layout"
_MAX_CONCURRENT_REQUESTS = 8


@dataclass(frozen=True)
class Table:
    folder: Folder
    layout: TableLayout

    @classmethod
    def create(
        cls,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str],
        storage: Storage = PARQUET,
        clustered: bool = False,
    ) -> Table:
        """Write `df` as a table at `path`, overwriting any existing data.

        Set `clustered` when `df` is read from a table with the same partitioning, as it then
        produces few files without a shuffle.
        """
        layout = TableLayout.of(df.schema, partition_by, storage)
        writer = layout.writer(df if clustered else layout.cluster(df))
        writer.mode("overwrite").option("partitionOverwriteMode", "static").save(path)
        return cls(Folder(df.sparkSession, path), layout)._record_layout()

    @classmethod
    def open(cls, spark: SparkSession, path: str, storage: Storage = PARQUET) -> Table:
        """Open an existing table. `storage` is only used for folders written by another tool."""
        folder = Folder(spark, path)
        layouts = Journal(folder.child(_LAYOUT_FOLDER))
        return cls(
            folder,
            (
                TableLayout.from_json(layouts[-1])
                if layouts
                else _infer_layout(folder, storage)
            ),
        )

    @classmethod
    def open_or_start(
        cls, spark: SparkSession, path: str, layout: TableLayout
    ) -> Table:
        """Open the table at `path`, or create an empty one if none exists."""
        folder = Folder(spark, path)
        if any("=" in name or name == _LAYOUT_FOLDER for name in folder.names()):
            return cls.open(spark, path, layout.storage)
        return cls(folder, layout)._record_layout()

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Return whether `path` contains a table that this library finished creating."""
        return bool(Journal(Folder(spark, path).child(_LAYOUT_FOLDER)))

    def _record_layout(self) -> Table:
        Journal(self.folder.child(_LAYOUT_FOLDER)).add(self.layout.to_json())
        return self

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    @property
    def path(self) -> str:
        return self.folder.path

    def scratch_copy(self, scratch: Folder) -> Table:
        """Clone the table into `scratch`. Changes to the clone do not affect the original.

        Data files are immutable, so they are linked where the file system supports it.
        Otherwise Spark rewrites the rows, without a shuffle.
        """
        folder = scratch.new_scratch("copy").child("table")
        layout = self.layout
        if self.folder.link_into(folder):
            return Table(folder, layout)
        df = self.read()
        return Table.create(
            df, folder.path, layout.partition_by, layout.storage, clustered=True
        )

    def widened_to(self, schema: StructType) -> Table:
        """Add new columns from `schema` without rewriting files. Existing rows read them as null."""
        new_fields = find_new_fields(schema, self.layout.schema)
        if not new_fields:
            return self
        merged_schema = StructType([*self.layout.schema, *new_fields]).toNullable()
        return Table(
            self.folder, replace(self.layout, schema=merged_schema)
        )._record_layout()

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if partitions is None:
            return self.layout.load(self.spark, self.path, self._folders(depth=1))
        df = self.layout.load(self.spark, self.path, self._subtrees(partitions))
        return df.filter(self.layout.lies_in(partitions))

    def partitions(self) -> list[Partition]:
        return self._folders(self.layout.depth)

    def _folders(self, depth: int) -> list[str]:
        pattern = "/".join(f"{column}=*" for column in self.layout.partition_by[:depth])
        return self.folder.names(pattern, depth)

    def _subtrees(self, partitions: Iterable[Partition]) -> list[str]:
        return [
            name
            for name in set(map(_top_level_partition, partitions))
            if self.folder.exists(name)
        ]

    def _files(self, partition: Partition) -> list[str]:
        return self.folder.child(partition).names("[^._]*")

    def writes(
        self, partitions: Collection[Partition] | None = None
    ) -> PartitionWrites:
        """Count each partition's files by write ID, so the result doesn't grow with file count."""

        def count_files(partition: Partition) -> dict[str, int]:
            matches = (
                re.search(_WRITE_ID_PATTERN, name) for name in self._files(partition)
            )
            return dict(Counter(match[0] if match else "" for match in matches))

        names = self.partitions() if partitions is None else list(partitions)
        return dict(zip(names, _parallel_map(names, count_files)))

    def file_sizes(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """List each data file's `partition`, `file` and `bytes` with Spark, without opening it."""
        subtrees = (
            self._folders(depth=1) if partitions is None else self._subtrees(partitions)
        )
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([f"{self.path}/{subtree}" for subtree in subtrees])
        partition_dirs = F.slice(
            F.split("path", "/"), -self.layout.depth - 1, self.layout.depth
        )
        partition = F.array_join(partition_dirs, "/")
        file_name = F.substring_index("path", "/", -1)
        sizes_df = files_df.select(partition, file_name, "length").toDF(
            "partition", "file", "bytes"
        )
        return (
            sizes_df
            if partitions is None
            else sizes_df.filter(F.col("partition").isin([*partitions]))
        )

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files. Not idempotent; use `publish` for exactly-once writes."""
        # A unique work folder stops this job from also committing the task output of a killed job.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self.layout.writer(df).options(**attempt_options).mode("append").save(self.path)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, which may read from those same partitions."""
        writer = self.layout.writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").save(self.path)

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        """Drop partitions. A dynamic overwrite can't, as it only affects those with output rows."""
        if not any(self.writes(partitions).values()):
            return
        existing = set(self.partitions())
        retained_subtrees = set(
            map(_top_level_partition, existing.difference(partitions))
        )
        to_drop = existing.intersection(partitions)
        by_parent = defaultdict(set)
        for partition in to_drop:
            folder = (
                partition
                if _top_level_partition(partition) in retained_subtrees
                else _top_level_partition(partition)
            )
            parent, _, name = folder.rpartition("/")
            by_parent[parent].add(name)
        _parallel_map(
            by_parent,
            lambda path: self._below(path)._overwrite_with_nothing(by_parent[path]),
        )

    def _below(self, folder: str) -> Table:
        """Return a subtree as a separate table, so Spark can open it without listing the rest."""
        if not folder:
            return self
        partition_values = parse_partition_values(folder)
        schema = StructType(
            [
                field
                for field in self.layout.schema
                if field.name not in partition_values
            ]
        )
        layout = TableLayout(
            schema,
            self.layout.partition_by[len(partition_values) :],
            self.layout.storage,
        )
        return Table(self.folder.child(folder), layout)

    def _overwrite_with_nothing(self, subfolders: Collection[str]) -> None:
        layout = self.layout
        view = f"varve_table_{uuid.uuid4().hex}"
        reader = self.spark.read.format(layout.storage.file_format).schema(
            layout.schema
        )
        reader.option("partitionOverwriteMode", "static").load(
            self.path
        ).createTempView(view)
        nulls = ", ".join(["NULL"] * (len(layout.schema) - 1))
        try:
            for clause in map(layout.partition_clause, sorted(subfolders)):
                self.spark.sql(
                    f"INSERT OVERWRITE {view} {clause} SELECT {nulls} WHERE false"
                )
        finally:
            self.spark.catalog.dropTempView(view)

    def take_files_of(
        self, source: Table, partitions: Collection[Partition] | None = None
    ) -> None:
        """Move files from `source` into this table by renaming them. The layouts must match.

        Partitions that don't exist in this table are moved as whole folders.
        """

        def move_partition(partition: Partition) -> None:
            if self.folder.exists(partition):
                for name in source._files(partition):
                    if not self.folder.exists(f"{partition}/{name}"):
                        source.folder.move(f"{partition}/{name}", self.folder)
            else:
                source.folder.move(partition, self.folder)

        to_move = source.partitions() if partitions is None else partitions
        for parent in {partition.rpartition("/")[0] for partition in to_move}:
            self.folder.child(parent).create()
        _parallel_map(to_move, move_partition)


def is_written_by(
    writes: PartitionWrites, file_name_col: str = "_metadata.file_name"
) -> Column:
    """Return a predicate matching rows or files produced by any of the given writes."""
    write_ids = sorted(
        {write_id for file_counts in writes.values() for write_id in file_counts}
    )
    return any_of(
        [
            F.lit(False),
            *[F.col(file_name_col).contains(write_id) for write_id in write_ids],
        ]
    )


def _parallel_map(
    names: Collection[str], func: Callable[[str], Result]
) -> list[Result]:
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(func, names))


def _top_level_partition(partition: Partition) -> str:
    return partition.partition("/")[0]


def _infer_layout(folder: Folder, storage: Storage) -> TableLayout:
    """Infer the schema from the files and the partition column order from the folder names."""
    partition_by, parent = [], ""
    while partition_dirs := folder.names(f"{parent}*=*"):
        partition_by.append(partition_dirs[0].split("=")[0])
        parent += f"{partition_dirs[0]}/"
    inferred_schema = (
        folder.spark.read.format(storage.file_format).load(folder.path).schema
    )
    fields = [
        (
            StructField(field.name, DateType())
            if isinstance(field.dataType, NullType)
            else field
        )
        for field in inferred_schema
    ]
    return TableLayout.of(StructType(fields), partition_by, storage)
