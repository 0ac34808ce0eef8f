"""A versioned table with atomic commits and time travel.

Each write goes to its own immutable folder. A version is a manifest listing the partitions it
includes from those writes, so a commit only has to create one record, and unchanged partitions
are shared with the previous version.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from varve.sources.folder import Folder
from varve.sources.journal import Journal
from varve.sources.layout import PARQUET, TableLayout, Partition, Storage
from varve.sources.publish import TableChange
from varve.sources.table import Table

_WRITE_ID_COLUMN = "write_id"
_MANIFEST_FILE = "manifest.json"


@dataclass(frozen=True)
class Version:
    """A table snapshot. `pieces` are relative paths of the form `write_id=<id>/<partition>`."""

    folder: Folder
    layout: TableLayout
    pieces: tuple[str, ...]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole version, or only the given partitions, in a single scan."""
        layout = self.layout
        schema = StructType([*layout.schema, StructField(_WRITE_ID_COLUMN, LongType())])
        physical_layout = TableLayout(
            schema, (_WRITE_ID_COLUMN, *layout.partition_by), layout.storage
        )
        paths = self.pieces if partitions is None else self._pieces_in(partitions)
        return Table(self.folder, physical_layout).read(paths).drop(_WRITE_ID_COLUMN)

    def changed_by(self, change: TableChange) -> Version:
        """Write the change's rows and return the resulting version without publishing it."""
        retained_paths = set(self.pieces).difference(self._pieces_in(change.replaced))
        write_dir = f"{_WRITE_ID_COLUMN}={secrets.randbits(63)}"
        output_table = Table(self.folder.new_child(write_dir), self.layout)
        if change.all_new_rows is not None:
            output_table.append(change.all_new_rows)
        new_paths = [
            f"{write_dir}/{partition}" for partition in output_table.partitions()
        ]
        return Version(self.folder, self.layout, (*sorted(retained_paths), *new_paths))

    def _pieces_in(self, partitions: Collection[Partition]) -> list[str]:
        return [path for path in self.pieces if path.partition("/")[2] in partitions]


class VersionedTable:
    """A table's version history as of opening, plus versions published through this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._journal = Journal(self._folder.child("_versions"))
        self._expiries = Journal(self._folder.child("_expiries"))
        self._manifests = self._folder.child("_manifests")

    def __len__(self) -> int:
        return len(self._journal)

    @property
    def readable(self) -> range:
        """The range of version numbers that have not expired."""
        return range(self._expiries[-1]["oldest"] if self._expiries else 0, len(self))

    def version(self, number: int = -1) -> Version:
        """Return a published version, defaulting to the latest."""
        if range(len(self))[number] not in self.readable:
            raise LookupError(f"version {number} of {self._folder.path} has expired")
        manifest_folder = self._manifests.child(self._journal[number]["manifest"])
        manifest = json.loads(manifest_folder.read_text(_MANIFEST_FILE))
        return Version(
            self._folder,
            TableLayout.from_json(manifest["layout"]),
            tuple(manifest["pieces"]),
        )

    def load(
        self, df: DataFrame, partition_by: Sequence[str], storage: Storage = PARQUET
    ) -> int:
        """Publish `df` as the full contents of a new version."""
        layout = TableLayout.of(df.schema, partition_by, storage)
        empty_version = Version(self._folder, layout, ())
        return self.publish(
            empty_version.changed_by(TableChange(added=layout.cluster(df)))
        )

    def publish(self, version: Version) -> int:
        """Commit `version` as the latest and return its number. Fails on a concurrent commit.

        On an object store, two writers committing at the same instant may both succeed.
        """
        manifest_folder = self._manifests.new_scratch("version")
        manifest = {"layout": version.layout.to_json(), "pieces": version.pieces}
        manifest_folder.create_text(_MANIFEST_FILE, json.dumps(manifest))
        return self._journal.add({"manifest": manifest_folder.path.rpartition("/")[2]})

    def vacuum(self, keep: int) -> list[str]:
        """Expire all but the latest `keep` versions and delete unreferenced data and manifests.

        This includes unpublished writes, so it must not run while a writer is active. Only data
        written by this application is deleted. Other unreferenced folders are returned, to be
        removed by the owner or by the object store's lifecycle rules.
        """
        if keep < 1:
            raise ValueError("the current version must be kept")
        if len(self) - keep > self.readable.start:
            self._expiries.add({"oldest": len(self) - keep})
        live_versions = [self.version(number) for number in self.readable]
        live_paths = {
            data_path for version in live_versions for data_path in version.pieces
        }
        layouts = {
            data_path.partition("/")[0]: v.layout
            for v in live_versions
            for data_path in v.pieces
        }
        live_manifests = {self._journal[number]["manifest"] for number in self.readable}

        stale_manifests = set(self._manifests.names()) - live_manifests
        unreferenced = [(self._manifests.child(name), "") for name in stale_manifests]
        for name in self._folder.names(f"{_WRITE_ID_COLUMN}=*"):
            write_folder = self._folder.child(name)
            subpaths = (
                Table(write_folder, layouts[name]).partitions()
                if name in layouts
                else [""]
            )
            unreferenced += [
                (write_folder, subpath)
                for subpath in subpaths
                if f"{name}/{subpath}" not in live_paths
            ]
        skipped_paths = [
            f"{folder.path}/{subpath}"
            for folder, subpath in unreferenced
            if not folder.discard(subpath)
        ]
        return sorted(path.rstrip("/") for path in skipped_paths)
