"""Versioned Parquet tables with atomic overwrites and appends.

Each write goes to a new version folder, such as ``<root>/<table>/v000001``, and commits by writing a
small manifest. Readers use the latest committed version, so a failed job leaves the table unchanged,
a job can read the table it overwrites, and no renames are needed on an object store.
Old versions are never deleted: :meth:`TableStore.superseded` lists what a retention policy may remove.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tractmark.functions.basics import Sql, identifier, with_columns
from tractmark.sources.buckets import read_bucketed, write_bucketed
from tractmark.sources.files import SharedPath
from tractmark.sources.lineage import (
    Lineage,
    Source,
    find_changed_sources,
    build_lineage,
)
from tractmark.sources.scratch import get_shared_folder

log = logging.getLogger(__name__)

_MANIFEST_FILE = "_manifest.json"
_APPENDED, _DONE = "_appended", ".done"
_VERSION_PATTERN = re.compile(r"v(\d+)")


class TableStore:
    """Manages the tables under ``root``, which defaults to a new folder in the shared checkpoint folder.

    Each table supports concurrent readers but only one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        if root is None:
            self.root = (
                get_shared_folder(spark) / f"tractmark-output-{uuid.uuid4().hex}"
            )
        else:
            self.root = SharedPath(spark, root)

    def has(self, name: str) -> bool:
        return self._manifest(name) is not None

    def paths(self, name: str) -> list[str]:
        """Return the table's current Parquet folders, or an empty list if it has no committed version."""
        return self._folders(name, self._current_versions(name))

    def read(self, name: str, where: Sql | None = None) -> DataFrame:
        """Read a snapshot of the table that is unaffected by later writes.

        The ``where`` predicate may also use the ``part`` partition column added by :meth:`replace_parts`.
        """
        manifest = self._manifest(name)
        if manifest is None:
            raise FileNotFoundError(f"no complete table {name!r} in {self.root}")
        schema = StructType.fromJson(manifest["schema"])
        folders = self._folders(name, manifest["versions"])
        if manifest.get("buckets") and len(folders) == 1:
            df = read_bucketed(self.spark, *folders, schema, *manifest["buckets"])
        elif any("/part=" in version for version in manifest["versions"]):
            # These options let Spark read partitions from several version folders as one table.
            reader = self.spark.read.options(
                basePath=str(self.root / name), ignoreInvalidPartitionPaths=True
            )
            df = reader.schema(schema).parquet(*folders)
        else:
            df = self.spark.read.schema(schema).parquet(*folders)
        return (df.filter(where) if where and folders else df).selectExpr(
            *map(identifier, schema.names)
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        built_from: Sequence[Source] = (),
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df``, optionally partitioned or bucketed, and read it back.

        ``built_from`` lists the upstream sources, which are recorded as lineage for :meth:`is_current`.
        """
        lineage, (version, folder), bucket_spec = (
            build_lineage(self.spark, built_from),
            self._new_folder(name),
            None,
        )
        if bucket_by:
            bucket_spec = bucket_by, write_bucketed(df, str(folder), bucket_by)
        else:
            df.write.parquet(str(folder), partitionBy=list(partition_by) or None)
        _complete(folder, [version], df.schema, sources=lineage, buckets=bucket_spec)
        return self.read(name)

    def write_files(
        self, name: str, schema: StructType, write_fn: Callable[[SharedPath], None]
    ) -> str:
        """Overwrite the table with the Parquet files ``write_fn`` writes to a new folder; return its path."""
        version, folder = self._new_folder(name)
        write_fn(folder)
        _complete(folder, [version], schema)
        return str(folder)

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to an unpartitioned table, creating the table if needed.

        Each append writes its own folder and then a commit marker, so it never lists earlier appends.
        """
        if not (versions := self._current_versions(name)):
            self.write(name, df)
            return
        append_path = f"{name}/{versions[-1]}/{_APPENDED}/{uuid.uuid4().hex}"
        df.write.parquet(str(self.root / append_path))
        (self.root / f"{append_path}{_DONE}").write_text("")

    def replace_parts(
        self,
        name: str,
        partition_ids: Sequence[int],
        df: DataFrame,
        partition_expr: Sql,
    ) -> None:
        """Overwrite the given partitions with ``df``, partitioned by the integer ``partition_expr``.

        Unlike Spark's dynamic partition overwrite, this is atomic and also clears partitions that get no rows.
        """
        replaced_suffixes = tuple(
            f"/part={partition_id}" for partition_id in partition_ids
        )
        retained_paths = [
            folder
            for folder in self._current_versions(name)
            if not folder.endswith(replaced_suffixes)
        ]
        version, folder = self._new_folder(name)
        with_columns(df, part=partition_expr).hint("rebalance", "part").write.parquet(
            str(folder), partitionBy="part"
        )
        new_paths = [
            f"{version}/{child}"
            for child in folder.names()
            if child.startswith("part=")
        ]
        _complete(folder, retained_paths + new_paths, df.schema)

    def lineage(self, name: str) -> Lineage:
        return (self._manifest(name) or {}).get("sources", {})

    def as_source(self, name: str) -> Source:
        """Return the table's latest version as a lineage source that stays the same if the store is copied."""
        manifest = self._manifest(name)
        return Source.known_by(name, manifest.get("id") or manifest["versions"][-1])

    def is_current(self, name: str, built_from: Sequence[Source]) -> bool:
        """Return whether the table is committed and up to date with every source in ``built_from``."""
        if not self.has(name):
            return False
        if changed_sources := find_changed_sources(self.lineage(name), built_from):
            log.info(
                "%s in %s was not built from the present %s",
                name,
                self.root,
                ", ".join(changed_sources),
            )
        return not changed_sources

    def ensure(
        self,
        name: str,
        built_from: Sequence[Source],
        build_fn: Callable[[], DataFrame],
        **write_options,
    ) -> DataFrame:
        """Return the table, building and writing it first if it is missing or stale (see :meth:`is_current`)."""
        if self.is_current(name, built_from):
            log.info("%s is up to date", name)
            return self.read(name)
        return self.write(name, build_fn(), built_from=built_from, **write_options)

    def next_version(self, name: str) -> int:
        """Return the table's next version number, which increases monotonically."""
        return (
            max((int(version[1:]) for version in self._versions(name)), default=0) + 1
        )

    def superseded(self) -> list[str]:
        """List the folders that no table references any more: overwritten versions and aborted writes."""
        folders = []
        for name in self.root.names():
            current_versions = [
                folder.split("/")[0] for folder in self._current_versions(name)
            ]
            versions = self._versions(name)
            older_versions = (
                versions[: versions.index(current_versions[-1])]
                if current_versions
                else []
            )
            folders += [
                f"{self.root}/{name}/{version}"
                for version in older_versions
                if version not in current_versions
            ]
        return folders

    def _new_folder(self, name: str) -> tuple[str, SharedPath]:
        version = f"v{self.next_version(name):06d}"
        return version, self.root / f"{name}/{version}"

    def _folders(self, name: str, versions: list[str]) -> list[str]:
        folders = [f"{self.root}/{name}/{version}" for version in versions]
        if not folders:
            return []
        append_folder = SharedPath(self.spark, folders[-1]) / _APPENDED
        markers = (entry for entry in append_folder.names() if entry.endswith(_DONE))
        return folders + [
            str(append_folder / marker.removesuffix(_DONE)) for marker in markers
        ]

    def _versions(self, name: str) -> list[str]:
        versions = filter(_VERSION_PATTERN.fullmatch, (self.root / name).names())
        return sorted(versions, key=lambda version: int(version[1:]))

    def _current_versions(self, name: str) -> list[str]:
        manifest = self._manifest(name)
        return manifest["versions"] if manifest else []

    def _manifest(self, name: str) -> dict | None:
        for version in reversed(self._versions(name)):
            manifest_path = self.root / f"{name}/{version}/{_MANIFEST_FILE}"
            if manifest_path.exists():
                return json.loads(manifest_path.read_text())
        return None


def _complete(
    folder: SharedPath, versions: list[str], schema: StructType, **metadata
) -> None:
    manifest = {
        "id": uuid.uuid4().hex,
        "versions": versions,
        "schema": schema.jsonValue(),
        **metadata,
    }
    (folder / _MANIFEST_FILE).write_text(json.dumps(manifest))
    log.info("wrote %s", folder)
