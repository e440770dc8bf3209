"""Versioned outputs that are replaced atomically, so readers never see a partial write."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame

from starmart.session import map_concurrently
from starmart.storage.location import Location


class VersionedFolder:
    """A folder that exposes its highest committed version as its current content.

    Each version is written to its own subfolder, then committed by creating an empty marker file
    of the same name in `_committed`. If a writer fails before committing, the previous version
    remains current. Nothing is overwritten, so a new version can be derived from the current one.
    """

    def __init__(self, root: Location):
        self.root = root
        self._markers = root / "_committed"
        self._written: dict[int, str] = {}

    def versions(self) -> dict[int, Location]:
        """Return the folder of each committed version, keyed by version number."""
        return {
            int(name.split("-")[0]): self.root / name for name in self._markers.names()
        }

    def current(self) -> Location:
        """Return the folder of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been committed in {self.root}")
        return versions[max(versions)]

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[Location]:
        """Yield an empty folder to write to, and commit it if the block exits without an error."""
        if version is None:
            version = max(self.versions(), default=0) + 1
        name = f"{version:08d}-{uuid.uuid4().hex[:12]}"
        try:
            yield self.root / name
        except Exception:
            (self.root / name).discard()
            raise
        (self._markers / name).create_marker()
        self._written[version] = name

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Commit a new version with each table as `<name>.parquet` and return the written tables."""
        with self.new_version() as folder:
            return map_concurrently(
                folder.spark,
                lambda name: get_table_location(folder, name).write(tables[name]),
                tables,
            )

    def read(self, name: str) -> DataFrame:
        """Read a table from the current version."""
        return get_table_location(self.current(), name).read()

    def expire(self, below: int) -> None:
        """Delete versions written by this instance whose number is less than `below`."""
        for version in [version for version in self._written if version < below]:
            name = self._written.pop(version)
            (self._markers / name).discard()
            (self.root / name).discard()


def get_table_location(folder: Location, name: str) -> Location:
    """Return the location of table `name` in `folder`, either a single file or a folder of files."""
    return folder / f"{name}.parquet"
