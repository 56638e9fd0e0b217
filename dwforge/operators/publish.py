"""Versioned tables with atomic publishing, for several writers and any number of readers.

Every run writes its tables into fresh folders; nothing is overwritten in place, so a failed or
stopped run never damages what readers see. What is current is said by the newest version file, a
small JSON document that names all published tables with their folders. A reader opens that file
only and keeps seeing the same state while others publish.

Writers need no lock. Each adds its tables to the newest version it can see and claims the next
number; a file system lets only one writer have it, and the others try again on top of that one, so
no table is lost. A writer whose tables follow from an earlier state says which, and is refused if
one of them has been published anew since.

A table may consist of partitions from several runs, and a partition of folders from several runs:
replacing or adding some leaves the files of all others alone. Folders that no version names are never read.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Superseded(RuntimeError):
    """A table has been published anew since the state that the refused one was made from."""


@dataclass(frozen=True)
class Version:
    """Version ``number`` of a store. ``tables`` has, by name, each table's ``group`` (published
    together), ``schema`` and ``parts``: each partition's folder or folders, or one under the empty name."""

    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)


def folders(parts: dict[str, str | list[str]]) -> list[str]:
    """The folders of all ``parts`` of a table."""
    return [path for place in parts.values() for path in ([place] if isinstance(place, str) else place)]


class VersionedStore:
    """Tables under ``root``: data in ``root/data/<table>/run=<run>``, versions in ``root/versions``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, StructType] = {}
        self._written: set[str] = set()

    def _place(self, path: str) -> tuple:
        """The Hadoop file system that holds ``path``, and the path in it."""
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()), place

    def new_run(self) -> str:
        return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"

    def table_path(self, table: str, run_id: str) -> str:
        return f"{self.root}/data/{table}/run={run_id}"

    def write(self, df: DataFrame, table: str, run_id: str, partition_by: list[str] | None = None,
              derive: Callable[[DataFrame], DataFrame] | None = None) -> str:
        """Write a table of an unpublished run; returns its path. Rows are first gathered by folder, so
        that a folder gets few files, and a large one several of a fitting size. ``derive`` makes the stored
        rows from the gathered ones, so that columns which follow from others needn't be moved."""
        path = self.table_path(table, run_id)
        if partition_by:
            df = df.hint("rebalance", *map(F.col, partition_by))
        df = derive(df) if derive else df
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._written.add(path)
        self._schemas[path] = df.schema
        writer.parquet(path)
        return path

    def parts(self, path: str) -> dict[str, str]:
        """The partition folders of a written table, by name."""
        files, place = self._place(path)
        names = [f.getPath().getName() for f in files.listStatus(place) if f.isDirectory()]
        found = {name: f"{path}/{name}" for name in names if "=" in name}
        if path in self._schemas:
            self._schemas |= dict.fromkeys(found.values(), self._schemas[path])
        return found

    def load(self, path: str | list[str]) -> DataFrame:
        """A written table with the types it was written with; folder names alone would make every
        partition column an integer. Several folders are partitions of one table."""
        first = path if isinstance(path, str) else path[0]
        schema = self._schemas.get(first)
        read = self.spark.read.schema(schema) if schema else self.spark.read
        if isinstance(path, str):
            return read.parquet(path)
        base = first.rsplit("/run=", 1)[0]
        return read.option("basePath", base).parquet(*path).select(*schema.names)

    def discard_unpublished(self) -> None:
        """Delete the folders that this store wrote and no run has published."""
        for path in self._written:
            files, place = self._place(path)
            files.delete(place, True)
        self._written.clear()

    def version(self, number: int | None = None) -> Version:
        """The newest version, or the one with that number. File names tell which is newest; only one file is opened."""
        files, place = self._place(f"{self.root}/versions")
        if not files.exists(place):
            return Version()
        numbers = [int(f.getPath().getName().removesuffix(".json")) for f in files.listStatus(place) if f.getPath().getName().endswith(".json")]
        if not numbers or number == 0:
            return Version()
        number = number or max(numbers)
        text = self.spark.read.option("wholetext", True).text(f"{self.root}/versions/{number:020d}.json").first()[0]
        tables = json.loads(text)
        for t in tables.values():
            self._schemas |= dict.fromkeys(folders(t["parts"]), StructType.fromJson(t["schema"])) if t["schema"] else {}
        return Version(number, tables)

    def _claim(self, version: Version) -> bool:
        """Write a version file, unless another writer already has that number. The text is complete
        before the file gets its name, and giving it a name that is taken fails."""
        target, draft = f"{self.root}/versions/{version.number:020d}.json", f"{self.root}/versions/draft-{uuid.uuid4().hex}"
        files, place = self._place(draft)
        out = files.create(place, False)
        out.write(bytearray(json.dumps(version.tables).encode()))
        out.close()
        try:
            if files.getUri().getScheme() != "file":
                return files.rename(place, self._place(target)[1])
            # renaming replaces a file on a local disk; a second name for the same file never does
            os.link(place.toUri().getPath(), self._place(target)[1].toUri().getPath())
            return True
        except FileExistsError:
            return False
        finally:
            if files.exists(place):
                files.delete(place, False)

    def current(self, version: Version | None = None) -> dict[str, str | list[str]]:
        """Table name -> path of the published table, or the paths of its partitions."""
        tables = (version or self.version()).tables
        return {name: t["parts"].get("") or sorted(folders(t["parts"])) for name, t in tables.items()}

    def publish(self, group: str, tables: dict[str, str | dict[str, str | list[str]]], run_id: str, since: Version | None = None) -> Version:
        """Make the tables of one group visible together, in place of those the group had. A table is the
        path it was written to, or its partitions' folders by name. ``since`` is the version that they
        were made from; ``Superseded`` is raised if one of them isn't as it was then."""
        def entry(place: str | dict[str, str | list[str]]) -> dict:
            parts = {"": place} if isinstance(place, str) else place
            schema = next((self._schemas[p] for p in folders(parts) if p in self._schemas), None)
            return {"group": group, "run": run_id, "schema": schema and schema.jsonValue(), "parts": parts}

        new = {name: entry(place) for name, place in tables.items()}
        while True:
            latest = self.version()
            if since is not None and any(latest.tables.get(name) != since.tables.get(name) for name in new):
                raise Superseded(f"{', '.join(sorted(new))}: published anew since version {since.number}")
            others = {name: t for name, t in latest.tables.items() if t["group"] != group and name not in new}
            version = Version(latest.number + 1, others | new)
            if self._claim(version):
                break
        paths = [p for t in new.values() for p in folders(t["parts"])]
        self._written -= {w for w in self._written if any(p == w or p.startswith(f"{w}/") for p in paths)}
        return version

    def read(self, table: str, current: dict[str, str | list[str]] | None = None) -> DataFrame | None:
        """The latest published version of ``table``; pass ``current()`` to read several tables
        from one version."""
        path = (current if current is not None else self.current()).get(table)
        return self.load(path) if path else None
