"""Versioned table store on any Hadoop file system.

A table is a folder of Parquet versions.  Writing a table never touches the
version readers currently use: the rows go to a new version folder, and only
after Spark has committed them does a small marker file make the version
current.  A failed or interrupted write therefore leaves the previous version
readable, and readers always see one complete version.  One writer per table is
assumed.

Superseded versions can be removed by age.  A store removes only versions that it wrote
itself; those of earlier runs are reported, for the owner of the folder to remove.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"
VERSION_TIME = "v%Y%m%dT%H%M%S%f"


@dataclass(frozen=True)
class Version:
    """A committed version of a table and when the next one replaced it (None if it is current)."""

    name: str
    created_at: dt.datetime
    superseded_at: dt.datetime | None


class TableStore:
    """Named tables under one root folder (local path, HDFS, S3A or any Hadoop URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    # File-system access goes through Hadoop's FileSystem so every URI scheme works.
    def filesystem(self, path: str):
        """The Hadoop file system holding ``path``, and the path object."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        fs, p = self.filesystem(self.table_dir(name))
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            if not status.isDirectory():
                continue
            vp = status.getPath()
            if fs.exists(vp.suffix("/" + COMMIT_MARKER)):
                out.append(vp.getName())
        return sorted(out)

    def current_path(self, name: str) -> str | None:
        versions = self.versions(name)
        return f"{self.table_dir(name)}/{versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def _new_version(self, name: str, created_at: dt.datetime | None = None) -> str:
        stamp = (created_at or dt.datetime.now(dt.timezone.utc)).strftime(VERSION_TIME)
        path = f"{self.table_dir(name)}/{stamp}-{uuid.uuid4().hex[:8]}"
        self._written.add(path)
        return path

    def _commit(self, path: str) -> str:
        fs, p = self.filesystem(f"{path}/{COMMIT_MARKER}")
        fs.create(p, False).close()
        return path

    def write(
        self,
        name: str,
        df: DataFrame,
        fmt: str = "parquet",
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        created_at: dt.datetime | None = None,
    ) -> str:
        """Write ``df`` as the new current version of ``name`` and return its folder.

        ``check`` gets the new version read back before it becomes current, and keeps
        the old one current by raising an error.  ``created_at`` dates the version.
        """
        path = self._new_version(name, created_at)
        df.write.format(fmt).partitionBy(*partition_by).mode("errorifexists").save(path)
        if check is not None:
            check(self.spark.read.format(fmt).load(path))
        return self._commit(path)

    def write_snapshot(self, name: str, parts: dict[str, DataFrame], fmt: str = "parquet") -> str:
        """Write several related tables as one new version of ``name``, committed together.

        Readers see either all parts of the new version or all parts of the
        previous one, so state spread over several tables never mixes versions.
        """
        path = self._new_version(name)
        for part, df in parts.items():
            df.write.format(fmt).mode("errorifexists").save(f"{path}/{part}")
        return self._commit(path)

    def history(self, name: str) -> list[Version]:
        """The committed versions of a table in time order, each with the time at which the next replaced it."""
        names = self.versions(name)
        times = [dt.datetime.strptime(v.rsplit("-", 1)[0], VERSION_TIME).replace(tzinfo=dt.timezone.utc) for v in names]
        return [Version(*v) for v in zip(names, times, [*times[1:], None])]

    def expire(self, name: str, before: dt.datetime) -> tuple[list[str], list[str]]:
        """Remove the versions superseded before ``before``; the names of those removed and of those left.

        The current version always stays.  Versions that another store object wrote are
        left as well.  A version loses its marker first, so readers never find half of one.
        """
        removed, left = [], []
        for version in self.history(name):
            if version.superseded_at is None or version.superseded_at >= before:
                continue
            path = f"{self.table_dir(name)}/{version.name}"
            if path not in self._written:
                left.append(version.name)
                continue
            fs, p = self.filesystem(path)
            fs.delete(p.suffix("/" + COMMIT_MARKER), False)
            fs.delete(p, True)
            removed.append(version.name)
        return removed, left

    def read_part(self, name: str, part: str, fmt: str = "parquet") -> DataFrame:
        """One part of the current snapshot of ``name``."""
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"snapshot {name!r} has no committed version under {self.root}")
        return self.spark.read.format(fmt).load(f"{path}/{part}")

    def read(self, name: str, fmt: str = "parquet") -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.format(fmt).load(path)

    def save_and_register(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as table ``name``, expose it as a temporary view, and return it read back."""
        self.write(name, df)
        out = self.read(name)
        out.createOrReplaceTempView(name)
        return out
