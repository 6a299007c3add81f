"""A versioned table store that publishes a table atomically.

Each table is a folder of immutable versions ``v00000001-<id>``.  A version is
visible only once Spark's job commit has written its ``_SUCCESS`` marker, so a
reader sees the old or the new contents, never a mix or nothing, and a failed
write leaves the previous version current.  Publishing a result computed from
the table itself is safe because the new version goes to a new folder (Spark
refuses to overwrite a path that the same plan reads).

Before it is written, a version claims its number with a note of its time and run.
A note can be made only once, so two writers never share a number.  The notes of
the versions that were completed are the table's log: they tell how it stood at any
time, and which run published what.

Tables not yet published fall back to ``{seed_dir}/{name}.parquet``, so a store
can start from the stored tables of a data folder.  Old versions are kept as
history, unless the store that published them removes them itself.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sightline.sources.tables import read_table, table_path

_VERSION = re.compile(r"/(v(\d{8})-[0-9a-f]+)(?=[,}])")


@dataclass(frozen=True)
class Version:
    """A completed version of a table; time and run are None where nothing noted them."""

    number: int
    path: str
    published_at: _dt.datetime | None
    run: str | None


class TableStore:
    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir
        self.run: str | None = None
        self._own_paths: set[str] = set()
        # Versions just published here whose keys are known to be in no other table yet.
        self.new_keys: set[str] = set()

    # -- file system access through the session's Hadoop configuration --------
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def is_mounted(self) -> bool:
        """Whether the store is a folder that programs can open without Hadoop."""
        return self._fs(self.root)[0].getUri().getScheme() == "file"

    def _folders(self, name: str) -> list[tuple[int, str]]:
        """Number and path of every version of ``name``, complete or not, oldest first.

        The names come over from the JVM as one text, so a long log is listed as fast as a short one.
        """
        fs, p = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        jvm = self.spark._jvm
        listed = jvm.org.apache.commons.lang3.ArrayUtils.toString(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(p)))
        parent = fs.makeQualified(p).toString()
        return sorted((int(number), f"{parent}/{folder}") for folder, number in _VERSION.findall(listed))

    def _complete(self, path: str) -> bool:
        fs, marker = self._fs(f"{path}/_SUCCESS")
        return fs.exists(marker)

    def _versions(self, name: str) -> list[tuple[int, str, bool]]:
        return [(number, path, self._complete(path)) for number, path in self._folders(name)]

    def current_path(self, name: str) -> str | None:
        return next((path for _, path in reversed(self._folders(name)) if self._complete(path)), None)

    def version_count(self, name: str) -> int:
        return sum(1 for _, _, ok in self._versions(name) if ok)

    # -- the log of versions ---------------------------------------------------
    @contextmanager
    def as_run(self, run: str) -> Iterator[None]:
        """Note ``run`` with every version published inside the block."""
        before, self.run = self.run, run
        try:
            yield
        finally:
            self.run = before

    def _claim(self, name: str, published_at: _dt.datetime | None) -> str:
        """Take the next free version number of ``name`` and return the folder for it."""
        folders = self._folders(name)
        number = (folders[-1][0] + 1) if folders else 1
        time = published_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        while True:
            folder = f"v{number:08d}-{uuid.uuid4().hex[:12]}"
            fs, note = self._fs(f"{self.root}/_versions/{name}/{number:08d}")
            try:
                out = fs.create(note, False)  # fails if another writer has the number
            except Py4JJavaError:
                if not fs.exists(note):
                    raise
                number += 1
                continue
            out.write(json.dumps({"folder": folder, "published_at": time.isoformat(), "run": self.run}).encode())
            out.close()
            path = f"{self.root}/{name}/{folder}"
            self._own_paths.add(path)
            return path

    def versions(self, name: str) -> list[Version]:
        """All completed versions of ``name``, oldest first."""
        found = []
        for number, path, committed in self._versions(name):
            if committed:
                fs, note = self._fs(f"{self.root}/_versions/{name}/{number:08d}")
                content = {}
                if fs.exists(note):
                    stream = fs.open(note)
                    text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
                    stream.close()
                    content = json.loads(text or "{}")
                time = content.get("published_at")
                found.append(Version(number, path, time and _dt.datetime.fromisoformat(time), content.get("run")))
        return found

    def published_by(self, name: str, run: str) -> bool:
        """Whether ``run`` has completed a version of ``name``."""
        return any(version.run == run for version in self.versions(name))

    def version_at(self, name: str, time: _dt.datetime) -> Version | None:
        """The last version published at or before ``time``."""
        known = [v for v in self.versions(name) if v.published_at is not None and v.published_at <= time]
        return max(known, key=lambda v: (v.published_at, v.number), default=None)

    def remove_versions_before(self, name: str, number: int) -> list[int]:
        """Remove versions older than ``number`` that this store object has published itself.

        The current version always stays, as do versions of other runs.
        """
        versions = self.versions(name)
        removed = []
        for version in versions[:-1]:
            own = next((p for p in self._own_paths if p.endswith(version.path.rsplit("/", 1)[-1])), None)
            if version.number < number and own is not None:
                fs, folder = self._fs(own)
                fs.delete(folder, True)
                self._own_paths.discard(own)
                removed.append(version.number)
        return removed

    def has(self, name: str) -> bool:
        return self.current_path(name) is not None

    # -- markers: tiny facts such as "step X of run Y is done" ----------------
    def mark(self, name: str, key: str) -> None:
        """Record ``key`` under ``name`` as an empty marker file (atomic create)."""
        fs, p = self._fs(f"{self.root}/_markers/{name}/{key}")
        fs.create(p, True).close()

    def marked(self, name: str, key: str) -> bool:
        fs, p = self._fs(f"{self.root}/_markers/{name}/{key}")
        return fs.exists(p)

    def marks(self, name: str) -> set[str]:
        fs, p = self._fs(f"{self.root}/_markers/{name}")
        if not fs.exists(p):
            return set()
        return {st.getPath().getName() for st in fs.listStatus(p)}

    # -- reading and publishing ----------------------------------------------
    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current version of ``name``, else the seed table, else an error."""
        path = self.current_path(name)
        if path is not None:
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            return reader.parquet(path)
        if self.seed_dir is not None:
            return read_table(self.spark, self.seed_dir, name)
        raise FileNotFoundError(f"table {name!r} has no published version under {self.root}")

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        """Like read, but an absent table is an empty one (a first run)."""
        if self.has(name):
            return self.read(name, schema)
        if self.seed_dir is not None:
            fs, p = self._fs(table_path(self.seed_dir, name))
            if fs.exists(p):
                return read_table(self.spark, self.seed_dir, name)
        return self.spark.createDataFrame([], schema)

    def stage(self, name: str, df: DataFrame, by: str | None = None) -> str:
        """Write ``df`` to a staging folder that readers never see; returns its path.

        With ``by``, the rows of each value of that column lie in a folder of their own.
        """
        path = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path, partitionBy=by)
        return path

    def read_staged(self, path: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def promote(self, name: str, staged_path: str) -> DataFrame:
        """Make a staged folder the next version of ``name`` with one directory rename."""
        target = self._claim(name, None)
        fs, src = self._fs(staged_path)
        _, dst = self._fs(target)
        fs.mkdirs(dst.getParent())
        if not fs.rename(src, dst):
            raise OSError(f"could not move {staged_path} to {target}")
        return self.spark.read.parquet(target)

    def publish(self, name: str, df: DataFrame, published_at: _dt.datetime | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return its published contents.

        The new version becomes current only when the write has fully committed.
        ``published_at`` is the time noted for it, by default the present (UTC).
        """
        path = self._claim(name, published_at)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, name: str, df: DataFrame) -> None:
        """Add a few rows to the current version of ``name``, without rewriting it.

        They go into one file, which appears whole or not at all.
        """
        path = self.current_path(name)
        if path is None:
            self.publish(name, df)
        else:
            df.coalesce(1).write.mode("append").parquet(path)

    def read_all(self, name: str, schema: T.StructType) -> DataFrame:
        """The rows of every version of ``name``: a log with one version per run."""
        paths = [path for _, path, ok in self._versions(name) if ok]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def publish_with(self, name: str, writer) -> str:
        """Publish files written by ``writer(path)`` (any format) as the next
        version of ``name``; returns the version's path."""
        path = self._claim(name, None)
        writer(path)
        return path

    def data_files(self, path: str) -> list[str]:
        """Names of the data files of a version (hidden and marker files excluded)."""
        fs, p = self._fs(path)
        return sorted(
            st.getPath().getName() for st in fs.listStatus(p)
            if st.isFile() and not st.getPath().getName().startswith(("_", "."))
        )
