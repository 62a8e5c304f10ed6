"""Versioned named tables with atomic replacement.

Writing a table puts its rows into a fresh version folder through Spark's
own job commit, then adds one small commit record for that version.  Readers
take the newest committed version, so they see either the old or the new
content and never a partial write; a stopped write leaves only an
uncommitted folder that no reader looks at.  Old versions stay readable for
readers that started before the replacement.

Commit records are tiny JSON files written to a temporary name and renamed
into place, which is atomic on local disks and HDFS.  Local paths use the
Python file API; other file systems go through Hadoop's ``FileSystem``.  A path
without a scheme is on the session's default file system, as for Spark.

A table can also be kept in parts, such as one per value of a column.  Its newest
commit names the version that holds each part, so replacing some parts leaves
the files of all others as they are.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarbook.config import join_path, local_path, warehouse_root


class Files:
    """The few file operations the commit log needs."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def _hadoop(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p, jvm

    @cached_property
    def _default_is_local(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(conf).getScheme() == "file"

    def _local(self, path: str) -> str | None:
        """The path for Python's file API, or None where Hadoop has to open it."""
        return local_path(path) if path.startswith("file:") or self._default_is_local else None

    def write_atomic(self, path: str, text: str) -> None:
        self.write_bytes_atomic(path, text.encode("utf-8"))

    def write_bytes_atomic(self, path: str, data: bytes) -> None:
        """Write ``data`` under a temporary name and rename it to ``path``."""
        local = self._local(path)
        tmp_name = f".{os.path.basename(path)}.{uuid.uuid4().hex}.tmp"
        if local is not None:
            os.makedirs(os.path.dirname(local), exist_ok=True)
            tmp = os.path.join(os.path.dirname(local), tmp_name)
            with open(tmp, "wb") as fh:
                fh.write(data)
            os.replace(tmp, local)
            return
        fs, p, jvm = self._hadoop(path)
        tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), tmp_name)
        out = fs.create(tmp, True)
        out.write(bytearray(data))
        out.close()
        if not fs.rename(tmp, p) and not fs.exists(p):
            raise OSError(f"could not commit {path}")

    def stats(self, paths: Iterable[str]) -> dict[str, tuple[int, int]]:
        """(size in bytes, modification time in ms) of each file, from one listing per folder."""
        wanted: dict[str, dict[str, str]] = {}
        for path in paths:
            folder, name = path.rsplit("/", 1)
            wanted.setdefault(folder, {})[name] = path
        found = {}
        for folder, names in wanted.items():
            for name, size, modified in self._listing(folder):
                if name in names:
                    found[names[name]] = size, modified
        return found

    def _listing(self, folder: str) -> list[tuple[str, int, int]]:
        local = self._local(folder)
        if local is not None:
            return [(e.name, e.stat().st_size, int(e.stat().st_mtime * 1000)) for e in os.scandir(local)]
        fs, p, _ = self._hadoop(folder)
        return [(st.getPath().getName(), st.getLen(), st.getModificationTime()) for st in fs.listStatus(p)]

    def list_names(self, folder: str) -> list[str]:
        local = self._local(folder)
        if local is not None:
            return os.listdir(local) if os.path.isdir(local) else []
        fs, p, _ = self._hadoop(folder)
        if not fs.exists(p):
            return []
        return [st.getPath().getName() for st in fs.listStatus(p)]

    def read_text(self, path: str) -> str:
        local = self._local(path)
        if local is not None:
            with open(local, encoding="utf-8") as fh:
                return fh.read()
        fs, p, jvm = self._hadoop(path)
        stream = fs.open(p)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)


@dataclass(frozen=True)
class Commit:
    version: str
    run_tag: str | None
    rows: int | None
    #: Only for tables in parts: folder name of each part -> version that holds it,
    #: and the columns as a Spark schema in JSON.
    parts: dict[str, str] | None = None
    schema: str | None = None


class TableStore:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = Files(spark)

    @classmethod
    def default(cls, spark: SparkSession, namespace: str = "tables") -> "TableStore":
        return cls(spark, join_path(warehouse_root(spark), namespace))

    def _data(self, name: str, version: str) -> str:
        return join_path(self.root, name, "data", version)

    def new_version(self, name: str) -> tuple[str, str]:
        """A fresh, not yet committed version of ``name`` and its folder."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        return version, self._data(name, version)

    def location(self, name: str, version: str) -> str:
        return self._data(name, version)

    def _log(self, name: str) -> str:
        return join_path(self.root, name, "_commits")

    def commit(self, name: str, version: str, run_tag: str | None = None, rows: int | None = None, **layout) -> Commit:
        """Make ``version`` the newest committed content of ``name``."""
        commit = Commit(version, run_tag, rows, **layout)
        record = {key: value for key, value in asdict(commit).items() if value is not None or key in ("run_tag", "rows")}
        self._files.write_atomic(join_path(self._log(name), f"{version}.json"), json.dumps(record))
        return commit

    def write(self, name: str, df: DataFrame, run_tag: str | None = None, by: tuple[str, ...] = ()) -> Commit:
        """Write ``df`` as the new content of ``name``, in a folder per value of the columns ``by``.

        The row count is gathered as a metric of the write itself and kept in
        the commit record.
        """
        version, folder = self.new_version(name)
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").partitionBy(*by).parquet(folder)
        rows = int(obs.get["n"])
        return self.commit(name, version, run_tag, rows)

    def replace_parts(self, name: str, df: DataFrame, by: str, run_tag: str | None = None) -> Commit:
        """Write ``df`` in a part per value of the column ``by``, replacing the
        parts of those values and keeping all others of the table."""
        before = self.latest(name)
        version, folder = self.new_version(name)
        df.hint("rebalance", by).write.mode("errorifexists").partitionBy(by).parquet(folder)
        written = {part: version for part in self._files.list_names(folder) if part.startswith(f"{by}=")}
        kept = before.parts or {} if before is not None else {}
        return self.commit(name, version, run_tag, parts=kept | written, schema=df.drop(by).schema.json())

    def add_part(self, name: str, df: DataFrame, part: str, run_tag: str | None = None, instead_of: Iterable[str] = ()) -> Commit:
        """Write ``df`` as the new part ``part``, in place of the parts ``instead_of``; all others stay."""
        before = self.latest(name)
        version, folder = self.new_version(name)
        df.write.mode("errorifexists").parquet(join_path(folder, part))
        kept = {p: v for p, v in (before.parts or {}).items() if p not in instead_of} if before is not None else {}
        return self.commit(name, version, run_tag, parts=kept | {part: version}, schema=df.schema.json())

    def latest(self, name: str) -> Commit | None:
        """The newest committed version of ``name``, or None."""
        names = [n for n in self._files.list_names(self._log(name)) if n.endswith(".json") and not n.startswith(".")]
        return self._commit(name, max(names).removesuffix(".json")) if names else None

    def _commit(self, name: str, version: str) -> Commit:
        return Commit(**json.loads(self._files.read_text(join_path(self._log(name), f"{version}.json"))))

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """The rows of the newest (or the given) committed version."""
        commit = self.latest(name) if version is None else self._commit(name, version)
        if commit is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        if commit.parts is not None:
            return self.read_parts(name, commit, commit.parts)
        return self.spark.read.parquet(self._data(name, commit.version))

    def read_parts(self, name: str, commit: Commit, parts: Iterable[str]) -> DataFrame:
        """The rows of those of the named parts that the commit holds."""
        schema = T.StructType.fromJson(json.loads(commit.schema))
        folders = [join_path(self._data(name, commit.parts[part]), part) for part in parts if part in commit.parts]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def scan(self, name: str, columns: list[str]) -> DataFrame:
        """Named columns of the newest committed version (the Parquet reader
        prunes the others)."""
        return self.read(name).select(*columns)


def stage_table(store: TableStore, name: str, df: DataFrame, run_tag: str | None = None) -> DataFrame:
    """Store ``df`` under ``name``, replacing any earlier version whole, and
    return the rows as written (read back from storage)."""
    commit = store.write(name, df, run_tag)
    return store.read(name, commit.version)
