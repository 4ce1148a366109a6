"""Session helpers: the shared work folder and Hadoop file-system access."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach.  Only
    when it is unset in a local session is a fresh local folder taken and
    made the context's checkpoint folder (the setting itself is fixed once
    the session starts); a cluster session without it is an error rather
    than a folder on one machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="run-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one job's outputs under the shared root."""
    return os.path.join(checkpoint_root(spark), "emberlake", f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def open_files(spark: SparkSession, most: int = 256) -> Iterator[None]:
    """Let tasks that write partitions keep up to ``most`` files open.

    Spark otherwise sorts the rows of each task by partition first, which
    spills large inputs to disk.  An open text file takes little memory; an
    open Parquet file holds its latest rows, encoded.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class HadoopFS:
    """Metadata operations (exists, list, rename, small writes) through the
    session's Hadoop file system, so they work on any storage Spark reads."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def qualify(self, p: str) -> str:
        """The fully qualified form of a path, as listings return it."""
        return str(self._fs(p).makeQualified(self._path(p)).toString())

    def mkdirs(self, p: str) -> None:
        self._fs(p).mkdirs(self._path(p))

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def list_files(self, root: str) -> list[str]:
        """All data files below ``root`` (recursive), hidden names skipped."""
        if not self.exists(root):
            return []
        out = []
        it = self._fs(root).listFiles(self._path(root), True)
        while it.hasNext():
            path = it.next().getPath()
            name = path.getName()
            if name.startswith("_") or name.startswith("."):
                continue
            out.append(path.toString())
        return sorted(out)

    def list_dirs(self, root: str) -> list[str]:
        """Immediate child folders of ``root``."""
        if not self.exists(root):
            return []
        return sorted(
            str(st.getPath().toString()) for st in self._fs(root).listStatus(self._path(root)) if st.isDirectory()
        )

    def sizes(self, root: str) -> dict[str, int]:
        """Byte size of every data file below ``root``."""
        out = {}
        if not self.exists(root):
            return out
        it = self._fs(root).listFiles(self._path(root), True)
        while it.hasNext():
            st = it.next()
            name = st.getPath().getName()
            if not name.startswith(("_", ".")):
                out[str(st.getPath().toString())] = int(st.getLen())
        return out

    def size(self, root: str) -> int:
        """Bytes of all files below ``root``."""
        return int(self._fs(root).getContentSummary(self._path(root)).getLength())

    def rename(self, src: str, dst: str) -> bool:
        fs = self._fs(dst)
        fs.mkdirs(self._path(dst).getParent())
        return bool(fs.rename(self._path(src), self._path(dst)))

    def write_text(self, p: str, text: str) -> None:
        out = self._fs(p).create(self._path(p), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str | None:
        if not self.exists(p):
            return None
        stream = self._fs(p).open(self._path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()
