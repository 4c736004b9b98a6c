"""Where jobs write: a root folder taken from the session, plus file helpers.

Jobs store tables under the folder the cluster names in
``spark.checkpoint.dir`` -- shared storage every executor can reach. Only in
local mode, when nothing is configured, is a temporary folder made and set as
the checkpoint folder. File operations go through the Hadoop FileSystem API
of the session, so the same code works on local disk, HDFS and object stores.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

PACKAGE_DIR = "panelforge"


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: name a folder that every "
                               "executor can reach (for example on HDFS or object storage)")
        root = tempfile.mkdtemp(prefix="panelforge-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Location for new ``load``, ``staging`` and ``analytics`` namespaces.

    Keyed by the application id: a session's own catalog (the in-memory one
    in particular) lives as long as the application, so its table folders
    must not collide with those of earlier applications. Namespaces that a
    persistent catalog already holds keep their own locations.
    """
    app = spark.sparkContext.applicationId
    return f"{storage_root(spark)}/{PACKAGE_DIR}/warehouse/{app}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{storage_root(spark)}/{PACKAGE_DIR}/runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


class Files:
    """Thin access to the Hadoop FileSystem of a path."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, uri: str):
        p = self._jvm.org.apache.hadoop.fs.Path(uri)
        return p, p.getFileSystem(self._conf)

    def exists(self, uri: str) -> bool:
        p, fs = self._path(uri)
        return bool(fs.exists(p))

    def stamp(self, uri: str) -> str | None:
        """Digest of the paths, sizes and times of all files at ``uri``, which changes when they are replaced; None without files."""
        p, fs = self._path(uri)
        if not fs.exists(p):
            return None
        found, listed = fs.listFiles(p, True), []
        while found.hasNext():
            status = found.next()
            listed.append((str(status.getPath()), status.getLen(), status.getModificationTime()))
        return hashlib.sha256(repr(sorted(listed)).encode("utf-8")).hexdigest() if listed else None

    def delete(self, uri: str) -> bool:
        p, fs = self._path(uri)
        return bool(fs.delete(p, True))

    def rename(self, src: str, dst: str) -> bool:
        ps, fs = self._path(src)
        pd_, _ = self._path(dst)
        parent = pd_.getParent()
        if parent is not None and not fs.exists(parent):
            fs.mkdirs(parent)
        return bool(fs.rename(ps, pd_))

    def mkdirs(self, uri: str) -> bool:
        p, fs = self._path(uri)
        return bool(fs.mkdirs(p))

    def write_text(self, uri: str, text: str) -> None:
        p, fs = self._path(uri)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, uri: str) -> str | None:
        p, fs = self._path(uri)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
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

    def list_names(self, uri: str) -> list[str]:
        p, fs = self._path(uri)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))
