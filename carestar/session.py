"""Where intermediate tables live, and how lineage is cut.

Large intermediate results (the model tables, tagged rows for id assignment)
are written as Parquet under the shared folder named by ``spark.checkpoint.dir``
and read back. That cuts lineage, survives lost executors, and keeps later
scans columnar so they get column pruning and filter pushdown.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACKS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either gets a fresh temporary folder;
    a cluster session without one is an error, since a machine-local folder
    would not be visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACKS:
        _LOCAL_FALLBACKS[key] = tempfile.mkdtemp(prefix="carestar-")
    return _LOCAL_FALLBACKS[key]


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared scratch folder."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


# Small control files (commit markers, run pointers) go through Hadoop's
# FileSystem API, so they work on whatever store the shared folder lives on.


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a temporary sibling, then rename it to ``path``, which must not exist yet.

    Markers are never overwritten: each commit or publication writes a new
    file, so readers see either the old state or the new one.
    """
    fs, target = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target) or not fs.rename(tmp, target):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def file_versions(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """(path, size, modification time) of every file at or under ``path``; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return ()
    found, files = [], fs.listFiles(p, True) if fs.getFileStatus(p).isDirectory() else None
    if files is None:
        status = fs.getFileStatus(p)
        return ((path, status.getLen(), status.getModificationTime()),)
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))
