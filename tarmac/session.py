"""Where jobs keep what they write: stored models, tables and stream checkpoints.

Everything goes under the shared folder that ``spark.checkpoint.dir`` names.  The
setting is required: a machine-local folder would not survive the loss of an
executor or be visible to the others.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def state_root(spark: SparkSession) -> str:
    """The shared root folder for this library's outputs and checkpoints."""
    root = spark.conf.get(_CONF, None)
    if not root:
        raise RuntimeError(f"set {_CONF} to a folder shared by all executors")
    return root


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's state, e.g. resumable grid results."""
    return os.path.join(state_root(spark), "tarmac", *parts)


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A path that does not exist yet, for outputs that must never overwrite."""
    return os.path.join(state_root(spark), "tarmac", *parts, uuid.uuid4().hex)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system its URI names."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def file_stamp(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Total length and latest modification time under a path, or None if absent."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    summary = fs.getContentSummary(p)
    return int(summary.getLength()), int(fs.getFileStatus(p).getModificationTime())


def publish(spark: SparkSession, staged: str, final: str) -> bool:
    """Move a fully written folder into place; False if another run got there first.

    A rename onto an existing folder would move the staged folder inside it, so an
    existing target is left alone and this run's own staged copy is discarded.
    """
    fs, src = _fs_path(spark, staged)
    _, dst = _fs_path(spark, final)
    if fs.exists(dst):
        fs.delete(src, True)
        return False
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        if fs.exists(dst):
            fs.delete(src, True)
            return False
        raise OSError(f"could not move {staged} to {final}")
    return True


def _version(number: int) -> str:
    return f"version-{number:012d}"


def latest_version(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """The newest version of a table below ``folder``, or the newest below number ``before``."""
    fs, p = _fs_path(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    names = [n for n in names if n.startswith("version-") and (before is None or n < _version(before))]
    return os.path.join(folder, max(names)) if names else None


class VersionedTable:
    """A table that is replaced as a whole while others read it.

    Every version is written beside the others and moved into place when it is complete, so
    readers and restarts always find a whole table.  A version that exists already is left
    as it is, though its rows are computed again, for a stream needs all of a batch's rows
    read.  Versions that this run wrote are removed once two newer ones stand.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._written: list[str] = []

    def write(self, df: DataFrame, number: int) -> None:
        final = os.path.join(self._folder, _version(number))
        staged = os.path.join(self._folder, f"staged-{uuid.uuid4().hex}")
        df.write.parquet(staged)
        if publish(self._spark, staged, final):
            self._written.append(final)
        while len(self._written) > 2:
            fs, old = _fs_path(self._spark, self._written.pop(0))
            fs.delete(old, True)


def read_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version of a :class:`VersionedTable`."""
    path = latest_version(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no version of a table in {folder}")
    return spark.read.parquet(path)


def stored_once(spark: SparkSession, final: str, write) -> str:
    """Create ``final`` once: ``write(path)`` fills a staging folder, which is then
    renamed into place.  Concurrent or repeated runs reuse the first published copy."""
    if not path_exists(spark, final):
        staged = f"{final}.staging-{uuid.uuid4().hex}"
        write(staged)
        publish(spark, staged, final)
    return final


def fingerprint(*items: object) -> str:
    """Short stable digest of a job's inputs and parameters, used to name its state."""
    text = "\x1f".join(str(i) for i in items)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


#: Partitions of the rows of a fit, unless ``spark.tarmac.fitPartitions`` says otherwise.
FIT_PARTITIONS = 32


def rows_to_fit(df: DataFrame, key: str = "flight_id") -> DataFrame:
    """Rows in a fixed number of partitions by a hash of their key, sorted within each.

    Sums of floating-point numbers and sampled tree splits depend on how rows are dealt
    out.  Dealt out this way, the same rows give the same model whatever files they came
    from and however many cores the cluster has.
    """
    n = int(df.sparkSession.conf.get("spark.tarmac.fitPartitions", str(FIT_PARTITIONS)))
    return df.repartition(n, key).sortWithinPartitions(key)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a Parquet table and read it back, cutting its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Keep training rows cached (spilling to disk) for the passes of one fit.

    Iterative estimators scan their input several times; without the cache each
    scan would replay the whole preparation.  Lost cached blocks are recomputed
    from the lineage, so an executor loss costs time, not correctness.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield cached
    finally:
        cached.unpersist()
