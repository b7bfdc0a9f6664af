"""Path checks on whatever file system a path names (local, HDFS, S3A ...).

These use the Hadoop FileSystem that Spark itself writes through, so they see the
same paths and credentials as the writers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Marker the Spark file commit protocol writes once every file of a job is in place.
SUCCESS_MARKER = "_SUCCESS"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def any_match(spark: SparkSession, pattern: str) -> bool:
    """True when some file or folder matches a path with wildcards."""
    fs, hpath = _fs_and_path(spark, pattern)
    return bool(fs.globStatus(hpath))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` committed (its success marker exists)."""
    return path_exists(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails if it already exists."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it does not exist."""
    fs, hpath = _fs_and_path(spark, folder)
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath)) if fs.exists(hpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first().value


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that appears only once it is complete; fails if it already exists."""
    folder, _, name = path.rpartition("/")
    draft = f"{folder}/.{name}-{uuid.uuid4().hex[:12]}"
    write_text(spark, draft, text)
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath) or not fs.rename(_fs_and_path(spark, draft)[1], hpath):
        raise FileExistsError(path)


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint directory.

    The checkpoint directory is the shared location the cluster names in
    ``spark.checkpoint.dir``; intermediate tables written there survive the loss of
    any executor. Each call returns a new, unused path.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("no checkpoint directory: set spark.checkpoint.dir for the session")
    return f"{base.rstrip('/')}/cabmeter/{name}-{uuid.uuid4().hex[:12]}"
