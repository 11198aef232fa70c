"""Small file-system helpers over Hadoop's FileSystem, so paths may be HDFS,
S3 or local alike. Only markers and manifests go through here; data is always
read and written by Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` ([] if it does not exist),
    without hidden ones."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    names = sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))
    return [name for name in names if not name.startswith(".")]


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Create a small UTF-8 file; fails if it exists.

    It is written under a hidden name and then renamed, so a reader sees the
    whole file or none, also after a crash.
    """
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        raise FileExistsError(path)
    folder, _, name = path.rpartition("/")
    _, hidden = _fs_and_path(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(hidden, hpath):
        raise FileExistsError(path)


def listing(spark: SparkSession, path: str) -> list[list]:
    """Name, size and modification time of the data files at ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    found = ((str(s.getPath().getName()), s.getLen(), s.getModificationTime()) for s in fs.listStatus(hpath))
    return sorted([name, size, time] for name, size, time in found if name[0] not in "._")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Part files of a written folder, without markers and hidden files."""
    return [
        f"{folder.rstrip('/')}/{n}"
        for n in list_names(spark, folder)
        if not n.startswith("_") and not n.startswith(".")
    ]
