"""File-system helpers over Hadoop's FileSystem API, so paths work on any cluster store."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def tree_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Total bytes and the latest modification time (ms since epoch) of the files under ``path``."""
    fs, p = _fs(spark, path)
    it = fs.listFiles(p, True)
    size, mtime = 0, 0
    while it.hasNext():
        st = it.next()
        size += int(st.getLen())
        mtime = max(mtime, int(st.getModificationTime()))
    return size, mtime


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Files directly under ``path`` whose names end with ``suffix``, sorted by name."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [str(st.getPath().toString()) for st in fs.listStatus(p) if st.isFile()]
    return sorted(n for n in names if n.rsplit("/", 1)[-1].endswith(suffix))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """All files under ``path`` (or that file itself), without hidden ones and those in hidden folders."""
    fs, p = _fs(spark, path)
    base, found = len(str(fs.makeQualified(p).toString())), []
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = str(it.next().getPath().toString())
        if not any(part.startswith(("_", ".")) for part in name[base:].split("/")):
            found.append(name)
    return sorted(found)


def first_lines(spark: SparkSession, paths: list[str], at_once: int = 16) -> list[str]:
    """The first line of each text file ('' for an empty one), plain or compressed by the rules of its name.

    Only the start of a file is read, many files at a time.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def first(path: str) -> str:
        fs, p = _fs(spark, path)
        stream, codec = fs.open(p), codecs.getCodec(p)
        try:
            text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
            return str(jvm.java.io.BufferedReader(text).readLine() or "")
        finally:
            stream.close()

    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(first, paths))


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name pattern to stream a table from.

    A table stored as a folder of part files is streamed from that folder; a single file is picked
    by name from the folder around it, because a stream can't read the path of a file.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    fs, p = _fs(spark, path)
    return (path, None) if fs.getFileStatus(p).isDirectory() else (root, f"{name}.parquet")


def write_once(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write a batch's folder unless an earlier attempt finished it; returns the finished folder.

    The rows are computed in either case, because a restarted stream needs that to restore its state.
    An attempt that was cut off may leave some files, so the next one takes a folder of its own beside it,
    ``path.1`` and so on, and readers take the finished one.
    """
    spark, attempt, number = rows.sparkSession, path, 0
    while exists(spark, attempt):
        if exists(spark, f"{attempt}/_SUCCESS"):
            rows.write.format("noop").mode("overwrite").save()
            return attempt
        number += 1
        attempt = f"{path}.{number}"
    rows.write.parquet(attempt, partitionBy=list(partition_by) or None)
    return attempt


def finished(spark: SparkSession, path: str) -> str | None:
    """The folder in which ``write_once`` finished ``path``, if any attempt did."""
    attempt, number = path, 0
    while exists(spark, attempt):
        if exists(spark, f"{attempt}/_SUCCESS"):
            return attempt
        number += 1
        attempt = f"{path}.{number}"
    return None


def batch_folders(spark: SparkSession, path: str) -> list[str]:
    """The finished folders ``batch=...`` directly under ``path``, in order."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    found = [str(st.getPath().toString()) for st in fs.listStatus(p) if st.isDirectory()
             and st.getPath().getName().startswith("batch=")]
    return sorted(f for f in found if exists(spark, f"{f}/_SUCCESS"))
