"""Folders and small text files in whatever file system a path names, through Hadoop's file system API."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def absolute(spark: SparkSession, path: str) -> str:
    """The path with its file system, as the catalog and file listings name it."""
    fs, target = _open(spark, path)
    return fs.makeQualified(target).toString()


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of everything directly in a folder, in order; none if it does not exist."""
    fs, target = _open(spark, path)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(target)) if fs.exists(target) else []


def partitions(spark: SparkSession, path: str, depth: int) -> list[str]:
    """Folders below one that was written with ``depth`` partition columns, such as ``year=2024/month=1``."""
    fs, target = _open(spark, path + "/*=*" * depth)
    return ["/".join(entry.getPath().toString().split("/")[-depth:]) for entry in fs.globStatus(target) or []]


def partition_values(folder: str) -> dict[str, str | None]:
    """The values that a partition's folder stands for."""
    values = [part.split("=", 1) for part in folder.split("/")]
    return {name: None if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value) for name, value in values}


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, target = _open(spark, path)
    return fs.exists(target) and fs.getFileStatus(target).isDirectory()


def usage(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """(files, bytes, time of the last change in milliseconds) of a folder."""
    fs, target = _open(spark, path)
    summary = fs.getContentSummary(target)
    return summary.getFileCount(), summary.getLength(), fs.getFileStatus(target).getModificationTime()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a new file under another name first, so that a file with this name is always whole."""
    fs, target = _open(spark, path)
    part = target.suffix(".part")
    out = fs.create(part, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(part, target):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, target = _open(spark, path)
    stream = fs.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
