"""Lightweight metadata operations on any Hadoop-compatible file system (local, HDFS, object store)."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_LONGEST_FIRST_LINE = 2**16


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its file system scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def literal(path: str) -> str:
    """Escape glob metacharacters in a path. Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def _glob(spark: SparkSession, folder: str, pattern: str) -> list[JavaObject]:
    fs, hadoop_path = locate(spark, f"{literal(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to the folder."""
    depth = pattern.count("/") + 1
    matches = (status.getPath().toString() for status in _glob(spark, folder, pattern))
    return ["/".join(path.split("/")[-depth:]) for path in matches]


def find_last_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last name in a folder that matches a glob pattern, or None."""
    matches = _glob(spark, folder, pattern)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def data_files(spark: SparkSession, path: str) -> list[str]:
    """List a folder's data files, skipping those Spark treats as hidden. For a file, list only that file."""
    return (
        [path]
        if is_file(spark, path)
        else [f"{path}/{name}" for name in glob_paths(spark, path, "[^_.]*")]
    )


def first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a UTF-8 file, which may be compressed."""
    fs, hadoop_path = locate(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        head_bytes = bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(
                _LONGEST_FIRST_LINE
            )
        )
    finally:
        stream.close()
    return re.split(rb"[\r\n]", head_bytes, maxsplit=1)[0].decode(
        "utf-8-sig", "replace"
    )


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file within its file system, failing if the target already exists."""
    fs, source = locate(spark, path)
    _, target = locate(spark, new_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Could not move {path} to {new_path}.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file atomically by renaming a temporary file. Return False if the path already exists."""
    fs, target = locate(spark, path)
    _, temp_path = locate(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return not fs.exists(target) and fs.rename(temp_path, target)
