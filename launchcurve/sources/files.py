"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession

from launchcurve.errors import JobError, MissingInputError


def join(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def glob_escape(location: str) -> str:
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", str(location))


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve(spark, location)
    return fs.exists(path)


def require_exists(spark: SparkSession, location: str) -> None:
    if not exists(spark, location):
        raise MissingInputError(f"nothing is stored at {location}")


def require_absent(spark: SparkSession, location: str) -> None:
    if exists(spark, location):
        raise JobError(f"something is already stored at {location}")


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = resolve(spark, location)
    return fs.isFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, with its scheme and absolute path."""
    fs, path = resolve(spark, location)
    return fs.makeQualified(path).toString()


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    fs, path = resolve(spark, join(glob_escape(folder), pattern))
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def write_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Write text to a new file. Raise if the file already exists."""
    fs, path = resolve(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = resolve(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def make_dirs(spark: SparkSession, location: str) -> None:
    """Create a directory and any missing parents. Safe to call from concurrent jobs."""
    fs, path = resolve(spark, location)
    fs.mkdirs(path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory with a single rename. An existing destination directory keeps its contents."""
    fs, path = resolve(spark, destination)
    fs.mkdirs(path.getParent())
    fs.rename(resolve(spark, source)[1], path)


def move_matching(
    spark: SparkSession, folder: str, pattern: str, destination: str
) -> None:
    """Move files matching a glob pattern to ``destination``, preserving relative paths. Raise if any remain."""
    fs, destination_path = resolve(spark, destination)
    matches = fs.globStatus(resolve(spark, join(glob_escape(folder), pattern))[1]) or ()
    if matches and not fs.exists(destination_path):
        move(spark, folder, destination)
    else:
        for source in (status.getPath() for status in matches):
            target_path = destination_path.suffix(
                "/" + "/".join(source.toString().split("/")[-1 - pattern.count("/") :])
            )
            fs.mkdirs(target_path.getParent())
            fs.rename(source, target_path)
    if remaining := glob(spark, folder, pattern):
        raise JobError(f"{remaining[0]} could not be moved to {destination}")


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Only use on uniquely named directories the caller created in this run."""
    fs, path = resolve(spark, folder)
    fs.delete(path, True)


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
