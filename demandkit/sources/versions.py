"""Folders that hold versions of a table: a new version replaces the last one for readers, and nothing is deleted."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def new_version(path: str, number: int) -> str:
    """A fresh folder for version ``number`` (not negative) of the table at ``path``, whatever a broken write has left."""
    return f"{path}/version={number:012d}-{uuid.uuid4().hex}"


def latest_version(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Number and folder of the highest version that was written to its end; None if there is none."""
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    done = files.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS"))
    name = max((f.getPath().getParent().getName() for f in done), default=None)
    return name and (int(name[8:20]), f"{path}/{name}")
