"""Parquet tables that are replaced by publishing a new version.

A table root holds version folders and a small ``_current.json`` pointer.
Writing a version never touches earlier ones; the pointer is swapped with an
atomic rename once the new version is complete, so readers see either the
old or the new table, never a mix, and a rerun replaces rows instead of
adding them.  The pointer can carry progress fields (for example the last
merged batch) so an incremental job can resume where it stopped.
"""

from __future__ import annotations

import json
import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from intstats.sources.binary import filesystem

POINTER = "_current.json"


def read_pointer(root: str) -> dict | None:
    """The current pointer of a table root, or None when nothing was published."""
    from pyarrow import fs as pafs

    fs, p = filesystem(root)
    info = fs.get_file_info(posixpath.join(p, POINTER))
    if info.type != pafs.FileType.File:
        return None
    with fs.open_input_stream(info.path) as f:
        return json.loads(f.read().decode("utf-8"))


def _version_uri(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def publish(df: DataFrame, root: str, tag: str = "v", progress: dict | None = None, partition_by=None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and make it current."""
    name = f"{tag}-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(_version_uri(root, name))
    set_pointer(root, {"version": name, **(progress or {})})
    return name


def set_pointer(root: str, pointer: dict) -> None:
    """Atomically replace the pointer file of ``root``."""
    fs, p = filesystem(root)
    fs.create_dir(p, recursive=True)
    tmp = posixpath.join(p, f"{POINTER}.{uuid.uuid4().hex}.tmp")
    with fs.open_output_stream(tmp) as f:
        f.write(json.dumps(pointer).encode("utf-8"))
    fs.move(tmp, posixpath.join(p, POINTER))


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The current version of a table, or None (or an empty frame of ``schema``)."""
    ptr = read_pointer(root)
    if ptr is None:
        return spark.createDataFrame([], schema) if schema else None
    return spark.read.parquet(_version_uri(root, ptr["version"]))
