"""Versions of a table that readers see whole, and that merges can't lose.

Under a table's folder, ``_published/<number>`` names the folder that holds
that version.  It is created once the version is written, and only once: of
two merges that started from the same version, the later one starts again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

MARKERS = "_published"
MERGE_ATTEMPTS = 10


class VersionConflict(Exception):
    """Someone else published the version that was to be the next one."""


def _fs(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def announce(spark: SparkSession, root: str, number: int, version: str) -> None:
    """Make ``version`` the current one, unless its number is taken."""
    marker, fs = _fs(spark, f"{root}/{MARKERS}/{number:012d}")
    try:
        out = fs.create(marker, False)
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            raise VersionConflict(f"version {number} of {root} exists") from error
        raise
    out.writeBytes(version)
    out.close()


def _named(fs, marker) -> str:
    stream = fs.open(marker)
    version = stream.readLine()
    stream.close()
    return version


def published(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Number and path of every published version, in order."""
    markers, fs = _fs(spark, f"{root}/{MARKERS}")
    # A marker without a name in it is still being written.
    found = [s.getPath() for s in fs.listStatus(markers) if s.getLen()] if fs.exists(markers) else []
    return sorted((int(m.getName()), f"{root}/{_named(fs, m)}") for m in found)


def newest(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and path of the newest published version, or 0 and None."""
    markers, fs = _fs(spark, f"{root}/{MARKERS}")
    found = [s.getPath() for s in fs.listStatus(markers) if s.getLen()] if fs.exists(markers) else []
    if not found:
        return 0, None
    last = max(found, key=lambda path: path.getName())
    return int(last.getName()), f"{root}/{_named(fs, last)}"


def replace(spark: SparkSession, root: str, write: Callable[[str, str | None], None]) -> str:
    """Publish what ``write(path, current)`` writes to ``path``; returns that path.

    ``current`` is the path of the version to start from, None for the first.
    """
    for _ in range(MERGE_ATTEMPTS):
        number, current = newest(spark, root)
        version = f"v-{uuid.uuid4().hex}"
        write(f"{root}/{version}", current)
        try:
            announce(spark, root, number + 1, version)
        except VersionConflict:
            continue
        return f"{root}/{version}"
    raise VersionConflict(f"{root} changed during each of {MERGE_ATTEMPTS} merges")
