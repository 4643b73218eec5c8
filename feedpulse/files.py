"""Folders on the file system that Spark itself uses for a path."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _located(path: str):
    spark = SparkSession.active()
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def listed(path: str) -> list[tuple[str, str, bool]]:
    """Name, full path and whether it is a folder, of all entries; none if there is no folder."""
    system, place = _located(path)
    if not system.exists(place):
        return []
    return [(s.getPath().getName(), s.getPath().toString(), s.isDirectory())
            for s in system.listStatus(place)]


def exists(path: str) -> bool:
    system, place = _located(path)
    return system.exists(place)


def delete_folder(path: str) -> None:
    system, place = _located(path)
    system.delete(place, True)


def set_time(path: str, milliseconds: int) -> None:
    """Date a file: epoch milliseconds of its last change."""
    system, place = _located(path)
    system.setTimes(place, milliseconds, -1)


def read_record(path: str) -> dict | None:
    """A small record written by ``write_record``; None if there is none."""
    if not exists(path):
        return None
    system, place = _located(path)
    source = system.open(place)
    try:
        return json.loads(bytes(source.readAllBytes()))
    finally:
        source.close()


def write_record(path: str, record: dict) -> None:
    """Store a small record, which replaces the one before it as a whole."""
    spark = SparkSession.active()
    hadoop = spark._jvm.org.apache.hadoop.fs
    system, place = _located(path)
    new = hadoop.Path(f"{place.getParent()}/_{uuid.uuid4().hex}")
    out = system.create(new)
    out.write(bytearray(json.dumps(record).encode()))
    out.close()
    replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(system.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(system.makeQualified(new), system.makeQualified(place), replace)
