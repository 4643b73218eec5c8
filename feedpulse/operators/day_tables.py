"""Facts whose days are rewritten as a whole: an upsert touches only the days of its rows.

A stream's running counts change every few seconds and are merged on read (``tables.BatchTable``).
Batch jobs change a few days at a time: here each upsert writes its days anew, merged, and all
others stay where they are. Readers take the latest version of each day, so they never merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse import files
from feedpulse.operators.tables import (BATCH, DAY, _max_id, day_folders, read_by_day,
                                        with_new_ids, write_by_day)


def latest_rows(stored: DataFrame, changes: DataFrame, key: tuple[str, ...],
                id_col: str | None = None, batch: str = BATCH) -> DataFrame:
    """One row per key of either input: that of the highest ``batch`` of ``changes``, else the
    stored one.

    A stored key keeps its id and a new one has none yet. Of a key stored twice, the row with
    the smallest id counts. One aggregate over both inputs, so a key with very many changes is
    combined in every task before the shuffle.
    """
    # Stored rows come below every change, the smallest id first.
    place = -1 - F.col(id_col) if id_col else F.lit(-1)
    before = stored.withColumn("_place", place.cast("long"))
    after = changes.withColumn("_place", F.col(batch).cast("long"))
    if id_col:
        after = after.withColumn(id_col, F.lit(None).cast("long"))
    names = stored.columns
    values = [c for c in names if c not in key and c != id_col]
    merged = before.unionByName(after.select(*names, "_place")).groupBy(*key).agg(
        *[F.max_by(c, "_place").alias(c) for c in values],
        *([F.min(id_col).alias(id_col)] if id_col else []))
    return merged.select(*names)


def write_merged(merged: DataFrame, path: str, id_col: str | None, after: int,
                 day_of: str = "window_start") -> None:
    """Write merged rows by day; those without an id get new ones above ``after``."""
    if id_col is None:
        write_by_day(merged, path, day_of)
        return
    merged = merged.persist()
    fresh, cached, _ = with_new_ids(merged.where(F.col(id_col).isNull()).drop(id_col), id_col, after)
    try:
        write_by_day(merged.where(F.col(id_col).isNotNull()).unionByName(fresh), path, day_of)
    finally:
        cached.unpersist()
        merged.unpersist()


def compact(stored: DataFrame, changes: DataFrame, path: str, key: tuple[str, ...],
            id_col: str | None = None, batch: str = BATCH) -> DataFrame:
    """A stored fact merged with its changes as a fresh table by day, read back with its days.

    How many files a day has depends on its rows, not on the number of batches merged.
    """
    write_merged(latest_rows(stored, changes, key, id_col, batch), path, id_col,
                 _max_id(stored, id_col) if id_col else -1)
    return read_by_day(stored.sparkSession, path, stored.schema)


class DayTable:
    """A keyed table in versions of days, over stored rows that are only read."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: tuple[str, ...],
                 base: DataFrame, id_col: str | None = None, day_of: str = "window_start"):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, tuple(key)
        self.base, self.id_col, self.day_of = base, id_col, day_of

    def versions(self, before: int | None = None) -> dict[dt.date, str]:
        """The folder with the latest version of every day that an upsert wrote."""
        found: dict[dt.date, tuple[int, str]] = {}
        for name, folder, _ in files.listed(self.path):
            if name.startswith(f"{BATCH}=") and files.exists(f"{folder}/_SUCCESS"):
                number = int(name.split("=")[1])
                if before is None or number < before:
                    for day, place in day_folders(folder):
                        found[day] = max(found.get(day, (number, place)), (number, place))
        return {day: place for day, (_, place) in found.items()}

    def _on(self, days) -> F.Column:
        """Rows of these days; the range lets the scan skip files and row groups."""
        ends = [min(days), max(days) + dt.timedelta(days=1)]
        at = F.col(self.day_of)
        return ((at >= F.lit(str(ends[0])).cast("timestamp")) & (at < F.lit(str(ends[1])).cast("timestamp"))
                & F.to_date(at).isin(list(days)))

    def current(self, before: int | None = None, days=None) -> DataFrame:
        """All rows, or those of ``days``: written days from their latest version."""
        written = self.versions(before)
        rows = self.base.select(*self.schema.fieldNames())
        if days is not None:
            rows = rows.where(self._on(days))
        if written:
            rows = rows.where(~F.coalesce(F.to_date(self.day_of).isin(list(written)), F.lit(False)))
        folders = [place for day, place in written.items() if days is None or day in days]
        if folders:
            rows = rows.unionByName(self.spark.read.schema(self.schema).parquet(*folders))
        return rows

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the days of ``rows`` by what they hold after an upsert on the key.

        Values replace, never add; new keys get new ids. A batch is written once: writing the
        same number again changes nothing.
        """
        folder = f"{self.path}/{BATCH}={batch_id}"
        days = {r[0] for r in rows.select(F.to_date(self.day_of)).distinct().collect()} - {None}
        if not days or files.exists(f"{folder}/_SUCCESS"):
            return
        stored = self.current(batch_id, days)
        top = _max_id(self.current(batch_id), self.id_col) if self.id_col else -1
        new = rows.withColumn("_batch", F.lit(batch_id))
        write_merged(latest_rows(stored, new, self.key, self.id_col, "_batch"), folder, self.id_col,
                     top, self.day_of)
