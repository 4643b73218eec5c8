"""Stored tables on plain Parquet: idempotent appends, upserts, day layout, retention.

There is no table format here (no Delta or Iceberg), so writes are laid out so
that Spark's own dynamic partition overwrite gives the guarantees:

* Every write of a batch goes to ``batch=<id>`` partitions (under ``day=<date>``
  where the table is laid out by day). Writing the same batch id again
  replaces exactly those partitions, so a replayed micro-batch adds nothing.
* An upsert writes only the changed rows of a batch. Readers resolve the
  current row of each key as the one from the highest batch (merge on read);
  ``compact_state`` folds the batches so far into one state that later reads
  start from, and ``compact`` writes the resolved state as a plain table.
* Days are partitions, so a day range is read by partition pruning and dropped
  by deleting its folders.

Tables that are started by this code in a run are the only ones whose folders
it ever deletes (see ``expire_days``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse import files

BATCH = "batch"
DAY = "day"
# Folder (hidden from Parquet readers) holding compacted states of a batch table.
STATE = "_state"
# File with the latest batch and the largest ids before and after it.
IDS = "_ids"
# The stored rows a table starts from sit in this batch, before any real batch.
BASE_BATCH = -1
# Up to this many changed keys per batch are broadcast to look up stored ids.
LOOKUP_BROADCAST_ROWS = 1_000_000

_started_here: set[str] = set()


def _with_partitions(schema: T.StructType, by_day: bool) -> T.StructType:
    fields = list(schema.fields)
    if by_day:
        fields.append(T.StructField(DAY, T.DateType(), True))
    fields.append(T.StructField(BATCH, T.LongType(), True))
    return T.StructType(fields)


def write_by_day(df: DataFrame, path: str, ts_col: str, mode: str = "errorifexists") -> None:
    """Write ``df`` with a ``day`` partition column (the UTC date of ``ts_col``).

    Rows are range-partitioned by (day, time): a busy day is split over several
    tasks instead of landing in one, each file covers a narrow time range (its
    row-group statistics skip well on time filters), and a day's files are few.
    """
    (df.withColumn(DAY, F.to_date(F.col(ts_col)))
     .repartitionByRange(F.col(DAY), F.col(ts_col))
     .write.mode(mode).partitionBy(DAY).parquet(path))


def read_by_day(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a day-partitioned table written by ``write_by_day``."""
    return spark.read.schema(_drop_batch(_with_partitions(schema, True))).parquet(path)


def _drop_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != BATCH])


def day_folders(path: str) -> list[tuple[dt.date, str]]:
    """The ``day=`` partition folders directly under ``path`` with their dates."""
    found = []
    for name, folder, is_folder in files.listed(path):
        if is_folder and name.startswith(f"{DAY}="):
            try:
                found.append((dt.date.fromisoformat(name.split("=", 1)[1]), folder))
            except ValueError:
                continue
    return found


def start_table(path: str) -> str:
    """Record that ``path`` is a table started by this run (so it may expire days)."""
    _started_here.add(path.rstrip("/"))
    return path


def expire_days(path: str, today, keep_days: int = 1) -> list[str]:
    """Delete day partitions older than ``today - keep_days`` from a day-laid-out table.

    Only tables started by this run (``start_table``) are touched; any other
    path raises. Returns the deleted folders. Running it twice on the same day
    deletes nothing the second time.
    """
    if path.rstrip("/") not in _started_here:
        raise PermissionError(f"{path} was not started by this run; drop its partitions "
                              "through the catalog instead")
    today = dt.date.fromisoformat(str(today))
    cutoff = today - dt.timedelta(days=keep_days)
    removed = []
    for day, folder in day_folders(path):
        if day < cutoff:
            files.delete_folder(folder)
            removed.append(folder)
    return removed


def _max_id(df: DataFrame, id_col: str) -> int:
    value = df.agg(F.max(id_col)).first()[0]
    return -1 if value is None else int(value)


def with_new_ids(rows: DataFrame, id_col: str, after: int) -> tuple[DataFrame, DataFrame, int]:
    """Rows with dense ids above ``after``, the cached rows to release after writing, the last id.

    Rows are counted per task, so each task knows where its ids start; one number a task
    reaches the driver. The rows are cached so that counting and writing see the same tasks.
    """
    placed = rows.withColumn("_place", F.monotonically_increasing_id()).persist()
    task = F.shiftright("_place", 33)
    counts = dict(placed.groupBy(task).count().collect())
    starts, start = [], after + 1
    for number in range(max(counts, default=-1) + 1):
        starts.append(start)
        start += counts.get(number, 0)
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    first = F.get(F.lit(starts or [start]).cast("array<bigint>"), task.cast("int"))
    return placed.withColumn(id_col, first + within).drop("_place"), placed, start - 1


class BatchTable:
    """A Parquet table written in numbered batches: idempotent append and upsert.

    ``base`` is the table's stored rows at the start (read-only: never written
    or deleted). ``key`` names the natural key for upserts; ``id_col`` a
    surrogate id to keep for stored keys and to assign to new ones; ``by_day``
    lays the changes out by the UTC date of ``day_of``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 key: tuple[str, ...] = (), id_col: str | None = None,
                 base: DataFrame | None = None, by_day: bool = False,
                 day_of: str = "window_start"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = tuple(key)
        self.id_col = id_col
        self.base = base
        self.by_day = by_day
        self.day_of = day_of
        self._stored = _with_partitions(schema, by_day)
        # Batches and states that this object wrote: only these may be removed once replaced.
        self._own_batches: set[int] = set()
        self._own_states: list[str] = []
        self._replaced: list[str] = []
        # Batches up to this one are folded into a compacted state that replaces the
        # base (see ``compact_state``); readers skip their folders.
        self._state_through = BASE_BATCH
        self._load_state()

    # reading -----------------------------------------------------------
    def _written(self) -> DataFrame:
        return self.spark.read.schema(self._stored).parquet(self.path)

    def batches(self, before: int | None = None) -> DataFrame:
        """Every stored and written row with its batch number (base rows are batch -1).

        Once a state is compacted, it is the base and the batches it holds are skipped
        (a partition filter on ``batch``, so their files are not even listed for reading).
        """
        cols = [f.name for f in self.schema.fields]
        parts = []
        if self.base is not None:
            parts.append(self.base.select(*cols).withColumn(BATCH, F.lit(BASE_BATCH).cast("long")))
        if self._has_batches():
            written = self._written().select(*cols, BATCH)
            if self._state_through > BASE_BATCH:
                written = written.where(F.col(BATCH) > self._state_through)
            if before is not None:
                written = written.where(F.col(BATCH) < before)
            parts.append(written)
        if not parts:
            return self.spark.createDataFrame([], _drop_day(self._stored))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def _has_batches(self) -> bool:
        return any(name.startswith((f"{BATCH}=", f"{DAY}=")) for name, _, _ in
                   files.listed(self.path))

    # compaction ----------------------------------------------------------
    def states(self) -> list[tuple[int, str]]:
        """Committed compacted states: (last batch folded in, folder), oldest first."""
        found = []
        for name, folder, is_folder in files.listed(f"{self.path}/{STATE}"):
            if not is_folder or not name.startswith("through="):
                continue
            if files.exists(f"{folder}/_SUCCESS"):
                through = int(name.split("=", 1)[1].split(".", 1)[0])
                found.append((through, f"{self.path}/{STATE}/{name}"))
        return sorted(found)

    def _load_state(self) -> None:
        states = self.states()
        if states:
            through, folder = states[-1]
            self.base = self.spark.read.schema(self.schema).parquet(folder)
            self._state_through = through

    def compact_state(self, through: int) -> None:
        """Fold the base and batches up to ``through`` into one compacted state.

        Later reads merge only the state and the batches after it, so reading cost
        stays bounded however long a stream runs. Each attempt writes a new folder
        and only a committed one (``_SUCCESS``) is used, so a failed or repeated
        compaction never leaves a half-written state in use. Folders of this run that a
        state replaces are removed at the next compaction, when their readers are done.
        """
        state = self.current(before=through + 1)
        folder = f"{self.path}/{STATE}/through={through}.{uuid.uuid4().hex[:8]}"
        if self.by_day:
            write_by_day(state, folder, self.day_of)
        else:
            state.repartitionByRange(self.day_of, *self.key).write.parquet(folder)
        for old in self._replaced:
            files.delete_folder(old)
        folded = {f"{BATCH}={n}" for n in self._own_batches if n <= through}
        days = [f for _, f in day_folders(self.path)] if self.by_day else [self.path]
        self._replaced = self._own_states + [
            path for day in days for name, path, _ in files.listed(day) if name in folded]
        self._own_batches = {n for n in self._own_batches if n > through}
        self._own_states = [folder]
        self._load_state()

    def appended(self) -> DataFrame:
        """All rows, stored and appended, without the batch column (append-only tables)."""
        return self.batches().drop(BATCH)

    def current(self, before: int | None = None) -> DataFrame:
        """The current row per key: the one from the highest batch (merge on read).

        A keyed aggregate with partial aggregation: each key meets at most one
        row per batch, and a hot key is combined before the shuffle. Each value
        column is taken with ``max_by`` on the batch (a key has one row per
        batch, so all come from the same row); fixed-width values keep it a hash
        aggregate.
        """
        rows = self.batches(before)
        values = [c for c in rows.columns if c not in self.key and c != BATCH]
        latest = [F.max_by(F.col(c), F.col(BATCH)).alias(c) for c in values]
        return rows.groupBy(*self.key).agg(*latest).select(
            *[f.name for f in self.schema.fields])

    # writing -----------------------------------------------------------
    def _write(self, rows: DataFrame, batch_id: int) -> None:
        cols = [f.name for f in self.schema.fields]
        out = rows.select(*cols).withColumn(BATCH, F.lit(batch_id).cast("long"))
        parts = [BATCH]
        if self.by_day:
            out = out.withColumn(DAY, F.to_date(F.col(self.day_of)))
            parts = [DAY, BATCH]
            # As in write_by_day: a day's rows lie in few files, a busy day in several tasks.
            out = out.repartitionByRange(DAY, self.day_of)
        if self.day_of in cols:
            out = out.sortWithinPartitions(*parts[:-1], self.day_of)
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(self.path))
        self._own_batches.add(batch_id)

    def _top(self, batch_id: int) -> int:
        """Largest id stored before ``batch_id``, from a small record of the latest batch.

        Stored rows are scanned only where the record can't tell: before the first batch of a
        table, or when a batch older than the latest is written again.
        """
        last = files.read_record(f"{self.path}/{IDS}")
        if last and last["batch"] <= batch_id:
            return last["before"] if last["batch"] == batch_id else last["after"]
        return _max_id(self.batches(before=batch_id), self.id_col)

    def _note_ids(self, batch_id: int, before: int, after: int) -> None:
        """Record the largest ids; writing an older batch again leaves the latest in place."""
        path = f"{self.path}/{IDS}"
        last = files.read_record(path)
        if last and last["batch"] > batch_id:
            batch_id, before, after = last["batch"], last["before"], max(after, last["after"])
        files.write_record(path, {"batch": batch_id, "before": before, "after": after})

    def start_from(self, rows: DataFrame) -> None:
        """Write the rows that a new table starts from; they keep their ids."""
        self._write(rows, BASE_BATCH)
        if self.id_col:
            self._note_ids(BASE_BATCH, -1, _max_id(rows, self.id_col))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append ``rows`` as batch ``batch_id``; writing the same batch id again replaces it.

        With ``id_col`` each row gets a new id above every id stored so far; with
        an ``ingest_ts`` column in the schema, the write time.
        """
        if self.id_col:
            top = self._top(batch_id)
            rows, cached, last = with_new_ids(rows.drop(self.id_col), self.id_col, top)
        if "ingest_ts" in self.schema.fieldNames() and "ingest_ts" not in rows.columns:
            rows = rows.withColumn("ingest_ts", F.current_timestamp())
        self._write(rows, batch_id)
        if self.id_col:
            cached.unpersist()
            self._note_ids(batch_id, top, last)

    def _earlier_rows_of(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """Rows written before ``batch_id`` whose key is among ``keys``.

        One small job sizes the batch: its key count decides whether the keys are
        broadcast, and when the key has a window start, the scan of earlier rows
        is limited to the batch's window range, which the Parquet reader uses to
        skip row groups and files; a batch of the last minutes never reads the
        whole history.
        """
        earlier = self.batches(before=batch_id)
        windowed = "window_start" in self.key
        stats = keys.agg(F.count(F.lit(1)).alias("n"),
                         *([F.min("window_start").alias("lo"), F.max("window_start").alias("hi")]
                           if windowed else [])).first()
        if stats["n"] == 0:
            return earlier.limit(0)
        if stats["n"] <= LOOKUP_BROADCAST_ROWS:
            keys = F.broadcast(keys)
        if windowed:
            earlier = earlier.where(F.col("window_start").between(F.lit(stats["lo"]),
                                                                  F.lit(stats["hi"])))
        return earlier.join(keys, list(self.key), "left_semi")

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows`` on the key as batch ``batch_id``: values replace, never add.

        Keys already stored keep their id; new keys get new ids. The lookup reads
        only keys of this batch (broadcast when the batch is small enough).
        """
        if self.id_col:
            changed = rows.drop(self.id_col)
            # A key keeps the id it was first given, so any earlier row of the key has it.
            known = (self._earlier_rows_of(changed.select(*self.key), batch_id)
                     .groupBy(*self.key).agg(F.max(self.id_col).alias(self.id_col)))
            merged = changed.join(known, list(self.key), "left")
            top = self._top(batch_id)
            fresh, cached, last = with_new_ids(
                merged.where(F.col(self.id_col).isNull()).drop(self.id_col), self.id_col, top)
            rows = merged.where(F.col(self.id_col).isNotNull()).unionByName(fresh)
        self._write(rows, batch_id)
        if self.id_col:
            cached.unpersist()
            self._note_ids(batch_id, top, last)

    def compact(self, path: str, mode: str = "errorifexists") -> DataFrame:
        """Write the current state as a plain table at ``path`` (by day if laid out so)."""
        out = self.current()
        if self.by_day:
            write_by_day(out, path, self.day_of, mode)
            return read_by_day(self.spark, path, self.schema).drop(DAY)
        if self.day_of in out.columns:
            out = out.repartitionByRange(self.day_of, *self.key)
        out.write.mode(mode).parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)


def _drop_day(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != DAY])


def dedupe_posts(posts: DataFrame, copy_key=("event_ts", "event_type", "author_id",
                                              "language", "content_type", "text"),
                 order_col: str = "id") -> DataFrame:
    """One row per group of copies (equal in ``copy_key``, nulls equal): the smallest id.

    An aggregate, not a window: copies of a hot post are combined in each task
    before the shuffle, so one huge group never lands whole in one task. The
    other columns are taken with ``min_by`` on the id, whose fixed-width buffers
    keep it a hash aggregate.
    """
    others = [c for c in posts.columns if c not in copy_key and c != order_col]
    picked = [F.min_by(F.col(c), F.col(order_col)).alias(c) for c in others]
    return (posts.groupBy(*copy_key).agg(F.min(order_col).alias(order_col), *picked)
            .select(*posts.columns))
