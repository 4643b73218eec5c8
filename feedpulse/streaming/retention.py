"""The posts output of a service with daily retention of expired days.

Each micro-batch's posts are appended. The first micro-batch with posts of a new day, by the
time the broker received it, also deletes the days that have expired. The last day on which that
happened is stored beside the table, so a restarted stream doesn't repeat it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse import files
from feedpulse.functions import constants as C
from feedpulse.operators import enrich, tables
from feedpulse.operators.tables import BatchTable
from feedpulse.streaming.outputs import clean_stream


class DailyRetention:
    """Deletes expired days of tables laid out by day, once for every new day.

    ``paths`` are tables that this run started (``tables.start_table``), as only their folders
    may be deleted. ``record`` is the file that remembers the last day.
    """

    def __init__(self, paths: list[str], record: str, keep_days: int = C.KEEP_DAYS):
        self.paths, self.record, self.keep_days = paths, record, keep_days

    def run(self, today: dt.date) -> bool:
        """Whether retention ran: not if it already did on ``today`` or later."""
        last = files.read_record(self.record)
        if last and dt.date.fromisoformat(last["day"]) >= today:
            return False
        for path in self.paths:
            tables.expire_days(path, today, self.keep_days)
        files.write_record(self.record, {"day": today.isoformat()})
        return True


def posts_with_retention(records: DataFrame, posts: BatchTable, retention: DailyRetention):
    """Writer of topic records: appends their valid posts, after retention on a new day.

    Micro-batches without a post do nothing. Late posts of expired days are appended as well and
    stay until retention runs again. A replayed micro-batch replaces what it had appended.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        found = enrich.posts(clean_stream(batch)).persist()
        try:
            if found.count():
                retention.run(batch.agg(F.to_date(F.max("broker_ts"))).first()[0])
                posts.append(found, batch_id)
        finally:
            found.unpersist()

    return records.writeStream.outputMode("append").foreachBatch(store)
