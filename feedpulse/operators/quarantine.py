"""Topic messages that the feed can't use, with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.sources import topic


def unusable(records: DataFrame) -> DataFrame:
    """The messages that decode to no valid event, unchanged, with the first reason that holds.

    ``json``: not one JSON object in valid UTF-8; ``type``, ``author``, ``time``: that field is
    absent or of another JSON type, or the time is none that Spark can hold. Together with the
    valid events these are all messages, as both come from the same parse.
    """
    parsed = topic.decode(records, keep=("topic_partition", "msg_offset", "broker_ts", "value"),
                          readable=True)
    reason = (F.when(~F.col("readable"), "json").when(F.col("event_type").isNull(), "type")
              .when(F.col("author_id").isNull(), "author").when(F.col("event_ts").isNull(), "time"))
    return (parsed.withColumn("reason", reason).where("reason is not null")
            .select("topic_partition", "msg_offset", "broker_ts", "reason", "value"))
