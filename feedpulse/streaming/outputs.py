"""The five streaming outputs of the feed, defined once over the event-topic stream.

* Silver posts: every valid post (late ones too), appended per micro-batch with
  a replay-safe batch id.
* Event, hashtag and domain facts: running counts per 30-second window with a
  one-minute watermark, emitted whenever they change (update mode) and upserted
  on their natural key.
* Word fact: emitted once per window when the watermark closes it (append
  mode), capped at the 50 top words per window and language, then upserted.

Each output has its own checkpoint, so offsets and window state resume after a
stop; the upserts replace counts, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions import constants as C
from feedpulse.operators import enrich, facts, terms
from feedpulse.operators.tables import BatchTable
from feedpulse.sources import topic

PROCESSING_TRIGGER = {"processingTime": C.TRIGGER}
RUN_TO_END = {"availableNow": True}

# Micro-batches between compactions of a fact's upserts: one hour at 15 seconds.
COMPACT_EVERY = 240

ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep window state in RocksDB (off-heap, spills to local disk, changelog checkpoints).

    A vocabulary of words per window and language does not fit on the JVM heap at
    scale. A restarted query keeps the provider recorded in its checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
                   "true")


def clean_stream(records: DataFrame) -> DataFrame:
    """Topic records (batch or stream) → valid clean events."""
    return enrich.clean(enrich.validate(topic.decode(records, keep=())))


def _persisted(handler: Callable[[DataFrame, int, int], None]) -> Callable[[DataFrame, int], None]:
    """Run ``handler`` on a persisted micro-batch (the handlers read it more than once).

    Counting fills the cache in one pass. ``handler`` also gets the number of rows, as one
    with none (it only moved the watermark) writes nothing.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id, batch.count())
        finally:
            batch.unpersist()
    return run


def silver_posts(clean: DataFrame, table: BatchTable):
    """Writer of valid posts (null text allowed) appended idempotently per batch id."""
    posts = enrich.posts(clean)
    return (posts.writeStream.outputMode("append")
            .foreachBatch(_persisted(lambda df, bid, n: table.append(df, bid) if n else None)))


def _upsert_and_compact(table: BatchTable, compact_every: int | None):
    """Upsert each micro-batch; every ``compact_every`` batches fold them into a state."""
    def store(df: DataFrame, batch_id: int, rows: int) -> None:
        if rows:
            table.upsert(df, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact_state(batch_id)
    return store


def event_fact(clean: DataFrame, table: BatchTable, watermark: str = C.WATERMARK,
               compact_every: int | None = COMPACT_EVERY):
    """Writer of running event counts, upserted on window, type, language, content type."""
    counts = facts.event_counts(clean, watermark=watermark)
    return (counts.writeStream.outputMode("update")
            .foreachBatch(_persisted(_upsert_and_compact(table, compact_every))))


def term_fact(clean: DataFrame, kind: str, table: BatchTable, watermark: str = C.WATERMARK,
              cap: int | None = None, compact_every: int | None = COMPACT_EVERY):
    """Writer of a term fact; with ``cap`` closed windows only, ranked and capped.

    The watermark is set on the term occurrences, so only rows that carry a
    term advance it.
    """
    posts = enrich.posts(clean, require_text=True)
    occurrences = terms.occurrences(posts, kind, keep=("event_ts", "language"))
    counts = facts.term_counts(occurrences, kind, watermark=watermark)
    upsert = _upsert_and_compact(table, compact_every)
    if cap:
        def store(df: DataFrame, bid: int, rows: int) -> None:
            upsert(facts.top_per_window(df, kind, cap), bid, rows)
        return counts.writeStream.outputMode("append").foreachBatch(_persisted(store))
    return counts.writeStream.outputMode("update").foreachBatch(_persisted(upsert))


def start(writer, name: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start one output with its own checkpoint folder and trigger."""
    return (writer.queryName(name)
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .trigger(**(trigger or PROCESSING_TRIGGER))
            .start())


def start_feed(records: DataFrame, tables: dict[str, BatchTable], checkpoint_dir: str,
               trigger: dict | None = None, own: dict | None = None) -> dict[str, StreamingQuery]:
    """Start the outputs named in ``tables`` (posts, event, word, hashtag, domain).

    ``own`` holds writers that take the place of the usual ones, by output.
    """
    use_rocksdb_state(records.sparkSession)
    clean = clean_stream(records)
    writers = {
        "posts": lambda t: silver_posts(clean, t),
        "event": lambda t: event_fact(clean, t),
        "word": lambda t: term_fact(clean, "word", t, cap=C.WORDS_PER_WINDOW),
        "hashtag": lambda t: term_fact(clean, "hashtag", t),
        "domain": lambda t: term_fact(clean, "domain", t),
    }
    own = own or {}
    return {name: start(own.get(name) or writers[name](table), name, checkpoint_dir, trigger)
            for name, table in tables.items()}


def await_outputs(spark: SparkSession, queries: dict[str, StreamingQuery],
                  stop_all_on_first_end: bool = True) -> None:
    """Block until the outputs end.

    With ``stop_all_on_first_end`` (the service mode) the first output to stop
    stops the others. Otherwise (run-to-end triggers) wait for every output;
    a failure in any of them still stops the rest and is raised.
    """
    try:
        if stop_all_on_first_end:
            # Only these outputs count, not streams that ended earlier in the session.
            while not any(query.awaitTermination(1) for query in queries.values()):
                pass
        else:
            for query in queries.values():
                query.awaitTermination()
    finally:
        for query in queries.values():
            if query.isActive:
                query.stop()
        spark.streams.resetTerminated()
    for query in queries.values():
        error = query.exception()
        if error is not None:
            raise error
