"""The event topic: read records (batch or stream) and decode flat event messages.

In production the topic is a Kafka topic; stored copies of its records (Parquet
with the same columns as Kafka's source) and folders of JSON lines are read the
same way, so tests and backfills run the very same plan.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import files, schemas
from feedpulse.sources.parsing import parse_once

# Timestamps are 64-bit microseconds. Windows and days around the last one would overflow and
# fail the job, so the limit is a day less.
_MAX_EPOCH_SECONDS = float(2**63 // 1_000_000 - 86_400)


def read_records(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                 **options: str) -> DataFrame:
    """Topic records in batch: a stored copy at ``path``, or ``fmt="kafka"`` with options."""
    if fmt == "kafka":
        return from_kafka(spark.read.format("kafka").options(**options).load())
    if fmt == "text":
        return _text_records(spark.read.options(**options).text(path))
    return spark.read.schema(schemas.TOPIC_RECORDS).format(fmt).options(**options).load(path)


def read_records_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Topic records as a stream.

    ``fmt="kafka"`` subscribes with the given options (``kafka.bootstrap.servers``,
    ``subscribe``; ``startingOffsets`` defaults to latest, as on a first start).
    Otherwise files at ``path`` are read with the declared record schema.
    """
    if fmt == "kafka":
        # Split each topic partition's offset range over the cores: parsing runs in
        # parallel without a shuffle even when the topic has few partitions.
        options.setdefault("minPartitions", str(spark.sparkContext.defaultParallelism))
        return from_kafka(spark.readStream.format("kafka").options(**options).load())
    reader = spark.readStream.options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "text":
        return _text_records(reader.text(path))
    return reader.schema(schemas.TOPIC_RECORDS).format(fmt).load(path)


def from_kafka(kafka: DataFrame) -> DataFrame:
    """Kafka source rows renamed to the record columns used here."""
    return kafka.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("topic"),
        F.col("key").alias("msg_key"),
        F.col("value"),
        F.col("timestamp").alias("broker_ts"),
    )


def _text_records(text: DataFrame) -> DataFrame:
    """Records from JSON-lines files: one message per line, no position."""
    return text.select(
        F.lit(None).cast("long").alias("msg_offset"),
        F.lit(None).cast("int").alias("topic_partition"),
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(None).cast("timestamp").alias("broker_ts"),
    )


# JSON numbers as a VARIANT reports them.
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _string_field(v: Column) -> Column:
    """The field as a string when it is a JSON string, else null (numbers are not text)."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def _number_field(v: Column) -> Column:
    """The field as a double when it is a JSON number, else null (strings are not numbers)."""
    kind = F.schema_of_variant(v)
    return F.when(kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL"),
                  F.variant_get(v, "$", "double"))


def _string_array_field(v: Column) -> Column:
    """The field as an array when it is a JSON array of strings (or nulls), else null."""
    return F.when(F.schema_of_variant(v).isin("ARRAY<STRING>", "ARRAY<VOID>"),
                  F.variant_get(v, "$", "array<string>"))


def decode(records: DataFrame, keep=("topic_partition", "msg_offset"),
           readable: bool = False) -> DataFrame:
    """Decode message values against the fixed schema and derive event time.

    A value that is not valid UTF-8, or not a JSON object, decodes to nulls. A
    field that is absent, null or of another JSON type (a number where text is
    expected, text where a number is) is null and the rest of the message stands.
    Each field is parsed once into a VARIANT, whose JSON type is checked before
    it is read. ``event_ts`` is the epoch-seconds timestamp at microsecond
    precision (0.0 is 1970-01-01 and is kept). With ``readable``, a column of that name
    says whether the value was a JSON object at all.
    """
    text = F.when(F.is_valid_utf8(F.col("value")), F.col("value").cast("string"))
    parsed = parse_once(records, text, schemas.BRONZE_VARIANTS, "_m", keep)
    seconds = _number_field(F.col("_m.timestamp"))
    event_ts = F.when(F.abs(seconds) < _MAX_EPOCH_SECONDS, F.timestamp_seconds(seconds))
    return parsed.select(
        *keep,
        event_ts.alias("event_ts"),
        _string_field(F.col("_m.tipo")).alias("event_type"),
        _string_field(F.col("_m.did")).alias("author_id"),
        _string_field(F.col("_m.texto")).alias("text"),
        _string_array_field(F.col("_m.langs")).alias("langs"),
        _string_field(F.col("_m.embed_tipo")).alias("embed_type"),
        *([F.col("_m").isNotNull().alias("readable")] if readable else []),
    )


def store_batches(records: DataFrame, path: str, batch: str = "batch_id") -> None:
    """Store a topic log so that a stream reads the records of each ``batch`` as one micro-batch.

    Every batch becomes one file. The files are dated in the order of their batches, as a file
    stream takes the oldest first; read them with ``max_files_per_trigger=1``.
    """
    (records.withColumn("_batch", F.col(batch)).repartition("_batch")
     .write.partitionBy("_batch").parquet(path))
    folders = sorted((int(name.split("=")[1]), folder) for name, folder, _ in files.listed(path)
                     if name.startswith("_batch="))
    now = int(time.time() * 1000)
    for place, (_, folder) in enumerate(folders):
        for _, file, _ in files.listed(folder):
            files.set_time(file, now + 1000 * (place - len(folders)))


def read_batches_stream(spark: SparkSession, path: str) -> DataFrame:
    """A log written by ``store_batches`` as a stream, with its ``batch_id``."""
    return (spark.readStream.schema(schemas.STORED_TABLES["topic_batches"])
            .option("maxFilesPerTrigger", "1").parquet(f"{path}/*"))


def publish_stream(messages_value: DataFrame, checkpoint: str, fmt: str = "text",
                   path: str | None = None, trigger: dict | None = None, **options: str):
    """Start a stream writing ``value`` rows to the topic (``fmt="kafka"``) or to a folder.

    The checkpoint records which input was published, so a restart resumes
    where the last committed micro-batch ended.
    """
    writer = (messages_value.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).options(**options))
    if trigger:
        writer = writer.trigger(**trigger)
    if fmt == "kafka":
        return writer.format("kafka").start()
    return writer.format(fmt).option("path", path).start()


def publish(messages_value: DataFrame, fmt: str = "text", path: str | None = None,
            mode: str = "append", **options: str) -> None:
    """Write ``value`` rows (see ``firehose.as_topic_value``) to a topic or a folder, in batch."""
    writer = messages_value.write.mode(mode).options(**options)
    if fmt == "kafka":
        writer.format("kafka").save()
    else:
        writer.format(fmt).save(path)
