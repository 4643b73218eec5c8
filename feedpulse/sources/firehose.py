"""Raw firehose lines: parse, keep created commits, name event types, flatten.

This is the collector's work re-expressed as Spark operators: the same functions
run on a static table of lines or on a stream of them, on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.functions.columns import event_type_of_collection
from feedpulse.sources.parsing import parse_once


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw firehose lines from a table (``seq``, ``recv_ts``, ``line``) or text files.

    With ``fmt="text"`` each file line is one message; ``seq`` is then null.
    """
    if fmt == "text":
        return spark.read.text(path).select(
            F.lit(None).cast("long").alias("seq"),
            F.lit(None).cast("timestamp").alias("recv_ts"),
            F.col("value").alias("line"))
    return spark.read.schema(schemas.FIREHOSE_LINES).format(fmt).load(path)


def read_lines_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw firehose lines as a stream, with the declared schema."""
    reader = spark.readStream.schema(schemas.FIREHOSE_LINES).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse each line against the declared message schema, permissively.

    A malformed line, a non-object or an empty line parses to nulls; a field of
    the wrong JSON type (an ``embed`` that is a string, ``langs`` that is not an
    array) becomes null and the rest of the message stands. Nothing raises.
    """
    others = [c for c in lines.columns if c != line_col]
    return parse_once(lines, F.col(line_col), schemas.FIREHOSE_MESSAGE, "_msg", others)


def created_commits(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Commits that create a record: kind = 'commit' and operation = 'create', exactly.

    Keeps the line's other columns and adds ``did``, ``time_us``, ``collection``
    and the record fields ``text``, ``langs``, ``embed_type`` (null when the
    record or embed is null or not an object). Repeated lines each give a row.
    """
    m = F.col("_msg")
    return (
        parse_lines(lines, line_col)
        .where((m.getField("kind") == "commit")
               & (m.getField("commit").getField("operation") == "create"))
        .select(
            *[c for c in lines.columns if c != line_col],
            m.getField("did").alias("did"),
            m.getField("time_us").alias("time_us"),
            m.getField("commit").getField("collection").alias("collection"),
            m.getField("commit").getField("record").getField("text").alias("text"),
            m.getField("commit").getField("record").getField("langs").alias("langs"),
            m.getField("commit").getField("record").getField("embed")
             .getField("$type").alias("embed_type"),
        )
    )


def label_collections(commits: DataFrame) -> DataFrame:
    """Name each commit's event type from its collection; drop other collections."""
    return (commits.withColumn("event_type", event_type_of_collection(F.col("collection")))
            .where(F.col("event_type").isNotNull()))


def micros_to_seconds(time_us: Column) -> Column:
    """Epoch microseconds to epoch seconds as a double."""
    return time_us / F.lit(1_000_000.0)


def to_bronze(labeled: DataFrame) -> DataFrame:
    """Flatten labeled commits into topic messages with their wire names.

    Text, languages and embed type are kept for posts only; a like whose record
    carries text still publishes none. Text is passed on unchanged.
    """
    is_post = F.col("event_type") == "post"
    return labeled.select(
        F.col("event_type").alias("tipo"),
        F.col("did"),
        micros_to_seconds(F.col("time_us")).alias("timestamp"),
        F.when(is_post, F.col("text")).alias("texto"),
        F.when(is_post, F.col("langs")).alias("langs"),
        F.when(is_post, F.col("embed_type")).alias("embed_tipo"),
    )


def collect(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Raw lines to topic messages: created posts, likes, reposts and follows only."""
    return to_bronze(label_collections(created_commits(lines, line_col)))


def as_topic_value(messages: DataFrame) -> DataFrame:
    """One ``value`` column per message: UTF-8 JSON with the wire names, unkeyed.

    Null fields are left out of the JSON, which readers take as null.
    """
    return messages.select(
        F.to_json(F.struct(*[F.col(c) for c in schemas.BRONZE_MESSAGE.fieldNames()]))
        .alias("value"))
