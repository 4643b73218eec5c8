"""Declared schemas of the feed's messages and stored tables. Nothing is inferred."""

from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()
TS, DATE = T.TimestampType(), T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Fields of a raw firehose message that the jobs read; all others are ignored.
FIREHOSE_MESSAGE = _struct(
    ("did", S),
    ("time_us", L),
    ("kind", S),
    ("commit", _struct(
        ("operation", S),
        ("collection", S),
        ("record", _struct(
            ("text", S),
            ("langs", T.ArrayType(S)),
            ("embed", _struct(("$type", S))),
        )),
    )),
)

# Raw firehose lines as stored: arrival sequence, arrival time, the JSON text.
FIREHOSE_LINES = _struct(("seq", L), ("recv_ts", TS), ("line", S))

# A flat event message on the topic, with its wire names.
BRONZE_MESSAGE = _struct(
    ("tipo", S),
    ("did", S),
    ("timestamp", D),
    ("texto", S),
    ("langs", T.ArrayType(S)),
    ("embed_tipo", S),
)

# The same message with every field kept as a VARIANT, so that its JSON type can be
# checked before the value is read.
BRONZE_VARIANTS = _struct(*[(f.name, T.VariantType()) for f in BRONZE_MESSAGE.fields])

# Topic records as a topic reader returns them.
TOPIC_RECORDS = _struct(
    ("msg_offset", L), ("topic_partition", I), ("topic", S),
    ("msg_key", T.BinaryType()), ("value", T.BinaryType()), ("broker_ts", TS),
)

POSTS = _struct(
    ("id", L), ("event_ts", TS), ("ingest_ts", TS), ("event_type", S),
    ("author_id", S), ("language", S), ("content_type", S), ("text", S),
)

EVENT_FACT = _struct(
    ("id", L), ("window_start", TS), ("window_end", TS), ("event_type", S),
    ("language", S), ("content_type", S), ("n", L),
)

WORD_FACT = _struct(
    ("window_start", TS), ("window_end", TS), ("language", S), ("word", S), ("n", L),
)


def term_fact(term: str, with_id: bool = True) -> T.StructType:
    """Schema of a stored term fact keyed by window, language and ``term``."""
    fields = [("window_start", TS), ("window_end", TS), ("language", S), (term, S), ("n", L)]
    if with_id:
        fields = [("id", L)] + fields
    return _struct(*fields)


BLOCKLIST_CSV = _struct(("termo", S), ("escopo", S))

EVENT_FACT_KEY = ("window_start", "event_type", "language", "content_type")


def term_fact_key(term: str) -> tuple[str, ...]:
    return ("window_start", "language", term)


# Declared schema of every stored table, so reading one never infers anything.
STORED_TABLES = {
    "firehose_lines": FIREHOSE_LINES,
    "bronze_messages": TOPIC_RECORDS,
    "stored_posts": POSTS,
    "event_fact": EVENT_FACT,
    "word_fact": WORD_FACT,
    "hashtag_fact": term_fact("hashtag"),
    "domain_fact": term_fact("domain"),
    "blocklist_rows": BLOCKLIST_CSV,
    "topic_batches": T.StructType([*TOPIC_RECORDS.fields, T.StructField("batch_id", L)]),
    "fact_changes": _struct(
        ("batch_id", L), ("fact", S), ("window_start", TS), ("window_end", TS), ("event_type", S),
        ("language", S), ("content_type", S), ("term", S), ("n", L)),
}
