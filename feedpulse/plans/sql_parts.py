"""Shared DuckDB SQL fragments for the reference queries that check the Spark jobs.

Each reference query is written independently of the Spark code, in DuckDB's
dialect, over the stored tables registered as views under their own names.
DuckDB's regular expressions (RE2) do not count a vertical tab as ``\\s`` and its
``lower`` differs from Java's on a dotted capital I and a word-final sigma, so
those rules are spelled out here.
"""

from __future__ import annotations

from feedpulse.functions import constants as C

WS = r"[ \t\n\x0B\f\r]"
NON_WS = r"[^ \t\n\x0B\f\r]"


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


STOPWORD_LIST = "[" + ", ".join(_quote(w) for w in C.STOPWORDS) + "]"


def java_lower(expr: str) -> str:
    """Lower-casing as Java does it: İ becomes i + combining dot, a final Σ becomes ς."""
    return (f"lower(regexp_replace(replace({expr}, 'İ', 'i' || chr(775)), "
            r"'(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g'))")


def words_of(expr: str) -> str:
    low = java_lower(expr)
    no_links = f"regexp_replace({low}, '{NON_WS}*http{NON_WS}*', '', 'g')"
    letters = rf"regexp_replace({no_links}, '[^\p{{L}} \t\n\x0B\f\r]+', '', 'g')"
    tokens = f"regexp_split_to_array({letters}, '{WS}+')"
    return (f"list_filter({tokens}, lambda w: length(w) >= {C.MIN_WORD_LENGTH} "
            f"AND NOT list_contains({STOPWORD_LIST}, w))")


def hashtags_of(expr: str) -> str:
    return (rf"list_filter(regexp_extract_all({java_lower(expr)}, '#([\p{{L}}0-9_]+)', 1), "
            f"lambda h: length(h) >= {C.MIN_HASHTAG_LENGTH})")


def domains_of(expr: str) -> str:
    return (f"list_filter(regexp_extract_all({java_lower(expr)}, "
            f"'https?://([^/ \\t\\n\\x0B\\f\\r]+)', 1), lambda d: length(d) >= {C.MIN_DOMAIN_LENGTH})")


TERMS_OF = {"word": words_of, "hashtag": hashtags_of, "domain": domains_of}


def language_of(event_type: str, first_lang: str) -> str:
    return (f"CASE WHEN {event_type} <> 'post' THEN 'na' "
            f"ELSE coalesce(lower(split_part({first_lang}, '-', 1)), 'und') END")


def content_type_of(event_type: str, embed: str) -> str:
    rules = " ".join(f"WHEN contains({embed}, '{needle}') THEN '{code}'"
                     for needle, code in C.CONTENT_TYPE_RULES)
    return f"CASE WHEN {event_type} <> 'post' THEN 'na' {rules} ELSE 'txt' END"


def window_start_of(micros: str) -> str:
    return f"to_timestamp(floor(({micros}) / 30000000.0) * 30)"


def label_map(pairs) -> str:
    return "MAP {" + ", ".join(f"{_quote(c)}: {_quote(l)}" for c, l in pairs) + "}"


LANGUAGE_LABEL_MAP = label_map(C.LANGUAGE_LABELS)
CONTENT_LABEL_MAP = label_map(C.CONTENT_TYPE_LABELS)


def language_label_of(code: str) -> str:
    return f"coalesce({LANGUAGE_LABEL_MAP}[{code}], 'Outro')"


def content_label_of(code: str) -> str:
    return f"{CONTENT_LABEL_MAP}[{code}]"


def period_of(hour: str) -> str:
    return ("CASE " + " ".join(f"WHEN {hour} < {upper} THEN '{name}'"
                               for upper, name in C.DAY_PERIODS[:-1])
            + f" ELSE '{C.DAY_PERIODS[-1][1]}' END")


def ts(text: str) -> str:
    return f"TIMESTAMPTZ '{text}+00'"


def in_range(start: str, end: str, col: str = "window_start") -> str:
    return f"{col} BETWEEN {ts(start)} AND {ts(end)}"


# Decoded and cleaned event-topic messages.
TOPIC_CTES = f"""
topic_text AS (
  SELECT topic_partition, msg_offset, try(decode(value)) AS s FROM bronze_messages
),
topic_obj AS (
  SELECT * FROM topic_text WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
),
topic_decoded AS (
  SELECT topic_partition, msg_offset,
    CASE WHEN json_type(s, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
          AND abs((s->>'$.timestamp')::DOUBLE) < 9e12
         THEN to_timestamp((s->>'$.timestamp')::DOUBLE) END AS event_ts,
    CASE WHEN json_type(s, '$.tipo') = 'VARCHAR' THEN s->>'$.tipo' END AS event_type,
    CASE WHEN json_type(s, '$.did') = 'VARCHAR' THEN s->>'$.did' END AS author_id,
    CASE WHEN json_type(s, '$.texto') = 'VARCHAR' THEN s->>'$.texto' END AS text,
    CASE WHEN json_type(s, '$.langs') = 'ARRAY'
          AND coalesce(list_bool_and(list_transform(json_type(s, '$.langs[*]'),
                                                    lambda t: t IN ('VARCHAR', 'NULL'))), true)
         THEN (s->'$.langs')::VARCHAR[] END AS langs,
    CASE WHEN json_type(s, '$.embed_tipo') = 'VARCHAR' THEN s->>'$.embed_tipo' END AS embed_type
  FROM topic_obj
),
topic_valid AS (
  SELECT * FROM topic_decoded
  WHERE event_type IS NOT NULL AND author_id IS NOT NULL AND event_ts IS NOT NULL
),
topic_clean AS (
  SELECT topic_partition, msg_offset, event_ts, event_type, author_id,
    {language_of('event_type', 'langs[1]')} AS language,
    {content_type_of('event_type', 'embed_type')} AS content_type,
    replace(text, chr(0), '') AS text
  FROM topic_valid
),
topic_posts AS (
  SELECT * FROM topic_clean WHERE event_type = 'post' AND text IS NOT NULL
)"""

# Created commits of the raw firehose and the topic messages collected from them.
FIREHOSE_CTES = f"""
fh_obj AS (
  SELECT seq, line AS s FROM firehose_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
),
fh_created AS (
  SELECT seq,
    s->>'$.did' AS did,
    CASE WHEN json_type(s, '$.time_us') IN ('BIGINT', 'UBIGINT')
         THEN (s->>'$.time_us')::BIGINT END AS time_us,
    s->>'$.commit.collection' AS collection,
    CASE WHEN json_type(s, '$.commit.record') = 'OBJECT' THEN s->>'$.commit.record.text' END AS text,
    CASE WHEN json_type(s, '$.commit.record.langs') = 'ARRAY'
         THEN (s->'$.commit.record.langs')::VARCHAR[] END AS langs,
    CASE WHEN json_type(s, '$.commit.record.embed') = 'OBJECT'
         THEN s->>'$.commit.record.embed."$type"' END AS embed_type
  FROM fh_obj
  WHERE s->>'$.kind' = 'commit' AND json_type(s, '$.commit') = 'OBJECT'
    AND s->>'$.commit.operation' = 'create'
),
fh_labeled AS (
  SELECT *, CASE collection
      {" ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in C.COLLECTION_EVENT_TYPES.items())}
    END AS event_type
  FROM fh_created
),
fh_messages AS (
  SELECT seq, event_type AS tipo, did, time_us / 1000000.0 AS timestamp,
    CASE WHEN event_type = 'post' THEN text END AS texto,
    CASE WHEN event_type = 'post' THEN langs END AS langs,
    CASE WHEN event_type = 'post' THEN embed_type END AS embed_tipo,
    time_us
  FROM fh_labeled WHERE event_type IS NOT NULL
),
fh_clean AS (
  SELECT seq, make_timestamp(time_us) AT TIME ZONE 'UTC' AS event_ts, tipo AS event_type,
    did AS author_id,
    {language_of('tipo', 'langs[1]')} AS language,
    {content_type_of('tipo', 'embed_tipo')} AS content_type,
    replace(texto, chr(0), '') AS text
  FROM fh_messages WHERE did IS NOT NULL AND time_us IS NOT NULL
),
fh_posts AS (
  SELECT * FROM fh_clean WHERE event_type = 'post' AND text IS NOT NULL
)"""

BLOCKLIST_CTES = """
entries AS (
  SELECT DISTINCT termo AS term, escopo AS scope FROM blocklist_rows
  WHERE termo IS NOT NULL AND escopo IS NOT NULL
),
blocked_terms AS (SELECT DISTINCT term FROM entries WHERE scope = 'termo'),
blocked_domains AS (SELECT DISTINCT term FROM entries WHERE scope = 'dominio')"""


def with_ctes(*parts: str, body: str) -> str:
    """``WITH`` the given CTE groups (in order), then ``body``."""
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n" + body


def term_occurrences(posts_cte: str, kind: str, keep: str) -> str:
    """SELECT of one row per term occurrence of ``kind`` in the posts of ``posts_cte``."""
    return f"SELECT {keep}, unnest({TERMS_OF[kind]('text')}) AS {kind} FROM {posts_cte}"


def domain_hidden(domain: str) -> str:
    """True when a listed domain hides ``domain`` (equal, or a '.'-suffix; literal)."""
    return (f"EXISTS (SELECT 1 FROM blocked_domains b WHERE lower({domain}) = b.term "
            f"OR ends_with(lower({domain}), '.' || b.term))")
