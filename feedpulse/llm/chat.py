"""Chat formatting: records of any known layout become one training text.

Datasets name the parts of a conversation differently. The paths of the fields that a record
fills are hashed, and this fingerprint selects the mapping that turns the record into turns of
a role and a text. Everything runs as built-in Spark expressions.

A turn is written as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. Where a
text itself has ``<|``, with or without backslashes between, one backslash more is put in, so
no text can end its turn, and taking it out again restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.common import without

START, END = "<|im_start|>", "<|im_end|>\n"

# All fields that a mapping reads; others in a record don't matter.
RECORD = ("messages array<struct<role string, content string>>, "
          "conversations array<struct<`from` string, value string>>, system string, "
          "prompt string, completion string, response string, instruction string, "
          "input string, output string, question string, answer string")

_LISTS = {"messages": ("role", "content"), "conversations": ("from", "value")}
_SINGLE = ("system", "prompt", "completion", "response", "instruction", "input", "output",
           "question", "answer")


def _pair(first: str, second: str, system: bool = False) -> str:
    turns = [("user", first), ("assistant", second)]
    return "array(" + ", ".join(f"struct('{role}' AS role, {text} AS text)" for role, text in
                                [("system", "r.system")] * system + turns) + ")"


def _layouts() -> dict[tuple[str, ...], str]:
    """Paths of the filled fields -> the turns as an SQL expression over the record ``r``."""
    found = {
        ("messages[].content", "messages[].role"):
            "transform(r.messages, m -> struct(coalesce(m.role, '') AS role, "
            "coalesce(m.content, '') AS text))",
        ("conversations[].from", "conversations[].value"):
            "transform(r.conversations, m -> struct(CASE m.`from` WHEN 'human' THEN 'user' "
            "WHEN 'gpt' THEN 'assistant' ELSE coalesce(m.`from`, '') END AS role, "
            "coalesce(m.value, '') AS text))",
        ("input", "instruction", "output"):
            _pair("r.instruction || if(r.input = '', '', '\\n\\n' || r.input)", "r.output"),
    }
    # A system text beside a list of turns is its first turn.
    for paths, turns in [(p, t) for p, t in found.items() if "[]" in p[0]]:
        found[(*paths, "system")] = \
            f"concat(array(struct('system' AS role, r.system AS text)), {turns})"
    for first, second in (("prompt", "completion"), ("prompt", "response"),
                          ("instruction", "output"), ("instruction", "response"),
                          ("question", "answer"), ("input", "output")):
        found[tuple(sorted((first, second)))] = _pair(f"r.{first}", f"r.{second}")
        found[tuple(sorted((first, second, "system")))] = _pair(f"r.{first}", f"r.{second}", True)
    return found


LAYOUTS = _layouts()


def _paths() -> Column:
    """Paths of the fields that the record ``r`` fills, in alphabetical order."""
    paths = [F.when(F.expr(f"exists(r.{name}, m -> m.`{field}` IS NOT NULL)"), f"{name}[].{field}")
             for name, fields in _LISTS.items() for field in fields]
    paths += [F.when(F.col(f"r.{name}").isNotNull(), name) for name in _SINGLE]
    return F.sort_array(F.array_compact(F.array(*paths)))


def _typed(records: DataFrame, record: str) -> Column:
    """The fields of ``RECORD`` in a column of JSON text or of structs; missing ones are null."""
    kind = records.schema[record].dataType
    if not isinstance(kind, T.StructType):
        # Spark's parser takes 20 million characters a string unless it is told otherwise.
        return F.from_json(record, RECORD, {"maxStringLen": str(2**31 - 1)})
    fields = []
    for field in T.StructType.fromDDL(RECORD):
        value = F.col(record)[field.name] if field.name in kind.names else F.lit(None)
        if field.name in _LISTS and field.name in kind.names:
            names = _LISTS[field.name]
            value = F.transform(value, lambda m: F.struct(*[m[n].alias(n) for n in names]))
        fields.append(value.cast(field.dataType).alias(field.name))
    return F.when(F.col(record).isNotNull(), F.struct(*fields))


def turns(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``fingerprint`` and ``turns`` (array of role and text).

    ``record`` holds JSON objects, or structs with such fields. A record of an unknown layout, a
    null one and text that is no JSON object have null turns. Texts may have any length.
    Columns with the names of the new ones are replaced.
    """
    own = F.struct(*without(records, ["fingerprint", "turns"]).columns).alias("own")
    out = records.select(own, _typed(records, record).alias("r"))
    fingerprint, choice = F.xxhash64(_paths()), None
    for paths, expression in LAYOUTS.items():
        known = fingerprint == F.xxhash64(F.array(*map(F.lit, sorted(paths))))
        made = F.expr(expression)
        choice = F.when(known, made) if choice is None else choice.when(known, made)
    return out.select("own.*", fingerprint.alias("fingerprint"), choice.alias("turns"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_in(role: Column) -> Column:
    """A role on one line: backslashes doubled, line breaks as backslash and n."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role_out(role: Column) -> Column:
    parts = F.split(unescaped(role), r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def format_turns(chats: DataFrame) -> DataFrame:
    """``chats`` with ``segments``: the training text in pieces, each with whether it is
    ``trained`` on. Only what assistants say is. Joined, the pieces are ``formatted``."""
    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(START), _role_in(turn["role"]), F.lit("\n"))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("trained")),
                       F.struct(escaped(turn["text"]).alias("text"),
                                (turn["role"] == "assistant").alias("trained")),
                       F.struct(F.lit(END).alias("text"), F.lit(False).alias("trained")))

    return (chats.withColumn("segments", F.flatten(F.transform("turns", pieces)))
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def read_turns(formatted: Column) -> Column:
    """The turns (role and text) that a formatted text holds."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(_role_out(F.substr(role, F.lit(len(START) + 1))).alias("role"),
                        unescaped(F.substr(part, F.length(role) + 2)).alias("text"))

    parts = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def trained_text(segments: Column) -> Column:
    """All text that is trained on, unescaped and joined without anything between."""
    own = F.filter(segments, lambda s: s["trained"])
    return F.array_join(F.transform(own, lambda s: unescaped(s["text"])), "")


def records_of_turns(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                     role: str = "role", text: str = "text") -> DataFrame:
    """Stored turns as one record with ``messages`` per conversation: ``conv_id`` and ``record``.

    Turns are ordered by their number, then by role and text; those without a number come
    last. Null roles and texts are empty. Repeated rows are turns of their own.
    """
    said = F.struct(F.col(turn).isNull().alias("last"), F.col(turn).alias("turn"),
                    F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("content"))
    messages = F.transform(F.sort_array(F.collect_list(said)),
                           lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return (rows.groupBy(F.col(conv_id).alias("conv_id")).agg(messages.alias("messages"))
            .select("conv_id", F.struct("messages").alias("record")))
