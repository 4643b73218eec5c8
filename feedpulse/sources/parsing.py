"""Parse a JSON column once per row.

Catalyst pushes a filter below the projection that computes its columns, copying
the expression into the filter. For ``from_json`` that means parsing every message
twice: once to test it, once to read it. Parsing inside a one-row generator gives
the optimizer nothing to copy: the filter stays above it and reads the parsed
struct, and the JSON is decoded once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_once(df: DataFrame, text: Column, schema: T.StructType, alias: str,
               keep: list[str] | tuple[str, ...]) -> DataFrame:
    """``keep`` columns plus ``alias``: the permissive parse of ``text`` (null when text is null).

    The text must be one JSON value. It is read as the first of two elements of an array, so a
    second value, a closing bracket or anything else after it makes the whole text malformed.
    """
    one = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), T.ArrayType(schema),
                      {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    parsed = df.select(*keep, F.inline(F.array(F.struct(one.alias("_one")))))
    value = F.when(F.size("_one") == 2, F.element_at("_one", 1))
    return parsed.select(*keep, value.alias(alias))
