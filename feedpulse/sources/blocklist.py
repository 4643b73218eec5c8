"""The blocklist: terms and domains hidden from reports, read from a CSV file.

The file has the header ``termo,escopo``. Scope ``termo`` hides words and
hashtags, scope ``dominio`` hides a link domain and its subdomains; any other
scope is loaded but takes no effect. Values are used exactly as written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import schemas


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw blocklist rows (``termo``, ``escopo``) from CSV; a missing file gives no rows.

    Fields are not trimmed. An empty quoted field ("") is an empty string; an
    empty unquoted field is missing (null).
    """
    try:
        # The CSV reader turns values equal to "nullValue" into nulls; with NUL as that
        # marker only truly missing fields are null and a quoted "" stays empty.
        rows = (spark.read.schema(schemas.BLOCKLIST_CSV)
                .option("header", "true").option("mode", "PERMISSIVE")
                .option("nullValue", "\u0000").option("emptyValue", "")
                .csv(path))
        rows.schema  # resolves the path now, so a missing file is caught here
        return rows
    except AnalysisException as error:
        return none_if_missing(spark, error)


def none_if_missing(spark: SparkSession, error: AnalysisException) -> DataFrame:
    """No raw rows if the error says that the path doesn't exist; any other error is raised."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error
    return spark.createDataFrame([], schemas.BLOCKLIST_CSV)


def load(raw: DataFrame) -> DataFrame:
    """Distinct (term, scope) entries of raw rows whose two values are both present."""
    return (raw.where(F.col("termo").isNotNull() & F.col("escopo").isNotNull())
            .select(F.col("termo").alias("term"), F.col("escopo").alias("scope"))
            .dropDuplicates(["term", "scope"]))


def terms(entries: DataFrame, scope: str) -> DataFrame:
    """Entry values of one scope (exact match on the scope), distinct."""
    return entries.where(F.col("scope") == scope).select("term").distinct()
