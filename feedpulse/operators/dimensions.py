"""Dimensions: the fixed code tables, their labels on facts, and the time dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions import columns as cols
from feedpulse.functions import constants as C

_DIM_SCHEMA = "code STRING, label STRING"


def dimension_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The event-type, content-type and language dimensions as (code, label) tables.

    Writing them with overwrite makes reseeding a no-op.
    """
    return {
        "event_type": spark.createDataFrame(list(C.EVENT_TYPE_LABELS), _DIM_SCHEMA),
        "content_type": spark.createDataFrame(list(C.CONTENT_TYPE_LABELS), _DIM_SCHEMA),
        "language": spark.createDataFrame(list(C.LANGUAGE_LABELS), _DIM_SCHEMA),
    }


def write_dimension_tables(spark: SparkSession, path: str) -> None:
    """Seed the three dimensions as Parquet tables under ``path``; reseeding changes nothing."""
    for name, table in dimension_tables(spark).items():
        table.coalesce(1).write.mode("overwrite").parquet(f"{path}/{name}")


def label_languages(fact: DataFrame, code_col: str = "language",
                    label_col: str = "label") -> DataFrame:
    """Every fact row plus its language label; codes outside the dimension get Outro.

    The dimension is fixed and tiny, so the lookup is a literal map inside the
    projection: a left join with no exchange at all.
    """
    return fact.withColumn(label_col, cols.language_label(F.col(code_col)))


def label_content_types(fact: DataFrame, code_col: str = "content_type",
                        label_col: str = "label") -> DataFrame:
    """Fact rows whose content type is in the dimension, plus its label (an inner join)."""
    return (fact.withColumn(label_col, cols.content_label(F.col(code_col)))
            .where(F.col(label_col).isNotNull()))


def label_event_types(fact: DataFrame, code_col: str = "event_type",
                      label_col: str = "label") -> DataFrame:
    """Every fact row plus its event-type label; null for a type outside the dimension."""
    return fact.withColumn(label_col, cols.event_type_label(F.col(code_col)))


def calendar(ts_col: str = "window_start"):
    """Calendar attribute columns of a UTC timestamp column."""
    ts = F.col(ts_col)
    hour = F.hour(ts).cast("int")
    return [
        F.to_date(ts).alias("day"),
        hour.alias("hour"),
        cols.weekday_number(ts).alias("weekday"),
        cols.weekday_name(ts).alias("weekday_name"),
        cols.period_of_day(hour).alias("period"),
    ]


def time_dimension(event_fact: DataFrame) -> DataFrame:
    """Date, hour, weekday (0 = Sunday), day name and period of each distinct window start."""
    return event_fact.select("window_start").distinct().select("window_start", *calendar())
