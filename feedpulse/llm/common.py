"""Helpers shared by the corpus operators: tables, written steps and Arrow maps."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.session import fresh_work_dir, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``df`` written to a new folder under the shared checkpoint folder and read back, and that
    folder, for a caller that deletes it once nothing reads it.

    Cuts the lineage at files that every executor can read again, and gives the
    optimizer the true size of what follows.
    """
    path = fresh_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as by ``stored``, to stay."""
    return stored(df, label)[0]


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` without the columns of these names (letter case ignored)."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def add_columns(df: DataFrame, inputs: Sequence[str], fields: Sequence[T.StructField],
                start: Callable[[], Callable[..., list]]) -> DataFrame:
    """``df`` with columns that a Python function makes batch by batch.

    ``start`` runs once in every task and returns the function, which takes the
    ``inputs`` of a batch as Arrow arrays and returns one Arrow array for each of
    ``fields``. All other columns pass through; a column that has the name of a new
    one is replaced by it. An input that passes through is sent to Python once.

    Python processes outlive their tasks, so memory that Arrow holds is given back at the end.
    """
    kept = without(df, [f.name for f in fields])
    names = kept.columns
    fed = [c for c in dict.fromkeys(inputs) if c not in names]
    source = df.select(*[F.col(f"`{c}`") for c in names],
                       *[F.col(f"`{c}`").alias(f"_fed{i}") for i, c in enumerate(fed)])
    schema = T.StructType([*kept.schema.fields, *fields])
    n = len(names)
    at = [[*names, *fed].index(c) for c in inputs]

    def run(batches):
        make = start()
        for batch in batches:
            columns = batch.columns
            made = make(*[columns[i] for i in at])
            yield pa.RecordBatch.from_arrays([*columns[:n], *made],
                                             names=[f.name for f in schema.fields])
            del batch, columns, made
        del make
        pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, schema)


def held_out(doc_id, remainder: int, folds: int = 5):
    """Whether a document belongs to the fold kept from training.

    The fold is the CRC-32 of the id as text. A document without an id is held out,
    so nothing is ever learnt from it.
    """
    fold = F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
    return F.coalesce(fold == remainder, F.lit(True))
