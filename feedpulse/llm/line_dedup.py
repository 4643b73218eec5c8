"""Drops lines that many documents share, and keeps them in the newest document only.

Documents are walked through in batches from the largest id down. What has been seen so far
lies in runs: tables of line hashes, bucketed and sorted by hash. The lines of a batch are
anti-joined with every run, bucket by bucket, so that no run is ever shuffled again. A line
that no run knows belongs to the newest document of the batch that holds it, and its hash goes
into the batch's own run. All its other places are repeats. Whenever a level holds enough runs,
they are merged into one run of the next level, so a batch meets few runs however many batches
came before.
"""

from __future__ import annotations

import string
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.common import without, written
from feedpulse.session import fresh_work_dir

WHITE = "\t\n\x0b\f\r "


class Runs:
    """Disjoint tables of line hashes in levels; ``fanout`` runs of a level make one of the next."""

    def __init__(self, spark, fanout: int):
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []
        self.names: list[str] = []

    def _stored(self, rows: DataFrame) -> DataFrame:
        name = f"line_run_{uuid4().hex}"
        (rows.write.bucketBy(self.buckets, "line").sortBy("line").format("parquet")
         .option("path", fresh_work_dir(self.spark, "line-run")).saveAsTable(name))
        self.names.append(name)
        return self.spark.table(name)

    def unknown(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose hash is in no run."""
        for run in (run for level in self.levels for run in level):
            lines = lines.join(run, "line", "left_anti")
        return lines

    def add(self, rows: DataFrame) -> DataFrame:
        """``rows`` stored as a new run; returns them as stored."""
        new = self._stored(rows)
        level, run = 0, new
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fanout:
                return new
            merged = reduce(DataFrame.union, [r.select("line") for r in self.levels[level]])
            run = self._stored(merged.repartition(self.buckets, "line"))
            self.levels[level] = []
            level += 1

    def forget(self) -> None:
        """Takes the runs out of the session's catalog."""
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _newest_first(docs: DataFrame, doc_id: str, batches: int):
    """The batch of a document: 0 for the largest ids. Ids that aren't numbers make one batch."""
    if batches < 2 or not isinstance(docs.schema[doc_id].dataType, T.NumericType):
        return F.lit(0)
    cuts = docs.approxQuantile(doc_id, [k / batches for k in range(1, batches)], 0.01)
    return sum(((F.col(doc_id) <= cut).cast("int") for cut in set(cuts)), F.lit(0))


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      shortest: int = 20, documents: int = 3, batches: int = 6,
                      fanout: int = 3) -> DataFrame:
    """``docs`` with ``kept``, its text without shared lines, ``n_lines`` and ``n_dropped``.

    Lines are equal if they are so without white space at their ends and with ASCII letters in
    lower case. Lines of ``shortest`` or more characters that ``documents`` or more documents
    hold stay only in the one with the largest id, there as often as they occur. All other lines
    stay, joined by line breaks. A null or empty text is one empty line. Rows with the same id
    are one document; rows without an id keep all lines and don't count. Input columns with the
    names of new ones are replaced.
    """
    own = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).where(
        "doc is not null and text is not null")
    trimmed = (own.withColumn("batch", _newest_first(own, "doc", batches))
               .select("batch", "doc", F.xxhash64("text").alias("copy"),
                       F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
               .withColumn("line", F.btrim("line", F.lit(WHITE)))
               .where(F.length("line") >= shortest))
    lower = F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    path = fresh_work_dir(docs.sparkSession, "lines")
    lines = trimmed.withColumn("line", F.unhex(F.md5(lower)))
    lines.write.partitionBy("batch").parquet(path)
    lines = docs.sparkSession.read.schema(lines.schema).parquet(path)

    runs, repeats = Runs(docs.sparkSession, fanout), []
    for number in range(max(1, batches)):
        batch = lines.where(F.col("batch") == number).drop("batch")
        newest = batch.groupBy("line").agg(F.max("doc").alias("doc"))
        first = runs.add(runs.unknown(newest))
        repeats.append(batch.join(first, ["line", "doc"], "left_anti"))
    found = written(reduce(DataFrame.union, repeats), "repeated-lines")
    runs.forget()

    # Repeats leave out the document that keeps the line. Stored on its own, this table can be
    # sent to all tasks if it is small, and a line of very many documents be split if not.
    shared = written(found.groupBy("line", "doc").agg(F.lit(1)).groupBy("line")
                     .agg(F.count(F.lit(1)).alias("others"))
                     .where(F.col("others") >= documents - 1).select("line"), "shared-lines")
    gone = (found.join(shared, "line", "left_semi").groupBy("doc", "copy")
            .agg(F.collect_set("at").alias("_gone"))
            .select(F.col("doc").alias("_doc"), F.col("copy").alias("_copy"), "_gone"))
    joined = docs.join(gone, (F.col(doc_id) == F.col("_doc"))
                       & (F.xxhash64(text) == F.col("_copy")), "left")
    whole = F.coalesce(F.col(text), F.lit(""))
    split = F.split(whole, "\n", -1)
    stay = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("_gone"))
    # The outer transform splits the text once for all its lines.
    rest = F.transform(F.array(split), lambda parts: F.array_join(
        F.transform(stay, lambda at: F.get(parts, at)), "\n"))[0]
    new = ["n_lines", "n_dropped", "kept"]
    return joined.select(
        *[F.col(f"`{c}`") for c in without(docs, new).columns],
        F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("_gone").isNull(), whole).otherwise(rest).alias("kept"))
