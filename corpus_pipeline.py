"""From raw documents to training tokens: five stages, each written before the next one reads.

Toxic documents go, one document of every class of near copies stays, strings that occur in
several places are cut out, documents that quote a benchmark go, and the rest is tokenized.
Every stage but the last returns the columns of its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import bpe, contamination, near_duplicates, repeated_text, toxicity
from feedpulse.llm.common import read_table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the model trained on the stored labels doesn't call toxic."""
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_duplicates.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without strings of 200 bytes that occur more than once."""
    cut = repeated_text.remove_repeats(docs, as_text=True)
    new = {"text": F.when(F.col("text").isNotNull(), F.col("kept"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("kept").cast(docs.schema["n_chars"].dataType)
    return cut.withColumns(new).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more."""
    marked = contamination.mark_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return marked.where(~F.col("contaminated")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids and the text that these stand for."""
    return bpe.encode(docs)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_copies),
          ("repeated strings", cut_repeats), ("decontamination", drop_contaminated),
          ("tokens", tokenize)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
