"""Jobs over the stored corpus tables, each ``job(spark, data_dir)`` -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import (bpe, chat, class_ngrams, contamination, line_dedup, line_quality,
                           near_duplicates, page_text, phrases, repeated_text, toxicity, warc)
from feedpulse.llm.common import held_out, read_table
from feedpulse.session import fresh_work_dir


def _sha256(column):
    return F.sha2(column.cast("binary"), 256)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labels of four folds in five."""
    docs = read_table(spark, data_dir, "documents")
    kept = held_out("doc_id", 0)
    model = toxicity.fit(docs.where(~kept), read_table(spark, data_dir, "labels"))
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", kept.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded into tokens and decoded again, as counts and digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.encode(docs)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        _sha256(ids).alias("ids_sha256"),
                        _sha256(F.col("decoded")).alias("decoded_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document quotes from the benchmark, and whether that is too much of it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = contamination.mark_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         _sha256(F.array_join("items", ",")).alias("items_sha256"),
                         "contaminated")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of near copies that it belongs to."""
    return near_duplicates.classes(read_table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur again."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = repeated_text.remove_repeats(docs)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", (F.length("kept") + gone).cast("long").alias("n_bytes"),
                      gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def unshared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines that a newer one of three or more also has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                                     _sha256(F.col("kept")).alias("kept_sha256"))


def collocated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than apart."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def line_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether its lines are content enough to keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = line_quality.fit(docs, read_table(spark, data_dir, "labels"))
    return line_quality.judge(docs, model).select(
        "doc_id", *line_quality.COUNTS, "base_failed", "kept", "content_share")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a class model of four folds in five."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = held_out("doc_id", 1)
    model, counts = class_ngrams.fit(docs.where(~kept))
    return class_ngrams.score(docs, model, counts).select(
        "doc_id", kept.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.all_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back: payload size, digest and record type."""
    path = fresh_work_dir(spark, "archives")
    warc.write(read_table(spark, data_dir, "pages"), path)
    found = warc.read(spark, path)
    return found.select(
        warc.page_of("record_id").cast("long").alias("page_id"), "payload_bytes",
        F.when(F.col("payload").isNull(), F.substring_index("digest", ":", -1))
        .otherwise(F.sha2("payload", 256)).alias("payload_digest"), "record_type",
        warc.page_of("refers_to").cast("long").alias("refers_to"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = page_text.extract(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def formatted_chats(rows: DataFrame) -> DataFrame:
    """Stored conversation turns formatted for training, as digests of what can be read back."""
    chats = chat.format_turns(chat.turns(chat.records_of_turns(rows)))
    read = chats.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                        chat.trained_text(F.col("segments")).alias("trained"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"],
                                                                 F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       _sha256(whole).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"),
                       _sha256(F.col("trained")).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
