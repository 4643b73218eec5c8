"""Groups spelling variants: words that differ by one character, with the form most texts use.

Near words are found by asymmetric chunks. One word gives two disjoint chunks, its halves, and
the other its grams: the pieces of the same size at every place that a chunk can have. One edit
leaves one half intact, and the other word has it at the same place or one further on. Short
halves are shared by ever more words as a vocabulary grows, so the half with the edit is cut
into two chunks by the same rule, of which one is intact as well. Words meet if they share both
the intact half and the intact quarter, and every meeting is verified.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.common import written

LETTERS = "[A-Za-zÀ-ÿ]+"


def words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per word of each text, in any order: doc_id and word, ASCII letters lowered."""
    found = docs.select(F.col(doc_id).alias("doc_id"),
                        F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))
    return found.withColumn("word", F.translate("word", string.ascii_uppercase,
                                                string.ascii_lowercase))


def _chunks(word: Column, length: Column) -> Column:
    """What is left of a word of ``length`` characters after an edit in each of its quarters.

    For a word that is longer by one, the pieces behind the edit lie one place further on: they
    are taken from its end.
    """
    def half(n: Column) -> Column:
        return F.floor(n / 2).cast("int")

    middle = half(length)
    low, high = half(middle), middle + half(length - middle)
    intact = [(F.lit(0), length - low), (low, length - middle), (middle, length - high),
              (high, F.lit(0))]
    return F.array(*[F.xxhash64(length, F.lit(k), F.left(word, before), F.right(word, after))
                     for k, (before, after) in enumerate(intact)])


def near_words(counts: DataFrame) -> DataFrame:
    """Pairs of words that differ by one character: word, n, other and other_n, in both orders."""
    length = F.length("word")
    chunks = counts.select("word", "n", F.explode(_chunks(F.col("word"), length)).alias("chunk"))
    grams = counts.select(
        F.col("word").alias("other"), F.col("n").alias("other_n"),
        F.explode(F.concat(_chunks(F.col("word"), length),
                           _chunks(F.col("word"), length - 1))).alias("chunk"))
    # Of two words, the shorter gives the chunks; of two equally long ones, the smaller.
    once = (F.length("word") < F.length("other")) | (F.col("word") < F.col("other"))
    pairs = written(chunks.join(grams, "chunk").where(once & (F.levenshtein("word", "other", 1) == 1))
                    .groupBy("word", "n", "other", "other_n").agg(F.lit(1)).drop("1"), "near-words")
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Where a word gets to by its form, the form's form and so on: (word, root)."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = written(roots.join(ahead, "root", "left")
                        .select("word", F.coalesce("further", "root").alias("root")), "roots")


def variants(found: DataFrame, word: str = "word", shortest: int = 7, least: int = 2,
             ratio: int = 10) -> DataFrame:
    """Each distinct word with its usual form: word, form, root, n, n_near and form_n.

    ``found`` has a row per occurrence. Words of ``shortest`` or more characters that occur
    ``least`` times or more count. The form is the most frequent word that differs by exactly
    one character (of equals the smallest), if it is ``ratio`` times as frequent; else null.
    The root is the end of the chain of forms, or the word itself. Null words are ignored.
    """
    counts = written(found.select(F.col(word).alias("word")).where(F.length("word") >= shortest)
                     .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least),
                     "words")
    near = (near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best"))
        .select("word", "n_near", F.col("best.other").alias("form"),
                (-F.col("best").getField("col1")).alias("form_n")))
    usual = F.col("form_n") >= ratio * F.col("n")
    placed = written(counts.join(near, "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("form_n")).alias("form_n")), "forms")
    return (placed.join(_roots(placed.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
