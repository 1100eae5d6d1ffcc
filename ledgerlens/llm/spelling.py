"""Spelling variants: words that differ from a much more frequent one by a single letter.

Every word is marked with a terminator and turned so that each of its places comes last once (a permuterm index).
Sorted, the turned words that agree in all but a last letter lie next to each other: they are the words that differ
by one replaced letter, and the word that lacks it stands before them as the bare prefix.  No such range is
larger than the alphabet, so a scan finds all neighbours of all words without comparing pairs of words.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import stored

LEAST_LETTERS = 6
LEAST_COUNT = 5
LEAST_RATIO = 5  # how much more frequent a word's form must be
COUNTED_WORDS = 500_000  # distinct words that a task counts before it passes them on
MARK = "$"  # ends a word; never a letter
# How a turned word takes part in a range.  Two may meet if their numbers add up to 2 or more: of equal letters
# in a row only the first may be missing, or the same pair would be met once for each of them.
BARE, LATER_EQUAL, LETTER = 0, 1, 2


def _counted(batches):
    """(word, n) for the words of all texts; a word may come more than once."""
    find, counts = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}").findall, Counter()

    def taken():
        out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return out

    for batch in batches:
        for text in batch.column("text"):
            if text.is_valid:
                counts.update(find(text.as_py().lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield taken()
    yield taken()


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): runs of at least 6 Latin letters, A-Z in lower case, that ``docs`` (text) has 5 times or more."""
    return docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(_counted, "word string, n long").groupBy(
        "word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n_near, best) for each word with others one edit away; ``best`` has the most frequent of them.

    ``words`` is (word, n).  Of equally frequent ones the first in code-point order is taken.
    """
    word, size = F.col("word"), F.char_length("word")

    def turned(place, skipped: int):
        """The word from behind ``place`` round to it, without the last ``skipped`` letters."""
        return F.concat(F.substr(word, place + 1), F.lit(MARK), F.substr(word, F.lit(1), place - skipped))

    def role(place):
        equal = (place > 1) & (F.substr(word, place, F.lit(1)) == F.substr(word, place - 1, F.lit(1)))
        return F.when(equal, LATER_EQUAL).otherwise(LETTER)

    rotations = words.select("word", "n", F.explode(F.concat(
        F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(turned(i, 1).alias("prefix"), role(i).alias("role"))),
        F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(turned(i, 0).alias("prefix"), F.lit(BARE).alias("role")))
    )).alias("r")).select("word", "n", "r.prefix", "r.role")
    in_range = Window.partitionBy("prefix")
    ranges = rotations.withColumn("range", F.collect_list(F.struct("word", "n", "role")).over(in_range)).where(
        F.size("range") > 1)
    near = F.filter("range", lambda other: (other["word"] != word) & (other["role"] + F.col("role") >= 2))
    ranked = F.transform(near, lambda other: F.struct((-other["n"]).alias("rank"), other["word"].alias("word")))
    return ranges.select("word", ranked.alias("near")).where(F.size("near") > 0).groupBy("word").agg(
        F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms (word, form) ends.  Each round doubles the steps taken."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.toDF("root", "next")
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the words of ``docs`` (text); see ``word_counts`` for what counts.

    ``form`` is the most frequent word one edit away, if it is at least five times as frequent as the word itself,
    else NULL; ``root`` is where following forms ends, the word itself if it has none.  ``n_near`` counts all words
    one edit away.  NULL and empty texts have no words; repeated rows count each.
    """
    words = stored(word_counts(docs), "words")
    near = neighbours(words)
    found = F.when(-F.col("best.rank") >= LEAST_RATIO * F.col("n"), F.col("best"))
    judged = stored(words.join(near, "word", "left").select(
        "word", found["word"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        (-found["rank"]).alias("form_n")), "variants")
    return judged.join(_roots(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
