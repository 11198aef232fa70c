"""Words that are likely misprints of a far more frequent word.

Two words differ by one character if they are equal once a character is taken out of
one of them, or out of both at the same place. So each word stands under a hash of
every rest it leaves, with the place, and only the most frequent word of a rest can be
the one meant. That makes the work grow with the letters of the vocabulary; no pairs
of words are listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramkb.operators.ranking import POSITION, sort_and_position
from ngramkb.session import stage
from ngramkb.sources.tables import spread

MIN_LETTERS = 4
# A word is taken for a misprint if one near it is this many times as frequent.
MIN_TIMES = 100
# Misprints are sent to every task up to this many characters in all.
MAX_BROADCAST_CHARACTERS = 20_000_000

WORDS = ("w1", "w2", "w3")


def word_totals(trigrams: DataFrame) -> DataFrame:
    """word, total: the summed r of a word's uses in any position."""
    return trigrams.select(F.explode(F.array(*WORDS)).alias("word"), "r").groupBy("word").agg(F.sum("r").alias("total"))


def _with_rival(words: DataFrame) -> DataFrame:
    """The words whose total is far enough from that of another word of about their
    length. This spares the long runs of letters that scans hold, each seen once or twice.

    The joined table has one row for each length, so it is small whatever the corpus.
    """
    near = F.explode(F.array(*(F.length("word") + i for i in (-1, 0, 1)))).alias("length")
    spans = words.select("total", near).groupBy("length").agg(F.min("total").alias("least"), F.max("total").alias("most"))
    joined = words.join(F.broadcast(spans), F.length("word") == F.col("length"))
    return joined.where(f"most div {MIN_TIMES} >= total or total div {MIN_TIMES} >= least").select("word", "total")


def word_rests(words: DataFrame) -> DataFrame:
    """place, at, rest: a hash of what each of the ``words`` (place, word) leaves without
    the character at each place of it. Words can be thousands of characters long, so
    the rows hold numbers only."""
    rest = lambda at: F.xxhash64(F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word"))))
    rests = F.transform(F.sequence(F.lit(0), F.length("word") - 1), rest)
    return words.select("place", F.posexplode(rests).alias("at", "rest"))


def find_misprints(totals: DataFrame) -> DataFrame:
    """word, meant: each misprint with the word it stands for, which is none itself.

    ``totals`` holds word and total, a positive number. Of several words that could be
    meant, the most frequent one is, then the smaller by code points. A word's place in
    that order stands for it until pairs are found.
    """
    words = _with_rival(stage(totals.where(F.length("word") >= MIN_LETTERS), "word-totals"))
    words = sort_and_position(words, [F.desc("total"), F.col("word")]).withColumnRenamed(POSITION, "place")
    rests = stage(word_rests(spread(words, "place")), "word-rests")

    replaced = rests.groupBy("rest", "at").agg(F.min("place").alias("meant"))
    longer = replaced.groupBy("rest").agg(F.min("meant").alias("meant"))
    whole = words.select("place", F.xxhash64("word").alias("rest"))
    near = [rests.join(replaced, ["rest", "at"]), whole.join(longer, "rest"), rests.join(whole.withColumnRenamed("place", "meant"), "rest")]
    near = [n.select("place", "meant").where("meant < place") for n in near]
    near = near[0].union(near[1]).union(near[2]).distinct()
    meant = words.select(F.col("place").alias("meant"), F.col("word").alias("meant_word"), F.col("total").alias("most"))
    near = near.join(words, "place").join(meant, "meant").where(f"most div {MIN_TIMES} >= total")
    near = near.where(F.levenshtein("word", "meant_word", 1) == 1)
    found = near.groupBy("place").agg(F.min("meant").alias("meant"))
    found = found.join(words, "place").join(meant, "meant").select("word", F.col("meant_word").alias("meant"))
    return _follow(stage(found, "misprints"))


def _follow(found: DataFrame) -> DataFrame:
    """Replace words meant that are misprints themselves by what those stand for.

    Frequency rises a hundredfold with each step, so chains are short and end.
    """
    while True:
        further = found.select(F.col("word").alias("meant"), F.col("meant").alias("further"))
        if found.join(further, "meant", "left_semi").isEmpty():
            return found
        found = stage(found.join(further, "meant", "left").select("word", F.coalesce("further", "meant").alias("meant")), "misprints")


def replace_misprints(trigrams: DataFrame, misprints: DataFrame) -> DataFrame:
    """The trigrams with every misprint replaced; those that become equal are summed."""
    size = misprints.agg(F.coalesce(F.sum(F.length("word") + F.length("meant")), F.lit(0))).first()[0]
    for name in WORDS:
        meant = misprints.select(F.col("word").alias(name), F.col("meant").alias("_meant"))
        joined = trigrams.join(F.broadcast(meant) if size <= MAX_BROADCAST_CHARACTERS else meant, name, "left")
        trigrams = joined.withColumn(name, F.coalesce("_meant", name)).drop("_meant")
    return trigrams.groupBy(*WORDS).agg(F.sum("r").alias("r"))
