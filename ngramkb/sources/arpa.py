"""Back-off language models in the ARPA text format, which speech and translation
tools load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ngramkb.operators import ranking
from ngramkb.session import work_path
from ngramkb.sources import stage_text

# Stands for the logarithm of 0.
NEVER = -99
# Words that tools look for: the beginning and end of a sentence, and unknown words.
MARKS = ("<s>", "</s>", "<unk>")


def _log(value: Column) -> Column:
    return F.when(value > 0, F.format_string("%.9f", F.log10(value))).otherwise(str(NEVER))


def write_arpa(model: DataFrame, path: str) -> None:
    """Write a model (n_words, ngram, prob, backoff) as one text file in ``path``.

    Each line has a base-10 logarithm, the words and, if there is one, the logarithm
    of the back-off weight. MARKS are added as words that never occur. Lines are made
    and sorted in parallel; one task copies them into the file.
    """
    spark = model.sparkSession
    sizes = {r.n_words: r.n for r in model.groupBy("n_words").agg(F.count("*").alias("n")).collect()}
    marks = spark.createDataFrame([(1, mark, 0.0, None) for mark in MARKS], "n_words int, ngram string, prob double, backoff double")
    sizes[1] = sizes.get(1, 0) + len(MARKS)
    lines = model.select("n_words", "ngram", "prob", "backoff").union(marks).select(
        F.col("n_words").alias("part"), "ngram",
        F.concat_ws("\t", _log(F.col("prob")), "ngram", F.when(F.col("backoff").isNotNull(), _log(F.col("backoff")))).alias("line"),
    )
    counts = "\n".join(["\\data\\", *(f"ngram {n}={size}" for n, size in sorted(sizes.items()))])
    heads = [(0, None, counts), *((n, None, f"\n\\{n}-grams:") for n in sizes), (max(sizes) + 1, None, "\n\\end\\")]
    lines = lines.union(spark.createDataFrame(heads, "part int, ngram string, line string"))
    staged = work_path(spark, "arpa-lines")
    ranking.sort_and_position(lines, [F.col("part"), F.col("ngram").asc_nulls_first()], staged)
    stage_text.write_lines(ranking.read_in_order(spark, staged).coalesce(1), F.col("line"), path)
