"""Weekly models, released to the prediction service only if they are no worse."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.functions import text
from ngramkb.operators import evaluation, records
from ngramkb.operators.context import sum_by_trigram
from ngramkb.plans.prediction import PREDICT_K, serving_rows
from ngramkb.session import stage, work_path
from ngramkb.sources import fs, tables

WEEK = 7 * 86_400_000_000
# The epoch began on a Thursday, three days after a Monday.
_MONDAY = 3 * 86_400_000_000


def week_of(loaded_at: str = "loaded_at") -> Column:
    """The number of the week, from Monday 00:00 UTC on."""
    return F.expr(f"(unix_micros({loaded_at}) + {_MONDAY}) div {WEEK}").alias("week")


class ServingReleases:
    """Versions of a serving table, of which one is released.

    Each version is a folder of its own. A release is one small file that names it,
    written whole or not at all, so the service always finds a complete table, and the
    last released one stays in place until the next release.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _last(self) -> dict | None:
        names = fs.list_names(self.spark, f"{self.path}/releases")
        return json.loads(fs.read_text(self.spark, f"{self.path}/releases/{names[-1]}")) if names else None

    def current(self) -> DataFrame | None:
        """The released table; none before the first release."""
        last = self._last()
        return self.spark.read.parquet(f"{self.path}/versions/{last['version']}") if last else None

    def offer(self, rows: DataFrame, version: str, score: float | None) -> bool:
        """Release ``rows`` as ``version`` if nothing was released yet or ``score`` is at
        least that of the last release. Otherwise nothing is written. Without a score,
        only the first version is released."""
        last = self._last()
        if last and (score is None or last["score"] is None or score < last["score"]):
            return False
        rows.write.parquet(f"{self.path}/versions/{version}")
        number = len(fs.list_names(self.spark, f"{self.path}/releases"))
        fs.write_text(self.spark, f"{self.path}/releases/{number:08d}", json.dumps({"version": version, "score": score}))
        return True


def weekly_counts(lines: DataFrame) -> DataFrame:
    """week, ngram and r (summed occurrences) of corpus lines by the week they landed."""
    landed = records.with_parsed_fields(lines.select("line", week_of())).where("reason is null")
    cleaned = landed.select("week", text.clean("ngram_raw").alias("ngram"), "occurrences")
    return cleaned.groupBy("week", "ngram").agg(F.sum("occurrences").alias("r"))


def release_weekly(lines: DataFrame, tests: DataFrame, releases: ServingReleases, k: int = PREDICT_K) -> DataFrame:
    """Offer the model of all lines landed by the end of each week, oldest first:
    week_start, n (summed occurrences), accuracy_at_k on ``tests``, released.

    Lines are counted once, per week; a candidate adds up the counts of its weeks.
    """
    spark = lines.sparkSession
    weeks = [r.week for r in lines.select(week_of()).distinct().orderBy("week").collect()]
    counts = stage(weekly_counts(lines), "weekly-counts")
    totals = {r.week: r.n for r in counts.groupBy("week").agg(F.sum("r").alias("n")).collect()}
    trigrams = stage(sum_by_trigram(counts, {"r": F.col("r")}, keys=("week",)), "weekly-trigrams")
    rows, n = [], 0
    for week in weeks:
        model = trigrams.where(F.col("week") <= week).groupBy("w1", "w2", "w3").agg(F.sum("r").alias("r"))
        start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=week * WEEK - _MONDAY)
        score = evaluation.accuracy_at_k(tests, model, k)
        n += totals.get(week, 0)
        rows.append((start, n, score, releases.offer(serving_rows(model), f"{start:%Y-%m-%d}", score)))
    return spark.createDataFrame(rows, "week_start timestamp, n long, accuracy_at_k double, released boolean")


def release_better_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each week in which corpus files landed: its model's score on
    held-out text, and whether it was released."""
    tests = stage(evaluation.test_trigrams(tables.heldout_lines(spark, tables_dir)), "test-trigrams")
    releases = ServingReleases(spark, work_path(spark, "serving-releases"))
    return release_weekly(tables.ngram_lines(spark, tables_dir), tests, releases)
