"""The knowledge-base job: raw corpus lines to ranked trigram probabilities.

Stages, each committed to its own folder under the output location:

1. ``quarantine``      invalid lines with their reason (Parquet)
2. ``fold_counts``     per cleaned n-gram: c0, c1, r (Parquet)
3. ``classes``         per class r: n_r, t_r, prob; and ``total`` N (Parquet)
4. ``knowledge_base``  ranked rows (Parquet) and ``knowledge_base_text``, the
                       one ordered text file ``ngram SP TAB prob``.

A stage counts as done when one of its run folders holds Spark's ``_SUCCESS``
marker. Starting the job again with the same input and output reuses done
stages and writes the missing ones into new run folders; a partial run folder
is never read. A location that exists but was not made by this job for the
same input is refused.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.functions import text
from ngramkb.operators import counting, deleted, ranking, records
from ngramkb.operators.context import split_context
from ngramkb.plans import sql as ref_sql
from ngramkb.session import work_path
from ngramkb.sources import fs, stage_text, tables
from ngramkb.sources.sequencefile import read_sequencefile

STAGES = ("lines", "quarantine", "fold_counts", "classes", "knowledge_base")
KB_COLUMNS = ["ngram", "w1", "w2", "w3", "is_trigram", "r", "prob", "rank"]
# Above this many classes the class table is joined without a broadcast. The
# number of distinct positive r values is below sqrt(2N), about 1.4 million
# for a trillion occurrences, so the broadcast path is the normal one.
MAX_BROADCAST_CLASSES = 2_000_000
MANIFEST = "_job.json"

# Reference SQL (DuckDB) of the pooled knowledge base of ngram_lines.
KNOWLEDGE_BASE_SQL = ref_sql.knowledge_base_sql(
    f"SELECT ngram, occurrences FROM ({ref_sql.cleaned_records_sql('ngram_lines')})"
)
# Reference SQL of the knowledge base of rows from 1950 on.
KNOWLEDGE_BASE_SINCE_1950_SQL = ref_sql.knowledge_base_sql(
    f"SELECT ngram, occurrences FROM ({ref_sql.cleaned_records_sql('ngram_lines')}) WHERE year >= 1950"
)


class InvalidCorpusRow(ValueError):
    """Raised in strict mode when a corpus line cannot be parsed."""


class OutputLocationInUse(FileExistsError):
    """Raised when the output location holds something this job did not make."""


def kb_order() -> list:
    """File and rank order: w1, w2, prob descending, ngram."""
    return [F.col("w1"), F.col("w2"), F.desc("prob"), F.col("ngram")]


def score_pooled(counts: DataFrame, broadcast_classes: bool = True) -> DataFrame:
    """Lazy pooled scoring of fold counts: ngram, r, prob = r / (2N)."""
    total = counting.corpus_total(counts)
    classes = counting.class_probabilities(counting.frequency_classes(counts), total)
    return counting.attach_probabilities(counts, classes, broadcast_classes)


def knowledge_base_rows(scored: DataFrame) -> DataFrame:
    """Scored n-grams with their context columns, unranked."""
    return split_context(scored).select("ngram", "w1", "w2", "w3", "is_trigram", "r", "prob")


def rank_knowledge_base(kb: DataFrame) -> DataFrame:
    """Rank within (w1, w2) by prob descending, then ngram."""
    ranked = ranking.rank_within(kb, ["w1", "w2"], [F.desc("prob"), F.col("ngram")])
    return ranked.select(*KB_COLUMNS)


def knowledge_base(records_df: DataFrame, estimator: str = "pooled") -> DataFrame:
    """The ranked knowledge base of cleaned records (key, ngram, occurrences).

    ``estimator="pooled"`` scores every cleaned n-gram r / (2N);
    ``"deleted"`` scores the proper trigrams with the two-fold held-out
    estimate (ngram is then the three words joined by single spaces).
    """
    counts = counting.fold_counts(records_df)
    if estimator == "pooled":
        return rank_knowledge_base(knowledge_base_rows(score_pooled(counts)))
    if estimator != "deleted":
        raise ValueError("estimator must be 'pooled' or 'deleted'")
    model = deleted.DeletedModel(deleted.trigram_fold_counts(counts))
    return model.ranked().select(
        F.concat_ws(" ", "w1", "w2", "w3").alias("ngram"),
        "w1",
        "w2",
        "w3",
        F.lit(True).alias("is_trigram"),
        (F.col("c0") + F.col("c1")).alias("r"),
        "prob",
        "rank",
    )


def write_knowledge_base(kb: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """Write ``kb`` (ngram, prob, ...) as text at ``path``, ordered by w1, w2, prob
    descending, ngram, one ``ngram SP TAB prob`` line per row; returns the positioned
    rows with their context columns.

    The sort runs in parallel over range partitions that are staged as
    Parquet beside the output. With ``single_file`` the staged partitions are
    copied in order into one file (the only serial step); otherwise each
    range partition becomes one part file and the files, taken in name
    order, hold the global order.

    Words are split from the n-gram after the exchange, and the staged rows hold the
    probability's text, which repeats, instead of whole lines: both save disk.
    """
    spark = kb.sparkSession
    staged = f"{path.rstrip('/')}-sorted"
    parts = text.word_parts("ngram")
    ranged = kb.drop("w1", "w2", "w3", "n_parts", "is_trigram").repartitionByRange(
        text.part(parts, 0), text.part(parts, 1), F.desc("prob"), F.col("ngram")
    )
    ordered = split_context(ranged).sortWithinPartitions(*kb_order())
    positioned = ranking.write_positioned(ordered.withColumn("_prob", stage_text.format_prob("prob")), staged)
    lines = ranking.read_in_order(spark, staged).select(F.concat("ngram", F.lit(" \t"), "_prob").alias("_line"))
    stage_text.write_lines(lines.coalesce(1) if single_file else lines, F.col("_line"), path)
    return positioned.drop("_prob")


def order_scored_text(spark: SparkSession, scored_path: str, output_path: str) -> DataFrame:
    """Run only the job's last step: order a folder of scored text lines, left by an
    earlier run, into one knowledge-base file at ``output_path``/text.

    Returns its lines as line_no, ngram, w1, w2, w3, is_trigram, prob. An output that
    exists is an error.
    """
    output = output_path.rstrip("/")
    if fs.exists(spark, output):
        raise OutputLocationInUse(f"output location exists: {output}")
    write_knowledge_base(split_context(stage_text.read_scored(spark, scored_path)), f"{output}/text")
    lines = ranking.number_rows(stage_text.read_lines(spark, f"{output}/text"), "line_no")
    return split_context(lines.select("line_no", *stage_text.scored_fields())).select(
        "line_no", "ngram", "w1", "w2", "w3", "is_trigram", "prob"
    )


class KnowledgeBaseJob:
    """Restartable batch job from an input location to an output location.

    ``source`` names how records are made from the input: ``"ngram_lines"``
    (Parquet corpus lines), ``"sequencefile"`` (SequenceFiles of keys and lines,
    written as Parquet once before the other stages), ``"lines"`` (any frame of key and line, passed as
    ``lines``) or ``"records"`` (ready records of key, ngram, occurrences,
    passed as ``records_df``; nothing is quarantined).
    """

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        *,
        strict: bool = False,
        from_year: int | None = None,
        source: str = "ngram_lines",
        lines: DataFrame | None = None,
        records_df: DataFrame | None = None,
    ):
        self.spark = spark
        self.input_path = input_path
        self.output = output_path.rstrip("/")
        self.strict = strict
        self.from_year = from_year
        self.source = source
        self._lines = lines
        self._records = records_df
        self.run_id = f"run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"

    # -- locations -------------------------------------------------------
    def _manifest(self) -> dict:
        manifest = {"input": self.input_path, "source": self.source, "from_year": self.from_year}
        if self.source in ("ngram_lines", "sequencefile") and self._lines is None:
            # Counts of an earlier run only hold for the same files.
            manifest["files"] = fs.listing(self.spark, self.input_path)
        return manifest

    def _claim_output(self) -> None:
        manifest_path = f"{self.output}/{MANIFEST}"
        if fs.exists(self.spark, self.output):
            if not fs.exists(self.spark, manifest_path):
                raise OutputLocationInUse(f"output location exists and is not a knowledge-base job: {self.output}")
            found = json.loads(fs.read_text(self.spark, manifest_path))
            if found != self._manifest():
                raise OutputLocationInUse(f"output location belongs to another job ({found}): {self.output}")
            return
        fs.write_text(self.spark, manifest_path, json.dumps(self._manifest(), sort_keys=True))

    def done_path(self, stage: str) -> str | None:
        """The committed run folder of a stage, or None."""
        base = f"{self.output}/{stage}"
        done = [n for n in fs.list_names(self.spark, base) if fs.exists(self.spark, f"{base}/{n}/_SUCCESS")]
        return f"{base}/{done[-1]}" if done else None

    def _new_path(self, stage: str) -> str:
        return f"{self.output}/{stage}/{self.run_id}"

    # -- inputs ----------------------------------------------------------
    def lines(self, spread: bool = True) -> DataFrame:
        """The corpus lines; ``spread`` hash-partitions a scan with fewer
        splits than cores, for the stages that clean and split every line."""
        if self._lines is not None:
            return self._lines
        if self.source == "sequencefile":
            saved = self.done_path("lines")
            raw = self.spark.read.parquet(saved) if saved else read_sequencefile(self.spark, self.input_path)
        else:
            raw = self.spark.read.parquet(self.input_path)
        return tables.spread(raw, "key") if spread else raw

    def fold_counts(self) -> DataFrame:
        if self.source == "records":
            return counting.fold_counts(self._records)
        parsed = records.parse_ngram_records(self.lines())
        if self.from_year is not None:
            parsed = parsed.where(F.col("year") >= F.lit(self.from_year))
        counts = counting.cleaned_fold_counts(parsed)
        return counts.select("ngram", "c0", "c1", (F.col("c0") + F.col("c1")).alias("r"))

    # -- stages ----------------------------------------------------------
    def _save_lines(self) -> None:
        read_sequencefile(self.spark, self.input_path).write.parquet(self._new_path("lines"))

    def _quarantine(self) -> None:
        # The validity test is cheap; only the invalid lines are shuffled.
        lines = self.lines(spread=False)
        cols = [c for c in ("key", "line", "shard", "loaded_at") if c in lines.columns]
        bad = lines.select(*cols, records.invalid_reason("line").alias("reason")).where(
            F.col("reason").isNotNull()
        )
        bad.dropDuplicates(["key"]).write.parquet(self._new_path("quarantine"))

    def _fold_counts(self) -> None:
        self.fold_counts().write.parquet(self._new_path("fold_counts"))

    def _classes(self) -> None:
        counts = self.spark.read.parquet(self.done_path("fold_counts"))
        path = self._new_path("classes")
        counting.corpus_total(counts).write.parquet(f"{path}/total")
        # N is read back from the written total, as every task's constant.
        total = self.spark.read.parquet(f"{path}/total")
        classes = counting.class_probabilities(counting.frequency_classes(counts), total)
        classes.write.parquet(f"{path}/class_probs")
        # The run folder's own marker commits the stage after both parts exist.
        fs.write_text(self.spark, f"{path}/_SUCCESS", "")

    def _knowledge_base(self) -> None:
        counts = self.spark.read.parquet(self.done_path("fold_counts"))
        class_probs = self.spark.read.parquet(f"{self.done_path('classes')}/class_probs")
        small = class_probs.count() <= MAX_BROADCAST_CLASSES
        kb = knowledge_base_rows(counting.attach_probabilities(counts, class_probs, small))
        path = self._new_path("knowledge_base")
        positioned = write_knowledge_base(kb, f"{path}/text")
        ranked = ranking.rank_positioned(positioned, ["w1", "w2"]).select(*KB_COLUMNS)
        ranked.write.parquet(f"{path}/rows")
        fs.write_text(self.spark, f"{path}/_SUCCESS", "")

    def run(self, until: str | None = None) -> DataFrame | None:
        """Run the missing stages; return the ranked knowledge base.

        ``until`` stops after the named stage (for staged runs); the return
        value is then None.
        """
        if self.strict and self.source != "records":
            bad = records.first_invalid_line(self.lines(spread=False))
            if bad is not None:
                raise InvalidCorpusRow(
                    f"invalid corpus row key={bad['key']} ({bad['reason']}): {bad['line']!r}"
                )
        self._claim_output()
        steps = {
            "lines": self._save_lines,
            "quarantine": self._quarantine,
            "fold_counts": self._fold_counts,
            "classes": self._classes,
            "knowledge_base": self._knowledge_base,
        }
        for stage in STAGES:
            if stage == "quarantine" and self.source == "records":
                continue
            if stage == "lines" and self.source != "sequencefile":
                continue
            if self.done_path(stage) is None:
                steps[stage]()
            if stage == until:
                return None
        return self.result()

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.done_path('knowledge_base')}/rows")

    def text_path(self) -> str:
        """Folder holding the one ordered knowledge-base text file."""
        return f"{self.done_path('knowledge_base')}/text"

    def quarantine_path(self) -> str | None:
        return self.done_path("quarantine")


def build_knowledge_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The knowledge base of the corpus in ``tables_dir``, written and read back.

    Every cleaned n-gram with r, prob = r / (2N) and its rank within its word
    pair. The job also quarantines invalid lines and writes the ordered file.
    """
    job = KnowledgeBaseJob(spark, tables.table_path(tables_dir, tables.NGRAM_LINES), work_path(spark, "knowledge-base"))
    return job.run()


def build_knowledge_base_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`build_knowledge_base`, but any invalid line stops the job
    before anything is written, with an error naming that line."""
    job = KnowledgeBaseJob(
        spark, tables.table_path(tables_dir, tables.NGRAM_LINES), work_path(spark, "knowledge-base-strict"), strict=True
    )
    return job.run()


def knowledge_base_since_year(spark: SparkSession, tables_dir: str, from_year: int = 1950) -> DataFrame:
    """The knowledge base counting only rows of ``from_year`` and later."""
    job = KnowledgeBaseJob(
        spark,
        tables.table_path(tables_dir, tables.NGRAM_LINES),
        work_path(spark, "knowledge-base-since"),
        from_year=from_year,
    )
    return job.run()
