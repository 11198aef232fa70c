"""Build a knowledge base from the command line: input location, output location."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from ngramkb.plans.knowledge_base import KnowledgeBaseJob, order_scored_text
from ngramkb.session import build_session

FORMATS = {"sequencefile": "sequencefile", "parquet": "ngram_lines"}


def main(args: Sequence[str] | None = None) -> str:
    """Run the job; returns the folder that holds the one ordered text file."""
    parser = argparse.ArgumentParser(prog="ngramkb", description=__doc__)
    parser.add_argument("input", help="folder of the corpus, or of scored text")
    parser.add_argument("output", help="folder for the results")
    parser.add_argument("--format", choices=[*FORMATS, "scored"], default="sequencefile", help="what the input holds")
    parser.add_argument("--strict", action="store_true", help="stop at an invalid line before anything is written")
    parser.add_argument("--from-year", type=int, help="count only lines of this year and later")
    given = parser.parse_args(args)
    spark = build_session()
    if given.format == "scored":
        order_scored_text(spark, given.input, given.output)
        return f"{given.output.rstrip('/')}/text"
    job = KnowledgeBaseJob(
        spark, given.input, given.output, source=FORMATS[given.format], strict=given.strict, from_year=given.from_year
    )
    job.run()
    return job.text_path()


if __name__ == "__main__":
    print(main())
