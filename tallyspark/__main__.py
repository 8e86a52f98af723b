"""Command-line entry points for the file-based jobs.

    python -m tallyspark flights OUTPUT FILE [FILE ...]
    python -m tallyspark progressive OUTPUT FILE [FILE ...]
    python -m tallyspark word-pairs INPUT OUTPUT
    python -m tallyspark resume-word-pairs OUTPUT
    python -m tallyspark missing-cards OUTPUT FILE [FILE ...]

Under spark-submit the cluster settings come from the launcher; run directly,
the session starts in local mode.
"""

from __future__ import annotations

import argparse
import sys

from tallyspark.plans.flight_workflow import run_flight_workflow, run_progressive_workflow
from tallyspark.plans.missing_cards_job import run_missing_cards_job
from tallyspark.plans.word_pairs import resume_word_pair_job, run_word_pair_job
from tallyspark.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyspark")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("flights", "progressive", "missing-cards"):
        p = sub.add_parser(name)
        p.add_argument("output")
        p.add_argument("inputs", nargs="+")
    p = sub.add_parser("word-pairs")
    p.add_argument("input")
    p.add_argument("output")
    p = sub.add_parser("resume-word-pairs")
    p.add_argument("output")
    args = parser.parse_args(argv)

    spark = build_session()
    try:
        if args.job == "flights":
            run_flight_workflow(spark, args.inputs, args.output)
        elif args.job == "progressive":
            run_progressive_workflow(spark, args.inputs, args.output)
        elif args.job == "missing-cards":
            run_missing_cards_job(spark, args.inputs, args.output)
        elif args.job == "word-pairs":
            run_word_pair_job(spark, args.input, args.output).count()
        else:
            resume_word_pair_job(spark, args.output).count()
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
