"""Run a corpus job on a directory of Parquet tables and write its result."""

import argparse
import inspect
from collections.abc import Sequence

from tallyfit.llm import jobs
from tallyfit.session import get_session

JOBS = (
    jobs.document_languages,
    jobs.quality_verdicts,
    jobs.language_model_scores,
    jobs.boilerplate_lines,
    jobs.repeated_passages,
    jobs.near_duplicates,
    jobs.document_fingerprints,
    jobs.source_mix,
    jobs.formatted_conversations,
    jobs.token_digests,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="python -m tallyfit.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        summary = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=summary.replace("%", "%%"), description=summary
        )
        subparser.add_argument(
            "data_dir",
            help="the folder of the tables documents, labels and conversations",
        )
        subparser.add_argument("result", help="a new folder for the result, as Parquet")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(get_session(), args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
