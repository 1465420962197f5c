"""Command-line interface to list and run jobs, process raw files, and train or apply a model."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from tallyfit.operators.matrix import tfidf_matrix
from tallyfit.operators.ranking import assign_row_id
from tallyfit.operators.relational import drop_empty_rows
from tallyfit.operators.tfidf import PROFILES, tfidf
from tallyfit.plans import all_jobs
from tallyfit.plans.inputs import CHARGES, VOCABULARY_SIZE
from tallyfit.regression.tabular import Design
from tallyfit.regression.workflow import LINE_KEY, run_command
from tallyfit.session import get_session
from tallyfit.sources import files
from tallyfit.sources.tables import LINE_SCHEMA, SCHEMAS, table_path
from tallyfit.streaming.artists import ExportIngest
from tallyfit.streaming.base import read_line_stream

SOURCE_HELP = "CSV files with a header, or Parquet if the path ends in .parquet"


class UsageError(Exception):
    """Raised when arguments parse successfully but are incompatible."""


def list_jobs(args: argparse.Namespace) -> None:
    """List jobs by module, with a one-line summary of each."""
    for module, jobs in groupby(all_jobs().values(), inspect.getmodule):
        print(f"\n{_get_doc_summary(module)}")
        for job in jobs:
            print(f"  {job.__name__:<33}{_get_doc_summary(job)}")


def describe_job(args: argparse.Namespace) -> None:
    """Show a job's purpose, inputs, outputs and options."""
    job = all_jobs()[args.job]
    print(inspect.getdoc(job).replace("``", ""))
    for name, default in _get_job_options(job).items():
        print(f"Option: {name}={json.dumps(default, ensure_ascii=False)}")


def run_job(args: argparse.Namespace) -> None:
    """Run a job on a directory of input tables."""
    job = all_jobs()[args.job]
    options = dict(args.set)
    if unknown := options.keys() - _get_job_options(job).keys():
        raise UsageError(
            f"{args.job} has no option {', '.join(sorted(unknown))}; see 'describe {args.job}'"
        )
    if args.output:
        if "output" not in inspect.signature(job).parameters:
            raise UsageError(f"{args.job} writes no files of its own; use --result")
        options["output"] = args.output

    result_df = job(get_session(), args.data_dir, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


def land_files(args: argparse.Namespace) -> None:
    """Write raw text files to the data directory as a table of lines for the load jobs."""
    files.read_numbered_lines(get_session(), args.source).write.parquet(
        table_path(args.data_dir, args.table)
    )


def ingest_exports(args: argparse.Namespace) -> None:
    """Ingest artist export files from a landing directory into a table, exactly once per file."""
    spark = get_session()
    job = ExportIngest(spark, args.output)
    stream_df = read_line_stream(spark, args.folder)
    if args.every:
        job.start(stream_df, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(stream_df)
        job.result().show(truncate=False)


def weigh_texts(args: argparse.Namespace) -> None:
    """Compute TF-IDF for a text column of any table, in long format or as a matrix."""
    df = files.read_dataset(get_session(), args.source, args.multi_line)
    docs = drop_empty_rows(df, [name for name in df.columns if name != args.key])
    key = args.key or "doc_id"
    if not args.key:
        docs = assign_row_id(docs, name=key)
        docs.write.parquet(f"{args.output}/documents")

    if args.pivot:
        tokenizer, norm = PROFILES[args.profile]
        weights_df = tfidf_matrix(
            docs, key, tokenizer(args.text), args.top or VOCABULARY_SIZE, norm
        )
    else:
        weights_df = tfidf(docs, key, args.text, args.top, args.profile)
    weights_df.write.parquet(f"{args.output}/weights")


def train_model(args: argparse.Namespace) -> None:
    """Train and save a linear model on a numeric table, using the insurance charges columns by default."""
    _run_model_command(args, rate=args.rate, steps=args.steps)


def apply_model(args: argparse.Namespace) -> None:
    """Predict with a saved model."""
    _run_model_command(args)


def _run_model_command(args: argparse.Namespace, **hyperparams) -> None:
    *features, label = args.columns
    if unknown := set(args.scale) - set(features):
        raise UsageError(
            f"--scale names {', '.join(sorted(unknown))}, which --columns does not list as features"
        )
    spec = Design(features, label, args.scale, **hyperparams)
    options = {"key": args.key, "scale_by": args.scale_by}
    run_command(
        get_session(),
        args.command,
        spec,
        args.source,
        args.model,
        args.output,
        **options,
    ).show()


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _get_job_options(job: Callable[..., DataFrame]) -> dict[str, object]:
    return job.__kwdefaults__ or {}


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not of the form name=<JSON value>"
        ) from None


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser and its subcommands."""
    parser = argparse.ArgumentParser(prog="tallyfit", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("list", list_jobs)
    add_command("describe", describe_job).add_argument(
        "job", choices=all_jobs(), metavar="job"
    )

    run = add_command("run", run_job)
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", help="a folder for the files that the job itself writes"
    )
    run.add_argument(
        "--result",
        help="write the result here as Parquet instead of showing its first rows",
    )
    run.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="an option",
    )

    land = add_command("land", land_files)
    land.add_argument("source", help="a text file, or a folder of them")
    land.add_argument("data_dir")
    land.add_argument(
        "table",
        choices=[name for name, schema in SCHEMAS.items() if schema == LINE_SCHEMA],
    )

    ingest = add_command("ingest", ingest_exports)
    ingest.add_argument(
        "folder", help="the landing folder; files must be moved into it whole"
    )
    ingest.add_argument(
        "--output", required=True, help="the folder of the table and the saved progress"
    )
    ingest.add_argument(
        "--every",
        help="keep watching at an interval, such as '1 minute', instead of stopping",
    )

    tfidf_cmd = add_command("tfidf", weigh_texts)
    tfidf_cmd.add_argument("source", help=SOURCE_HELP)
    tfidf_cmd.add_argument("--text", required=True, help="the column of texts")
    tfidf_cmd.add_argument(
        "--output", required=True, help="a new folder for the weights"
    )
    tfidf_cmd.add_argument(
        "--key",
        help="a column of unique ids; without one, the rows are given ids and written too",
    )
    tfidf_cmd.add_argument(
        "--top", type=int, help="keep only this many of the most widespread words"
    )
    tfidf_cmd.add_argument(
        "--profile",
        choices=PROFILES,
        default="standard",
        help="the rules for cleaning and counting",
    )
    tfidf_cmd.add_argument(
        "--multi-line",
        action="store_true",
        help="let quoted CSV fields hold line breaks",
    )
    tfidf_cmd.add_argument(
        "--pivot",
        action="store_true",
        help=f"one column per word, by default {VOCABULARY_SIZE}",
    )

    train = add_command("train", train_model)
    _add_model_arguments(train, scalings=("train", "all"))
    train.add_argument(
        "--rate", type=float, default=CHARGES.rate, help="the learning rate"
    )
    train.add_argument(
        "--steps", type=int, default=CHARGES.steps, help="the number of gradient steps"
    )
    _add_model_arguments(add_command("apply", apply_model), scalings=("model", "file"))
    return parser


def _add_model_arguments(
    parser: argparse.ArgumentParser, scalings: Sequence[str]
) -> None:
    parser.add_argument("source", help=SOURCE_HELP)
    parser.add_argument("--model", required=True, help="the model's folder")
    parser.add_argument(
        "--output", required=True, help="a new folder for reports and quarantined lines"
    )
    parser.add_argument(
        "--key", default=LINE_KEY, help="the key column of a typed Parquet source"
    )
    parser.add_argument(
        "--columns",
        nargs="+",
        default=CHARGES.columns,
        help="the features in order, then the label",
    )
    parser.add_argument(
        "--scale",
        nargs="*",
        default=CHARGES.scaled,
        help="the features to scale to the unit range",
    )
    parser.add_argument(
        "--scale-by",
        choices=scalings,
        default=scalings[0],
        help="whose ranges scale them",
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tallyfit").setLevel(logging.INFO)
    try:
        args.handler(args)
    except UsageError as error:
        parser.error(str(error))
