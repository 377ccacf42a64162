"""Load or train from delimited files, or run one of the queries on Parquet tables."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from typing import get_args

from fencerow.catalog import all_queries, get_query_description, requires_work_dir
from fencerow.plans.campaign.job import run_response_job
from fencerow.plans.jobs import FitOn
from fencerow.plans.listings.job import run_price_job
from fencerow.plans.passengers.job import run_survival_job
from fencerow.session import get_session
from fencerow.sources.delimited import accepted_records
from fencerow.sources.files import inferred_records, records_by_name
from fencerow.sources.store import replace_table
from fencerow.sources.uploads import UPLOAD_LAYOUTS

JOBS = {
    "response": (run_response_job, UPLOAD_LAYOUTS["campaign_files"]),
    "price": (run_price_job, UPLOAD_LAYOUTS["listing_files"]),
    "survival": (run_survival_job, UPLOAD_LAYOUTS["passenger_files"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fencerow").setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fencerow", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    train = subparsers.add_parser("train", help=_train.__doc__)
    train.set_defaults(run=_train)
    train.add_argument("job", choices=JOBS)
    train.add_argument(
        "input", help="a delimited file with a header, or a folder of them"
    )
    train.add_argument(
        "output", help="the folder in which the job stores its tables and model"
    )
    train.add_argument(
        "--fit-on",
        choices=get_args(FitOn),
        default="all",
        help="the rows from which the preparation is learned (default: %(default)s)",
    )
    train.add_argument(
        "--single-line",
        action="store_true",
        help="no field holds a line break, so a large file can be read by many tasks",
    )

    load = subparsers.add_parser("load", help=_load.__doc__)
    load.set_defaults(run=_load)
    load.add_argument(
        "input", help="a delimited file with a header, or a folder of them"
    )
    load.add_argument("output", help="the folder of the table")
    load.add_argument("--delimiter", default=",", help="default: %(default)s")

    query = subparsers.add_parser("query", help=_run_query.__doc__)
    query.set_defaults(run=_run_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data_dir", help="the folder of the input tables")
    query.add_argument(
        "--output", help="store the result here instead of showing its first rows"
    )
    query.add_argument(
        "--work-dir",
        help="where the query keeps its tables and models; a stream resumes from it",
    )

    subparsers.add_parser("list", help=_list_queries.__doc__).set_defaults(
        run=_list_queries
    )
    return parser


def _train(options: argparse.Namespace) -> None:
    """Run a training job, save its tables and model, and print its test metrics as JSON."""
    run_job, layout = JOBS[options.job]
    spark = get_session(f"fencerow-{options.job}")
    records = records_by_name(
        spark, options.input, layout, multiline=not options.single_line
    )
    metrics = run_job(records, options.output, fit_on=options.fit_on)
    print(json.dumps(metrics.first().asDict()))


def _load(options: argparse.Namespace) -> None:
    """Load delimited files into a table and print the inferred schema as JSON."""
    records = inferred_records(
        get_session("fencerow-load"), options.input, options.delimiter
    )
    print(json.dumps(dict(accepted_records(records.load(options.output)).dtypes)))


def _run_query(options: argparse.Namespace) -> None:
    """Run a query, and show or store its result."""
    query = all_queries()[options.name]
    if options.work_dir and not requires_work_dir(query):
        raise SystemExit(f"{options.name} keeps nothing, so it takes no --work-dir")
    extra_args = [options.work_dir] if options.work_dir else []
    result = query(
        get_session(f"fencerow-{options.name}"), options.data_dir, *extra_args
    )
    if options.output:
        replace_table(result, options.output)
    else:
        result.show(truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    """Print the name and purpose of every query."""
    for name, query in sorted(all_queries().items()):
        print(f"{name}: {get_query_description(query)}")
