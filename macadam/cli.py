"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from macadam.job import run_routing_job
from macadam.plans.catalogue import all_jobs
from macadam.session import create_session
from macadam.sinks.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="macadam", description="Road-network jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    route_parser = subparsers.add_parser(
        "route", help="write a map's adjacency list and the routes for a request file"
    )
    route_parser.add_argument(
        "map", help="an OpenStreetMap XML file, or a folder of extracts"
    )
    route_parser.add_argument(
        "requests",
        help="a text file of 'source target' lines, or a folder of such files",
    )
    route_parser.add_argument("adjacency", help="the folder for the adjacency list")
    route_parser.add_argument("routes", help="the folder for the routes")
    route_parser.add_argument(
        "--single-file", action="store_true", help="write each output as one part file"
    )
    route_parser.set_defaults(command=_route_command)

    run_parser = subparsers.add_parser(
        "run", help="run a job over a folder of Parquet tables"
    )
    run_parser.add_argument(
        "job", choices=all_jobs(), metavar="job", help="a name from 'macadam list'"
    )
    run_parser.add_argument("data_dir", help="the folder with the input tables")
    run_parser.add_argument(
        "output_dir",
        help="the folder for the job's 'result' table and for what it keeps 'stored'",
    )
    run_parser.set_defaults(command=_run_command)

    subparsers.add_parser("list", help="describe the jobs").set_defaults(
        command=_list_command
    )
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("macadam").setLevel(logging.INFO)
    options.command(options)


def _route_command(options: argparse.Namespace) -> None:
    paths = options.map, options.requests, options.adjacency, options.routes
    run_routing_job(create_session(), *paths, single_file=options.single_file)


def _run_command(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    job_kwargs = (
        {"output_dir": f"{options.output_dir}/stored"} if accepts_output_dir else {}
    )
    write_table(
        job(create_session(), options.data_dir, **job_kwargs),
        f"{options.output_dir}/result",
    )


def _list_command(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
