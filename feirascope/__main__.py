"""Command line: `python -m feirascope JOB DATA_DIR --output OUTPUT_DIR`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from feirascope.operators.calendar import latest_holdout
from feirascope.operators.chat import ChatService, HttpTransport
from feirascope.plans import (
    advice,
    estimates,
    forecasts,
    ingestion,
    modelling,
    planning,
    quality,
    reports,
    sales,
    service,
)
from feirascope.session import build_session
from feirascope.sources.marketplace import Marketplace
from feirascope.sources.outputs import Outputs
from feirascope.streaming import jobs as streams

Job = Callable[..., DataFrame]

_MODULES = (
    sales,
    service,
    forecasts,
    planning,
    reports,
    advice,
    quality,
    ingestion,
    streams,
    estimates,
    modelling,
)
JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

AUTOMATIC = "auto"


def _parse_cutoff(text: str) -> date | str:
    return text if text == AUTOMATIC else date.fromisoformat(text)


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name:34} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="feirascope",
        description="Run one marketplace analytics job.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data_dir", help="the folder with the marketplace's tables")
    parser.add_argument(
        "--output",
        help="the folder to publish in; the result goes to results/JOB there",
    )
    parser.add_argument(
        "--exports",
        help="the folder with the exports to merge, if it is not the data folder",
    )
    parser.add_argument(
        "--cutoff",
        type=_parse_cutoff,
        help=f"the last training day, or {AUTOMATIC} to find it in the data",
    )
    parser.add_argument("--horizon", type=int, help="the number of months to forecast")
    parser.add_argument(
        "--chat-url",
        help="a chat-completions URL; executors read its key from FEIRASCOPE_API_KEY",
    )
    parser.add_argument(
        "--chat-tasks",
        type=int,
        default=ChatService.tasks,
        help="the tasks that send requests",
    )
    parser.add_argument(
        "--chat-requests",
        type=int,
        default=ChatService.requests_per_task,
        help="the requests in flight per task",
    )
    parser.add_argument("--model", help="the language model to ask")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit supplies it"
    )
    return parser


def _build_job_kwargs(job: Job, args: argparse.Namespace) -> dict:
    """Build a job's keyword arguments. Raises `TypeError` if one is missing or unsupported."""
    signature = inspect.signature(job)
    job_kwargs = {}
    if args.output and "output_dir" in signature.parameters:
        job_kwargs["output_dir"] = args.output
    if holdout_args := {
        name: value
        for name in ("cutoff", "horizon")
        if (value := getattr(args, name)) is not None
    }:
        if "holdout" not in signature.parameters:
            raise TypeError("takes neither a cutoff nor a horizon")
        overrides = {
            name: value for name, value in holdout_args.items() if value != AUTOMATIC
        }
        job_kwargs["holdout"] = replace(
            signature.parameters["holdout"].default, **overrides
        )
    if args.exports:
        job_kwargs["exports_dir"] = args.exports
    if args.chat_url:
        transport = HttpTransport(args.chat_url)
        job_kwargs["service"] = ChatService(
            transport, args.chat_tasks, args.chat_requests
        )
    if args.model:
        job_kwargs["model"] = args.model
    signature.bind(None, args.data_dir, **job_kwargs)
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    try:
        job_kwargs = _build_job_kwargs(job, args)
    except TypeError as exc:
        parser.error(f"{args.job}: {exc}")

    spark = build_session(args.master)
    if args.cutoff == AUTOMATIC:
        orders = Marketplace.at(spark, args.data_dir).orders
        job_kwargs["holdout"] = latest_holdout(orders, job_kwargs["holdout"].horizon)
    result = job(spark, args.data_dir, **job_kwargs)
    if args.output:
        result = Outputs(spark, args.output).table(f"results/{args.job}", result)
    result.show(truncate=60)


if __name__ == "__main__":
    main()
