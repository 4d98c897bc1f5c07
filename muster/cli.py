"""Run any job from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from muster.plans import (
    encodings,
    end_to_end,
    evaluation,
    exploration,
    features,
    ingest,
    ledger,
    models,
    predictions,
    reliability,
)
from muster.session import build_session
from muster.sources.csv_files import SINGLE_FILE_SETTING
from muster.streaming import deliveries, scores
from muster.studies import (
    final,
    recording,
    safeguards,
    scans,
    self_training,
    validation,
)
from muster.workspace import Output

_JOB_MODULES = (
    ingest,
    exploration,
    features,
    encodings,
    models,
    end_to_end,
    final,
    scans,
    self_training,
    safeguards,
    validation,
    recording,
    evaluation,
    reliability,
    predictions,
    ledger,
    deliveries,
    scores,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose only required parameters are ``spark`` and ``data_dir``."""

    def is_job(function: Callable) -> bool:
        required_params = [
            name
            for name, p in inspect.signature(function).parameters.items()
            if p.default is p.empty
        ]
        return required_params == [
            "spark",
            "data_dir",
        ] and not function.__name__.startswith("_")

    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and is_job(member)
    }


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    job_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in discover_jobs().items()
    )
    parser = argparse.ArgumentParser(
        "muster",
        description=__doc__,
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="one of the jobs listed below",
    )
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--output",
        help="folder for what the job writes, or else for the table that it returns",
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--single-file",
        action="store_true",
        help="write each prediction set as one CSV file",
    )
    parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="job parameter, e.g. tune=true",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = discover_jobs()[args.job]
    job_kwargs = dict(args.set)
    optional_params = list(inspect.signature(job).parameters)[2:]
    if unknown_params := [name for name in job_kwargs if name not in optional_params]:
        parser.error(
            f"{args.job} has no parameter {unknown_params[0]}; it takes: {', '.join(optional_params) or 'none'}"
        )

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("muster").setLevel(logging.INFO)
    if "output_dir" in optional_params:
        job_kwargs.setdefault("output_dir", args.output)
    spark = build_session(
        args.master, {SINGLE_FILE_SETTING: "true"} if args.single_file else {}
    )
    result_df = job(spark, args.data, **job_kwargs)
    if args.output and "output_dir" not in optional_params:
        result_df = Output(args.output).table(args.job, result_df)
    result_df.show(truncate=40)
