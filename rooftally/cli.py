"""Command-line interface: `python -m rooftally <job> <locations...>`.

Each job's arguments are derived from its entry point's signature. Rules and model settings come
from an optional TOML file; see `rooftally.settings.read_settings`.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rooftally.plans import (
    cleaning,
    encodings,
    full_run,
    incremental,
    quoting,
    rejects,
    training,
)
from rooftally.queries.catalog import run_query
from rooftally.session import session_builder
from rooftally.settings import read_settings
from rooftally.sources.versions import current_paths, superseded_paths
from rooftally.streaming import listings, requests
from rooftally.streaming.feeds import Feed

JOBS: dict[str, Callable] = {
    "preview": cleaning.run_preview,
    "audit-exports": cleaning.run_audit_exports,
    "stage-counts": rejects.run_stage_counts,
    "clean-exports": cleaning.run_clean_exports,
    "clean-table": cleaning.run_clean_table,
    "quarantine-rejects": rejects.run_quarantine_rejects,
    "merge-exports": incremental.run_merge_exports,
    "refresh-cleaned": incremental.run_refresh_cleaned,
    "fit-encodings": encodings.run_fit_encodings,
    "refresh-encodings": encodings.run_refresh_encodings,
    "feature-table": training.run_feature_table,
    "train": training.run_training,
    "train-model": training.run_train_model,
    "predict": training.run_predict,
    "quote": quoting.run_quotes,
    "quote-one": quoting.quote_one,
    "price-list": quoting.run_price_list,
    "appraise": quoting.run_appraisal,
    "run-all": full_run.run_all,
    "stream-exports": listings.start_export_ingest,
    "stream-distinct": listings.start_distinct_listings,
    "stream-encodings": listings.start_target_encoding,
    "stream-quotes": requests.start_quotes,
    "stream-sessions": requests.start_session_quotes,
    "stream-counts": requests.start_request_counts,
    "query": run_query,
    "current-paths": current_paths,
    "superseded-paths": superseded_paths,
}

_ARGUMENT_PARSERS = {int: int, float: float, datetime: datetime.fromisoformat}


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.annotation is not SparkSession
    ]


def _add_arguments(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_cli_parameters(target):
        arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        if arg_type is Feed:
            _add_arguments(parser, Feed)
        elif parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        elif not is_dataclass(arg_type):
            option = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                option, type=_ARGUMENT_PARSERS.get(arg_type), default=parameter.default
            )


def _resolve_arguments(
    target: Callable, args: argparse.Namespace, settings: dict[type, object]
) -> dict:
    kwargs = {}
    for parameter in _get_cli_parameters(target):
        if parameter.annotation is Feed:
            kwargs[parameter.name] = Feed(**_resolve_arguments(Feed, args, settings))
        elif is_dataclass(parameter.annotation):
            kwargs[parameter.name] = settings.get(
                parameter.annotation, parameter.default
            )
        else:
            kwargs[parameter.name] = getattr(args, parameter.name)
    return kwargs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rooftally", description="Clean, model and price listings."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_arguments(job_parser, job)
        job_parser.add_argument(
            "--settings", metavar="TOML", help="rules and model settings"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rooftally").setLevel(logging.INFO)
    job = JOBS[args.job]
    settings = read_settings(args.settings) if args.settings else {}
    spark = session_builder(f"rooftally {args.job}").getOrCreate()
    result = job(spark, **_resolve_arguments(job, args, settings))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
    elif isinstance(result, str):
        print(result)
    elif isinstance(result, list):
        print(*result, sep="\n")
