"""Command-line interface with one subcommand per job and the job's parameters as options."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from axlecast.domain import HORIZONS, Horizon, Period
from axlecast.jobs import (
    comparing,
    end_to_end,
    explaining,
    features,
    grading,
    intake,
    loading,
    monthly_run,
    scoring,
    training,
    tuning,
)
from axlecast.models.boosting import BoostingParams
from axlecast.session import build_session
from axlecast.sources.inbox import FileStreamSource
from axlecast.sources.tables import Table
from axlecast.streaming import forecasts, mileage, reports
from axlecast.streaming.sinks import StreamJob


def query(
    spark: SparkSession, name: str, tables_dir: str, output_dir: str
) -> DataFrame:
    """Run a query such as ``reports.reading_gaps`` on a snapshot and write it to ``output_dir`` under its name."""
    module_name, _, function_name = name.partition(".")
    result_df = getattr(
        import_module(f"axlecast.queries.{module_name}"), function_name
    )(spark, tables_dir)
    return Table(spark, f"{output_dir}/{function_name}").replace(result_df)


JOBS: dict[str, Callable[..., DataFrame | StreamJob]] = {
    "admit": intake.admit_exports,
    "load": loading.load_deliveries,
    "load-labels": loading.load_label_files,
    "merge-wagons": loading.upsert_wagon_params,
    "training-table": features.build_training_table,
    "scoring-table": features.build_scoring_table,
    "refresh": features.refresh_from_deliveries,
    "compact": features.compact_table,
    "train": training.train_and_evaluate,
    "stopping-curve": training.early_stopping_curve,
    "evaluate": training.evaluate_saved_model,
    "cross-validate": training.cross_validate,
    "backtest": training.monthly_backtest,
    "tune": tuning.tune_and_select_model,
    "prune": tuning.prune_trials,
    "search": tuning.search_with_pruning,
    "compare": comparing.compare_model_versions,
    "explain": explaining.explain_examples,
    "explain-requests": explaining.explain_requests,
    "score": scoring.score_requests,
    "forecast": end_to_end.forecast_end_to_end,
    "roll": monthly_run.roll_forecast_forward,
    "grade": grading.grade_submissions,
    "stream-mileage": mileage.latest_mileage,
    "stream-usage": mileage.monthly_usage,
    "stream-movements": reports.enriched_movements,
    "stream-repairs": reports.running_repair_counts,
    "stream-requests": forecasts.scored_requests,
    "stream-quality": forecasts.forecast_quality,
    "query": query,
}


def period(text: str) -> Period:
    start, end = text.split("..")
    return Period(date.fromisoformat(start), date.fromisoformat(end))


def settings(text: str) -> BoostingParams:
    return BoostingParams(
        **{
            name: json.loads(value)
            for name, value in (pair.split("=") for pair in text.split(","))
        }
    )


def horizon(text: str) -> Horizon:
    return HORIZONS[[choice.name for choice in HORIZONS].index(text)]


# argparse options for parsing non-string parameter types.
_ARGPARSE_OPTIONS_BY_TYPE = {
    int: {"type": int},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
    Horizon: {
        "type": horizon,
        "metavar": "{" + ",".join(choice.name for choice in HORIZONS) + "}",
    },
    FileStreamSource: {"type": FileStreamSource, "metavar": "FOLDER"},
    Period: {"type": period, "metavar": "FIRST_DAY..LAST_DAY"},
    BoostingParams: {"type": settings, "metavar": "depth=7,max_rounds=100,..."},
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="axlecast",
        description="Forecast which rail freight wagons go to planned repair.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        type_hints = get_type_hints(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            if type_hints[parameter.name] is not SparkSession:
                kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    option,
                    **kwargs,
                    **_ARGPARSE_OPTIONS_BY_TYPE.get(type_hints[parameter.name], {}),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show the first rows of its result. Streaming jobs process the available files and then stop."""
    options = vars(build_parser().parse_args(argv))
    result = JOBS[options.pop("job")](build_session(), **options)
    (result.catch_up() if isinstance(result, StreamJob) else result).show(
        truncate=False
    )
