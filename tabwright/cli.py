"""Command-line interface. See ``python -m tabwright COMMAND --help``."""

import argparse
from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tabwright.assistant.questions import with_chart_specs
from tabwright.assistant.requests import answer
from tabwright.cleaning.dates import COMMON_LAYOUTS
from tabwright.functions.columns import ROW_NO
from tabwright.models.scoring import ScoringModel
from tabwright.plans.modelling import Hints
from tabwright.plans.runner import MODES, run
from tabwright.plans.stages import stage_log
from tabwright.selection.collection import collect_benchmarks
from tabwright.selection.records import read_records
from tabwright.selection.selector import Selector, train_selectors
from tabwright.session import build_session
from tabwright.sources.csv_upload import UnreadableCsvError, open_upload
from tabwright.sources.storage import exists, create_small_df, write_table
from tabwright.tasks import TASKS

_UPLOAD_HELP = "a Parquet table (a path ending in .parquet) or a CSV with a header"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    try:
        return options.command(build_session(), options) or 0
    except UnreadableCsvError as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabwright", description="Profile, clean, model and chart tables on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: object) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--output", required=True, help="the folder to write to")
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument("upload", help=_UPLOAD_HELP)
    run_parser.add_argument("--mode", choices=MODES, default="both")
    run_parser.add_argument(
        "--name", default="Dataset", help="what the reports call the upload"
    )
    run_parser.add_argument(
        "--target", help="the column to predict; detected if not given"
    )
    run_parser.add_argument("--task", choices=TASKS, help="detected if not given")
    run_parser.add_argument(
        "--selector",
        help="a folder written by train-selector; default models if not given",
    )
    run_parser.add_argument("--never-features", nargs="+", default=(), metavar="COLUMN")
    run_parser.add_argument(
        "--detect-dates",
        action="store_true",
        help="read text in common date layouts as timestamps",
    )
    run_parser.add_argument(
        "--reply",
        type=Path,
        help="a file with a language model's insight list, to report on",
    )

    score_parser = add_command("score", _score)
    score_parser.add_argument("upload", help=_UPLOAD_HELP)
    score_parser.add_argument(
        "--model", required=True, help="the 'model' folder of a run"
    )
    score_parser.add_argument(
        "--key",
        default=ROW_NO,
        help="a unique integer column; the place in the file if not given",
    )

    ask_parser = add_command("ask", _ask)
    ask_parser.add_argument("upload", help=_UPLOAD_HELP)
    ask_parser.add_argument("questions", nargs="+", metavar="QUESTION")

    collect_parser = add_command("collect", _collect)
    collect_parser.add_argument(
        "--catalog", required=True, help="the Parquet listing of the datasets"
    )
    collect_parser.add_argument(
        "--lines", required=True, help="the Parquet table of their CSV lines"
    )
    collect_parser.add_argument("--task", choices=(*TASKS, "both"), default="both")
    collect_parser.add_argument(
        "--anew", action="store_true", help="collect again even if records are saved"
    )

    train_parser = add_command("train-selector", _train_selector)
    train_parser.add_argument(
        "records",
        help="a folder written by collect, or a Parquet table of trial records",
    )
    train_parser.add_argument("--task", choices=(*TASKS, "both"), default="both")
    return parser


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Model an upload, analyse it, or both."""
    result = run(
        spark,
        _load_upload(spark, options.upload),
        mode=options.mode,
        target=options.target,
        dataset_name=options.name,
        output_dir=options.output,
        hints=Hints(task_type=options.task),
        selector_for=options.selector
        and partial(Selector.load, spark, options.selector),
        never_features=options.never_features,
        reply=options.reply and options.reply.read_text(encoding="utf-8"),
        date_layouts=COMMON_LAYOUTS if options.detect_dates else None,
    )
    stage_log(spark, result.stages).show(truncate=False)
    if result.modelling and result.modelling.trained:
        result.modelling.summary().show(truncate=False)
    return 1 if result.errors else 0


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score new rows with a saved model."""
    scored = ScoringModel.load(spark, options.model).score(
        _load_upload(spark, options.upload), options.key
    )
    write_table(scored, options.output, "scored").show(truncate=False)


def _ask(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer questions about an upload with charts."""
    questions = create_small_df(
        spark, [(question,) for question in options.questions], "question string"
    )
    upload = _load_upload(spark, options.upload)
    answers = answer(with_chart_specs(questions, upload), upload, options.output)
    saved_answers = write_table(answers, options.output, "answers")
    saved_answers.select("question", "title", "answer").show(
        truncate=False, vertical=True
    )


def _collect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Try all models on a collection of datasets, as training data for the selector."""
    catalog = spark.read.parquet(options.catalog)
    lines = spark.read.parquet(options.lines)
    results = collect_benchmarks(
        catalog, lines, options.output, _resolve_tasks(options), options.anew
    )
    results.groupBy("task_type", "status").count().orderBy("task_type", "status").show()


def _train_selector(spark: SparkSession, options: argparse.Namespace) -> None:
    """Learn from trial records which models to recommend."""
    is_collect_output = exists(spark, f"{options.records}/records")
    records = (
        read_records(spark, options.records)
        if is_collect_output
        else spark.read.parquet(options.records)
    )
    train_selectors(records, options.output, _resolve_tasks(options))
    spark.read.parquet(
        *(f"{options.output}/report_{task}" for task in _resolve_tasks(options))
    ).show()


def _load_upload(spark: SparkSession, path: str) -> DataFrame:
    return open_upload(
        spark,
        spark.read.parquet(path) if path.rstrip("/").endswith(".parquet") else path,
    )


def _resolve_tasks(options: argparse.Namespace) -> Sequence[str]:
    return TASKS if options.task == "both" else [options.task]
