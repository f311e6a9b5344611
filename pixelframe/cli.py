"""Command-line interface. See ``python -m pixelframe --help``; also runs via ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession

from pixelframe.catalog import get_table_jobs
from pixelframe.plans.modelling.classification import (
    classify_batch_folders,
    compare_scenarios_on_batches,
)
from pixelframe.plans.preparation.ingest import ingest_batch_folders
from pixelframe.schema import CHANNELS, GRAY, SEED
from pixelframe.sources.batch_files import read_batch_files
from pixelframe.sources.filesystem import require_path_absent
from pixelframe.sources.workspace import run_folder, store


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in a session configured by ``spark-submit`` or the Spark defaults."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in get_table_jobs().items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return
    spark = _get_or_create_session(f"pixelframe {options.command}")
    try:
        folder = run_folder(spark, options.command, options.output)
        require_path_absent(spark, folder)
        options.handler(spark, options, folder).show(truncate=40)
    except (AnalysisException, IllegalArgumentException, OSError, ValueError) as exc:
        raise SystemExit(f"pixelframe: {exc}") from None
    print(f"Written to {folder}")


def _get_or_create_session(app_name: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    # Without spark-submit, driver memory defaults to 1 GB, too little for even a few batch files.
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        builder = builder.config("spark.driver.memory", "4g")
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _classify(
    spark: SparkSession, options: argparse.Namespace, folder: str
) -> DataFrame:
    return classify_batch_folders(
        spark,
        options.paths,
        options.features,
        folder,
        num_trees=options.trees,
        max_depth=options.depth,
        seed=options.seed,
    )


def _run_study(
    spark: SparkSession, options: argparse.Namespace, folder: str
) -> DataFrame:
    return compare_scenarios_on_batches(
        read_batch_files(spark, options.paths), output=folder, seed=options.seed
    )


def _run_ingest(
    spark: SparkSession, options: argparse.Namespace, folder: str
) -> DataFrame:
    return ingest_batch_folders(spark, options.paths, folder)


def _run_job(
    spark: SparkSession, options: argparse.Namespace, folder: str
) -> DataFrame:
    job = get_table_jobs()[options.job]
    accepts_output = "output" in inspect.signature(job).parameters
    job_kwargs = {"output": f"{folder}/stored"} if accepts_output else {}
    return store(job(spark, options.data_dir, **job_kwargs), f"{folder}/result")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pixelframe", description="Labelled images on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs that `run` takes")

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.add_argument(
            "--output", help="a new folder; default: below spark.checkpoint.dir"
        )
        command.set_defaults(handler=handler)
        return command

    classify = add_command(
        "classify", _classify, "fit and test a forest on batch files"
    )
    study = add_command(
        "study", _run_study, "rank five scenarios on one split of batch files"
    )
    ingest = add_command(
        "ingest", _run_ingest, "store batch files as one table of PNGs and labels"
    )
    for command in (classify, study, ingest):
        command.add_argument(
            "paths", nargs="+", help="batch files, folders or patterns"
        )
    for command in (classify, study):
        command.add_argument("--seed", type=int, default=SEED)
    classify.add_argument("--features", choices=list(CHANNELS), default=GRAY)
    classify.add_argument("--trees", type=int, default=10)
    classify.add_argument("--depth", type=int, default=5)

    run = add_command(
        "run", _run_job, "run a job on a folder of input tables and store its result"
    )
    run.add_argument("job", choices=list(get_table_jobs()), metavar="job")
    run.add_argument("data_dir")
    return parser
