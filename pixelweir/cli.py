"""Prepare labelled image data, train a classifier on it and score it, all on Apache Spark."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from importlib import import_module

import numpy as np
from pyspark.sql import SparkSession

from pixelweir import plans, storage, tables
from pixelweir.domain import CLASS_COUNTS, TEST, TRAIN
from pixelweir.jobs import infer, ingest, prepare, train
from pixelweir.jobs.runs import Run
from pixelweir.network.adam import LEARNING_RATE
from pixelweir.network.architecture import FULL_WIDTHS, SLIM_WIDTHS
from pixelweir.network.model import LAYOUTS
from pixelweir.operators.batching import (
    BATCH_SIZE,
    NUM_SHARDS,
    MAX_STEPS,
    StepDecaySchedule,
)
from pixelweir.operators.evaluation import accuracy
from pixelweir.operators.pairing import Labelled
from pixelweir.session import get_session
from pixelweir.sources import checkpoints, formats, raw_files

WIDTHS = {"full": FULL_WIDTHS, "slim": SLIM_WIDTHS}


def discover_plans() -> dict[str, Callable]:
    """Return all plans by name: the public functions in ``plans`` that return a DataFrame.

    Each plan takes a Spark session and a data directory.
    """
    plans_by_name = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            return_type = getattr(
                function.__annotations__.get("return"), "__name__", None
            )
            if (
                function.__module__ == module.name
                and name[0] != "_"
                and return_type == "DataFrame"
            ):
                plans_by_name[name] = function
    return plans_by_name


def _prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.mode != "verify" and not options.input:
        raise SystemExit("--input is needed unless the mode is verify")
    files_df = (
        None
        if options.mode == "verify"
        else raw_files.read_folder(spark, options.input)
    )
    summary_df = prepare.prepare_dataset(
        spark,
        files_df,
        options.output,
        options.format,
        options.shards,
        options.labels,
        options.mode,
    )
    if summary_df is not None:
        summary_df.orderBy("split").show(truncate=False)


def _export(
    spark: SparkSession, options: argparse.Namespace, split: str = TRAIN
) -> Labelled:
    """Read the export at ``--input``, or else read the flat directories as ``split``."""
    describe_folders = partial(
        formats.flat_folders, options.format, label_kind=options.labels
    )
    source = options.input or describe_folders(
        split, options.images, options.label_path
    )
    if test_images := vars(options).get("test_images"):
        if options.input:
            raise SystemExit(
                "--test-images goes with --images; an export has its own test split"
            )
        source += describe_folders(TEST, test_images, options.test_label_path)
    return formats.read_export(
        spark, source, options.format, options.labels, options.numpy2
    )


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    ingested = ingest.ingest_labelled(
        _export(spark, options), options.output, options.packed
    )
    ingested.all_rows().groupBy("split", "status").count().orderBy(
        "split", "status"
    ).show()


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = train.TrainingSettings(
        batch_size=options.batch_size,
        epochs=options.epochs,
        max_steps=options.steps,
        workers=options.workers,
        rate=(
            StepDecaySchedule(options.rate, options.decay_every)
            if options.decay_every
            else options.rate
        ),
        local_steps=options.local_steps,
        seed=options.seed,
    )
    widths = replace(WIDTHS[options.widths], classes=CLASS_COUNTS[options.labels])
    initial_state = train.fresh_state(widths, options.seed, options.layout)
    run = Run(spark, options.output)
    final_state = train.train_on_export(
        _export(spark, options), initial_state, run, settings
    )
    print(
        f"saved step {final_state.step} in {run.store.path}"
        if final_state.step
        else "nothing was trained"
    )


def _infer(spark: SparkSession, options: argparse.Namespace) -> None:
    network = checkpoints.load_network(
        spark, options.checkpoints, options.model, np.float32
    )
    labelled = _export(spark, options, options.split or TEST)
    if options.split is not None:
        labelled = labelled.of_split(options.split)
    predictions_df = infer.infer(labelled, network, options.output, options.batch_size)
    predictions_df.groupBy("split").agg(accuracy()).orderBy("split").show()


def _run_plan(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = discover_plans()[options.plan](spark, options.data)
    if options.result:
        result_df = tables.write_table(result_df, options.result)
    result_df.show()


def _make_count_parser(none_keyword: str) -> Callable[[str], int | None]:
    def count(text: str) -> int | None:
        return None if text == none_keyword else int(text)

    return count


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("pixelweir", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_export_command(name, action, description):
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=action)
        subparser.add_argument("--output", required=True, help="folder to write to")
        subparser.add_argument("--format", default="csv", choices=formats.NAMES)
        subparser.add_argument("--labels", default="fine", choices=CLASS_COUNTS)
        return subparser

    def add_reader_command(name, action, description):
        subparser = add_export_command(name, action, description)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--input", help="folder of an export, with a folder per split"
        )
        source_group.add_argument(
            "--images", help="flat folder of image, labelled-line or record files"
        )
        subparser.add_argument(
            "--label-path", help="flat folder of the label files of --images"
        )
        subparser.add_argument(
            "--numpy2", action="store_true", help="accept pickles of NumPy 2"
        )
        return subparser.add_argument

    subparser = add_export_command(
        "prepare", _prepare, "export delivered files, or verify an export"
    )
    add_option = subparser.add_argument
    add_option("--input", help="folder of pickled files, with the split in the path")
    add_option(
        "--shards",
        type=_make_count_parser("auto"),
        default=NUM_SHARDS,
        help="files per split, or auto",
    )
    add_option("--mode", default="write", choices=prepare.MODES)

    add_option = add_reader_command(
        "import", _import, "load an export into a typed table"
    )
    add_option(
        "--packed",
        action="store_true",
        help="store images as bytes, which is much faster",
    )

    add_option = add_reader_command(
        "train", _train, "train on an export, or resume a stopped run"
    )
    add_option("--test-images", help="flat folder of held-out images to evaluate on")
    add_option(
        "--test-label-path", help="flat folder of the label files of --test-images"
    )
    add_option("--widths", default="full", choices=WIDTHS)
    add_option(
        "--layout",
        default="chw",
        choices=LAYOUTS,
        help="chw for images stored plane by plane",
    )
    add_option(
        "--batch-size",
        type=int,
        default=BATCH_SIZE,
        help="examples per step and worker",
    )
    add_option("--epochs", type=int, default=1)
    add_option(
        "--steps",
        type=_make_count_parser("all"),
        default=MAX_STEPS,
        help="step budget, or all",
    )
    add_option(
        "--workers",
        type=int,
        help="parallel copies of the model; one per core by default",
    )
    add_option(
        "--local-steps", type=int, default=50, help="steps between averaging the copies"
    )
    add_option("--rate", type=float, default=LEARNING_RATE)
    add_option(
        "--decay-every", type=int, help="steps after which the rate drops tenfold"
    )
    add_option("--seed", type=int, default=0)

    add_option = add_reader_command(
        "infer", _infer, "score an export and write prediction lines"
    )
    add_option("--checkpoints", required=True, help="folder or table of saved models")
    add_option(
        "--model",
        default=checkpoints.CheckpointStore.model,
        help="name of the saved model",
    )
    add_option("--split", help="score only this split")
    add_option(
        "--batch-size",
        type=int,
        default=BATCH_SIZE,
        help="examples per logged accuracy",
    )

    plans_by_name = dict(sorted(discover_plans().items()))
    plan_summaries = [
        f"{name:28}{plan.__doc__.splitlines()[0]}"
        for name, plan in plans_by_name.items()
    ]
    subparser = subparsers.add_parser(
        "plan",
        help="run a ready-made plan over a folder of tables",
        epilog="\n".join(plan_summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.set_defaults(action=_run_plan)
    subparser.add_argument(
        "plan", choices=plans_by_name, metavar="plan", help="one of those below"
    )
    subparser.add_argument("--data", required=True, help="folder of the input tables")
    subparser.add_argument("--result", help="folder to write the resulting table to")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with storage.staging_scope():
        options.action(get_session(), options)
