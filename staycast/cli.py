"""Command-line interface with one subcommand per job in :mod:`staycast.plans`."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from staycast.errors import StaycastError
from staycast.operators.splits import DateCutoffs
from staycast.operators.tuning import Search
from staycast.plans import (
    cohorts,
    events,
    features,
    models,
    pooling,
    reports,
    validation,
    workflows,
)
from staycast.session import build_session
from staycast.site import Site
from staycast.sources import files
from staycast.sources.schemas import COHORT, CONCEPT_CATALOG, RISK_SCORES
from staycast.sources.tables import TableFolder
from staycast.tasks import KNOWN_TASKS, get_task_names
from staycast.trees.settings import TreeParams

log = logging.getLogger("staycast")

_OPTIONS = {
    "--site": {
        "required": True,
        "metavar": "FILE",
        "help": "the site's settings as JSON",
    },
    "--task": {
        "action": "append",
        "dest": "tasks",
        "choices": get_task_names(KNOWN_TASKS),
        "help": "may repeat; by default, cohorts are built for all but sepsis_surveillance",
    },
    "--train-end": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "last day on which a train stay begins",
    },
    "--test-start": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "first day on which a test stay begins",
    },
    "--holdout-only": {"action": "store_true", "help": "cover the test split alone"},
    "--reuse": {
        "action": "store_true",
        "help": "keep an event store that is still current",
    },
    "--vocabulary": {
        "metavar": "FILE",
        "help": "default: vocabulary.json in the site's models folder",
    },
    "--trials": {
        "type": int,
        "default": Search.n_trials,
        "help": "settings to try; 0 fits with fixed settings",
    },
    "--trees": {
        "type": int,
        "default": TreeParams.trees,
        "help": "for tasks that are not tuned",
    },
    "--max-depth": {
        "type": int,
        "default": TreeParams.max_depth,
        "help": "for tasks that are not tuned",
    },
    "--min-leaf-weight": {
        "type": float,
        "default": TreeParams.min_leaf_weight,
        "help": "for tasks that are not tuned",
    },
    "--l1-penalty": {
        "type": float,
        "default": TreeParams.l1_penalty,
        "help": "for tasks that are not tuned",
    },
    "--l2-penalty": {
        "type": float,
        "default": TreeParams.l2_penalty,
        "help": "for tasks that are not tuned",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the trials that a stopped search had finished",
    },
    "--whole-stays": {
        "action": "store_true",
        "help": "keep each stay in one cross-validation fold",
    },
    "--no-report": {
        "action": "store_false",
        "dest": "report",
        "help": "write predictions only",
    },
    "--models": {
        "required": True,
        "metavar": "FOLDER",
        "help": "the shipped models folder",
    },
    "--data": {
        "required": True,
        "metavar": "FOLDER",
        "help": "holds risk_scores.parquet and task_cohort.parquet",
    },
    "--uploads": {
        "required": True,
        "metavar": "FOLDER",
        "help": "holds the sites' upload folders",
    },
    "--catalog": {
        "metavar": "TABLE",
        "help": "the concept catalog; with it, the code registries are compared too",
    },
    "--out": {"required": True, "metavar": "FOLDER", "help": "where to write"},
}


def _load_site(args: argparse.Namespace) -> Site:
    return Site.from_settings(json.loads(Path(args.site).read_text(encoding="utf-8")))


def _parse_cutoffs(args: argparse.Namespace) -> DateCutoffs | None:
    if bool(args.train_end) != bool(args.test_start):
        raise ValueError("give both --train-end and --test-start, or neither")
    return DateCutoffs(args.train_end, args.test_start) if args.train_end else None


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the source tables and report data that would be dropped or duplicated."""
    validation.validate_tables(_load_site(args).tables(spark)).show(truncate=False)


def build_cohorts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 1: write the labelled cohorts and their descriptive tables."""
    cohorts.build_cohorts(spark, _load_site(args), args.tasks, _parse_cutoffs(args))


def build_event_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 2: extract events for the stays in the cohorts."""
    events.build_event_store(
        spark, _load_site(args), args.tasks, args.holdout_only, args.reuse
    )


def featurize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 3: store the point-in-time counts and the code registries."""
    site = _load_site(args)
    features.featurize(
        spark, site.workspace, site.catalog(spark), args.tasks, args.holdout_only
    )


def prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run stages 1 to 3."""
    workflows.prepare(
        spark,
        _load_site(args),
        args.tasks,
        _parse_cutoffs(args),
        args.holdout_only,
        args.reuse,
    )


def build_vocabulary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the vocabulary from the event store (training site)."""
    features.build_vocabulary(spark, _load_site(args).workspace, args.vocabulary)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 4 (training site): tune, fit, save, score and report."""
    params = TreeParams(
        **{
            name: value
            for name, value in vars(args).items()
            if hasattr(TreeParams, name)
        }
    )
    search = (
        Search(args.trials, keep_stays_whole=args.whole_stays) if args.trials else None
    )
    models.train(
        spark,
        _load_site(args).workspace,
        args.tasks,
        args.vocabulary,
        params,
        search,
        args.report,
        args.resume,
    )


def infer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 4 (validation site): score the test split with pretrained models and write reports."""
    if not files.exists(spark, args.models):
        raise FileNotFoundError(f"there is no models folder at {args.models}")
    models.infer(
        spark, _load_site(args).workspace, args.models, args.tasks, args.report
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write per-site reports for externally computed scores."""
    tables = TableFolder(spark, args.data)
    reports.publish_site_reports(
        tables.read(RISK_SCORES), tables.read(COHORT), args.out
    )


def pool(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pool the uploaded reports into one Parquet table per result type (coordinator)."""
    catalog = (
        TableFolder(spark, args.uploads).read_at(args.catalog, CONCEPT_CATALOG)
        if args.catalog
        else None
    )
    pooling.write_pools(spark, args.uploads, args.out, catalog)


_SPLIT_OPTIONS = ("--train-end", "--test-start")
_TREE_OPTIONS = (
    "--trees",
    "--max-depth",
    "--min-leaf-weight",
    "--l1-penalty",
    "--l2-penalty",
)
_COMMANDS: dict[Callable[[SparkSession, argparse.Namespace], None], tuple[str, ...]] = {
    validate: ("--site",),
    build_cohorts: ("--site", "--task", *_SPLIT_OPTIONS),
    build_event_store: ("--site", "--task", "--holdout-only", "--reuse"),
    featurize: ("--site", "--task", "--holdout-only"),
    prepare: ("--site", "--task", *_SPLIT_OPTIONS, "--holdout-only", "--reuse"),
    build_vocabulary: ("--site", "--vocabulary"),
    train: (
        "--site",
        "--task",
        "--vocabulary",
        "--trials",
        "--resume",
        *_TREE_OPTIONS,
        "--whole-stays",
        "--no-report",
    ),
    infer: ("--site", "--task", "--models", "--no-report"),
    publish: ("--data", "--out"),
    pool: ("--uploads", "--catalog", "--out"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "staycast", description="Point-in-time risk models over hospital records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.job(SparkSession.getActiveSession() or build_session(), args)
    except (StaycastError, ValueError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0
