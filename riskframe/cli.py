"""Command-line interface. Run with `python -m riskframe <command> ...` or `spark-submit`."""

import argparse
import logging
import re
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from riskframe.functions.decisions import DEFAULT_THRESHOLD
from riskframe.model.settings import BoostingSettings
from riskframe.operators.preprocessing import DEFAULT_RULES, FeatureRules
from riskframe.operators.sampling import N_FOLDS
from riskframe.plans import prediction, training
from riskframe.schema import LABEL, MONEY, SOURCES, Source
from riskframe.session import session_builder

_MAX_REPORT_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command on the current or a new Spark session."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    arguments.command(session_builder().getOrCreate(), arguments)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    prediction.train_and_score_from_folders(
        spark,
        arguments.train_dir,
        arguments.score_dir,
        arguments.output_dir,
        _settings(arguments),
        label_field=arguments.label,
        sources=_build_sources(arguments),
        n_folds=arguments.folds,
        rules=_build_feature_rules(arguments),
        threshold=arguments.threshold,
        single_file=arguments.single_file,
    )


def _train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    settings = _settings(arguments)
    rules = _build_feature_rules(arguments)
    report_df = training.train_and_evaluate(
        spark, arguments.data_dir, settings, arguments.model_dir, arguments.folds, rules
    )
    report_df.orderBy("metric", "item").show(_MAX_REPORT_ROWS, truncate=False)


def _score(spark: SparkSession, arguments: argparse.Namespace) -> None:
    dirs = arguments.data_dir, arguments.model_dir, arguments.output_dir
    export_options = arguments.threshold, arguments.single_file
    if arguments.raw:
        prediction.score_folder(
            spark, *dirs, *export_options, _build_sources(arguments)
        )
    else:
        prediction.score_with_saved_model(spark, *dirs, *export_options)


def _settings(arguments: argparse.Namespace) -> BoostingSettings:
    field_names = [field.name for field in fields(BoostingSettings)]
    return BoostingSettings(**{name: getattr(arguments, name) for name in field_names})


def _build_feature_rules(arguments: argparse.Namespace) -> FeatureRules:
    return FeatureRules(
        collinear_above=arguments.collinear_above, weak_below=arguments.weak_below
    )


def _build_sources(arguments: argparse.Namespace) -> list[Source]:
    sources = {
        source.name: replace(source, row_tag=arguments.row_tag) for source in SOURCES
    }
    for source_name, column_name, column_type in arguments.column:
        sources[source_name] = sources[source_name].with_columns(
            {column_name: column_type}
        )
    return list(sources.values())


def _parse_column_spec(declaration: str) -> tuple[str, str, str]:
    source_pattern = "|".join(source.name for source in SOURCES)
    type_pattern = f"{MONEY}|double|int|string"
    match = re.fullmatch(rf"({source_pattern})\.(\w+):({type_pattern})", declaration)
    if match is None:
        raise argparse.ArgumentTypeError(
            f"expected ({source_pattern}).NAME:({type_pattern})"
        )
    return match.groups()


def _build_parser() -> argparse.ArgumentParser:
    model_parser, source_parser, export_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    defaults = {field.name: field.default for field in fields(BoostingSettings)}
    defaults |= {
        "folds": N_FOLDS,
        "collinear_above": DEFAULT_RULES.collinear_above,
        "weak_below": DEFAULT_RULES.weak_below,
    }
    for name, default in defaults.items():
        option = f"--{name.replace('_', '-')}"
        model_parser.add_argument(
            option, type=type(default), default=default, help="%(default)s"
        )
    source_parser.add_argument(
        "--row-tag", help="the tag of the XML records; by default any"
    )
    source_parser.add_argument(
        "--column",
        type=_parse_column_spec,
        action="append",
        default=[],
        help="one more column of a source, such as demographics.region:string",
    )
    export_parser.add_argument(
        "--threshold", type=float, default=DEFAULT_THRESHOLD, help="%(default)s"
    )
    export_parser.add_argument(
        "--single-file", action="store_true", help="one CSV in customer order"
    )

    parser = argparse.ArgumentParser(
        prog="riskframe", description="Predict loan defaults."
    )
    add_command = parser.add_subparsers(required=True).add_parser

    run_parser = add_command(
        "run",
        parents=[model_parser, source_parser, export_parser],
        help="train and score raw files",
    )
    run_parser.add_argument("train_dir", help="folder of labeled source files")
    run_parser.add_argument("score_dir", help="folder of the source files to score")
    run_parser.add_argument(
        "output_dir", help="gets the predictions, report, model and quarantine"
    )
    run_parser.add_argument(
        "--label", default=LABEL, help="the label's name in the files: %(default)s"
    )
    run_parser.set_defaults(command=_run)

    train_parser = add_command(
        "train", parents=[model_parser], help="evaluate and save a model"
    )
    train_parser.add_argument("data_dir", help="folder of the source tables")
    train_parser.add_argument("model_dir", help="gets the model as its newest version")
    train_parser.set_defaults(command=_train)

    score_parser = add_command(
        "score",
        parents=[source_parser, export_parser],
        help="score a batch with a saved model",
    )
    score_parser.add_argument(
        "data_dir", help="folder of the source tables, or with --raw of raw files"
    )
    score_parser.add_argument("model_dir", help="where the model was saved")
    score_parser.add_argument("output_dir", help="gets the predictions as CSV")
    score_parser.add_argument(
        "--raw", action="store_true", help="read raw files instead of tables"
    )
    score_parser.set_defaults(command=_score)
    return parser
