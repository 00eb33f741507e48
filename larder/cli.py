"""Run the planning jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.operators.cleaning import clean_recipes, clean_sales
from larder.operators.series import build_daily_series
from larder.plans.all_sources_run import run_all_sources
from larder.plans.backfill import OrderArchive
from larder.plans.corrections import StoredSales
from larder.plans.exploration_run import run_exploration
from larder.plans.model_store import ModelStore
from larder.plans.preparation import load_sheets
from larder.plans.publication import publish_run
from larder.plans.purchase_run import run_purchase
from larder.plans.release_run import release_forecast
from larder.queries import forecasts, intake, live, orders, sales, updates
from larder.session import build_session, settings_unless_set
from larder.settings import Settings
from larder.sources import schemas
from larder.sources.readers import read_input
from larder.sources.sheets import (
    RECIPE_SHEET_LAYOUT,
    SALES_SHEET_LAYOUT,
    read_sheet_folder,
)
from larder.sources.sinks import write_csv, write_table
from larder.sources.workspace import OUTPUT_DIR_KEY, materialize
from larder.streaming.feed import read_sales_stream
from larder.streaming.ingest import SalesIngest
from larder.streaming.totals import DailySeries, DraftOrder, HourlySales, QualityMonitor
from larder.streaming.usage import OveruseAlerts, SlidingUsage

QUERIES = {
    name: query
    for module in (intake, sales, forecasts, orders, updates, live)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_SHEET_LAYOUTS = {
    layout.kind: layout for layout in (SALES_SHEET_LAYOUT, RECIPE_SHEET_LAYOUT)
}
_SALES_FEED_JOBS = {
    "ingest": SalesIngest,
    "series": DailySeries,
    "hourly": HourlySales,
    "quality": QualityMonitor,
}
_RECIPE_FEED_JOBS = {
    "order": DraftOrder,
    "usage": SlidingUsage,
    "alerts": OveruseAlerts,
}
_PATH_HELP = {
    "sales": "raw order lines, as Parquet or .csv",
    "recipes": "the bill of materials, as Parquet or .csv",
    "amendments": "a batch of corrections, as Parquet or .csv",
    "sheets": "folder of uploaded .csv files",
    "sales-sheets": "folder of uploaded sales files",
    "recipe-sheets": "folder of uploaded recipe files",
    "feed": "folder in which Parquet files of order lines arrive",
    "data": "folder that holds the input tables",
    "models": "folder of the stored models",
    "output": "folder to write into",
}


def _purchase_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast every SKU and write the purchase order with its reports."""
    run_purchase(
        spark,
        args.sales,
        args.recipes,
        args.output,
        _build_settings(args),
        args.reports,
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the weekly job and publish it with its holdout forecast, quarantined rows, log and manifest."""
    publish_run(spark, args.sales, args.recipes, args.output, _build_settings(args))


def _all_sources_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the purchase order from corrected sales, uploaded sales files and the latest recipes."""
    run_all_sources(
        read_input(spark, args.sales, schemas.SALES_SCHEMA),
        read_input(spark, args.recipes, schemas.RECIPE_SHEET_SCHEMA),
        read_input(spark, args.amendments, schemas.AMENDMENTS_SCHEMA),
        read_sheet_folder(spark, args.sales_sheets),
        read_sheet_folder(spark, args.recipe_sheets),
        args.output,
        _build_settings(args),
    )


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fall back to the mean for implausible forecasts and write the resulting purchase order."""
    release_forecast(
        _load_daily_series(spark, args),
        _load_recipes(spark, args),
        args.output,
        _build_settings(args),
    )


def _explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the seven exploration tables and show their control totals."""
    run_exploration(
        read_input(spark, args.sales, schemas.SALES_SHEET_SCHEMA), args.output
    ).show(truncate=False)


def _load_sheets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load uploaded files into one raw table, quarantining unparseable input."""
    load_sheets(
        read_sheet_folder(spark, args.sheets), _SHEET_LAYOUTS[args.kind], args.output
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and store one model per SKU."""
    ModelStore(spark, args.models, _build_settings(args)).train(
        _load_daily_series(spark, args)
    )


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast from the stored models, without reading any sales."""
    write_csv(
        ModelStore(spark, args.models).forecast(args.days),
        f"{args.output}/daily_forecast",
    )


def _amend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of corrections into the stored sales table, initializing it on the first run."""
    stored_sales = StoredSales(spark, args.output)
    stored_sales.start_from(read_input(spark, args.sales, schemas.SALES_SCHEMA))
    stored_sales.merge(read_input(spark, args.amendments, schemas.AMENDMENTS_SCHEMA))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the mean-based orders for past Mondays."""
    archive = OrderArchive(spark, args.output, _build_settings(args))
    raw_sales = read_input(spark, args.sales, schemas.SALES_SCHEMA)
    archive.backfill(
        raw_sales, _load_recipes(spark, args), args.first, args.last, args.only_missing
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from the point-of-sale feed."""
    if args.job in _SALES_FEED_JOBS:
        job = _SALES_FEED_JOBS[args.job](spark, args.output)
    elif args.recipes:
        job = _RECIPE_FEED_JOBS[args.job](
            spark, args.output, _load_recipes(spark, args), _build_settings(args)
        )
    else:
        raise SystemExit(f"The {args.job} job needs --recipes")
    job.start(read_sales_stream(spark, args.feed), args.interval).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query and show its result, or write it to --output with any other tables under jobs/."""
    if not args.output:
        QUERIES[args.name](spark, args.data).show()
        return
    with settings_unless_set(spark, {OUTPUT_DIR_KEY: f"{args.output}/jobs"}):
        write_table(QUERIES[args.name](spark, args.data), f"{args.output}/{args.name}")


def _load_daily_series(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return materialize(
        build_daily_series(
            clean_sales(read_input(spark, args.sales, schemas.SALES_SHEET_SCHEMA))
        )
    )


def _load_recipes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return clean_recipes(read_input(spark, args.recipes, schemas.RECIPE_SHEET_SCHEMA))


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        **{
            field.name: getattr(args, field.name)
            for field in fields(Settings)
            if field.name in args
        }
    )


def _add_settings_arguments(parser: argparse.ArgumentParser, *field_names: str) -> None:
    for field in fields(Settings):
        if field.name in field_names or not field_names:
            type_kwargs = (
                {"action": "store_true"}
                if field.default is False
                else {"type": type(field.default)}
            )
            flag = "--" + field.name.replace("_", "-")
            parser.add_argument(
                flag, default=field.default, help="default: %(default)s", **type_kwargs
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="larder", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_HELP[option]
            )
        return subparser

    purchase_parser = add_command(
        "purchase-run", _purchase_run, "sales", "recipes", "output"
    )
    purchase_parser.add_argument(
        "--no-reports",
        dest="reports",
        action="store_false",
        help="skip analysis and sheets",
    )
    _add_settings_arguments(purchase_parser)

    publish_parser = add_command("publish", _publish, "sales", "recipes")
    publish_parser.add_argument(
        "--output",
        help=f"{_PATH_HELP['output']}; default: weekly_run in Spark's warehouse folder",
    )
    _add_settings_arguments(publish_parser)
    source_options = ("sales", "recipes", "amendments", "sales-sheets", "recipe-sheets")
    _add_settings_arguments(
        add_command("all-sources-run", _all_sources_run, *source_options, "output")
    )
    _add_settings_arguments(
        add_command("release", _release, "sales", "recipes", "output")
    )

    add_command("explore", _explore, "sales", "output")
    add_command("load-sheets", _load_sheets, "sheets", "output").add_argument(
        "kind", choices=_SHEET_LAYOUTS
    )
    add_command("amend", _amend, "sales", "amendments", "output")

    train_parser = add_command("train", _train, "sales", "models")
    _add_settings_arguments(
        train_parser, "min_history", "changepoint_prior", "yearly_min_span", "fill_gaps"
    )
    add_command("forecast", _forecast, "models", "output").add_argument(
        "--days", type=int, default=28
    )

    backfill_parser = add_command("backfill", _backfill, "sales", "recipes", "output")
    backfill_parser.add_argument(
        "--first", type=date.fromisoformat, default=date.min, help="first run date"
    )
    backfill_parser.add_argument(
        "--last", type=date.fromisoformat, default=date.max, help="last run date"
    )
    backfill_parser.add_argument(
        "--only-missing", action="store_true", help="skip the dates that are finished"
    )
    _add_settings_arguments(backfill_parser, "safety_buffer")

    follow_parser = add_command("follow", _follow, "feed", "output")
    follow_parser.add_argument("job", choices=[*_SALES_FEED_JOBS, *_RECIPE_FEED_JOBS])
    follow_parser.add_argument("--recipes", help=_PATH_HELP["recipes"])
    follow_parser.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )
    _add_settings_arguments(follow_parser, "horizon_days", "safety_buffer")

    query_parser = add_command("query", _query, "data")
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument("--output", help=_PATH_HELP["output"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except schemas.MissingColumnsError as error:
        raise SystemExit(str(error)) from error
