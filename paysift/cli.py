"""The command line: one command for each job that a scheduler runs."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from paysift.model.forest import ForestSettings
from paysift.operators.dashboard import filter_queue, summary_metrics
from paysift.operators.records import parse_bronze_records
from paysift.operators.risk import AUTO, CONTAMINATION, Contamination
from paysift.plans.end_to_end import rebuild_layers, run_detection
from paysift.plans.layers import refresh_quarantine, withdraw_deliveries
from paysift.plans.modelling import train_and_publish
from paysift.queries import catalog
from paysift.schema import QUEUE_RANK
from paysift.session import build_session
from paysift.sources.landing import stream_lines
from paysift.sources.warehouse import Warehouse
from paysift.streaming.retraining import RetrainingScorer


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new files, refresh the layers, fit, score and publish the analyst queue."""
    run_detection(
        spark,
        args.landing,
        args.namespace,
        args.location,
        _create_forest_settings(args),
        args.contamination,
    ).show()


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild bronze, silver and features from all files in the landing folder."""
    rebuild_layers(spark, args.landing, args.namespace, args.location)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit on the stored features, publish the queue and show the run's report."""
    warehouse = _create_warehouse(spark, args)
    train_and_publish(warehouse, _create_forest_settings(args), args.contamination)
    warehouse.model_report.read().orderBy("section", "subject").show(100, truncate=40)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score files as they land, and refit the model in the background as history grows."""
    records = parse_bronze_records(stream_lines(spark, args.landing))
    with RetrainingScorer(
        _create_warehouse(spark, args),
        _create_forest_settings(args),
        args.contamination,
    ) as scorer:
        scorer.start(records, args.every).awaitTermination()


def withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove the records ingested on one day, and repair silver and features."""
    withdraw_deliveries(_create_warehouse(spark, args), args.day)


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that no table needs any more, one per line, for a retention job."""
    for table in _create_warehouse(spark, args).tables():
        for folder in table.superseded_folders():
            print(folder)


def quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set aside the bronze records that cleaning rejects, and count them by reason."""
    warehouse = _create_warehouse(spark, args)
    refresh_quarantine(warehouse, warehouse.bronze.read()).groupBy(
        "reject_reason"
    ).count().show()


def queue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the headline figures and the top of the published queue, under optional filters."""
    published = _create_warehouse(spark, args).queue.read()
    alerts = filter_queue(
        published, args.country, args.type, args.new_country, args.customer
    )
    summary_metrics(alerts).show()
    alerts.orderBy(QUEUE_RANK).show()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet extracts."""
    result = catalog()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.namespace, args.location)


def _create_forest_settings(args: argparse.Namespace) -> ForestSettings:
    return ForestSettings(args.trees, args.max_samples, args.seed)


def _contamination(text: str) -> Contamination:
    if text == AUTO:
        return AUTO
    if not 0 <= float(text) <= 1:
        raise argparse.ArgumentTypeError(f"give a share between 0 and 1, or {AUTO}")
    return float(text)


def _build_parser() -> argparse.ArgumentParser:
    tables, landing, model = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    tables.add_argument(
        "--namespace", required=True, help="catalog namespace of the tables"
    )
    tables.add_argument(
        "--location", help="absolute path or URI at which to create the namespace"
    )
    landing.add_argument(
        "--landing", required=True, help="folder in which JSON files arrive"
    )
    model.add_argument("--trees", type=int, default=ForestSettings.n_trees)
    model.add_argument("--max-samples", type=int, default=ForestSettings.max_samples)
    model.add_argument("--seed", type=int, default=ForestSettings.seed)
    model.add_argument(
        "--contamination",
        type=_contamination,
        default=CONTAMINATION,
        help="a share, or 'auto'",
    )

    parser = argparse.ArgumentParser(
        prog="paysift", description="Find unusual payments."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(job, *options: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command = commands.add_parser(job.__name__, parents=options, help=job.__doc__)
        command.set_defaults(job=job)
        return command

    add(run, tables, landing, model)
    add(refresh, tables, landing)
    add(train, tables, model)
    add(quarantine, tables)
    add(superseded, tables)

    withdrawing = add(withdraw, tables)
    withdrawing.add_argument(
        "--day", required=True, type=date.fromisoformat, help="in UTC"
    )

    watching = add(watch, tables, landing, model)
    watching.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when caught up"
    )

    filters = add(queue, tables)
    for name in ("--country", "--type", "--customer"):
        filters.add_argument(name, nargs="+", default=[])
    filters.add_argument("--new-country", type=int, choices=(0, 1))

    querying = add(query)
    querying.add_argument(
        "name", choices=sorted(catalog()), metavar="name", help="%(choices)s"
    )
    querying.add_argument("--data", required=True, help="folder of Parquet extracts")
    querying.add_argument(
        "--output", help="new folder for the result; without it, show the top"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("paysift").setLevel(logging.INFO)
    args.job(build_session(), args)
