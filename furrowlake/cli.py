"""The commands that a scheduler runs. The exit code is 1 if a flow failed, and 2 if the spec or a flag is wrong."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from furrowlake.audits.row_counts import count_rows
from furrowlake.ingest.ingestor import ingest_spec_file
from furrowlake.ingest.spec import SpecError, load_spec
from furrowlake.jobs import find_jobs, summary
from furrowlake.plans.farm import run_farm_job, count_table_rows
from furrowlake.plans.live import update_live_tables
from furrowlake.plans.shop import run_shop_job
from furrowlake.plans.upkeep import compact_events, compact_edit_logs
from furrowlake.session import build_session, cached, create_small_dataframe
from furrowlake.sources.brokers import create_archive_broker
from furrowlake.storage.folders import escape_glob
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.streaming.flows import FlowsFailed

_PREVIEW_ROWS = 20


def _ingest(spark: SparkSession, flags: argparse.Namespace) -> DataFrame:
    return ingest_spec_file(
        spark,
        flags.config,
        catalog=flags.catalog,
        schema=flags.schema,
        landing=flags.landing,
        meta=flags.meta,
        location=flags.location,
        broker=create_archive_broker(spark, flags.exports) if flags.exports else None,
    )


def _lakehouse(spark: SparkSession, flags: argparse.Namespace) -> Lakehouse:
    return Lakehouse(spark, flags.root, flags.prefix, flags.catalog)


def _run_maintenance(lakehouse: Lakehouse, flags: argparse.Namespace) -> None:
    if flags.compact:
        compact_events(lakehouse)
        compact_edit_logs(lakehouse)


def _run_shop_pipeline(spark: SparkSession, flags: argparse.Namespace) -> DataFrame:
    lakehouse = _lakehouse(spark, flags)
    spec = load_spec(spark, flags.config) if flags.config else None
    row_counts = run_shop_job(lakehouse, flags.landing, spec)
    _run_maintenance(lakehouse, flags)
    return create_small_dataframe(
        spark, row_counts.items(), "table_name string, row_count bigint"
    )


def _run_farm_pipeline(spark: SparkSession, flags: argparse.Namespace) -> DataFrame:
    lakehouse = _lakehouse(spark, flags)
    run_farm_job(lakehouse, flags.exports)
    if flags.live:
        update_live_tables(lakehouse)
    _run_maintenance(lakehouse, flags)
    return count_table_rows(lakehouse)


def _run_audit(spark: SparkSession, flags: argparse.Namespace) -> DataFrame:
    return count_rows(spark, flags.catalog, flags.schemas)


def _run_job(spark: SparkSession, flags: argparse.Namespace) -> DataFrame:
    result_df = flags.function(spark, flags.exports)
    if flags.output:
        result_df.write.parquet(flags.output)
        result_df = spark.read.parquet(escape_glob(flags.output))
    return result_df.limit(_PREVIEW_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    catalog = argparse.ArgumentParser(add_help=False)
    catalog.add_argument(
        "--catalog", default="spark_catalog", help="catalog that holds the tables"
    )
    lakehouse = argparse.ArgumentParser(add_help=False, parents=[catalog])
    lakehouse.add_argument(
        "--root", required=True, help="folder of the tables and their saved progress"
    )
    lakehouse.add_argument(
        "--prefix", required=True, help="what the names of the three schemas start with"
    )
    lakehouse.add_argument(
        "--compact",
        action="store_true",
        help="afterwards, compact the events and fold all edits",
    )

    parser = argparse.ArgumentParser(prog="furrowlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    ingest = subparsers.add_parser(
        "ingest", parents=[catalog], help="run the flows of a spec into bronze tables"
    )
    ingest.add_argument("--config", required=True, help="JSON spec file")
    ingest.add_argument("--schema", required=True, help="schema of the bronze tables")
    ingest.add_argument(
        "--landing",
        required=True,
        help="folder to which the file patterns are relative",
    )
    ingest.add_argument(
        "--meta",
        required=True,
        help="folder for each flow's progress and inferred schema",
    )
    ingest.add_argument(
        "--location", help="store the tables as external ones under this folder"
    )
    ingest.add_argument(
        "--exports",
        help="read topics from the message archive in this folder, not from a broker",
    )
    ingest.set_defaults(action=_ingest)

    shop = subparsers.add_parser(
        "shop",
        parents=[lakehouse],
        help="take landed events and orders through to gold",
    )
    shop.add_argument(
        "--landing", required=True, help="folder in which the files arrive"
    )
    shop.add_argument(
        "--config", help="JSON spec file that fills events_raw and orders_raw"
    )
    shop.set_defaults(action=_run_shop_pipeline)

    farm = subparsers.add_parser(
        "farm", parents=[lakehouse], help="take all six exports through to gold"
    )
    farm.add_argument("--exports", required=True, help="folder of the exports")
    farm.add_argument("--live", action="store_true", help="also update the live tables")
    farm.set_defaults(action=_run_farm_pipeline)

    audit = subparsers.add_parser(
        "audit", parents=[catalog], help="count the rows of silver and gold tables"
    )
    audit.add_argument(
        "--schemas", required=True, help="SQL LIKE pattern for the schemas to search"
    )
    audit.set_defaults(action=_run_audit)

    run = subparsers.add_parser(
        "run", help="run one ready-made job on the exports and show its first rows"
    )
    job_subparsers = run.add_subparsers(metavar="JOB", required=True)
    for name, job_fn in find_jobs().items():
        job = job_subparsers.add_parser(
            name, help=summary(job_fn), description=summary(job_fn)
        )
        job.add_argument("--exports", required=True, help="folder of the exports")
        job.add_argument(
            "--output", help="new folder in which to store the whole result as Parquet"
        )
        job.set_defaults(action=_run_job, function=job_fn)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its report and return the exit code."""
    flags = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("furrowlake").setLevel(logging.INFO)
    try:
        with cached(flags.action(build_session(), flags)) as report_df:
            report_df.show(report_df.count(), truncate=False)
    except SpecError as error:
        print(f"The spec was refused: {error}", file=sys.stderr)
        return 2
    except FlowsFailed as failure:
        for outcome in failure.outcomes:
            print(outcome.flow, outcome.status, outcome.error or "", file=sys.stderr)
        return 1
    return 0
