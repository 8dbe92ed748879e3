"""Command-line entry point. Run `python -m tallyhouse --help`, or pass this file to `spark-submit`."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import jobs
from tallyhouse.functions.dates import DateRange
from tallyhouse.incremental.refresh import build_refreshable, refresh_warehouse
from tallyhouse.plans.build import build_warehouse, table_counts
from tallyhouse.plans.schema import DEFAULT_CALENDAR, FACTS
from tallyhouse.reports.browsing import named_members
from tallyhouse.reports.listings import listing
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.staging import stage_sources, staged_counts
from tallyhouse.storage.table import StoredTable

_FACTS_BY_NAME = {fact.name: fact for fact in FACTS}


def _stage(spark: SparkSession, options: Namespace) -> DataFrame:
    return staged_counts(stage_sources(Extracts(spark, options.source), options.target))


def _build(spark: SparkSession, options: Namespace) -> DataFrame:
    calendar = DateRange(options.first_day, options.last_day)
    flags = {name: getattr(options, name) for name in ("strict", "resume", "staged")}
    if not options.refreshable:
        return table_counts(
            build_warehouse(spark, options.source, options.target, calendar, **flags)
        )
    if any(flags.values()):
        raise SystemExit(
            "--refreshable goes with none of --strict, --resume and --staged"
        )
    extracts = Extracts(spark, options.source)
    extracts.verify()
    return table_counts(build_refreshable(extracts, options.target, calendar))


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    extracts = Extracts(spark, options.source)
    if not (extract_names := extracts.present()):
        raise SystemExit(f"{options.source} holds no extract")
    extracts.verify(extract_names)
    increment = {name: extracts[name] for name in extract_names}
    return table_counts(
        refresh_warehouse(spark, options.target, increment, options.batch)
    )


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    fact = _FACTS_BY_NAME[options.fact]
    report = listing(StoredTable(spark, options.target, fact).read(), fact)
    if options.members:
        report = named_members(report, fact)
    return report.orderBy(*report.columns)


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    return jobs()[options.job](spark, options.source)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallyhouse", description="A workforce and sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")
    stage = subparsers.add_parser("stage", help="store the extracts as flat tables")
    build = subparsers.add_parser(
        "build", help="load, check and store the whole warehouse"
    )
    refresh = subparsers.add_parser(
        "refresh", help="add a folder of new rows to a refreshable warehouse"
    )
    report = subparsers.add_parser(
        "report", help="list a fact of a warehouse that is built"
    )
    run = subparsers.add_parser("run", help="run one job on the extracts")

    report.add_argument("fact", choices=_FACTS_BY_NAME)
    run.add_argument("job", choices=jobs(), metavar="job")
    for command in (stage, build, refresh, run):
        command.add_argument("source", help="the folder of the extracts")
    for command in (stage, build, refresh, report):
        command.add_argument("target", help="the folder of the tables")
    for command, handler in {
        stage: _stage,
        build: _build,
        refresh: _refresh,
        report: _report,
        run: _run,
    }.items():
        command.add_argument(
            "--output",
            help="a new folder for the whole result, as Parquet; only its start is shown",
        )
        command.set_defaults(action=handler)
    build.add_argument(
        "--first-day",
        type=date.fromisoformat,
        default=DEFAULT_CALENDAR.first,
        help="of the calendar",
    )
    build.add_argument(
        "--last-day",
        type=date.fromisoformat,
        default=DEFAULT_CALENDAR.last,
        help="of the calendar",
    )
    build.add_argument(
        "--strict", action="store_true", help="refuse a whole load for one bad row"
    )
    build.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that the last build finished",
    )
    build.add_argument(
        "--staged",
        action="store_true",
        help="the source is the target of the command stage",
    )
    build.add_argument(
        "--refreshable",
        action="store_true",
        help="keep the source rows, for the command refresh",
    )
    refresh.add_argument(
        "--batch",
        type=int,
        required=True,
        help="the number of this delivery, counting from 2",
    )
    report.add_argument(
        "--members",
        action="store_true",
        help="give each member's caption and unique name",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    spark = SparkSession.builder.appName("tallyhouse").getOrCreate()
    result = options.action(spark, options)
    if options.output:
        result.write.parquet(options.output)
        result = spark.read.parquet(options.output)
    result.show(truncate=60)


if __name__ == "__main__":
    main()
