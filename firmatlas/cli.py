"""The command line: one command per job, for ``python -m firmatlas`` and ``spark-submit``."""

import argparse
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from firmatlas.case import PAINT_SHOP, Case
from firmatlas.errors import CheckFailed, WarehouseUnfinished
from firmatlas.functions.expressions import is_in
from firmatlas.jobs import findings, series
from firmatlas.jobs.build import build_warehouse
from firmatlas.jobs.case_study import resolve_case, write_case_study
from firmatlas.jobs.catalog import publish_to_catalog
from firmatlas.jobs.load_archives import LoadOptions, load_archives
from firmatlas.jobs.load_records import load_records
from firmatlas.jobs.load_side_files import load_side_sources
from firmatlas.jobs.loaded_tables import get_build_sources, with_loaded_tables
from firmatlas.jobs.quality import (
    QualityRun,
    audit_market_area,
    audit_stored_tables,
    record_run,
    read_grades,
    run_checks,
    count_stored_summary_orphans,
    compute_table_freshness,
)
from firmatlas.jobs.rule_audit import audit_rules
from firmatlas.jobs.site_history import merge_arrived_months
from firmatlas.jobs.update import (
    UpdateOptions,
    refresh_statistics,
    update_from_deliveries,
)
from firmatlas.metric_batches import evaluate_requests, read_requests
from firmatlas.metric_requests import METRIC_NAMES, request_metrics
from firmatlas.operators.metrics import GRAINS, Slice
from firmatlas.plans.catalogue import discover_queries
from firmatlas.registry import (
    EVERY_MONTH,
    LATEST_MONTH,
    SUMMARY_TABLE,
    Directories,
    Registry,
    load_built_registry,
)
from firmatlas.session import start_session
from firmatlas.sources.deliveries import read_landed_deliveries, read_stored_records
from firmatlas.sources.schemas import SITES
from firmatlas.sources.storage import materialize
from firmatlas.sources.tables import SourceTables
from firmatlas.sources.warehouse import Warehouse
from firmatlas.streaming import intake, sites


class Commands:
    """Each public method is a command; its docstring is the command's help."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    def ingest(self) -> None:
        """Load a landing folder's zipped extracts and side sources into raw tables."""
        deliveries = read_landed_deliveries(self.spark, self.options.landing)
        months = self.options.months
        force = self.options.force
        allow_incomplete = self.options.allow_incomplete
        if months:
            deliveries = deliveries.where(is_in("month", months))
        options = LoadOptions(buckets=self.options.buckets)
        self._show(
            load_archives(
                self._warehouse,
                deliveries,
                months or LATEST_MONTH,
                force,
                allow_incomplete,
                options,
            )
        )
        for report in load_side_sources(self._warehouse, deliveries):
            self._show(report)

    def update(self) -> None:
        """Load, check, build, audit, report and publish a landing folder's newest complete month, if it is new."""
        options = self.options
        deliveries = read_landed_deliveries(self.spark, self.options.landing)
        settings = UpdateOptions(
            self._default_case,
            options.town,
            options.population_year,
            options.database,
            options.today,
        )
        outcomes = [
            *update_from_deliveries(
                self._warehouse,
                deliveries,
                options.months,
                settings,
                self._given_tables,
            )
        ]
        built = [month for month, status, _ in outcomes if status == "published"]
        print(f"Built {', '.join(built)}." if built else "No month was built.")
        if failures := [
            f"{month} is not published: {reason}"
            for month, _, reason in outcomes
            if reason
        ]:
            raise CheckFailed("; ".join(failures))

    def refresh_statistics(self) -> None:
        """Renew the built month with the statistics that a landing folder received last."""
        deliveries = read_landed_deliveries(self.spark, self.options.landing)
        loaded = refresh_statistics(self._warehouse, deliveries, self._given_tables)
        print(
            f"The warehouse has the new {', '.join(loaded)}."
            if loaded
            else "No statistic loaded."
        )

    def load_records(self) -> None:
        """Load the table of unpacked records into raw tables."""
        records = read_stored_records(self._tables["registros_csv"])
        self._show(load_records(self._warehouse, records, buckets=self.options.buckets))

    def import_history(self) -> None:
        """Start a warehouse from existing registry tables."""
        series.import_history(self._warehouse, self._given_tables, self.options.buckets)

    def build(self) -> None:
        """Build, check and publish the star schema, flat tables and marts of a month."""
        month = self.options.month
        as_of = self.options.as_of
        year = self.options.population_year
        self._show(
            build_warehouse(
                self._warehouse,
                self._tables,
                month,
                as_of,
                self._case,
                year,
                gated=True,
            )
        )

    def refresh(self) -> None:
        """Add a newer month of records to the summary series, if there is one."""
        month = series.refresh(
            self._warehouse,
            read_stored_records(self._tables["registros_csv"]),
            self._tables,
        )
        print(f"Added {month}." if month else "No month was added.")

    def backfill(self) -> None:
        """Summarise months in their order of arrival; late ones only fill the series."""
        self._show(
            series.process_arrivals(
                self._warehouse, self._tables, self.options.months or EVERY_MONTH
            )
        )

    def history(self) -> None:
        """Merge newly arrived months into the history of site versions."""
        merge_arrived_months(self._warehouse, self._tables)

    def quality(self) -> None:
        """Run and record a month's data checks; fail on any error."""
        registry = Registry(self._tables, self.options.month, self.options.as_of)
        run = run_checks(self._warehouse, registry)
        self._show(run.results.orderBy("check_name"))
        self._show(record_run(self._warehouse, registry, run).orderBy("run_id"))
        if run.failed:
            raise CheckFailed(f"some checks of {registry.month} ended in an error")

    def freshness(self) -> None:
        """Tell how old each registry table is on a given day; fail if one was loaded too long ago."""
        ages = compute_table_freshness(self._tables, self.options.today)
        self._show(ages)
        if not ages.where("load_status = 'error'").isEmpty():
            raise CheckFailed("a registry table has not been loaded for too long")

    def audit(self) -> None:
        """Check the stored facts and marts for grain, keys, row conditions and lost rows; fail on any error."""
        self._show(
            audit_market_area(self._warehouse, self._built).orderBy("state", "reason")
        )
        orphans = materialize(
            count_stored_summary_orphans(self._warehouse.read).where("orphans > 0")
        )
        run = QualityRun(materialize(audit_stored_tables(self._warehouse)))
        self._show(orphans.orderBy("month", "key_name"))
        self._show(run.results.orderBy("table_name", "check_name"))
        has_orphans = not orphans.where(is_in("month", self._built.months)).isEmpty()
        if (
            run.failed
            or has_orphans
            or self._warehouse.notes["market_area_verdict"] == "failed"
        ):
            raise CheckFailed("some stored tables failed their checks")

    def findings(self) -> None:
        """Show what the audits of the published months found; with --today, audit the built month again first."""
        if today := self.options.today:
            freshness = findings.audit_freshness(
                self._warehouse, self._built.tables, self._built.month, today
            )
            findings.audit_built_month(self._warehouse, self._built, freshness)
        self._show(
            findings.read_findings(self._warehouse).orderBy("month", "check_name")
        )

    def rules(self) -> None:
        """Audit the built month against the business rules and write the report."""
        self._show(audit_rules(self._built, self.options.output).orderBy("rule"))

    def report(self) -> None:
        """Write the case study of an activity in a town from the built month."""
        grades = read_grades(self._warehouse, self._built.month)
        self._show(
            write_case_study(self._built, self._case, self.options.output, grades)
        )

    def metrics(self) -> None:
        """Compute named metrics from the built warehouse."""
        cut = Slice(self.options.by, self.options.grain, self.options.where)
        self._show(
            request_metrics(
                self._built,
                self.options.names,
                cut,
                self._warehouse.read(SUMMARY_TABLE),
            )
        )

    def requests(self) -> None:
        """Answer the table of analysts' requests from the built warehouse, and write the answers as Parquet."""
        requests = read_requests(self._given_tables["consultas"])
        summary = self._warehouse.read(SUMMARY_TABLE)
        evaluate_requests(self._built, requests, summary).write.parquet(
            self.options.output
        )

    def publish(self) -> None:
        """Publish built tables in the session's catalog."""
        print(
            "Published",
            ", ".join(
                publish_to_catalog(
                    self._warehouse, self.options.database, self.options.only
                )
            ),
        )

    def stream(self) -> None:
        """Run a streaming job until it has caught up, or for ever with --every."""
        tables = self._given_tables
        every = self.options.every
        if self.options.job == "intake":
            query = intake.start_ingestion_stream(
                self._warehouse,
                read_stored_records(tables.stream("registros_csv")),
                every,
            )
        else:
            start = (
                sites.start_monthly_stock
                if self.options.job == "stock"
                else sites.start_latest_state
            )
            query = start(
                self._warehouse, tables.stream(SITES), Directories(tables), every
            )
        query.awaitTermination()

    def unused(self) -> None:
        """List the folders that no table uses any more; while no job runs they are safe to delete."""
        print(*self._warehouse.unused_folders(), sep="\n")

    def query(self) -> None:
        """Run a ready-made query, and show it or write it as Parquet."""
        run = discover_queries()[self.options.name]
        about = (
            {"case": self._case} if "case" in inspect.signature(run).parameters else {}
        )
        result = run(self.spark, self.options.tables, **about)
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            self._show(result)

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @cached_property
    def _given_tables(self) -> SourceTables:
        return SourceTables(self.spark, self.options.tables)

    @cached_property
    def _tables(self) -> SourceTables:
        given = self._given_tables
        return (
            with_loaded_tables(given, self._warehouse)
            if "warehouse" in self.options
            else given
        )

    @cached_property
    def _built(self) -> Registry:
        return load_built_registry(
            self._warehouse, get_build_sources(self._given_tables, self._warehouse)
        )

    @cached_property
    def _default_case(self) -> Case:
        options = self.options
        return Case(
            options.activity,
            PAINT_SHOP.town_key,
            PAINT_SHOP.state,
            tuple(options.suppliers),
            options.radius,
        )

    @cached_property
    def _case(self) -> Case:
        options = self.options
        if options.town is None:
            return self._default_case
        towns = Directories(self._tables).towns
        return resolve_case(
            towns, options.activity, *options.town, options.suppliers, options.radius
        )

    def _show(self, frame: DataFrame) -> None:
        frame.show(self.options.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="firmatlas", description="Market analytics on a national company registry."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    groups = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    landing, tables, warehouse, month, months, case, buckets = groups
    landing.add_argument(
        "--landing", required=True, help="folder with one subfolder of files per month"
    )
    tables.add_argument(
        "--tables", help="folder of the source tables that the warehouse has not loaded"
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    month.add_argument(
        "--month", default=LATEST_MONTH, help="YYYY-MM; by default the latest"
    )
    month.add_argument(
        "--as-of",
        type=dt.date.fromisoformat,
        help="YYYY-MM-DD; by default the extract date",
    )
    months.add_argument("--months", nargs="+", metavar="YYYY-MM")
    case.add_argument(
        "--activity", default=PAINT_SHOP.activity, help="seven-digit activity code"
    )
    case.add_argument("--town", nargs=2, metavar=("NAME", "STATE"))
    case.add_argument(
        "--suppliers", nargs="+", default=PAINT_SHOP.supplier_codes, metavar="CODE"
    )
    case.add_argument(
        "--radius", type=float, default=PAINT_SHOP.radius_km, metavar="KM"
    )
    buckets.add_argument(
        "--buckets",
        type=int,
        help="least number of buckets by root; by default by the load's size",
    )

    def command(
        run: Callable[[Commands], None], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(
            name, parents=shared, help=run.__doc__, description=run.__doc__
        )
        added.add_argument(
            "--rows", type=int, default=50, help="rows of a result to print"
        )
        added.set_defaults(run=run)
        return added

    update = command(Commands.update, landing, tables, warehouse, months, case)
    update.add_argument(
        "--database",
        default=UpdateOptions.database,
        help="database to publish the tables in",
    )
    for auditor in (update, command(Commands.findings, tables, warehouse)):
        auditor.add_argument(
            "--today",
            type=dt.date.fromisoformat,
            help="YYYY-MM-DD, the day to grade freshness on",
        )
    for builder in (update, command(Commands.build, tables, warehouse, month, case)):
        builder.add_argument(
            "--population-year", type=int, help="by default the latest"
        )
    command(Commands.refresh_statistics, landing, tables, warehouse)
    ingest = command(Commands.ingest, landing, warehouse, months, buckets)
    ingest.add_argument(
        "--force", action="store_true", help="also reload unchanged entities"
    )
    ingest.add_argument(
        "--allow-incomplete",
        action="store_true",
        help="also load a month that lacks archives",
    )
    for run in (Commands.load_records, Commands.import_history):
        command(run, tables, warehouse, buckets)
    for run in (Commands.refresh, Commands.history):
        command(run, tables, warehouse)
    command(Commands.backfill, tables, warehouse, months)
    command(Commands.quality, tables, warehouse, month)
    for report in (
        command(Commands.rules, tables, warehouse),
        command(Commands.report, tables, warehouse, case),
    ):
        report.add_argument("--output", required=True, help="Markdown file to create")
    metrics = command(Commands.metrics, tables, warehouse)
    metrics.add_argument(
        "names",
        nargs="+",
        choices=METRIC_NAMES,
        metavar="metric",
        help=", ".join(METRIC_NAMES),
    )
    metrics.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    metrics.add_argument("--grain", choices=GRAINS)
    metrics.add_argument(
        "--where", default="true", help="SQL condition on dimensions and metric_time"
    )
    requests = command(Commands.requests, tables, warehouse)
    requests.add_argument(
        "--output", required=True, help="new folder to write the answers to"
    )
    publish = command(Commands.publish, warehouse)
    publish.add_argument("--database", required=True)
    publish.add_argument("--only", nargs="+", metavar="TABLE")
    stream = command(Commands.stream, tables, warehouse)
    stream.add_argument("job", choices=("intake", "stock", "state"))
    stream.add_argument("--every", help="trigger interval, such as '5 minutes'")
    freshness = command(Commands.freshness, tables, warehouse)
    freshness.add_argument(
        "--today",
        type=dt.date.fromisoformat,
        default=dt.date.today(),
        help="YYYY-MM-DD",
    )
    command(Commands.audit, tables, warehouse)
    command(Commands.unused, warehouse)
    query = command(Commands.query, tables, case)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:30}{run.__doc__}" for name, run in sorted(discover_queries().items())
    )
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    query.add_argument("--output", help="new folder to write the result to")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        options.run(Commands(start_session(), options))
    except (CheckFailed, WarehouseUnfinished, FileExistsError, ValueError) as refusal:
        print(f"firmatlas: {refusal}", file=sys.stderr)
        return 1
    return 0
