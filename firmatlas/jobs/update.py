"""The end-to-end monthly pipeline, from landed files to published marts. Safe for a scheduler to run repeatedly."""

import datetime as dt
import logging
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from firmatlas.case import PAINT_SHOP, Case
from firmatlas.errors import CheckFailed
from firmatlas.functions.expressions import literal
from firmatlas.jobs import findings
from firmatlas.jobs.build import STATISTIC_TABLES, build_warehouse, rebuild_statistics
from firmatlas.jobs.case_study import resolve_case, write_case_study
from firmatlas.jobs.catalog import publish_to_catalog
from firmatlas.jobs.load_archives import list_complete_months, load_archives
from firmatlas.jobs.load_side_files import load_side_tables
from firmatlas.jobs.loaded_tables import resolve_table_versions, with_loaded_tables
from firmatlas.jobs.quality import audit_stored_tables, record_run, run_checks
from firmatlas.jobs.series import expire_raw_months
from firmatlas.jobs.side_tables import get_latest_version
from firmatlas.operators.side_sources import (
    GZIP_TABLES,
    AUXILIARY_TABLES,
    STATISTICS_TABLES,
)
from firmatlas.registry import Directories, Registry, load_built_registry
from firmatlas.session import run_concurrently
from firmatlas.sources.storage import materialize
from firmatlas.sources.tables import SourceTables
from firmatlas.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TABLE_AUDIT = "table_audit"


@dataclass(frozen=True)
class UpdateOptions:
    """Pipeline options. ``town``, a (name, state) pair, overrides the case's town once the directory is loaded.

    Freshness is evaluated as of ``today``, which defaults to the date of the latest delivery. The system clock is
    never used for this, so reruns give the same result.
    """

    case: Case = PAINT_SHOP
    town: tuple[str, str] | None = None
    population_year: int | None = None
    database: str = "firmatlas"
    today: dt.date | None = None


class UpdateResult(NamedTuple):
    """One month's result. ``status`` is 'published', 'nothing_new', 'incomplete', 'refused' or 'failed_check'."""

    month: str
    status: str
    reason: str = ""


def update_from_deliveries(
    warehouse: Warehouse,
    deliveries: DataFrame,
    months: Collection[str] | None = None,
    options: UpdateOptions = UpdateOptions(),
    tables: SourceTables | None = None,
) -> Iterator[UpdateResult]:
    """Load ``months`` (default: the latest complete month), then validate, build, audit, report and publish each.

    Only months after the last processed one are written, and a failed month leaves the last good tables in place.
    A month is marked as processed only at the end, so an interrupted run is repeated, skipping completed loads.
    ``tables`` can supply the directories and statistics that are not delivered. Months are processed lazily as
    results are consumed, so the caller can inspect the warehouse between months.
    """
    complete_months = list_complete_months(deliveries)
    processed_month, built_month = (
        warehouse.notes.get(key, "") for key in ("processed_month", "built_month")
    )
    months, tables = (
        complete_months[-1:] if months is None else sorted(set(months))
    ), tables or SourceTables(warehouse.spark)
    new_months = [
        month for month in months if month > processed_month and month >= built_month
    ]
    pending_months = [month for month in new_months if month in complete_months]
    missing_inputs = (
        _load_deliveries(warehouse, deliveries, pending_months, tables)
        if pending_months
        else {}
    )
    if pending_months and options.today is None:
        options = replace(
            options, today=deliveries.selectExpr("date(max(received_at))").first()[0]
        )
    for month in months:
        if month not in new_months:
            yield UpdateResult(month, "nothing_new")
        elif month not in complete_months:
            yield UpdateResult(month, "incomplete", "archives are missing")
        elif missing_inputs[month]:
            yield UpdateResult(
                month,
                "refused",
                f"it cannot be built without {', '.join(missing_inputs[month])}",
            )
        else:
            yield _process_month(warehouse, month, tables, options)


def refresh_statistics(
    warehouse: Warehouse, deliveries: DataFrame, tables: SourceTables | None = None
) -> list[str]:
    """Refresh the built month with the latest delivered month's statistics and return the loaded table names.

    A table that is missing or fails to load keeps its previous data. The rebuild is skipped if nothing loaded or
    the warehouse was already rebuilt from the same files. Unparseable values are recorded as the month's findings.
    """
    tables = tables or SourceTables(warehouse.spark)
    # An interrupted refresh can be retried, but an interrupted build must be completed by another build.
    built = load_built_registry(
        warehouse,
        tables,
        allow_unfinished=warehouse.notes.get("renewing_statistics", False),
    )
    [latest_month] = deliveries.selectExpr("max(month)").first()
    entries = load_side_tables(
        warehouse,
        deliveries.where(f"month = {literal(latest_month)}"),
        STATISTICS_TABLES,
    )
    loaded_checksums = {
        entry.table_name: entry.sha256
        for entry in entries
        if entry.status == "published"
    }
    if loaded_checksums and warehouse.notes.get("renewed_statistics") != [
        built.month,
        loaded_checksums,
    ]:
        warehouse.publish(renewing_statistics=True)
        table_versions = warehouse.notes.get("built_editions", {}) | dict.fromkeys(
            loaded_checksums, latest_month
        )
        refreshed_tables = with_loaded_tables(tables, warehouse, table_versions)
        rebuild_statistics(warehouse, refreshed_tables)
        parse_findings = findings.audit_statistics(
            warehouse, load_built_registry(warehouse, refreshed_tables)
        )
        findings.record(warehouse, built.month, [parse_findings])
        if database := warehouse.notes.get("catalog_database"):
            publish_to_catalog(warehouse, database, STATISTIC_TABLES)
        warehouse.publish(
            renewing_statistics=False,
            renewed_statistics=[built.month, loaded_checksums],
        )
    return sorted(loaded_checksums)


def _load_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, months: list[str], tables: SourceTables
) -> dict[str, list[str]]:
    """Load the archives for ``months`` and auxiliary files up to the last month. Return missing inputs by month."""
    manifest_df = load_archives(warehouse, deliveries, months)
    rejected = manifest_df.where("NOT published").select("month", "entity").collect()
    auxiliary_files_df = deliveries.where(f"month <= {literal(months[-1])}")
    entries = load_side_tables(warehouse, auxiliary_files_df, AUXILIARY_TABLES)
    rejected += [
        entry[:2]
        for entry in entries
        if entry.status != "published" and entry.table_name in GZIP_TABLES
    ]
    # In a directory of source tables, metro regions are a column of the towns table.
    required_tables = [
        name
        for name in GZIP_TABLES
        if name.replace("regioes_metropolitanas", "municipio") not in tables
    ]

    def find_missing_inputs(month: str) -> list[str]:
        never_loaded = {
            name
            for name in required_tables
            if not get_latest_version(warehouse, name, month)
        }
        return sorted(
            never_loaded.union(
                name for rejected_month, name in rejected if rejected_month == month
            )
        )

    return {month: find_missing_inputs(month) for month in months}


def _process_month(
    warehouse: Warehouse, month: str, tables: SourceTables, options: UpdateOptions
) -> UpdateResult:
    tables = with_loaded_tables(
        tables, warehouse, resolve_table_versions(warehouse, month)
    )
    case = options.case
    # Materialize the towns lookup table once, since nearly every step uses it.
    tables = tables.replacing(municipio=materialize(tables["municipio"]))
    if options.town:
        towns_df = Directories(tables).towns
        case = resolve_case(
            towns_df, case.activity, *options.town, case.supplier_codes, case.radius_km
        )
    freshness = findings.audit_freshness(warehouse, tables, month, options.today)
    was_unfinished = warehouse.notes.get("unfinished", False)
    try:
        build_warehouse(
            warehouse,
            tables,
            month,
            case=case,
            population_year=options.population_year,
            gated=True,
        )
    except CheckFailed as error:
        # Nothing was published for this month, so the last successful month is as usable as before.
        if warehouse.notes.get("unfinished", False) != was_unfinished:
            warehouse.publish(unfinished=was_unfinished)
        return UpdateResult(month, "failed_check", str(error))
    audit_df = audit_stored_tables(warehouse).selectExpr(
        "*", f"{literal(month)} AS month"
    )
    built = load_built_registry(warehouse, tables)
    run_concurrently(
        warehouse.spark,
        [
            partial(_write_reports, warehouse, built, case),
            partial(findings.audit_built_month, warehouse, built, freshness),
            partial(warehouse.write, TABLE_AUDIT, audit_df, "month"),
            partial(publish_to_catalog, warehouse, options.database),
        ],
    )
    warehouse.publish(processed_month=month, catalog_database=options.database)
    expire_raw_months(warehouse, up_to=month)
    return UpdateResult(month, "published")


def _write_reports(warehouse: Warehouse, built: Registry, case: Case) -> None:
    """Run and record the month's data quality checks, and write the case study with their results."""
    source = Registry(built.tables, built.month)
    check_run = run_checks(warehouse, source)
    report_path = str(
        warehouse.root / "reports" / f"case-{source.month}-{warehouse.version}.md"
    )
    write_study = partial(write_case_study, built, case, report_path, check_run.results)
    run_concurrently(
        warehouse.spark,
        [write_study, partial(record_run, warehouse, source, check_run)],
    )
    log.info("the case study of %s is at %s", source.month, report_path)
