"""Audit each month published by the cycle and store the results in the warehouse alongside the audited tables.

Findings are non-blocking. Each audit writes its failing rows to its own table, partitioned by month, and derives
its status from metrics collected during that write. Results are retained across raw data expiry and later builds.
"""

import datetime as dt
import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from firmatlas.functions.expressions import columns, literal, is_in
from firmatlas.functions.identifiers import masked
from firmatlas.jobs.flat_checks import find_flat_differences, find_flat_losses
from firmatlas.jobs.quality import compute_table_freshness
from firmatlas.operators.counters import Counters
from firmatlas.operators.directories import classify_values
from firmatlas.operators.frames import constant_rows
from firmatlas.operators.privacy import assert_no_pii
from firmatlas.operators.side_sources import MULTI_FILE_TABLES
from firmatlas.operators.source_quality import invalid_site_ids
from firmatlas.registry import Registry
from firmatlas.session import run_concurrently
from firmatlas.sources.storage import Scratch
from firmatlas.sources.tables import SourceTables
from firmatlas.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

FINDINGS = "findings"
FINDING_TYPES = {
    "month": "string",
    "check_name": "string",
    "value": "bigint",
    "status": "string",
    "audit": "string",
}

STALE_TABLES = "found_stale_tables"
UNREADABLE_STATISTICS = "found_unreadable_statistics"
FLAT_DIFFERENCES = "found_flat_differences"
FLAT_LOSSES = "found_flat_losses"
INVALID_SITE_IDS = "found_invalid_site_ids"


class Finding(NamedTuple):
    check_name: str
    value: int | None
    status: str

    @classmethod
    def of_count(
        cls, check_name: str, failure_count: int | None, severity: str
    ) -> "Finding":
        return cls(
            check_name, failure_count or 0, severity if failure_count else "pass"
        )


class AuditResult(NamedTuple):
    """An audit's findings and its staged failing rows, not yet published."""

    findings: Sequence[Finding]
    offenders: Draft


def audit_freshness(
    warehouse: Warehouse, tables: SourceTables, month: str, today: dt.date
) -> AuditResult:
    """Check the month's load and extract age in days as of ``today``, per registry table. Does not require a build."""
    findings = [
        Finding(
            f"{kind}_age_{row.table_name}",
            row[f"{kind}_age_days"],
            row[f"{kind}_status"],
        )
        for row in compute_table_freshness(tables, today, month).collect()
        for kind in ("load", "extract")
    ]
    stale = [finding for finding in findings if finding.status != "pass"]
    if stale:
        log.warning(
            "%s is not fresh on %s: %s",
            month,
            today,
            ", ".join(finding.check_name for finding in stale),
        )
    rows = constant_rows(
        warehouse.spark, stale, check_name="string", days="int", status="string"
    )
    return AuditResult(findings, _stored(warehouse, STALE_TABLES, month, rows)[0])


def audit_statistics(warehouse: Warehouse, built: Registry) -> AuditResult:
    """Report employment and income values that the build could not parse and treated as null."""
    cells = classify_values(built.tables["celulas"]).where(
        is_in("table_name", MULTI_FILE_TABLES)
    )
    unparseable = cells.where("kind = 'unreadable'").drop(
        "heading", "race", "age_band", "kind"
    )
    draft, metrics = _stored(warehouse, UNREADABLE_STATISTICS, built.month, unparseable)
    return AuditResult(
        [Finding.of_count("unreadable_statistics", metrics["rows"], "error")], draft
    )


def audit_flat_parity(warehouse: Warehouse, built: Registry) -> AuditResult:
    """Compare the stored flat table with one recomputed from raw data to detect corrupted or missing rows."""
    flat = warehouse.read("flat_establishments").selectExpr(
        f"{literal(built.month)} AS month", "*"
    )
    with Scratch(warehouse.spark) as scratch:
        differences = find_flat_differences(built, flat, scratch.store)
        draft, metrics = _stored(
            warehouse,
            FLAT_DIFFERENCES,
            built.month,
            differences,
            surplus="sum(surplus)",
        )
    return AuditResult(
        [Finding.of_count("flat_parity", metrics["surplus"], "error")], draft
    )


def audit_flat_losses(warehouse: Warehouse, built: Registry) -> AuditResult:
    count_exprs = {
        f"flat_{finding}": f"count_if(finding = '{finding}')"
        for finding in ("dropped", "trimmed")
    }
    draft, metrics = _stored(
        warehouse, FLAT_LOSSES, built.month, find_flat_losses(built), **count_exprs
    )
    return AuditResult(
        [Finding.of_count(name, metrics[name], "warn") for name in count_exprs], draft
    )


def audit_site_ids(warehouse: Warehouse, built: Registry) -> AuditResult:
    count_exprs = {"sites": "sum(sites)", "errors": "count_if(severity = 'error')"}
    draft, metrics = _stored(
        warehouse,
        INVALID_SITE_IDS,
        built.month,
        invalid_site_ids(built.sites),
        **count_exprs,
    )
    return AuditResult(
        [
            Finding.of_count(
                "invalid_site_ids",
                metrics["sites"],
                "error" if metrics["errors"] else "warn",
            )
        ],
        draft,
    )


def audit_built_month(
    warehouse: Warehouse, built: Registry, freshness: AuditResult
) -> None:
    """Run the post-build audits and publish their results together with the ``freshness`` result."""
    audits = (audit_flat_parity, audit_flat_losses, audit_site_ids, audit_statistics)
    results = run_concurrently(
        warehouse.spark, (partial(audit, warehouse, built) for audit in audits)
    )
    record(warehouse, built.month, [freshness, *results])


def record(warehouse: Warehouse, month: str, results: Sequence[AuditResult]) -> None:
    """Publish the audit results together. Each overwrites only earlier results for the same audit and month."""
    rows = [
        (month, *finding, f"{month}_{result.offenders.name}")
        for result in results
        for finding in result.findings
    ]
    findings_draft = warehouse.draft(
        FINDINGS, constant_rows(warehouse.spark, rows, **FINDING_TYPES), "audit"
    )
    warehouse.publish(
        findings_draft, *(result.offenders.only([month]) for result in results)
    )


def read_findings(warehouse: Warehouse) -> DataFrame:
    """Return the ``value`` and ``status`` of every check for every audited month."""
    return warehouse.read(
        FINDINGS, ", ".join(map(" ".join, FINDING_TYPES.items()))
    ).drop("audit")


def _stored(
    warehouse: Warehouse, name: str, month: str, rows: DataFrame, **counts: str
) -> tuple[Draft, dict]:
    """Stage failing rows with PII masked in all string columns, and return the draft and its write metrics."""
    mask_exprs = {
        column: masked(column) for column, dtype in rows.dtypes if dtype == "string"
    }
    counters = Counters(rows="count(*)", **counts)
    masked_rows = assert_no_pii(rows).withColumns(
        columns(**mask_exprs | {"month": literal(month)})
    )
    return warehouse.draft(name, counters.on(masked_rows), "month"), counters.values
