"""Load monthly ZIP extracts into the raw tables and track them in a manifest."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from firmatlas.functions.expressions import aliased, is_in
from firmatlas.jobs.load_records import ParsedRecords
from firmatlas.operators.frames import constant_rows
from firmatlas.operators.joins import SAMPLE_FRACTION
from firmatlas.operators.records import LIKELY_ROOT, REJECT_LIMIT, reject_rate
from firmatlas.operators.snapshots import (
    LOAD_KEY,
    summarise_archive_versions,
    detect_entity_changes,
    build_load_key,
    check_month_completeness,
)
from firmatlas.registry import EVERY_MONTH, LATEST_MONTH
from firmatlas.session import run_concurrently
from firmatlas.sources.deliveries import REGISTRY_SEPARATOR, UnpackedFiles
from firmatlas.sources.file_tasks import BLOCK_BYTES
from firmatlas.sources.raw_tables import RootLayout, raw_table
from firmatlas.sources.schemas import ENTITY_FIELDS
from firmatlas.sources.storage import Scratch, materialize
from firmatlas.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MANIFEST = "manifest"
MANIFEST_SCHEMA = """
    month string, archive string, entity string, bytes bigint, sha256 string, extract_date date,
    rows_good bigint, rows_rejected bigint, published boolean, load string
"""


@dataclass(frozen=True)
class LoadOptions:
    """Archive load settings. Large loads are bucketed by root, with ``buckets`` as the minimum count if set.

    Neither ``buckets`` nor ``block_bytes``, the split size for parsing archives, affects the loaded data.
    """

    reject_limit: float = REJECT_LIMIT
    buckets: int | None = None
    block_bytes: int = BLOCK_BYTES


def list_complete_months(deliveries: DataFrame) -> list[str]:
    return _list_months_where(deliveries, "is_complete")


def load_archives(
    warehouse: Warehouse,
    deliveries: DataFrame,
    months: str | Sequence[str] = LATEST_MONTH,
    force: bool = False,
    allow_incomplete: bool = False,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load the latest complete month, all complete months or the specified months, and return their manifest rows.

    An already loaded entity is skipped if its archive names, sizes and checksums are unchanged, unless
    ``force`` is set. An entity is published, together with its manifest rows, only if all its
    archives are valid and its reject rate is within the limit; otherwise its existing data is kept.
    With ``allow_incomplete``, a month is treated as complete if it has at least one expected archive.
    """
    selected_months = _select_months(
        _list_months_where(
            deliveries, "present > 0" if allow_incomplete else "is_complete"
        ),
        months,
    )
    deliveries = deliveries.where(is_in("month", selected_months))
    latest_archives = materialize(
        summarise_archive_versions(deliveries).selectExpr(
            "month", "entity", "archive", "deliveries", "latest.*"
        )
    )
    stored_keys = [
        build_load_key(month, name)
        for name in ENTITY_FIELDS
        for month in warehouse.partitions(raw_table(name))
    ]
    published_manifest = warehouse.read(MANIFEST, MANIFEST_SCHEMA).where("published")
    changes = detect_entity_changes(
        latest_archives, published_manifest, stored_keys, force
    )
    pending_loads = changes.where("reload").select("month", "entity", "bytes").collect()

    completed_months = set(warehouse.notes.get("manifest_complete", []))
    if pending_loads:
        warehouse.publish(
            manifest_complete=sorted(
                completed_months - {load.month for load in pending_loads}
            )
        )
        _load_and_publish(
            warehouse, deliveries, latest_archives, pending_loads, options
        )
    if pending_loads or not completed_months.issuperset(selected_months):
        warehouse.publish(
            manifest_complete=sorted(completed_months.union(selected_months))
        )
    warehouse.tidy()
    return (
        warehouse.read(MANIFEST, MANIFEST_SCHEMA)
        .where(is_in("month", selected_months))
        .drop("load")
    )


def _list_months_where(deliveries: DataFrame, condition: str) -> list[str]:
    return sorted(
        row.month
        for row in check_month_completeness(deliveries)
        .where(condition)
        .select("month")
        .collect()
    )


def _select_months(
    complete_months: list[str], months: str | Sequence[str]
) -> list[str]:
    if months in (LATEST_MONTH, EVERY_MONTH):
        return complete_months[-1:] if months == LATEST_MONTH else complete_months
    requested = {months} if isinstance(months, str) else set(months)
    if not requested.issubset(complete_months):
        raise ValueError(
            f"archives are missing for {', '.join(sorted(requested.difference(complete_months)))}"
        )
    return sorted(requested)


def _load_and_publish(
    warehouse: Warehouse,
    deliveries: DataFrame,
    latest_archives: DataFrame,
    loads: list[Row],
    options: LoadOptions,
) -> None:
    archives = latest_archives.where(
        is_in(LOAD_KEY, [build_load_key(load.month, load.entity) for load in loads])
    )
    selected_files = deliveries.where(
        is_in("file_id", [row.file_id for row in archives.select("file_id").collect()])
    )
    max_month_bytes = max(
        sum(load.bytes for load in loads if load.month == other.month)
        for other in loads
    )
    with Scratch(warehouse.spark) as scratch:
        unpacked = UnpackedFiles.of(
            selected_files, REGISTRY_SEPARATOR, scratch, options.block_bytes
        )
        sample = unpacked.first_lines(SAMPLE_FRACTION)
        roots = sample.selectExpr("entity", f"{LIKELY_ROOT} AS root")
        layout = RootLayout.fitting(
            warehouse, roots, options.buckets, sampled_from=max_month_bytes
        )
        parsed = ParsedRecords.write(
            warehouse, unpacked.registry_records(), layout, sample
        )
    for file in unpacked.verdicts:
        if file.verdict != "sound" or file.open_block is not None:
            reason = (
                "a quote stays open to its end"
                if file.verdict == "sound"
                else file.verdict
            )
            log.warning(
                "%s of %s cannot be read in full: %s", file.name, file.month, reason
            )
    status_rows = [
        (file.file_id, file.extract_date, file.verdict == "sound")
        for file in unpacked.verdicts
    ]
    file_statuses = constant_rows(
        warehouse.spark,
        status_rows,
        file_id="bigint",
        extract_date="date",
        is_sound="boolean",
    )
    manifest_rows = _build_manifest_rows(
        archives.join(file_statuses, "file_id"), parsed.counts(), options.reject_limit
    )
    quarantine, manifest = run_concurrently(
        warehouse.spark,
        [parsed.quarantine, lambda: warehouse.draft(MANIFEST, manifest_rows, "load")],
    )
    for load in sorted(
        set(
            warehouse.read(manifest)
            .select("load", "month", "entity", "published")
            .collect()
        )
    ):
        drafts = [quarantine.only([load.load]), manifest.only([load.load])]
        if load.published:
            drafts.append(parsed.rows(load.entity, [load.month]))
        else:
            log.warning(
                "%s of %s is refused and keeps its earlier data",
                load.entity,
                load.month,
            )
        warehouse.publish(*drafts, root_layout=layout)


def _build_manifest_rows(
    archives: DataFrame, counts: DataFrame, reject_limit: float
) -> DataFrame:
    window = "OVER (PARTITION BY month, entity)"
    publish_condition = f"bool_and(is_sound) {window} AND sum(rows_good) {window} > 0 AND {reject_rate()} <= {reject_limit}"
    count_exprs = {
        name: f"CASE WHEN is_sound THEN coalesce({name}, 0) END"
        for name in ("rows_good", "rows_rejected")
    }
    return archives.join(
        counts.drop("extract_date", "bytes"), ["month", "archive", "entity"], "left"
    ).selectExpr(
        "month",
        "archive",
        "entity",
        "bytes",
        "sha256",
        "extract_date",
        *aliased(
            **count_exprs, published=f"({publish_condition}) IS TRUE", load=LOAD_KEY
        ),
    )
