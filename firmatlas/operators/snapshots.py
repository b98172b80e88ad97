"""Inspect file deliveries to determine which months are ready to load and which entities need reloading."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from firmatlas.functions.expressions import array_of, columns, named, is_in
from firmatlas.functions.file_names import (
    EXPECTED_ARCHIVES,
    parse_archive_entity,
    extract_date,
)
from firmatlas.operators.frames import union_by_name
from firmatlas.sources.deliveries import verify_archives, with_sha256

ARRIVAL_ORDER = "struct(received_at, file_id)"
# Identifies an entity's monthly snapshot, which is loaded, rejected or skipped as a unit.
LOAD_KEY = "concat(month, '_', entity)"


def build_load_key(month: str, entity: str) -> str:
    return f"{month}_{entity}"


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each file, selected once from metadata to avoid sorting file contents."""
    latest_ids = deliveries.groupBy("month", "name").agg(
        *named(file_id=f"max_by(file_id, {ARRIVAL_ORDER})")
    )
    return deliveries.where(
        is_in("file_id", sorted(row.file_id for row in latest_ids.collect()))
    )


def check_month_completeness(deliveries: DataFrame) -> DataFrame:
    """Report missing archives and unrecognised zips per month, and flag the latest complete month for loading."""
    is_unknown_zip = (
        f"endswith(name, '.zip') AND {parse_archive_entity('name')} IS NULL"
    )
    months = (
        deliveries.groupBy("month")
        .agg(
            *named(
                found=f"collect_set(name) FILTER (WHERE {is_in('name', EXPECTED_ARCHIVES)})",
                ignored=f"sort_array(collect_set(name) FILTER (WHERE {is_unknown_zip}))",
            )
        )
        .selectExpr(
            "month",
            "size(found) AS present",
            f"array_except({array_of(EXPECTED_ARCHIVES)}, found) AS missing",
            "ignored",
            f"size(found) = {len(EXPECTED_ARCHIVES)} AS is_complete",
        )
    )
    latest_complete_month = (
        months.where("is_complete").selectExpr("max(month)").scalar()
    )
    return months.withColumn(
        "is_selected", months["month"].eqNullSafe(latest_complete_month)
    )


def validate_archives(deliveries: DataFrame) -> DataFrame:
    """Return a validation result for each delivered zip. Invalid archives are reported without failing the job."""
    return verify_archives(deliveries.where("endswith(name, '.zip')")).selectExpr(
        "file_id",
        "month",
        "name AS archive",
        f"{parse_archive_entity('name')} AS entity",
        "verdict",
        "member",
        "member_bytes",
        f"{extract_date('member', 'month')} AS extract_date",
    )


def summarise_archive_versions(deliveries: DataFrame) -> DataFrame:
    """Return each entity archive's delivery count and the size and checksum of its first and latest versions."""
    archives = deliveries.withColumns(
        columns(entity=parse_archive_entity("name"))
    ).where("entity IS NOT NULL")
    version = "struct(file_id, bytes, sha256)"
    return (
        with_sha256(archives)
        .groupBy("month", "entity", *named(archive="name"))
        .agg(
            *named(
                deliveries="count(*)",
                first=f"min_by({version}, {ARRIVAL_ORDER})",
                latest=f"max_by({version}, {ARRIVAL_ORDER})",
            )
        )
    )


def detect_entity_changes(
    current_archives: DataFrame,
    manifest: DataFrame,
    loaded_keys: Collection[str] | None = None,
    force: bool = False,
) -> DataFrame:
    """List the archives that differ from the manifest and set a ``reload`` flag for each month and entity.

    Both DataFrames need ``month``, ``entity``, ``archive``, ``bytes`` and ``sha256``; ``current_archives`` also
    needs the ``deliveries`` count. An archive on only one side counts as changed, so a missing manifest reloads
    everything, as does ``force``. If ``loaded_keys`` is given, snapshots missing from it are also reloaded.
    """
    signature = "struct(bytes, sha256)"
    is_missing = (
        "false" if loaded_keys is None else f"NOT {is_in(LOAD_KEY, loaded_keys)}"
    )
    keys = ("month", "entity", "archive")
    return (
        union_by_name(
            [
                current_archives.selectExpr(*keys, "deliveries", f"{signature} AS now"),
                manifest.selectExpr(*keys, f"{signature} AS was"),
            ]
        )
        .groupBy(*keys)
        .agg(*named(deliveries="max(deliveries)", now="max(now)", was="max(was)"))
        .groupBy("month", "entity")
        .agg(
            *named(
                archives="int(count(now))",
                redelivered="int(count_if(deliveries > 1))",
                bytes="sum(now.bytes)",
                changed_archives="sort_array(collect_set(archive) FILTER (WHERE now IS DISTINCT FROM was))",
            )
        )
        .where("archives > 0")
        .withColumns(
            columns(reload=f"{force} OR size(changed_archives) > 0 OR {is_missing}")
        )
    )
