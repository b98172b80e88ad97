"""Holding a registry's flat table against its raw rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from firmatlas.operators import flat_audit
from firmatlas.operators.table_diff import table_difference
from firmatlas.registry import Registry
from firmatlas.sources.declared import as_declared
from firmatlas.sources.schemas import COMPANIES, SITES
from firmatlas.sources.storage import materialize


def flat_differences(
    registry: Registry,
    flat: DataFrame,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """The sites on which a flat table, with its ``month`` first, and a derivation straight from raw values differ."""
    known = registry.directories
    raw = (registry.raw(name) for name in (SITES, COMPANIES))
    lists = registry.code_list("naturezas"), known.towns, known.activities
    derived = flat_audit.flat_from_raw(*raw, *lists, registry.as_of_by_month)
    for version in (flat, derived):
        as_declared(version.drop("month"), "flat_establishments")
    differences = table_difference(
        flat, derived, ["month", "site_id"], ("flat_only", "audit_only"), store
    )
    return differences.select("month", "side", "site_id", "surplus")


def flat_losses(registry: Registry) -> DataFrame:
    """The sites that the flat table drops, with the reasons, and the names that it trims."""
    lists = (
        registry.code_list("naturezas"),
        registry.directories.towns,
        registry.directories.activities,
    )
    return registry.by_root(
        lambda own: flat_audit.flat_losses(
            own.raw(SITES), own.company_records, *lists, own.attach
        )
    )
