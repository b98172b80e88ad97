"""Checks that keep PII out of stored and shared data. No result exposes a personal ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firmatlas.errors import CheckFailed
from firmatlas.functions.expressions import columns, named
from firmatlas.functions.identifiers import (
    has_person_id_candidate,
    is_contact_column,
    looks_like_id,
    masked,
    extract_person_id_candidates,
    count_valid_person_ids,
)
from firmatlas.operators.frames import constant_rows


def names_with_person_ids(names: DataFrame) -> DataFrame:
    """Return rows whose ``name`` has an 11-digit sequence, masking the name and counting candidate and valid IDs."""
    matches = names.where(has_person_id_candidate("name")).withColumns(
        columns(
            masked_name=masked("name"),
            runs=f"size({extract_person_id_candidates('name')})",
            valid_runs=count_valid_person_ids("name"),
        )
    )
    return assert_no_pii(matches.drop("name"), ["masked_name"])


def assert_no_pii(frame: DataFrame, name_columns: Sequence[str] = ()) -> DataFrame:
    """Return the same rows with PII checks applied.

    A contact column raises immediately. An unmasked personal ID in ``name_columns`` raises lazily,
    when that column is evaluated.
    """
    contact_columns = [name for name in frame.columns if is_contact_column(name)]
    if contact_columns:
        raise CheckFailed(
            f"contact columns must not be stored: {', '.join(contact_columns)}"
        )
    check_exprs = {
        name: f"if({has_person_id_candidate(name)}, raise_error('{name} holds an unmasked personal id'), {name})"
        for name in name_columns
    }
    return frame.withColumns(columns(**check_exprs))


def privacy_scan(frame: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Report whether each column's name indicates contact data and how many of its values look like IDs."""
    column_metadata = constant_rows(
        frame.sparkSession,
        [
            (position, name, is_contact_column(name))
            for position, name in enumerate(column_names)
        ],
        position="int",
        column_name="string",
        contact_name="boolean",
    )
    string_casts = ", ".join(f"string(`{name}`)" for name in column_names)
    counts = (
        frame.selectExpr(f"posexplode(array({string_casts})) AS (position, value)")
        .where("value IS NOT NULL")
        .groupBy("position")
        .agg(*named(filled="count(*)", id_like=f"count_if({looks_like_id('value')})"))
    )
    return (
        column_metadata.join(counts, "position", "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (position)", "NOT contact_name AND id_like = 0 AS is_safe"
        )
    )
