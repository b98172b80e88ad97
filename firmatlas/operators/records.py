"""Parse delimited records into columns."""

import re
import unicodedata
from collections.abc import Collection

from pyspark.sql import DataFrame

from firmatlas.functions.arithmetic import ratio
from firmatlas.functions.cleaning import code
from firmatlas.functions.delimited import split_padded_fields, mark_field_boundaries
from firmatlas.functions.expressions import aliased, map_lookup, is_in
from firmatlas.functions.file_names import is_archive_of
from firmatlas.sources.deliveries import REGISTRY_SEPARATOR
from firmatlas.sources.schemas import ENTITY_FIELDS, MONTH_COLUMN

# Maximum fraction of malformed records allowed when publishing an entity's month.
REJECT_LIMIT = 0.0001

# Best-effort root of an unparsed record. Incorrect if the first field contains a quote or a separator.
LIKELY_ROOT = code(
    f"""replace(substring_index(record, '{REGISTRY_SEPARATOR}', 1), '"')""", 8
)


def parse_records(
    records: DataFrame, entities: Collection[str] = tuple(ENTITY_FIELDS)
) -> DataFrame:
    """Parse the entities' records in one pass into string columns, lineage columns and a ``well_formed`` flag.

    Each row has the columns of all the entities, with nulls where a column does not apply. Values are not trimmed
    or cast. A malformed record has nulls in all entity columns and keeps its raw text in ``record``.
    """
    # A column shared by several entities has the same position in each.
    positions = {
        name: position
        for entity in entities
        for position, name in enumerate(ENTITY_FIELDS[entity], 1)
    }
    expected_width = map_lookup(
        "entity", {entity: len(ENTITY_FIELDS[entity]) + 2 for entity in entities}
    )
    well_formed = "array_size(fields) = width"

    def build_field_expr(name: str) -> str:
        entity_has_field = is_in(
            "entity", [entity for entity in entities if name in ENTITY_FIELDS[entity]]
        )
        value = f"get(if({well_formed} AND {entity_has_field}, fields, NULL), {positions[name]})"
        return f"CASE WHEN {value} <> '' THEN {value} END"

    fields = split_padded_fields("record", "marked", REGISTRY_SEPARATOR)
    return (
        records.selectExpr(
            "*", f"{mark_field_boundaries('record', REGISTRY_SEPARATOR)} AS marked"
        )
        .selectExpr(
            "*", *aliased(fields=fields, width=f"if(piece = 0, {expected_width}, NULL)")
        )
        .selectExpr(
            "record_id",
            *aliased(**{name: build_field_expr(name) for name in positions}),
            *aliased(
                arquivo_origem="archive",
                **{MONTH_COLUMN: "month"},
                data_referencia="extract_date",
            ),
            *aliased(
                ingerido_em="loaded_at",
                record_bytes="length(record)",
                record=f"if({well_formed}, NULL, record)",
            ),
            *aliased(
                piece="piece", entity="entity", well_formed=f"({well_formed}) IS TRUE"
            ),
        )
    )


def parse_entity(records: DataFrame, entity: str) -> DataFrame:
    """Return the well-formed records of one entity, with their ID, archive, month and extract date."""
    parsed = parse_records(
        records.where(is_archive_of("archive", entity)), [entity]
    ).where("well_formed")
    return parsed.selectExpr(
        "record_id",
        *ENTITY_FIELDS[entity],
        "arquivo_origem",
        MONTH_COLUMN,
        "data_referencia",
    )


def reject_rate() -> str:
    """Return an expression for the malformed-record rate per entity and month, computed from per-archive counts."""
    window = "OVER (PARTITION BY month, entity)"
    return ratio(
        f"sum(rows_rejected) {window}", f"sum(rows_good + rows_rejected) {window}"
    )


def plain_column_name(header: str) -> str:
    """Normalise a header to an ASCII snake_case name, or an empty string if no letters or digits remain."""
    ascii_header = (
        unicodedata.normalize("NFKD", header).encode("ascii", "ignore").decode().lower()
    )
    return "_".join(re.findall("[a-z0-9]+", ascii_header))
