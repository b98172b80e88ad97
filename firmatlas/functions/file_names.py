"""Parse metadata from the file names of delivered archives and their members."""

from firmatlas.codes import CODE_WIDTHS
from firmatlas.functions.cleaning import parse_yyyymmdd
from firmatlas.functions.expressions import literal, matches, is_in

# A monthly extract has ten shards per large entity and a single archive for each remaining entity.
SHARDED_ENTITIES = ("empresas", "estabelecimentos")
UNSHARDED_ENTITIES = ("simples", *CODE_WIDTHS)
SHARDS = 10

EXPECTED_ARCHIVES = sorted(
    [
        f"{entity.capitalize()}{shard}.zip"
        for entity in SHARDED_ENTITIES
        for shard in range(SHARDS)
    ]
    + [f"{entity.capitalize()}.zip" for entity in UNSHARDED_ENTITIES]
)

EXTRACT_DATE_PATTERN = r"D(?<![^.]D)([0-9]{5})(?![^.])"


def is_archive_of(archive: str, entity: str) -> str:
    """Check whether the archive belongs to the entity. The simple predicates are pushed down to the Parquet scan."""
    stem = entity.capitalize()
    if entity not in SHARDED_ENTITIES:
        return f"({archive} = '{stem}.zip')"
    shard_pattern = rf"^{stem}[0-9]+\.zip\z"
    is_expected = is_in(
        archive, [name for name in EXPECTED_ARCHIVES if name.startswith(stem)]
    )
    return f"(startswith({archive}, '{stem}') AND ({is_expected} OR {matches(archive, shard_pattern)}))"


def parse_archive_entity(archive: str) -> str:
    branches = (
        f"WHEN {is_archive_of(archive, name)} THEN '{name}'"
        for name in (*SHARDED_ENTITIES, *UNSHARDED_ENTITIES)
    )
    return f"CASE {' '.join(branches)} END"


def extract_date(member: str, month: str) -> str:
    """Parse the DyMMDD date stamp in a member's name, using the latest year ending in y up to the year of ``month``."""
    date_stamp = (
        f"int(nullif(regexp_extract({member}, {literal(EXTRACT_DATE_PATTERN)}, 1), ''))"
    )
    # Find the largest yyyyMMdd integer that ends in the date stamp and is not past the end of that year.
    year_end = f"(try_cast(left({month}, 4) AS int) * 10000 + 9999)"
    return parse_yyyymmdd(
        f"lpad(string({year_end} - pmod({year_end} - {date_stamp}, 100000)), 8, '0')"
    )
