"""Build the town and activity source tables from the delivered auxiliary tables.

Each function takes ``read(table, *columns)``, which returns the requested string columns of a loaded
auxiliary table. Columns missing from the file are null, and a table that was never loaded is empty.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from firmatlas.functions.cleaning import integer
from firmatlas.functions.expressions import columns, named
from firmatlas.operators.joins import lookup
from firmatlas.sources.schemas import (
    ACTIVITY_COLUMNS,
    ATTRACTION_COLUMNS,
    BORDER_COLUMNS,
    INFLUENCE_COLUMNS,
    TOWN_COLUMNS,
    TOWN_YEAR_COLUMNS,
    TRIP_THEMES,
)

Reader = Callable[..., DataFrame]

# Auxiliary tables grouped by file format. A build requires all gzipped tables; the statistics tables are optional.
GZIP_TABLES = (
    "municipio",
    "regioes_metropolitanas",
    "cnae_2",
    "municipio_ano",
    "vizinhanca_municipio",
)
MULTI_FILE_TABLES = ("cempre", "renda")
SPREADSHEET_TABLES = ("regic_ligacoes",)
STATISTICS_TABLES = (*MULTI_FILE_TABLES, *SPREADSHEET_TABLES)
# No built table depends on this sheet. Metrics and the attraction and influence reports read it as loaded.
URBAN_SURVEY_TABLE = "regic_cidades"
AUXILIARY_TABLES = (*GZIP_TABLES, *STATISTICS_TABLES, URBAN_SURVEY_TABLE)


def town_directory(read: Reader) -> DataFrame:
    """Return each town with an array of its metro regions."""
    join_key = {"town_key": integer("id_municipio")}
    memberships = (
        read("regioes_metropolitanas", "id_municipio", "nome", "tipo")
        .groupBy(*named(**join_key))
        .agg(*named(regions="sort_array(collect_list(struct(nome, tipo)))"))
    )
    towns = lookup(
        read("municipio", *TOWN_COLUMNS).withColumns(columns(**join_key)),
        memberships,
        "town_key",
    )
    return towns.selectExpr(
        *TOWN_COLUMNS, "coalesce(regions, array()) AS regioes_metropolitanas"
    )


def read_statistic_cells(read: Reader, table: str) -> DataFrame:
    """Read a multi-file statistics table into the ``celulas`` schema."""
    return read(table, "d1c", "d2c", "d3c", "d4c", "d4n", "d5c", "d6c", "v").selectExpr(
        f"'{table}' AS tabela", "*"
    )


def urban_survey(read: Reader) -> DataFrame:
    """Read the urban survey. ``id_linha`` increases in sheet order and is the tiebreaker for duplicate towns."""
    column_names = (
        "codmun",
        "arranjo_populacional",
        "regiao_de_influencia",
        *INFLUENCE_COLUMNS,
        *ATTRACTION_COLUMNS,
    )
    return read(URBAN_SURVEY_TABLE, "id_linha", *column_names)


# Readers for source tables backed by an auxiliary table of the same name.
TABLE_READERS: dict[str, Callable[[Reader], DataFrame]] = {
    "municipio": town_directory,
    "cnae_2": lambda read: read("cnae_2", *ACTIVITY_COLUMNS),
    "municipio_ano": lambda read: read("municipio_ano", *TOWN_YEAR_COLUMNS),
    "vizinhanca_municipio": lambda read: read("vizinhanca_municipio", *BORDER_COLUMNS),
    "regic_ligacoes": lambda read: read(
        "regic_ligacoes", "id", "mun_origem", "mun_destino", *TRIP_THEMES
    ),
    URBAN_SURVEY_TABLE: urban_survey,
}
