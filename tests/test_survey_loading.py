"""Test loading the urban survey from a spreadsheet exported as CSV."""

import duckdb

from firmatlas import Registry, SourceTables
from firmatlas.jobs.load_side_files import load_side_tables
from firmatlas.jobs.loaded_tables import resolve_table_versions, with_loaded_tables
from firmatlas.operators.side_sources import AUXILIARY_TABLES, URBAN_SURVEY_TABLE
from firmatlas.operators.urban_survey import rank_attraction_by_theme
from firmatlas.registry import Directories
from tests.comparison import assert_matches_sql

SURVEY_SHEET_CSV = f"{URBAN_SURVEY_TABLE}.planilha.csv"


def test_exported_survey_matches_source_table_attraction_ranking(
    spark, data_root, warehouse, land, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    csv_path = tmp_path / SURVEY_SHEET_CSV
    query = f"SELECT * EXCLUDE (id_linha) FROM '{data_dir}/{URBAN_SURVEY_TABLE}.parquet' ORDER BY id_linha"
    duckdb.sql(f"COPY ({query}) TO '{csv_path}' (HEADER)")
    load_side_tables(
        warehouse,
        land("2026-03", {SURVEY_SHEET_CSV: csv_path.read_bytes()}),
        AUXILIARY_TABLES,
    )
    source_tables = SourceTables(spark, data_dir)
    tables = with_loaded_tables(source_tables, warehouse)
    assert (
        tables.editions == {URBAN_SURVEY_TABLE: "2026-03"}
        and URBAN_SURVEY_TABLE in tables.overrides
    )
    assert dict(tables[URBAN_SURVEY_TABLE].dtypes) == dict(
        source_tables[URBAN_SURVEY_TABLE].dtypes
    )
    directories = Registry(tables).directories
    assert_matches_sql(
        rank_attraction_by_theme(directories.survey, directories.trips),
        "town_attraction_themes",
        data_dir,
    )


def test_reads_latest_published_sheet_as_of_month_preserving_row_order(
    spark, warehouse, land
):
    # Synthetic sheets: the first has a header that collides with the row number column; the second has duplicate headers.
    land(
        "2026-03",
        {
            SURVEY_SHEET_CSV: "CODMUN,Região de influência,Id linha\n7,Norte,9\n,,\n7,Leste,8\n".encode()
        },
    )
    land("2026-04", {SURVEY_SHEET_CSV: b"codmun,CodMun\n7,7\n"})
    entries = load_side_tables(
        warehouse, land("2026-05", {SURVEY_SHEET_CSV: b"codmun\n8\n"}), AUXILIARY_TABLES
    )
    assert [entry.status for entry in entries] == [
        "published",
        "bad_header",
        "published",
    ]

    def read_survey_as_of(month: str) -> list[tuple]:
        tables = with_loaded_tables(
            SourceTables(spark), warehouse, resolve_table_versions(warehouse, month)
        )
        return sorted(
            Directories(tables)
            .survey_entries.select("line_id", "town_key", "influence_region")
            .collect()
        )

    assert read_survey_as_of("2026-02") == []
    assert (
        read_survey_as_of("2026-03")
        == read_survey_as_of("2026-04")
        == [(1, 7, "Norte"), (3, 7, "Leste")]
    )
    assert read_survey_as_of("2026-05") == [(1, 8, None)]
