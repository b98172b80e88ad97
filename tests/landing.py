"""Serialize test tables to the source file formats used in the landing zone."""

import csv
import gzip
import io
import json
import zipfile
from pathlib import Path

import pyarrow.parquet as pq

from firmatlas.functions.file_names import EXPECTED_ARCHIVES
from firmatlas.sources.schemas import ENTITY_FIELDS
from tests.support import record

LANDING_FOLDER = "landing área"


def make_zip(*members: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, method)
    return buffer.getvalue()


def get_archive_entity(archive_name: str) -> str:
    return archive_name.removesuffix(".zip").rstrip("0123456789").lower()


def make_month_archives(month: str, tables: dict[str, list[dict]]) -> dict[str, bytes]:
    """Build a month's 27 ZIP archives from raw rows, using the 11th as the extract date."""

    def make_archive(name: str) -> bytes:
        entity, shard = get_archive_entity(name), name[-5]
        rows = (
            tables.get(entity)
            or [row for row in tables["dominios"] if row["entidade"] == entity]
            or [{}]
        )
        rows = rows[int(shard) :: 10] if shard.isdigit() else rows
        records = b"".join(
            record(map(row.get, ENTITY_FIELDS[entity])) + b"\n" for row in rows
        )
        return make_zip((f"K.D{month[3]}{month[5:]}11.X", records))

    return {name: make_archive(name) for name in EXPECTED_ARCHIVES}


def make_csv(rows: list[dict]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows([rows[0], *(row.values() for row in rows)])
    return buffer.getvalue().encode()


def make_auxiliary_files(folder: str) -> dict[str, bytes]:
    """Build the reference data and statistics files from the source tables in ``folder``."""

    def read_rows(table: str) -> list[dict]:
        path = Path(folder, f"{table}.parquet")
        return pq.read_table(path).to_pylist() if path.exists() else []

    gzip_tables = {
        name: read_rows(name)
        for name in ("municipio", "cnae_2", "municipio_ano", "vizinhanca_municipio")
    }
    gzip_tables["regioes_metropolitanas"] = [
        {"id_municipio": town["id_municipio"], **metro_area}
        for town in gzip_tables["municipio"]
        for metro_area in town.pop("regioes_metropolitanas") or []
    ]
    files = {
        f"{name}.csv.gz": gzip.compress(make_csv(rows))
        for name, rows in gzip_tables.items()
    }
    if trips := read_rows("regic_ligacoes"):
        files["regic_ligacoes.planilha.csv"] = make_csv(trips)
    for table, period in (("cempre", "2023"), ("renda", "2022")):
        if cells := [
            cell
            for cell in read_rows("celulas")
            if (cell["tabela"], cell["d3c"]) == (table, period)
        ]:
            files[f"{table}_1_de_1.json"] = json.dumps(cells).encode()
    return files
