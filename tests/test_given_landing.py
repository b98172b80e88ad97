"""Compare the monthly pipeline on the provided landing area with DuckDB queries on independently unpacked files."""

import csv
import datetime as dt
import gzip
import io
import re
import zipfile
from contextlib import suppress
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmatlas.codes import CODE_WIDTHS
from firmatlas.plans import operations
from firmatlas.plans.statements import statement
from firmatlas.session import run_concurrently
from firmatlas.sources.schemas import ENTITY_FIELDS, REGISTRY_TABLES, SITES
from tests.comparison import run_sql
from tests.landing import get_archive_entity
from tests.slow_parser import read_fields, read_records
from tests.support import collect_by_key, write_tables

PUBLISHED_MONTHS = ["2026-03", "2026-06"]


@pytest.fixture(scope="module")
def results(spark, data_root) -> list:
    queries = (
        operations.update_from_landing,
        operations.audit_monthly_cycle,
        operations.refresh_statistics,
    )
    return run_concurrently(
        spark, (partial(query, spark, str(data_root / "sf0.001")) for query in queries)
    )


def read_latest_files(path: Path) -> dict[tuple[str, str], dict]:
    rows = sorted(
        pq.read_table(path).to_pylist(),
        key=lambda row: (row["mes"], row["recebido_em"], row["id_arquivo"]),
    )
    return {(row["mes"], row["nome"]): row for row in rows}


def parse_member_date(member_name: str) -> dt.date | None:
    """Parse the extract date from a ZIP member name. Landed months are in 2026, so year digits above 6 mean the 2010s."""
    date_match = re.search(r"\.D([0-9]{5})\.", f".{member_name}.")
    try:
        return date_match and dt.date.fromisoformat(
            ("202" if date_match[1] < "7" else "201") + date_match[1]
        )
    except ValueError:
        return None


def unpack_month(data_dir: Path, month: str) -> dict[str, list[dict]]:
    """Return the month's registry tables and the town and activity lookup tables as of that month."""
    tables = {name: [] for name in (*REGISTRY_TABLES, "dominios", "municipio_ano")}
    for (file_month, name), file in read_latest_files(
        data_dir / "remessas.parquet"
    ).items():
        if (
            file_month == month
            and (entity := get_archive_entity(name)) in ENTITY_FIELDS
            and name[0].isupper()
        ):
            archive = zipfile.ZipFile(io.BytesIO(file["conteudo"]))
            [member_name] = archive.namelist()
            lineage = {
                "mes_referencia": month,
                "data_referencia": parse_member_date(member_name),
                "ingerido_em": file["recebido_em"],
            }
            tables["dominios" if entity in CODE_WIDTHS else entity] += [
                dict(zip(ENTITY_FIELDS[entity], fields), entidade=entity, **lineage)
                for fields in map(
                    read_fields,
                    read_records(archive.read(member_name).decode("latin-1")),
                )
                if len(fields or []) == len(ENTITY_FIELDS[entity])
            ]
    for (file_month, name), file in read_latest_files(
        data_dir / "anexos.parquet"
    ).items():
        if file_month <= month and name in ("municipio.csv.gz", "cnae_2.csv.gz"):
            with suppress(EOFError):
                text = gzip.decompress(file["conteudo"]).decode("utf-8-sig")
                tables[name.partition(".")[0]] = list(csv.DictReader(io.StringIO(text)))
    return tables


def test_reports_status_for_all_months_and_findings_for_published_months_only(results):
    statuses = {
        row.month: (row.status, row.current_month) for row in results[0].collect()
    }
    assert statuses == {
        "2026-03": ("published", "2026-03"),
        "2026-04": ("failed_check", "2026-03"),
        "2026-05": ("refused", "2026-03"),
        "2026-06": ("published", "2026-06"),
        "2026-07": ("incomplete", "2026-06"),
    }
    assert sorted(row.month for row in results[1].collect()) == sorted(
        PUBLISHED_MONTHS * 11
    )


@pytest.mark.parametrize("month", PUBLISHED_MONTHS)
def test_published_month_findings_and_row_counts_match_reference(
    results, data_root, tmp_path, month
):
    tables = unpack_month(data_root / "sf0.001", month)
    data_dir = write_tables(tmp_path, tables)

    def query_reference(statement_name: str, column: str) -> list:
        return run_sql(statement(statement_name), data_dir)[column].to_pylist()

    losses = query_reference("check_flat_losses", "finding")
    expected = {
        "flat_parity": sum(query_reference("flat_parity_audit", "surplus")),
        "flat_dropped": losses.count("dropped"),
        "flat_trimmed": losses.count("trimmed"),
        "invalid_site_ids": sum(query_reference("check_site_ids", "sites")),
    }
    for name in REGISTRY_TABLES:
        load_date = max(row["ingerido_em"] for row in tables[name]).date()
        extract_date = max(
            filter(None, (row["data_referencia"] for row in tables[name]))
        )
        for kind, day in (("load", load_date), ("extract", extract_date)):
            expected[f"{kind}_age_{name}"] = (operations.DEFAULT_TODAY - day).days
    row_counts = collect_by_key(results[0], "month", "table_name")
    findings = collect_by_key(results[1], "month", "check_name")
    assert {name: findings[month, name].value for name in expected} == expected
    assert row_counts[month, "fact_establishments"].row_count == len(tables[SITES])
    assert (
        row_counts[month, "flat_establishments"].row_count
        == len(tables[SITES]) - expected["flat_dropped"]
    )


def test_statistics_refresh_preserves_month_and_all_towns(results, data_root):
    towns = results[2].collect()
    assert (
        len(towns)
        == pq.read_table(data_root / "sf0.001" / "municipio.parquet").num_rows
    )
    [(month, refreshed)] = {(town.month, tuple(town.renewed)) for town in towns}
    files = read_latest_files(data_root / "sf0.001" / "anexos.parquet")
    delivered_names = " ".join(
        name for file_month, name in files if file_month == max(files)[0]
    )
    assert (
        month == "2026-02"
        and refreshed
        and all(name in delivered_names for name in refreshed)
    )
