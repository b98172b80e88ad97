"""Tests for loading archives, records and auxiliary sources. The corrupt files are synthetic."""

import datetime as dt
import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from firmatlas import SourceTables
from firmatlas.functions.file_names import EXPECTED_ARCHIVES
from firmatlas.jobs.load_archives import LoadOptions, load_archives
from firmatlas.jobs.load_csv_tables import load_portal_tables, load_sheet_exports
from firmatlas.jobs.load_records import QUARANTINE, load_records
from firmatlas.jobs.load_side_files import load_side_tables
from firmatlas.jobs.load_slices import PARSED_SLICES, load_statistic_slices
from firmatlas.jobs.loaded_tables import with_loaded_tables
from firmatlas.jobs.side_tables import read_side_table
from firmatlas.operators.side_sources import GZIP_TABLES, STATISTICS_TABLES
from firmatlas.operators.snapshots import validate_archives
from firmatlas.plans import ingestion
from firmatlas.registry import Directories
from firmatlas.sources.deliveries import read_stored_records
from firmatlas.sources.schemas import ENTITY_FIELDS, SOURCE_SCHEMAS
from tests.comparison import assert_matches_sql
from tests.landing import get_archive_entity, make_auxiliary_files, make_zip
from tests.slow_parser import read_fields, read_records
from tests.support import (
    SimulatedCrash,
    collect_multiset,
    make_df,
    collect_by_key,
    record,
    reopen_warehouse,
    crash_on_publish,
)


def test_validate_archives_classifies_each_failure_type(land):
    valid_zip = make_zip(("folder/", b""), ("folder/K.D60314.X", b"abc"))
    bzip2_zip = make_zip(("a", b"content" * 99), method=zipfile.ZIP_BZIP2)
    cases = {
        "sound": [valid_zip, make_zip(("a..b", b""))],
        "unreadable": [b"", b"not a zip", valid_zip[:-30]],
        "unsafe_path": [
            make_zip(("a", b""), (path, b""))
            for path in ("../x", "/x", "\\x", "C:x", "a\\..\\x", "../")
        ],
        "bad_checksum": [
            make_zip(("a", b"content"), ("b", b""), method=zipfile.ZIP_STORED).replace(
                b"content", b"changed"
            ),
            bzip2_zip[:40] + b"\0" * 8 + bzip2_zip[48:],
        ],
        "member_count": [
            make_zip(),
            make_zip(("a/", b"")),
            make_zip(("a", b""), ("b", b"")),
        ],
    }
    files = {
        f"{verdict}-{n}.zip": content
        for verdict in cases
        for n, content in enumerate(cases[verdict])
    }
    results = collect_by_key(
        validate_archives(land("2026-03", {**files, "notes.txt": b""})), "archive"
    )
    assert {name: row.verdict for name, row in results.items()} == {
        name: name.split("-")[0] for name in files
    }
    assert results["sound-0.zip"][-3:] == ("folder/K.D60314.X", 3, dt.date(2026, 3, 14))
    assert results["member_count-2.zip"][-3:] == (None, None, None)


def test_archive_manifest_matches_reference_parser(spark, data_root):
    data_dir = data_root / "sf0.001"
    deliveries = pq.read_table(data_dir / "arquivos.parquet").sort_by(
        [("recebido_em", "ascending"), ("id_arquivo", "ascending")]
    )
    latest_archives = {
        (row["mes"], row["nome"]): row["conteudo"] for row in deliveries.to_pylist()
    }
    complete_months = {
        month
        for month, _ in latest_archives
        if all((month, name) in latest_archives for name in EXPECTED_ARCHIVES)
    }

    def count_valid_and_rejected(name: str, content: bytes) -> tuple:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            [member] = archive.namelist()
            lines = read_records(archive.read(member).decode("latin-1"))
        except (zipfile.BadZipFile, ValueError):
            return None, None
        valid_count = sum(
            len(read_fields(line) or []) == len(ENTITY_FIELDS[get_archive_entity(name)])
            for line in lines
        )
        return (
            (None, None)
            if ".." in member.split("/")
            else (valid_count, len(lines) - valid_count)
        )

    manifest = collect_by_key(
        ingestion.ingest_month_archives(spark, str(data_dir)), "month", "archive"
    )
    assert manifest.keys() == {
        (month, name) for month in complete_months for name in EXPECTED_ARCHIVES
    }
    for (month, name), row in manifest.items():
        content = latest_archives[month, name]
        assert (row.bytes, row.sha256) == (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
        assert (row.rows_good, row.rows_rejected) == count_valid_and_rejected(
            name, content
        )
        entity_entries = [
            entry
            for entry in manifest.values()
            if (entry.month, entry.entity) == (month, row.entity)
        ]
        assert row.published == (
            all(entry.rows_rejected == 0 for entry in entity_entries)
            and any(entry.rows_good for entry in entity_entries)
        )


def test_archive_load_is_resumable_idempotent_and_keeps_data_on_rejection(
    warehouse, land
):
    def make_archive(name: str, num_rows: int = 1, suffix: bytes = b"") -> bytes:
        padding = ['two\r\nlines "x"; \x85' * 20] * (
            len(ENTITY_FIELDS[get_archive_entity(name)]) - 1
        )
        return make_zip(
            (
                "K.D60314.X",
                b"".join(
                    record([f"{name}{n}", *padding]) + b"\r\n" for n in range(num_rows)
                )
                + suffix,
            )
        )

    land("2026-04", {"Cnaes.zip": make_archive("Cnaes.zip")})
    deliveries = land(
        "2026-03",
        {
            name: make_archive(name, 1500 if name == "Empresas0.zip" else 1)
            for name in EXPECTED_ARCHIVES
        },
    )
    with pytest.raises(ValueError, match="2026-04"):
        load_archives(warehouse, deliveries, ["2026-04"])
    with pytest.raises(SimulatedCrash):
        load_archives(crash_on_publish(warehouse, 9), deliveries)
    restarted = reopen_warehouse(warehouse)
    assert restarted.notes["manifest_complete"] == []
    table_before_crash = restarted.current("raw_empresas")

    manifest = collect_multiset(load_archives(restarted, deliveries))
    assert len(manifest) == 27 and all(row[-1] for row in manifest)
    assert restarted.notes["manifest_complete"] == ["2026-03"]
    assert restarted.current("raw_empresas") == table_before_crash
    companies_df = restarted.read("raw_empresas")
    assert companies_df.select("cnpj_raiz").distinct().count() == 1509
    assert collect_multiset(
        companies_df, "ente_fed_resp", "mes_referencia", "data_referencia"
    ) == {('two\r\nlines "x"; \x85' * 20, "2026-03", dt.date(2026, 3, 14)): 1509}

    version = restarted.version
    assert (
        collect_multiset(load_archives(restarted, deliveries)) == manifest
        and restarted.version == version
    )

    redeliveries = land(
        "2026-03",
        {
            "Cnaes.zip": make_archive("Cnaes.zip", 5, b'"open'),
            "Paises.zip": make_archive("Paises.zip", 3),
        },
    )
    results = collect_by_key(load_archives(restarted, redeliveries), "archive")
    assert (results["Cnaes.zip"][-3:], results["Paises.zip"][-3:]) == (
        (5, 1, False),
        (3, 0, True),
    )
    assert (
        restarted.read("raw_cnaes").count(),
        restarted.read("raw_paises").count(),
    ) == (1, 3)
    assert [
        (row.archive, bytes(row.content))
        for row in restarted.read(QUARANTINE).collect()
    ] == [("Cnaes.zip", b'"open')]


def test_loads_multi_block_record_and_subsequent_records(warehouse, land):
    long_text = ('line;"' + "x" * 1017 + "\n") * (33 << 10)
    lines = [b'"%d";"entry"\n' % i for i in range(500_000)]
    lines.insert(300_000, record(["long", long_text]) + b"\n")
    deliveries = land(
        "2026-03", {"Cnaes.zip": make_zip(("K.D60314.X", b"".join(lines)))}
    )
    [entry] = load_archives(warehouse, deliveries, allow_incomplete=True).collect()
    assert entry[-3:] == (500_001, 0, True)
    stats_df = warehouse.read("raw_cnaes").selectExpr(
        "count(DISTINCT codigo)", "max(md5(nullif(descricao, 'entry')))"
    )
    assert stats_df.first() == (500_001, hashlib.md5(long_text.encode()).hexdigest())


@pytest.mark.parametrize("block_bytes", [1, 37, 1 << 20])
def test_loaded_and_rejected_records_are_independent_of_block_size(
    warehouse, land, block_bytes
):
    text = (
        '"1";"a"\n"2";"' + 'b""\r\n' * 90 + '"\r\n3;c"c\n"4"x;"' + "d\n" * 80 + '"\n\n'
    )
    text += '"5";"\xe7"\n"6";"' + "7;e\n" * 99
    deliveries = land("2026-03", {"Cnaes.zip": make_zip(("m", text.encode("latin-1")))})
    options = LoadOptions(reject_limit=1, block_bytes=block_bytes)
    [entry] = load_archives(
        warehouse, deliveries, allow_incomplete=True, options=options
    ).collect()
    parsed = {line: read_fields(line) or [] for line in read_records(text)}
    assert entry[-3:] == (4, 3, True)
    assert sorted(
        map(list, collect_multiset(warehouse.read("raw_cnaes"), "codigo", "descricao"))
    ) == [fields for fields in parsed.values() if len(fields) == 2]
    chunks_by_record = groupby(
        warehouse.read(QUARANTINE).orderBy("record_id", "piece").collect(),
        lambda row: row.record_id,
    )
    rejected = [
        b"".join(row.content for row in chunks).decode("latin-1")
        for _, chunks in chunks_by_record
    ]
    assert rejected == [line for line, fields in parsed.items() if len(fields) != 2]


def test_load_records_overwrites_only_input_months_and_reject_limit_is_inclusive(
    spark, warehouse
):
    def load_batch(*groups: tuple[str, str, bytes, int]):
        rows = [
            (month, archive, "m", text)
            for month, archive, text, copies in groups
            for _ in range(copies)
        ]
        records_df = make_df(
            spark,
            SOURCE_SCHEMAS["registros_csv"],
            [(i, *row) for i, row in enumerate(rows)],
        )
        return collect_by_key(
            load_records(warehouse, read_stored_records(records_df)), "month", "entity"
        )

    load_batch(
        ("2026-01", "Cnaes.zip", b"1;a", 2),
        ("2026-02", "Cnaes.zip", b"1;a", 3),
        ("2026-02", "Paises.zip", b"1;a", 4),
    )
    results = load_batch(
        ("2026-02", "Cnaes.zip", b"2;b", 9998),
        ("2026-02", "Cnaes.zip", b"\xe7", 1),
        ("2026-02", "Paises.zip", b"2;b", 9999),
        ("2026-02", "Paises.zip", b'"2"x;b', 1),
    )
    assert results["2026-02", "cnaes"][-2:] == ("refused", 3)
    assert results["2026-02", "paises"][-2:] == ("published", 9999)
    assert collect_multiset(warehouse.read("raw_cnaes"), "mes_referencia") == {
        ("2026-01",): 2,
        ("2026-02",): 3,
    }
    assert sorted(
        bytes(row.content) for row in warehouse.read(QUARANTINE).collect()
    ) == [b'"2"x;b', b"\xe7"]
    assert load_batch(("2026-03", "Socios0.zip", b"1;a", 1)) == {}


def test_portal_load_rejects_malformed_and_empty_files(warehouse, land):
    valid_csv = (
        '\ufeffid,nome da.cidade,ID\r\n007,"São ""x"",\r\n😀",\n007, ,b'.encode()
    )
    files = {
        "good": gzip.compress(valid_csv),
        "cut": gzip.compress(valid_csv)[:-6],
        "plain": valid_csv,
        "latin": gzip.compress(b"a\n\xe7\n"),
        "ragged": gzip.compress(b"a,b\n1\n"),
        "open": gzip.compress(b'a,b\n1,"2\n'),
        "header": gzip.compress(b"a,b\n"),
        "nothing": gzip.compress(b""),
    }
    land("2026-02", {"good.csv.gz": files["ragged"]})
    deliveries = land(
        "2026-01", {f"{name}.csv.gz": content for name, content in files.items()}
    )
    results = collect_by_key(
        load_portal_tables(warehouse, deliveries), "month", "table_name"
    )
    assert results.pop(("2026-01", "good"))[2:] == (
        "published",
        ["id", "nome da.cidade", "ID"],
        2,
        1,
        19,
    )
    assert {name: row[2:] for (_, name), row in results.items()} == {
        name: (
            "empty" if name in ("header", "nothing") else "malformed",
            None,
            None,
            None,
            None,
        )
        for name in files
    }
    assert collect_multiset(
        read_side_table(warehouse, "good").drop("ingerido_em")
    ) == Counter(
        [
            ("007", 'São "x",\r\n😀', None, "good.csv.gz"),
            ("007", " ", "b", "good.csv.gz"),
        ]
    )


def test_multi_block_field_loads_unless_quote_is_unterminated(warehouse, land):
    unterminated_csv = 'id,shape\n1,"' + "é,\n" * 1_000_000
    files = {"closed": unterminated_csv + '"\n2,x\n', "open": unterminated_csv}
    deliveries = land(
        "2026-01",
        {
            f"{name}.csv.gz": gzip.compress(text.encode())
            for name, text in files.items()
        },
    )
    results = collect_multiset(
        load_portal_tables(warehouse, deliveries),
        "table_name",
        "status",
        "row_count",
        "characters",
    )
    assert set(results) == {
        ("closed", "published", 2, 3_000_003),
        ("open", "malformed", None, None),
    }


def test_sheet_exports_require_valid_headers(warehouse, land):
    files = {
        "good": "Cód. Mun,Nº\n1\n,,\n\n2,b,,\n",
        "blank": "a,%\n",
        "twice": "Nome (x),NOME_X\n",
        "wide": "a\n1,2\n",
        "none": "",
    }
    deliveries = land(
        "2026-01",
        {f"{name}.planilha.csv": text.encode() for name, text in files.items()},
    )
    results = collect_by_key(load_sheet_exports(warehouse, deliveries), "table_name")
    assert results.pop("good")[2:] == ("published", ["cod_mun", "no"], 2, 1)
    assert [row[2:] for row in results.values()] == [
        ("bad_header", None, None, None)
    ] * 4
    assert collect_multiset(
        read_side_table(warehouse, "good"), "cod_mun", "no"
    ) == Counter([("1", None), ("2", "b")])


def test_slices_are_merged_only_when_complete_and_from_same_period(warehouse, land):
    def make_slice(*values, period="2024"):
        return json.dumps(
            [{"V": value, "D3C": period} for value in values], indent=1
        ).encode()

    malformed_slices = [
        b"",
        b"[]",
        b'{"D3C": "1"}',
        make_slice("1")[:-4],
        make_slice("1") + b"x",
        make_slice("1") * 2,
        b'[{"D3C": "1"}, 5]',
        b"[null]",
    ]
    files = {
        "good_1_de_2.json": make_slice("5", "X", "-", "1.5", None),
        "good_2_de_2.json": b'[{"v": "-2", "D3C": "2024", "D1C": null}]',
        "twins_1_de_2.json": make_slice("7"),
        "mixed_1_de_2.json": make_slice("1"),
        "mixed_2_de_2.json": make_slice("1", period="2023"),
        "undated_1_de_1.json": make_slice("1", period=None),
        **{
            f"broken{i}_1_de_1.json": content
            for i, content in enumerate(malformed_slices)
        },
    }
    results = collect_by_key(
        load_statistic_slices(warehouse, land("2026-01", files)), "table_name"
    )
    assert results.pop("good")[2:] == (
        2,
        2,
        "published",
        "2024",
        ["d1c", "d3c", "v"],
        6,
        1,
        3,
    )
    assert results.pop("twins")[2:] == (
        2,
        1,
        "incomplete",
        None,
        None,
        None,
        None,
        None,
    )
    assert [results.pop(name).status for name in ("mixed", "undated")] == [
        "mixed_period"
    ] * 2
    assert [row.status for row in results.values()] == ["malformed"] * len(
        malformed_slices
    )
    unpublished_df = read_side_table(warehouse, "twins")
    assert "d1c" in unpublished_df.columns and unpublished_df.count() == 0

    restarted = reopen_warehouse(warehouse)
    parsed_count_before = restarted.read(PARSED_SLICES).count()
    load_statistic_slices(
        restarted, land("2026-01", {"twins_2_de_2.json": make_slice("7")})
    )
    assert restarted.read(PARSED_SLICES).count() == parsed_count_before
    assert collect_multiset(read_side_table(restarted, "twins"), "v", "d3c") == {
        ("7", "2024"): 2
    }


def test_auxiliary_files_produce_same_results_as_source_tables(
    spark, warehouse, land, dirty_dir
):
    deliveries = land(
        "2026-01",
        {**make_auxiliary_files(dirty_dir), "municipio.planilha.csv": b"wrong\nkind\n"},
    )
    entries = load_side_tables(warehouse, deliveries, GZIP_TABLES + STATISTICS_TABLES)
    assert [entry.status for entry in entries] == ["published"] * 8
    directories = Directories(with_loaded_tables(SourceTables(spark), warehouse))
    for name in ("dim_town", "dim_activity", "town_profile"):
        assert_matches_sql(getattr(directories, name), name, dirty_dir)
    assert_matches_sql(directories.neighbours, "bridge_neighbours", dirty_dir)

    version = warehouse.version
    assert (
        load_side_tables(warehouse, deliveries, GZIP_TABLES + STATISTICS_TABLES)
        == entries
    )
    assert warehouse.version == version


def test_auxiliary_source_ingestion_reports_expected_rejections(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    queries = (
        ingestion.ingest_portal_tables,
        ingestion.ingest_sheet_exports,
        ingestion.ingest_statistic_slices,
    )
    rows = [row for query in queries for row in query(spark, data_dir).collect()]
    rejected = {
        (row.month, row.table_name, row.status)
        for row in rows
        if row.status != "published"
    }
    assert rejected == {
        ("2026-03", "censo", "malformed"),
        ("2026-03", "pib", "malformed"),
        ("2026-03", "vizinhanca", "empty"),
        ("2026-03", "atracao", "bad_header"),
        ("2026-03", "ligacoes", "bad_header"),
        ("2026-03", "cempre", "mixed_period"),
        ("2026-05", "cempre", "incomplete"),
    }
