"""Test dataset of 18 establishments over two months, small enough to compute expected results by hand.

Companies, names and IDs are synthetic. The related statistics are in ``market_statistics``.
"""

import datetime as dt
from pathlib import Path

from firmatlas import Case
from firmatlas.sources.schemas import ENTITY_FIELDS, REGISTRY_TABLES
from tests.support import record, write_tables

AUGUST, SEPTEMBER = "2026-08", "2026-09"
EXTRACT_DAYS = {AUGUST: 10, SEPTEMBER: 12}
FUNDAO = 3202207
LINHARES = 3203205
ARACRUZ = 3200607
SERRA = 3205002
VITORIA = 3205309
CASE = Case("4741500", FUNDAO, "ES", ("2071100", "4679601", "4679699"))

# label, CNPJ root, branch number, town, activity, status, start date, status date, legal form, size
SITES = """
A 11111111 0001 5643 4741500 02 20221015 20221015 2135 01
B 22222222 0001 5643 4741500 08 20150301 20190510 2062 03
C 33333333 0001 5643 4741500 08 20200110 20210815 2135 01
D 44444444 0001 5643 4741500 04 20100601 20230101 2062 05
E 55555555 0001 5643 4741500 08 20180101 20240301 2305 -
F 66666666 0001 5699 2071100 02 20000101 20000101 2062 05
G 77777777 0001 5705 4679601 02 20050505 20050505 2062 03
H 88888888 0001 5663 4711302 02 20120312 20120312 2062 03
I 99999999 0001 5611 4679601 08 20080101 20200101 2062 01
J 12121212 0001 2701 2071100 02 20190101 20190101 2062 01
K 13131313 0001 9707 4711302 02 20210101 20210101 2062 00
L 14141414 0001 5699 3511500 02 20160101 20160101 2062 05
M 15151515 0001 1182 4711302 02 20231201 00000000 2135 01
N 16161616 0001 5643 0111301 02 20000229 20000229 2135 00
O 11111111 0002 5699 4741500 02 20240115 20240115 2135 01
P 17171717 0001 5611 2071100 02 20180301 20180301 2062 03
Q 18181818 0001 1901 0111301 08 00000000 00000000 2062 01
R 12121212 0002 1901 0111301 08 20190603 20260820 2062 01
"""
# code, key, name, state, longitude and latitude, population, households, km², microregion, in the metro region
TOWNS = [
    (
        "5643",
        FUNDAO,
        "Fundão",
        "ES",
        "-40.3558 -19.9687",
        20000,
        "6715",
        "287",
        "Linhares",
        True,
    ),
    (
        "5663",
        LINHARES,
        "Linhares",
        "ES",
        "-40.0286 -19.3821",
        180000,
        "55000",
        "3502",
        "Linhares",
        False,
    ),
    (
        "5611",
        ARACRUZ,
        "Aracruz",
        "ES",
        "-40.1759 -19.7660",
        100000,
        "40000",
        "1436",
        "Linhares",
        False,
    ),
    (
        "5699",
        SERRA,
        "Serra",
        "ES",
        "-40.3012 -20.1285",
        520000,
        "160000",
        "553",
        "Vitória",
        True,
    ),
    (
        "5705",
        VITORIA,
        "Vitória",
        "ES",
        "-39.1763 -20.3338",
        330000,
        "140000",
        "93",
        "Vitória",
        True,
    ),
    (
        "2701",
        2700102,
        "Água Branca",
        "AL",
        "-37.9019 -9.2733",
        10000,
        "3300",
        "454",
        "Sertão",
        False,
    ),
    (
        "1003",
        2200202,
        "Água Branca",
        "PI",
        "-42.6280 -5.9139",
        10000,
        None,
        None,
        "Parnaíba",
        False,
    ),
    (
        "1901",
        2500106,
        "Água Branca",
        "PB",
        "-37.6623 -7.4707",
        10000,
        "3200",
        "236",
        "Teixeira",
        False,
    ),
]
BORDERS = [
    (2020, FUNDAO, ARACRUZ),
    (2020, FUNDAO, ARACRUZ),
    (2020, FUNDAO, SERRA),
    (2020, SERRA, VITORIA),
    (2020, VITORIA, SERRA),
    (2020, ARACRUZ, LINHARES),
    (2020, LINHARES, LINHARES),
    (2019, FUNDAO, LINHARES),
]
ACTIVITIES = {
    "0111301": "A",
    "2071100": "C",
    "4679601": "G",
    "4679699": "G",
    "4711302": "G",
    "4741500": "G",
    "4744099": "G",
}
ARCHIVES = {
    "estabelecimentos": "Estabelecimentos0.zip",
    "empresas": "Empresas0.zip",
    "simples": "Simples.zip",
}


def compute_check_digits(cnpj_base: str) -> str:
    cnpj = cnpj_base
    for _ in range(2):
        remainder = (
            sum(
                (ord(character) - 48) * (2 + index % 8)
                for index, character in enumerate(reversed(cnpj))
            )
            % 11
        )
        cnpj += str(0 if remainder < 2 else 11 - remainder)
    return cnpj[12:]


def make_registry_rows(month: str) -> dict[str, list[dict]]:
    """Build one month's raw rows by table. August omits site O and has R suspended; other months match September."""
    extract_date = dt.date.fromisoformat(f"{month}-{EXTRACT_DAYS.get(month, 11)}")
    lineage = {
        "arquivo_origem": "a.zip",
        "mes_referencia": month,
        "data_referencia": extract_date,
        "ingerido_em": dt.datetime(extract_date.year, extract_date.month, 20),
    }
    sites, tax_regimes = [], []
    companies = [{"cnpj_raiz": "22222222", "natureza_jur": "0000", "porte": "05"}]
    for (
        label,
        cnpj_root,
        branch_number,
        town,
        activity,
        status,
        start_date,
        status_date,
        legal_form,
        size,
    ) in map(str.split, SITES.strip().split("\n")):
        if month == AUGUST and label == "O":
            continue
        if month == AUGUST and label == "R":
            status, status_date = "03", "20260302"
        sites.append(
            {
                "cnpj_raiz": cnpj_root,
                "cnpj_ordem": branch_number,
                "cnpj_dv": (
                    "99"
                    if label == "L"
                    else compute_check_digits(cnpj_root + branch_number)
                ),
                "ind_matriz_filial": branch_number[-1],
                "nome_fantasia": {"G": " Atacado G", "P": "Tintas P52998224725"}.get(
                    label
                ),
                "situacao": status,
                "dat_situacao": status_date,
                "mot_situacao": "00" if status == "02" else "01",
                "dat_inicio_atividade": start_date,
                "cnae_principal": activity,
                "cnaes_secundarios": "4679699,4744099" if label == "H" else None,
                "municipio": town,
                "email": f"{label}@shop.example",
            }
        )
        if branch_number == "0001":
            is_mei = label in "AC"
            company = {
                "razao_social": f"Empresa {label}",
                "natureza_jur": legal_form,
                "porte": size.strip("-"),
            }
            companies.append(
                {
                    "cnpj_raiz": cnpj_root,
                    "capital_soc": "1000,50" if label == "C" else "1000,00",
                    **company,
                }
            )
            mei_fields = {
                "opcao_mei": "S" if is_mei else "N",
                "dat_opcao_mei": "20070701" if is_mei else "00000000",
            }
            tax_regimes.append(
                {
                    "cnpj_raiz": cnpj_root,
                    "opcao_simples": "S",
                    "dat_opcao_simples": "20070701",
                    **mei_fields,
                }
            )
    lookup_codes = {
        "cnaes": [*ACTIVITIES, "3511500"],
        "municipios": [*(town[0] for town in TOWNS), "9707", "1182"],
        "naturezas": ["2062", "2135", "2305"],
        "motivos": ["00", "01"],
    }
    lookup_rows = [
        {"entidade": name, "codigo": code, "descricao": f"Item {code}"}
        for name in lookup_codes
        for code in lookup_codes[name]
    ]
    tables = {
        "estabelecimentos": sites,
        "empresas": companies,
        "simples": tax_regimes,
        "dominios": lookup_rows,
    }
    return {name: [row | lineage for row in rows] for name, rows in tables.items()}


def make_delivered_records(
    month: str, *malformed_records: tuple[str, bytes]
) -> list[dict]:
    """Build the month's undecoded CSV records, followed by any malformed records given as (entity, bytes) pairs."""
    tables = make_registry_rows(month)
    valid_records = [
        (name, record(map(row.get, ENTITY_FIELDS[name])))
        for name in REGISTRY_TABLES
        for row in tables[name]
    ]
    archive_member = f"K.D{month[3]}{month[5:]}11.CSV"
    return [
        {
            "id_registro": record_id,
            "mes": month,
            "arquivo": ARCHIVES[entity],
            "membro": archive_member,
            "registro": payload,
        }
        for record_id, (entity, payload) in enumerate(
            [*valid_records, *malformed_records], int(month[5:]) * 1000
        )
    ]


def write(output_dir: Path) -> str:
    return write_tables(output_dir, source_rows())


def source_rows() -> dict[str, list[dict]]:
    august_tables = make_registry_rows(AUGUST)
    september_tables = make_registry_rows(SEPTEMBER)
    towns = [
        {
            "id_municipio": str(key),
            "id_municipio_rf": code,
            "nome": name,
            "sigla_uf": state,
            "nome_microrregiao": microregion,
            "nome_mesorregiao": f"Grande {microregion}",
            "centroide": f"POINT({centroid})",
            "domicilios": households,
            "area": area,
            "regioes_metropolitanas": (
                [{"nome": "Capital", "tipo": "RM"}] if in_metro else []
            ),
        }
        for code, key, name, state, centroid, _, households, area, microregion, in_metro in TOWNS
    ]
    activities = [
        {
            "subclasse": code,
            "classe": code[:5],
            "grupo": code[:3],
            "divisao": code[:2],
            "secao": section,
        }
        for code, section in ACTIVITIES.items()
    ]
    return {
        **{
            name: august_tables[name] + september_tables[name] for name in august_tables
        },
        "municipio": towns,
        "cnae_2": activities,
        "municipio_ano": [
            {"id_municipio": str(town[1]), "ano": "2024", "populacao": str(town[5])}
            for town in TOWNS
        ],
        "vizinhanca_municipio": [
            dict(zip(("ano", "id_municipio_1", "id_municipio_2"), map(str, border)))
            for border in BORDERS
        ],
        "registros_csv": make_delivered_records("2026-10"),
    }
