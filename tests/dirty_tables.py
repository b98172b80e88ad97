"""Generate small source tables with random dirty values. All names, IDs and data errors are synthetic."""

import datetime as dt
import random
from pathlib import Path

from firmatlas.functions.file_names import EXPECTED_ARCHIVES
from firmatlas.sources.schemas import (
    ATTRACTION_COLUMNS,
    ENTITY_FIELDS,
    SURVEY_COLUMNS,
    TOWN_COLUMNS,
    TOWN_YEAR_COLUMNS,
    TRIP_THEMES,
)
from tests.support import record, write_tables

# Load date by reference month. One month is missing, and the first is late-arriving.
LOAD_DATES = {
    "2024-09": "2025-01-20",
    "2024-11": "2024-11-15",
    "2024-12": "2024-12-31",
    "2025-01": "2025-02-01",
}
CASE_TOWN = "6604806"
TOWNS = [CASE_TOWN, *(str(6100000 + 101 * i) for i in range(23))]
ACTIVITIES = [
    "4741500",
    "4741501",
    "2071100",
    "4679601",
    "4679699",
    "0111301",
    "9999901",
]
LEGAL_FORMS = ["2135", "2062", "1015", "0000", "35", "20621", "ABCD"]
NAMES = [
    "Tintas São João",
    "ANA 52998224725",
    "x12345678901y 52998224725",
    "1234567890 e 123456789012",
    'aspas "duplas"; barra \\',
    "duas\r\nlinhas\t",
    "12.abc.345/01de-35",
    "123.456 789-09",
    "controle \x85\x01",
]
INVALID_VALUES = [
    None,
    None,
    "",
    " ",
    "\xa0",
    "?",
    "+2",
    "2.0",
    "\t2",
    "2\n",
    "-",
    "1e3",
    "99999999999999999999",
]


class DirtyDataGenerator(random.Random):
    def dirty(self, *values: str, junk: float = 0.08) -> str | None:
        """Pick one of the values, occasionally adding whitespace or stripping leading zeros.

        With probability ``junk``, return a null or invalid value instead.
        """
        if self.random() < junk:
            return self.choice(INVALID_VALUES)
        value = self.choice(values)
        return self.choices(
            [value, f" {value}", f"{value}\xa0 ", value.lstrip("0")], [14, 1, 1, 2]
        )[0]

    def day(self, junk: float = 0.08) -> str | None:
        valid_date = f"{self.randint(2012, 2024)}{self.randint(1, 12):02d}{self.randint(1, 28):02d}"
        boundary_dates = [
            "20160229",
            "20170228",
            "20190228",
            "18991231",
            "19000101",
            "11940101",
            "20250201",
            "20260101",
            "20300505",
        ]
        invalid_dates = [
            "00000000",
            "0",
            *(["20230229", "20201301", "2020-01-01"] if junk else []),
        ]
        return self.dirty(
            *[valid_date] * 20, *boundary_dates, *invalid_dates, junk=junk
        )

    def amount(self, max_value: int) -> str | None:
        return self.dirty(*[str(self.randint(1, max_value))] * 8, "0", "-5", "16000")


def write(folder: Path, seed: int = 7) -> str:
    rng = DirtyDataGenerator(seed)
    cnpj_roots = [
        f"{rng.randint(1, 10 ** rng.randint(4, 8) - 1):08d}" for _ in range(60)
    ]
    tables = {
        name: [] for name in ("estabelecimentos", "empresas", "simples", "dominios")
    }
    for month, load_date in LOAD_DATES.items():
        for name, rows in _generate_registry(rng, cnpj_roots, month).items():
            for row in rows:
                extract_date = rng.choice(
                    [
                        None,
                        dt.date.fromisoformat(f"{month}-30"),
                        dt.date.fromisoformat(f"{month}-11"),
                    ]
                )
                lineage = {
                    "arquivo_origem": "a.zip",
                    "mes_referencia": month,
                    "data_referencia": extract_date,
                }
                tables[name].append(
                    {
                        **row,
                        **lineage,
                        "ingerido_em": dt.datetime.fromisoformat(load_date),
                    }
                )
    return write_tables(
        folder,
        {
            **tables,
            **_generate_reference_tables(rng),
            **_generate_statistics(rng),
            **_generate_deliveries(rng, cnpj_roots),
        },
    )


def _generate_registry(
    rng: DirtyDataGenerator, cnpj_roots: list[str], month: str
) -> dict[str, list[dict]]:
    is_clean_month = month in ("2024-09", "2024-11")

    def sample_cnpj_root() -> str | None:
        return (
            rng.dirty(*cnpj_roots, *cnpj_roots[:1] * 30, junk=0)
            if is_clean_month
            else rng.dirty(*cnpj_roots, *cnpj_roots[:1] * 30, "12ABC345")
        )

    establishments = [
        {
            **{
                name: rng.dirty(*NAMES, junk=0.5)
                for name in ENTITY_FIELDS["estabelecimentos"]
            },
            "cnpj_raiz": sample_cnpj_root(),
            "cnpj_ordem": rng.dirty("0001", "0001", "0002", "01DE", junk=0.03),
            "cnpj_dv": rng.dirty("35", "35", "07", junk=0.03),
            "ind_matriz_filial": rng.dirty("1", "2", "2"),
            "situacao": rng.dirty(*["02"] * 6, "01", "03", "04", "08", "08", "09"),
            "mot_situacao": rng.dirty("00", "01"),
            "dat_situacao": rng.day(),
            "dat_inicio_atividade": rng.day(junk=0 if is_clean_month else 0.08),
            "dat_sit_especial": rng.day(junk=0.5),
            "cnae_principal": rng.dirty(
                *ACTIVITIES, "4741500", "4741500", "1234567", "04741500"
            ),
            "cnaes_secundarios": ",".join(
                rng.dirty(*ACTIVITIES, "120711009") or ""
                for _ in range(rng.randint(0, 3))
            ),
            "municipio": rng.dirty(
                *(f"{i:04d}" for i in range(26)), *["0001"] * 8, "00001", "9707"
            ),
        }
        for _ in range(330)
    ]
    companies = [
        {
            "cnpj_raiz": sample_cnpj_root(),
            "razao_social": rng.dirty(*NAMES, junk=0.3),
            "natureza_jur": rng.dirty(*LEGAL_FORMS, "2135", "2062"),
            "qualificacao_resp": rng.dirty("05", "49"),
            "capital_soc": rng.dirty(
                "1000,5",
                "0,005",
                "12.34",
                "-7,00",
                "1.000,00",
                "9999999999999999,99",
                "1" + "0" * 16,
            ),
            "porte": rng.dirty("00", "01", "03", "05", "07"),
            "ente_fed_resp": rng.dirty("UNIÃO", junk=0.8),
        }
        for _ in range(170)
    ]
    tax_regimes = [
        {
            **{name: rng.day() for name in ENTITY_FIELDS["simples"]},
            "cnpj_raiz": sample_cnpj_root(),
            "opcao_simples": rng.dirty("S", "N", "s"),
            "opcao_mei": rng.dirty("S", "N", "N"),
        }
        for _ in range(90)
    ]
    lookup_codes = {
        "cnaes": [*ACTIVITIES, "7654321"],
        "municipios": [*(f"{i:04d}" for i in range(28)), "9707", "1182"],
        "naturezas": [*LEGAL_FORMS, "02135", "-123"],
        "motivos": ["00", "01"],
        "paises": ["105", "023"],
        "qualificacoes": ["05", "49"],
    }
    lookup_rows = [
        {
            "entidade": name,
            "codigo": rng.dirty(*codes),
            "descricao": rng.dirty("Sociedade", "órgão", "Ação", junk=0.2),
        }
        for name, codes in lookup_codes.items()
        for _ in range(3 * len(codes))
    ]
    return {
        "estabelecimentos": establishments + establishments[:25],
        "empresas": companies * 2,
        "simples": tax_regimes,
        "dominios": lookup_rows,
    }


def _generate_reference_tables(rng: DirtyDataGenerator) -> dict[str, list[dict]]:
    def generate_metro_area() -> dict:
        return {
            "nome": rng.dirty("Norte", "Sul"),
            "tipo": rng.choice(["RM", " RM", "RIDE", "AU", None]),
        }

    towns = [
        {
            **{name: rng.dirty("Serra", "serra", "Vale") for name in TOWN_COLUMNS},
            "id_municipio": town_id,
            "id_municipio_rf": rng.dirty(f"{i + 1:04d}"),
            "nome": rng.choice(
                ["VALDOURAO", "Valdoura\u0303o ", "Alto Valdourão", "Pedra"]
            ),
            "sigla_uf": rng.choice(["VD", "VD", "AV", "kv"]),
            "centroide": rng.dirty(
                f"POINT({rng.uniform(-48, -45):.4f} {rng.uniform(-19, -17):.4f})"
            ),
            "domicilios": rng.amount(9000),
            "populacao_censo": rng.amount(30000),
            "area": rng.dirty("1.6", "250", "0", "812.5"),
            "categoria": rng.dirty("Arranjo Populacional", "Isolado"),
            "hierarquia_2": rng.dirty("Centro  - Parte", "Capital", " - só"),
            "hierarquia_3": rng.dirty("1A - Parte", "5", "3D", "6B"),
            "ia": rng.dirty("10.25", "7"),
            "regioes_metropolitanas": rng.choice(
                [
                    None,
                    [],
                    [generate_metro_area()],
                    [generate_metro_area() for _ in range(3)],
                ]
            ),
        }
        for i, town_id in enumerate(TOWNS)
    ]
    towns[0] |= {
        "nome": "Valdourão",
        "sigla_uf": "VD",
        "id_municipio_rf": "1",
        "centroide": "POINT(-46.5 -17.7)",
    }
    towns[1] |= {"centroide": "POINT(179.9 60)", "id_municipio_rf": "1182"}
    towns[2]["id_municipio_rf"] = towns[3]["id_municipio_rf"] = "0004"
    activities = [
        {
            **{
                f"descricao_{level}": rng.dirty(
                    "Comércio de TÍNTAS", "Retintado", "Grãos"
                )
                for level in ("subclasse", "classe", "grupo")
            },
            **{
                "subclasse": code,
                "classe": code[:5],
                "grupo": code[:3],
                "divisao": code[:2],
                "secao": "ACGGGGGGGU"[int(code[0])],
            },
        }
        for code in ACTIVITIES
    ]
    return {"municipio": towns, "cnae_2": activities}


def _generate_statistics(rng: DirtyDataGenerator) -> dict[str, list[dict]]:
    def sample_town_id() -> str | None:
        return rng.dirty(*TOWNS, CASE_TOWN, "7777777")

    annual_stats = [
        {
            **{name: rng.amount(10**7) for name in TOWN_YEAR_COLUMNS[:num_columns]},
            "id_municipio": town_id,
            "ano": str(year),
        }
        for year, num_columns in ((2020, 10), (2021, 10), (2022, 6), (2023, 3))
        for town_id in (*TOWNS, None)
        if rng.random() < 0.9
    ]
    neighbor_pairs = [
        {
            "ano": rng.choice(["2019", "2020", " 2020"]),
            "id_municipio_1": sample_town_id(),
            "id_municipio_2": sample_town_id(),
        }
        for _ in range(45)
    ]
    categories = [
        ("117897", "Total"),
        ("1", "47.41-5 Tintas"),
        ("2", "01.11-3  Cereais "),
        ("3", "55.55-5 Outra"),
        ("4", "47.4 Grupo"),
    ]
    cells = [
        {
            "tabela": "cempre",
            "d1c": sample_town_id() or CASE_TOWN,
            "d2c": rng.choice(["706", "706", "707", "708", "662", "999"]),
            "d3c": rng.choice(["2022", "2023", "2023", "2023"]),
            **dict(zip(("d4c", "d4n"), rng.choice(categories))),
            "v": rng.dirty(
                *[str(rng.randint(1, 40))] * 9, "-", "X", "..", "...", "12.3456"
            ),
        }
        for _ in range(700)
    ] + [
        {
            **{
                "tabela": "renda",
                "d1c": sample_town_id() or CASE_TOWN,
                "d2c": rng.choice(["13604", "13431", "13534"]),
                "d3c": "2022",
            },
            **{"d4c": rng.choice(["6794"] * 5 + ["4"]), "d5c": "95251", "d6c": "95253"},
            "v": rng.dirty(
                str(rng.randint(500, 3000)), f"{rng.uniform(500, 3000):.2f}", "X"
            ),
        }
        for _ in range(260)
    ]
    shares = ("25.00", "25", "50", "33.33", "0", "-1")
    trips = [
        {
            "id": str(trip_id),
            "mun_origem": sample_town_id(),
            "mun_destino": rng.choice([sample_town_id(), sample_town_id(), "0"]),
        }
        | {theme: rng.dirty(*shares) for theme in ("q1", "q2")}
        for trip_id in range(90)
    ]
    survey_tables = _generate_survey(DirtyDataGenerator(7), trips)
    return {
        "municipio_ano": annual_stats,
        "vizinhanca_municipio": neighbor_pairs,
        "celulas": cells,
        **survey_tables,
    }


def _generate_survey(
    rng: DirtyDataGenerator, trips: list[dict]
) -> dict[str, list[dict]]:
    cities = ("Capital", "CAPITAL", "São Brás", "Sao Bras", "Porto")
    survey_rows = [
        {name: rng.dirty(*cities, junk=0.4) for name in SURVEY_COLUMNS}
        | {
            name: rng.dirty("0", "-0", "7.5", "7.50", "-2", "120", junk=0.3)
            for name in ATTRACTION_COLUMNS
        }
        | {"id_linha": row_id, "codmun": rng.dirty(*TOWNS[:20], "0", "0", "9999999")}
        for row_id in rng.sample(range(100), 45)
    ]
    trips_with_all_themes = [
        {theme: rng.dirty("10", "0") for theme in TRIP_THEMES} | trip for trip in trips
    ]
    return {"regic_ligacoes": trips_with_all_themes, "regic_cidades": survey_rows}


def _generate_deliveries(
    rng: DirtyDataGenerator, cnpj_roots: list[str]
) -> dict[str, list[dict]]:
    member_names = [
        "K.D50208.X",
        "D41231",
        "K.D70105.D50101",
        "K.D50230.X",
        "K.D502080.X",
        "SEMDATA",
    ]
    archives = {
        "estabelecimentos": "Estabelecimentos0.zip",
        "empresas": "Empresas12.zip",
        "simples": "Simples.zip",
    }
    records = [
        (month, archives[entity], record(row[name] for name in ENTITY_FIELDS[entity]))
        for month in ("2025-02", "2025-03")
        for entity, rows in _generate_registry(rng, cnpj_roots, month).items()
        if entity in archives
        for row in rows[:80]
    ]
    edge_case_records = [
        b"1;a",
        b'"1";a"b',
        b'"1";"a',
        b'"1"x;"a"',
        b'";";";"',
        b'"1";"a";',
        b"",
        b";",
        b'"";""""',
        b'";"',
        b'"a"";""b"',
    ]
    records += [
        ("2025-02", archive, raw_record)
        for raw_record in edge_case_records
        for archive in ("Cnaes.zip", "Simples.zip", "cnaes.zip")
    ]
    files = [("2025-02", name) for name in EXPECTED_ARCHIVES]
    files += [
        (
            rng.choice(["2025-02", "2025-03"]),
            rng.choice([*EXPECTED_ARCHIVES[:6], "Empresas10.zip", "x.zip", "x.ZIP"]),
        )
        for _ in range(30)
    ]
    return {
        "registros_csv": [
            {
                "id_registro": record_id,
                "mes": month,
                "arquivo": archive,
                "membro": rng.choice(member_names),
                "registro": raw_record,
            }
            for record_id, (month, archive, raw_record) in enumerate(records)
        ],
        "arquivos": [
            {
                "id_arquivo": file_id,
                "mes": month,
                "nome": name,
                "recebido_em": dt.datetime(2025, 4, rng.randint(1, 2)),
            }
            | {"conteudo": rng.choice([b"", b"one", b"two"])}
            for file_id, (month, name) in enumerate(files)
        ],
    }
