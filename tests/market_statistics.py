"""Employment, income, trip and GDP data for the towns in ``small_market``. All figures are synthetic."""

import datetime as dt

from firmatlas.sources.schemas import INFLUENCE_COLUMNS, TOWN_YEAR_COLUMNS
from tests import small_market
from tests.small_market import ARACRUZ, FUNDAO, LINHARES, SERRA, VITORIA

# town, year, activity label (None for the town total), then units, staff, salaried staff and wages where published
EMPLOYMENT = [
    (FUNDAO, 2023, None, "50", "200"),
    (FUNDAO, 2023, "47.41-5 Paint shops", "4", "10", "5", "130"),
    (FUNDAO, 2023, "20.71-1 Paint makers", "3", "X", "X", "X"),
    (FUNDAO, 2023, "47.4 A whole group", "99"),
    (FUNDAO, 2022, None, "40"),
    (FUNDAO, 2022, "47.41-5 Paint shops", "1"),
    (SERRA, 2023, None, "5", "900"),
    (SERRA, 2023, "47.41-5 Paint shops", "6", "30", "20", "1170"),
    (VITORIA, 2023, None, "70", "..."),
    (VITORIA, 2023, "46.79-6 Wholesalers", "-", ".."),
    (LINHARES, 2023, "47.11-3 Supermarkets", "2"),
]
# residents, mean income, median income
INCOMES = {
    FUNDAO: (100, 1000, 800),
    SERRA: (300, 2000, 1500),
    VITORIA: (100, 5000, 3000),
    LINHARES: (500, 1200, "X"),
}
# id, origin, destination, share for clothing, share for durable goods
TRIPS = [
    (1, FUNDAO, SERRA, 30, 60),
    (2, FUNDAO, VITORIA, 70, 25),
    (3, FUNDAO, 0, "", 15),
    (4, ARACRUZ, VITORIA, 50, 45),
    (5, ARACRUZ, LINHARES, 0, 45),
    (6, ARACRUZ, 9999999, "", 10),
]
# town, year, population, GDP, net taxes, total value added, then value added for each of the four sectors
EARLIER_YEARS = [
    (FUNDAO, 2023, 16_000),
    (FUNDAO, 2021, "", 400_000, 40_000, 360_000, 180_000, 36_000, 108_000, 36_000),
    (
        SERRA,
        2021,
        500_000,
        5_200_000,
        1_000_000,
        4_000_000,
        0,
        1_600_000,
        1_600_000,
        800_000,
    ),
    (VITORIA, 2021, "", 3_300_000),
]
# town, attraction indices for clothing and durable goods, then the influencing cities
SURVEY = [
    (FUNDAO, 10, "x", "Vitória", " Serra", "Vitória"),
    (FUNDAO, 99, 99, "Outra"),
    (SERRA, 10, 7, "", "Vitória"),
    (VITORIA, 50),
    (LINHARES, 0),
    (0, 1, 1, "Vitória"),
    (9999999, 1, 1, "Vitória"),
    (None, 1),
]
# metrics, dimensions, grain, filters, start date, end date
METRIC_REQUESTS = [
    (
        ["actives", "net"],
        ["state"],
        None,
        [("state", "PB"), ("state", " AL"), ("state", None)],
    ),
    (
        ["sites"],
        ["status_label"],
        "year",
        [("state", "PB")],
        None,
        dt.date(2026, 8, 31),
    ),
    (["sites", "sites"], None, "year", None),
    (["change"], [], "month", [], dt.date(2026, 9, 1)),
    (["units"], ["hub_share", "suppressed"], None, [("town_name", "Fundão")]),
    (["rate_3y"], [], None, [("state", "ES"), ("activity_key", "4741500")]),
    (["change"], [], "quarter"),
]
TIERS = {VITORIA: "1C - Metrópole", SERRA: "1C", FUNDAO: "5"}
DESCRIPTIONS = {
    "4741500": "Loja de TINTAS",
    "4744099": "Fábrica de tínta",
    "2071100": "Verniz",
}


def source_rows() -> dict[str, list[dict]]:
    """Return the ``small_market`` source rows by table, extended with the statistics data."""

    def to_row_dicts(columns, rows) -> list[dict]:
        return [
            {
                column: str(value)
                for column, value in zip(columns, row)
                if value is not None
            }
            for row in rows
        ]

    employment = (
        (
            "cempre",
            town,
            variable,
            year,
            1 if activity_label else 117897,
            value,
            activity_label,
        )
        for town, year, activity_label, *values in EMPLOYMENT
        for variable, value in zip((706, 707, 708, 662), values)
    )
    incomes = (
        ("renda", town, variable, 2022, 6794, value, None, 95251, 95253)
        for town, values in INCOMES.items()
        for variable, value in zip((13604, 13431, 13534), values)
    )
    tables = small_market.source_rows()
    tables["celulas"] = to_row_dicts(
        ("tabela", "d1c", "d2c", "d3c", "d4c", "v", "d4n", "d5c", "d6c"),
        [*employment, *incomes],
    )
    tables["regic_ligacoes"] = to_row_dicts(
        ("id", "mun_origem", "mun_destino", "q1", "q2"), TRIPS
    )
    survey_rows = to_row_dicts(("codmun", "ia_q1", "ia_q2", *INFLUENCE_COLUMNS), SURVEY)
    tables["regic_cidades"] = [
        {"id_linha": row_id, **row} for row_id, row in enumerate(survey_rows, 1)
    ]
    request_columns = (
        "id_consulta",
        "metricas",
        "dimensoes",
        "grao",
        "filtros",
        "desde",
        "ate",
    )
    tables["consultas"] = [
        dict(zip(request_columns, (request_id, *request)))
        for request_id, request in enumerate(METRIC_REQUESTS, 1)
    ]
    tables["municipio_ano"] += to_row_dicts(TOWN_YEAR_COLUMNS, EARLIER_YEARS)
    for town in tables["municipio"]:
        town["hierarquia_3"] = TIERS.get(int(town["id_municipio"]))
    for activity in tables["cnae_2"]:
        activity["descricao_subclasse"] = DESCRIPTIONS.get(activity["subclasse"])
    return tables
