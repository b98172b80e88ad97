"""Test queries on the small market dataset and its statistics against hand-computed results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pytest

from firmatlas import Registry, SourceTables
from firmatlas.jobs.rule_audit import evaluate_rules
from firmatlas.plans.catalogue import discover_queries
from tests import market_statistics
from tests.small_market import (
    ARACRUZ,
    AUGUST,
    CASE,
    FUNDAO,
    LINHARES,
    SEPTEMBER,
    SERRA,
    VITORIA,
    compute_check_digits,
)
from tests.support import collect_multiset, write_tables

SEPTEMBER_FILTER = f"month = '{SEPTEMBER}'"

# Query name -> (filter condition, space-separated select expressions, *expected rows).
EXPECTED_RESULTS = {
    "town_profile": (
        f"town_key IN ({FUNDAO}, {VITORIA}, {LINHARES}, {ARACRUZ})",
        "town_key mean_income median_income gdp_per_capita farming_pct tier hub_name hub_share units staff",
        (FUNDAO, 1000, 800, 20, 50, "5", "Serra", 60, 50, 200),
        (VITORIA, 5000, 3000, 10, None, "1C", None, None, 70, None),
        (LINHARES, 1200, None, None, None, None, None, None, None, None),
        (ARACRUZ, None, None, None, None, None, "Linhares", 45, None, None),
    ),
    "stage_employment_cells": (
        f"town_key IN ({FUNDAO}, {VITORIA}) AND year = 2023",
        "town_key class_code class_name units staff wages suppressed",
        (FUNDAO, "TOTAL", None, 50, 200, None, False),
        (FUNDAO, "47415", "Paint shops", 4, 10, 130, False),
        (FUNDAO, "20711", "Paint makers", 3, None, None, True),
        (VITORIA, "TOTAL", None, 70, None, None, False),
        (VITORIA, "46796", "Wholesalers", 0, None, None, False),
    ),
    "bridge_shopping": (
        "true",
        "link_id left(theme,3) destination_key is_others share_rank",
        (1, "ves", SERRA, False, 2),
        (2, "ves", VITORIA, False, 1),
        (4, "ves", VITORIA, False, 1),
        (1, "mov", SERRA, False, 1),
        (2, "mov", VITORIA, False, 2),
        (3, "mov", -1, True, None),
        (4, "mov", VITORIA, False, 2),
        (5, "mov", LINHARES, False, 1),
        (6, "mov", -1, False, 3),
    ),
    "mart_sector_employment": (
        f"town_key IN ({FUNDAO}, {VITORIA})",
        "town_key class_code units suppressed actives actives_without_mei staff_per_unit units_per_active",
        (FUNDAO, "47415", 4, False, 1, 0, 2.5, 4),
        (FUNDAO, "20711", 3, True, 0, 0, None, None),
        (FUNDAO, "01113", None, False, 1, 1, None, None),
        (VITORIA, "46796", 0, False, 1, 1, None, 0),
    ),
    "case_town_hub_state": (
        "true",
        "scope town_key mean_income actives units staff suppressed",
        ("town", FUNDAO, 1000, 1, 4, 10, False),
        ("hub", SERRA, 2000, 1, 6, 30, False),
        ("state", None, 1800, 2, 10, 40, False),
    ),
    "scenario_underserved": (
        "true",
        "town_key state_median_income density state_median_density underserved",
        (SERRA, 1600, 0.02, 0, False),
        (VITORIA, 1600, 0, 0, True),
    ),
    "scenario_demand_leakage": (
        "true",
        "town_key hub_key destinations others_share local_actives hub_actives",
        (FUNDAO, SERRA, 2, 15, 1, 1),
        (ARACRUZ, LINHARES, 3, 0, 0, 0),
    ),
    "scenario_sector_size": (
        "state = 'ES' AND class_code IN ('47415', '20711')",
        "class_code towns suppressed_towns units staff actives actives_without_mei paid_towns monthly_wage",
        ("47415", 2, 0, 10, 40, 2, 0, 2, 4000),
        ("20711", 3, 1, 3, None, 2, 2, 0, None),
    ),
    "scenario_dominant_sector": (
        "true",
        "town_key dominant_sector dominant_pct density",
        (FUNDAO, "farming", 50, 0.5),
        (SERRA, "services", 40, 0.02),
        (VITORIA, None, None, 0),
    ),
    "scenario_urban_tiers": (
        "true",
        "*",
        ("1C", 2, 1, 1, 850_000, 0.01),
        ("5", 1, 1, 1, 20_000, 0.5),
        ("unclassified", 5, 0, 0, 310_000, 0),
    ),
    "check_parts_against_totals": (
        "true",
        "*",
        ("employment", SERRA, "2023", 6, 5, "error"),
        ("employment", LINHARES, "2023", 2, None, "error"),
        ("shopping", ARACRUZ, "q1", 50, 100, "warn"),
        ("gdp", SERRA, "2021", 5_000_000, 5_200_000, "error"),
    ),
    "town_population_history": (
        f"town_key IN ({FUNDAO}, {SERRA})",
        "town_key year population gdp population_change population_growth",
        (FUNDAO, 2021, None, 400_000, None, None),
        (FUNDAO, 2023, 16_000, None, None, None),
        (FUNDAO, 2024, 20_000, None, 4000, 0.25),
        (SERRA, 2021, 500_000, 5_200_000, None, None),
        (SERRA, 2024, 520_000, None, None, None),
    ),
    "value_added_coverage": (
        "true",
        "*",
        (2021, 3, 3, 2, True, True),
        (2023, 1, 0, 0, False, False),
        (2024, 8, 0, 0, False, False),
    ),
    "check_market_area_complete": (
        "true",
        "*",
        ("ES", "local", 9, 0, 0),
        ("ES", "neighbour", 11, 9, 0),
        ("ES", "metro", 12, 7, 0),
        ("AL", "local", 1, 0, 0),
        ("PB", "local", 1, 0, 0),
        ("NI", "local", 1, 0, 0),
    ),
    "mart_dynamics": (
        f"town_key = 2500106 OR town_key = {FUNDAO} AND year BETWEEN 2020 AND 2023",
        "year town_key openings closures net",
        (2019, 2500106, 1, 0, 1),
        (2026, 2500106, 0, 1, -1),
        (2020, FUNDAO, 1, 0, 1),
        (2021, FUNDAO, 0, 1, -1),
        (2022, FUNDAO, 1, 0, 1),
        (2023, FUNDAO, 0, 1, -1),
    ),
    "star_breakdown": (
        "dimension IN ('all', 'state', 'site_type')",
        "member sites actives head_offices companies",
        ("all", 18, 11, 16, 16),
        ("ES", 13, 8, 12, 12),
        ("AL", 1, 1, 1, 1),
        ("PB", 2, 0, 1, 2),
        ("NI", 2, 2, 2, 2),
        ("head_office", 16, 10, 16, 16),
        ("other", 2, 1, 0, 2),
    ),
    "branch_histogram": (
        "true",
        "*",
        (True, 1, 1, 2, 1),
        (True, 1, 0, 0, 1),
        (False, 1, 1, 1, 1),
        (False, 1, 0, 0, 4),
        (False, 1, 0, 1, 9),
    ),
    "tax_regime_mix": (
        "state = 'ES'",
        "size_label regime actives state_pct",
        ("MICRO", "mei", 2, 25),
        ("PEQUENA", "simples", 3, 37.5),
        ("DEMAIS", "simples", 2, 25),
        ("N/A", "simples", 1, 12.5),
    ),
    "activity_reach": (
        "startswith(code, '4')",
        "*",
        ("4741500", 2, 0, 2),
        ("4679601", 1, 0, 1),
        ("4711302", 3, 0, 3),
        ("4679699", 0, 1, 1),
        ("4744099", 0, 1, 1),
    ),
    "name_search": (
        "true",
        "kind member_key sites actives",
        ("activity", 4741500, 6, 2),
        ("activity", 4744099, 0, 0),
    ),
    "status_transitions": (
        f"{SEPTEMBER_FILTER} AND previous_month = '{AUGUST}'",
        "from_status to_status site_ids",
        (2, 2, 10),
        (8, 8, 5),
        (4, 4, 1),
        (None, 2, 1),
        (3, 8, 1),
    ),
    "metric_per_capita": (
        f"{SEPTEMBER_FILTER} AND section = 'G'",
        "state actives population households round(per_10k_people,4)",
        ("ES", 4, 1_150_000, 401_715, 0.0348),
        ("NI", 2, None, None, None),
    ),
    "check_code_references": (
        SEPTEMBER_FILTER,
        "relation code",
        ("activity_directory", "3511500"),
        ("form", "0000"),
    ),
    "check_duplicate_keys": (
        SEPTEMBER_FILTER,
        "*",
        ("empresas", SEPTEMBER, "22222222", 2, 1, 2),
    ),
    "check_flat_losses": (
        "true",
        "left(site_id,8) finding no_company no_form no_activity no_town raw_name",
        ("13131313", "dropped", False, False, False, True, None),
        ("15151515", "dropped", False, False, False, True, None),
        ("14141414", "dropped", False, False, True, False, None),
        ("77777777", "trimmed", False, False, False, False, " Atacado G"),
    ),
    "market_gaps": ("activity_key = 4741500", "town_key", (ARACRUZ,), (VITORIA,)),
    "sector_wages_by_town": (
        "class_code = '47415'",
        "town_key monthly_wage",
        (FUNDAO, 2000),
        (SERRA, 4500),
    ),
    "case_neighbour_competitors": (
        f"town_key = {FUNDAO}",
        "neighbour_key actives",
        (SERRA, 1),
        (ARACRUZ, 0),
    ),
    "state_overview": (
        "state = 'ES'",
        "towns population mean_income actives",
        (5, 1_150_000, 1800, 8),
    ),
    "code_lookup": (
        f"{SEPTEMBER_FILTER} AND table_name = 'motivos'",
        "code label",
        ("00", "Item 00"),
        ("01", "Item 01"),
    ),
    "mask_person_ids": (
        "true",
        "*",
        ("trade_name", "17171717", "Tintas P***.***.***-**", 1, 1),
    ),
    "check_output_privacy": (
        "id_like > 0 OR contact_name AND filled > 0",
        "left(table_name,3) column_name filled id_like is_safe",
        *(
            ("est", name, 18, 18, False)
            for name in ("cnpj_raiz", "dat_situacao", "dat_inicio_atividade")
        ),
        ("est", "nome_fantasia", 2, 1, False),
        ("est", "email", 18, 0, False),
        ("emp", "cnpj_raiz", 17, 17, False),
    ),
    "viability_all_towns": (
        f"town_key IN ({FUNDAO}, {SERRA}) OR state = 'AL'",
        "town_key actives neighbour_actives density suppliers_100km survival_3y",
        (FUNDAO, 1, 1, 0.5, 3, 0.8),
        (SERRA, 1, 1, 0.02, 3, 0.8),
        (2700102, 0, 0, 0, 1, None),
    ),
    "bridge_secondary_activity": (
        "true",
        "left(site_id,12) code activity_key",
        ("888888880001", "4679699", 4679699),
        ("888888880001", "4744099", 4744099),
    ),
    "metric_filtered_stock": (
        "state = 'PB'",
        "status_key size_key stock_month stock_sites current_sites",
        (3, 1, AUGUST, 1, 0),
        (8, 1, SEPTEMBER, 2, 2),
    ),
    "metric_month_over_month": (
        "state = 'ES' AND section = 'G'",
        "month actives previous_actives change",
        (AUGUST, 3, None, None),
        (SEPTEMBER, 4, 3, 1),
    ),
    "metric_national_series": (
        "true",
        "month actives change_rate",
        (AUGUST, 10, None),
        (SEPTEMBER, 11, 0.1),
    ),
    "metric_request_answers": (
        "true",
        "request_id string(period) array_join(labels,'/') metric value",
        (1, None, "AL", "actives", 1),
        (1, None, "AL", "net", 1),
        (1, None, "PB", "actives", 0),
        (1, None, "PB", "net", 0),
        (2, "2026-01-01", "BAIXADA", "sites", 1),
        (2, "2026-01-01", "SUSPENSA", "sites", 1),
        (3, "2026-01-01", "", "sites", 18),
        (4, "2026-09-01", "", "change", 1),
        (5, None, "60.00/false", "units", 4),
        (5, None, "60.00/true", "units", 3),
        (6, None, "", "rate_3y", 0.8),
    ),
    "raw_value_profile": (
        f"{SEPTEMBER_FILTER} AND column_name IN ('situacao', 'opcao_mei')",
        "value row_count",
        *{"02": 11, "04": 1, "08": 6, "S": 2, "N": 14}.items(),
    ),
    "lookup_coverage": (
        SEPTEMBER_FILTER,
        "sites no_company no_town no_activity no_size no_start_date no_status_date",
        (18, 0, 2, 1, 1, 1, 2),
    ),
    "flat_breakdown": (
        "dimension = 'state'",
        "member sites actives if(actives>1,NULL,mean_age)",
        ("ES", 12, 7, None),
        ("AL", 1, 1, 7.7),
        ("PB", 2, 0, None),
    ),
    "capital_by_state": (
        "true",
        "state head_offices capital",
        ("ES", 12, 12_000.5),
        ("AL", 1, 1000),
        ("PB", 1, 1000),
        ("NI", 2, 2000),
    ),
    "mei_opt_in_years": ("true", "*", (2007, 2, 0)),
    "town_overview": (
        "state = 'ES'",
        "town_key income_rank actives",
        (VITORIA, 1, 1),
        (SERRA, 2, 3),
        (LINHARES, 3, 1),
        (FUNDAO, 4, 2),
        (ARACRUZ, None, 1),
    ),
    "nearby_supplier_summary": (
        "true",
        "town_key route supplier_code suppliers",
        (SERRA, "principal", "2071100", 1),
        (ARACRUZ, "principal", "2071100", 1),
        (LINHARES, "secundario", "4679699", 1),
    ),
    "case_secondary_suppliers": (
        "true",
        "name town_name secondary_text",
        ("EMPRESA H", "LINHARES", "4679699,4744099"),
    ),
    "case_destination_competitors": (
        f"theme = 'moveis_eletro' AND origin_key = {FUNDAO}",
        "share_rank destination_name actives",
        (1, "Serra", 1),
        (2, "Vitória", 0),
        (None, None, None),
    ),
    "town_attraction_themes": (
        "true",
        "town_key left(theme,3) attraction state_rank origins",
        (VITORIA, "ves", 50, 1, 2),
        (FUNDAO, "ves", 10, 2, 0),
        (SERRA, "ves", 10, 2, 1),
        (LINHARES, "ves", 0, 4, 0),
        (SERRA, "mov", 7, 1, 1),
    ),
    "town_influence_areas": (
        f"city IS NOT NULL OR town_key IN ({VITORIA}, {ARACRUZ})",
        "town_key city position area_towns area_population area_actives",
        (FUNDAO, "Vitória", 1, 2, 540_000, 5),
        (FUNDAO, "Serra", 2, 1, 20_000, 2),
        (SERRA, "Vitória", 2, 2, 540_000, 5),
        *((town, None, None, None, None, None) for town in (VITORIA, ARACRUZ)),
    ),
    "check_survey_towns": (
        "true",
        "line_id finding is_used",
        (1, "repeated_town", True),
        (2, "repeated_town", False),
        (7, "unknown_town", False),
        (8, "no_town", False),
    ),
}

MEI_FLAGS = {"opcao_simples": "S", "opcao_mei": "S"}
BRANCH = {"cnpj_ordem": "0002", "ind_matriz_filial": "2"}
UNFIT_SINCE_2000_FIELDS = {
    "situacao": "04",
    "mot_situacao": "01",
    "dat_situacao": "20000101",
}
# Rule number -> field overrides for the site, company and tax regime rows of a company that violates the rule.
VIOLATING_ROWS = {
    1: ([{"cnae_principal": "9999999"}], [{}], []),
    2: ([{"cnaes_secundarios": "9999999"}], [{}], []),
    3: ([{"cnaes_secundarios": "4711302"}], [{}], []),
    4: ([{"cnaes_secundarios": "2071100,2071100"}], [{}], []),
    6: ([{}], [{}], [MEI_FLAGS | {"opcao_simples": "N"}]),
    7: ([{}], [{"porte": "03"}], [MEI_FLAGS]),
    8: ([{}], [{"natureza_jur": "2305"}], [MEI_FLAGS]),
    9: (
        [{}],
        [{}],
        [{"dat_opcao_simples": "20210101", "dat_exclusao_simples": "20201231"}],
    ),
    10: ([{"mot_situacao": "01"}], [{}], []),
    12: ([{"dat_situacao": "19991231"}], [{}], []),
    13: ([{"dat_situacao": "20260914"}], [{}], []),
    14: ([{"situacao": "08", "mot_situacao": "01"}, BRANCH], [{}], []),
    15: ([{"sit_especial": "FALIDO"}], [{}], []),
    16: ([BRANCH], [{}], []),
    18: ([{}], [], []),
    19: ([{"municipio": "0001"}], [{}], []),
    20: ([{}], [{"ente_fed_resp": "ES"}], []),
    21: ([{}], [{"capital_soc": "-0,01"}], []),
    22: ([{}], [{}], [{}, {}]),
    25: ([{}], [{}], [{"dat_opcao_simples": "20070630"}]),
    27: (
        [UNFIT_SINCE_2000_FIELDS, BRANCH | {"dat_inicio_atividade": "20000102"}],
        [{}],
        [],
    ),
    29: ([{}], [{"natureza_jur": "2062"}], [MEI_FLAGS]),
}
# Violations already in the market dataset, plus one of rule 8: the partnership for rule 29 is not a sole proprietor.
OTHER_VIOLATION_COUNTS = {5: 1, 8: 1, 11: 1, 17: 1, 24: 1, 26: 2, 28: 14, 30: 3}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("statistics"), market_statistics.source_rows()
    )


@pytest.fixture(scope="module")
def found(request, spark, folder):
    """Run the selected queries concurrently, since each uses only one core, and return their futures by name."""

    def run_query(name: str) -> Counter:
        query, (condition, columns, *_) = (
            discover_queries()[name],
            EXPECTED_RESULTS[name],
        )
        result_df = query(
            spark,
            folder,
            **({"case": CASE} if "case" in signature(query).parameters else {}),
        )
        return collect_multiset(result_df.where(condition).selectExpr(*columns.split()))

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "found" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(found, name):
    assert found[name].result() == Counter(EXPECTED_RESULTS[name][2:])


def test_population_year_is_configurable(spark, folder):
    paint_shops_df = (
        Registry(SourceTables(spark, folder), population_year=2023)
        .competition()
        .where("activity_key = 4741500")
    )
    assert collect_multiset(paint_shops_df, "town_key", "population", "density") == {
        (FUNDAO, 16_000, 0.63): 1,
        (SERRA, None, None): 1,
    }


def test_each_source_rule_detects_its_violation(spark, tmp_path):
    tables = market_statistics.source_rows()
    lineage = {
        name: tables["simples"][-1][name]
        for name in ("mes_referencia", "data_referencia")
    }
    valid_site = {
        "cnpj_ordem": "0001",
        "ind_matriz_filial": "1",
        "situacao": "02",
        "municipio": "5699",
    }
    valid_site |= {
        "cnae_principal": "4711302",
        "dat_inicio_atividade": "20000101",
        "dat_situacao": "20200101",
    }
    defaults = {
        "estabelecimentos": valid_site,
        "empresas": {"razao_social": "Firma", "natureza_jur": "2135", "porte": "01"},
    }
    for rule_number, table_overrides in VIOLATING_ROWS.items():
        for table, row_overrides in zip(
            ("estabelecimentos", "empresas", "simples"), table_overrides
        ):
            for row in (
                lineage
                | {"cnpj_raiz": f"300000{rule_number:02d}"}
                | defaults.get(table, {})
                | fields
                for fields in row_overrides
            ):
                tables[table].append(
                    row
                    | {
                        "cnpj_dv": compute_check_digits(
                            row["cnpj_raiz"] + row.get("cnpj_ordem", "")
                        )
                    }
                )
    violations_df = evaluate_rules(
        Registry.current(spark, write_tables(tmp_path, tables))
    ).where("violations > 0")
    violation_counts = {
        int(rule[3:]): total
        for rule, total in violations_df.groupBy("rule").sum("violations").collect()
    }
    assert violation_counts == Counter(VIOLATING_ROWS.keys()) + Counter(
        OTHER_VIOLATION_COUNTS
    )
