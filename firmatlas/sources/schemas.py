"""Explicit schemas for the source tables. All data columns are strings; schemas are never inferred."""

from collections.abc import Iterable

from firmatlas.codes import CODE_WIDTHS

SITES = "estabelecimentos"
COMPANIES = "empresas"
REGIME = "simples"
REGISTRY_TABLES = (SITES, COMPANIES, REGIME)
MONTH_COLUMN = "mes_referencia"
# Extra column holding the normalized company root in raw rows read from buckets.
BUCKET_ROOT = "bucket_root"

# The publisher's record layouts: the fields of each entity, in file order.
ENTITY_FIELDS = {
    SITES: """
        cnpj_raiz cnpj_ordem cnpj_dv ind_matriz_filial nome_fantasia situacao dat_situacao mot_situacao
        cidade_exterior pais dat_inicio_atividade cnae_principal cnaes_secundarios
        tip_logradouro logradouro num_logradouro compl_logradouro bairro cep uf municipio
        ddd1 tel1 ddd2 tel2 ddd_fax fax email sit_especial dat_sit_especial
    """.split(),
    COMPANIES: "cnpj_raiz razao_social natureza_jur qualificacao_resp capital_soc porte ente_fed_resp".split(),
    REGIME: """
        cnpj_raiz opcao_simples dat_opcao_simples dat_exclusao_simples opcao_mei dat_opcao_mei dat_exclusao_mei
    """.split(),
    **{name: ["codigo", "descricao"] for name in CODE_WIDTHS},
}

LINEAGE_SCHEMA = f"arquivo_origem string, {MONTH_COLUMN} string, data_referencia date, ingerido_em timestamp_ntz"


def build_string_schema(column_names: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in column_names)


def build_raw_schema(entity: str) -> str:
    return f"{build_string_schema(ENTITY_FIELDS[entity])}, {LINEAGE_SCHEMA}"


TOWN_COLUMNS = """
    id_municipio id_municipio_rf nome sigla_uf nome_uf nome_regiao nome_microrregiao nome_mesorregiao
    nome_regiao_imediata nome_regiao_intermediaria centroide domicilios populacao_censo area
    taxa_alfabetizacao idade_mediana categoria hierarquia_2 hierarquia_3 ia
""".split()
TOWN_YEAR_COLUMNS = """
    id_municipio ano populacao pib impostos_liquidos va va_agropecuaria va_industria va_servicos va_adespss
""".split()
ACTIVITY_LEVELS = ("subclasse", "classe", "grupo", "divisao", "secao")
ACTIVITY_COLUMNS = [
    name for level in ACTIVITY_LEVELS for name in (level, f"descricao_{level}")
]
BORDER_COLUMNS = ("ano", "id_municipio_1", "id_municipio_2")
TRIP_THEMES = tuple(f"q{theme}" for theme in range(1, 11))
INFLUENCE_COLUMNS = tuple(f"regiao_de_influencia_{index}" for index in range(1, 5))
ATTRACTION_COLUMNS = tuple(f"ia_{theme}" for theme in TRIP_THEMES)
SURVEY_COLUMNS = (
    "codmun",
    "arranjo_populacional",
    "regiao_de_influencia",
    *INFLUENCE_COLUMNS,
    *ATTRACTION_COLUMNS,
)
DELIVERED_FILES_SCHEMA = "id_arquivo bigint, mes string, nome string, recebido_em timestamp_ntz, conteudo binary"

SOURCE_SCHEMAS = {
    **{name: build_raw_schema(name) for name in REGISTRY_TABLES},
    "registros_csv": "id_registro bigint, mes string, arquivo string, membro string, registro binary",
    **dict.fromkeys(("arquivos", "remessas", "anexos"), DELIVERED_FILES_SCHEMA),
    "dominios": build_string_schema(["entidade", "codigo", "descricao", MONTH_COLUMN]),
    "cnae_2": build_string_schema(ACTIVITY_COLUMNS),
    "municipio": build_string_schema(TOWN_COLUMNS)
    + ", regioes_metropolitanas array<struct<nome: string, tipo: string>>",
    "municipio_ano": build_string_schema(TOWN_YEAR_COLUMNS),
    "vizinhanca_municipio": build_string_schema(BORDER_COLUMNS),
    "celulas": build_string_schema(
        ["tabela", "d1c", "d2c", "d3c", "d4c", "d4n", "d5c", "d6c", "v"]
    ),
    "regic_ligacoes": build_string_schema(
        ["id", "mun_origem", "mun_destino", *TRIP_THEMES]
    ),
    "regic_cidades": f"id_linha bigint, {build_string_schema(SURVEY_COLUMNS)}",
    "consultas": """id_consulta bigint, metricas array<string>, dimensoes array<string>, grao string,
        filtros array<struct<dimensao: string, valor: string>>, desde date, ate date""",
}

# Statistics used only to enrich towns. If a table is missing, the columns derived from it are null.
OPTIONAL_TABLES = frozenset(
    {
        "municipio_ano",
        "vizinhanca_municipio",
        "celulas",
        "regic_ligacoes",
        "regic_cidades",
    }
)
# Tables that scale with the number of towns, activities or codes rather than the number of companies.
REFERENCE_TABLES = OPTIONAL_TABLES | {"dominios", "cnae_2", "municipio"}
