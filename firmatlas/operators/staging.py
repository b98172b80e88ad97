"""Clean the registry's raw monthly tables and cast their columns to the target types."""

from pyspark.sql import DataFrame

from firmatlas.codes import BRANCH, CODE_WIDTHS, HEAD_OFFICE, SIZE_LABELS, STATUS_LABELS
from firmatlas.functions.cleaning import (
    clean,
    code,
    parse_code_array,
    date,
    flag,
    integer,
    money,
)
from firmatlas.functions.expressions import aliased, literal, named
from firmatlas.operators.bloom import bloom_filter, split_by_bloom_filter
from firmatlas.operators.joins import (
    DIRECTORY_BYTES,
    source_bytes,
    within_broadcast_limit,
)
from firmatlas.sources.schemas import BUCKET_ROOT, MONTH_COLUMN
from firmatlas.sources.storage import materialize

ROOT = code("cnpj_raiz", 8)
SITE_ID = f"concat({ROOT}, {code('cnpj_ordem', 4)}, {code('cnpj_dv', 2)})"
FORM_CODE = code("natureza_jur", 4)
STATUS = integer("situacao", usual=[f"{key:02d}" for key in STATUS_LABELS])
SIZE_CODE = integer("porte", usual=[f"{key:02d}" for key in SIZE_LABELS])

ADDRESS_COLUMNS = {
    "street_type": clean("tip_logradouro"),
    "street": clean("logradouro"),
    "street_number": clean("num_logradouro"),
    "address_extra": clean("compl_logradouro"),
    "district": clean("bairro"),
    "postcode": clean("cep"),
    "declared_state": clean("uf"),
}
SITE_COLUMNS = {
    "site_id": SITE_ID,
    "root": ROOT,
    "site_type": integer("ind_matriz_filial", usual=[str(HEAD_OFFICE), str(BRANCH)]),
    "trade_name": clean("nome_fantasia"),
    "status": STATUS,
    "status_date": date("dat_situacao"),
    "reason_code": code("mot_situacao", 2),
    "foreign_city": clean("cidade_exterior"),
    "country_code": code("pais", 3),
    "start_date": date("dat_inicio_atividade"),
    "primary_code": code("cnae_principal", 7),
    "secondary_codes": parse_code_array("cnaes_secundarios", 7),
    "secondary_text": clean("cnaes_secundarios"),
    **ADDRESS_COLUMNS,
    "town_code": code("municipio", 4),
    "special_status": clean("sit_especial"),
    "special_date": date("dat_sit_especial"),
    "month": MONTH_COLUMN,
}

# Raw columns used to break ties between duplicate company records, in priority order.
COMPANY_TIEBREAKERS = (
    "natureza_jur",
    "razao_social",
    "capital_soc",
    "porte",
    "qualificacao_resp",
    "ente_fed_resp",
)


def get_root_expr(raw: DataFrame) -> str:
    """Return the cleaned root expression, preferring the stored bucket column, which Spark needs to use bucketing."""
    return BUCKET_ROOT if BUCKET_ROOT in raw.columns else ROOT


def stage_sites(raw: DataFrame, with_address: bool = False) -> DataFrame:
    """Clean and cast raw establishment rows. Contact columns are always dropped; address columns are opt-in."""
    exprs = {
        name: expr
        for name, expr in SITE_COLUMNS.items()
        if with_address or name not in ADDRESS_COLUMNS
    }
    return raw.selectExpr(*aliased(**exprs | {"root": get_root_expr(raw)}))


def filter_by_roots(raw: DataFrame, roots: DataFrame) -> DataFrame:
    """Filter raw rows to the given roots and months. ``roots`` must be small enough to broadcast."""
    keys = roots.selectExpr("root", f"month AS {MONTH_COLUMN}").hint("broadcast")
    return (
        raw.selectExpr("*", f"{ROOT} AS root")
        .join(keys, ["root", MONTH_COLUMN], "left_semi")
        .drop("root")
    )


def best_company_records(raw: DataFrame, root: str = ROOT) -> DataFrame:
    """Deduplicate by root and month, keeping the most complete raw record and the source row count.

    Records with a name are preferred, then those with a non-zero legal form code. Raw values break any
    remaining ties, so the result is independent of row order. Using ``min`` instead of a window lets
    Spark partially aggregate heavily duplicated roots before the shuffle.
    """
    is_missing = [
        f"{clean('razao_social')} IS NULL",
        f"coalesce({integer('natureza_jur')}, 0) = 0",
    ]
    nulls_last = [f"{name} IS NULL, {name}" for name in COMPANY_TIEBREAKERS]
    return (
        raw.selectExpr(
            *aliased(
                root=root,
                month=MONTH_COLUMN,
                record=f"struct({', '.join(is_missing + nulls_last)})",
            )
        )
        .where("root IS NOT NULL")
        .groupBy("root", "month")
        .agg(*named(record="min(record)", source_rows="count(*)"))
        .selectExpr(
            "month",
            "root",
            *(f"record.{name}" for name in COMPANY_TIEBREAKERS),
            "source_rows",
        )
    )


def company_records(raw: DataFrame, root: str = ROOT) -> DataFrame:
    """Return the same rows as ``best_company_records`` without sorting a large table that has few duplicates.

    A key-only pass finds duplicate roots by hash; collisions only add extra candidates. Only those records are
    compared, while the rest pass through with just the requested columns. If there are too many duplicate keys to
    broadcast, a Bloom filter rules out most unique rows without a shuffle, and only the rest are shuffled for the join.
    """
    if within_broadcast_limit(raw):
        return best_company_records(raw, root)
    keyed = raw.selectExpr(MONTH_COLUMN, f"{root} AS root", *COMPANY_TIEBREAKERS).where(
        "root IS NOT NULL"
    )
    keyed = keyed.selectExpr("*", f"xxhash64(root, {MONTH_COLUMN}) AS root_hash")
    duplicate_keys = materialize(_find_duplicate_keys(keyed, "root_hash"))
    if source_bytes(duplicate_keys) <= DIRECTORY_BYTES:
        unique_rows, duplicate_rows = _split_by_keys(
            keyed, duplicate_keys.hint("broadcast")
        )
    else:
        candidates, unmatched = split_by_bloom_filter(
            keyed, materialize(bloom_filter(duplicate_keys, "root_hash")), "root_hash"
        )
        false_positives, duplicate_rows = _split_by_keys(
            materialize(candidates), duplicate_keys.hint("shuffle_hash")
        )
        unique_rows = unmatched.unionByName(false_positives)
    return _select_unique_companies(unique_rows).unionByName(
        materialize(best_company_records(duplicate_rows, "root"))
    )


def records_in_buckets(raw: DataFrame) -> DataFrame:
    """Compute ``company_records`` for a single month bucketed by root, where each task finds duplicates locally."""
    keyed = raw.selectExpr(MONTH_COLUMN, f"{BUCKET_ROOT} AS root", *COMPANY_TIEBREAKERS)
    unique_rows, duplicate_rows = _split_by_keys(
        keyed, _find_duplicate_keys(keyed, "root").hint("shuffle_hash")
    )
    return _select_unique_companies(unique_rows).unionByName(
        best_company_records(duplicate_rows, "root")
    )


def stage_companies(records: DataFrame) -> DataFrame:
    """Clean and cast the deduplicated ``company_records``, returning one row per month and company root."""
    return records.selectExpr(
        "month",
        "root",
        *aliased(
            legal_name=clean("razao_social"),
            form_code=FORM_CODE,
            role_code=code("qualificacao_resp", 2),
            capital=money("capital_soc"),
            size_code=SIZE_CODE,
            public_body=clean("ente_fed_resp"),
        ),
        "source_rows",
    )


def stage_company_names(raw: DataFrame) -> DataFrame:
    """Return the cleaned legal name of every raw company record, including duplicates."""
    return raw.selectExpr(*aliased(root=ROOT, name=clean("razao_social")))


def stage_regime(raw: DataFrame) -> DataFrame:
    """Clean and cast raw tax-regime rows, returning one row per input row."""
    return raw.selectExpr(
        *aliased(
            root=get_root_expr(raw),
            in_simples=flag("opcao_simples"),
            simples_opt_in=date("dat_opcao_simples"),
            simples_exclusion=date("dat_exclusao_simples"),
            in_mei=flag("opcao_mei"),
            mei_opt_in=date("dat_opcao_mei"),
            mei_exclusion=date("dat_exclusao_mei"),
            month=MONTH_COLUMN,
        )
    )


def stage_code_list(raw: DataFrame, name: str) -> DataFrame:
    """Return the cleaned rows of a registry code list, including duplicates."""
    return raw.where(f"{clean('entidade')} = {literal(name)}").selectExpr(
        *aliased(
            month=MONTH_COLUMN,
            code=code("codigo", CODE_WIDTHS[name]),
            label=clean("descricao"),
            raw_code="codigo",
        )
    )


def code_list(raw: DataFrame, name: str) -> DataFrame:
    """Deduplicate a code list by month and code, keeping the description that sorts first as ``label``."""
    rows = stage_code_list(raw, name).where("code IS NOT NULL")
    return rows.groupBy("code", "month").agg(*named(label="min(label)"))


def _find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).count().where("count > 1").select(key)


def _split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.join(keys, keys.columns, "anti"), rows.join(keys, keys.columns, "semi")


def _select_unique_companies(unique_rows: DataFrame) -> DataFrame:
    return unique_rows.selectExpr(
        f"{MONTH_COLUMN} AS month", "root", *COMPANY_TIEBREAKERS, "1L AS source_rows"
    )
